import base64
import bz2
import gzip
import lzma
import re
from urllib.parse import quote

from tickwatch.llm.secret_scan import find_secrets, secret_spans

# The secrets in this file are made up for the tests.
SECRET = 'token = "abcdefgh12345678"'
PATTERNS = [(r'(?ai:password|passwd|secret|token|api_?key)["\']?\x20*[:=]\x20*["\']?([A-Za-z0-9+/_.=-]+)', 8),
            (r"(AKIA[A-Z0-9]+)", 16), (r"([0-9a-f]+)", 32)]


def plain(text):
    return sorted((m.start(), k, m.end()) for k, (p, least) in enumerate(PATTERNS)
                  for m in re.finditer(p, text) if len(m[1]) >= least)


def encoded(text, *steps):
    for step in steps:
        text = {"url": lambda t: quote(t, safe=""), "base64": lambda t: base64.b64encode(t.encode()).decode(),
                "gzip": lambda t: base64.b64encode(gzip.compress(t.encode())).decode(),
                "unicode": lambda t: "".join(f"\\u{ord(c):04x}" for c in t)}[step](text)
    return text


def test_text_itself_matches_a_plain_reading():
    for text in ("", SECRET, "PASSWORD:'a' api_key=12345678 é apikey = x", "AKIA1234 AKIAABCDEFGHIJKL AKIA" + "A" * 40,
                 "0" * 31 + "g" + "ab" * 16 + "F", "token=token=token=secretvalue", "ſecret=12345678"):
        assert find_secrets(text)[0] == plain(text)


def test_secrets_in_nested_layers_are_placed_at_the_outer_part():
    for steps in (["url"], ["unicode"], ["base64"], ["gzip"], ["base64", "url"], ["url", "gzip", "base64"],
                  ["base64"] * 4):
        part = encoded(SECRET, *steps)
        base, added = find_secrets(f"é see {part} end")
        assert base == []
        assert [s[:3] for s in added] == [(6, 0, 6 + len(part))], steps


def test_base64_wrapped_over_lines_is_one_part():
    filler = " ".join(str(i * i) for i in range(90))
    for data in (gzip.compress(f"{filler} {SECRET} {filler}".encode()), f"{filler[:40]} {SECRET} {filler}".encode(),
                 f"{filler[:50]}\n{SECRET}".encode()):
        for width, line_end in ((64, "\n"), (76, "\r\n"), (61, "\n  ")):
            plain = base64.b64encode(data).decode()
            part = line_end.join(plain[i:i + width] for i in range(0, len(plain), width))
            for before, after in (("see ", " end"), ("-----BEGIN CERTIFICATE-----\n", "\n-----END CERTIFICATE-----")):
                added = find_secrets(before + part + after)[1]
                assert [s[1] for s in added] == [0], (width, before)
                assert added[0][0] == len(before) and added[0][2] >= len(before + part)


def test_compressed_layers_are_read_to_their_end():
    for pack in (gzip.compress, bz2.compress, lzma.compress):
        # the first cut falls inside a character
        part = base64.b64encode(pack(("a" + "é" * (9 << 20) + " " + SECRET).encode())).decode()
        assert [s[:3] for s in find_secrets(f"see {part}")[1]] == [(4, 0, 4 + len(part))]


def test_all_joined_streams_are_read():
    for pack in (gzip.compress, bz2.compress, lzma.compress):
        part = base64.b64encode(pack(b"first part of the log") + pack(f" and {SECRET}".encode())).decode()
        assert [s[:3] for s in find_secrets(f"see {part}")[1]] == [(4, 0, 4 + len(part))]


def test_parts_of_urls_are_read_apart():
    coded = quote(SECRET)
    assert [s[1] for s in find_secrets(f"see caf%E9?{coded.replace('=', '%3D')}")[1]] == [0]
    part = base64.urlsafe_b64encode(SECRET.encode()).decode().rstrip("=")
    before = "https://example.org/some/path/callback/"
    assert [s[:3] for s in find_secrets(before + part)[1]] == [(len(before), 0, len(before + part))]


def test_long_and_hostile_texts_end():
    for text in ("a" * 200_000, "%41" * 50_000, "%25" * 20_000 + "41", "\\u0041" * 20_000, "QUFB" * 50_000):
        find_secrets(text)


def test_rows(make_docs):
    docs = make_docs([(1, SECRET), (1, SECRET), (2, None), (3, ""), (None, "no secrets")])
    found = sorted((r.doc_id or 0, len(r.spans)) for r in secret_spans(docs).collect())
    assert found == [(0, 0), (1, 1), (1, 1), (2, 0), (3, 0)]
    assert secret_spans(docs.limit(0)).count() == 0
