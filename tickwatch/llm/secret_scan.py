"""Secrets in documents, also inside encoded or compressed layers.

Three patterns find secrets in the text itself: assignments to names such as token, cloud
access keys, and long hexadecimal strings. Then every URL-encoded, Unicode-escaped, base64
or compressed part is unwrapped and put on a worklist, and each unwrapped layer is scanned
and unwrapped in the same way. A layer seen before in the document is not taken up again,
so the work ends also where layers lead back to each other. A secret found in a layer is
reported at the place of the outermost encoded part. Base64 that is wrapped over lines is one
part.

Spans count characters (code points), end exclusive. Defined results: a null or empty text
has no secrets, and repeated rows get the same spans. Compressed data is unpacked to its end in
pieces of 8 MB, each read together with the one before, so memory stays bounded. A secret or
encoded part of up to 8 MB is whole in one of these readings.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import codecs
import hashlib
import lzma
import re
import zlib
from collections.abc import Iterator
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.shared import read_table

KINDS = ("assign", "access", "hex")
NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
ASSIGN = re.compile(r"(?ai:(?:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
                    r"([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
URL_PART = re.compile(r"(?<![!-$&-~])[!-$&-~]*(?:%[0-9A-Fa-f]{2}[!-$&-~]*)+")
UNICODE_PART = re.compile(r"(?<![!-\[\]-~])[!-\[\]-~]*(?:\\(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2})[!-\[\]-~]*)+")
ESCAPE = re.compile(r"\\(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))")
BASE64_PART = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
BASE64_STEP = re.compile(r"[A-Za-z0-9+_-]{16,}={0,2}")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
BASE64_LINES = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]+(?:[\x20\t]*\r?\n[\x20\t]*[A-Za-z0-9+/_-]+)+={0,2}")
PIECE = 1 << 23
SPANS = "array<struct<start:bigint,kind:int,end:bigint,layer:string>>"
Span = tuple[int, int, int]


def scan_layer(text: str) -> list[Span]:
    """Start, kind and end of the secrets that stand in text as it is."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return found


def _is_readable(text: str) -> bool:
    odd = sum(not (c.isprintable() or c in "\t\r\n") for c in text)
    return text != "" and odd * 20 <= len(text)


def _readable(data: bytes) -> str | None:
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return None
    return text if _is_readable(text) else None


def _stream_of(data: bytes):
    """A decompressor for gzip, zlib, bzip2 or xz data, if it begins like one of them."""
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
        return zlib.decompressobj(47)
    if data[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    return lzma.LZMADecompressor(memlimit=1 << 29) if data[:6] == b"\xfd7zXZ\x00" else None


def _unpack(data: bytes) -> Iterator[bytes]:
    """Contents of all compressed streams that follow each other in data, in pieces, as far as they can be read."""
    try:
        while packed := _stream_of(data):
            if hasattr(packed, "unconsumed_tail"):
                while data and not packed.eof:
                    yield packed.decompress(data, PIECE)
                    data = packed.unconsumed_tail
                yield packed.flush()
            else:
                yield packed.decompress(data, PIECE)
                while not packed.eof and not packed.needs_input:
                    yield packed.decompress(b"", PIECE)
            data = packed.unused_data
    except (zlib.error, lzma.LZMAError, OSError, EOFError, ValueError):
        return


def _contents(data: bytes) -> Iterator[tuple[str, str]]:
    """Encoding and text of decoded base64: compressed data in overlapping pieces, or plain text."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    packed, before = False, ""
    for piece in _unpack(data):
        if not piece:
            continue
        packed = True
        try:
            text = decoder.decode(piece)
        except UnicodeDecodeError:  # not text here, but it may be further on
            decoder.reset()
            before = ""
            continue
        if _is_readable(before + text):
            yield "compressed", before + text
        elif before and _is_readable(text):
            yield "compressed", text
        before = text
    if not packed and (plain := _readable(data)) is not None:
        yield "base64", plain


def _base64(part: str) -> bytes | None:
    plain = "".join(part.split()).rstrip("=").translate({45: 43, 95: 47})
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4))
    except binascii.Error:
        return None


def _wrapped(text: str) -> Iterator[tuple[int, int, bytes]]:
    """Start, end and contents of base64 wrapped over lines of one width, the last one shorter.

    The first line may be shorter or longer, after a name or mark. Words on the lines before and
    after look like base64 too, so the block is also tried without them.
    """
    for m in BASE64_LINES.finditer(text):
        lines = [(x.start(), x.end()) for x in BASE64_LINE.finditer(text, m.start(), m.end())]
        width = [end - start for start, end in lines]
        i = 0
        while i < len(lines):
            j = i + 1
            while j < len(lines) and width[j] == width[i]:
                j += 1
            tail = j + 1 if j < len(lines) and width[j] < width[i] else j
            tried = dict.fromkeys((a, b) for a in (max(i - 1, 0), i) for b in (tail, j) if b - a > 1)
            for a, b in tried if width[i] >= 16 else ():
                start, end = lines[a][0], lines[b - 1][1]
                data = _base64(text[start:end])
                if data is not None and next(_contents(data), None) is not None:
                    yield start, end, data
                    j = b
                    break
            i = j


def unwrapped(text: str) -> Iterator[tuple[int, int, Iterator[tuple[str, str]]]]:
    """Start and end of the encoded parts of text, with their encoding and contents."""
    if "%" in text:
        for m in URL_PART.finditer(text):
            data = unquote_to_bytes(m[0])
            inner = _readable(data) or data.decode("latin-1")  # older pages escape single bytes
            if _is_readable(inner):
                yield m.start(), m.end(), iter([("url", inner)])
    if "\\" in text:
        for m in UNICODE_PART.finditer(text):
            inner = ESCAPE.sub(lambda e: chr(int(e[1] or e[2], 16)), m[0])
            inner = inner.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
            yield m.start(), m.end(), iter([("unicode", inner)])
    parts = [(m.start(), m.end()) for m in BASE64_PART.finditer(text)]
    if parts and "\n" in text:
        for start, end, data in _wrapped(text):
            yield start, end, _contents(data)
    for start, end in parts:
        data = _base64(text[start:end])
        if data is not None:
            yield start, end, _contents(data)
        if "/" in text[start:end]:  # it may also be the separator of a path
            for m in BASE64_STEP.finditer(text, start, end):
                step = _base64(m[0])
                if step is not None and m.span() != (start, end):
                    yield *m.span(), _contents(step)


def find_secrets(text: str) -> tuple[list[Span], list[tuple[int, int, int, str]]]:
    """Secrets in the text itself, and those in its layers with the encodings around them."""
    base = sorted(scan_layer(text))
    inner: dict[Span, str] = {}
    seen = {hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).digest()}
    # the longest part comes first, so that a secret is placed at all of its outer encoding
    work = [(*part, "") for part in sorted(unwrapped(text), key=lambda part: part[1] - part[0])]
    while work:
        start, end, contents, outer = work[-1]
        how, part = next(contents, (None, ""))
        if how is None:
            work.pop()
            continue
        mark = hashlib.blake2b(part.encode("utf-8", "surrogatepass") + b"%d" % start, digest_size=16).digest()
        if mark in seen:
            continue
        seen.add(mark)
        for _, kind, _ in scan_layer(part):
            inner.setdefault((start, kind, end), outer + how)
        work += [(start, end, deeper, f"{outer}{how}/") for _, _, deeper in unwrapped(part)]
    # lines of a wrapped part can be readable on their own; the whole part stands for them
    wrapped = [span for span in inner if "\n" in text[span[0]:span[2]]]
    for start, kind, end in wrapped:
        for span in [s for s in inner if s[1] == kind and start <= s[0] and s[2] <= end and s != (start, kind, end)]:
            del inner[span]
    own = {(kind, start, end) for start, kind, end in base}
    added = [(*span, how) for span, how in sorted(inner.items())
             if not any(k == span[1] and s < span[2] and span[0] < e for k, s, e in own)]
    return base, added


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("layer", pa.string())])
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            base, added = find_secrets(text.as_py() or "")
            rows.append([(*s, None) for s in base] + added)
        spans = pa.array([[dict(zip(("start", "kind", "end", "layer"), s)) for s in r] for r in rows],
                         pa.list_(span))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), spans], ["doc_id", "spans"])


def secret_spans(df: DataFrame) -> DataFrame:
    """doc_id and spans (start, kind, end, layer) of df's doc_id and text.

    layer names the encodings around a secret, outermost first; null is the text itself.
    """
    return df.select(df["doc_id"], df["text"]).mapInArrow(_scan, f"doc_id bigint, spans {SPANS}")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of secrets in every stored document."""
    found = secret_spans(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["layer"].isNull())
    names = F.array(*[F.lit(k) for k in KINDS])

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
                        F.sha2(text(base), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"),
                        (F.size("spans") - F.size(base)).cast("long").alias("n_in_layers"))
