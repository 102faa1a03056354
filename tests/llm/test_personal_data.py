import re

from tickwatch.llm import personal_data
from tickwatch.llm.personal_data import KINDS, personal_data_spans, redact

# All personal data here is made up for the tests.
PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = [int(d) for d in value if d.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text):
    return sorted((m.start(), KINDS.index(k), m.end()) for k, p in PATTERNS.items()
                  for m in re.finditer(p, text or "") if valid(k, m[0]))


def test_base_spans_match_a_plain_reading(make_docs):
    texts = [None, "", "a@b.c_d@e.f x@y.z@q.r", "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.4 1.2.3",
             "ééé+1 (555) 123-4567 4111111111111111 é 4111-1111-1111-1111", "9" * 5000, "a" * 20000 + "@b.c",
             "1." * 3000, "+1" + "(." * 3000, "x 4111111111111111 \U0001f600 " * 600, "+12345678901 +123 +1-2-3-4-5-6-7-8-9-0"]
    for row in personal_data_spans(make_docs(list(enumerate(texts))), carry=["doc_id"]).collect():
        assert [tuple(s) for s in row.base] == plain_spans(texts[row.row.doc_id])
        assert set(row.base) <= set(row.spans)


def test_trees_add_a_card_hidden_in_a_longer_number(make_docs):
    rows = [(i, f"word {w} pay 4111111111111111 now") for i, w in enumerate("abcdefghij" * 12)]
    rows += [(200 + i, f"order {1000000000000000 + 10 * i + (i % 7 == 0)} of item {w}") for i, w in enumerate("klmnopqrst" * 12)]
    rows.append((999, "call 1234567 4111111111111111 today"))
    found = {r.row.doc_id: r for r in personal_data_spans(make_docs(rows), carry=["doc_id"]).collect()}
    assert found[999].base == []
    assert [tuple(s) for s in found[999].spans] == [(13, 2, 29)]
    assert all(r.spans == r.base for i, r in found.items() if i < 999)


def test_common_national_numbers_and_written_out_addresses_are_found(make_docs):
    national = ["555-123-4567", "(555) 123-4567", "555 123 4567"]
    written = ["joe [at] host [dot] com", "joe.b(at)host.com", "joe at host dot com", "joe @ host.com"]
    rows = [(i, f"We are {w} here. Look at example.com at noon. Order 555-987-{1000 + i} came.")
            for i, w in enumerate((national + written) * 30)]
    with_base = [(1000 + i, f"We are a{i}@b.com or +1 (555) 123-{1000 + i} here") for i in range(10)]
    for docs in (rows, rows + with_base, [(i, t.split(" Look")[0]) for i, t in rows]):
        for row in personal_data_spans(make_docs(docs)).collect():
            text = row.row.text
            if row.row.doc_id < 1000:
                assert [text[s.start:s.end] for s in row.spans] == [text[7:text.index(" here")]]
            else:
                assert row.spans == row.base and len(row.base) == 2


def test_redaction_writes_the_kind_and_leaves_the_rest(make_docs):
    docs = make_docs([(1, "é a.b@c.de, +1 (555) 123-4567!"), (2, "nothing here"), (None, None), (3, "")])
    clean = redact(docs)
    assert clean.columns == docs.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in clean.collect()} == {
        1: ("é [EMAIL], [PHONE]!", 19), 2: ("nothing here", 1), None: (None, 1), 3: ("", 1)}
    assert redact(docs.limit(0)).count() == 0


CONTACTS = ["call me on 555-123-4567", "Phone: (555) 123-4567", "Tel 555.123.4567", "seen at 10[.]0[.]0[.]7",
            "from 2001:db8:0:0:0:0:2:1"]


def test_contacts_are_found_whatever_else_the_corpus_holds(make_docs):
    """All numbers are made up. Those after a word for goods look like contacts and are none."""
    for others in (0, 9, 60):
        rows = list(enumerate(CONTACTS)) + [(100 + i, f"order 555-{i + 100}-4567") for i in range(others)]
        rows += [(900 + i, f"Reach us: +1 555-{i + 200}-4567") for i in range(others)]
        found = {r.row.doc_id: len(r.spans) for r in personal_data_spans(make_docs(rows)).collect()}
        assert [found[i] for i in range(len(CONTACTS))] == [1] * len(CONTACTS), others
        assert {found[100 + i] for i in range(others)} <= {0}


def test_trees_and_thresholds_come_from_every_labelled_number(make_docs, monkeypatch):
    """More labelled numbers, all made up, than a sample of 50,000 would hold."""
    learned = []
    fit = personal_data._fit_score
    monkeypatch.setattr(personal_data, "_fit_score", lambda examples, rules: (
        learned.append(examples.groupBy().sum("n").first()[0]), fit(examples, rules))[1])
    text = " ".join(f"call 555-{100 + i}-4567, order 555-{100 + i}-7654." for i in range(300))
    personal_data_spans(make_docs([(i, f"{i} {text}") for i in range(100)]))
    assert learned[0] + learned[1] == learned[2] == 60_000


def test_redaction_learns_from_every_labelled_number(make_docs, monkeypatch):
    """Made-up numbers of goods and phones; the stored examples hold each of them."""
    counted = []
    examples = personal_data.labelled_examples
    monkeypatch.setattr(personal_data, "labelled_examples", lambda found: (
        counted.append(examples(found).groupBy().sum("n").first()[0]), examples(found))[1])
    text = " ".join(f"call 555-{100 + i}-4567, order 555-{100 + i}-7654." for i in range(300))
    clean = redact(make_docs([(i, f"{i} {text}") for i in range(100)]))
    assert counted == [60_000]
    assert clean.where("text LIKE '%call 555%' OR text NOT LIKE '%order 555%'").count() == 0
