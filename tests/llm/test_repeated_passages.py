"""Removal of repeated passages against a search of every string of the wanted length."""

import hashlib
import random
from collections import Counter

import pytest

from tickwatch.llm import repeated_passages
from tickwatch.llm.repeated_passages import PassageRules, remove_repeats


def expected(texts, length):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if count[d[i:i + length]] > 1:
                gone.update(range(i, i + length))
        spans = sum(i - 1 not in gone for i in gone)
        kept = bytes(b for i, b in enumerate(d) if i not in gone)
        out.append((len(d), len(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def check(make_docs, texts, length):
    found = remove_repeats(make_docs(list(enumerate(texts))), PassageRules(length)).collect()
    got = {r.row.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found}
    assert [got[i] for i in range(len(texts))] == expected(texts, length)


@pytest.mark.parametrize("large_group", [10_000, 5])
def test_equals_search_of_all_strings(make_docs, monkeypatch, large_group):
    monkeypatch.setattr(repeated_passages, "LARGE_GROUP", large_group)
    pick = random.Random(5)

    def words(n):
        return "".join(pick.choice("abcdeé ") for _ in range(n))

    passages = [words(n) for n in (25, 49, 50, 51, 57, 70, 200)]
    texts = [words(pick.randrange(90)) + pick.choice(passages) + words(pick.randrange(90))
             + pick.choice(passages)[pick.randrange(9):] + words(3) for _ in range(120)]
    texts += [None, "", "é", "a" * 300, "ab" * 150, "a" * 49, "a" * 50, texts[0], texts[0], words(400) * 2]
    edited = list(words(600))
    for at in (60, 170, 290, 420):
        texts.append("".join(edited))
        edited[at] = "X"
    check(make_docs, texts, 50)


def test_length_of_the_query_and_tasks_that_share_a_passage(spark, make_docs):
    pick = random.Random(6)

    def words(n):
        return "".join(pick.choice("abcdefgh \n") for _ in range(n))

    common = words(431)
    check(make_docs, [words(pick.randrange(500)) + common[pick.randrange(40):] + words(30) for _ in range(60)], 400)


def test_no_documents(make_docs):
    assert remove_repeats(make_docs([(1, "a")]).where("doc_id = 2")).count() == 0


def test_repeated_rows_and_missing_ids_are_copies(make_docs):
    text = "".join(random.Random(7).choice("abcdefgh ") for _ in range(60))
    rows = remove_repeats(make_docs([(None, text), (1, text), (1, text), (None, text + "z")]), PassageRules(50))
    assert sorted((r.n_bytes, r.n_removed) for r in rows.collect()) == [(60, 60)] * 3 + [(61, 60)]
