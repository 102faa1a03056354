from collections import Counter

import pytest

from tickwatch.llm.mixing import MixRules, mix, mixed_corpus


@pytest.fixture(scope="module")
def docs(make_docs):
    sizes = {"big": 6000, "middle": 1500, "small": 1000, None: 900}
    rows = [("en", s) for s, n in sizes.items() for _ in range(n)]
    return make_docs([(i, f"text number {i} here", *r) for i, r in enumerate(rows)]).cache()


def test_every_document_is_used_within_the_pass_limit(docs):
    rows = mix(docs, MixRules(max_passes=3.0)).select("row.*", "tokens", "pass", "position", "weight").collect()
    uses = Counter(r.doc_id for r in rows)
    assert set(uses) == set(range(9400)) and max(uses.values()) <= 3
    total = sum(r.tokens for r in rows)
    weights = {r.source: r.weight for r in rows}
    assert sum(weights.values()) == pytest.approx(1)
    for source, weight in weights.items():
        own = [r for r in rows if r.source == source]
        assert sum(r.tokens for r in own) / total == pytest.approx(weight, rel=0.02)
        # the weights hold in every part of the mix, not only over all of it
        assert sum(r.position < 0.5 for r in own) / len(own) == pytest.approx(0.5, abs=0.03)


def test_budget_and_entropy(docs):
    assert mix(docs, MixRules(budget=8000)).groupBy().sum("tokens").first()[0] == pytest.approx(8000, rel=0.05)
    natural = {r.source: r.weight for r in mix(docs, MixRules(entropy=0.1)).select("row.source", "weight").distinct().collect()}
    assert natural["big"] == pytest.approx(6000 / 9400)


def test_odd_rows(make_docs):
    docs = make_docs([(1, None), (1, None), (2, ""), (3, "a b", "en", None)])
    mixed = mixed_corpus(docs)
    assert mixed.columns == [*docs.columns, "mix_pass", "mix_position", "mix_weight"]
    assert {r.doc_id for r in mixed.collect()} == {1, 2, 3}
    assert mixed_corpus(docs.limit(0)).count() == 0


def test_a_tiny_document_beside_a_huge_one_is_used(make_docs):
    docs = make_docs([(1, "a " * 2_100_000), (2, "")]).cache()
    for seed in range(4):  # in some of these orders the tiny document comes last
        assert {r.doc_id for r in mix(docs, MixRules(seed=seed)).select("row.doc_id").collect()} == {1, 2}
