import random
import time

from tickwatch.llm.decontaminate import LeakRules, drop_leaked, leaked_items


def sentence(rng, n):
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 6))) for _ in range(n)).capitalize() + "."


def test_leaks_are_found_and_clean_documents_left(spark, make_docs):
    rng = random.Random(3)
    items = [(i, sentence(rng, rng.choice([9, 20])) + " " + sentence(rng, rng.choice([6, 70]))) for i in range(60)]
    items += [(100, None), (101, ""), (102, "Short one.")]
    clean = [(i, sentence(rng, rng.choice([5, 50, 400]))) for i in range(100)]
    leaked = [(200 + i, sentence(rng, rng.choice([0, 37, 300])) + "\n" + items[i][1].upper().replace(" ", ", ")
               + sentence(rng, 40)) for i in range(60)]
    half = [(300, items[0][1].split(". ")[0] + " " + sentence(rng, 80))]  # the question without its answer
    docs = make_docs(clean + leaked + half + [(400, None), (401, ""), (None, items[5][1])])
    tests = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted([(200 + i, i) for i in range(60)] + [(-1, 5)])
    for rules in (LeakRules(), LeakRules(index_items=20)):  # one index, and several
        found = leaked_items(docs, tests, rules).collect()
        assert sorted((-1 if r.doc_id is None else r.doc_id, r.item_id) for r in found) == expected
    kept = drop_leaked(docs, tests)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, _ in clean] + [300, 400, 401]
    assert drop_leaked(docs, tests.limit(0)).count() == docs.count()
    assert drop_leaked(docs.limit(0), tests).count() == 0


def test_a_copy_of_the_whole_benchmark_is_checked_in_seconds(spark, make_docs):
    rng = random.Random(4)
    items = [(i, sentence(rng, 12) + " " + sentence(rng, 8)) for i in range(3000)]
    docs = make_docs([(1, "\n".join(t for _, t in items))])
    begin = time.perf_counter()
    found = leaked_items(docs, spark.createDataFrame(items, "item_id long, text string"), LeakRules(index_items=400)).collect()
    assert {r.item_id for r in found} == set(range(3000))
    assert time.perf_counter() - begin < 90
