import random

from tickwatch.llm.near_duplicates import JaccardRules, keep_one_per_class, near_duplicate_classes


def runs(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else {()}


def varied_texts():
    """Texts with exact copies, near copies at many distances, and texts that share a passage."""
    rng = random.Random(5)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(4)) for _ in range(5000)]
    texts = []
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([12, 60, 300]))]
        texts.append(" ".join(base))
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 5, 20])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    shared = " ".join(rng.choice(words) for _ in range(60))
    texts += [shared + " " + " ".join(rng.choice(words) for _ in range(90)) for _ in range(10)]
    return texts + [None, "", "", "two words", "two words", "two other", "a b c d e"]


def brute_force(texts):
    sets = [runs(t) for t in texts]
    top, links = list(range(len(texts))), [0] * len(texts)

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            same = (texts[i] or "") == (texts[j] or "")
            both = len(sets[i] & sets[j])
            if same or ((texts[i] or "") and (texts[j] or "") and both * 1.8 >= 0.8 * (len(sets[i]) + len(sets[j])) - 1e-9):
                links[i] += 1
                links[j] += 1
                a, b = sorted((find(i), find(j)))
                top[b] = a
    return {i: (find(i), links[i]) for i in range(len(texts))}


def test_classes_and_links_match_all_pairs(make_docs):
    texts = varied_texts()
    docs = make_docs(list(enumerate(texts)))
    expected = brute_force(texts)
    # whole buckets, and buckets cut into small blocks by documents and by n-grams
    for rules in (JaccardRules(), JaccardRules(block=3), JaccardRules(block_grams=100)):
        found = near_duplicate_classes(docs, rules).collect()
        assert {r.doc_id: (r.class_id, r.n_links) for r in found} == expected


def test_one_document_of_each_class_stays(make_docs):
    text = " ".join(f"w{i}" for i in range(100))
    docs = make_docs([(3, text), (2, text), (2, text), (1, text + " end"), (4, "something else entirely"), (None, text)])
    kept = keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4]
    assert keep_one_per_class(docs.limit(0)).count() == 0


def test_bands_reach_the_recall():
    for recall in (0.9, 0.99, 0.9999):
        bands, rows = JaccardRules(recall=recall).bands()
        assert 1 - (1 - 0.8 ** rows) ** bands >= recall
