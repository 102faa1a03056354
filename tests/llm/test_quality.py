import random
import re
from collections import Counter

from tickwatch.llm.quality import judge, keep_good

WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    words = re.findall(WORD, text or "")
    windows = list(zip(words, words[1:], words[2:]))
    often, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeilnorst") for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_counts_match_a_plain_reading(make_docs):
    texts = [None, "", " \n\t", "one", "a b c a b c", "a b c d a b c", "x\nx\n\ny\nx", "a\x0bb é#*$ <b>&|",
             "same " * 500, prose(1, 3000) + "\n" + prose(1, 40), "a b c"]
    rows = judge(make_docs(list(enumerate(texts)))).select("row.doc_id", "m.*").collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(texts[r.doc_id])


def test_thresholds_follow_the_group(make_docs):
    rows = [(i, prose(i), "en", "web") for i in range(300)]
    # a source whose usual style has many symbols keeps them; elsewhere they stand out
    rows += [(1000 + i, " ".join(w + "|" * (i % 3) for w in prose(i).split()), "en", "tables") for i in range(300)]
    rows += [(5000, " ".join(w + "||" for w in prose(7).split()), "en", "web"), (5001, prose(8).upper(), "en", "web"),
             (5002, prose(9), None, None), (5003, "too short", "en", "web"), (5004, "all the same " * 60, "en", "web")]
    kept = {r.doc_id for r in keep_good(make_docs(rows)).collect()}
    assert kept == {r[0] for r in rows} - {5000, 5001, 5003, 5004}


def test_rows_and_columns_stay_as_they_are(make_docs):
    docs = make_docs([(1, prose(1)), (1, prose(1)), (None, prose(2))])
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.collect()))
    assert keep_good(docs.limit(0)).count() == 0
