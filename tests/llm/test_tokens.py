import numpy as np
import pyarrow as pa

from tickwatch.llm import tokens


def test_words_are_found_and_hashed_alike_in_any_piece(monkeypatch):
    texts = ["one two  one\n", None, "", " é\tone", "x" * 300 + " two", "two"]
    data, bounds = tokens.text_bytes(pa.array(texts))
    whole = tokens.word_hashes(data, bounds)
    monkeypatch.setattr(tokens, "PIECE", 7)
    pieces = tokens.word_hashes(data, bounds)
    for a, b in zip(whole, pieces):
        assert (a == b).all()
    words = [(i, w) for i, t in enumerate(texts) for w in (t or "").split()]
    assert whole[2].tolist() == [i for i, _ in words]
    by_word = {}
    for (_, w), h in zip(words, whole[0].tolist()):
        assert by_word.setdefault(w, h) == h
    assert len(set(by_word.values())) == len(by_word)


def test_short_rows_have_one_ngram():
    words = np.array([5, 6, 7, 8, 9, 5, 6], dtype=np.uint64)
    grams, rows = tokens.ngram_hashes(words, np.array([0, 0, 0, 0, 2, 3, 3]), 3)
    assert rows.tolist() == [0, 0, 2, 3]
    assert len(set(grams.tolist())) == 4
