"""Training documents that contain items of a test set.

The test items form an inverted index with BM25 weights. Every passage of every document
queries it, and all items that score above a threshold are retrieved. As in block-max WAND,
the highest weight a word has in a block of items bounds what a passage can score there, and
only blocks whose bound reaches the threshold are scored. A retrieved item counts as leaked
when runs of its question and of its answer stand in the document.

A score is the share of the item's own BM25 weight that the passage covers, from 0 to 1, so
one threshold suits short and long items. Items are indexed in pieces of at most 64 words,
and passages of 96 words start every 32 words, so some passage holds each piece whole.

Words are compared in lower case without punctuation. Where an item has no separate answer,
its last sentence (or the second half of a single sentence) is taken as the answer.

Defined results: null and empty texts match nothing, on either side. Repeated documents and
repeated items are each reported. An empty test set leaves every document clean.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.shared import read_table, row_of, save_table
from tickwatch.llm.tokens import ngram_hashes, row_groups, text_bytes, word_hashes

PUNCTUATION = np.array([chr(b).isascii() and not chr(b).isalnum() for b in range(256)])
MATCHES = ("doc_id long, copy binary, item_id long, score double, question_overlap double, "
           "answer_overlap double")


PARTS_A_SCAN = 8  # indexes sent to the tasks together


@dataclass(frozen=True)
class LeakRules:
    score: float = 0.6
    question: float = 0.5  # least share of the question's word runs found in the document
    answer: float = 0.5
    run: int = 5
    piece: int = 64
    step: int = 32
    k1: float = 1.2
    b: float = 0.75
    index_items: int = 5000  # items indexed at a time; more take further scans
    index_chars: int = 1 << 24


def split_item(text: str) -> tuple[str, str]:
    """Question and answer of an item that has them in one text."""
    parts = re.findall(r"[^.!?\n]+[.!?\n]*", text.strip())
    parts = [p for p in parts if re.search(r"\w", p)]
    if len(parts) > 1:
        return "".join(parts[:-1]), parts[-1]
    words = text.split()
    return " ".join(words[:len(words) // 2]), " ".join(words[len(words) // 2:])


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lowered = pc.utf8_lower(column.cast(pa.large_string()).fill_null(""))
    words, _, owner = word_hashes(*text_bytes(lowered), PUNCTUATION)
    return words, owner


def _runs(words: np.ndarray, n: int) -> np.ndarray:
    return np.unique(ngram_hashes(words, np.zeros(len(words), np.int64), n)[0])


class ItemIndex:
    """Inverted index of some items, with the best weight of every word in each block."""

    def __init__(self, items: list[tuple[int, str, str]], counts: dict[int, int], total: int,
                 mean: float, rules: LeakRules) -> None:
        self.ids = [i for i, _, _ in items]
        self.parts = []
        pieces: list[tuple[int, np.ndarray]] = []
        for at, (_, question, answer) in enumerate(items):
            q, a = (_words(pa.array([t]))[0] for t in (question, answer))
            self.parts.append([(min(rules.run, len(w)), _runs(w, min(rules.run, len(w))))
                               if len(w) else None for w in (q, a)])
            words = np.concatenate([q, a])
            cuts = range(0, len(words), rules.piece)
            pieces += [(at, words[c:c + rules.piece]) for c in cuts]
        pieces.sort(key=lambda p: len(p[1]))
        self.item = np.array([at for at, _ in pieces], dtype=np.int64)
        word, piece, weight = [], [], []
        for n, (_, words) in enumerate(pieces):
            found, tf = np.unique(words, return_counts=True)
            df = np.array([counts[w] for w in found.tolist()], dtype=np.float64)
            norm = rules.k1 * (1 - rules.b + rules.b * len(words) / max(mean, 1))
            score = np.log1p((total - df + 0.5) / (df + 0.5)) * tf * (rules.k1 + 1) / (tf + norm)
            word.append(found)
            piece.append(np.full(len(found), n))
            weight.append(score / score.sum())
        word = np.concatenate(word) if word else np.empty(0, np.uint64)
        piece = np.concatenate(piece) if piece else np.empty(0, np.int64)
        weight = np.concatenate(weight) if weight else np.empty(0)
        self.vocabulary, term = np.unique(word, return_inverse=True)
        order = np.lexsort((piece, term))
        self.piece, self.weight = piece[order], weight[order]
        self.start = np.searchsorted(term[order], np.arange(len(self.vocabulary) + 1))
        self.block = math.ceil(len(pieces) / 64) or 1
        self.best = np.zeros((len(self.vocabulary), math.ceil(len(pieces) / self.block)), np.float32)
        np.maximum.at(self.best, (term, piece // self.block), weight.astype(np.float32))
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[self.vocabulary >> np.uint64(44)] = True

    def terms(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of indexed words and their term numbers."""
        place = np.flatnonzero(self.seen[words >> np.uint64(44)])
        term = np.searchsorted(self.vocabulary, words[place])
        known = term < len(self.vocabulary)
        known[known] = self.vocabulary[term[known]] == words[place[known]]
        return place[known], term[known]


def _retrieve(index: ItemIndex, words: np.ndarray, owner: np.ndarray,
              rules: LeakRules) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, piece and score of every piece that a passage of the row scores high enough."""
    none = np.empty(0, np.int64)
    place, term = index.terms(words)
    if len(place) == 0:
        return none, none, np.empty(0)
    # segments of `step` words; a passage is a segment and the ones after it in the same row
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    length = np.diff(first, append=len(owner))
    segments = -(-length // rules.step)
    base = np.concatenate([[0], np.cumsum(segments)])
    which = np.repeat(np.arange(len(first)), length)[place]
    segment = base[which] + (place - first[which]) // rules.step
    pair = np.unique(segment * len(index.vocabulary) + term)
    segment, term = np.divmod(pair, len(index.vocabulary))
    bound = np.zeros((base[-1] + 2, index.best.shape[1]), dtype=np.float32)
    starts = np.flatnonzero(np.diff(segment, prepend=-1))
    bound[segment[starts]] = np.add.reduceat(index.best[term], starts, axis=0)
    doc = np.repeat(np.arange(len(first)), segments)
    parts = rules.piece // rules.step + 1
    total = bound[:-2].copy()
    for k in range(1, parts):
        same = np.flatnonzero(doc[k:] == doc[:len(doc) - k])
        total[same] += bound[same + k]
    passage, block = np.nonzero(total >= rules.score - 1e-4)
    if len(passage) == 0:
        return none, none, np.empty(0)
    # exact scores of the blocks that can reach the threshold
    asked = np.unique(passage)
    allowed = np.zeros((len(asked), index.best.shape[1]), dtype=bool)
    allowed[np.searchsorted(asked, passage), block] = True
    edges = np.searchsorted(segment, np.arange(base[-1] + 1))
    query, terms = [], []
    for k in range(parts):
        there = asked + k
        inside = there < len(doc)
        inside[inside] = doc[there[inside]] == doc[asked[inside]]
        numbers = np.flatnonzero(inside)
        low, count = edges[there[inside]], edges[there[inside] + 1] - edges[there[inside]]
        query.append(np.repeat(numbers, count))
        terms.append(term[_ranges(low, count)])
    pair = np.unique(np.concatenate(query) * len(index.vocabulary) + np.concatenate(terms))
    query, term = np.divmod(pair, len(index.vocabulary))
    low, count = index.start[term], index.start[term + 1] - index.start[term]
    posting = _ranges(low, count)
    query, piece = np.repeat(query, count), index.piece[posting]
    wanted = allowed[query, piece // index.block]
    pair, inverse = np.unique(query[wanted] * len(index.item) + piece[wanted], return_inverse=True)
    score = np.bincount(inverse, index.weight[posting[wanted]], minlength=len(pair))
    high = score >= rules.score
    query, piece = np.divmod(pair[high], len(index.item))
    return owner[first[doc[asked[query]]]], piece, score[high]


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start, start + 1, ... count numbers for each start, in one array."""
    shift = np.repeat(start - np.concatenate([[0], np.cumsum(count)[:-1]]), count)
    return np.arange(len(shift)) + shift


def _share(wanted: np.ndarray, held: np.ndarray) -> float:
    """Share of the wanted runs among those held, which are sorted."""
    if len(held) == 0:
        return 0.0
    return float((held[np.minimum(np.searchsorted(held, wanted), len(held) - 1)] == wanted).mean())


def _scan(shared, rules: LeakRules):
    """Arrow batches of (doc_id, copy, text) to one row per document and leaked item."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part in row_groups(batch, "text"):
                words, owner = _words(part.column("text"))
                held: dict[int, np.ndarray] = {}  # the word runs of one row, by their length
                last = None
                for index in shared.value:
                    rows, pieces, scores = _retrieve(index, words, owner, rules)
                    best: dict[tuple[int, int], float] = {}
                    for row, item, score in zip(rows.tolist(), index.item[pieces].tolist(), scores.tolist()):
                        best[row, item] = max(score, best.get((row, item), 0.0))
                    for (row, item), score in sorted(best.items()):
                        if row != last:
                            held, last = {}, row
                            own = words[np.searchsorted(owner, row):np.searchsorted(owner, row, "right")]
                        for size in {x[0] for x in index.parts[item] if x} - held.keys():
                            held[size] = _runs(own, size)
                        overlap = [1.0 if x is None else _share(x[1], held[x[0]]) for x in index.parts[item]]
                        if overlap[0] >= rules.question and overlap[1] >= rules.answer:
                            found.append((part.column("doc_id")[row].as_py(), part.column("copy")[row].as_py(),
                                          index.ids[item], score, *overlap))
            kinds = [pa.int64(), pa.binary(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
            names = ["doc_id", "copy", "item_id", "score", "question_overlap", "answer_overlap"]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)], names)

    return scan


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of every item, with the item's length."""
    for batch in batches:
        words, owner = _words(batch.column("text"))
        length = np.bincount(owner, minlength=batch.num_rows)
        pair = np.unique(np.stack([owner, words.view(np.int64)]), axis=1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("part").take(pa.array(pair[0])), pa.array(pair[1]), pa.array(length[pair[0]])],
            ["part", "word", "length"])


def leaked_items(docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()) -> DataFrame:
    """doc_id, copy (digest of the text), item_id, score and overlaps of every leak.

    docs has doc_id and text; items has item_id and text, or item_id, question and answer.
    Items are indexed in parts of bounded size. A scan of the documents takes several parts, whose
    size together is bounded too; word counts cover all items.
    """
    spark = docs.sparkSession
    if "answer" not in items.columns:
        cut = F.udf(split_item, "struct<question:string,answer:string>", useArrow=False)
        items = items.where(F.length("text") > 0).select("item_id", cut("text").alias("t")).select(
            "item_id", "t.question", "t.answer")
    size = F.length("question") + F.length("answer")
    total = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    parts = max(math.ceil(total[0] / rules.index_items), math.ceil(total[1] / rules.index_chars), 1)
    items = save_table(items.select("item_id", "question", "answer", F.pmod(
        F.xxhash64("item_id", "question"), F.lit(parts)).cast("int").alias("part")), "test-items")
    words = save_table(items.select("part", F.concat_ws("\n", "question", "answer").alias("text"))
                       .mapInArrow(_item_words, "part int, word long, length long"), "test-words")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("items"))
    mean = words.agg(F.avg("length")).first()[0] or 1.0
    texts = docs.select(docs["doc_id"], F.unhex(F.md5(docs["text"])).alias("copy"), docs["text"])
    found, indexes = [], []
    for part in range(parts):
        own = [(r.item_id, r.question or "", r.answer or "")
               for r in items.where(F.col("part") == part).collect()]
        known = words.where(F.col("part") == part).select("word").distinct().join(counts, "word")
        heard = {r.word % (1 << 64): r["items"] for r in known.collect()}
        indexes.append(ItemIndex(own, heard, total[0], mean, rules))
        if len(indexes) == PARTS_A_SCAN or part == parts - 1:
            found.append(texts.mapInArrow(_scan(spark.sparkContext.broadcast(indexes), rules), MATCHES))
            indexes = []
    result = found[0]
    for more in found[1:]:
        result = result.unionAll(more)
    return result


def drop_leaked(docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()) -> DataFrame:
    """docs without those that contain a test item."""
    leaked = save_table(leaked_items(docs, items, rules).select("copy").distinct(), "leaked")
    rows = docs.select(F.unhex(F.md5(docs["text"])).alias("key"), row_of(docs))
    return rows.join(leaked, rows["key"] == leaked["copy"], "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document that contains a benchmark item, with the item."""
    return leaked_items(read_table(spark, data_dir, "documents"),
                        read_table(spark, data_dir, "benchmark")).drop("copy")
