"""Removes every passage that also stands anywhere else in the corpus, by sorting suffixes.

A byte goes if it lies in a string of ``length`` bytes that starts at another place too.
Sorting a suffix for every byte would shuffle the corpus hundreds of times over, so suffixes
are sampled: the text itself chooses an anchor in every string of that length, equal strings
choose alike, and the strings with one anchor form blocks of up to ``block`` starts. A block
is one suffix: its leading bytes, a digest of what all of its strings share, and a digest of
all it covers. Spark's sampled splitters deal the suffixes to tasks by leading bytes, each
task sorts its own, and neighbours are compared, also across the borders of tasks.

* Neighbours that agree in all they cover repeat whole, as the inside of copies does.
* Neighbours that agree only in what their strings share are told apart by the few bytes before
  and after it. Very large groups of these are sorted once more instead, start by start.
* All others are unique.

The cost follows the text, not the number of copies: equal suffixes are only compared with
their neighbours and may lie in many tasks.

Defined results: a null text counts as empty. Rows equal in id and text are copies of each
other. Rows without an id are treated like all others. Texts shorter than ``length`` bytes are
kept whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.llm.shared import read_table, row_of, save_table, small
from tickwatch.llm.tokens import mix, text_bytes

PIECE = 1 << 18  # starts worked on at a time
_PLACE_BITS = np.uint64(19)
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_SUFFIX = ["lead", "shared", "covered", "doc_a", "doc_b", "start", "starts", "width", "ahead"]
_EDGES = ["lead", "shared", "doc_a", "doc_b", "start", "width", "ahead"]
_WINDOW = ["lead", "digest_a", "digest_b", "doc_a", "doc_b", "start"]
LARGE_GROUP = 10_000  # most blocks with one shared part that a task compares at once
LARGE_GROUPS = 1_000_000  # most shared parts of larger groups that are sent to all tasks


@dataclass(frozen=True)
class PassageRules:
    length: int = 400  # bytes that have to repeat

    @property
    def block(self) -> int:
        return max(1, self.length * 4 // 25)

    @property
    def gram(self) -> int:
        return max(1, self.length // 25)


@lru_cache
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    tables = []
    for value in (base, pow(base, -1, 1 << 64)):
        table = np.full(size, value, dtype=np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


class _Digests:
    """64-bit digests of any part of a piece of text, each in constant time."""

    def __init__(self, data: np.ndarray, base: int):
        up, self.down = _powers(base, max(PIECE * 2, 1 << len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data + np.uint64(1)) * up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))


def _leading(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The first eight bytes from each place on, as numbers in the same order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)[at]
    return (np.ascontiguousarray(words).view(">u8").ravel().astype(np.uint64) ^ np.uint64(1 << 63)).view(np.int64)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = len(values)
    rows = np.full(-(-size // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    rows[:size] = values
    rows = rows.reshape(-1, width)
    to_end = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(to_end[:size - width + 1], from_start[width - 1:size])


def _pieces(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    for at in range(0, len(data) - length + 1, PIECE):
        yield at, data[at:at + PIECE + length - 1]


def _sampled(data: np.ndarray, rules: PassageRules) -> Iterator[tuple[np.ndarray, ...]]:
    """lead, shared, covered, start, starts, width and ahead of every block of one text.

    ahead is the distance from the first start to where the shared part begins.
    """
    length, block = rules.length, rules.block
    for at, part in _pieces(data, length):
        first, second = (_Digests(part, base) for base in _BASES)
        place = np.arange(len(part) - rules.gram + 1)
        grams = first.of(place, place + rules.gram)
        packed = (grams >> _PLACE_BITS << _PLACE_BITS) | place.astype(np.uint64)
        anchor = (_sliding_min(packed, length - rules.gram + 1) & np.uint64((1 << 19) - 1)).astype(np.int64)
        part_no = (anchor - np.arange(len(anchor))) // block
        new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(part_no, prepend=-1) != 0))
        width = np.diff(new, append=len(anchor))
        latest = anchor[new] - part_no[new] * block  # the last start that the block can have
        keys = (_leading(part, latest), first.of(latest, latest - block + 1 + length).view(np.int64),
                second.of(new, new + width - 1 + length).view(np.int64))
        # text with a short period gives one block again and again: kept once, with all its starts
        same = np.ones(len(new), dtype=bool)
        for key in keys:
            same &= np.diff(key, prepend=~key[:1]) == 0
        head = np.flatnonzero(~same)
        yield *(key[head] for key in keys), new[head] + at, np.add.reduceat(width, head), width[head], (latest - new)[head]


def _suffixes(rules: PassageRules):
    """Arrow batches of (doc_a, doc_b, text) to one row a block."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            docs = [batch.column(c).to_numpy() for c in ("doc_a", "doc_b")]
            found = []
            for row in np.flatnonzero(np.diff(bounds) >= rules.length):
                for lead, shared, covered, *places in _sampled(data[bounds[row]:bounds[row + 1]], rules):
                    found.append((lead, shared, covered, *(np.full(len(lead), d[row]) for d in docs), *places))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], _SUFFIX)

    return sample


def _windows(rules: PassageRules):
    """Arrow batches of (doc_a, doc_b, text, blocks) to one row a start."""
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            docs = [batch.column(c).to_numpy() for c in ("doc_a", "doc_b")]
            for row in range(batch.num_rows):
                text = data[bounds[row]:bounds[row + 1]]
                asked = np.zeros(len(text) + 1, dtype=np.int8)
                blocks = batch.column("blocks")[row].values
                start, width = (blocks.field(i).to_numpy() for i in (0, 1))
                asked[start], ends = 1, start + width
                asked[ends[~np.isin(ends, start)]] = -1
                asked = np.cumsum(asked, dtype=np.int8) > 0
                for at, part in _pieces(text, rules.length):
                    here = np.flatnonzero(asked[at:at + len(part) - rules.length + 1])
                    if len(here):
                        digests = [_Digests(part, b).of(here, here + rules.length).view(np.int64) for b in _BASES]
                        columns = [_leading(part, here), *digests, *(np.full(len(here), d[row]) for d in docs),
                                   here + at]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], _WINDOW)

    return expand


def _edges(rules: PassageRules):
    """Arrow batches of (doc_a, doc_b, text, blocks) to one row a block, with the bytes around its shared part."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            docs = [batch.column(c).to_numpy() for c in ("doc_a", "doc_b")]
            found = []
            for row, begin in enumerate(bounds[:-1]):
                lead, shared, *places = (batch.column("blocks")[row].values.field(i).to_numpy() for i in range(5))
                around = [data[a:b].tobytes() + data[c:d].tobytes() for a, b, c, d in (
                    (begin + s, begin + s + ahead, begin + s + ahead - rules.block + 1 + rules.length,
                     begin + s + width - 1 + rules.length) for s, width, ahead in zip(*places))]
                found.append((lead, shared, *(np.full(len(lead), d[row]) for d in docs), *places, around))
            if found:
                *numbers, around = zip(*found)
                yield pa.RecordBatch.from_arrays([*(pa.array(np.concatenate(c)) for c in numbers), pa.array(
                    [a for part in around for a in part], pa.binary())], [*_EDGES, "around"])

    return cut


def _repeated_in_groups(rules: PassageRules):
    """Rows of _edges, sorted by lead and shared, to the starts whose whole string occurs again in their group."""
    size = rules.block - 1  # bytes of a string outside the shared part

    def starts(rows: pa.Table) -> pa.RecordBatch:
        lead, shared, doc_a, doc_b, start, width, ahead = (rows.column(c).to_numpy() for c in _EDGES)
        data, bounds = _joined(rows.column("around"))
        row = np.repeat(np.arange(len(start)), width)
        step = np.arange(len(row)) - np.repeat(np.cumsum(width) - width, width)
        group = mix((lead[row].view(np.uint64) ^ mix(shared[row].view(np.uint64))) + (ahead[row] - step).astype(np.uint64))
        keys = [mix(_Digests(data, b).of(bounds[row] + step, bounds[row] + step + size) ^ group) for b in _BASES]
        order = np.argsort(keys[0], kind="stable")
        equal = np.diff(keys[0][order]) == 0
        equal &= np.diff(keys[1][order]) == 0
        again = np.zeros(len(row), dtype=bool)
        again[order[1:][equal]] = again[order[:-1][equal]] = True
        # successive starts of a block become one run
        first = again & ~(np.append(False, again[:-1]) & (step > 0))
        runs = np.diff(np.flatnonzero(np.append(first[again], True)))
        row, step = row[first], step[first]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (doc_a[row], doc_b[row], start[row] + step, runs)],
                                          ["doc_a", "doc_b", "start", "starts"])

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows]).combine_chunks()
            changes = np.flatnonzero(np.diff(held.column("shared").to_numpy()) | np.diff(held.column("lead").to_numpy()))
            if len(changes):
                yield starts(held.slice(0, changes[-1] + 1))
                held = held.slice(changes[-1] + 1)
        if held is not None and held.num_rows:
            yield starts(held)

    return resolve


def _joined(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column and where each row begins in them."""
    parts = column.to_pylist()
    sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    return np.frombuffer(b"".join(parts), dtype=np.uint8), np.cumsum(sizes) - sizes


def _compare(levels: list[list[str]], always: str):
    """Sorted rows with before and after: how many levels of keys each shares with its neighbours.

    Leaves out rows that share nothing, but for the first and last of a task and those marked always.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held, before = TaskContext.get().partitionId(), None, 0

        def rows(batch: pa.RecordBatch, shared: np.ndarray, first: bool, last: bool) -> pa.RecordBatch:
            size = batch.num_rows
            edge = np.zeros((2, size), dtype=bool)
            edge[0, 0], edge[1, -1] = first, last
            kept = (shared[:-1] > 0) | (shared[1:] > 0) | edge.any(axis=0) | batch.column(always).to_numpy(False)
            added = [shared[:-1], shared[1:], np.full(size, task), *edge]
            return pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(a) for a in added)],
                [*batch.schema.names, "before", "after", "task", "first", "last"]).filter(pa.array(kept))

        first = True
        for batch in batches:
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            if batch.num_rows > 1:
                shared = np.zeros(batch.num_rows - 1, dtype=np.int32)
                agree = np.ones(batch.num_rows - 1, dtype=bool)
                for level in levels:
                    for key in level:
                        agree &= np.diff(batch.column(key).to_numpy()) == 0
                    shared += agree
                yield rows(batch.slice(0, batch.num_rows - 1), np.concatenate([[before], shared]).astype(np.int32),
                           first, False)
                first, before = False, shared[-1]
            held = batch.slice(batch.num_rows - 1) if batch.num_rows else None
        if held is not None:
            yield rows(held, np.array([before, 0], dtype=np.int32), first, True)

    return compare


def with_neighbours(rows: DataFrame, levels: list[list[str]], always: Column) -> DataFrame:
    """rows in sorted order with before and after, the number of key levels shared with each neighbour.

    Returns the rows that share something with a neighbour and those for which always holds.
    """
    keys = [key for level in levels for key in level]
    order = [*keys, *(c for c in rows.columns if c not in keys)]
    marked = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("always", always)
    types = ", ".join(f"{name} {kind}" for name, kind in marked.dtypes)
    compared = save_table(marked.mapInArrow(
        _compare(levels, "always"), f"{types}, before int, after int, task long, first boolean, last boolean"),
        "neighbours")
    inner = compared.where("NOT first AND NOT last")
    # two rows a task, in the order of the tasks
    borders = Window.orderBy("task", F.desc("first"))

    def agreement(other) -> Column:
        total, agree = F.lit(0), F.lit(True)
        for level in levels:
            for key in level:
                agree = agree & F.coalesce(F.col(key) == other(key).over(borders), F.lit(False))
            total = total + agree.cast("int")
        return total

    edges = compared.where("first OR last").select(
        "*", agreement(F.lag).alias("_before"), agreement(F.lead).alias("_after")).withColumns({
            "before": F.when(F.col("first"), F.col("_before")).otherwise(F.col("before")),
            "after": F.when(F.col("last"), F.col("_after")).otherwise(F.col("after"))})
    return (inner.unionByName(edges.drop("_before", "_after")).where("always OR before > 0 OR after > 0")
            .drop("task", "first", "last", "always"))


def _removal(rules: PassageRules):
    """Arrow batches of (row, text, found) to (row, n_bytes, n_removed, n_spans, kept_sha256, kept)."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            out = []
            for row, found in enumerate(batch.column("found")):
                text = data[bounds[row]:bounds[row + 1]]
                begins = ends = np.empty(0, np.int64)
                if found.is_valid:
                    start, starts = (found.values.field(i).to_numpy() for i in (0, 1))
                    order = np.argsort(start, kind="stable")
                    start, end = start[order], np.maximum.accumulate((start + starts - 1 + rules.length)[order])
                    new = np.append(True, start[1:] > end[:-1])
                    begins, ends = start[new], end[np.append(new[1:], True)]
                kept = [text[a:b].tobytes() for a, b in zip(np.append(0, ends), np.append(begins, len(text)))]
                left = b"".join(kept)
                out.append((len(text), len(text) - len(left), len(begins), hashlib.sha256(left).hexdigest(), left))
            columns = list(zip(*out)) or [()] * 5
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["row", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return remove


def _with_blocks(docs: DataFrame, blocks: DataFrame, columns: list[str]) -> DataFrame:
    """Texts that hold some of the blocks, with the list of these."""
    lists = blocks.groupBy("doc_a", "doc_b").agg(F.collect_set(F.struct(*columns)).alias("blocks"))
    return docs.join(lists, ["doc_a", "doc_b"]).select("doc_a", "doc_b", "text", "blocks")


def repeated_starts(docs: DataFrame, rules: PassageRules) -> DataFrame:
    """doc_a, doc_b and found: (start, starts) of all runs of starts whose string repeats, by document."""
    suffixes = docs.select("doc_a", "doc_b", "text").where(F.octet_length("text") >= rules.length).mapInArrow(
        _suffixes(rules), ", ".join(f"{c} long" for c in _SUFFIX))
    near = with_neighbours(suffixes, [["lead", "shared"], ["covered"]], F.col("starts") > F.col("width"))
    whole = near.where("before = 2 OR after = 2 OR starts > width").select("doc_a", "doc_b", "start", "starts")
    mixed = near.where("before = 1 OR after = 1")
    large = save_table(mixed.groupBy("lead", "shared").count().where(F.col("count") > LARGE_GROUP).drop("count"), "large")
    some = not large.isEmpty()
    large = small(large, LARGE_GROUPS)
    usual = mixed.join(large, ["lead", "shared"], "left_anti") if some else mixed
    around = _with_blocks(docs, usual, ["lead", "shared", "start", "width", "ahead"]).mapInArrow(
        _edges(rules), ", ".join(f"{c} long" for c in _EDGES) + ", around binary")
    single = around.repartition("lead", "shared").sortWithinPartitions("lead", "shared").mapInArrow(
        _repeated_in_groups(rules), "doc_a long, doc_b long, start long, starts long")
    if some:
        windows = _with_blocks(docs, mixed.join(large, ["lead", "shared"], "left_semi"), ["start", "width"]).mapInArrow(
            _windows(rules), ", ".join(f"{c} long" for c in _WINDOW))
        single = single.union(with_neighbours(windows, [["lead", "digest_a", "digest_b"]], F.lit(False)).select(
            "doc_a", "doc_b", "start", F.lit(1).cast("long").alias("starts")))
    return whole.union(single).groupBy("doc_a", "doc_b").agg(
        F.collect_set(F.struct("start", "starts")).alias("found"))


def remove_repeats(docs: DataFrame, rules: PassageRules = PassageRules()) -> DataFrame:
    """Every row of docs as ``row`` with n_bytes, n_removed, n_spans, kept_sha256 and kept, the bytes left.

    kept is binary, since a removed passage may begin or end inside a character.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    keyed = docs.select(row_of(docs), text.alias("text"), F.xxhash64(docs["doc_id"], text).alias("doc_a"),
                        F.xxhash64(F.lit(1), text, docs["doc_id"]).alias("doc_b"))
    found = repeated_starts(keyed, rules)
    kind = keyed.schema["row"].dataType.simpleString()
    return keyed.join(found, ["doc_a", "doc_b"], "left").select("row", "text", "found").mapInArrow(
        _removal(rules), f"row {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every stored document without passages of 400 bytes that repeat."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
