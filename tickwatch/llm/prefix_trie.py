"""The tree of openings that conversations share, with what storing each turn once would save.

A node is a distinct sequence of first turns. Most conversations soon leave all others, and
what follows is theirs alone. A count-min sketch of the digests of all openings shows
where: an estimate of one proves that no other conversation has the opening, so the rest of the
conversation is written down at once. Only openings that may be shared are shuffled and
counted exactly. The sketch has a fixed largest size; with more conversations it proves less
and more openings are shuffled, with the same result.

Sums over subtrees need no walk from level to level. Every node belongs to its smallest
conversation, whose own path leads through all nodes above it, so its value is added up along
that path and then by node.

Defined results: null roles and texts count as empty. Turns are ordered by number, null first, and
those with one number by role and text. Rows without a conv_id are left out. Equal
conversations share all of their nodes. Without conversations there is no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.llm.shared import save_table, small

ROWS = 4  # of the sketch
DIGEST = 16  # bytes
ROOT = bytes(DIGEST)
NO_ENDS = hashlib.sha256(b"").hexdigest()
MANY_CHILDREN = 1000  # nodes with more are looked up apart, since many rows ask for them
HOT_NODES = 1_000_000  # most of those that are sent to all tasks (under 50 MB)


@dataclass(frozen=True)
class SketchRules:
    cells: int = 1 << 22  # most cells a row; a cell is a byte
    slice: int = 1 << 16  # cells merged together


def ordered_turns(turns: DataFrame) -> DataFrame:
    """conv_id and turns, the list of (role, text) of every conversation in order."""
    place = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(place)).alias("t")).select(
        "conv_id", F.transform("t", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(conv_id, turns) to (conv_id, digests, chars): a digest of each opening, the length of its last text."""
    for batch in batches:
        turns = batch.column("turns")
        roles, texts = (c.to_pylist() for c in turns.flatten().flatten())
        ends = np.cumsum(turns.value_lengths().to_numpy(zero_copy_only=False)).tolist()
        digests, chars, at = [], [], 0
        for end in ends:
            chain = [ROOT]
            for role, text in zip(roles[at:end], texts[at:end]):
                said = role.encode()
                chain.append(hashlib.blake2b(chain[-1] + len(said).to_bytes(8) + said + text.encode(),
                                             digest_size=DIGEST).digest())
            digests.append(b"".join(chain))
            chars.append([0, *map(len, texts[at:end])])
            at = end
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(digests, pa.binary()), pa.array(chars, pa.list_(pa.int64()))],
            ["conv_id", "digests", "chars"])


def _cells(digests: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of every opening in each row of the sketch, and where each conversation begins."""
    joined = b"".join(digests.to_pylist())
    words = np.frombuffer(joined, dtype=np.uint32).reshape(-1, ROWS).astype(np.int64) & (width - 1)
    lengths = np.array([len(d) for d in digests.to_pylist()], dtype=np.int64) // DIGEST
    return words + np.arange(ROWS) * width, np.cumsum(lengths) - lengths


def _sketch(prefixes: DataFrame, rules: SketchRules) -> np.ndarray:
    """Counts by cell, where two stands for two or more."""
    openings = prefixes.agg(F.sum(F.size("chars"))).first()[0] or 0
    width = min(rules.cells, 1 << max(10, int(2 * openings).bit_length()))
    step = min(rules.slice, width * ROWS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(width * ROWS, dtype=np.uint8)
        for batch in batches:
            place, times = np.unique(_cells(batch.column("digests"), width)[0], return_counts=True)
            cells[place] = np.minimum(cells[place] + times, 2)
        yield from slices(enumerate(cells.reshape(-1, step)))

    def slices(found) -> Iterator[pa.RecordBatch]:
        for at, part in found:
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([part.tobytes()])], ["at", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, cells in zip(batch.column("at").to_pylist(), batch.column("cells").to_pylist()):
                part = np.frombuffer(cells, dtype=np.uint8)
                merged[at] = np.minimum(merged[at] + part, 2) if at in merged else part
        yield from slices(merged.items())

    parts = prefixes.select("digests").mapInArrow(count, "at long, cells binary").repartition("at").mapInArrow(
        merge, "at long, cells binary")
    whole = np.zeros((width * ROWS // step, step), dtype=np.uint8)
    for row in parts.collect():  # at most ROWS times rules.cells bytes
        whole[row["at"]] = np.frombuffer(row.cells, dtype=np.uint8)
    return whole.ravel()


def _screened(prefixes: DataFrame, rules: SketchRules) -> DataFrame:
    """conv_id, turns, shared (turns that others may share) and path, the openings up to there."""
    sketch = prefixes.sparkSession.sparkContext.broadcast(_sketch(prefixes, rules))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = sketch.value
        for batch in batches:
            if not batch.num_rows:
                continue
            place, first = _cells(batch.column("digests"), len(cells) // ROWS)
            alone = cells[place].min(axis=1) < 2
            alone[first] = False  # the root belongs to all
            at = np.where(alone, np.arange(len(alone)), len(alone))
            turns = np.diff(first, append=len(alone)) - 1
            shared = np.minimum(np.minimum.reduceat(at, first) - first - 1, turns)
            paths = [[(d[i * DIGEST:(i + 1) * DIGEST], c[i]) for i in range(s + 1)] for d, c, s in zip(
                batch.column("digests").to_pylist(), batch.column("chars").to_pylist(), shared.tolist())]
            kind = pa.list_(pa.struct([("node", pa.binary()), ("chars", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(turns), pa.array(shared), pa.array(paths, kind)],
                ["conv_id", "turns", "shared", "path"])

    return prefixes.mapInArrow(
        screen, "conv_id long, turns long, shared long, path array<struct<node: binary, chars: long>>")


def _end_digests(ends: DataFrame) -> DataFrame:
    """node and ends_sha256, the digest of its sorted, comma-joined conv_ids, read as a stream."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])],
                                              ["node", "ends_sha256"])

        for batch in batches:
            for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if key != node:
                    if state:
                        yield done()
                    node, state = key, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
        if state:
            yield done()

    # ids are joined by ranges of 4096 first, so that a node with very many ends is few rows
    joined = ends.groupBy("node", F.shiftright("conv_id", 12).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return joined.repartition("node").sortWithinPartitions("node", "range").select("node", "ids").mapInArrow(
        digest, "node binary, ends_sha256 string")


def _with_parent(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """rows (parent, ...) with parent_conv_id. Nodes that very many rows ask for are looked up apart."""
    owners = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("owner"), "n_children")
    hot = small(owners.where(F.col("n_children") > MANY_CHILDREN).select("parent", F.col("owner").alias("hot")), HOT_NODES)
    found = rows.join(hot, "parent", "left")
    # rows that have their answer ask for any other node, to spread them over all tasks
    asked = F.when(F.col("hot").isNull(), F.col("parent")).otherwise(F.unhex(F.md5(F.col("conv_id").cast("string"))))
    rest = owners.where(F.col("n_children") <= MANY_CHILDREN).select(F.col("parent").alias("asked"), "owner")
    return found.withColumn("asked", asked).join(rest, "asked", "left").withColumn(
        "parent_conv_id", F.coalesce("hot", "owner")).drop("asked", "owner", "hot", "parent")


def prefix_trie(conversations: DataFrame, rules: SketchRules = SketchRules()) -> DataFrame:
    """One row a node: its conversations, children and leaves, and the characters saved below it.

    conversations holds conv_id, once each, and turns, a list of (role, text) that may be empty.
    conv_id of a node is its smallest member; ends_sha256 covers the members that end there.
    """
    prefixes = save_table(conversations.select("conv_id", "turns").mapInArrow(
        _prefixes, "conv_id long, digests binary, chars array<long>"), "openings")
    screened = save_table(_screened(prefixes, rules), "screened")
    path = screened.select("conv_id", "turns", "shared", "path", F.posexplode("path").alias("depth", "at")).select(
        "conv_id", "depth", "at.*", F.get("path", F.col("depth") - 1)["node"].alias("parent"),
        (F.col("depth") == F.col("turns")).alias("ends"),
        ((F.col("depth") == F.col("shared")) & (F.col("turns") > F.col("shared"))).cast("long").alias("tail"))
    counted = save_table(path.groupBy("node", "parent", "depth", "chars").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.sum("tail").alias("tails")), "nodes")
    children = counted.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("shared_children"))
    nodes = save_table(counted.join(children, "node", "left").withColumn(
        "n_children", F.col("tails") + F.coalesce("shared_children", F.lit(0))).drop("tails", "shared_children"), "nodes")

    # each node's value, at its place on the path of its smallest conversation
    values = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
                          (F.col("n_children") == 0).cast("long").alias("leaf"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    sums = path.join(values, ["conv_id", "depth"], "left").select(
        "node", F.sum(F.coalesce("saved", F.lit(0))).over(below).alias("saved"),
        F.sum(F.coalesce("leaf", F.lit(0)) + F.col("tail")).over(below).alias("leaves")).groupBy("node").agg(
        F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))
    ends = _end_digests(path.where("ends").select("node", "conv_id"))
    shared = _with_parent(nodes.join(sums, "node").join(ends, "node", "left"), nodes).withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))

    # what follows the last opening that may be shared belongs to one conversation alone
    tails = _with_parent(screened.where("turns > shared").select(
        "conv_id", "turns", "shared", F.element_at("path", -1)["node"].alias("parent")), nodes)
    last = F.col("depth") == F.col("turns")
    alone = tails.withColumn("depth", F.explode(F.sequence(F.col("shared") + 1, F.col("turns")))).select(
        "conv_id", "depth", F.when(F.col("depth") == F.col("shared") + 1, F.col("parent_conv_id"))
        .otherwise(F.col("conv_id")).alias("parent_conv_id"), F.lit(1).alias("n_convs"),
        (~last).cast("long").alias("n_children"), F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"),
        F.when(last, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(NO_ENDS).alias("ends_sha256"))
    longs = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    columns = [*(F.col(c).cast("long").alias(c) for c in longs), F.col("ends_sha256")]
    return shared.select(columns).union(alone.select(columns))
