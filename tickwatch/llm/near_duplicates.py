"""Documents whose sets of five-word runs have a Jaccard similarity of 0.8 or more.

MinHash signatures are cut into bands, and documents that agree on a band meet in a bucket.
The number of bands and rows follows from the wanted recall. In a bucket every pair is
checked on its full n-gram sets; what leaves it are counts and one link per document to the
smallest document it is connected to, never the pairs. Buckets with the same members are
checked once, and large ones are cut into blocks that are compared two at a time.

Defined results: copies of one text form one class before anything is compared. A text with
fewer than five words has one n-gram, the whole text. A null or empty text equals only its
copies. Documents without an id are left out of the classes and are always kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.components import connected_components
from tickwatch.llm.shared import read_table, row_of, save_table, small
from tickwatch.llm.tokens import ngram_hashes, text_bytes, word_hashes


SMALL_ROWS = 2_000_000  # lists of up to this many texts (under 100 MB) are sent to all tasks


@dataclass(frozen=True)
class JaccardRules:
    words: int = 5
    similarity: float = 0.8
    recall: float = 0.9999  # of pairs that are just similar enough
    block: int = 1024  # most documents of a bucket held in a task at a time, on average
    block_grams: int = 1 << 21  # most n-grams of these documents, on average (about 120 MB)
    seed: int = 7

    def bands(self) -> tuple[int, int]:
        """Bands and rows a band: the longest signature of at most 96 values with the recall.

        More rows make fewer chance meetings; the recall sets how many bands they need.
        """
        best = (1, 1)
        for rows in range(1, 17):
            chance = self.similarity ** rows
            count = 1 if chance >= 1 else math.ceil(math.log(1 - self.recall) / math.log1p(-chance))
            if count * rows <= 96:
                best = (count, rows)
        return best


def _signatures(rules: JaccardRules):
    """Arrow batches of (doc_id, copy, text) to (doc_id, copy, bands, grams), the last their number."""
    bands, rows = rules.bands()
    factors = np.random.default_rng(rules.seed).integers(1, 1 << 63, bands * rows, dtype=np.uint64)
    factors = factors * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column("text"))
            words, _, owner = word_hashes(data, bounds)
            grams, owner = ngram_hashes(words, owner, rules.words)
            found = np.zeros((batch.num_rows, bands), dtype=np.uint64)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            for step in range(0, len(first), 64):  # documents whose n-grams fit the cache
                part = first[step:step + 64]
                end = first[step + 64] if step + 64 < len(first) else len(grams)
                own = grams[part[0]:end]
                for band in range(bands):
                    key = np.full(len(part), band + 1, dtype=np.uint64)
                    for factor in factors[band * rows:(band + 1) * rows]:
                        key = (key ^ np.minimum.reduceat(own * factor, part - part[0])) \
                            * np.uint64(0x9E3779B97F4A7C15)
                        key ^= key >> np.uint64(29)
                    found[owner[part], band] = key
            lists = [row if filled else None for row, filled in
                     zip(found.view(np.int64), np.isin(np.arange(batch.num_rows), owner[first]))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("copy"), pa.array(lists, pa.list_(pa.int64())),
                 pa.array(np.bincount(owner, minlength=batch.num_rows), pa.int64())],
                ["doc_id", "copy", "bands", "grams"])

    return sign


def _gram_sets(rules: JaccardRules):
    """Arrow batches of (copy, text) to (copy, grams): the sorted n-gram set as bytes."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                words, _, owner = word_hashes(*text_bytes(part.column("text")))
                grams, owner = ngram_hashes(words, owner, rules.words)
                cuts = np.searchsorted(owner, np.arange(part.num_rows + 1))
                sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("copy"), pa.array(sets, pa.binary())], ["copy", "grams"])

    return collect


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets."""
    n = len(sets)
    if n == 2:
        shared = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return np.array([[len(sets[0]), shared], [shared, len(sets[1])]], dtype=np.float32)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1
    place = np.cumsum(common) - 1
    keep = common[gram]
    owner, gram = owner[keep], place[gram[keep]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    total = np.zeros((n, n), dtype=np.float32)
    width = 4096
    for start in range(0, int(common.sum()), width):
        a, b = np.searchsorted(gram, [start, start + width])
        held = np.zeros((n, width), dtype=np.float32)
        held[owner[a:b], gram[a:b] - start] = 1
        total += held @ held.T
    np.fill_diagonal(total, [len(s) for s in sets])
    return total


def _check_bucket(rules: JaccardRules):
    """One bucket, or two of its blocks, to each member's links and smallest connected member."""
    def check(table: pa.Table) -> pa.Table:
        copies = table.column("copy").to_pylist()
        sets = [np.frombuffer(g, dtype=np.uint64) for g in table.column("grams").to_pylist()]
        bands = np.array(table.column("bands").to_pylist(), dtype=np.int64)
        weight = table.column("copies").to_numpy()
        block = table.column("block").to_numpy()
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        size = np.array([len(s) for s in sets], dtype=np.float64)
        shared = _overlaps(sets).astype(np.float64)
        t = rules.similarity
        linked = shared * (1 + t) >= t * (size[:, None] + size[None, :]) - 1e-6
        np.fill_diagonal(linked, False)
        if low != high:
            linked &= block[:, None] != block[None, :]
        # a pair that met in an earlier band is counted there
        bucket = table.column("bucket")[0].as_py()
        band = int(np.flatnonzero((bands == bucket).all(axis=0))[0])
        counted = linked.copy()
        for k in range(band):
            counted &= bands[:, k][:, None] != bands[:, k][None, :]
        order = np.argsort(np.array(copies, dtype=object))
        rank = np.empty(len(copies), dtype=np.int64)
        rank[order] = np.arange(len(copies))
        root = rank.copy()
        while True:
            near = np.where(linked, root[None, :], len(copies)).min(axis=1)
            new = np.minimum(root, near)
            new = new[order][new]  # follow the smallest member's own pointer
            if (new == root).all():
                break
            root = new
        keep = linked.any(axis=1)
        return pa.table({
            "copy": pa.array([c for c, k in zip(copies, keep) if k], pa.binary()),
            "root": pa.array([copies[order[r]] for r, k in zip(root, keep) if k], pa.binary()),
            "texts": pa.array(counted.sum(axis=1)[keep], pa.int64()),
            "links": pa.array((counted @ weight)[keep], pa.int64())})

    return check


def near_duplicate_classes(df: DataFrame, rules: JaccardRules = JaccardRules()) -> DataFrame:
    """doc_id, class_id, n_links and n_texts for every row of df (doc_id, text) with an id.

    class_id is the smallest doc_id of the documents connected by links, n_links the number
    of other documents that are copies or similar enough, n_texts the number of different
    texts among the similar ones.
    """
    return _classified(df, rules).select("doc_id", "class_id", "n_links", "n_texts")


def _classified(df: DataFrame, rules: JaccardRules) -> DataFrame:
    """The classes, with copy, the digest of the text."""
    docs = df.where(df["doc_id"].isNotNull()).select(
        df["doc_id"], F.unhex(F.md5(F.coalesce(df["text"], F.lit("")))).alias("copy"), df["text"])
    signed = save_table(docs.mapInArrow(
        _signatures(rules), "doc_id long, copy binary, bands array<long>, grams long"), "signatures")
    classes = save_table(signed.groupBy("copy").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
        F.first("bands").alias("bands"), F.max("grams").alias("grams")), "texts")

    members = classes.where(F.col("bands").isNotNull()).select(
        "copy", "grams", F.explode("bands").alias("bucket"))
    seen = F.xxhash64("copy")
    buckets = (members.groupBy("bucket")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("grams").alias("size"), F.bit_xor(seen).alias("x"),
                    F.min(seen).alias("lo"), F.max(seen).alias("hi"))
               .where("n > 1"))
    # the place of a bucket in the signature decides which of several equal ones is checked
    placed = members.drop("grams").join(buckets, "bucket").join(
        classes.select("copy", "bands", "copies"), "copy").withColumn(
        "band", F.array_position("bands", F.col("bucket")))
    placed = save_table(placed, "bucket-members")
    once = (placed.groupBy("n", "x", "lo", "hi")
            .agg(F.min(F.struct("band", "bucket")).alias("b")).select("b.bucket"))
    blocks = F.ceil(F.greatest(F.col("n") / rules.block, F.least("n", F.col("size") / rules.block_grams))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    compared = (placed.join(once, "bucket")
                .withColumn("blocks", blocks)
                .withColumn("block", F.pmod(F.xxhash64("copy"), F.col("blocks")).cast("int"))
                .withColumn("other", other)
                .select("bucket", "copy", "bands", "copies", "block",
                        F.least("block", "other").alias("low"),
                        F.greatest("block", "other").alias("high")))
    wanted = save_table(placed.select("copy").distinct().join(classes, "copy").select(
        "copy", F.col("first_id").alias("doc_id")), "bucket-texts")
    texts = (docs.join(small(wanted, SMALL_ROWS), ["doc_id", "copy"], "left_semi").select("copy", "text")
             .mapInArrow(_gram_sets(rules), "copy binary, grams binary"))
    sets = save_table(texts.dropDuplicates(["copy"]), "gram-sets")
    checked = save_table(
        compared.join(sets, "copy").groupBy("bucket", "low", "high").applyInArrow(
            _check_bucket(rules), "copy binary, root binary, texts long, links long"), "links")

    roots = connected_components(checked.select(F.col("copy").alias("a"), F.col("root").alias("b")))
    counts = checked.groupBy("copy").agg(F.sum("texts").alias("texts"), F.sum("links").alias("links"))
    linked = (classes.select("copy", "first_id").join(counts, "copy")
              .join(roots.withColumnRenamed("node", "copy"), "copy"))
    least = linked.groupBy("root").agg(F.min("first_id").alias("class_id"))
    linked = linked.join(least, "root").select("copy", "class_id", "texts", "links")
    per_text = classes.select("copy", "first_id", "copies").join(linked, "copy", "left").select(
        "copy", F.coalesce("class_id", "first_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("texts", F.lit(0)).alias("n_texts"))
    return signed.select("doc_id", "copy").join(save_table(per_text, "text-classes"), "copy")


def keep_one_per_class(df: DataFrame, rules: JaccardRules = JaccardRules()) -> DataFrame:
    """df without near duplicates: of each class the document with the smallest id stays."""
    classes = save_table(_classified(df, rules), "classes")
    key = ["doc_id", "copy"]
    others = save_table(classes.where("doc_id <> class_id").select(*key).distinct(), "dropped")
    repeated = save_table(classes.where("doc_id = class_id").groupBy(*key).count().where("count > 1")
                          .drop("count"), "repeated")
    rows = df.select(df["doc_id"], F.unhex(F.md5(F.coalesce(df["text"], F.lit("")))).alias("copy"), row_of(df))
    rest = rows.join(small(others.unionAll(repeated), SMALL_ROWS), key, "left_anti")
    once = rows.join(small(repeated, SMALL_ROWS), key, "left_semi").dropDuplicates(key)
    return rest.unionAll(once).select("row.*")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every stored document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
