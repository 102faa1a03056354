"""Mix the sources of a corpus to target weights.

The share of each source is raised to an exponent between 0 (all sources alike) and 1 (as
they are). The smallest exponent is searched that keeps the entropy of the weights and the
number of times a source is repeated within their limits. By default the budget is as large
as it takes to use every document at least once.

The weights are realised as block permutations: documents fall into up to 1,024 blocks per
source by hash, every pass over a source takes its blocks in a new order, and passes go on
until the source's budget is used up, to within one block. A block's position, from 0 to 1,
is how much of its source's budget lies before it, so a corpus read in order of position has
the target weights everywhere.

Tokens are words here. Defined results: a null source is a source of its own, an empty or
null text counts as one token, repeated rows stay together, an empty table gives no rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.llm.quality import WHITE_SPACE
from tickwatch.llm.shared import read_table, row_of, save_table, small

BLOCKS = 1024
PLAN_ROWS = 500_000  # a plan of at most this many rows (about 40 MB) is sent to all tasks


@dataclass(frozen=True)
class MixRules:
    max_passes: float = 2.0  # most times a source may be used
    entropy: float | None = None  # highest entropy of the weights, in nats
    budget: int | None = None  # tokens of the mix; by default no document is left out
    seed: int = 11


def choose_exponent(totals: DataFrame, rules: MixRules) -> tuple[float, float, float]:
    """Exponent, budget in tokens and scale, where a source's weight is share**exponent / scale.

    Each round compares 33 exponents in one aggregation over the sources, so the interval
    shrinks to a 32nd and no source is collected.
    """
    whole = totals.agg(F.sum("tokens"), F.max("tokens"), F.min("tokens")).first()
    if not whole[0]:
        return 1.0, 0.0, 1.0
    total, high, low = (float(v) for v in whole)
    share = F.col("tokens") / total
    left, right = 0.0, 1.0
    for _ in range(4):
        tried = [left + (right - left) * i / 32 for i in range(33)]
        power = F.pow(share, F.col("a"))
        rows = (totals.withColumn("a", F.explode(F.array(*[F.lit(a) for a in tried])))
                .groupBy("a").agg(F.sum(power).alias("scale"), F.sum(power * F.log(share)).alias("s"))
                .orderBy("a").collect())
        for n, row in enumerate(rows):
            budget = rules.budget or high * row.scale / (high / total) ** row.a
            passes = budget * (low / total) ** row.a / row.scale / low
            entropy = math.log(row.scale) - row.a * row.s / row.scale
            fits = rules.entropy is None or entropy <= rules.entropy + 1e-9
            if row.a == 1.0 or (fits and passes <= rules.max_passes + 1e-9):
                break
        left, right = tried[max(n - 1, 0)], tried[n]
        if n == 0:
            break
    return rows[n].a, budget, rows[n].scale


def _plan(sizes: DataFrame, rules: MixRules) -> DataFrame:
    """Every use of a block: group, place, pass (from 1), position and weight of its source."""
    totals = save_table(sizes.groupBy("group").agg(F.sum("tokens").alias("tokens")), "source-sizes")
    exponent, budget, scale = choose_exponent(totals, rules)
    total = totals.agg(F.sum("tokens")).first()[0] or 1
    weight = F.pow(F.col("all") / total, F.lit(exponent)) / scale
    order = Window.partitionBy("group", "pass").orderBy(
        F.xxhash64("group", "place", "pass", F.lit(rules.seed)), "place")
    before = F.sum("tokens").over(order) - F.col("tokens") + (F.col("pass") - 1) * F.col("all")
    # Tokens are whole numbers, so half a token covers rounding errors and leaves out no block.
    share = F.col("weight") * budget
    passes = F.greatest(F.ceil((share - 0.5) / F.col("all")), F.lit(1)).cast("int")
    return (sizes.join(totals.withColumnRenamed("tokens", "all"), "group")
            .withColumn("weight", weight)
            .withColumn("pass", F.explode(F.sequence(F.lit(1), passes)))
            .withColumn("before", before)
            .where((F.col("before") == 0) | (F.col("before") < share - 0.5))
            .withColumn("position", F.col("before") / share)
            .select("group", "place", "pass", "position", "weight"))


def mix(df: DataFrame, rules: MixRules = MixRules(), carry: list[str] | None = None) -> DataFrame:
    """row (the carried columns, all by default), tokens, pass, position and weight.

    df needs doc_id, text and source. A document comes once for every pass that uses it.
    """
    source: Column = F.when(df["source"].isNull(), "").otherwise(F.concat(F.lit("="), df["source"]))
    tokens = F.size(F.array_remove(F.split(F.coalesce(df["text"], F.lit("")), WHITE_SPACE), ""))
    place = F.pmod(F.xxhash64(df["doc_id"], df["text"], F.lit(rules.seed)), F.lit(BLOCKS)).cast("int")
    rows = save_table(df.select(row_of(df, carry), source.alias("group"), place.alias("place"),
                                F.greatest(tokens, F.lit(1)).cast("long").alias("tokens")), "mix-rows")
    sizes = save_table(rows.groupBy("group", "place").agg(F.sum("tokens").alias("tokens")), "mix-blocks")
    plan = small(save_table(_plan(sizes, rules), "mix-plan"), PLAN_ROWS)
    return rows.join(plan, ["group", "place"]).select(
        "row", "tokens", "pass", "position", "weight")


def mixed_corpus(df: DataFrame, rules: MixRules = MixRules()) -> DataFrame:
    """df's columns and, where df has no column of that name, mix_pass, mix_position, mix_weight."""
    mixed = mix(df, rules)
    added = {"mix_pass": "pass", "mix_position": "position", "mix_weight": "weight"}
    return mixed.select("row.*", *[F.col(c).alias(n) for n, c in added.items() if n not in df.columns])


def mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the mix uses, how often and where, for every stored document."""
    return mix(read_table(spark, data_dir, "documents"), carry=["doc_id", "source"]).select(
        "row.*", "tokens", "pass", "position", "weight")
