"""Quality rules whose thresholds follow the data.

Every document is measured once. Per language and source, mergeable quantile sketches
of the measures give the usual value and its spread, and a document is rejected when a
measure lies far outside what is usual for its group. Groups with few documents use the
merged sketches of their language, and languages with few documents those of the whole
corpus, so no group is judged on a handful of rows.

Two fixed rules hold everywhere: a document needs 50 words, and at most half of its words
may lie in repeated three-word windows.

Defined results: a null or empty text has no words and is rejected. A null language or
source is a group of its own. Repeated rows are measured and kept or rejected alike.
An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.shared import let, read_table, row_of, save_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeat_percent: int = 50
    # a measure is far out beyond median + fence * (third quartile - median), where the
    # spread counts as at least the one given for the measure
    fence: float = 8.0
    min_documents: int = 200
    sketch_k: int = 200


# Measures judged against the group, with their least spread.
ADAPTIVE = {"symbol_rate": 0.005, "upper_rate": 0.03, "mark_rate": 0.01, "dup_line_rate": 0.06}


def _repeat_words(words: Column) -> Column:
    """Words lying in three-word windows that occur twice or more."""
    def covered(windows: Column) -> Column:
        def count(order: Column) -> Column:
            repeated = F.filter(order, lambda x, i: (x["h"] == F.get(order, i - 1)["h"])
                                | (x["h"] == F.get(order, i + 1)["h"]))
            places = F.sort_array(F.transform(repeated, lambda x: x["i"]))
            return let(places, lambda p: F.aggregate(
                F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(
                    F.get(p, i + 1) - x, F.lit(3)))),
                F.lit(0).cast("long"), lambda a, x: a + x))

        order = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")) \
            .otherwise(let(order, count))

    hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(
        let(F.slice(hashes, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))), covered))


def measures(text: Column) -> Column:
    """Counts over the whole text, as one struct."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def count(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
            let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))
            .alias("n_dup_lines"),
            _repeat_words(w).alias("n_repeat_words"),
            F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long").alias("n_upper"),
            F.length(F.regexp_replace(text, r"[^!?;:=_~^{}\[\]\\]+", "")).cast("long").alias("n_marks"),
            F.size(lines).cast("long").alias("n_lines"))

    return let(words, count)


def _measured(df: DataFrame, carry: list[str]) -> DataFrame:
    """row (the carried columns), language, source, counts m and the rates of a document."""
    m = F.col("m")
    chars = F.greatest(m["word_chars"], F.lit(1))
    return (df.select(row_of(df, carry), df["lang"], df["source"], measures(df["text"]).alias("m"))
            .withColumn("rates", F.struct(
                (m["n_symbols"] / chars).alias("symbol_rate"),
                (m["n_upper"] / chars).alias("upper_rate"),
                (m["n_marks"] / chars).alias("mark_rate"),
                (m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1))).alias("dup_line_rate"))))


def group_sketches(measured: DataFrame, rules: QualityRules) -> DataFrame:
    """One quantile sketch per measure for every language and source."""
    return measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(f"rates.{c}", rules.sketch_k).alias(c) for c in ADAPTIVE])


def group_fences(sketches: DataFrame, rules: QualityRules) -> DataFrame:
    """Highest usual value of each measure per language and source.

    Merges the group sketches upwards and lets small groups take the level above.
    """
    def merged(*keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(
            F.sum("n").alias("n"), *[F.kll_merge_agg_double(c).alias(c) for c in ADAPTIVE])

    def fences(level: DataFrame, *keys: str) -> DataFrame:
        def fence(name: str, least: float) -> Column:
            middle = F.kll_sketch_get_quantile_double(name, F.lit(0.5))
            upper = F.kll_sketch_get_quantile_double(name, F.lit(0.75))
            return (middle + rules.fence * F.greatest(upper - middle, F.lit(least))).alias(name)
        return level.select(*keys, "n", F.struct(*[fence(c, s) for c, s in ADAPTIVE.items()])
                            .alias("fence"))

    own = fences(sketches, "lang", "source").alias("own")
    lang = fences(merged("lang"), "lang").alias("by_lang")
    whole = fences(merged()).alias("whole")
    big = rules.min_documents
    return (own.join(lang, F.col("own.lang").eqNullSafe(F.col("by_lang.lang")))
            .join(F.broadcast(whole))  # one row
            .select("own.lang", "own.source",
                    F.when(F.col("own.n") >= big, F.col("own.fence"))
                    .when(F.col("by_lang.n") >= big, F.col("by_lang.fence"))
                    .otherwise(F.col("whole.fence")).alias("fence")))


def judge(df: DataFrame, rules: QualityRules = QualityRules(),
          carry: list[str] | None = None) -> DataFrame:
    """Columns row (the carried input columns, all by default), m, rates, base_failed, kept.

    The measured rows are stored once; sketches and the final join read them from there,
    so texts are never shuffled and never measured twice.
    """
    measured = save_table(_measured(df, carry or df.columns), "quality-measures")
    fences = save_table(group_fences(group_sketches(measured, rules), rules), "quality-fences")
    m, group = F.col("m"), ["lang", "source"]
    base_failed = (m["n_words"] < rules.min_words) | (
        100 * m["n_repeat_words"] > rules.max_repeat_percent * m["n_words"])
    usual = F.lit(True)
    for name in ADAPTIVE:
        usual = usual & (F.col(f"rates.{name}") <= F.col(f"fence.{name}"))
    same = [measured[c].eqNullSafe(fences[c]) for c in group]
    return (measured.join(fences, same, "left")
            .select("row", "m", "rates", base_failed.alias("base_failed"),
                    (~base_failed & F.coalesce(usual, F.lit(True))).alias("kept")))


def keep_good(df: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of df that pass, with df's own columns."""
    return judge(df, rules).where("kept").select("row.*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every stored document."""
    return judge(read_table(spark, data_dir, "documents"), carry=["doc_id"]).select(
        "row.doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines",
        "m.n_repeat_words", "base_failed", "kept", "rates.*")
