"""Stretches of a coin's quotes that the detector could not judge for lack of recent points.

A quote without a score has few others in the window before it, so a coin has only a handful of
them in any one window. Each window-long chunk of time is therefore summed up by its short list
of unjudged quotes and by one row for the judged ones between two of them. Only these summaries
are put in order per coin; their number depends on the time covered, not on the number of quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.plans.workspace import save_table


def blind_spots(scored: DataFrame, window_us: int) -> DataFrame:
    """One row per coin and run of quotes without z_score, with the judged quotes around it.

    scored holds the rows of trailing_zscore for windows of window_us microseconds.
    """
    # the scores are costly and needed twice
    rows = save_table(scored.select(
        "id", F.floor(F.unix_micros("event_ts") / window_us).alias("chunk"), "event_ts",
        F.struct("event_ts", "event_id", "seq").alias("at"), F.col("z_score").isNull().alias("blind")), "scored")
    unjudged = rows.where("blind").groupBy("id", "chunk").agg(F.collect_list("at").alias("unjudged"))
    place = F.coalesce(F.size(F.filter("unjudged", lambda b: b <= F.col("at"))), F.lit(0))
    parts = (rows.join(unjudged, ["id", "chunk"], "left").groupBy("id", "chunk", place.alias("place"), "blind")
             .agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"), F.count(F.lit(1)).alias("quotes")))

    # an unjudged quote shares its place with the judged ones that follow it
    order = Window.partitionBy("id").orderBy("chunk", "place", F.desc("blind"))
    opens = ~F.coalesce(F.lag("blind").over(order), F.lit(False))
    around = parts.withColumn("opens", opens).select(
        "*", F.when(F.col("opens"), F.lag("last").over(order)).alias("previous_at"),
        F.when(~F.lead("blind").over(order), F.lead("first").over(order)).alias("resumed_at"),
        F.count_if(F.col("blind") & F.col("opens")).over(order).alias("run"))
    return around.where("blind").groupBy("id", "run").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("quotes").alias("quotes"),
        F.max("previous_at").alias("previous_at"), F.max("resumed_at").alias("resumed_at")).drop("run")
