"""Alerts of a coin that follow each other closely, joined into episodes.

Alerts that fall into the same stretch of time, one gap long, always belong together, so
each stretch is first summed up by a plain aggregation. Only these summaries, whose number
depends on the time covered and not on the number of alerts, are then put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def alert_episodes(alerts: DataFrame, gap_us: int) -> DataFrame:
    """One row per episode, with its peak and the number of other coins' episodes at the time.

    An alert joins its coin's episode when it comes at most gap_us microseconds after the
    alert before it. Rows without id or event_ts are left out.
    """
    peak = F.struct(~F.isnan("z_score"), -F.col("z_score"), "event_ts", "event_id")  # smallest first
    events = alerts.where("id IS NOT NULL AND event_ts IS NOT NULL").groupBy("id", "event_id", "event_ts").agg(
        F.count(F.lit(1)).alias("alerts"), F.max("z_score").alias("peak_z"), F.min(peak).alias("peak"))
    stretches = events.groupBy("id", F.floor(F.unix_micros("event_ts") / gap_us).alias("stretch")).agg(
        F.min("event_ts").alias("first"), F.max("event_ts").alias("last"), *_totals(),
        F.count_distinct("event_id").alias("events"))
    order = Window.partitionBy("id").orderBy("stretch")
    apart = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order)) > gap_us
    episodes = (stretches.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
                .withColumn("episode", F.sum("new").over(order)).groupBy("id", "episode").agg(
                    F.min("first").alias("started_at"), F.max("last").alias("ended_at"), *_totals(),
                    F.sum("events").alias("events")))
    return _with_overlaps(episodes.select(
        "id", "started_at", "ended_at", "alerts", "events", "peak_z",
        F.col("peak.event_id").alias("peak_event_id")), gap_us)


def _totals() -> list[Column]:
    return [F.sum("alerts").alias("alerts"), F.max("peak_z").alias("peak_z"), F.min("peak").alias("peak")]


def _with_overlaps(episodes: DataFrame, width_us: int) -> DataFrame:
    """Adds overlapping: episodes begun by this one's end, less those over before its start.

    A coin's own episodes never overlap, so only the episode itself has to be taken off.
    Starts and ends are counted within stretches of time and then over earlier stretches.
    """
    ends = episodes.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("is_end"))
    at = F.unix_micros(F.when(F.col("is_end") == 1, F.col("ended_at")).otherwise(F.col("started_at")))
    ends = ends.withColumn("at", at).withColumn("stretch", F.floor(F.col("at") / width_us))
    inside = Window.partitionBy("stretch").orderBy("at")
    # one row per stretch of time
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.groupBy("stretch").agg(F.sum(1 - F.col("is_end")).alias("s"), F.sum("is_end").alias("e")).select(
        "stretch", F.coalesce(F.sum("s").over(earlier), F.lit(0)).alias("begun_before"),
        F.coalesce(F.sum("e").over(earlier), F.lit(0)).alias("over_before"))
    begun = F.sum(1 - F.col("is_end")).over(inside.rangeBetween(Window.unboundedPreceding, 0))
    over = F.coalesce(F.sum("is_end").over(inside.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = ends.withColumn("begun", begun).withColumn("over", over).join(before, "stretch")
    signed = F.when(F.col("is_end") == 1, F.col("begun") + F.col("begun_before")).otherwise(
        -F.col("over") - F.col("over_before"))
    return counted.groupBy(*episodes.columns).agg((F.sum(signed) - 1).cast("long").alias("overlapping"))
