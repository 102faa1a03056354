"""Data-quality views of the quote feed: repeated events, late arrivals, alert rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUOTE_COLUMNS = ["id", "name", "symbol", "price", "last_updated", "volume_24h",
                 "volume_change_24h", "percent_change_1h", "percent_change_24h"]


def repeated_events(events: DataFrame, compare: list[str] | None = None) -> DataFrame:
    """event_ids carried by more than one row, with whether those rows are identical.

    Identical means equal in every compared column, NULL equal to NULL and NaN equal
    to NaN (grouping semantics). Counting distinct row contents per event_id is a
    two-phase aggregate, so no group is ever collected in one place.
    """
    cols = compare or QUOTE_COLUMNS
    content = F.struct(*[F.col(c) for c in cols])
    groups = events.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(content).alias("_variants"),
        F.min("id").alias("id"),
        F.min("event_ts").alias("event_ts"))
    return groups.where(F.col("copies") > 1).select(
        "event_id", "id", "event_ts", F.col("copies").cast("long"),
        (F.col("_variants") == 1).alias("identical"))


def late_quotes(events: DataFrame, delay_seconds: int = 3 * 3600, bucket_seconds: int = 60,
                arrival_col: str = "polled_at") -> DataFrame:
    """Rows at or behind an event-time watermark that trails the newest time seen so far.

    For a row, watermark = (latest event_ts among rows that arrived strictly earlier)
    - delay. The running maximum is computed in two levels so no single task sees
    the whole feed: arrival time is cut into buckets; one small aggregate gives each
    bucket's maximum and a prefix maximum over buckets, and a per-bucket window
    gives the maximum of earlier arrivals inside the bucket.
    """
    width = bucket_seconds * 1_000_000
    arr_us = F.unix_micros(F.col(arrival_col))
    rows = events.withColumn("_arr", arr_us).withColumn(
        "_bucket", ((arr_us - F.pmod(arr_us, F.lit(width))) / F.lit(width)).cast("long"))
    per_bucket = rows.groupBy("_bucket").agg(F.max("event_ts").alias("_bmax"))
    # one row per arrival bucket (time span / bucket width): bounded by the span, not the volume
    before = per_bucket.withColumn(
        "_prior", F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1))).select("_bucket", "_prior")
    inside = Window.partitionBy("_bucket").orderBy("_arr").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.max("event_ts").over(inside))
    rows = rows.join(before, "_bucket", "left")
    seen = F.greatest(F.col("_prior"), F.col("_inside"))
    wm = seen - F.make_dt_interval(secs=F.lit(delay_seconds))
    rows = rows.withColumn("watermark", wm)
    late = rows.where(F.col("event_ts").isNotNull() & (F.col("event_ts") <= F.col("watermark")))
    lateness = F.floor((F.unix_micros("watermark") - F.unix_micros("event_ts")) / F.lit(1_000_000))
    return late.select("id", "event_id", "event_ts", F.col(arrival_col).alias("polled_at"),
                       "watermark", lateness.cast("long").alias("lateness_seconds"))


def alert_rate_by_day(events: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per event date: distinct events, distinct alerted events and their ratio."""
    ev = (events.withColumn("event_dt", F.to_date("event_ts"))
          .where(F.col("event_dt").isNotNull())
          .groupBy("event_dt").agg(F.count_distinct("event_id").alias("events")))
    al = (alerts.where(F.col("event_dt").isNotNull())
          .groupBy("event_dt").agg(F.count_distinct("event_id").alias("alerts")))
    both = ev.join(al, "event_dt", "full")
    events_n = F.coalesce(F.col("events"), F.lit(0)).cast("long")
    alerts_n = F.coalesce(F.col("alerts"), F.lit(0)).cast("long")
    return both.select("event_dt", events_n.alias("events"), alerts_n.alias("alerts"),
                       F.when(events_n > 0, alerts_n / events_n).alias("rate"))


def reconcile_alerts(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Alerts of a fresh detector run against stored ones, one row per event_id of either.

    A load that ran twice shows in stored_rows and changes no status.
    """
    def side(alerts: DataFrame, name: str) -> DataFrame:
        return alerts.groupBy("event_id").agg(F.count(F.lit(1)).alias(f"{name}_rows"), F.min("id").alias(f"{name}_id"),
                                              F.max("z_score").alias(f"{name}_z"))

    both = side(fresh, "fresh").join(side(stored, "stored"), "event_id", "full")
    status = F.when(F.col("stored_rows").isNull(), "missing").when(F.col("fresh_rows").isNull(), "unexplained") \
        .otherwise("agreed")
    return both.select("event_id", F.coalesce("fresh_id", "stored_id").alias("id"), status.alias("status"),
                       F.coalesce("fresh_rows", F.lit(0)).alias("fresh_rows"),
                       F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"), "fresh_z", "stored_z")
