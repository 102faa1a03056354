"""Alert review jobs: strongest alerts, their events, parsed baselines and bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.functions import display, history
from tickwatch.operators import review
from tickwatch.sources.landed import read_landed_alerts, read_landed_events
from tickwatch.sources.tables import quote_events, read_table

REVIEW_DAY = "2026-03-12"  # the day the review view opens on
REVIEW_T = 2.5  # the review threshold the bands are drawn with


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_log")


def strongest_alert_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.strongest_alert_per_key(_alerts(spark, data_dir))


def alerts_with_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = quote_events(read_table(spark, data_dir, "quote_snapshots"))
    return review.alerts_with_events(_alerts(spark, data_dir), events)


def alerts_to_review(spark: SparkSession, data_dir: str, day: str = REVIEW_DAY,
                     n: int = 10) -> DataFrame:
    events = quote_events(read_table(spark, data_dir, "quote_snapshots"))
    return review.alerts_to_review(_alerts(spark, data_dir), events, day, n)


def parse_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.parse_value_history(_alerts(spark, data_dir))


def parse_time_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.parse_time_history(_alerts(spark, data_dir))


def alert_bands(spark: SparkSession, data_dir: str, t: float = REVIEW_T) -> DataFrame:
    return display.alert_bands(_alerts(spark, data_dir), t)


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.alert_context(_alerts(spark, data_dir))


def round_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return display.round_stats(_alerts(spark, data_dir)).select(
        "alert_id", "curr_price", "mean", "std", "z_score")


def verify_alert_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.verify_alert_stats(_alerts(spark, data_dir))


def busiest_alert_day(spark: SparkSession, landing: str) -> str | None:
    """The date folder holding the most alert rows (ties to the earliest).

    Only this one date is brought to the driver, so the day's read can be pruned.
    """
    best = read_landed_alerts(spark, landing).groupBy("event_dt").count().orderBy(
        F.desc("count"), "event_dt").first()
    return str(best["event_dt"]) if best else None


def review_set(raw: DataFrame, alerts: DataFrame, n: int = 10, t: float = REVIEW_T) -> DataFrame:
    """Each coin's strongest alert with its event, the n lowest ids, baselines with bands."""
    best = review.strongest_alert_per_key(alerts).orderBy(F.col("id").asc_nulls_last()).limit(n)
    symbols = raw.select("event_id", "symbol")
    keys = [F.col(c).asc_nulls_last() for c in ("id", "event_id", "symbol")]
    top = best.join(symbols, "event_id", "left").orderBy(*keys).limit(n)
    pts = review.alert_points(top, "past_vals", "past_timestamps", "curr_val",
                              require_lists=False)
    mean, std = F.col("mean"), F.col("std")
    return pts.select(
        "id", "event_id", "symbol", F.col("point").cast("int"), "ts", "value", "is_current",
        (mean - F.lit(t) * std).alias("band_lower"), (mean + F.lit(t) * std).alias("band_upper"),
        (F.col("z_score") > F.lit(t)).alias("is_anomaly"),
        (mean - F.lit(5 * t) * std).alias("view_lower"),
        (mean + F.lit(5 * t) * std).alias("view_upper"))


def alert_review_set(spark: SparkSession, landing: str, day: str | None = None,
                     n: int = 10, t: float = REVIEW_T) -> DataFrame:
    """The review job over landed files: one day's events and alerts, busiest day by default."""
    day = day or busiest_alert_day(spark, landing) or "0001-01-01"
    return review_set(read_landed_events(spark, landing, day), read_landed_alerts(spark, landing, day), n, t)
