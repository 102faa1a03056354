"""Data-quality jobs over the polled quotes and the alert table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.config import PRICE_DETECTOR, DetectorConfig
from tickwatch.operators import coverage, episodes, naming, quality
from tickwatch.operators.detect import detect_alerts, trailing_zscore
from tickwatch.plans.workspace import save_table
from tickwatch.sources.tables import quote_events, read_table


def repeated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_events(quote_events(read_table(spark, data_dir, "quote_snapshots")))


def late_quotes(spark: SparkSession, data_dir: str, delay_seconds: int = 3 * 3600) -> DataFrame:
    return quality.late_quotes(quote_events(read_table(spark, data_dir, "quote_snapshots")),
                               delay_seconds)


def alert_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    events = quote_events(read_table(spark, data_dir, "quote_snapshots"))
    return quality.alert_rate_by_day(events, read_table(spark, data_dir, "alert_log"))


def reconcile_alerts(spark: SparkSession, data_dir: str, cfg: DetectorConfig = PRICE_DETECTOR) -> DataFrame:
    """The stored alerts against a new run of the price detector that should have raised them."""
    fresh = detect_alerts(quote_events(read_table(spark, data_dir, "quote_snapshots")), cfg)
    return quality.reconcile_alerts(fresh, read_table(spark, data_dir, "alert_log"))


def alert_episodes(spark: SparkSession, data_dir: str, cfg: DetectorConfig = DetectorConfig()) -> DataFrame:
    """Episodes of successive alerts, to tell moves of the whole market from those of one coin."""
    alerts = detect_alerts(quote_events(read_table(spark, data_dir, "quote_snapshots")), cfg)
    return episodes.alert_episodes(alerts, cfg.window_us)


def detector_blind_spots(spark: SparkSession, data_dir: str, cfg: DetectorConfig = DetectorConfig()) -> DataFrame:
    """When quotes came in but had too few recent ones before them to be judged."""
    scored = trailing_zscore(quote_events(read_table(spark, data_dir, "quote_snapshots")), cfg)
    return coverage.blind_spots(scored, cfg.window_us)


def coin_name_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Each coin's names over time, with the number of alerted events under each.

    The alerts themselves are written with the name of their time, to output if given.
    """
    history = save_table(naming.name_history(read_table(spark, data_dir, "quote_snapshots")), "names")
    named = naming.with_names(read_table(spark, data_dir, "alert_log"), history)
    if output is None:
        named = save_table(named, "named-alerts")
    else:
        named.write.parquet(output)
        named = spark.read.schema(named.schema).parquet(output)
    alerts = named.groupBy("id", "valid_from").agg(F.count_distinct("event_id").alias("alerts"))
    return history.join(alerts, ["id", "valid_from"], "left").select(
        "id", "name", "symbol", "valid_from", "valid_to", F.coalesce("alerts", F.lit(0)).alias("alerts"))
