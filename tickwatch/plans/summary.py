"""A small daily table per coin, kept current while detector output lands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.plans.loading import incremental_load
from tickwatch.plans.repair import replace_partitions
from tickwatch.plans.warehouse import ALERTS_TABLE, EVENTS_TABLE
from tickwatch.plans.workspace import database_for

SUMMARY_TABLE = "daily_summary"


def summarise(events: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per coin and day: distinct events and alerts, price range, last price and highest z-score.

    A repeated record changes nothing. close is the price at the latest time that has one; of
    several, the highest.
    """
    priced = F.col("event_ts").isNotNull() & F.col("price").isNotNull()
    raw = events.where("id IS NOT NULL").groupBy("id", "event_dt").agg(
        F.count_distinct("event_id").alias("events"), F.min("price").alias("low"), F.max("price").alias("high"),
        F.max(F.when(priced, F.struct("event_ts", "price")))["price"].alias("close"))
    raised = alerts.where("id IS NOT NULL").groupBy("id", "event_dt").agg(
        F.count_distinct("event_id").alias("alerts"), F.max("z_score").alias("max_z"))
    return raw.join(raised, ["id", "event_dt"], "full").select(
        "id", F.coalesce("events", F.lit(0)).alias("events"), F.coalesce("alerts", F.lit(0)).alias("alerts"),
        "low", "high", "close", "max_z", "event_dt")


def live_daily_summary(spark: SparkSession, landing: str, warehouse: str, files_per_batch: int = 10_000) -> DataFrame:
    """Load what has landed since the last run and bring the summary of the days it touches up to date.

    A day's rows are replaced as a whole, so readers see them before or after a change, and a
    repeated batch gives the same table. Files that land late for an old day correct that day.
    """
    database = database_for(warehouse)
    table = f"`{database}`.`{SUMMARY_TABLE}`"

    def create(session: SparkSession) -> None:
        session.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{warehouse}'")
        session.sql(f"CREATE TABLE IF NOT EXISTS {table} (id INT, events BIGINT, alerts BIGINT, low DOUBLE, high DOUBLE, "
                    f"close DOUBLE, max_z DOUBLE, event_dt DATE) USING parquet PARTITIONED BY (event_dt) "
                    f"LOCATION '{warehouse}/{SUMMARY_TABLE}'")

    def refresh(session: SparkSession, loaded: DataFrame) -> None:
        days = loaded.select("event_dt").distinct()
        dates = [r.event_dt for r in days.collect()]  # the days of one batch
        events, alerts = (session.table(f"`{database}`.`{t}`").where(F.col("event_dt").isin(dates))
                          for t in (EVENTS_TABLE, ALERTS_TABLE))
        if dates:
            replace_partitions(session, table, ["event_dt"], days, summarise(events, alerts))

    create(spark)
    incremental_load(spark, landing, warehouse, after_batch=refresh, files_per_batch=files_per_batch)
    spark.catalog.refreshTable(table)
    return spark.table(table).select("id", "event_dt", "events", "alerts", "low", "high", "close", "max_z")
