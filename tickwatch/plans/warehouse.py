"""Warehouse tables of events and alerts, partitioned by event date and load.

Tables are Parquet catalog tables at an explicit location, so their data outlives
the session and any session can attach them again with ``create_tables``.
Every load writes partitions of its own, so a load that is repeated after a failure
replaces what it had written and never doubles a row. Each row names the landed file it came
from, if any, so that loads can be accounted for and repaired.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.schemas import ALERT_FILE_FIELDS, CSV_TIME, EVENT_FIELDS, FILE_ROWS, RAW_FILE_COLUMNS

EVENTS_TABLE = "raw_events"
ALERTS_TABLE = "raw_alerts"


def _ddl(fields) -> str:
    return ", ".join(f"`{n}` {t.simpleString().upper()}" for n, t in fields)


def create_tables(spark: SparkSession, root: str, database: str = "tickwatch") -> None:
    """Create the database and both tables if absent, partitioned by event_dt."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{EVENTS_TABLE}` ({_ddl(EVENT_FIELDS)}, source_file STRING, load_id STRING) "
              f"USING parquet PARTITIONED BY (event_dt, load_id) LOCATION '{root}/{EVENTS_TABLE}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{ALERTS_TABLE}` ({_ddl(ALERT_FILE_FIELDS)}, source_file STRING, load_id STRING) "
              f"USING parquet PARTITIONED BY (event_dt, load_id) LOCATION '{root}/{ALERTS_TABLE}'")


# text is kept as it is, spaces included
FILE_CSV = {"header": "true", "timestampFormat": CSV_TIME, "maxRecordsPerFile": str(FILE_ROWS),
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
OVERWRITE = "spark.sql.sources.partitionOverwriteMode"


def _append(df: DataFrame, table: str, fields, load_id: str | None) -> None:
    spark = df.sparkSession
    source = F.col("source_file") if "source_file" in df.columns else F.lit(None).cast("string")
    rows = df.select(*[F.col(n).cast(t).alias(n) for n, t in fields], source.alias("source_file"),
                     F.lit(load_id or uuid.uuid4().hex).alias("load_id"))
    rows = rows.select(spark.table(table).columns).hint("rebalance", F.col("event_dt"))
    before = spark.conf.get(OVERWRITE)
    spark.conf.set(OVERWRITE, "dynamic")  # only this load's partitions are replaced
    try:
        rows.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(OVERWRITE, before)


def append_events(events: DataFrame, database: str = "tickwatch", load_id: str | None = None) -> None:
    """Add events as one load; the same load_id again replaces its rows."""
    _append(events, f"`{database}`.`{EVENTS_TABLE}`", EVENT_FIELDS, load_id)


def append_alert_rows(alerts: DataFrame, database: str = "tickwatch", load_id: str | None = None) -> None:
    """Add alerts as one load; the same load_id again replaces its rows."""
    _append(alerts, f"`{database}`.`{ALERTS_TABLE}`", ALERT_FILE_FIELDS, load_id)


def scan_events(spark: SparkSession, database: str = "tickwatch") -> DataFrame:
    """The loaded events as the dashboard uses them, newest first."""
    return spark.table(f"`{database}`.`{EVENTS_TABLE}`").select(
        "event_id", "id", "name", "symbol", "price", "event_ts", "volume_24h", "event_dt").orderBy(
        F.col("event_ts").desc_nulls_last())


def scan_alerts(spark: SparkSession, database: str = "tickwatch") -> DataFrame:
    """The loaded alerts as the dashboard uses them, newest first.

    curr_price is the value that raised the alert, whichever detector version wrote it.
    """
    return spark.table(f"`{database}`.`{ALERTS_TABLE}`").select(
        "alert_id", "event_id", "id", "event_ts", F.col("curr_val").alias("curr_price"), "mean", "std",
        "z_score", "event_dt").orderBy(F.col("event_ts").desc_nulls_last())


def write_raw_files(events: DataFrame, root: str) -> None:
    """Events as header CSV files under ``<root>/raw_output/event_dt=YYYY-MM-DD/``.

    A day gets as many files as its volume needs, since a file is read back by one task.
    """
    (events.select(*RAW_FILE_COLUMNS, "event_dt").hint("rebalance", F.col("event_dt"))
     .write.mode("append").options(**FILE_CSV).partitionBy("event_dt").csv(f"{root}/raw_output"))
