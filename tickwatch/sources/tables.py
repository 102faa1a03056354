"""Reading stored tables and shaping polled quotes into events."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.functions.ids import event_id_col


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def quote_events(quotes: DataFrame) -> DataFrame:
    """Polled quotes as events: event_ts is the feed's last_updated, plus the content hash.

    Every row stays, repeated polls included; other columns are kept as they are.
    """
    return (quotes
            .withColumn("event_ts", F.col("last_updated"))
            .withColumn("event_id", event_id_col("id", "price", "event_ts")))
