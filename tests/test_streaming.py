"""The streaming detector against the batch detector, restarts and late rows."""

import datetime as dt
import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import T0
from tickwatch.sources.messages import decode_quotes, encode_messages
from tickwatch.streaming.jobs import ALERT_DDL, await_all, read_sink, start_alert_sink, start_raw_sink, stream_raw_events

REPLAY = {"availableNow": True}
QUOTE_DDL = ("id INT, name STRING, symbol STRING, price DOUBLE, last_updated TIMESTAMP, "
             "volume_24h DOUBLE, volume_change_24h DOUBLE, percent_change_1h DOUBLE, "
             "percent_change_24h DOUBLE")


def quotes(spark, rows):
    """rows: (id, minutes after T0, metric)."""
    data = [(k, f"Coin {k}", f"C{k}", 1.0 + m / 1000.0, T0 + dt.timedelta(minutes=m), None, None, v, None)
            for k, m, v in rows]
    return spark.createDataFrame(data, QUOTE_DDL)


def write_batch(spark, folder, i, rows):
    msgs = encode_messages(quotes(spark, rows)).select(
        "key", "value", F.lit("quotes").alias("topic"), F.lit(0).alias("partition"),
        F.lit(i).cast("long").alias("offset"))
    msgs.coalesce(1).write.parquet(os.path.join(folder, f"batch-{i:03d}"))


def file_stream(spark, folder):
    schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT"
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def run_alerts(spark, src, out, cfg):
    q = start_alert_sink(file_stream(spark, src), out, out + "_ck", cfg, REPLAY)
    await_all(spark, [q])
    return read_sink(spark, out, ALERT_DDL)


def test_restart_adds_nothing_and_new_file_loads_alone(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "raw")
    write_batch(spark, src, 0, [(1, 0, 1.0), (1, 5, 2.0)])

    def run():
        q = start_raw_sink(file_stream(spark, src), out, out + "_ck", REPLAY)
        await_all(spark, [q])
        return spark.read.parquet(out).count()

    assert run() == 2
    assert run() == 2
    write_batch(spark, src, 1, [(1, 10, 3.0)])
    assert run() == 3


def test_a_query_that_failed_early_is_reported(spark):
    class Failed:
        isActive, name = False, "alerts"

        def exception(self):
            return "no such topic"

    with pytest.raises(RuntimeError, match="no such topic"):
        await_all(spark, [Failed()])


def test_a_topic_stored_as_a_folder_is_read_whole(spark, tmp_path):
    write_batch(spark, str(tmp_path), 0, [(1, m, 1.0) for m in range(9)])
    stored = spark.read.parquet(f"{tmp_path}/batch-000")
    stored.repartition(3).write.parquet(f"{tmp_path}/data/quote_messages.parquet")
    assert stream_raw_events(spark, f"{tmp_path}/data").count() == 9
