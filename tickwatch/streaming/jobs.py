"""Streaming jobs: raw event sink, alert sink, and the runner that starts both.

The source is the quote topic (``kafka_source``) or, for replays, a folder holding a
stored copy of the topic read as a file stream. Both queries decode the same way,
have their own checkpoint, and neither repeat nor lose a micro-batch after a restart: raw
events go through Spark's file sink with its commit log, alerts to one folder a batch.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwatch.config import DetectorConfig
from tickwatch.functions.ids import with_event_date, with_processing_time
from tickwatch.plans.detection import write_ordered_alerts
from tickwatch.plans.workspace import is_folder, new_run_dir, path_exists
from tickwatch.schemas import CSV_TIME
from tickwatch.sources.messages import decode_quotes
from tickwatch.sources.tables import read_table
from tickwatch.streaming.detector import detect_stream

RAW_COLUMNS = ["topic", "partition", "offset", "event_id", "id", "name", "symbol", "price",
               "event_ts", "volume_24h", "volume_change_24h", "percent_change_1h",
               "percent_change_24h", "processing_time", "event_dt"]
ALERT_DDL = ("id INT, event_id STRING, event_ts TIMESTAMP, curr_val DOUBLE, past_vals ARRAY<DOUBLE>, "
             "column_name_for_val_tracked STRING, past_timestamps ARRAY<TIMESTAMP>, mean DOUBLE, "
             "std DOUBLE, z_score DOUBLE, alert_id STRING, event_dt DATE")
RAW_DDL = ("topic STRING, partition INT, offset BIGINT, event_id STRING, id INT, name STRING, "
           "symbol STRING, price DOUBLE, event_ts TIMESTAMP, volume_24h DOUBLE, "
           "volume_change_24h DOUBLE, percent_change_1h DOUBLE, percent_change_24h DOUBLE, "
           "processing_time TIMESTAMP, event_dt DATE")
LIVE_TRIGGER = {"processingTime": "1 minute"}
REPLAY_TRIGGER = {"availableNow": True}


def stored_topic_stream(spark: SparkSession, path: str) -> DataFrame:
    """A stored copy of the topic (a Parquet file, or a folder of them) read as a file stream."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if is_folder(spark, path):
        return reader.option("maxFilesPerTrigger", 1000).parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def replayed_topic_stream(spark: SparkSession, data_dir: str, steps: int = 4, files: int | None = None) -> DataFrame:
    """The stored topic as a stream of several micro-batches, in order of arrival.

    The messages are written in steps, each an equal part of the time covered, and read
    step by step, so that watermark, late rows and idle coins act as on the live topic. A step has
    as many files as the session has tasks at a time. Messages without an arrival time come first.
    """
    messages, folder = read_table(spark, data_dir, "quote_messages"), new_run_dir(spark, "topic")
    files = files or spark.sparkContext.defaultParallelism
    span = messages.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    low, high = (v or 0 for v in span)
    width = (high - low) // steps + 1
    arrived = F.coalesce(F.unix_micros("timestamp"), F.lit(low))
    for k in range(steps):
        (messages.where((arrived >= low + width * k) & (arrived < low + width * (k + 1)))
         .repartition(files).write.parquet(f"{folder}/step-{k}"))
    return (spark.readStream.schema(messages.schema).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", files).parquet(folder))


def raw_events(messages: DataFrame) -> DataFrame:
    """Every message as an event: decoded quote, id hash, batch time and event date."""
    decoded = decode_quotes(messages)
    return with_event_date(with_processing_time(decoded)).select(*RAW_COLUMNS)


def start_raw_sink(messages: DataFrame, path: str, checkpoint: str, trigger=None,
                   fmt: str = "parquet") -> StreamingQuery:
    """Append raw events to files partitioned by event_dt (CSV with a header when asked)."""
    writer = (raw_events(messages).writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy("event_dt")
              .trigger(**(trigger or LIVE_TRIGGER)))
    if fmt == "csv":
        writer = writer.option("header", "true").option("timestampFormat", CSV_TIME)
    return writer.start(path)


def start_alert_sink(messages: DataFrame, path: str, checkpoint: str, cfg: DetectorConfig,
                     trigger=None, fmt: str = "parquet") -> StreamingQuery:
    """Write alerts of the stateful detector to files by event_dt, ordered by coin and z-score.

    Each micro-batch has folders of its own, named after the checkpoint and its number, so a batch
    that is repeated after a failure replaces its files.
    """
    name = hashlib.sha1(checkpoint.encode()).hexdigest()[:8]

    def write(alerts: DataFrame, batch: int) -> None:
        write_ordered_alerts(alerts, path, fmt, f"{name}-{batch}")

    return (detect_stream(decode_quotes(messages), cfg).writeStream.foreachBatch(write).outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(**(trigger or LIVE_TRIGGER)).start())


def _raise_failure(queries: list[StreamingQuery]) -> None:
    for q in queries:
        if not q.isActive and q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")


def await_all(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Wait until every query ends; if one fails, stop the others and raise its error."""
    try:
        while active := [q for q in queries if q.isActive]:
            active[0].awaitTermination(1)
            _raise_failure(queries)
        _raise_failure(queries)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def run_queries(spark: SparkSession, source: DataFrame, out_root: str, checkpoint_root: str,
                cfg: DetectorConfig, trigger=None, fmt: str = "parquet") -> list[StreamingQuery]:
    """Start the raw-event and alert queries on one source with separate checkpoints."""
    raw_q = start_raw_sink(source, f"{out_root}/raw_output", f"{checkpoint_root}/raw", trigger, fmt)
    alert_q = start_alert_sink(source, f"{out_root}/alerts", f"{checkpoint_root}/alerts", cfg,
                               trigger, fmt)
    return [raw_q, alert_q]


def read_sink(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read what a sink has written; a sink that has written nothing gives no rows."""
    none = spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).parquet(path).select(none.columns) if path_exists(spark, path) else none


def stream_raw_events(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Replay the stored topic through the raw event sink and read the result back."""
    root = out or new_run_dir(spark, "stream-raw")
    q = start_raw_sink(stored_topic_stream(spark, f"{data_dir}/quote_messages.parquet"), f"{root}/raw_output",
                       f"{root}/_checkpoints/raw", REPLAY_TRIGGER)
    await_all(spark, [q])
    return read_sink(spark, f"{root}/raw_output", RAW_DDL).select(*RAW_COLUMNS)


def stream_alerts(spark: SparkSession, data_dir: str, cfg: DetectorConfig = DetectorConfig(),
                  out: str | None = None) -> DataFrame:
    """Replay the stored topic through the stateful detector and read the alerts back."""
    root = out or new_run_dir(spark, "stream-alerts")
    q = start_alert_sink(replayed_topic_stream(spark, data_dir), f"{root}/alerts",
                         f"{root}/_checkpoints/alerts", cfg, REPLAY_TRIGGER)
    await_all(spark, [q])
    return read_sink(spark, f"{root}/alerts", ALERT_DDL)


def run_detector(spark: SparkSession, data_dir: str, cfg: DetectorConfig | None = None,
                 out: str | None = None) -> DataFrame:
    """Run both queries over the stored topic with settings from the environment."""
    cfg = cfg or DetectorConfig.from_env()
    root = out or new_run_dir(spark, "detector")
    queries = run_queries(spark, replayed_topic_stream(spark, data_dir), root,
                          f"{root}/_checkpoints", cfg, REPLAY_TRIGGER)
    await_all(spark, queries)
    return read_sink(spark, f"{root}/alerts", ALERT_DDL)
