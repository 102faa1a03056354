"""Ingest jobs: flatten listing responses, encode topic messages, backfill the event table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickwatch.functions.ids import with_event_date, with_processing_time
from tickwatch.plans.warehouse import append_events, create_tables, write_raw_files
from tickwatch.plans.workspace import database_for, new_run_dir
from tickwatch.schemas import CSV_TIME, EVENT_FIELDS, QUOTE_FIELDS, QUOTE_SCHEMA
from tickwatch.sources import listings, messages
from tickwatch.sources.tables import quote_events, read_table


# Quotes are doubled, spaces kept, and empty text stands for NULL.
ARCHIVE_CSV = {"header": "true", "escape": '"', "nullValue": "", "emptyValue": "", "timestampFormat": CSV_TIME,
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def flatten_listings(spark: SparkSession, data_dir: str, currency: str = "EUR") -> DataFrame:
    """Stored listing responses as quotes, measures in the euro conversion by default."""
    return listings.flatten_listings(read_table(spark, data_dir, "listing_responses"), currency)


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.encode_messages(read_table(spark, data_dir, "quote_snapshots"))


def event_rows(quotes: DataFrame, now=None) -> DataFrame:
    """Polled quotes as event-table rows: event id, one processing time, event date."""
    events = with_event_date(with_processing_time(quote_events(quotes), now))
    return events.select(*[name for name, _ in EVENT_FIELDS])


def backfill_events(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                    database: str | None = None, raw_csv_root: str | None = None) -> DataFrame:
    """Append every polled quote to the event table (created if absent), by event date.

    With ``raw_csv_root`` the same rows are also written as header CSV files under
    ``raw_output/event_dt=YYYY-MM-DD/``. Returns the rows this run appended.
    """
    root = warehouse or new_run_dir(spark, "warehouse")
    database = database or database_for(root)
    create_tables(spark, root, database)
    # current_timestamp() is fixed once per query, so the run has one processing time
    rows = event_rows(read_table(spark, data_dir, "quote_snapshots"))
    batch = new_run_dir(spark, "events-batch")
    rows.write.parquet(batch)  # one written copy feeds the table append and the report
    written = spark.read.parquet(batch)
    append_events(written, database)
    if raw_csv_root:
        write_raw_files(written, raw_csv_root)
    return written


def append_csv(quotes: DataFrame, folder: str) -> None:
    """Append quotes to a folder of CSV files with a header. All text is kept as it is."""
    (quotes.select(*[name for name, _ in QUOTE_FIELDS]).write.mode("append").options(**ARCHIVE_CSV)
     .option("quoteAll", "true").csv(folder))


def read_csv_archive(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(QUOTE_SCHEMA).options(**ARCHIVE_CSV).option("multiLine", "true").csv(folder)


def append_quotes_csv(spark: SparkSession, data_dir: str, archive: str | None = None) -> DataFrame:
    """Append the dollar quotes of all stored responses to a CSV archive and read it back."""
    folder = archive or new_run_dir(spark, "quote-archive")
    append_csv(flatten_listings(spark, data_dir, "USD"), folder)
    return read_csv_archive(spark, folder)


def quarantine_messages(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Set aside the stored messages that the detector cannot use, each with its reason.

    They are added to the folder quarantine under out, and all others, as typed events, to
    the folder events. Returns the messages that this run set aside, bytes unchanged.
    """
    root, load = out or new_run_dir(spark, "messages"), f"load_id={uuid.uuid4().hex}"
    checked = messages.with_fault(read_table(spark, data_dir, "quote_messages"))
    bad = checked.where("reason IS NOT NULL").select(
        "topic", "partition", "offset", "timestamp", "key", "value", "reason")
    bad.write.parquet(f"{root}/quarantine/{load}")
    messages.decode_quotes(checked.where("reason IS NULL")).write.parquet(f"{root}/events/{load}")
    return spark.read.schema(bad.schema).parquet(f"{root}/quarantine/{load}")
