"""Column lists and schemas of quotes, events and alerts."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields of one flat quote, in feed order.
QUOTE_FIELDS = [
    ("id", T.IntegerType()),
    ("name", T.StringType()),
    ("symbol", T.StringType()),
    ("price", T.DoubleType()),
    ("last_updated", T.TimestampType()),
    ("volume_24h", T.DoubleType()),
    ("volume_change_24h", T.DoubleType()),
    ("percent_change_1h", T.DoubleType()),
    ("percent_change_24h", T.DoubleType()),
]
QUOTE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in QUOTE_FIELDS])

# The six measures a listing carries per conversion currency.
MEASURES = ["price", "last_updated", "volume_24h", "volume_change_24h",
            "percent_change_1h", "percent_change_24h"]

# Event table columns, in table order.
EVENT_FIELDS = [
    ("event_id", T.StringType()),
    ("id", T.IntegerType()),
    ("name", T.StringType()),
    ("symbol", T.StringType()),
    ("price", T.DoubleType()),
    ("event_ts", T.TimestampType()),
    ("volume_24h", T.DoubleType()),
    ("volume_change_24h", T.DoubleType()),
    ("percent_change_1h", T.DoubleType()),
    ("percent_change_24h", T.DoubleType()),
    ("processing_time", T.TimestampType()),
    ("event_dt", T.DateType()),
]
EVENT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in EVENT_FIELDS])

# Column order of raw event CSV files as the detector writes them.
RAW_FILE_COLUMNS = ["id", "name", "symbol", "price", "event_ts", "volume_24h",
                    "volume_change_24h", "percent_change_1h", "percent_change_24h",
                    "processing_time", "event_id"]

# Alert columns as the current detector writes them (lists as text in files).
ALERT_FILE_FIELDS = [
    ("id", T.IntegerType()),
    ("event_id", T.StringType()),
    ("event_ts", T.TimestampType()),
    ("curr_val", T.DoubleType()),
    ("past_vals", T.StringType()),
    ("column_name_for_val_tracked", T.StringType()),
    ("past_timestamps", T.StringType()),
    ("mean", T.DoubleType()),
    ("std", T.DoubleType()),
    ("z_score", T.DoubleType()),
    ("alert_id", T.StringType()),
    ("event_dt", T.DateType()),
]
ALERT_FILE_COLUMNS = [n for n, _ in ALERT_FILE_FIELDS if n != "event_dt"]

# Older alert files name two columns differently and carry a flag we drop.
ALERT_ALIASES = {"curr_price": "curr_val", "past_prices": "past_vals"}
LEGACY_ALERT_COLUMNS = ["id", "event_id", "event_ts", "curr_price", "past_prices",
                        "past_timestamps", "mean", "std", "is_anomaly", "z_score", "alert_id"]

# The warehouse alert table: older names, lists as text.
ALERT_TABLE_FIELDS = [
    ("alert_id", T.StringType()),
    ("event_id", T.StringType()),
    ("id", T.IntegerType()),
    ("event_ts", T.TimestampType()),
    ("curr_price", T.DoubleType()),
    ("past_prices", T.StringType()),
    ("past_timestamps", T.StringType()),
    ("mean", T.DoubleType()),
    ("std", T.DoubleType()),
    ("z_score", T.DoubleType()),
    ("event_dt", T.DateType()),
]
ALERT_TABLE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in ALERT_TABLE_FIELDS])

# Stored listing response body.
LISTING_QUOTE = T.StructType([
    T.StructField("price", T.DoubleType()),
    T.StructField("last_updated", T.TimestampType()),
    T.StructField("volume_24h", T.DoubleType()),
    T.StructField("volume_change_24h", T.DoubleType()),
    T.StructField("percent_change_1h", T.DoubleType()),
    T.StructField("percent_change_24h", T.DoubleType()),
])
LISTING_BODY = T.StructType([
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("quote", T.MapType(T.StringType(), LISTING_QUOTE)),
    ]))),
])

# Times in CSV files keep their microseconds.
CSV_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
FILE_ROWS = 1_000_000  # most rows of one landed file
