"""Content hash that links raw events and alerts, and the text forms it hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def double_text(col: Column) -> Column:
    """Shortest decimal that reads back exactly; d.dddE-n outside 0.001 to 10^7."""
    return col.cast("string")


def timestamp_text(col: Column) -> Column:
    """yyyy-MM-dd HH:mm:ss in the session zone (UTC), fraction only when non-zero."""
    return col.cast("string")


def event_id_col(id_col: str = "id", price_col: str = "price", ts_col: str = "event_ts") -> Column:
    """Lower-case hex SHA-256 of the non-NULL parts of id, price and time joined by '||'.

    The hash always covers price, whichever metric is tracked, so equal id, price and
    time give equal ids and repeated polls of one quote share an id.
    """
    return F.sha2(
        F.concat_ws(
            "||",
            F.col(id_col).cast("string"),
            double_text(F.col(price_col)),
            timestamp_text(F.col(ts_col)),
        ),
        256,
    )


def with_event_id(df: DataFrame, id_col: str = "id", price_col: str = "price",
                  ts_col: str = "event_ts") -> DataFrame:
    """Add the event_id column."""
    return df.withColumn("event_id", event_id_col(id_col, price_col, ts_col))


def with_processing_time(df: DataFrame, now: Column | None = None) -> DataFrame:
    """Stamp one processing time on every row; current_timestamp is fixed per query."""
    return df.withColumn("processing_time", F.current_timestamp() if now is None else now)


def with_event_date(df: DataFrame, ts_col: str = "event_ts") -> DataFrame:
    """UTC date of the event time, so replayed rows land in their own date."""
    return df.withColumn("event_dt", F.to_date(F.col(ts_col)))
