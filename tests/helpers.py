"""Small event tables built inside the tests."""

from __future__ import annotations

import datetime as dt
import pathlib

from pyspark.sql import DataFrame, SparkSession

from tickwatch.functions.ids import event_id_col

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)
EVENT_DDL = "id INT, price DOUBLE, event_ts TIMESTAMP, percent_change_1h DOUBLE"


def events(spark: SparkSession, rows) -> DataFrame:
    """rows: (id, minutes after T0 or a datetime, metric value[, price])."""
    data = []
    for r in rows:
        key, when, value = r[0], r[1], r[2]
        price = r[3] if len(r) > 3 else (value if value is not None else 1.0)
        if when is None or isinstance(when, dt.datetime):
            ts = when
        else:
            ts = T0 + dt.timedelta(minutes=when)
        data.append((key, price, ts, value))
    df = spark.createDataFrame(data, EVENT_DDL)
    return df.withColumn("event_id", event_id_col("id", "price", "event_ts"))


def landing(folder, files) -> str:
    """Write (path, content) files below a new folder; returns it."""
    root = folder / f"landing-{len(list(folder.glob('landing-*')))}"
    root.mkdir(parents=True)
    add_files(root, files)
    return str(root)


def add_files(root, files) -> None:
    for path, content in files:
        target = pathlib.Path(root) / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content.encode())
