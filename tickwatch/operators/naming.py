"""Names and symbols of coins over time.

A coin keeps its label for long stretches, so its quotes are first reduced to the runs of one
label within each day. Only these few rows per coin and day are then put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def name_history(quotes: DataFrame) -> DataFrame:
    """id, name, symbol, valid_from, valid_to: one row per coin and run of quotes with one label.

    Outer spaces and the symbol's case do not matter. Quotes without id, last_updated, name or
    symbol are left out. Of several quotes at one time, the one polled last counts; ties go to
    the highest name, then symbol. valid_to is NULL for the label still in use.
    """
    label = F.struct(F.trim("name").alias("name"), F.upper(F.trim("symbol")).alias("symbol"))
    named = (quotes.select("id", F.col("last_updated").alias("at"), "polled_at", label.alias("label"))
             .where("id IS NOT NULL AND at IS NOT NULL AND label.name != '' AND label.symbol != ''"))
    times = named.groupBy("id", "at").agg(F.max(F.struct("polled_at", "label"))["label"].alias("label"))
    starts = _label_changes(times, [F.to_date("at")])
    starts = _label_changes(starts, [])
    return starts.select("id", "label.*", F.col("at").alias("valid_from"),
                         F.lead("at").over(Window.partitionBy("id").orderBy("at")).alias("valid_to"))


def _label_changes(rows: DataFrame, within: list) -> DataFrame:
    """The rows whose label differs from the one before, the first of each group included."""
    before = F.lag("label").over(Window.partitionBy("id", *within).orderBy("at"))
    return rows.withColumn("before", before).where("before IS NULL OR before != label").drop("before")


def with_names(alerts: DataFrame, history: DataFrame) -> DataFrame:
    """Every alert once, with name, symbol and valid_from of the label in use at its event_ts.

    Alerts before a coin's first label take that one. All three are NULL where the coin has no
    label or the alert no time. A coin's labels travel as one short list, so that no alert meets
    more than one row of the history.
    """
    labels = history.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("valid_from", "name", "symbol"))).alias("labels"))
    begun = F.filter("labels", lambda l: l["valid_from"] <= F.col("event_ts"))
    found = F.when(F.col("event_ts").isNotNull(), F.get("labels", F.greatest(F.size(begun), F.lit(1)) - 1))
    own = [c for c in alerts.columns if c not in ("name", "symbol", "valid_from")]
    return (alerts.select(*own).join(labels, "id", "left").withColumn("label", found)
            .select(*own, "label.name", "label.symbol", "label.valid_from"))
