"""Alert review: strongest alert per coin, alerts joined to their events, baselines laid out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.functions.history import parse_times, parse_values
from tickwatch.operators.detect import baseline_stats


def strongest_alert_per_key(alerts: DataFrame, value_col: str = "z_score") -> DataFrame:
    """Each id's highest-z alert (NULL z lowest, ties to the lowest event_id).

    ``row_number() == 1`` lets Spark insert a per-partition group limit before the
    shuffle, so a coin with very many alerts sends one row per map task.
    """
    order = Window.partitionBy("id").orderBy(F.col(value_col).desc_nulls_last(),
                                             F.col("event_id").asc_nulls_last())
    return (alerts.withColumn("_r", F.row_number().over(order))
            .where(F.col("_r") == 1).drop("_r"))


def alerts_with_events(alerts: DataFrame, events: DataFrame) -> DataFrame:
    """Left join from alerts to events on event_id; repeated events multiply the alert."""
    ev = events.select("event_id", "name", "symbol", "price", "percent_change_1h")
    return alerts.join(ev, "event_id", "left").select(
        "alert_id", "event_id", "id", "event_ts", "curr_price", "z_score",
        "name", "symbol", "price", "percent_change_1h")


def alerts_to_review(alerts: DataFrame, events: DataFrame, day, n: int = 10) -> DataFrame:
    """One day's strongest alert per coin with its event, for the n lowest coin ids."""
    daily = alerts.where(F.col("event_dt") == F.to_date(F.lit(str(day))))
    # one row per coin is left, so the lowest ids can be taken before their events are looked up
    best = strongest_alert_per_key(daily).orderBy(F.col("id").asc_nulls_last()).limit(n)
    ev = events.select("event_id", "name", "symbol", "price")
    joined = best.join(ev, "event_id", "left")
    keys = [F.col(c).asc_nulls_last() for c in ("id", "event_id", "name", "symbol", "price")]
    return joined.select("id", "event_id", "event_ts", "curr_price", "mean", "std", "z_score",
                         "name", "symbol", "price").orderBy(*keys).limit(n)


def alert_points(alerts: DataFrame, values_col: str = "past_prices",
                 times_col: str = "past_timestamps", curr_col: str = "curr_price",
                 parsed: bool = False, require_lists: bool = True) -> DataFrame:
    """One row per baseline point (value at time, in list order), then the alert point.

    Lists are text unless ``parsed``; the shorter list is padded with NULL.
    """
    vals = F.col(values_col) if parsed else parse_values(F.col(values_col))
    times = F.col(times_col) if parsed else parse_times(F.col(times_col))
    base = F.transform(F.arrays_zip(vals.alias("value"), times.alias("ts")),
                       lambda p: F.struct(p["value"].alias("value"), p["ts"].alias("ts"),
                                          F.lit(False).alias("is_current")))
    current = F.struct(F.col(curr_col).alias("value"), F.col("event_ts").alias("ts"),
                       F.lit(True).alias("is_current"))
    pts = F.array_append(F.coalesce(base, F.array().cast(
        "array<struct<value:double,ts:timestamp,is_current:boolean>>")), current)
    rows = alerts
    if require_lists:
        rows = rows.where(F.col(values_col).isNotNull() & F.col(times_col).isNotNull())
    return rows.select("*", F.posexplode(pts).alias("point", "p")).select(
        "*", F.col("p.ts").alias("ts"), F.col("p.value").alias("value"),
        F.col("p.is_current").alias("is_current")).drop("p")


def alert_context(alerts: DataFrame) -> DataFrame:
    """Each alert as points: baseline values at their times, then the alerting value."""
    return alert_points(alerts).select("alert_id", "event_id", F.col("point").cast("int"),
                                       "ts", "value", "is_current")


def _close(a, b, rel: float):
    return (a == b) | (F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b)))


def verify_alert_stats(alerts: DataFrame, rel: float = 1e-6) -> DataFrame:
    """Recompute n, mean, population std and z from each alert's own stored baseline."""
    vals = parse_values(F.col("past_prices"))
    base = F.transform(vals, lambda v: F.struct(v.alias("v")))
    stats = baseline_stats(base, F.col("curr_price"), 0)
    rows = alerts.select("*", vals.alias("_vals"), stats.alias("_s"))
    has = F.col("_vals").isNotNull() & (F.size("_vals") > 0)
    n = F.when(has, F.size("_vals")).cast("int")
    mean_calc = F.when(has, F.col("_s.mean"))
    std_calc = F.when(has, F.col("_s.std"))
    z_calc = F.when(has & F.col("curr_price").isNotNull(), F.col("_s.z_score"))
    rows = rows.select("alert_id", "event_id", "mean", "std", "z_score", n.alias("n"),
                       mean_calc.alias("mean_calc"), std_calc.alias("std_calc"),
                       z_calc.alias("z_calc"))
    ok = (_close(F.col("mean"), F.col("mean_calc"), rel)
          & _close(F.col("std"), F.col("std_calc"), rel)
          & _close(F.col("z_score"), F.col("z_calc"), rel))
    return rows.select("alert_id", "event_id", "n", "mean_calc", "std_calc", "z_calc",
                       ok.alias("consistent"))
