"""Comparison of metrics: how far prices move after alerts and after ordinary quotes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.config import DetectorConfig
from tickwatch.operators.detect import trailing_zscores

METRICS = ("price", "volume_24h", "volume_change_24h", "percent_change_1h", "percent_change_24h")


def with_price_moves(events: DataFrame, ahead_us: int, keep: Sequence[str]) -> DataFrame:
    """The columns to keep of every event with an id and a time, and move: |ln(later price / own price)|.

    The later price is the coin's last one within ahead_us microseconds after the event, the
    highest of those at the same time. Prices that are not finite and above 0 do not count; without
    both prices, move is NULL.

    Time is cut into chunks of that length. The price that an event asks for lies in the chunk
    where its wait ends or in the one before, of which only the last price is passed on. So a
    task sorts one coin's chunk and reads it once.
    """
    price = F.col("price").cast("double")
    t = F.unix_micros("event_ts")
    timed = events.where(F.col("id").isNotNull() & F.col("event_ts").isNotNull()).select(
        F.col("id").alias("k"), t.alias("t"), F.floor(t / ahead_us).alias("chunk"),
        F.when((price > 0) & (price < float("inf")), price).alias("p"), F.struct(*keep).alias("row"))
    prices = timed.where("p IS NOT NULL").select("k", "chunk", "t", F.struct("t", "p").alias("known"))
    passed_on = prices.groupBy("k", (F.col("chunk") + 1).alias("chunk")).agg(F.max("known").alias("known")).select(
        "k", "chunk", F.col("known.t").alias("t"), "known")
    asking = timed.select("k", (F.col("chunk") + 1).alias("chunk"), (F.col("t") + ahead_us).alias("t"),
                          F.struct("p", "row").alias("ask"))
    order = Window.partitionBy("k", "chunk").orderBy("t", F.col("ask").isNotNull(), "known.p").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    later = F.last("known", ignorenulls=True).over(order)
    found = prices.unionByName(passed_on).unionByName(asking, allowMissingColumns=True).withColumn("later", later)
    return found.where("ask IS NOT NULL").select("ask.row.*", F.when(
        F.col("later.t") > F.col("t") - ahead_us, F.abs(F.ln(F.col("later.p") / F.col("ask.p")))).alias("move"))


def backtest_metrics(events: DataFrame, cfg: DetectorConfig = DetectorConfig(), metrics: Sequence[str] = METRICS,
                     ahead_us: int = 3_600_000_000) -> DataFrame:
    """One row per metric: scored quotes, alerts, coins with alerts, and the mean price moves after them.

    All metrics are scored in one pass, as series of their own. Every quote carries its move along.
    """
    moves = with_price_moves(events, ahead_us, ["id", "event_ts", "event_id", *metrics])
    scored = trailing_zscores(moves, metrics, cfg, keep=["move"]).where("z_score IS NOT NULL")
    found = scored.withColumn("alert", F.col("z_score") > cfg.min_z_score).groupBy("metric").agg(
        F.count(F.lit(1)).alias("scored"), F.count_if("alert").alias("alerts"),
        F.count_distinct(F.when(F.col("alert"), F.col("id"))).alias("coins"),
        F.avg(F.when(F.col("alert"), F.col("move"))).alias("alert_move"),
        F.avg(F.when(~F.col("alert"), F.col("move"))).alias("other_move"))
    every = events.sparkSession.createDataFrame([(m,) for m in metrics], "metric string")
    return every.join(found, "metric", "left").fillna(0, ["scored", "alerts", "coins"])
