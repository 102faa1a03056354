"""Calibration jobs over the polled quotes and over landed raw event files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.operators import calibrate
from tickwatch.sources.landed import read_landed_events
from tickwatch.sources.tables import quote_events, read_table

METRIC = "percent_change_1h"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return quote_events(read_table(spark, data_dir, "quote_snapshots"))


def _zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibrate.rolling_zscore(_events(spark, data_dir), METRIC, 12)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibrate.rolling_volatility(_events(spark, data_dir), METRIC)


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibrate.rolling_stats(_events(spark, data_dir), METRIC, 12)


def rolling_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    return _zscores(spark, data_dir)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibrate.threshold_sweep(_zscores(spark, data_dir), "zscore")


def z_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibrate.excess_kurtosis(_zscores(spark, data_dir), "zscore")


def z_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibrate.histogram(_zscores(spark, data_dir), "zscore", 100)


def z_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibrate.approx_quantiles(_zscores(spark, data_dir), "zscore")


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibrate.autocorrelation(_events(spark, data_dir), METRIC, 72)


def metric_series(spark: SparkSession, data_dir: str, symbol: str = "KRN",
                  metric: str = METRIC) -> DataFrame:
    return calibrate.metric_series(read_table(spark, data_dir, "quote_snapshots"), symbol, metric)


def order_series(spark: SparkSession, data_dir: str, n: int = 72) -> DataFrame:
    return calibrate.order_series(_events(spark, data_dir), n)


def calibration_report(spark: SparkSession, landing: str) -> DataFrame:
    """Read all landed raw event files, score them, report flag rates and kurtosis.

    One pass over the scores computes all five statistics.
    """
    events = read_landed_events(spark, landing)
    scored = calibrate.rolling_zscore(events, METRIC, 12)
    z = F.col("zscore")
    thresholds = calibrate.SWEEP_THRESHOLDS
    stats = scored.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.abs(z) > F.lit(t)).alias(f"f{i}") for i, t in enumerate(thresholds)],
        F.count(z).alias("n"), F.kurtosis(z).alias("k"), F.var_pop(z).alias("m2"))
    total = F.col("total")
    rows = [F.struct(F.lit(f"rate_{t}").alias("statistic"),
                     F.when(total > 0, F.col(f"f{i}") / total).alias("value"))
            for i, t in enumerate(thresholds)]
    kurt = F.when((F.col("n") > 0) & (F.col("m2") > 0) & ~F.isnan(F.col("k")), F.col("k"))
    rows.append(F.struct(F.lit("kurtosis").alias("statistic"), kurt.alias("value")))
    return stats.select(F.inline(F.array(*rows)))
