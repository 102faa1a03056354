"""Dashboard jobs: filter, KPIs, chart data and tables over the alert table and quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwatch.operators import reports
from tickwatch.sources.tables import quote_events, read_table

# Default filter of the dashboard's test view: 5 to 20 March 2026, z >= 3.
START, END, MIN_Z = "2026-03-05", "2026-03-20", 3.0


def _filtered(spark: SparkSession, data_dir: str, start=START, end=END, min_z=MIN_Z) -> DataFrame:
    return reports.filter_alerts(read_table(spark, data_dir, "alert_log"), start, end, min_z)


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_snapshots")


def filter_alerts(spark: SparkSession, data_dir: str, start=START, end=END, min_z=MIN_Z) -> DataFrame:
    return _filtered(spark, data_dir, start, end, min_z)


def total_alerts(spark: SparkSession, data_dir: str, start=START, end=END, min_z=MIN_Z) -> DataFrame:
    return reports.total_alerts(_filtered(spark, data_dir, start, end, min_z))


def most_alerted(spark: SparkSession, data_dir: str, start=START, end=END, min_z=MIN_Z) -> DataFrame:
    return reports.most_alerted(_filtered(spark, data_dir, start, end, min_z), _quotes(spark, data_dir))


def max_z_score(spark: SparkSession, data_dir: str, start=START, end=END, min_z=MIN_Z) -> DataFrame:
    return reports.max_z_score(_filtered(spark, data_dir, start, end, min_z))


def keys_flagged(spark: SparkSession, data_dir: str, start=START, end=END, min_z=MIN_Z) -> DataFrame:
    return reports.keys_flagged(_filtered(spark, data_dir, start, end, min_z))


def dashboard_summary(spark: SparkSession, data_dir: str, start=START, end=END,
                      min_z=MIN_Z) -> DataFrame:
    return reports.dashboard_summary(_filtered(spark, data_dir, start, end, min_z),
                                     _quotes(spark, data_dir))


def alerts_per_day(spark: SparkSession, data_dir: str, start=START, end=END, min_z=MIN_Z) -> DataFrame:
    return reports.alerts_per_day(_filtered(spark, data_dir, start, end, min_z))


def alert_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.alert_bounds(read_table(spark, data_dir, "alert_log"))


def recent_alerts(spark: SparkSession, data_dir: str, start=START, end=END, min_z=MIN_Z,
                  n: int = 50) -> DataFrame:
    return reports.recent_alerts(_filtered(spark, data_dir, start, end, min_z),
                                 _quotes(spark, data_dir), n)


def symbol_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.symbol_map(_quotes(spark, data_dir))


def symbol_choices(spark: SparkSession, data_dir: str, preferred: str = "KRN") -> DataFrame:
    return reports.symbol_choices(_quotes(spark, data_dir), preferred)


def label_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.label_keys(read_table(spark, data_dir, "alert_log"), _quotes(spark, data_dir))


def alerts_with_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.alerts_with_symbols(read_table(spark, data_dir, "alert_log"),
                                       _quotes(spark, data_dir))


def select_coin(spark: SparkSession, data_dir: str, symbol: str = "KRN") -> DataFrame:
    quotes = _quotes(spark, data_dir)
    return reports.select_coin(quote_events(quotes), quotes, symbol)


def price_history_with_alerts(spark: SparkSession, data_dir: str, symbol: str = "KRN",
                              start=START, end=END, min_z=MIN_Z) -> DataFrame:
    quotes = _quotes(spark, data_dir)
    return reports.price_history_with_alerts(quote_events(quotes), quotes,
                                             read_table(spark, data_dir, "alert_log"),
                                             symbol, start, end, min_z)


def price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_range(_quotes(spark, data_dir))


def hourly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly price bars of all stored quotes, with the alerts of each hour."""
    return reports.hourly_price_bars(_quotes(spark, data_dir), read_table(spark, data_dir, "alert_log"))
