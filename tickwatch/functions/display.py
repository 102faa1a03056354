"""Display helpers for alerts: rounding and review bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def round_stats(df: DataFrame, cols: Sequence[str] = ("curr_price", "mean", "std", "z_score"),
                scale: int = 4) -> DataFrame:
    """Round to ``scale`` decimals, ties to even, on the decimal the double prints as."""
    return df.withColumns({c: F.bround(F.col(c), scale) for c in cols})


def alert_bands(alerts: DataFrame, t: float = 2.0) -> DataFrame:
    """Band mean -/+ t*std, flag z_score > t (strict), view range mean -/+ 5*t*std."""
    mean, std = F.col("mean"), F.col("std")
    return alerts.select(
        "alert_id", "event_id",
        (mean - F.lit(t) * std).alias("band_lower"),
        (mean + F.lit(t) * std).alias("band_upper"),
        (F.col("z_score") > F.lit(t)).alias("is_anomaly"),
        (mean - F.lit(5 * t) * std).alias("view_lower"),
        (mean + F.lit(5 * t) * std).alias("view_upper"))
