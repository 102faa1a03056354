"""Small helpers shared by the text operators: stored tables and column binding."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.plans.workspace import save_table

__all__ = ["let", "read_table", "row_of", "save_table", "small"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def small(df: DataFrame, rows: int) -> DataFrame:
    """df, a stored table, marked for broadcast if it has at most so many rows.

    A larger table is joined by shuffle instead, which gives the same result.
    """
    return F.broadcast(df) if df.count() <= rows else df


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with value computed once per row, however often body uses it."""
    return F.transform(F.array(value), body)[0]


def row_of(df: DataFrame, columns: list[str] | None = None) -> Column:
    """Columns of df as one column ``row``, so that computed columns cannot clash with them."""
    return F.struct(*[df[f"`{c}`"] for c in columns or df.columns]).alias("row")
