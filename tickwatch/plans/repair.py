"""Repair of warehouse tables after loads that ran twice.

Only partitions that hold copies are rewritten. What stays of a partition is written to a new
folder below the table's own location, and the partition is then pointed at it. Each partition is
therefore either as it was or repaired, wherever a run stops. The old folders are left alone; the
table no longer reads them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.plans.warehouse import ALERTS_TABLE, EVENTS_TABLE
from tickwatch.plans.workspace import database_for, new_run_dir, save_table

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # folder name of rows without a partition value


def location_of(spark: SparkSession, table: str) -> str:
    """Folder of a catalog table."""
    found = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    return found["data_type"].rstrip("/")


def replace_partitions(spark: SparkSession, table: str, keys: list[str], changed: DataFrame, rows: DataFrame) -> None:
    """Let each partition in changed (keys) hold exactly its part of rows.

    Readers see a partition before or after its change. One without rows is dropped from the table.
    """
    folder = f"{location_of(spark, table)}/_rewritten-{uuid.uuid4().hex[:12]}"
    rows.hint("rebalance", *[F.col(k) for k in keys]).write.partitionBy(*keys).parquet(folder)
    kept = {tuple(r) for r in spark.read.schema(rows.schema).parquet(folder).select(
        *[F.col(k).cast("string") for k in keys]).distinct().collect()}
    for row in changed.select(*[F.col(k).cast("string") for k in keys]).distinct().collect():  # partition values only
        spec = ", ".join(f"`{k}` = " + ("NULL" if v is None else f"'{v}'") for k, v in zip(keys, row))
        if tuple(row) in kept:
            part = "/".join(f"{k}={NO_VALUE if v is None else v}" for k, v in zip(keys, row))
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION '{folder}/{part}'")
            spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{folder}/{part}'")
        else:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({spec})")
    spark.catalog.refreshTable(table)


def remove_copies(spark: SparkSession, table: str, marked: DataFrame, keys: list[str]) -> DataFrame:
    """Take the rows with _copy set out of a table; marked holds all of its rows. Returns the repaired days.

    event_dt, rows_before, rows_after and removed of each day that lost rows.
    """
    sizes = save_table(marked.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.count_if("_copy").alias("copies")), "copies")
    broken = sizes.where("copies > 0")
    if not broken.isEmpty():
        same = [F.col(f"t.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
        kept = marked.alias("t").join(broken.select(keys).alias("b"), same, "left_semi").where("NOT _copy")
        replace_partitions(spark, table, keys, broken, kept.drop("_copy"))
    return sizes.groupBy("event_dt").agg(F.sum("rows").alias("rows_before"), F.sum("copies").alias("removed")).where(
        "removed > 0").select("event_dt", "rows_before", (F.col("rows_before") - F.col("removed")).alias("rows_after"), "removed")


def repair_table(spark: SparkSession, table: str) -> DataFrame:
    """Keep one row of each set of rows that agree in every column but the load they came with."""
    columns = spark.table(table).columns
    same = [c for c in columns if c != "load_id"]
    order = Window.partitionBy(*same).orderBy("load_id" if "load_id" in columns else F.lit(0))
    marked = spark.table(table).withColumn("_copy", F.row_number().over(order) > 1)
    return remove_copies(spark, table, marked, [k for k in ("event_dt", "load_id") if k in columns])


def repair_double_load(spark: SparkSession, warehouse: str) -> DataFrame:
    """Keep the rows of each landed file from one load only, in both warehouse tables.

    Rows that are equal within a file or between files are no copies and stay. Returns
    table_name, event_dt, rows_before, rows_after and removed of each day that lost rows.
    """
    reports = []
    for name in (EVENTS_TABLE, ALERTS_TABLE):
        table = f"`{database_for(warehouse)}`.`{name}`"
        # one row a file and load; a file's rows of other loads than the first are copies
        loads = spark.table(table).where("source_file IS NOT NULL").groupBy("source_file", "load_id").count()
        again = save_table(loads.withColumn("n", F.row_number().over(
            Window.partitionBy("source_file").orderBy("load_id"))).where("n > 1").select(
            "source_file", "load_id", F.lit(True).alias("_copy")), "loads")
        marked = spark.table(table).join(again, ["source_file", "load_id"], "left").select(
            *spark.table(table).columns, F.coalesce("_copy", F.lit(False)).alias("_copy"))
        reports.append(remove_copies(spark, table, marked, ["event_dt", "load_id"]).select(
            F.lit(name).alias("table_name"), "event_dt", "rows_before", "rows_after", "removed"))
    return reports[0].union(reports[1])


def store_alert_table(alerts: DataFrame, root: str) -> str:
    """Keep alerts as a catalog table under root, partitioned by event_dt; returns its name."""
    spark, database = alerts.sparkSession, database_for(root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}'")
    table = f"`{database}`.alert_log"
    alerts.write.partitionBy("event_dt").option("path", f"{root}/alert_log").saveAsTable(table)
    return table


def repair_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a table of the stored alerts and report the days that held copies."""
    from tickwatch.sources.tables import read_table

    return repair_table(spark, store_alert_table(read_table(spark, data_dir, "alert_log"),
                                                 new_run_dir(spark, "warehouse")))
