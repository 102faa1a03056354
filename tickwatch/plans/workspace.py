"""Where jobs keep their output and checkpoints.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``.
A session that names none needs one before it runs such a job, since a folder of one
machine cannot be read by the others.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job: output, checkpoints and ledgers."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Write df once under the session's shared folder and return the stored rows.

    Later steps then read a file that survives the loss of executors, and joins see its
    measured size. The folder stays, because the returned rows are read from it lazily.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _file_system(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop


def path_exists(spark: SparkSession, path: str) -> bool:
    system, hadoop = _file_system(spark, path)
    return bool(system.exists(hadoop))


def is_folder(spark: SparkSession, path: str) -> bool:
    system, hadoop = _file_system(spark, path)
    return bool(system.getFileStatus(hadoop).isDirectory())


def arrow_address(path: str) -> str:
    """A Spark path in the form that Arrow's file systems open."""
    return re.sub(r"^(file:)?/+", "file:///", re.sub(r"^s3[an]:", "s3:", path))


def database_for(root: str) -> str:
    """A catalog database name owned by one warehouse folder."""
    import hashlib

    return "tickwatch_" + hashlib.sha1(root.encode("utf-8")).hexdigest()[:12]
