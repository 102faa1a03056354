"""From raw documents to a training mix, in five stages.

Every stage takes (spark, docs, data_dir) and returns a DataFrame. ``run`` stores each
result as Parquet and hands the stored rows to the next stage, so a lost executor costs
only the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwatch.llm import decontaminate, mixing, near_duplicates, personal_data, quality
from tickwatch.llm.shared import read_table, save_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_per_class(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontaminate.drop_leaked(docs, read_table(spark, data_dir, "benchmark"))


def personal_data_redaction(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: documents with pass, position and weight of their source."""
    return mixing.mixed_corpus(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data", personal_data_redaction),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
