"""Prepare a corpus for training: five stages from raw documents to balanced shards.

Each stage takes (spark, docs, sf_dir), ``sf_dir`` being the folder of tables, and returns
a DataFrame.  ``run`` writes every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pushtrail.llm import decontamination, mixing, near_duplicates, sharding
from pushtrail.llm.common import written
from pushtrail.llm.jobs import judged_documents
from pushtrail.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the limits on length and repetition and are no outliers of their language and source."""
    return judged_documents(docs).where("kept").select("doc.*")


def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark question."""
    return decontamination.without_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, each as often as its source's target asks."""
    return mixing.mixed(docs, stored=True)


def balanced_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard and their place in it, each shard in training order."""
    return sharding.assign_shards(docs, shards=8, in_order=True).select("doc.*", "shard", "slot")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_deduplication),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("sharding", balanced_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
