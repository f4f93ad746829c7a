"""Prepares a text corpus for training, stage by stage.

Each stage takes the documents that its predecessor left, and what it returns
is written as Parquet and read again, so a stage can be inspected, and a
failure costs no more than one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costbook.llm.decontamination import without_contaminated
from costbook.llm.mixing import mixed_documents
from costbook.llm.near_duplicates import one_of_each_group
from costbook.llm.quality_classifier import good_documents
from costbook.llm.sharding import with_shards
from costbook.session import cut_lineage


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the classifier takes for bad ones."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return one_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold benchmark passages."""
    return without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents of small sources to reach the tempered weights."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Names the shard of every document."""
    return with_shards(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
