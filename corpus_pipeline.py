"""Turn the ``documents`` table into shuffled training shards.

Each stage takes (spark, docs, tables_root), where ``docs`` is what the stage before it kept, and returns a DataFrame.
``run`` writes every stage's result to the cluster's shared folder and hands it to the next, so a lost executor costs
no more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm import contamination, mixture, shards, simhash, toxicity
from eventlens.llm.frames import documents, staged

SHARDS = 16


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Documents that score below 0.7 for toxicity."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{tables_root}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """One document of each group whose fingerprints of 4-word shingles differ in at most 4 bits."""
    return simhash.one_of_each_group(docs, shingle=4, distance=4)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Documents without any 10-word passage of a benchmark item."""
    return contamination.without_benchmark(docs, spark.read.parquet(f"{tables_root}/benchmark.parquet"), size=10)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Sources at weights 1, 2, 3, repeating by name; a document appears once for each time it is taken."""
    return mixture.mixed_rows(docs, shards=SHARDS)


def shard_documents(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Every row with its shard and its place in the shuffled shard."""
    return shards.shuffled_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_text),
    ("mixture", mix_sources),
    ("shards", shard_documents),
]


def run(spark: SparkSession, tables_root: str) -> DataFrame:
    docs = documents(spark, tables_root)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_root), f"pipeline-{name}")
    return docs
