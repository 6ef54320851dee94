"""Prepare a corpus for training, stage by stage.

Toxic documents go; of each group of near copies one document stays; documents
that hold benchmark passages go; sources are mixed to target weights; and the
rest is put into shards. Each stage takes the session, the documents that the
stage before it kept, and the folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.llm.decontamination import without_benchmark
from obsflow.llm.mixing import mix_sources
from obsflow.llm.neardup import without_near_copies
from obsflow.llm.sharding import shard_documents
from obsflow.llm.toxicity import without_toxic
from obsflow.session import fresh_path, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_benchmark(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mix_sources(docs, max_repeats=2.0)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is
    written to the shared work folder and read again by the next."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        path = fresh_path(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)
