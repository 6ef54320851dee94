"""Ready-made corpus jobs over a folder of tables: each takes the session and
the folder, and reads ``documents.parquet`` and what else it needs there."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from obsflow.llm import (
    convtree,
    decontamination,
    linededup,
    lzprint,
    mixing,
    neardup,
    personaldata,
    resampling,
    secretscan,
    sharding,
    tokenfiles,
    toxicity,
    vectorsearch,
)
from obsflow.session import read_table


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their word shingles."""
    return neardup.near_copy_groups(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, and which."""
    return decontamination.benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities that each document is junk or toxic."""
    return toxicity.toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A training order in which no source is read over four times."""
    return mixing.mix_order(read_table(spark, folder, "documents"), max_repeats=4.0)


def shard_map(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and slot for each document, along a curve through its metadata."""
    return sharding.shard_map(read_table(spark, folder, "documents"))


def compression_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints by phrases, and how much of them an edit of half the text leaves."""
    return lzprint.compression_fingerprints(read_table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids to seekable files, and list what the files hold."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return tokenfiles.encode_corpus(read_table(spark, folder, "documents"), tokenizer)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds addresses, card and phone numbers."""
    return personaldata.personal_data(read_table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    return secretscan.secrets(read_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines of each document repeat earlier ones, give or take a changed word in a long line."""
    return linededup.repeated_lines(read_table(spark, folder, "documents"))


def conversation_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Which beginnings conversations share, and how many words that saves."""
    return convtree.conversation_tree(read_table(spark, folder, "conversations"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a twentieth of the documents, those most like the benchmark's texts more often."""
    return resampling.draw_like_target(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five greatest inner products with all embeddings, for every fiftieth."""
    vectors = read_table(spark, folder, "embeddings").selectExpr("vec_id as id", "embedding as vector")
    return vectorsearch.top_products(vectors, vectors.filter("id % 50 = 0"))
