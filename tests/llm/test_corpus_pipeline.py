"""The stages as one job."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from obsflow.llm.linededup import without_repeated_lines
from obsflow.llm.neardup import near_copy_groups, without_near_copies
from obsflow.llm.sharding import shard_documents


def test_stages_keep_columns_and_take_effect(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"pipeline-test-{name.replace(' ', '-')}-{os.getpid()}")
        stage(spark, docs, sf001).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns
        if name == "near copies":
            assert docs.count() < before
            assert near_copy_groups(docs).filter("doc_id != component_id").count() == 0
    last = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert last.count() == docs.count()


def test_odd_rows(spark, odd):
    assert corpus_pipeline.run(spark, odd).select("shard").distinct().count() == 24


CLASHING = ("_doc", "_row", "row", "place", "_before", "_part", "_curve", "_tie", "_rank", "_at", "_repeated", "_version", "version", "component_id", "label", "v", "size")


@pytest.mark.parametrize("keep", [without_near_copies, without_repeated_lines, shard_documents])
def test_columns_of_any_name_stay(spark, keep):
    rows = [(1, "a line of some length here\nb"), (1, "another text of the same id"), (2, "a line of some length here\nc"), (3, None), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").select("*", F.lit("web").alias("source"), F.lit("en").alias("lang"), *(F.lit(name).alias(name) for name in CLASHING))
    kept = keep(docs).collect()
    assert kept and all(row[name] == name for row in kept for name in CLASHING)


def test_no_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0
