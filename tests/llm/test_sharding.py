"""Hilbert order, equal runs and the pruning they give."""

import os
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from obsflow.llm.sharding import hilbert_index, shard_documents, shard_map


def test_neighbours_on_the_curve_are_neighbours_in_the_grid():
    for dims in (2, 3):
        cells = np.stack(np.meshgrid(*[np.arange(8)] * dims), axis=-1).reshape(-1, dims)
        place = hilbert_index(cells, 3)
        assert sorted(place) == list(range(8**dims))
        assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def check_map(rows, texts):
    counts = Counter(r["shard"] for r in rows)
    assert set(counts) <= set(range(24)) and max(counts.values()) - min(counts[s] for s in range(24)) <= 1
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(s, k) for s in range(24) for k in range(counts[s])]
    want = Counter((d, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for d, t in texts)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == want


def test_shard_map(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
        check_map(shard_map(docs).collect(), [(r.doc_id, r.text) for r in docs.collect()])
    few = docs.limit(5)
    assert sorted(r["shard"] for r in shard_map(few).collect()) == [0, 1, 2, 3, 4]
    assert shard_map(docs.limit(0)).count() == 0


def test_documents_keep_their_columns_and_shards_cover_few_sources(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).withColumn("slot", F.lit("old"))
    sharded = shard_documents(docs)
    assert set(sharded.columns) == set(docs.columns) | {"shard", "slot"}
    assert sharded.select("doc_id", "text").exceptAll(docs.select("doc_id", "text")).count() == 0
    covered = sharded.groupBy("shard").agg(F.countDistinct("source").alias("n")).agg(F.avg("n")).first()[0]
    assert covered < 0.6 * docs.select("source").distinct().count()
