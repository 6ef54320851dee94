"""The classifier chain on labelled documents and on odd rows."""

import os

import numpy as np

from obsflow.llm.toxicity import chain_probabilities, fit_chain, toxicity_scores, without_toxic


def test_held_out_accuracy(spark, sf001):
    root = os.path.dirname(sf001)
    docs = spark.read.parquet(os.path.join(root, "sf0.1", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(root, "sf0.1", "labels.parquet"))
    known = labels.filter("doc_id % 2 = 0")
    held = labels.filter("doc_id % 2 = 1").withColumnRenamed("toxic", "truth")
    counts = toxicity_scores(docs, known).join(held, "doc_id").groupBy("truth", "toxic").count().collect()
    table = {(r.truth, r.toxic): r["count"] for r in counts}
    assert table[1, 1] > 100
    assert table.get((1, 0), 0) <= 0.08 * table[1, 1]
    assert table.get((0, 1), 0) <= 0.003 * table[0, 0]


def test_later_models_use_earlier_probabilities():
    make = np.random.default_rng(2)
    starts = [np.unique(make.integers(0, 50, 10)).astype(np.int32) for _ in range(600)]
    words = [(s, np.ones(len(s), dtype=np.float32)) for s in starts]
    first = np.array([3 in s for s in starts], dtype=float)
    labels = np.stack([first, 1 - first], axis=1)
    models = fit_chain(words, np.zeros((600, 1)), labels)
    assert abs(models[1].weights[-2]) > 0.5
    assert ((chain_probabilities(models, words, np.zeros((600, 1))) > 0.5) == labels).all()


def test_odd_and_empty_rows(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(odd, "labels.parquet"))
    assert toxicity_scores(docs, labels).count() == docs.count()
    assert toxicity_scores(docs.limit(0), labels).count() == 0
    extra = docs.withColumn("toxic", docs.doc_id)
    kept = without_toxic(extra, labels.limit(0))
    assert kept.columns == extra.columns
