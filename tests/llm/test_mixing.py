"""Temperature weights and the documents that realise them."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from obsflow.llm.mixing import entropy, fit_weights, mix_order, mix_sources, repeats, temperature_weights


def test_weights_meet_their_target():
    tokens = [1000, 300, 40, 7]
    limited = fit_weights(tokens, max_repeats=3)
    assert sum(limited) == pytest.approx(1)
    assert repeats(tokens, limited) == pytest.approx(3)
    assert entropy(fit_weights(tokens, target_entropy=1.1)) == pytest.approx(1.1)
    assert fit_weights(tokens, max_repeats=1000) == pytest.approx([0.25] * 4)
    assert entropy(fit_weights([1000, 900, 800], target_entropy=0.3)) == pytest.approx(0.3)
    for sources, target in ((tokens, 1.5), ([500, 500, 1], 0.5)):  # four sources have at most 1.39, two equal ones 0.69
        with pytest.raises(ValueError):
            fit_weights(sources, target_entropy=target)


def test_every_document_stays_and_shares_are_met(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    order = mix_order(docs, max_repeats=2, block_tokens=50_000).toPandas()
    assert set(order.doc_id) == {r.doc_id for r in docs.select("doc_id").collect()}
    got, once = order.groupby("source").n_tokens.sum(), order[order["pass"] == 1].groupby("source").n_tokens.sum()
    want = dict(zip(once.index, fit_weights(list(once), max_repeats=2)))
    largest = order.n_tokens.max()
    for source, share in want.items():
        assert abs(got[source] - share * got.sum()) <= 2 * largest
    assert (order.groupby("block").position.max() + 1 == order.groupby("block").size()).all()
    assert order.groupby("block").n_tokens.sum().between(20_000, 110_000).all()


def test_every_block_has_each_source_at_its_weight(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    order = mix_order(docs, max_repeats=2, block_tokens=50_000).toPandas()
    blocks = order.block.nunique()
    assert blocks > 5 and sorted(order.block.unique()) == list(range(blocks))
    for _, rows in order.groupby("source"):
        in_block = rows.groupby("block").n_tokens.sum().reindex(range(blocks), fill_value=0)
        assert (in_block - rows.n_tokens.sum() / blocks).abs().max() <= rows.n_tokens.max()


def test_budget_beyond_the_repetition_limit_is_refused(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    with pytest.raises(ValueError, match="more than 2 times"):
        mix_order(docs, max_repeats=2, budget=10**8)


def test_budget(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    order = mix_order(docs, max_repeats=2, budget=100_000).toPandas()
    assert 60_000 < order.n_tokens.sum() <= 100_000


def test_odd_and_empty_rows(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).withColumn("_source", F.lit(1))
    mixed = mix_sources(docs, max_repeats=1.5)
    assert mixed.columns == docs.columns
    before = Counter((r.doc_id, r.text) for r in docs.collect())
    after = Counter((r.doc_id, r.text) for r in mixed.collect())
    assert set(before) == set(after) and all(after[k] >= before[k] for k in before)
    assert mix_order(docs.limit(0)).count() == 0
    assert mix_sources(docs.limit(0)).count() == 0
