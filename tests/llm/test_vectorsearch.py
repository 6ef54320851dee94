"""The greatest inner products against a comparison of every pair."""

import numpy as np
import pytest

from obsflow.llm import vectorsearch
from obsflow.llm.vectorsearch import BlockIndex, top_products

SCHEMA = "id bigint, vector array<float>, lead int, ids int"


def all_pairs(rows, queries, k):
    whole = {i: np.floor(256 * np.array(v, dtype=np.float64)).astype(int) for i, v in rows if i is not None and v is not None and None not in v and np.isfinite(v).all()}
    found = []
    for query in queries:
        if query in whole:
            scores = sorted((-int(sum(a * b for a, b in zip(whole[query], v))), i) for i, v in whole.items() if i != query)
            found += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def made_up_vectors():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(5, 8))
    rows = [(i, (centres[i % 5] + 0.05 * rng.normal(size=8)).astype(np.float32).tolist()) for i in range(900)]
    rows += [(i, rows[0][1]) for i in range(1000, 1700)]  # many copies of one vector
    rows += [(2000, None), (2010, [1.0, None]), (2020, [float("nan")]), (2030, [float("inf")] * 8), (2040, []), (2050, [1.5]), (None, [1.0] * 8), (-30, [0.0] * 8)]
    return rows


@pytest.mark.parametrize("task_blocks", [256, 1])
def test_results_equal_all_pairs(spark, monkeypatch, task_blocks):
    monkeypatch.setattr(vectorsearch, "TASK_BLOCKS", task_blocks)
    rows = made_up_vectors()
    vectors = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], SCHEMA)
    got = sorted(tuple(r) for r in top_products(vectors, vectors.filter("id % 10 = 0"), 4).collect())
    assert got == all_pairs(rows, [i for i, _ in rows if i is not None and i % 10 == 0], 4)


def test_fewer_candidates_than_wanted(spark):
    vectors = spark.createDataFrame([(0, [1.0], 1, 2), (1, [-1.0], 1, 2)], SCHEMA)
    assert [tuple(r) for r in top_products(vectors, vectors.filter("id = 0")).collect()] == [(0, 1, 1, -65536)]
    assert top_products(vectors.filter("id = 5"), vectors).count() == 0
    assert top_products(vectors, vectors.filter("id = 5")).count() == 0


def test_far_blocks_are_not_scored(monkeypatch):
    blocks = [(np.arange(10) + 10 * b, np.full((10, 3), float(b))) for b in range(40)]
    scored = []
    plain = BlockIndex._score
    monkeypatch.setattr(BlockIndex, "_score", staticmethod(lambda block, *rest: (scored.append(block[0][0]), plain(block, *rest))))
    scores, ids = BlockIndex(blocks).search(np.array([-1]), np.ones((1, 3)), 5)
    assert ids.tolist() == [[390, 391, 392, 393, 394]] and scores.tolist() == [[117.0] * 5]
    assert scored == [390]
