"""Searches over points that fill several blocks, against all scores at once."""

import numpy as np
import pandas as pd
import pytest

from obsflow.operators import search


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 8)).astype(np.float32)
    x[200:220] = x[:20]  # copies
    x[220:240] = x[:20] + np.float32(0.02) * rng.normal(size=(20, 8)).astype(np.float32)
    return x


@pytest.fixture(scope="module")
def points(spark, vectors):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id bigint, vector array<float>")


def scores(vectors):
    unit = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    return unit @ unit.T


def test_neighbors_across_blocks(points, vectors):
    all_scores = np.round(scores(vectors), 6)
    np.fill_diagonal(all_scores, -2)
    expected = {(i, r + 1, int(j)) for i, row in enumerate(all_scores) for r, j in enumerate(np.lexsort((np.arange(300), -row))[:5])}
    found = search.nearest_neighbors(points, k=5, dim=8, block_rows=60).collect()
    assert {(r.id, r["rank"], r.neighbor_id) for r in found} == expected
    assert len(found) == len(expected)


def test_blocks_are_not_shuffled_for_each_pair(points):
    plan = search.similar_pairs(points, dim=8, block_rows=60)._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInPandas" not in plan and "Exchange hashpartitioning" not in plan


def test_near_copies_across_blocks(points, vectors):
    i, j = np.nonzero(np.triu(scores(vectors) >= 0.999, 1))
    found = search.similar_pairs(points, dim=8, block_rows=60).collect()
    assert sorted((r.id_a, r.id_b) for r in found) == sorted(zip(i.tolist(), j.tolist()))
    assert len(found) >= 20


def test_sketches_are_short_and_miss_no_near_copy():
    rng = np.random.default_rng(4)
    unit = search._unit(rng.normal(size=(400, 384)))
    near = search._unit(unit + 0.002 * rng.normal(size=unit.shape))
    sketches = search._sketches(np.vstack([unit, near]))
    bounds = sketches @ sketches.T
    assert sketches.shape[1] * 10 < unit.shape[1]
    assert (bounds >= np.vstack([unit, near]) @ np.vstack([unit, near]).T - 1e-6).all()
    assert (bounds[:400, :400][~np.eye(400, dtype=bool)] < 0.99).all()  # unlike vectors need no exact score


def test_groups_of_near_copies_across_blocks(points, vectors):
    group = np.arange(300)
    for i, j in np.argwhere(np.triu(scores(vectors) >= 0.999, 1)):
        group[group == max(group[i], group[j])] = min(group[i], group[j])
    sizes = np.bincount(group, minlength=300)
    expected = {(i, int(g), int(sizes[g])) for i, g in enumerate(group) if sizes[g] > 1}
    found = search.near_duplicate_groups(points, dim=8, block_rows=60).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_components_compute_their_edges_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    chain = spark.range(60).selectExpr("id AS src", "id + 1 AS dst").mapInPandas(count, "src bigint, dst bigint")
    assert sorted(map(tuple, search.connected_components(chain).collect())) == [(i, 0) for i in range(61)]
    assert seen.value == 60


def test_search_holds_few_scores_at_a_time(vectors, monkeypatch):
    sizes, keys = [], search._rank_keys
    monkeypatch.setattr(search, "SCORES_AT_A_TIME", 1000, raising=False)
    monkeypatch.setattr(search, "_rank_keys", lambda s, ids: sizes.append(s.size) or keys(s, ids))
    unit = search._unit(vectors[:20].astype(np.float64))
    batch = pd.DataFrame({"id": np.arange(300), "vector": list(vectors)})
    (found,) = search._local_top_k(np.arange(20), unit, np.full(20, 7))(iter([batch]))
    expected = [np.lexsort((np.arange(300), -np.round(row, 6)))[:7].tolist() for row in scores(vectors)[:20]]
    assert found.groupby("query_id")["id"].apply(list).tolist() == expected
    assert max(sizes) <= 1000
