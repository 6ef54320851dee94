"""Sentences, the hashing encoder, point ids, the collection and search."""

import hashlib
import re
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from obsflow.functions.hashing import hashed_entries, hashed_vector
from obsflow.functions.sentences import describe_anomalies
from obsflow.operators.embed import HashingEncoder
from obsflow.operators.points import assign_content_ids, assign_ordinal_ids, validate_points
from obsflow.operators.search import connected_components, nearest_neighbors, similar_pairs, top_k_search
from obsflow.plans.pipelines import vectorize
from obsflow.session import fresh_path
from obsflow.sources.collection import CollectionMismatch, ensure_collection, upsert_points

ANOMALY = "observation_id string, loinc_code string, metric_value int, event_time timestamp"


def brute_force_hash(text, dim=384):
    vec = np.zeros(dim)
    for tok in re.findall(r"[a-z0-9]+", text.lower()):
        h = hashlib.md5(tok.encode("utf-8")).hexdigest()
        vec[int(h[:8], 16) % dim] += 1 if h[8] in "01234567" else -1
    n = np.linalg.norm(vec)
    return vec / n if n > 0 else vec


def _anomalies(spark):
    rows = [
        ("hr-102", "8867-4", 145, datetime(2026, 4, 12, 10, 0, 1, tzinfo=timezone.utc)),
        ("spo2-202", "59408-5", 84, datetime(2026, 4, 12, 10, 0, 3, tzinfo=timezone.utc)),
        ("spo2-9", "59408-5", -1, datetime(2026, 4, 12, 10, 0, 3, 120000, tzinfo=timezone.utc)),
        ("spo2-9", "59408-5", -1, datetime(2026, 4, 12, 10, 0, 3, 120000, tzinfo=timezone.utc)),
        (None, None, 999, None),
    ]
    return spark.createDataFrame(rows, ANOMALY)


def test_sentences(spark):
    got = {r.observation_id: r for r in describe_anomalies(_anomalies(spark)).collect()}
    assert got["hr-102"].context == "Patient anomaly detected: Tachycardia. The patient's Heart rate was 145 at 2026-04-12 10:00:01."
    assert got["spo2-202"].context == "Patient anomaly detected: Hypoxemia. The patient's SpO2 was 84 at 2026-04-12 10:00:03."
    assert got["spo2-9"].time_text == "2026-04-12 10:00:03.120000"
    assert "was -1 at" in got["spo2-9"].context
    assert got[None].context == "Patient anomaly detected: Hypoxemia. The patient's SpO2 was 999 at None."


@pytest.mark.parametrize(
    "text",
    [
        "Patient anomaly detected: Hypoxemia. The patient's SpO2 was 84 at 2026-04-12 10:00:03.",
        "naïve probe placement café",  # non-ASCII letters separate tokens
        "  HEART rate 110\t",
        "",
        "!!!",
        "a a a a b",
    ],
)
def test_hashing_matches_brute_force(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(hashed_vector(F.col("t")).alias("v")).first()
    assert np.allclose(np.array(row.v, dtype=np.float64), brute_force_hash(text), atol=1e-6)


def test_sparse_entries_match_dense(spark):
    text = "tachycardia and hypoxemia together, heart rate 145"
    row = spark.createDataFrame([(text,)], "t string").select(hashed_entries(F.col("t")).alias("e")).first()
    dense = brute_force_hash(text)
    assert {e.dimension: round(e.value, 6) for e in row.e} == {i: round(v, 6) for i, v in enumerate(dense) if v != 0}


def test_ordinal_ids_do_not_depend_on_partitioning(spark):
    df = _anomalies(spark)
    a = {r.id: (r.observation_id, r.metric_value) for r in assign_ordinal_ids(df).collect()}
    b = {r.id: (r.observation_id, r.metric_value) for r in assign_ordinal_ids(df.repartition(3).orderBy(F.rand(1))).collect()}
    assert a == b and sorted(a) == [1, 2, 3, 4, 5]
    assert a[5] == (None, 999)  # null time sorts last
    assert a[3] == a[4] == ("spo2-9", -1)  # exact repeats take consecutive ids


def test_content_ids_merge_repeats_and_are_stable(spark):
    df = _anomalies(spark)
    ids = assign_content_ids(df).collect()
    assert len(ids) == 4
    again = {r.id for r in assign_content_ids(df.repartition(2)).collect()}
    assert {r.id for r in ids} == again
    digest = hashlib.md5(b"hr-102|8867-4|145|2026-04-12 10:00:01").hexdigest()
    want = "-".join([digest[:8], digest[8:12], digest[12:16], digest[16:20], digest[20:]])
    assert want in again


def test_vectorize_upsert_and_mismatch(spark):
    name = f"obsflow_test_{abs(hash(fresh_path(spark, 'x'))) % 10**8}.points"
    location = fresh_path(spark, "collection")
    empty = spark.createDataFrame([], ANOMALY)
    assert vectorize(spark, empty, name, location, HashingEncoder()) is False
    assert spark.table(name).count() == 0  # empty input writes no points
    assert vectorize(spark, _anomalies(spark), name, location, HashingEncoder()) is True
    first = {r.id: r.payload.context for r in spark.table(name).collect()}
    assert sorted(first) == [1, 2, 3, 4, 5]
    # An upsert with a new id, a matching id and untouched ids.
    new = spark.table(name).filter("id = 2").withColumn("id", F.lit(9).cast("bigint")).unionByName(
        spark.table(name).filter("id = 1").withColumn("payload", F.struct(
            F.lit("x").alias("observation_id"), F.lit("Tachycardia").alias("anomaly_type"), F.lit(1).alias("metric_value"),
            F.lit("None").alias("event_time"), F.lit("replaced").alias("context")))
    )
    upsert_points(spark, new, name, location + "-v2")
    after = {r.id: r.payload.context for r in spark.table(name).collect()}
    assert sorted(after) == [1, 2, 3, 4, 5, 9] and after[1] == "replaced" and after[3] == first[3]
    with pytest.raises(CollectionMismatch):
        ensure_collection(spark, name, location, "all-MiniLM-L6-v2")
    with pytest.raises(ValueError):
        upsert_points(spark, new.unionByName(new), name, location + "-v3")


def _points(spark, vectors):
    return spark.createDataFrame([(i + 1, [float(x) for x in v]) for i, v in enumerate(vectors)], "id bigint, vector array<float>")


def _random_unit(n, dim, seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, dim))
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def test_top_k_matches_brute_force(spark):
    dim = 8
    vecs = _random_unit(60, dim, 1)
    vecs[7] = vecs[3]  # a copy ties; the smaller id ranks first
    points = _points(spark, vecs)
    q = _random_unit(4, dim, 2)
    q[0] = vecs[3]
    queries = spark.createDataFrame(
        [(10, [float(x) for x in q[0]], 3), (11, [float(x) for x in q[1]], 1), (12, [float(x) for x in q[2]], 100),
         (13, [float(x) for x in q[3]], 0), (14, None, 5)],
        "query_id bigint, vector array<float>, top_k int",
    )
    got = {(r.query_id, r.rank): (r.id, r.score) for r in top_k_search(spark, points, queries, dim).collect()}
    f32 = vecs.astype(np.float32).astype(np.float64)
    for qid, qi, k in [(10, 0, 3), (11, 1, 1), (12, 2, 60)]:
        qv = q[qi].astype(np.float32).astype(np.float64)
        s = [round(float(f32[i] @ qv / np.linalg.norm(f32[i]) / np.linalg.norm(qv)), 6) for i in range(60)]
        order = sorted(range(60), key=lambda i: (-s[i], i))[:k]
        assert [got[(qid, r + 1)][0] for r in range(k)] == [i + 1 for i in order]
    assert got[(10, 1)] == (4, 1.0) and got[(10, 2)] == (8, 1.0)
    assert not any(k[0] in (13, 14) for k in got)


def test_neighbors_and_pairs_match_brute_force(spark):
    dim = 6
    vecs = _random_unit(30, dim, 3)
    vecs[5] = vecs[2]
    vecs[6] = vecs[2] + 1e-4
    points = _points(spark, vecs)
    f = vecs.astype(np.float32).astype(np.float64)
    f = f / np.linalg.norm(f, axis=1, keepdims=True)
    sims = f @ f.T
    got = {(r.id, r.rank): r.neighbor_id for r in nearest_neighbors(points, k=5, dim=dim, block_rows=7).collect()}
    for i in range(30):
        order = sorted((j for j in range(30) if j != i), key=lambda j: (-round(sims[i, j], 6), j))[:5]
        assert [got[(i + 1, r + 1)] for r in range(5)] == [j + 1 for j in order]
    pairs = {(r.id_a, r.id_b) for r in similar_pairs(points, 0.999, dim=dim, block_rows=7).collect()}
    want = {(i + 1, j + 1) for i in range(30) for j in range(i + 1, 30) if sims[i, j] >= 0.999}
    assert pairs == want and (3, 6) in pairs


def test_connected_components(spark):
    edges = spark.createDataFrame([(5, 6), (6, 7), (7, 8), (1, 2), (10, 9)], "src bigint, dst bigint")
    labels = {r.v: r.label for r in connected_components(edges).collect()}
    assert labels == {5: 5, 6: 5, 7: 5, 8: 5, 1: 1, 2: 1, 9: 9, 10: 9}


def test_validate_points(spark):
    payload = "struct<observation_id:string,anomaly_type:string,metric_value:int,event_time:string,context:string>"
    good = [0.0] * 383 + [1.0]
    ctx = "Patient anomaly detected: Hypoxemia. The patient's SpO2 was 84 at None."
    rows = [
        (1, good, ("a", "Hypoxemia", 84, "None", ctx)),
        (2, None, None),
        (3, [1.0] * 383, None),
        (4, [float("nan")] + good[1:], None),
        (5, [0.0] * 384, None),
        (6, [0.5] * 383 + [0.5], None),
        (7, good, None),
        (8, good, ("a", "Hypoxemia", 84, "None", None)),
        (9, good, ("a", "Hypoxemia", 85, "None", ctx)),
    ]
    df = spark.createDataFrame(rows, f"id bigint, vector array<float>, payload {payload}")
    got = {r.id: r.reason for r in validate_points(df).collect()}
    assert got == {2: "no_vector", 3: "wrong_dimension", 4: "bad_value", 5: "zero_vector", 6: "not_unit",
                   7: "no_payload", 8: "no_context", 9: "context_mismatch"}


def test_top_k_in_several_passes_equals_one_pass(spark, monkeypatch):
    import obsflow.operators.search as search

    dim = 8
    points = _points(spark, _random_unit(40, dim, 5))
    q = _random_unit(7, dim, 6)
    queries = spark.createDataFrame(
        [(i, [float(x) for x in q[i]], 1 + i % 4) for i in range(7)], "query_id bigint, vector array<float>, top_k int"
    )
    one = sorted(tuple(r) for r in top_k_search(spark, points, queries, dim).collect())
    monkeypatch.setattr(search, "MAX_QUERIES_PER_PASS", 2)
    several = sorted(tuple(r) for r in top_k_search(spark, points, queries, dim).collect())
    assert several == one and len(one) == sum(1 + i % 4 for i in range(7))


def test_hashed_jobs_against_brute_force(spark, sf001):
    from obsflow.plans import anomaly_table as jobs

    sentences = {r.id: r.payload.context for r in jobs.vectorize_anomaly_table_hashed(spark, sf001).select("id", "payload").collect()}
    expected = {i: brute_force_hash(text) for i, text in sentences.items()}
    points = jobs.vectorize_anomaly_table_hashed(spark, sf001).collect()
    assert sorted(r.id for r in points) == list(range(1, len(sentences) + 1))
    assert all(np.allclose(r.vector, expected[r.id], atol=1e-6) for r in points)

    entries = {(r.id, r.dimension): r.value for r in jobs.hashed_sentence_vectors(spark, sf001).collect()}
    assert entries.keys() == {(i, int(d)) for i, v in expected.items() for d in np.flatnonzero(v)}
    assert all(abs(value - expected[i][d]) < 1e-6 for (i, d), value in entries.items())

    ids, matrix = np.array(sorted(expected)), np.array([expected[i] for i in sorted(expected)])
    requests = spark.read.parquet(f"{sf001}/search_queries.parquet").collect()
    found = {}
    for r in jobs.text_search_hashed_points(spark, sf001).collect():
        assert r.context == sentences[r.id]
        found.setdefault(r.query_id, []).append((r["rank"], r.id))
    for q in requests:
        vector = brute_force_hash(q.query_text or "")
        if q.query_text is None or not vector.any() or not q.top_k or q.top_k < 1:
            assert q.query_id not in found
            continue
        order = np.lexsort((ids, -np.round(matrix @ vector, 6)))[: q.top_k]
        assert [i for _, i in sorted(found[q.query_id])] == ids[order].tolist()


def test_more_requests_than_one_pass_takes(spark, sf001, monkeypatch):
    from obsflow.operators import search

    points, requests = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("anomaly_points", "search_queries"))
    whole = sorted(top_k_search(spark, points, requests).collect())
    monkeypatch.setattr(search, "MAX_QUERIES_PER_PASS", 7)
    assert sorted(top_k_search(spark, points, requests).collect()) == whole
