"""Bringing the collection in step with the anomaly table."""

from collections import Counter
from datetime import datetime, timezone

import numpy as np
import pytest

from obsflow.functions.sentences import describe_anomalies
from obsflow.operators.embed import HashingEncoder, load_sentence_model
from obsflow.operators.points import is_searchable, point_payload
from obsflow.plans.anomaly_table import refresh_point_collection
from obsflow.plans.common import run_namespace, run_root
from obsflow.plans.pipelines import refresh_collection
from obsflow.schemas import ANOMALY_SCHEMA
from obsflow.session import read_table
from obsflow.sources.collection import ensure_collection, upsert_points
from obsflow.sources.tables import table_location

T0 = datetime(2026, 3, 2, 10, tzinfo=timezone.utc)


def payloads(anomalies):
    return [tuple(r["p"]) for r in describe_anomalies(anomalies).select(point_payload().alias("p")).distinct().collect()]


def test_only_missing_anomalies_are_embedded_and_stale_points_go(spark):
    encoder = HashingEncoder()
    root, name = run_root(spark, "refresh"), f"{run_namespace()}.points"
    ensure_collection(spark, name, f"{root}/first", encoder.name, encoder.dim)
    first = spark.createDataFrame([("hr-1", "8867-4", 120, T0), ("hr-1", "8867-4", 120, T0), (None, "59408-5", 80, None)], ANOMALY_SCHEMA)
    assert refresh_collection(spark, first, name, f"{root}/versions", encoder) == (2, 0)
    assert [(r.id, r.payload.observation_id) for r in spark.table(name).orderBy("id").collect()] == [(1, "hr-1"), (2, None)]

    # A copy of a point, a point without a usable vector, and one whose anomaly is gone.
    extra = spark.table(name).filter("id = 1").selectExpr("explode(array(7L, 8L, 9L)) as id", "vector", "payload").selectExpr(
        "id", "if(id = 8, array(0f), vector) as vector", "if(id = 9, named_struct('observation_id', 'gone', 'anomaly_type', payload.anomaly_type, "
        "'metric_value', payload.metric_value, 'event_time', payload.event_time, 'context', payload.context), payload) as payload")
    stored = spark.table(name).unionByName(extra).collect()
    from obsflow.sources.tables import switch_version, write_version

    switch_version(spark, name, write_version(spark.createDataFrame(stored, spark.table(name).schema), f"{root}/mixed"))
    more = first.unionByName(spark.createDataFrame([("hr-2", "8867-4", 130, T0)], ANOMALY_SCHEMA))
    assert refresh_collection(spark, more, name, f"{root}/versions", encoder) == (1, 3)
    assert [(r.id, r.payload.observation_id) for r in spark.table(name).orderBy("id").collect()] == [(1, "hr-1"), (2, None), (10, "hr-2")]

    location = table_location(spark, name)
    assert refresh_collection(spark, more, name, f"{root}/versions", encoder) == (0, 0)
    assert table_location(spark, name) == location
    upsert_points(spark, spark.table(name).limit(1), name, f"{root}/versions")  # it stays a collection like any other


@pytest.mark.parametrize("fixture", ["sf001", "odd"])
def test_ready_made_job(spark, fixture, request):
    folder = request.getfixturevalue(fixture)
    anomalies, before = read_table(spark, folder, "critical_vitals"), read_table(spark, folder, "anomaly_points")
    after = refresh_point_collection(spark, folder).collect()
    assert Counter(tuple(r.payload) for r in after) == Counter(payloads(anomalies))
    wanted, kept = set(payloads(anomalies)), {}
    for r in before.filter(is_searchable(before.vector)).orderBy("id").collect():
        if r.payload is not None and tuple(r.payload) in wanted:
            kept.setdefault(tuple(r.payload), r)
    greatest = before.agg({"id": "max"}).first()[0]
    old = {r.id: r for r in after if r.id <= greatest}
    assert old == {r.id: r for r in kept.values()}
    new = sorted((r for r in after if r.id > greatest), key=lambda r: r.id)
    assert [r.id for r in new] == list(range(greatest + 1, greatest + 1 + len(wanted) - len(kept)))
    order = lambda p: (p.event_time == "None", p.event_time, p.observation_id is None, p.observation_id or "", p.anomaly_type, p.metric_value)
    assert [order(r.payload) for r in new] == sorted(order(r.payload) for r in new)
    encoder = load_sentence_model(read_table(spark, folder, "encoder_files"))
    sample = spark.createDataFrame([(r.payload.context,) for r in new[:3]], "text string")
    for r, again in zip(new, sample.coalesce(1).select(encoder.vector(sample.text).alias("v")).collect()):
        assert np.allclose(r.vector, again.v, atol=1e-4)
