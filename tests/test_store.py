"""Loading points into a vector store whose requests fail now and then."""

import math
import os
import random
import tempfile

import pytest
from obsflow.schemas import POINT_DDL
from obsflow.session import read_table
from obsflow.sources.collection import CollectionMismatch
from obsflow.sources.store import FolderStore, load_store

PAYLOAD = ("hr-1", "Tachycardia", 120, "2026-03-02 10:00:00", None)


def made_up_points(spark):
    rows = [(i, [1.0, i / 7], PAYLOAD if i % 3 else None) for i in range(60)]
    bad = [(100, [0.0, 0.0], PAYLOAD), (101, [1.0], PAYLOAD), (102, [1.0, None], PAYLOAD), (103, [math.nan, 1.0], PAYLOAD), (104, None, PAYLOAD)]
    return spark.createDataFrame(rows + bad, POINT_DDL).repartition(3)


def unreliable(folder, share):
    """Connects to a store that refuses some requests and, of others, loses the answer."""

    def connect():
        class Unreliable(FolderStore):
            def upsert(self, name, points):
                luck = random.random()
                if luck < share / 2:
                    raise ConnectionError("refused")
                super().upsert(name, points)
                if luck < share:
                    raise TimeoutError("no answer")

        return Unreliable(folder)

    return connect


def held(store, spark):
    return sorted((r.id, tuple(r.vector), r.payload) for r in store.read(spark, "points").collect())


def test_every_usable_point_arrives_once(spark):
    folder = tempfile.mkdtemp(prefix="store-")
    points = made_up_points(spark)
    expected = sorted((r.id, tuple(r.vector), r.payload) for r in points.filter("id < 100").collect())
    for _ in range(2):  # the whole load may run again
        unsent = load_store(points, unreliable(folder, 0.6), "points", dim=2, request_points=7, attempts=40, first_wait=0)
        assert sorted(r.id for r in unsent.collect()) == [100, 101, 102, 103, 104]
        assert held(FolderStore(folder), spark) == expected
    changed = points.filter("id = 5").selectExpr("id", "array(9f, 9f) as vector", "payload")
    load_store(changed, lambda: FolderStore(folder), "points", dim=2)
    assert held(FolderStore(folder), spark) == [(i, (9.0, 9.0) if i == 5 else v, p) for i, v, p in expected]


def test_requests_are_bounded(spark):
    folder = tempfile.mkdtemp(prefix="store-")
    load_store(made_up_points(spark).coalesce(1), lambda: FolderStore(folder), "points", dim=2, request_points=7)
    sizes = [sum(1 for _ in open(f"{folder}/points/points/{name}")) for name in os.listdir(f"{folder}/points/points") if name.endswith(".json")]
    assert sum(sizes) == 60 and max(sizes) == 7


def test_lasting_failure_fails_the_job(spark):
    with pytest.raises(Exception, match="refused|no answer"):
        load_store(made_up_points(spark), unreliable(tempfile.mkdtemp(prefix="store-"), 1.0), "points", dim=2, attempts=2, first_wait=0)


def test_other_settings_are_refused(spark):
    store = FolderStore(tempfile.mkdtemp(prefix="store-"))
    store.ensure_collection("points", 2, "cosine")
    store.ensure_collection("points", 2, "cosine")
    with pytest.raises(CollectionMismatch):
        load_store(made_up_points(spark), lambda: store, "points", dim=3)


def test_no_points(spark):
    store = FolderStore(tempfile.mkdtemp(prefix="store-"))
    assert load_store(made_up_points(spark).limit(0), lambda: store, "points", dim=2).count() == 0
    assert store.read(spark, "points").count() == 0
