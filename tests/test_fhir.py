"""Parsing, gating and encoding of FHIR Observation messages."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from obsflow.operators.fhir import messages_to_readings, to_messages, to_observations
from obsflow.plans.pipelines import anomalies_from_messages, critical_via_messages

BASE = {"id": "hr-1", "code": {"coding": [{"code": "8867-4"}]}, "valueQuantity": {"value": 145},
        "effectiveDateTime": "2026-01-01T10:00:00Z"}


def _msgs(spark, texts):
    rows = [(None if t is None else t.encode("utf-8"),) for t in texts]
    return spark.createDataFrame(rows, "value binary")


def _change(**kw):
    doc = json.loads(json.dumps(BASE))
    for k, v in kw.items():
        doc[k] = v
    return json.dumps(doc)


CASES = [
    ("plain", json.dumps(BASE), ("hr-1", "8867-4", 145, True), True),
    ("decimal", _change(valueQuantity={"value": 145.0}), ("hr-1", "8867-4", None, True), False),
    ("fraction", _change(valueQuantity={"value": 145.5}), ("hr-1", "8867-4", None, True), False),
    ("quoted", _change(valueQuantity={"value": "145"}), ("hr-1", "8867-4", None, True), False),
    ("overflow", _change(valueQuantity={"value": 3000000000}), ("hr-1", "8867-4", None, True), False),
    ("empty coding", _change(code={"coding": []}), ("hr-1", None, 145, True), False),
    ("second coding", _change(code={"coding": [{"code": "364075005"}, {"code": "8867-4"}]}), ("hr-1", "364075005", 145, True), False),
    ("bad time", _change(effectiveDateTime="nope"), ("hr-1", "8867-4", 145, False), True),
    ("numeric id", _change(id=7), ("7", "8867-4", 145, True), True),
    ("cut off", json.dumps(BASE)[:40], (None, None, None, False), False),
    # Cut off after the value: everything before the cut would parse.
    ("cut off late", json.dumps(BASE)[:-2], (None, None, None, False), False),
    ("text behind", json.dumps(BASE) + " x", (None, None, None, False), False),
    ("two objects", json.dumps(BASE) * 2, (None, None, None, False), False),
    ("single quotes", json.dumps(BASE).replace('"', "'"), (None, None, None, False), False),
    ("clock time", _change(effectiveDateTime="10:15"), ("hr-1", "8867-4", 145, False), True),
    ("clock time with T", _change(effectiveDateTime="T10:15:00"), ("hr-1", "8867-4", 145, False), True),
    ("array", "[" + json.dumps(BASE) + "]", (None, None, None, False), False),
    ("empty", "", (None, None, None, False), False),
    ("object", "{}", (None, None, None, False), False),
    ("json null", "null", (None, None, None, False), False),
    ("html", "<html><body>502</body></html>", (None, None, None, False), False),
    ("tombstone", None, (None, None, None, False), False),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name,text,expected,kept", CASES, ids=[c[0] for c in CASES])
def test_malformed_messages(spark, ansi, name, text, expected, kept):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = _msgs(spark, [text])
        r = messages_to_readings(df).collect()[0]
        assert (r.observation_id, r.loinc_code, r.metric_value, r.event_time is not None) == expected
        assert anomalies_from_messages(df).count() == (1 if kept else 0)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_time_forms(spark):
    texts = [
        _change(effectiveDateTime="2026-01-01T10:00:00.123456+05:30"),
        _change(effectiveDateTime="2026-01-01T10:00:00"),
        _change(effectiveDateTime="2026-01"),
    ]
    times = [r.event_time for r in messages_to_readings(_msgs(spark, texts)).collect()]
    assert times == [datetime(2026, 1, 1, 4, 30, 0, 123456), datetime(2026, 1, 1, 10, 0), datetime(2026, 1, 1)]


@pytest.mark.parametrize(
    "code,value,kept",
    [("8867-4", 110, True), ("8867-4", 111, True), ("8867-4", 999, True), ("8867-4", 109, False),
     ("8867-4", 101, False), ("8867-4", 30, False), ("8867-4", None, False), ("59408-5", 89, True),
     ("59408-5", 88, True), ("59408-5", 0, True), ("59408-5", -1, True), ("59408-5", 90, False),
     ("59408-5", 94, False), ("59408-5", 145, False), ("9279-1", 145, False), (None, 145, False)],
)
def test_threshold_boundaries(spark, code, value, kept):
    doc = {"id": "x", "valueQuantity": {"value": value}, "effectiveDateTime": "2026-01-01T10:00:00Z"}
    if code is not None:
        doc["code"] = {"coding": [{"code": code}]}
    assert anomalies_from_messages(_msgs(spark, [json.dumps(doc)])).count() == (1 if kept else 0)


def test_repeats_and_shared_ids_are_kept(spark):
    texts = [json.dumps(BASE), json.dumps(BASE), _change(valueQuantity={"value": 150})]
    assert anomalies_from_messages(_msgs(spark, texts)).count() == 3


def _readings(spark):
    rows = [
        ("PAT-1", "hr-1", "8867-4", 145, datetime(2026, 3, 2, 10, 0, 0, 120000, tzinfo=timezone.utc)),
        ("PAT-1", "spo2-2", "59408-5", 84, datetime(2026, 3, 2, 10, 0, 1, tzinfo=timezone.utc)),
        ("PAT-2", None, "8867-4", None, None),
        ("pat-1 ", "hr-3", "8867-4", 60, datetime(2026, 3, 2, 10, 0, 2, 5, tzinfo=timezone.utc)),
    ]
    return spark.createDataFrame(rows, "patient_id string, observation_id string, loinc_code string, metric_value int, event_time timestamp")


def test_encode_then_parse_round_trip(spark):
    readings = _readings(spark)
    back = messages_to_readings(to_messages(to_observations(readings)))
    assert sorted(back.collect(), key=repr) == sorted(readings.drop("patient_id").collect(), key=repr)


def test_wire_document(spark):
    msg = to_messages(to_observations(_readings(spark).limit(1))).collect()[0]
    doc = json.loads(msg.value.decode("utf-8"))
    assert msg.key == b"PAT-1"
    assert doc == {
        "resourceType": "Observation", "id": "hr-1", "status": "final",
        "code": {"coding": [{"system": "http://loinc.org", "code": "8867-4", "display": "Heart rate"}]},
        "subject": {"reference": "Patient/PAT-1"}, "effectiveDateTime": "2026-03-02T10:00:00.120000+00:00",
        "valueQuantity": {"value": 145, "unit": "beats/minute", "system": "http://unitsofmeasure.org", "code": "/min"},
    }


def test_critical_via_messages_equals_direct_gate(spark):
    readings = _readings(spark)
    direct = readings.filter(
        ((F.col("loinc_code") == "8867-4") & (F.col("metric_value") >= 110))
        | ((F.col("loinc_code") == "59408-5") & (F.col("metric_value") <= 89))
    ).drop("patient_id")
    assert sorted(critical_via_messages(readings).collect(), key=repr) == sorted(direct.collect(), key=repr)


def test_ingest_plan_has_no_shuffle_or_python(spark):
    df = anomalies_from_messages(_msgs(spark, [json.dumps(BASE)]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("from_json") == 1


def test_publish_keeps_patients_in_one_partition_in_time_order(spark, tmp_path):
    import glob
    import os

    import pyarrow.parquet as pq

    from obsflow.plans.pipelines import publish_readings
    from obsflow.sources.messages import TopicSource

    rows = []
    for i in range(300):
        patient = "PAT-0417" if i % 3 else f"PAT-{i % 7}"  # one hot patient
        code = "8867-4" if i % 2 else "59408-5"
        rows.append((patient, f"o-{i}", code, 60 + i % 50, datetime(2026, 3, 2, tzinfo=timezone.utc) + timedelta(seconds=299 - i)))
    readings = spark.createDataFrame(rows, "patient_id string, observation_id string, loinc_code string, metric_value int, event_time timestamp")
    out = str(tmp_path / "topic")
    publish_readings(readings.repartition(5), TopicSource(path=out), partitions=4)
    seen = {}
    for part_dir in sorted(glob.glob(os.path.join(out, "partition=*"))):
        last = {}
        for f in sorted(glob.glob(os.path.join(part_dir, "*.parquet"))):
            for key, value in zip(*[pq.read_table(f).column(c).to_pylist() for c in ("key", "value")]):
                seen.setdefault(key, set()).add(part_dir)
                t = json.loads(value)["effectiveDateTime"]
                assert t >= last.get(key, ""), (key, t)
                last[key] = t
    assert all(len(dirs) == 1 for dirs in seen.values())
    assert sum(1 for _ in seen) == 8



def test_time_slices_keep_order_and_lose_nothing(spark):
    from obsflow.sources.messages import time_slices

    times = [None, None] + [f"2026-03-02 10:00:{s:02d}" for s in range(50) for _ in range(1 + 30 * (s == 7))]
    messages = spark.createDataFrame([(t, i) for i, t in enumerate(times)], "t string, i int").selectExpr("cast(t as timestamp) as event_time", "i")
    slices = [part.collect() for part in time_slices(messages, rows=10)]
    assert sorted(r.i for part in slices for r in part) == list(range(len(times)))
    assert len(slices) > 4 and max(map(len, slices)) < 50
    for earlier, later in zip(slices, slices[1:]):
        assert max(r.event_time for r in earlier if r.event_time) < min(r.event_time for r in later)
    assert len(time_slices(messages, rows=1000)) == 1
