"""Critical readings that the gate drops, on messages made up for the test."""

import json

from obsflow.operators.messages import missed_critical_readings
from obsflow.plans.pipelines import anomalies_from_messages
from obsflow.session import read_table

HEART, OXYGEN, OTHER = "8867-4", "59408-5", "364075005"

CASES = [  # codes, value, expected (code, value, cause)
    ([HEART], 145, None),  # passes the gate
    ([HEART], 145.5, (HEART, 145.5, "value")),
    ([HEART], " 145 ", (HEART, 145.0, "value")),
    ([HEART], "+145", None),
    ([HEART], 3000000000, (HEART, 3e9, "value")),
    ([HEART], 109.9, None),
    ([HEART], True, None),
    ([HEART], None, None),
    ([OXYGEN], 89.5, None),
    ([OXYGEN], 88.5, (OXYGEN, 88.5, "value")),
    ([OTHER, HEART], 120, (HEART, 120.0, "code")),
    ([None, OXYGEN], "80", (OXYGEN, 80.0, "code")),
    ([OTHER], 120, None),
    ([], 120, None),
]


def test_each_cause(spark):
    rows = [(None, b"not json", 0, -1), (b"PAT-1", None, 0, -2)]
    for offset, (codes, value, _) in enumerate(CASES):
        doc = {"id": "x", "code": {"coding": [{"code": c} for c in codes]}, "valueQuantity": {"value": value}}
        rows.append((b"PAT-1", json.dumps(doc).encode(), 0, offset))
    topic = spark.createDataFrame(rows, "key binary, value binary, partition int, offset long")
    found = {r["offset"]: (r["loinc_code"], r["metric_value"], r["cause"]) for r in missed_critical_readings(topic).collect()}
    assert found == {i: expected for i, (_, _, expected) in enumerate(CASES) if expected}


def test_ingest_has_none_of_them(spark, sf001):
    topic = read_table(spark, sf001, "vital_messages")
    missed = missed_critical_readings(topic)
    assert missed.count() > 0
    again = topic.join(missed.select("partition", "offset"), ["partition", "offset"])
    assert anomalies_from_messages(again).count() == 0
