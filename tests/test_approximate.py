"""Approximate and open-ended queries, checked against their stated bounds."""

import json
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from obsflow.plans import topic, ward
from obsflow.session import read_table


def _readings(spark, folder):
    return read_table(spark, folder, "vital_readings").toPandas()


def test_percentiles_within_rank_error(spark, sf001):
    got = ward.heart_rate_percentiles_approx(spark, sf001).toPandas().set_index("patient_id")
    r = _readings(spark, sf001)
    hr = r[(r.loinc_code == "8867-4") & r.patient_id.notna() & r.metric_value.notna()]
    for pid, vals in hr.groupby("patient_id")["metric_value"]:
        v = np.sort(vals.to_numpy())
        n = len(v)
        assert got.loc[pid, "n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            x = got.loc[pid, col]
            assert x in v
            assert (v < x).sum() <= (q + 0.01) * n and (v <= x).sum() >= (q - 0.01) * n


def test_distinct_patients_within_five_percent(spark, sf001):
    got = ward.distinct_patients_per_day_approx(spark, sf001).toPandas()
    r = _readings(spark, sf001)
    r = r[r.patient_id.notna() & r.event_time.notna()]
    exact = r.groupby(pd.to_datetime(r.event_time, utc=True).dt.date)["patient_id"].nunique()
    got = got.set_index("day")["patients"]
    assert set(got.index) == set(exact.index)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def _searchable(spark, folder):
    pts = read_table(spark, folder, "anomaly_points").toPandas()
    keep = pts.vector.map(lambda v: v is not None and len(v) == 384 and np.all(np.isfinite(v)) and np.linalg.norm(v) > 0)
    pts = pts[keep]
    x = np.vstack(pts.vector.to_numpy()).astype(np.float64)
    return pts.id.to_numpy(), x / np.linalg.norm(x, axis=1, keepdims=True)


def test_quarantine_and_gate_cover_every_message(spark, sf001):
    q = topic.quarantine_bad_messages(spark, sf001)
    flat = topic.flatten_all_observations(spark, sf001)
    complete = flat.dropna(subset=["observation_id", "loinc_code", "metric_value", "event_time"]).count()
    assert q.count() + complete == flat.count()
    assert {r.reason for r in q.select("reason").distinct().collect()} <= {"unparsed", "no_code", "no_value", "no_id", "bad_time"}


def test_published_messages_parse_back(spark, sf001):
    msgs = ward.publish_vital_messages(spark, sf001)
    r = read_table(spark, sf001, "vital_readings")
    expected = r.filter(F.col("patient_id").isNotNull() & F.col("loinc_code").isin("8867-4", "59408-5"))
    assert msgs.count() == expected.count()
    docs = [json.loads(m.value) for m in msgs.limit(200).collect()]
    assert all(d["resourceType"] == "Observation" and d["subject"]["reference"].startswith("Patient/") for d in docs)
    assert all(d["effectiveDateTime"].endswith("+00:00") for d in docs if "effectiveDateTime" in d)
