"""Bucketed per-patient operators against the plain SQL, on generated
readings that straddle bucket edges, tie, repeat and carry nulls."""

import os
import tempfile
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from obsflow.operators import timeseries as ts
from obsflow.plans import ward
from obsflow.schemas import READINGS_SCHEMA
from sqlcompare import assert_same


@pytest.fixture(scope="module")
def folder(spark):
    rng = np.random.default_rng(11)
    base = datetime(2026, 3, 2, 9, 59, 0, tzinfo=timezone.utc)
    rows = []
    # One hot patient with dense one-second readings across minute and hour edges,
    # a few sparse ones with gaps of about five minutes, and odd rows.
    t = 0.0
    for i in range(3000):
        t += float(rng.choice([0.0, 0.2, 0.5, 1.0, 1.0, 1.0, 2.0]))
        if rng.random() < 0.01:
            t += 299.0 + float(rng.integers(0, 3))  # around the five-minute gap threshold
        code = "8867-4" if rng.random() < 0.55 else "59408-5"
        value = int(rng.integers(100, 130)) if code == "8867-4" else int(rng.integers(85, 95))
        rows.append(("PAT-0417", f"o-{i}", code, value, base + timedelta(seconds=t)))
    for p in range(5):
        tt = float(rng.integers(0, 600))
        for i in range(80):
            tt += float(rng.choice([0.4, 0.5, 0.6, 59.0, 60.0, 61.0, 300.0, 301.0]))
            code = ["8867-4", "59408-5", "9279-1"][int(rng.integers(0, 3))]
            rows.append((f"PAT-{p}", f"p{p}-{i}", code, int(rng.integers(80, 140)), base + timedelta(seconds=tt)))
    rows += rows[:40]  # exact repeats
    rows += [(None, "x", "8867-4", 120, base), ("PAT-1", None, "8867-4", 130, base + timedelta(seconds=3)),
             ("PAT-1", "y", "8867-4", None, base), ("PAT-1", "z", None, 120, base), ("PAT-1 ", "w", "8867-4", 150, base)]
    full = [r + (r[4] + timedelta(seconds=1) if r[4] else base,) for r in rows]
    out = tempfile.mkdtemp(prefix="buckets-")
    spark.createDataFrame(full, READINGS_SCHEMA).repartition(3).write.parquet(os.path.join(out, "vital_readings.parquet"))
    return out


CASES = [
    (ward.paired_patient_status, ward.PAIRED_PATIENT_STATUS_SQL),
    (ward.hr_spo2_correlation, ward.HR_SPO2_CORRELATION_SQL),
    (ward.rolling_heart_rate, ward.ROLLING_HEART_RATE_SQL),
    (ward.sustained_tachycardia, ward.SUSTAINED_TACHYCARDIA_SQL),
    (ward.patient_sessions, ward.PATIENT_SESSIONS_SQL),
    (ward.monitoring_gaps, ward.MONITORING_GAPS_SQL),
    (ward.latest_vitals_per_patient, ward.LATEST_VITALS_SQL),
    (ward.first_anomaly_per_patient, ward.FIRST_ANOMALY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_bucketed_operator_matches_sql(spark, folder, query, sql):
    assert_same(query(spark, folder), folder, sql)


def test_correlation_of_patients_with_a_constant_side(spark):
    rows = [("steady heart", 80, s) for s in (95, 96, 97)] + [("steady oxygen", h, 97) for h in (80, 90, 100)]
    rows += [("both", 80, 97)] * 3 + [("moving", 80, 97), ("moving", 90, 95), ("moving", 100, 93), ("two", 80, 97), ("two", 90, 95)]
    pairs = spark.createDataFrame(rows, "patient_id string, heart_rate int, spo2 int")
    found = {r.patient_id: (r.pairs, r.correlation) for r in ts.hr_spo2_correlation(pairs).collect()}
    assert found.pop("moving") == (3, pytest.approx(-1.0))
    assert found == {"steady heart": (3, None), "steady oxygen": (3, None), "both": (3, None), "two": (2, None)}
