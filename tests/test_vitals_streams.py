"""Paired status and hourly vitals on the stream against the batch reports."""

import random
import tempfile
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from obsflow.operators.readings import hourly_vitals
from obsflow.operators.timeseries import patient_status
from obsflow.plans.streaming import hourly_vitals_stream, stream_paired_status
from obsflow.schemas import READINGS_SCHEMA
from obsflow.session import read_table
from obsflow.sources.messages import TopicSource, read_message_stream
from obsflow.streaming import vitals
from obsflow.streaming.jobs import run_batches

T0 = datetime(2026, 3, 2, 10, 0, tzinfo=timezone.utc)


def made_up_readings():
    """Invented readings over ten days, received up to three days late; some
    repeat, some lack a field."""
    rnd = random.Random(4)
    rows = []
    for i in range(700):
        t = T0 + timedelta(days=rnd.randrange(10), seconds=rnd.randrange(200), milliseconds=rnd.choice([0, 0, 250, 999]))
        late = timedelta(hours=rnd.choice([0, 0, 0, 1, 47, 48, 49, 72]))
        patient = rnd.choice(["PAT-1", "PAT-1", "PAT-2", "pat-1", None])
        rows.append((patient, f"hr-{i}", "8867-4", rnd.choice([60, 109, 110, None]), t, t + late))
        if i % 5:
            t += timedelta(milliseconds=rnd.choice([0, 20, 499, 500, 501]))
            rows.append((patient, f"sp-{i}", "59408-5", rnd.choice([89, 90, 97]), t, t + timedelta(hours=rnd.choice([0, 0, 30, 48, 49]))))
        if i % 9 == 0:
            rows.append(rows[-1])
    return rows + [("PAT-1", "x", "9279-1", 5, T0, T0), ("PAT-1", "x", "8867-4", 70, None, T0)]


def counted(df):
    return Counter(map(tuple, df.collect()))


def staged(spark, rows, order, files=5):
    """The readings as files that arrive one after another."""
    folder = tempfile.mkdtemp(prefix="readings-")
    rows = sorted(rows, key=lambda r: r[order] or T0)
    step = -(-len(rows) // files)
    for start in range(0, len(rows), step):
        spark.createDataFrame(rows[start : start + step], READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    source = TopicSource(path=f"{folder}/in", schema=READINGS_SCHEMA, options={"maxFilesPerTrigger": "1"})
    return folder, lambda: read_message_stream(spark, source)


@pytest.mark.parametrize("order", [5, 4], ids=["as received", "as measured"])
def test_pairs_equal_batch_over_restarts(spark, order):
    rows = made_up_readings()
    folder, stream = staged(spark, rows, order)
    start = lambda: vitals.start_paired_status(stream(), f"{folder}/out", f"{folder}/ckpt", available_now=True)
    run_batches(start, batches=2)
    start().awaitTermination()
    start().awaitTermination()
    expected = counted(patient_status(vitals.counting_readings(spark.createDataFrame(rows, READINGS_SCHEMA))))
    assert counted(vitals.all_pairs_at_end(spark, f"{folder}/out", f"{folder}/ckpt")) == expected
    written = spark.read.parquet(f"{folder}/out").count()  # all but the last two days are final, and their state is gone
    assert 0.5 * expected.total() < written < expected.total()


@pytest.mark.parametrize("order", [5, 4], ids=["as received", "as measured"])
def test_hours_equal_batch_over_restarts(spark, order):
    rows = made_up_readings()
    folder, stream = staged(spark, rows, order)
    start = lambda: vitals.start_hourly_vitals(stream(), f"{folder}/out", f"{folder}/ckpt", available_now=True)
    run_batches(start, batches=2)
    start().awaitTermination()
    start().awaitTermination()
    expected = counted(hourly_vitals(vitals.counting_readings(spark.createDataFrame(rows, READINGS_SCHEMA))))
    assert counted(vitals.all_hours_at_end(spark, f"{folder}/out", f"{folder}/ckpt")) == expected
    assert 0 < vitals.open_hours(spark, f"{folder}/ckpt").count() < len(expected) / 2


def test_input_that_goes_on_after_its_end(spark):
    rows = sorted(made_up_readings(), key=lambda r: r[5])
    folder, stream = staged(spark, rows[:900], 5)
    start = lambda: vitals.start_paired_status(stream(), f"{folder}/out", f"{folder}/ckpt", available_now=True)
    start().awaitTermination()
    vitals.all_pairs_at_end(spark, f"{folder}/out", f"{folder}/ckpt").count()
    spark.createDataFrame(rows[900:], READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    start().awaitTermination()
    expected = counted(patient_status(vitals.counting_readings(spark.createDataFrame(rows, READINGS_SCHEMA))))
    assert counted(vitals.all_pairs_at_end(spark, f"{folder}/out", f"{folder}/ckpt")) == expected


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_ready_made_jobs_equal_batch(spark, name, request):
    folder = request.getfixturevalue(name)
    readings = vitals.counting_readings(read_table(spark, folder, "vital_readings"))
    assert counted(stream_paired_status(spark, folder)) == counted(patient_status(readings))
    assert counted(hourly_vitals_stream(spark, folder)) == counted(hourly_vitals(readings))


def test_no_readings(spark):
    folder = tempfile.mkdtemp(prefix="none-")
    spark.createDataFrame([], READINGS_SCHEMA).write.parquet(f"{folder}/vital_readings.parquet")
    assert stream_paired_status(spark, folder).count() == 0
    assert hourly_vitals_stream(spark, folder).count() == 0
