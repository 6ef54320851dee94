"""Streaming jobs: stream equals batch, restarts lose and repeat nothing."""

import hashlib
import json
import os
import tempfile
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from obsflow.operators.anomaly_table import deduplicate
from obsflow.plans.anomaly_table import deduplicate_anomaly_table
from obsflow.plans.pipelines import anomalies_from_messages, ingest_batch, start_archive, start_ingest
from obsflow.schemas import ANOMALY_SCHEMA, MESSAGE_SCHEMA, READINGS_SCHEMA
from obsflow.sources.messages import TopicSource, read_message_stream
from obsflow.sources.tables import ensure_table, rewrite_table
from obsflow.streaming import jobs

T0 = datetime(2026, 3, 2, 10, 0, tzinfo=timezone.utc)


def _message(i, code, value, patient="PAT-1", t=None):
    doc = {"id": f"m-{i}", "code": {"coding": [{"code": code}]}, "valueQuantity": {"value": value},
           "effectiveDateTime": (t or T0 + timedelta(seconds=i)).isoformat()}
    return (patient.encode(), json.dumps(doc).encode(), "vitals.observations", i % 3, i, T0 + timedelta(seconds=i), 0)


def _write_messages(spark, folder, rows, name):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _topic(spark, folder):
    batch_one = [_message(i, "8867-4", 100 + i) for i in range(20)]
    # A malformed message is made up for the test; it must not stop the stream.
    batch_one.append((b"PAT-2", b'{"id": "cut', "vitals.observations", 0, 99, T0, 0))
    batch_two = [_message(100 + i, "59408-5", 80 + i, patient="PAT-2") for i in range(15)]
    _write_messages(spark, folder, batch_one, "one")
    _write_messages(spark, folder, batch_two, "two")
    return batch_one + batch_two


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_stream_equals_batch_and_restart_adds_nothing(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    _topic(spark, f"{root}/topic")
    source = TopicSource(path=f"{root}/topic", options={"maxFilesPerTrigger": "1"})
    table = "obsflow_stream_test.critical_vitals"

    def start():
        return start_ingest(spark, source, table, f"{root}/ckpt", f"{root}/table", available_now=True)

    start().awaitTermination()
    expected = anomalies_from_messages(spark.read.parquet(f"{root}/topic")).collect()
    assert _sorted(spark.table(table).collect()) == _sorted(expected)
    start().awaitTermination()
    assert spark.table(table).count() == len(expected)
    # New input after a restart is picked up exactly once.
    _write_messages(spark, f"{root}/topic", [_message(500, "8867-4", 150)], "three")
    start().awaitTermination()
    assert spark.table(table).count() == len(expected) + 1


def test_running_counts_continue_after_restart(spark):
    root = tempfile.mkdtemp(prefix="counts-")
    rows = _topic(spark, f"{root}/topic")
    table = "obsflow_stream_test.counts"
    ensure_table(spark, table, "patient_id STRING, tachycardia BIGINT, hypoxemia BIGINT", f"{root}/empty")

    def start():
        stream = read_message_stream(spark, TopicSource(path=f"{root}/topic", options={"maxFilesPerTrigger": "1"}))
        return jobs.start_snapshot_table(jobs.anomaly_counts(stream), table, f"{root}/versions", f"{root}/ckpt", available_now=True)

    start().awaitTermination()
    _write_messages(spark, f"{root}/topic", [_message(600, "8867-4", 111), _message(601, "59408-5", 89, patient="PAT-3")], "x")
    start().awaitTermination()
    got = {r.patient_id: (r.tachycardia, r.hypoxemia) for r in spark.table(table).collect()}
    assert got == {"PAT-1": (11, 0), "PAT-2": (0, 10), "PAT-3": (0, 1)}
    assert len(rows) == 36


def test_latest_vitals_ignores_older_late_rows(spark):
    root = tempfile.mkdtemp(prefix="latest-")
    first = [("PAT-1", "hr-1", "8867-4", 90, T0 + timedelta(minutes=5), T0 + timedelta(minutes=5)),
             ("PAT-1", "hr-2", "8867-4", 95, T0 + timedelta(minutes=5), T0 + timedelta(minutes=5)),
             ("PAT-1", "sp-1", "59408-5", 97, T0, T0)]
    late = [("PAT-1", "hr-0", "8867-4", 150, T0, T0 + timedelta(hours=3)),
            ("PAT-1 ", "hr-9", "8867-4", 70, T0, T0)]
    spark.createDataFrame(first, READINGS_SCHEMA).coalesce(1).write.parquet(f"{root}/readings")
    spark.createDataFrame(late, READINGS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/readings")
    table = "obsflow_stream_test.latest"
    ensure_table(spark, table, "patient_id STRING, last_hr INT, last_hr_time TIMESTAMP, last_spo2 INT, last_spo2_time TIMESTAMP", f"{root}/empty")
    stream = read_message_stream(spark, TopicSource(path=f"{root}/readings", schema=READINGS_SCHEMA, options={"maxFilesPerTrigger": "1"}))
    jobs.start_snapshot_table(jobs.latest_vitals_state(stream), table, f"{root}/versions", f"{root}/ckpt", available_now=True).awaitTermination()
    got = {r.patient_id: (r.last_hr, r.last_spo2) for r in spark.table(table).collect()}
    assert got == {"PAT-1": (95, 97), "PAT-1 ": (70, None)}


def test_stream_dedup_keeps_first_occurrences(spark):
    root = tempfile.mkdtemp(prefix="dedup-")
    a = [("hr-1", "8867-4", 150, T0), ("hr-1", "8867-4", 150, T0), (None, "8867-4", 120, None)]
    b = [("hr-1", "8867-4", 150, T0), (None, "8867-4", 120, None), ("hr-1", "8867-4", 151, T0)]
    spark.createDataFrame(a, ANOMALY_SCHEMA).coalesce(1).write.parquet(f"{root}/in")
    spark.createDataFrame(b, ANOMALY_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/in")
    stream = read_message_stream(spark, TopicSource(path=f"{root}/in", schema=ANOMALY_SCHEMA, options={"maxFilesPerTrigger": "1"}))
    q = jobs.start_dedup(stream, f"{root}/out", f"{root}/ckpt", available_now=True)
    q.awaitTermination()
    out = spark.read.parquet(f"{root}/out").select(*ANOMALY_SCHEMA.fieldNames())
    assert out.count() == 3
    assert out.filter(F.col("observation_id").isNull()).count() == 1
    # A restart with input it has already seen adds nothing.
    spark.createDataFrame(a, ANOMALY_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/in")
    stream = read_message_stream(spark, TopicSource(path=f"{root}/in", schema=ANOMALY_SCHEMA, options={"maxFilesPerTrigger": "1"}))
    jobs.start_dedup(stream, f"{root}/out", f"{root}/ckpt", available_now=True).awaitTermination()
    assert spark.read.parquet(f"{root}/out").count() == 3


def test_stream_batch_and_rewrite_share_a_table(spark):
    root = tempfile.mkdtemp(prefix="shared-")
    _topic(spark, f"{root}/topic")
    source = TopicSource(path=f"{root}/topic", options={"maxFilesPerTrigger": "1"})
    table = "obsflow_shared_test.critical_vitals"

    def stream():
        start_ingest(spark, source, table, f"{root}/ckpt", f"{root}/table", available_now=True).awaitTermination()
        return _sorted(spark.table(table).collect())

    once = stream()
    ingest_batch(spark, source, table)
    assert _sorted(spark.table(table).collect()) == sorted(once * 2, key=repr)
    rewrite_table(spark, table, deduplicate, f"{root}/versions")
    assert _sorted(spark.table(table).collect()) == once
    assert stream() == once
    _write_messages(spark, f"{root}/topic", [_message(500, "8867-4", 150)] * 2, "three")
    later = stream()
    assert len(later) == len(once) + 2 and set(once) < set(later)
    rewrite_table(spark, table, deduplicate, f"{root}/versions")
    assert len(stream()) == len(once) + 1


def test_rewrite_leaves_the_source_folder_alone(spark, sf001):
    before = sorted(os.listdir(sf001))
    assert deduplicate_anomaly_table(spark, sf001).count() > 0
    assert sorted(os.listdir(sf001)) == before


def test_archive_holds_each_message_once_over_restarts_and_a_lost_checkpoint(spark):
    root = tempfile.mkdtemp(prefix="archive-")
    rows = _topic(spark, f"{root}/topic")
    _write_messages(spark, f"{root}/topic", [(None, None, "vitals.observations", 1, 7000, T0, 0), rows[0]], "odd")
    table = "obsflow_archive_test.messages"
    source = TopicSource(path=f"{root}/topic", options={"maxFilesPerTrigger": "1"})

    def start(checkpoint):
        return start_archive(spark, source, table, f"{root}/{checkpoint}", f"{root}/table", available_now=True)

    jobs.run_batches(lambda: start("ckpt"), batches=1)
    start("ckpt").awaitTermination()
    _write_messages(spark, f"{root}/topic", [_message(900, "8867-4", 150)], "later")
    start("another").awaitTermination()  # the first checkpoint counts as lost
    expected = spark.read.parquet(f"{root}/topic").dropDuplicates(["topic", "partition", "offset"])
    assert _sorted(spark.table(table).collect()) == _sorted(expected.collect())
    assert spark.table(table).count() == len(rows) + 2
    assert _sorted(anomalies_from_messages(spark.table(table)).collect()) == _sorted(anomalies_from_messages(expected).collect())


def test_stream_is_known_by_its_id_in_the_checkpoint(spark):
    root = tempfile.mkdtemp(prefix="named-")
    _topic(spark, f"{root}/topic")
    query = start_ingest(spark, TopicSource(path=f"{root}/topic"), "obsflow_named_test.alerts", f"{root}/ckpt", f"{root}/table", available_now=True)
    query.awaitTermination()
    name = hashlib.sha256(f"{root}/ckpt{query.id}".encode()).hexdigest()[:12]
    assert f"streamed-{name}-0" in os.listdir(f"{root}/table")
