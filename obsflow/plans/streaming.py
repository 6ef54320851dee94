"""Streaming queries, run to the end of the available input (backfill mode)
and returned as the table or folder they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.plans import ward
from obsflow.plans.common import run_namespace, run_root
from obsflow.plans.pipelines import start_ingest
from obsflow.schemas import ANOMALY_SCHEMA, READINGS_SCHEMA
from obsflow.session import ensure_utc
from obsflow.sources.messages import TopicSource, read_message_stream
from obsflow.sources.tables import ensure_table
from obsflow.streaming import jobs, vitals


def _stream_of(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    ensure_utc(spark)
    return read_message_stream(spark, TopicSource(path=f"{folder}/{name}.parquet", schema=schema))


def ingest_vitals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic into a new anomaly table (created with its namespace
    if absent), checkpointed, until the available input is consumed."""
    root = run_root(spark, "ingest-stream")
    table = f"{run_namespace()}.critical_vitals"
    source = TopicSource(path=f"{folder}/vital_messages.parquet")
    query = start_ingest(spark, source, table, f"{root}/checkpoint", f"{root}/table", available_now=True)
    query.awaitTermination()
    return spark.table(table)


def stream_anomaly_counts_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-patient critical counts; each trigger publishes the full
    counts as a new version of the result table."""
    root = run_root(spark, "stream-counts")
    table = f"{run_namespace()}.anomaly_counts"
    ensure_table(spark, table, "patient_id STRING, tachycardia BIGINT, hypoxemia BIGINT", f"{root}/empty")
    messages = _stream_of(spark, folder, "vital_messages", TopicSource().schema)
    query = jobs.start_snapshot_table(
        jobs.anomaly_counts(messages), table, f"{root}/versions", f"{root}/checkpoint", available_now=True
    )
    query.awaitTermination()
    return spark.table(table)


def stream_latest_vitals(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient's latest HR and SpO2 by event time, kept as streaming state."""
    root = run_root(spark, "stream-latest")
    table = f"{run_namespace()}.latest_vitals"
    ensure_table(
        spark,
        table,
        "patient_id STRING, last_hr INT, last_hr_time TIMESTAMP, last_spo2 INT, last_spo2_time TIMESTAMP",
        f"{root}/empty",
    )
    readings = _stream_of(spark, folder, "vital_readings", READINGS_SCHEMA)
    query = jobs.start_snapshot_table(
        jobs.latest_vitals_state(readings), table, f"{root}/versions", f"{root}/checkpoint", available_now=True
    )
    query.awaitTermination()
    return spark.table(table)


def stream_dedup_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """First occurrences of the anomaly stream, appended to a folder."""
    root = run_root(spark, "stream-dedup")
    anomalies = _stream_of(spark, folder, "critical_vitals", ANOMALY_SCHEMA)
    query = jobs.start_dedup(anomalies, f"{root}/out", f"{root}/checkpoint", available_now=True)
    query.awaitTermination()
    return spark.read.parquet(f"{root}/out").select(*ANOMALY_SCHEMA.fieldNames())


def stream_publish_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the readings stream as keyed FHIR messages to a key/value
    folder sink, one sub-folder per topic partition."""
    root = run_root(spark, "stream-publish")
    readings = _stream_of(spark, folder, "vital_readings", READINGS_SCHEMA)
    query = jobs.start_append(
        jobs.messages_for_publish(readings), f"{root}/topic", f"{root}/checkpoint", available_now=True, partition_by=("partition",)
    )
    query.awaitTermination()
    return spark.read.parquet(f"{root}/topic").select("key", "value")


def stream_paired_status(spark: SparkSession, folder: str) -> DataFrame:
    """Pair heart rates and saturations on the readings stream, each pair written
    once no late reading can change it, and the last ones at the end of the input."""
    root = run_root(spark, "stream-pairs")
    readings = _stream_of(spark, folder, "vital_readings", READINGS_SCHEMA)
    vitals.start_paired_status(readings, f"{root}/pairs", f"{root}/checkpoint", available_now=True).awaitTermination()
    return vitals.all_pairs_at_end(spark, f"{root}/pairs", f"{root}/checkpoint")


def hourly_vitals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient's heart rate and saturation per hour, from the readings stream."""
    root = run_root(spark, "stream-hours")
    readings = _stream_of(spark, folder, "vital_readings", READINGS_SCHEMA)
    vitals.start_hourly_vitals(readings, f"{root}/hours", f"{root}/checkpoint", available_now=True).awaitTermination()
    return vitals.all_hours_at_end(spark, f"{root}/hours", f"{root}/checkpoint")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB): the batch reports over readings at most two days late.
# --------------------------------------------------------------------------

_COUNTING = "(SELECT * FROM vital_readings WHERE received_at <= event_time + INTERVAL 48 HOUR)"

STREAM_PAIRED_STATUS_SQL = ward.PAIRED_PATIENT_STATUS_SQL.replace("vital_readings", _COUNTING)

HOURLY_VITALS_STREAM_SQL = ward.HOURLY_VITALS_SQL.replace("vital_readings", _COUNTING)
