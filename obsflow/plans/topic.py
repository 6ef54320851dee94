"""Queries over the message topic (``vital_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.operators import messages as ops
from obsflow.plans.common import load, run_namespace, run_root
from obsflow.plans.pipelines import ingest_batch
from obsflow.sources.messages import TopicSource
from obsflow.sources.tables import ensure_table

TOPIC = "vital_messages"


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, TOPIC)


def flatten_all_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Every message as a flat reading with patient: the full telemetry."""
    return ops.flatten_all_observations(_topic(spark, folder))


def tachycardia_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Heart-rate messages at or above 110 (999 included), with patient and topic position."""
    return ops.tachycardia_readings(_topic(spark, folder))


def hypoxemia_readings(spark: SparkSession, folder: str) -> DataFrame:
    """SpO2 messages at or below 89 (0 and -1 included), with patient and topic position."""
    return ops.hypoxemia_readings(_topic(spark, folder))


def missed_critical_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Critical readings that ingest drops for the form of their value or the order of their codes."""
    return ops.missed_critical_readings(_topic(spark, folder))


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every message lacking a field the anomaly table needs, with its
    first reason and raw bytes, to a quarantine table; return that table."""
    root = run_root(spark, "quarantine")
    name = f"{run_namespace()}.quarantined_messages"
    ensure_table(
        spark, name, "partition INT, offset BIGINT, patient_id STRING, reason STRING, value BINARY", f"{root}/table"
    )
    ops.quarantine_messages(_topic(spark, folder)).write.insertInto(name)
    return spark.table(name)


def duplicate_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Producer retries: the same key and value bytes at two or more offsets."""
    return ops.duplicate_messages(_topic(spark, folder))


def late_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that reached the broker more than a minute after their observation time."""
    return ops.late_messages(_topic(spark, folder))


def partition_backlog_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: count, offset and broker-time range, null keys and values."""
    return ops.partition_backlog(_topic(spark, folder))


def anomalies_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient key: all messages and those passing each alert rule."""
    return ops.anomalies_per_patient(_topic(spark, folder))


def ingest_vitals_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Gate the whole topic as one batch and append the anomalies to a newly
    created anomaly table; return the table."""
    root = run_root(spark, "ingest-batch")
    table = f"{run_namespace()}.critical_vitals"
    source = TopicSource(path=f"{folder}/{TOPIC}.parquet")
    ingest_batch(spark, source, table, location=f"{root}/table")
    return spark.table(table)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views, session zone UTC).
# --------------------------------------------------------------------------

PARTITION_BACKLOG_SQL = """
SELECT "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time,
       count(*) FILTER (WHERE "key" IS NULL) AS null_keys, count(*) FILTER (WHERE "value" IS NULL) AS null_values
FROM vital_messages GROUP BY "partition"
"""

DUPLICATE_MESSAGES_SQL = """
SELECT decode("key") AS patient_id, decode("value") AS payload, count(*) AS copies,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM vital_messages WHERE "value" IS NOT NULL
GROUP BY "key", "value" HAVING count(*) >= 2
"""

# The first coding's code and the value only when it is a JSON integer within
# 32 bits; text that is not a JSON object yields nulls.
_PARSED = """
parsed AS (
  SELECT decode("key") AS patient_id, j,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.code.coding[0].code') END AS code,
         CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.valueQuantity.value') IN ('BIGINT', 'UBIGINT')
               AND TRY_CAST(json_extract_string(j, '$.valueQuantity.value') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(json_extract_string(j, '$.valueQuantity.value') AS INTEGER) END AS v
  FROM (SELECT "key", CASE WHEN json_valid(decode("value")) THEN decode("value") END AS j
        FROM vital_messages))"""

ANOMALIES_PER_PATIENT_SQL = f"""
WITH {_PARSED}
SELECT patient_id, count(*) AS messages,
       count(*) FILTER (WHERE code = '8867-4' AND v >= 110) AS tachycardia,
       count(*) FILTER (WHERE code = '59408-5' AND v <= 89) AS hypoxemia
FROM parsed GROUP BY patient_id
"""

# Parsed id and time as well: a year-month is its first instant, text without
# an offset is UTC, unreadable text is null.
_FLAT = """
flat AS (
  SELECT "partition", "offset", decode("key") AS patient_id, "timestamp" AS broker_time, "value" AS raw,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.id') END AS observation_id,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.code.coding[0].code') END AS code,
         CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.valueQuantity.value') IN ('BIGINT', 'UBIGINT')
               AND TRY_CAST(json_extract_string(j, '$.valueQuantity.value') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(json_extract_string(j, '$.valueQuantity.value') AS INTEGER) END AS v,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.effectiveDateTime') END AS t_text
  FROM (SELECT *, CASE WHEN json_valid(decode("value")) THEN decode("value") END AS j FROM vital_messages)),
timed AS (
  SELECT *, CASE WHEN regexp_full_match(t_text, '[0-9]{4}-[0-9]{2}') THEN TRY_CAST(t_text || '-01' AS TIMESTAMPTZ)
                 ELSE TRY_CAST(t_text AS TIMESTAMPTZ) END AS event_time
  FROM flat)"""

TACHYCARDIA_READINGS_SQL = f"""
WITH {_FLAT}
SELECT "partition", "offset", patient_id, observation_id, v AS metric_value, event_time
FROM timed WHERE code = '8867-4' AND v >= 110
"""

HYPOXEMIA_READINGS_SQL = f"""
WITH {_FLAT}
SELECT "partition", "offset", patient_id, observation_id, v AS metric_value, event_time
FROM timed WHERE code = '59408-5' AND v <= 89
"""

FLATTEN_ALL_SQL = f"""
WITH {_FLAT}
SELECT "partition", "offset", patient_id, observation_id, code AS loinc_code, v AS metric_value, event_time FROM timed
"""

LATE_MESSAGES_SQL = f"""
WITH {_FLAT}
SELECT "partition", "offset", patient_id, observation_id, event_time, broker_time,
       (epoch_us(broker_time) - epoch_us(event_time)) / 1e6 AS lateness_seconds
FROM timed WHERE event_time IS NOT NULL AND epoch_us(broker_time) - epoch_us(event_time) > 60000000
"""

QUARANTINE_SQL = f"""
WITH {_FLAT}
SELECT "partition", "offset", patient_id,
       CASE WHEN observation_id IS NULL AND code IS NULL AND v IS NULL AND event_time IS NULL THEN 'unparsed'
            WHEN code IS NULL THEN 'no_code' WHEN v IS NULL THEN 'no_value'
            WHEN observation_id IS NULL THEN 'no_id' ELSE 'bad_time' END AS reason,
       raw AS value
FROM timed WHERE observation_id IS NULL OR code IS NULL OR v IS NULL OR event_time IS NULL
"""
