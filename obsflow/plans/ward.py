"""Queries over the flat readings table (``vital_readings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsflow.operators import readings as ops
from obsflow.operators import timeseries as ts
from obsflow.plans.common import load, run_root
from obsflow.plans.pipelines import publish_readings
from obsflow.sources.messages import TopicSource

READINGS = "vital_readings"
PAIRING_TOLERANCE_SECONDS = 0.5


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, READINGS)


def detect_reading_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Critical flat readings with their patient; repeats and rows with null ids stay."""
    return ops.detect_reading_anomalies(_readings(spark, folder))


def rules_driven_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Critical readings by the active rules of the alert-rule table, one row per rule tripped."""
    return ops.rules_driven_detection(_readings(spark, folder), load(spark, folder, "alert_rules"))


def patient_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Monitoring sessions per patient, split by more than five minutes without readings."""
    return ts.patient_sessions(_readings(spark, folder), gap_seconds=300.0)


def monitoring_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every gap over five minutes between a patient's consecutive reading times."""
    return ts.monitoring_gaps(_readings(spark, folder), gap_seconds=300.0)


def rolling_heart_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Each heart-rate reading with the patient's mean and count over the preceding minute."""
    return ts.rolling_heart_rate(_readings(spark, folder), window_seconds=60.0)


def sustained_tachycardia(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of three or more consecutive heart-rate readings at or above 110."""
    return ts.sustained_runs(_readings(spark, folder), min_length=3, threshold=110)


def paired_patient_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each HR reading paired with the next SpO2 within 500 ms, labelled CRITICAL or NORMAL."""
    return ts.patient_status(_readings(spark, folder), tolerance_seconds=PAIRING_TOLERANCE_SECONDS)


def hr_spo2_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient, Pearson correlation of heart rate and the paired SpO2."""
    return ts.hr_spo2_correlation(paired_patient_status(spark, folder))


def latest_vitals_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    """The ward's current state: each patient's latest heart rate and SpO2."""
    return ops.latest_vitals(_readings(spark, folder))


def first_anomaly_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Each patient's earliest critical reading."""
    return ops.first_anomaly(_readings(spark, folder))


def hourly_vitals_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient and UTC hour: HR count, mean and maximum; SpO2 count, mean and minimum."""
    return ops.hourly_vitals(_readings(spark, folder))


def heart_rate_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile heart rate per patient."""
    return ops.heart_rate_percentiles(_readings(spark, folder))


def distinct_patients_per_day_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct patients per UTC day (HyperLogLog++)."""
    return ops.distinct_patients_per_day(_readings(spark, folder))


def top_patients_by_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten patients with the most critical readings."""
    return ops.top_patients_by_anomalies(_readings(spark, folder), n=10)


def value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per code and value, showing threshold edges and sensor junk."""
    return ops.value_histogram(_readings(spark, folder))


def late_reading_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient, readings stored over a minute after measurement and the worst delay."""
    return ops.late_readings(_readings(spark, folder))


def anomaly_rate_by_patient_day(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each patient's daily HR and SpO2 readings that are critical."""
    return ops.anomaly_rate_by_day(_readings(spark, folder))


def publish_vital_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every HR and SpO2 reading as a keyed FHIR message to a
    key/value folder sink (one sub-folder per topic partition) and return the
    published messages."""
    root = run_root(spark, "published")
    sink = TopicSource(path=f"{root}/topic")
    publish_readings(_readings(spark, folder), sink)
    return spark.read.parquet(sink.path).select("key", "value")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views, session zone UTC): what
# each query returns, written the direct single-node way.
# --------------------------------------------------------------------------

_GATE = "((loinc_code = '8867-4' AND metric_value >= 110) OR (loinc_code = '59408-5' AND metric_value <= 89))"
_COMPLETE = "patient_id IS NOT NULL AND metric_value IS NOT NULL AND event_time IS NOT NULL"

DETECT_READING_ANOMALIES_SQL = f"""
SELECT patient_id, observation_id, loinc_code, metric_value, event_time
FROM vital_readings WHERE {_GATE}
"""

RULES_DRIVEN_DETECTION_SQL = """
SELECT r.patient_id, r.observation_id, r.loinc_code, r.metric_value, r.event_time, a.rule_id, a.anomaly_type
FROM vital_readings r JOIN alert_rules a
  ON a.active AND r.loinc_code = a.loinc_code
 AND ((a.comparison = '>=' AND r.metric_value >= a.threshold) OR (a.comparison = '<=' AND r.metric_value <= a.threshold))
"""

LATEST_VITALS_SQL = f"""
WITH r AS (SELECT * FROM vital_readings WHERE {_COMPLETE} AND loinc_code IN ('8867-4', '59408-5')),
ranked AS (
  SELECT patient_id, loinc_code, metric_value, event_time,
         row_number() OVER (PARTITION BY patient_id, loinc_code ORDER BY event_time DESC, metric_value DESC) AS rn
  FROM r)
SELECT p.patient_id, h.metric_value AS last_hr, h.event_time AS last_hr_time,
       s.metric_value AS last_spo2, s.event_time AS last_spo2_time
FROM (SELECT DISTINCT patient_id FROM r) p
LEFT JOIN ranked h ON h.patient_id = p.patient_id AND h.loinc_code = '8867-4' AND h.rn = 1
LEFT JOIN ranked s ON s.patient_id = p.patient_id AND s.loinc_code = '59408-5' AND s.rn = 1
"""

FIRST_ANOMALY_SQL = f"""
WITH c AS (SELECT * FROM vital_readings WHERE patient_id IS NOT NULL AND event_time IS NOT NULL AND {_GATE}),
r AS (SELECT *, row_number() OVER (PARTITION BY patient_id
        ORDER BY event_time, observation_id NULLS LAST, loinc_code, metric_value) AS rn FROM c)
SELECT patient_id, observation_id, loinc_code, metric_value, event_time FROM r WHERE rn = 1
"""

HOURLY_VITALS_SQL = f"""
SELECT patient_id, date_trunc('hour', event_time) AS hour_start,
       count(*) FILTER (WHERE loinc_code = '8867-4') AS hr_count,
       avg(metric_value) FILTER (WHERE loinc_code = '8867-4') AS hr_avg,
       max(metric_value) FILTER (WHERE loinc_code = '8867-4') AS hr_max,
       count(*) FILTER (WHERE loinc_code = '59408-5') AS spo2_count,
       avg(metric_value) FILTER (WHERE loinc_code = '59408-5') AS spo2_avg,
       min(metric_value) FILTER (WHERE loinc_code = '59408-5') AS spo2_min
FROM vital_readings WHERE {_COMPLETE} AND loinc_code IN ('8867-4', '59408-5')
GROUP BY patient_id, date_trunc('hour', event_time)
"""

TOP_PATIENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY anomalies DESC, patient_id) AS INTEGER) AS rank, patient_id, anomalies
FROM (SELECT patient_id, count(*) AS anomalies FROM vital_readings
      WHERE patient_id IS NOT NULL AND {_GATE} GROUP BY patient_id)
ORDER BY rank LIMIT 10
"""

VALUE_HISTOGRAM_SQL = """
SELECT loinc_code, metric_value, count(*) AS readings FROM vital_readings
WHERE loinc_code IS NOT NULL AND metric_value IS NOT NULL GROUP BY loinc_code, metric_value
"""

LATE_READINGS_SQL = """
SELECT patient_id, count(*) AS late_rows, max((epoch_us(received_at) - epoch_us(event_time)) / 1e6) AS max_lateness_seconds
FROM vital_readings
WHERE event_time IS NOT NULL AND epoch_us(received_at) - epoch_us(event_time) > 60000000
GROUP BY patient_id
"""

ANOMALY_RATE_SQL = f"""
SELECT patient_id, CAST(event_time AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE {_GATE}) AS anomalies,
       count(*) FILTER (WHERE {_GATE}) / count(*) AS share
FROM vital_readings WHERE {_COMPLETE} AND loinc_code IN ('8867-4', '59408-5')
GROUP BY patient_id, CAST(event_time AS DATE)
"""

MONITORING_GAPS_SQL = """
WITH t AS (SELECT DISTINCT patient_id, event_time FROM vital_readings
           WHERE patient_id IS NOT NULL AND event_time IS NOT NULL),
g AS (SELECT patient_id, lag(event_time) OVER (PARTITION BY patient_id ORDER BY event_time) AS gap_start,
             event_time AS gap_end FROM t)
SELECT patient_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM g WHERE epoch_us(gap_end) - epoch_us(gap_start) > 300000000
"""

PATIENT_SESSIONS_SQL = """
WITH r AS (SELECT patient_id, event_time, loinc_code, metric_value FROM vital_readings
           WHERE patient_id IS NOT NULL AND event_time IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                      OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 300000000 THEN 1 ELSE 0 END AS brk
      FROM r WINDOW w AS (PARTITION BY patient_id ORDER BY event_time)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY patient_id ORDER BY event_time, brk DESC
                                ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT patient_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS readings,
       max(metric_value) FILTER (WHERE loinc_code = '8867-4') AS max_heart_rate,
       min(metric_value) FILTER (WHERE loinc_code = '59408-5') AS min_spo2
FROM s GROUP BY patient_id, sid
"""

ROLLING_HEART_RATE_SQL = f"""
SELECT patient_id, observation_id, event_time, metric_value AS heart_rate,
       avg(metric_value) OVER w AS avg_60s, count(*) OVER w AS n_60s
FROM vital_readings WHERE loinc_code = '8867-4' AND {_COMPLETE}
WINDOW w AS (PARTITION BY patient_id ORDER BY event_time
             RANGE BETWEEN INTERVAL 60 SECONDS PRECEDING AND CURRENT ROW)
"""

_PAIRS = f"""
hr AS (SELECT row_number() OVER () AS hid, patient_id, event_time, metric_value AS heart_rate
       FROM vital_readings WHERE loinc_code = '8867-4' AND {_COMPLETE}),
sp AS (SELECT patient_id, event_time, metric_value FROM vital_readings
       WHERE loinc_code = '59408-5' AND {_COMPLETE}),
c AS (SELECT h.hid, min({{'t': s.event_time, 'v': s.metric_value}}).v AS spo2
      FROM hr h JOIN sp s ON s.patient_id = h.patient_id AND s.event_time >= h.event_time
       AND s.event_time <= h.event_time + INTERVAL 500 MILLISECONDS
      GROUP BY h.hid),
pairs AS (SELECT h.patient_id, h.event_time, h.heart_rate, c.spo2,
                 CASE WHEN h.heart_rate >= 110 OR c.spo2 <= 89 THEN 'CRITICAL' ELSE 'NORMAL' END AS status
          FROM hr h LEFT JOIN c ON c.hid = h.hid)
"""

PAIRED_PATIENT_STATUS_SQL = f"WITH {_PAIRS} SELECT * FROM pairs"

HR_SPO2_CORRELATION_SQL = f"""
WITH {_PAIRS}
SELECT patient_id, count(*) AS pairs,
       CASE WHEN count(*) >= 3 AND var_pop(heart_rate) > 0 AND var_pop(spo2) > 0
            THEN corr(heart_rate, spo2) END AS correlation
FROM pairs WHERE spo2 IS NOT NULL GROUP BY patient_id
"""

SUSTAINED_TACHYCARDIA_SQL = f"""
WITH hr AS (SELECT DISTINCT * FROM vital_readings WHERE loinc_code = '8867-4' AND {_COMPLETE}),
o AS (SELECT patient_id, observation_id, event_time, metric_value, metric_value >= 110 AS high,
             row_number() OVER (PARTITION BY patient_id
                                ORDER BY event_time, observation_id NULLS LAST, metric_value) AS rn
      FROM hr),
g AS (SELECT *, rn - row_number() OVER (PARTITION BY patient_id, high
                                        ORDER BY event_time, observation_id NULLS LAST, metric_value) AS grp
      FROM o)
SELECT patient_id, min(event_time) AS run_start, max(event_time) AS run_end, count(*) AS readings,
       max(metric_value) AS max_heart_rate
FROM g WHERE high GROUP BY patient_id, grp HAVING count(*) >= 3
"""
