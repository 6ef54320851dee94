"""Queries and maintenance jobs over the anomaly table (``critical_vitals``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.hashing import hashed_vector
from obsflow.functions.sentences import label_anomalies as _label
from obsflow.operators import anomaly_table as ops
from obsflow.operators.embed import HashingEncoder, load_sentence_model
from obsflow.operators.points import (
    assign_content_ids,
    assign_ordinal_ids,
    hashed_points,
    hashed_sentence_entries,
    orphan_points as _orphans,
)
from obsflow.operators.search import result_bound, top_k_search, with_payload
from obsflow.plans.common import load, run_namespace, run_root
from obsflow.plans.pipelines import refresh_collection, vectorize
from obsflow.schemas import ANOMALY_DDL, READING_COLUMNS
from obsflow.sources.collection import ensure_collection
from obsflow.sources.tables import register_table, rewrite_table, write_partitioned_table

ANOMALIES = "critical_vitals"


def _anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, ANOMALIES)


def count_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Number of anomaly rows; vectorising stops before writing when it is zero."""
    return ops.count_anomalies(_anomalies(spark, folder))


def label_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Each anomaly row with its anomaly type and metric name."""
    return _label(_anomalies(spark, folder))


def anomaly_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Each anomaly row with the clinical sentence that is embedded."""
    return ops.anomaly_sentences(_anomalies(spark, folder))


def anomaly_table_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row: repeats, missing times and ids, reused ids, whole-second times."""
    return ops.quality_report(_anomalies(spark, folder))


def repeated_observation_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Observation ids naming two or more distinct anomaly rows."""
    return ops.repeated_observation_ids(_anomalies(spark, folder))


def daily_anomaly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and anomaly type: count, value range and distinct observations."""
    return ops.daily_summary(_anomalies(spark, folder))


def deduplicate_anomaly_table(spark: SparkSession, folder: str) -> DataFrame:
    """Register the anomaly table, write its distinct rows as a new version
    and switch the table to it; the files being read are never overwritten."""
    load(spark, folder, ANOMALIES)
    root = run_root(spark, "dedup")
    name = f"{run_namespace()}.critical_vitals"
    register_table(spark, name, ANOMALY_DDL, f"{folder}/{ANOMALIES}.parquet")
    rewrite_table(spark, name, ops.deduplicate, root)
    return spark.table(name)


def partition_anomalies_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the anomaly table partitioned by UTC event date (null times in
    the null-date partition) and return the new table."""
    root = run_root(spark, "by-day")
    name = f"{run_namespace()}.critical_vitals_by_day"
    write_partitioned_table(ops.with_event_date(_anomalies(spark, folder)), name, f"{root}/table", ("event_date",), ("event_time", "observation_id"))
    return spark.table(name)


def point_ids_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal point ids 1..N in time order, independent of partitioning."""
    return assign_ordinal_ids(_anomalies(spark, folder)).select("id", *READING_COLUMNS)


def point_ids_content(spark: SparkSession, folder: str) -> DataFrame:
    """Content-derived point ids (MD5 as a UUID) for each distinct anomaly row."""
    return assign_content_ids(_anomalies(spark, folder))


def hashed_sentence_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero entries of each anomaly sentence's hashed vector, by ordinal id."""
    return hashed_sentence_entries(_anomalies(spark, folder))


def vectorize_anomaly_table_hashed(spark: SparkSession, folder: str) -> DataFrame:
    """Create a new hashed collection (384 dimensions, cosine, encoder
    recorded) and fill it from the anomaly table; return its points."""
    root = run_root(spark, "hashed-collection")
    name = f"{run_namespace()}.anomaly_points"
    vectorize(spark, _anomalies(spark, folder), name, f"{root}/table", HashingEncoder())
    return spark.table(name)


def vectorize_anomaly_table(spark: SparkSession, folder: str) -> DataFrame:
    """Embed every anomaly sentence with the sentence model and upsert the
    points into the existing collection; return all its points. The collection
    starts from the folder's points and gets its new version elsewhere."""
    root = run_root(spark, "collection")
    name = f"{run_namespace()}.anomaly_points"
    encoder = load_sentence_model(load(spark, folder, "encoder_files"))
    ensure_collection(spark, name, f"{folder}/anomaly_points.parquet", encoder.name, encoder.dim)
    vectorize(spark, _anomalies(spark, folder), name, f"{root}/table", encoder)
    return spark.table(name)


def refresh_point_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the folder's points in step with the anomaly table, embedding only
    what has no point yet; return the refreshed collection."""
    root = run_root(spark, "refreshed")
    name = f"{run_namespace()}.anomaly_points"
    encoder = load_sentence_model(load(spark, folder, "encoder_files"))
    ensure_collection(spark, name, f"{folder}/anomaly_points.parquet", encoder.name, encoder.dim)
    refresh_collection(spark, _anomalies(spark, folder), name, f"{root}/table", encoder)
    return spark.table(name)


def text_search_hashed_points(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each request's text with the hashing encoder and return its
    nearest sentences of the hashed collection built from the anomaly table."""
    points = hashed_points(_anomalies(spark, folder))
    requests = load(spark, folder, "search_queries").select(
        "query_id", hashed_vector(F.col("query_text")).alias("vector"), "top_k"
    )
    hits = top_k_search(spark, points, requests)
    found = with_payload(hits, points, result_bound(requests))
    return found.select("query_id", "rank", "id", "score", F.col("payload.context").alias("context"))


def orphan_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points whose payload names no observation of the anomaly table."""
    return _orphans(load(spark, folder, "anomaly_points"), _anomalies(spark, folder))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views, session zone UTC).
# --------------------------------------------------------------------------

_TYPE = "CASE WHEN loinc_code = '8867-4' THEN 'Tachycardia' ELSE 'Hypoxemia' END"
_TIME_TEXT = "regexp_replace(strftime(event_time, '%Y-%m-%d %H:%M:%S.%f'), '\\.000000$', '')"

COUNT_ANOMALIES_SQL = "SELECT count(*) AS n_anomalies FROM critical_vitals"

LABEL_ANOMALIES_SQL = f"""
SELECT *, {_TYPE} AS anomaly_type,
       CASE WHEN loinc_code = '8867-4' THEN 'Heart rate' ELSE 'SpO2' END AS metric_name
FROM critical_vitals
"""

ANOMALY_SENTENCES_SQL = f"""
WITH l AS ({LABEL_ANOMALIES_SQL}),
t AS (SELECT *, coalesce({_TIME_TEXT}, 'None') AS time_text FROM l)
SELECT *, 'Patient anomaly detected: ' || anomaly_type || '. The patient''s ' || metric_name || ' was '
          || coalesce(CAST(metric_value AS VARCHAR), 'None') || ' at ' || time_text || '.' AS context
FROM t
"""

QUALITY_REPORT_SQL = """
WITH d AS (SELECT observation_id, loinc_code, metric_value, event_time, count(*) AS copies
           FROM critical_vitals GROUP BY ALL),
reused AS (SELECT observation_id FROM d WHERE observation_id IS NOT NULL
           GROUP BY observation_id HAVING count(*) >= 2)
SELECT (SELECT count(*) FROM critical_vitals) AS total_rows,
       (SELECT count(*) FROM d) AS distinct_rows,
       (SELECT count(*) FROM critical_vitals WHERE event_time IS NULL) AS null_time,
       (SELECT count(*) FROM critical_vitals WHERE observation_id IS NULL) AS null_id,
       (SELECT count(*) FROM reused) AS reused_ids,
       (SELECT count(*) FROM critical_vitals WHERE event_time IS NOT NULL AND epoch_us(event_time) % 1000000 = 0)
         AS whole_second_times
"""

REPEATED_IDS_SQL = """
WITH d AS (SELECT DISTINCT observation_id, loinc_code, metric_value, event_time FROM critical_vitals
           WHERE observation_id IS NOT NULL)
SELECT observation_id, count(*) AS distinct_rows, count(DISTINCT loinc_code) AS codes,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM d GROUP BY observation_id HAVING count(*) >= 2
"""

DAILY_SUMMARY_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, {_TYPE} AS anomaly_type, count(*) AS anomalies,
       min(metric_value) AS min_value, max(metric_value) AS max_value,
       count(DISTINCT observation_id) AS observations
FROM critical_vitals GROUP BY ALL
"""

DEDUPLICATE_SQL = "SELECT DISTINCT observation_id, loinc_code, metric_value, event_time FROM critical_vitals"

PARTITION_BY_DAY_SQL = "SELECT *, CAST(event_time AS DATE) AS event_date FROM critical_vitals"

POINT_IDS_ORDINAL_SQL = """
SELECT row_number() OVER (ORDER BY event_time NULLS LAST, observation_id NULLS LAST, loinc_code, metric_value) AS id,
       observation_id, loinc_code, metric_value, event_time
FROM critical_vitals
"""

POINT_IDS_CONTENT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM critical_vitals),
h AS (SELECT *, md5(coalesce(observation_id, '') || '|' || coalesce(loinc_code, '') || '|'
                    || coalesce(CAST(metric_value AS VARCHAR), '') || '|' || coalesce({_TIME_TEXT}, '')) AS m FROM d)
SELECT substr(m, 1, 8) || '-' || substr(m, 9, 4) || '-' || substr(m, 13, 4) || '-' || substr(m, 17, 4) || '-'
       || substr(m, 21, 12) AS id, observation_id, loinc_code, metric_value, event_time
FROM h
"""

ORPHAN_POINTS_SQL = """
SELECT id, payload.observation_id AS observation_id, payload.anomaly_type AS anomaly_type
FROM anomaly_points
WHERE payload IS NULL OR payload.observation_id IS NULL
   OR payload.observation_id NOT IN (SELECT observation_id FROM critical_vitals WHERE observation_id IS NOT NULL)
"""
