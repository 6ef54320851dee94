"""Reports and maintenance over the anomaly table.

The anomaly table has no key: observation ids repeat and exact repeats occur.
"Distinct row" always means equal in all four columns with nulls equal to
nulls, which is what ``GROUP BY`` does. Distinct rows are found with a hash
aggregate that combines copies map-side, so a row copied many times never
reaches a single task in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions.sentences import anomaly_type, describe_anomalies
from obsflow.functions.timefmt import utc_date
from obsflow.schemas import READING_COLUMNS


def count_anomalies(anomalies: DataFrame) -> DataFrame:
    """One row with ``n_anomalies``, every row counted."""
    return anomalies.agg(F.count(F.lit(1)).alias("n_anomalies"))


def has_anomalies(anomalies: DataFrame) -> bool:
    """The vectorising guard: stops before any point is written."""
    return not anomalies.isEmpty()


def anomaly_sentences(anomalies: DataFrame) -> DataFrame:
    return describe_anomalies(anomalies).select(
        *READING_COLUMNS, "anomaly_type", "metric_name", "time_text", "context"
    )


def distinct_rows(anomalies: DataFrame) -> DataFrame:
    """Distinct anomaly rows with their multiplicity ``copies``."""
    return anomalies.groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def quality_report(anomalies: DataFrame) -> DataFrame:
    """One row profiling repeats, missing times and ids, reused ids and
    whole-second times."""
    per_row = distinct_rows(anomalies)
    whole = (F.unix_micros(F.col("event_time")) % F.lit(1_000_000)) == 0
    per_id = per_row.groupBy("observation_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("copies").alias("copies"),
        F.sum(F.when(F.col("event_time").isNull(), F.col("copies")).otherwise(0)).alias("null_time"),
        F.sum(F.when(whole, F.col("copies")).otherwise(0)).alias("whole"),
    )
    return per_id.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum("null_time"), F.lit(0)).cast("bigint").alias("null_time"),
        F.coalesce(F.sum(F.when(F.col("observation_id").isNull(), F.col("copies"))), F.lit(0))
        .cast("bigint")
        .alias("null_id"),
        F.count(F.when(F.col("observation_id").isNotNull() & (F.col("rows") >= 2), 1)).alias(
            "reused_ids"
        ),
        F.coalesce(F.sum("whole"), F.lit(0)).cast("bigint").alias("whole_second_times"),
    )


def repeated_observation_ids(anomalies: DataFrame) -> DataFrame:
    """Observation ids naming two or more distinct anomaly rows."""
    per_row = distinct_rows(anomalies).filter(F.col("observation_id").isNotNull())
    return (
        per_row.groupBy("observation_id")
        .agg(
            F.count(F.lit(1)).alias("distinct_rows"),
            F.countDistinct("loinc_code").alias("codes"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        .filter(F.col("distinct_rows") >= 2)
    )


def daily_summary(anomalies: DataFrame) -> DataFrame:
    """Per UTC day (null times form a null day) and anomaly type: count, value
    range and distinct observations."""
    return anomalies.groupBy(
        utc_date(F.col("event_time")).alias("day"), anomaly_type(F.col("loinc_code")).alias("anomaly_type")
    ).agg(
        F.count(F.lit(1)).alias("anomalies"),
        F.min("metric_value").alias("min_value"),
        F.max("metric_value").alias("max_value"),
        F.countDistinct("observation_id").alias("observations"),
    )


def deduplicate(anomalies: DataFrame) -> DataFrame:
    """One row per distinct row; rows sharing an id but differing elsewhere stay."""
    return distinct_rows(anomalies).select(*READING_COLUMNS)


def with_event_date(anomalies: DataFrame) -> DataFrame:
    return anomalies.select(*READING_COLUMNS, utc_date(F.col("event_time")).alias("event_date"))
