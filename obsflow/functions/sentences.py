"""Anomaly labels and the clinical sentence that is embedded for retrieval."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.timefmt import python_time_text
from obsflow.schemas import HEART_RATE_CODE

TACHYCARDIA = "Tachycardia"
HYPOXEMIA = "Hypoxemia"

# The sentence stored with each point: anomaly type, metric name, value, time.
SENTENCE_TEMPLATE = "Patient anomaly detected: %s. The patient's %s was %s at %s."


def anomaly_type(code: Column) -> Column:
    """``8867-4`` is tachycardia; any other code, null included, is hypoxemia.
    That catch-all is only right after the default gate."""
    return F.when(code == F.lit(HEART_RATE_CODE), F.lit(TACHYCARDIA)).otherwise(F.lit(HYPOXEMIA))


def metric_name(kind: Column) -> Column:
    return F.when(kind == F.lit(TACHYCARDIA), F.lit("Heart rate")).otherwise(F.lit("SpO2"))


def as_text(c: Column) -> Column:
    """Python's ``str()``: null prints as ``None``."""
    return F.coalesce(c.cast("string"), F.lit("None"))


def sentence(kind: Column, metric: Column, value: Column, time_text: Column) -> Column:
    return F.format_string(
        SENTENCE_TEMPLATE, as_text(kind), as_text(metric), as_text(value), as_text(time_text)
    )


def label_anomalies(df: DataFrame) -> DataFrame:
    """Add ``anomaly_type`` and ``metric_name`` to anomaly rows."""
    return df.withColumn("anomaly_type", anomaly_type(F.col("loinc_code"))).withColumn(
        "metric_name", metric_name(F.col("anomaly_type"))
    )


def describe_anomalies(df: DataFrame) -> DataFrame:
    """Add the labels, ``time_text`` and the ``context`` sentence."""
    labelled = label_anomalies(df).withColumn("time_text", python_time_text(F.col("event_time")))
    return labelled.withColumn(
        "context",
        sentence(
            F.col("anomaly_type"), F.col("metric_name"), F.col("metric_value"), F.col("time_text")
        ),
    )
