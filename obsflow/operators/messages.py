"""Reports over the raw message topic: flattening, threshold lists,
quarantine, duplicates, lateness and partition backlog.

All of them parse each message once and then aggregate with partial
(map-side) aggregation, so a hot patient key is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions.timefmt import seconds_between
from obsflow.operators.fhir import decode_messages, key_text, messages_to_readings, parse_observations
from obsflow.rules import DEFAULT_RULES, is_critical, is_hypoxemia, is_tachycardia

_POSITION = ("partition", "offset")
_WIDE_SCHEMA = "code struct<coding: array<struct<code: string>>>, valueQuantity struct<value: string>"
_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def flatten_all_observations(messages: DataFrame) -> DataFrame:
    """Every message as a flat reading with its patient and topic position;
    unusable messages give four null fields."""
    keyed = messages.withColumn("patient_id", key_text(F.col("key")))
    return messages_to_readings(keyed, keep=_POSITION + ("patient_id",))


def _threshold_list(messages: DataFrame, rule) -> DataFrame:
    flat = flatten_all_observations(messages)
    return flat.filter(rule(F.col("loinc_code"), F.col("metric_value"))).select(
        "partition", "offset", "patient_id", "observation_id", "metric_value", "event_time"
    )


def tachycardia_readings(messages: DataFrame) -> DataFrame:
    """Heart-rate messages at or above the tachycardia threshold."""
    return _threshold_list(messages, is_tachycardia)


def hypoxemia_readings(messages: DataFrame) -> DataFrame:
    """Oxygen-saturation messages at or below the hypoxemia threshold."""
    return _threshold_list(messages, is_hypoxemia)


def missed_critical_readings(messages: DataFrame) -> DataFrame:
    """Messages that the critical-reading gate drops although they hold a
    critical reading: the value is a decimal or a number as text (``cause``
    is ``value``), or the vital's code is not the first coding (``code``)."""
    keyed = messages.withColumn("patient_id", key_text(F.col("key")))
    about = _POSITION + ("patient_id", "observation_id", "event_time")
    gate = F.coalesce(is_critical(F.col("loinc_code"), F.col("metric_value")), F.lit(False))
    dropped = messages_to_readings(keyed, keep=_POSITION + ("patient_id", "value")).filter(~gate)
    codes = F.col("parsed.code.coding.code")
    number = F.trim("parsed.valueQuantity.value")
    wide = parse_observations(decode_messages(dropped, about), about, _WIDE_SCHEMA).select(
        *about,
        F.get(codes, 0).alias("first_code"),
        F.get(F.filter(codes, lambda code: code.isin([rule.loinc_code for rule in DEFAULT_RULES])), 0).alias("loinc_code"),
        F.when(number.rlike(_JSON_NUMBER), number.cast("double")).alias("metric_value"),
    )
    return wide.filter(is_critical(F.col("loinc_code"), F.col("metric_value"))).select(
        *_POSITION, "patient_id", "observation_id", "loinc_code", "metric_value", "event_time",
        F.when(F.col("first_code").eqNullSafe(F.col("loinc_code")), "value").otherwise("code").alias("cause"),
    )


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Messages whose parsed observation lacks a field the anomaly table needs,
    with the first reason and the raw bytes, instead of a silent drop."""
    keyed = messages.withColumn("patient_id", key_text(F.col("key")))
    flat = messages_to_readings(keyed, keep=_POSITION + ("patient_id", "value"))
    oid, code, val, t = (F.col(c) for c in ("observation_id", "loinc_code", "metric_value", "event_time"))
    reason = (
        F.when(oid.isNull() & code.isNull() & val.isNull() & t.isNull(), F.lit("unparsed"))
        .when(code.isNull(), F.lit("no_code"))
        .when(val.isNull(), F.lit("no_value"))
        .when(oid.isNull(), F.lit("no_id"))
        .otherwise(F.lit("bad_time"))
    )
    return flat.filter(oid.isNull() | code.isNull() | val.isNull() | t.isNull()).select(
        "partition", "offset", "patient_id", reason.alias("reason"), "value"
    )


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Same key and same value bytes delivered at two or more offsets."""
    return (
        messages.filter(F.col("value").isNotNull())
        .groupBy("key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .filter(F.col("copies") >= 2)
        .select(
            key_text(F.col("key")).alias("patient_id"),
            F.col("value").cast("string").alias("payload"),
            "copies",
            "first_seen",
            "last_seen",
        )
    )


def late_messages(messages: DataFrame, threshold_seconds: float = 60.0) -> DataFrame:
    """Messages that reached the broker more than ``threshold_seconds`` after
    their observation time."""
    keyed = messages.withColumn("patient_id", key_text(F.col("key")))
    flat = messages_to_readings(keyed, keep=_POSITION + ("patient_id", "timestamp"))
    lateness = seconds_between(F.col("timestamp"), F.col("event_time"))
    return (
        flat.filter(F.col("event_time").isNotNull())
        .withColumn("lateness_seconds", lateness)
        .filter(F.col("lateness_seconds") > F.lit(threshold_seconds))
        .select(
            "partition",
            "offset",
            "patient_id",
            "observation_id",
            "event_time",
            F.col("timestamp").alias("broker_time"),
            "lateness_seconds",
        )
    )


def partition_backlog(messages: DataFrame) -> DataFrame:
    """Per topic partition: count, offset and time range, unusable records."""
    return messages.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
    )


def anomalies_per_patient(messages: DataFrame) -> DataFrame:
    """Per patient key: all messages, and those passing each rule."""
    flat = flatten_all_observations(messages)
    code, val = F.col("loinc_code"), F.col("metric_value")
    return flat.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(is_tachycardia(code, val), 1)).alias("tachycardia"),
        F.count(F.when(is_hypoxemia(code, val), 1)).alias("hypoxemia"),
    )
