"""FHIR Observation messages: encode readings, decode and parse messages.

Decoding reads the value bytes as UTF-8 and parses them against the explicit
read schema; nothing is inferred, extra fields are ignored and bad ones become
null, so an unusable message yields four null fields instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.timefmt import parse_event_time, wire_time_text
from obsflow.schemas import (
    HEART_RATE_CODE,
    HEART_RATE_DISPLAY,
    HEART_RATE_UNIT,
    HEART_RATE_UNIT_CODE,
    LOINC_SYSTEM,
    OBSERVATION_READ_SCHEMA,
    RESOURCE_TYPE,
    SPO2_CODE,
    SPO2_DISPLAY,
    SPO2_UNIT,
    SPO2_UNIT_CODE,
    STATUS_FINAL,
    UCUM_SYSTEM,
)


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The value bytes as UTF-8 text in ``json_payload``; other message columns
    are dropped unless named in ``keep``."""
    return messages.select(*keep, F.col("value").cast("string").alias("json_payload"))


def parse_observations(decoded: DataFrame, keep: tuple[str, ...] = (), schema=OBSERVATION_READ_SCHEMA) -> DataFrame:
    """Parse the ``schema`` fields of ``json_payload`` into the struct column ``parsed``.

    Only text that is one complete JSON object is parsed: for a document cut
    off part-way, ``from_json`` would return the fields read before the cut,
    and it would not look past the first of several objects, so such a message
    could pass the gate. In brackets, one object is an array of one element,
    while anything else is another length or no JSON. Names and texts must
    stand in double quotes.

    The parse sits inside a one-element ``explode`` so that later projections
    and filters refer to one parsed value; written as a plain projection,
    predicate pushdown would copy ``from_json`` into every predicate and parse
    each document several times.
    """
    text = F.col("json_payload")
    one_object = text.rlike(r"^\s*\{") & text.rlike(r"\}\s*$") & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
    parsed = F.when(one_object, F.from_json(text, schema, {"allowSingleQuotes": "false"}))
    return decoded.select(*keep, F.explode(F.array(parsed)).alias("parsed"))


def flatten_observations(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed observations to the four reading columns. Only the first coding
    counts; ``get`` and ``try_to_timestamp`` return null instead of throwing on
    an empty coding list or an unreadable time."""
    p = F.col("parsed")
    return parsed.select(
        *keep,
        p["id"].alias("observation_id"),
        F.get(p["code"]["coding"], 0)["code"].alias("loinc_code"),
        p["valueQuantity"]["value"].alias("metric_value"),
        parse_event_time(p["effectiveDateTime"]).alias("event_time"),
    )


def messages_to_readings(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode, parse and flatten in one call."""
    return flatten_observations(
        parse_observations(decode_messages(messages, keep), keep), keep
    )


def key_text(key: Column) -> Column:
    """A message key (UTF-8 bytes) as text; null stays null."""
    return key.cast("string")


def _per_code(code: Column, hr_value: str, spo2_value: str) -> Column:
    return (
        F.when(code == F.lit(HEART_RATE_CODE), F.lit(hr_value))
        .when(code == F.lit(SPO2_CODE), F.lit(spo2_value))
    )


def observation_document(
    patient_id: Column, observation_id: Column, code: Column, value: Column, event_time: Column
) -> Column:
    """The full Observation document for an HR or SpO2 reading, as a struct in
    wire key order. The time is pre-rendered as text because ``to_json`` would
    cut it to milliseconds."""
    return F.struct(
        F.lit(RESOURCE_TYPE).alias("resourceType"),
        observation_id.alias("id"),
        F.lit(STATUS_FINAL).alias("status"),
        F.struct(
            F.array(
                F.struct(
                    F.lit(LOINC_SYSTEM).alias("system"),
                    code.alias("code"),
                    _per_code(code, HEART_RATE_DISPLAY, SPO2_DISPLAY).alias("display"),
                )
            ).alias("coding")
        ).alias("code"),
        F.struct(F.concat(F.lit("Patient/"), patient_id).alias("reference")).alias("subject"),
        wire_time_text(event_time).alias("effectiveDateTime"),
        F.struct(
            value.alias("value"),
            _per_code(code, HEART_RATE_UNIT, SPO2_UNIT).alias("unit"),
            F.lit(UCUM_SYSTEM).alias("system"),
            _per_code(code, HEART_RATE_UNIT_CODE, SPO2_UNIT_CODE).alias("code"),
        ).alias("valueQuantity"),
    )


def to_observations(readings: DataFrame) -> DataFrame:
    """Add the ``observation`` document built from a reading's columns."""
    return readings.withColumn(
        "observation",
        observation_document(
            F.col("patient_id"),
            F.col("observation_id"),
            F.col("loinc_code"),
            F.col("metric_value"),
            F.col("event_time"),
        ),
    )


def to_messages(observations: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Serialise each document to JSON bytes keyed by the bare patient id.
    ``to_json`` omits null fields."""
    return observations.select(
        *keep,
        F.col("patient_id").cast("binary").alias("key"),
        F.to_json(F.col("observation")).cast("binary").alias("value"),
    )


def publishable(readings: DataFrame) -> DataFrame:
    """Readings that can be published: a patient and one of the two vitals."""
    return readings.filter(
        F.col("patient_id").isNotNull() & F.col("loinc_code").isin(HEART_RATE_CODE, SPO2_CODE)
    )
