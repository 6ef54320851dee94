"""Schemas and per-code constants of the FHIR vitals data model."""

from __future__ import annotations

from pyspark.sql import types as T

# LOINC codes of the two monitored vitals.
HEART_RATE_CODE = "8867-4"
SPO2_CODE = "59408-5"

# Constants of the wire document, per code: display text, unit and unit code.
LOINC_SYSTEM = "http://loinc.org"
UCUM_SYSTEM = "http://unitsofmeasure.org"
RESOURCE_TYPE = "Observation"
STATUS_FINAL = "final"
HEART_RATE_DISPLAY = "Heart rate"
SPO2_DISPLAY = "Oxygen saturation in arterial blood by Pulse oximetry"
HEART_RATE_UNIT, HEART_RATE_UNIT_CODE = "beats/minute", "/min"
SPO2_UNIT, SPO2_UNIT_CODE = "%", "%"

# The explicit, all-nullable subset of an Observation that ingest reads.
# Nothing is inferred: extra fields are ignored and mistyped ones become null,
# so a decimal or quoted value parses to a null value.
OBSERVATION_READ_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField(
            "code",
            T.StructType(
                [
                    T.StructField(
                        "coding",
                        T.ArrayType(T.StructType([T.StructField("code", T.StringType())])),
                    )
                ]
            ),
        ),
        T.StructField("valueQuantity", T.StructType([T.StructField("value", T.IntegerType())])),
        T.StructField("effectiveDateTime", T.StringType()),
    ]
)

# Readings and the anomaly table share these four columns.
READING_COLUMNS = ("observation_id", "loinc_code", "metric_value", "event_time")
ANOMALY_DDL = "observation_id STRING, loinc_code STRING, metric_value INT, event_time TIMESTAMP"
ANOMALY_SCHEMA = T.StructType(
    [
        T.StructField("observation_id", T.StringType()),
        T.StructField("loinc_code", T.StringType()),
        T.StructField("metric_value", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

# A message as a consumer of the topic sees it.
MESSAGE_DDL = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Flat readings as a monitor gateway stores them.
READINGS_DDL = (
    "patient_id STRING, observation_id STRING, loinc_code STRING, metric_value INT, "
    "event_time TIMESTAMP, received_at TIMESTAMP"
)
READINGS_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("observation_id", T.StringType()),
        T.StructField("loinc_code", T.StringType()),
        T.StructField("metric_value", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# A point of the vector collection; the payload time is text.
PAYLOAD_DDL = (
    "observation_id STRING, anomaly_type STRING, metric_value INT, event_time STRING, "
    "context STRING"
)
PAYLOAD_STRUCT_DDL = (
    "STRUCT<observation_id: STRING, anomaly_type: STRING, metric_value: INT, "
    "event_time: STRING, context: STRING>"
)
POINT_DDL = f"id BIGINT, vector ARRAY<FLOAT>, payload {PAYLOAD_STRUCT_DDL}"
POINT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
        T.StructField(
            "payload",
            T.StructType(
                [
                    T.StructField("observation_id", T.StringType()),
                    T.StructField("anomaly_type", T.StringType()),
                    T.StructField("metric_value", T.IntegerType()),
                    T.StructField("event_time", T.StringType()),
                    T.StructField("context", T.StringType()),
                ]
            ),
        ),
    ]
)

VECTOR_DIM = 384
