"""Reports over flat readings: gating, per-patient state and summaries.

Patient ids and codes compare exactly, so ``'PAT-1 '`` and ``'pat-1'`` are
other patients. Every report is a grouped aggregate with partial aggregation
or a filter, so no patient's rows are ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.timefmt import seconds_between, utc_date
from obsflow.rules import DEFAULT_RULES, is_critical
from obsflow.schemas import HEART_RATE_CODE, SPO2_CODE

def _hr() -> Column:
    return F.col("loinc_code") == F.lit(HEART_RATE_CODE)


def _spo2() -> Column:
    return F.col("loinc_code") == F.lit(SPO2_CODE)


def _critical() -> Column:
    return is_critical(F.col("loinc_code"), F.col("metric_value"))


def detect_reading_anomalies(readings: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Gate flat readings, keeping the patient; repeats and rows with a null
    patient, id or time stay."""
    return readings.filter(
        is_critical(F.col("loinc_code"), F.col("metric_value"), rules)
    ).select("patient_id", "observation_id", "loinc_code", "metric_value", "event_time")


def rules_from_table(alert_rules: DataFrame) -> DataFrame:
    """The active rules of an alert-rule table."""
    return alert_rules.filter(F.col("active")).select(
        "rule_id", F.col("loinc_code").alias("rule_code"), "comparison", "threshold", "anomaly_type"
    )


# Rule tables are tiny (a handful of thresholds); above this size the join
# falls back to a shuffle join instead of a broadcast.
MAX_BROADCAST_RULES = 100_000


def rules_driven_detection(readings: DataFrame, alert_rules: DataFrame) -> DataFrame:
    """Readings joined with every active rule they trip. The rule set is
    broadcast after a size check, so the join never shuffles the readings or
    skews on a common code."""
    rules = rules_from_table(alert_rules)
    if rules.count() <= MAX_BROADCAST_RULES:
        rules = F.broadcast(rules)
    value, threshold = F.col("metric_value"), F.col("threshold")
    cond = (F.col("loinc_code") == F.col("rule_code")) & (
        ((F.col("comparison") == ">=") & (value >= threshold))
        | ((F.col("comparison") == "<=") & (value <= threshold))
    )
    return readings.join(rules, cond, "inner").select(
        "patient_id",
        "observation_id",
        "loinc_code",
        "metric_value",
        "event_time",
        "rule_id",
        "anomaly_type",
    )


def _complete(readings: DataFrame) -> DataFrame:
    return readings.filter(
        F.col("patient_id").isNotNull()
        & F.col("metric_value").isNotNull()
        & F.col("event_time").isNotNull()
    )


def latest_vitals(readings: DataFrame) -> DataFrame:
    """Each patient's latest heart rate and SpO2 by event time (ties to the
    greater value). ``max`` over a ``(time, value)`` struct is a mergeable
    aggregate, so batch and streaming use the same expression."""
    latest_hr = F.max(F.when(_hr(), F.struct(F.col("event_time").alias("t"), F.col("metric_value").alias("v"))))
    latest_sp = F.max(F.when(_spo2(), F.struct(F.col("event_time").alias("t"), F.col("metric_value").alias("v"))))
    return (
        _complete(readings)
        .filter(_hr() | _spo2())
        .groupBy("patient_id")
        .agg(latest_hr.alias("hr"), latest_sp.alias("sp"))
        .select(
            "patient_id",
            F.col("hr.v").alias("last_hr"),
            F.col("hr.t").alias("last_hr_time"),
            F.col("sp.v").alias("last_spo2"),
            F.col("sp.t").alias("last_spo2_time"),
        )
    )


def first_anomaly(readings: DataFrame) -> DataFrame:
    """Each patient's earliest critical reading; ties to the least
    observation id (nulls last), code, then value."""
    ordered = F.struct(
        F.col("event_time").alias("t"),
        F.col("observation_id").isNull().alias("id_missing"),
        F.col("observation_id").alias("oid"),
        F.col("loinc_code").alias("code"),
        F.col("metric_value").alias("v"),
    )
    return (
        readings.filter(F.col("patient_id").isNotNull() & F.col("event_time").isNotNull() & _critical())
        .groupBy("patient_id")
        .agg(F.min(ordered).alias("f"))
        .select(
            "patient_id",
            F.col("f.oid").alias("observation_id"),
            F.col("f.code").alias("loinc_code"),
            F.col("f.v").alias("metric_value"),
            F.col("f.t").alias("event_time"),
        )
    )


def hourly_vitals(readings: DataFrame) -> DataFrame:
    """Per patient and UTC clock hour: HR count/mean/max, SpO2 count/mean/min."""
    hr_v = F.when(_hr(), F.col("metric_value"))
    sp_v = F.when(_spo2(), F.col("metric_value"))
    return (
        _complete(readings)
        .filter(_hr() | _spo2())
        .groupBy("patient_id", F.date_trunc("hour", F.col("event_time")).alias("hour_start"))
        .agg(
            F.count(hr_v).alias("hr_count"),
            F.avg(hr_v).alias("hr_avg"),
            F.max(hr_v).alias("hr_max"),
            F.count(sp_v).alias("spo2_count"),
            F.avg(sp_v).alias("spo2_avg"),
            F.min(sp_v).alias("spo2_min"),
        )
    )


def heart_rate_percentiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile heart rate per patient.
    The sketch's rank error is at most ``n / accuracy``; sketches merge across
    partitions, so a hot patient is summarised map-side."""
    q = F.percentile_approx("metric_value", [0.5, 0.9, 0.99], accuracy)
    return (
        readings.filter(_hr() & F.col("patient_id").isNotNull() & F.col("metric_value").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "patient_id",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def distinct_patients_per_day(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per UTC day."""
    return (
        readings.filter(F.col("patient_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy(utc_date(F.col("event_time")).alias("day"))
        .agg(F.approx_count_distinct("patient_id", rsd).alias("patients"))
    )


def top_patients_by_anomalies(readings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` patients with the most critical readings. The limit is the
    feature: Spark keeps a per-partition top-n and merges only those."""
    ranked = (
        readings.filter(F.col("patient_id").isNotNull() & _critical())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("anomalies"))
        .orderBy(F.col("anomalies").desc(), F.col("patient_id").asc())
        .limit(n)
    )
    order = Window.orderBy(F.col("anomalies").desc(), F.col("patient_id").asc())
    return ranked.select(F.row_number().over(order).alias("rank"), "patient_id", "anomalies")


def value_histogram(readings: DataFrame) -> DataFrame:
    """Readings per code and value, any code."""
    return (
        readings.filter(F.col("loinc_code").isNotNull() & F.col("metric_value").isNotNull())
        .groupBy("loinc_code", "metric_value")
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def late_readings(readings: DataFrame, threshold_seconds: float = 60.0) -> DataFrame:
    """Per patient: readings stored more than a minute after measurement and
    the worst delay."""
    delay = seconds_between(F.col("received_at"), F.col("event_time"))
    return (
        readings.filter(F.col("event_time").isNotNull())
        .withColumn("delay", delay)
        .filter(F.col("delay") > F.lit(threshold_seconds))
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("late_rows"), F.max("delay").alias("max_lateness_seconds"))
    )


def anomaly_rate_by_day(readings: DataFrame) -> DataFrame:
    """Share of each patient's daily HR and SpO2 readings that are critical."""
    return (
        _complete(readings)
        .filter(_hr() | _spo2())
        .groupBy("patient_id", utc_date(F.col("event_time")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(_critical(), 1)).alias("anomalies"),
        )
        .withColumn("share", F.col("anomalies") / F.col("readings"))
    )
