"""Per-patient time-series operators: pairing, sessions, gaps, rolling means
and sustained runs.

A window partitioned by patient alone would put a hot patient (one that sends
a large share of all readings) into a single task. Each operator here cuts the
time axis into buckets instead, so that the fine-grained work runs per
``(patient, bucket)``, and only a small per-bucket summary (one row per patient
and bucket) is ever ordered per patient:

* pairing and rolling means copy the rows near a bucket edge into the
  neighbouring bucket (at most two copies per row);
* sessions and gaps use buckets as wide as the gap threshold, so no gap can
  fall inside a bucket and whole buckets are the unit of work;
* runs carry the last separating reading of earlier buckets forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.schemas import HEART_RATE_CODE, SPO2_CODE

MICROS = 1_000_000


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def _complete(readings: DataFrame) -> DataFrame:
    return readings.filter(
        F.col("patient_id").isNotNull()
        & F.col("metric_value").isNotNull()
        & F.col("event_time").isNotNull()
    )


def _code(readings: DataFrame, code: str) -> DataFrame:
    return _complete(readings).filter(F.col("loinc_code") == F.lit(code))


# --------------------------------------------------------------------------
# Pairing: each heart-rate reading with the next SpO2 reading (forward as-of)
# --------------------------------------------------------------------------


def patient_status(
    readings: DataFrame, tolerance_seconds: float = 0.5, min_bucket_seconds: float = 60.0
) -> DataFrame:
    """Pair every HR reading with the same patient's SpO2 reading with the least
    event time in ``[t, t + tolerance]`` (ties to the least value), and label
    the pair ``CRITICAL`` (HR >= 110 or SpO2 <= 89) or ``NORMAL``.

    Buckets are at least as wide as the tolerance; an SpO2 reading is also
    copied into the previous bucket when it lies within the tolerance of that
    bucket's end. Within a bucket, one descending scan carries the nearest
    later SpO2 reading to each HR reading.
    """
    tol = int(round(tolerance_seconds * MICROS))
    width = max(tol, int(min_bucket_seconds * MICROS), 1)
    hr = _code(readings, HEART_RATE_CODE).select(
        "patient_id",
        _micros(F.col("event_time")).alias("t"),
        F.lit(1).alias("kind"),
        F.col("event_time").alias("hr_time"),
        F.col("metric_value").alias("heart_rate"),
        F.lit(None).cast("int").alias("spo2_value"),
        F.floor(_micros(F.col("event_time")) / F.lit(width)).alias("bucket"),
    )
    sp_t = _micros(F.col("event_time"))
    sp = _code(readings, SPO2_CODE).select(
        "patient_id",
        sp_t.alias("t"),
        F.lit(0).alias("kind"),
        F.lit(None).cast("timestamp").alias("hr_time"),
        F.lit(None).cast("int").alias("heart_rate"),
        F.col("metric_value").alias("spo2_value"),
        F.explode(
            F.array_distinct(F.array(F.floor(sp_t / F.lit(width)), F.floor((sp_t - F.lit(tol)) / F.lit(width))))
        ).alias("bucket"),
    )
    scan = (
        Window.partitionBy("patient_id", "bucket")
        .orderBy(F.col("t").desc(), F.col("kind").asc(), F.col("spo2_value").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    nearest = F.last(
        F.when(F.col("kind") == 0, F.struct(F.col("t").alias("t"), F.col("spo2_value").alias("v"))),
        ignorenulls=True,
    ).over(scan)
    paired = (
        hr.unionByName(sp)
        .withColumn("next_spo2", nearest)
        .filter(F.col("kind") == 1)
        .withColumn(
            "spo2",
            F.when(F.col("next_spo2.t") - F.col("t") <= F.lit(tol), F.col("next_spo2.v")),
        )
    )
    status = F.when(
        (F.col("heart_rate") >= 110) | F.coalesce(F.col("spo2") <= 89, F.lit(False)), F.lit("CRITICAL")
    ).otherwise(F.lit("NORMAL"))
    return paired.select(
        "patient_id",
        F.col("hr_time").alias("event_time"),
        "heart_rate",
        "spo2",
        status.alias("status"),
    )


def hr_spo2_correlation(pairs: DataFrame) -> DataFrame:
    """Pearson correlation of heart rate and paired SpO2 per patient; null with
    fewer than three pairs or a constant side."""
    with_spo2 = pairs.filter(F.col("spo2").isNotNull())
    hr, sp = F.col("heart_rate").cast("double"), F.col("spo2").cast("double")
    sums = with_spo2.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.regr_sxy(hr, sp).alias("both"),
        F.regr_sxx(hr, sp).alias("spo2_alone"),
        F.regr_syy(hr, sp).alias("hr_alone"),
    )
    # corr() fails on a constant side where division by zero is an error.
    r = F.try_divide(F.col("both"), F.sqrt(F.col("hr_alone") * F.col("spo2_alone")))
    return sums.select("patient_id", "pairs", F.when(F.col("pairs") >= 3, r).alias("correlation"))


# --------------------------------------------------------------------------
# Sessions and gaps
# --------------------------------------------------------------------------


def _slots(readings: DataFrame, gap_seconds: float) -> DataFrame:
    """One row per patient and gap-wide time slot: first and last time, row
    count, greatest HR and least SpO2. Slots are as wide as the gap, so a gap
    longer than that can only lie between slots."""
    width = int(gap_seconds * MICROS)
    t = _micros(F.col("event_time"))
    rows = readings.filter(F.col("patient_id").isNotNull() & F.col("event_time").isNotNull())
    return rows.groupBy("patient_id", F.floor(t / F.lit(width)).alias("slot")).agg(
        F.min(t).alias("first_t"),
        F.max(t).alias("last_t"),
        F.count(F.lit(1)).alias("readings"),
        F.max(F.when(F.col("loinc_code") == HEART_RATE_CODE, F.col("metric_value"))).alias("max_hr"),
        F.min(F.when(F.col("loinc_code") == SPO2_CODE, F.col("metric_value"))).alias("min_spo2"),
    )


def _slots_with_gap(readings: DataFrame, gap_seconds: float) -> DataFrame:
    by_patient = Window.partitionBy("patient_id").orderBy("slot")
    return (
        _slots(readings, gap_seconds)
        .withColumn("prev_last_t", F.lag("last_t").over(by_patient))
        .withColumn(
            "starts_session",
            F.col("prev_last_t").isNull()
            | (F.col("first_t") - F.col("prev_last_t") > F.lit(int(gap_seconds * MICROS))),
        )
    )


def _ts(micros: Column) -> Column:
    return F.timestamp_micros(micros)


def monitoring_gaps(readings: DataFrame, gap_seconds: float = 300.0) -> DataFrame:
    """Every gap longer than ``gap_seconds`` between consecutive distinct
    reading times of a patient."""
    slots = _slots_with_gap(readings, gap_seconds)
    gaps = slots.filter(F.col("prev_last_t").isNotNull() & F.col("starts_session"))
    return gaps.select(
        "patient_id",
        _ts(F.col("prev_last_t")).alias("gap_start"),
        _ts(F.col("first_t")).alias("gap_end"),
        ((F.col("first_t") - F.col("prev_last_t")) / F.lit(float(MICROS))).alias("gap_seconds"),
    )


def patient_sessions(readings: DataFrame, gap_seconds: float = 300.0) -> DataFrame:
    """Monitoring sessions: runs of readings with no gap over ``gap_seconds``."""
    by_patient = Window.partitionBy("patient_id").orderBy("slot").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    slots = _slots_with_gap(readings, gap_seconds).withColumn(
        "session_no", F.sum(F.col("starts_session").cast("int")).over(by_patient)
    )
    return (
        slots.groupBy("patient_id", "session_no")
        .agg(
            F.min("first_t").alias("start_t"),
            F.max("last_t").alias("end_t"),
            F.sum("readings").alias("readings"),
            F.max("max_hr").alias("max_heart_rate"),
            F.min("min_spo2").alias("min_spo2"),
        )
        .select(
            "patient_id",
            _ts(F.col("start_t")).alias("session_start"),
            _ts(F.col("end_t")).alias("session_end"),
            "readings",
            "max_heart_rate",
            "min_spo2",
        )
    )


# --------------------------------------------------------------------------
# Rolling heart rate
# --------------------------------------------------------------------------


def rolling_heart_rate(readings: DataFrame, window_seconds: float = 60.0) -> DataFrame:
    """Mean and count of the patient's HR values in ``[t - window, t]`` for
    every HR reading (the reading itself and its repeats included).

    A running sum takes each value in at its time and out again just after the
    window has passed it, so the work is linear however dense the readings are.
    Sums run within ``(patient, bucket)``, a bucket being as wide as the window:
    a reading enters its own bucket and the next one, and leaves in the next.
    """
    width = int(window_seconds * MICROS)
    hr = _code(readings, HEART_RATE_CODE).select(
        "patient_id",
        "observation_id",
        "event_time",
        F.col("metric_value").alias("heart_rate"),
        _micros(F.col("event_time")).alias("t"),
    )
    hr = hr.withColumn("bucket", F.floor(F.col("t") / F.lit(width)))

    def change(t, bucket, sign: int, target: bool):
        return F.struct(
            t.alias("t"), bucket.alias("bucket"), (sign * F.col("heart_rate")).cast("bigint").alias("value"),
            F.lit(sign).alias("one"), F.lit(target).alias("target"),
        )

    t, bucket = F.col("t"), F.col("bucket")
    changes = F.array(change(t, bucket, 1, True), change(t, bucket + 1, 1, False), change(t + width + 1, bucket + 1, -1, False))
    events = hr.select("patient_id", "observation_id", "event_time", "heart_rate", F.explode(changes).alias("c")).select("*", "c.*")
    so_far = Window.partitionBy("patient_id", "bucket").orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        events.withColumn("total", F.sum("value").over(so_far))
        .withColumn("n_60s", F.sum("one").over(so_far))
        .filter(F.col("target"))
        .select("patient_id", "observation_id", "event_time", "heart_rate", (F.col("total") / F.col("n_60s")).alias("avg_60s"), "n_60s")
    )


# --------------------------------------------------------------------------
# Sustained tachycardia
# --------------------------------------------------------------------------


def sustained_runs(
    readings: DataFrame,
    min_length: int = 3,
    threshold: int = 110,
    bucket_seconds: float = 3600.0,
) -> DataFrame:
    """Maximal runs of consecutive HR readings all at or above ``threshold``,
    of at least ``min_length`` readings.

    Readings below the threshold separate runs, so a run is identified by the
    last separator before it. Within an hour bucket a running ``last`` finds
    it; a run that began in an earlier bucket takes the last separator carried
    forward from the per-bucket summary. Grouping by that separator then
    yields the runs with partial aggregation.
    """
    width = int(bucket_seconds * MICROS)
    hr = (
        _code(readings, HEART_RATE_CODE)
        .dropDuplicates()
        .select(
            "patient_id",
            "observation_id",
            "event_time",
            F.col("metric_value").alias("v"),
            _micros(F.col("event_time")).alias("t"),
        )
    )
    order_key = F.struct(
        F.col("t").alias("t"),
        F.col("observation_id").isNull().alias("id_missing"),
        F.col("observation_id").alias("oid"),
        F.col("v").alias("v"),
    )
    hr = (
        hr.withColumn("bucket", F.floor(F.col("t") / F.lit(width)))
        .withColumn("key", order_key)
        .withColumn("high", F.col("v") >= F.lit(threshold))
    )
    in_bucket = (
        Window.partitionBy("patient_id", "bucket")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    separator = F.when(~F.col("high"), F.col("key"))
    local = hr.withColumn("local_sep", F.last(separator, ignorenulls=True).over(in_bucket))
    earlier = (
        Window.partitionBy("patient_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = (
        hr.groupBy("patient_id", "bucket")
        .agg(F.max(separator).alias("bucket_sep"))
        .withColumn("carried_sep", F.last("bucket_sep", ignorenulls=True).over(earlier))
        .select("patient_id", "bucket", "carried_sep")
    )
    high = local.filter(F.col("high")).join(carried, ["patient_id", "bucket"], "left")
    runs = high.groupBy(
        "patient_id", F.coalesce(F.col("local_sep"), F.col("carried_sep")).alias("after")
    ).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("t").alias("start_t"),
        F.max("t").alias("end_t"),
        F.max("v").alias("max_heart_rate"),
    )
    return runs.filter(F.col("readings") >= min_length).select(
        "patient_id",
        _ts(F.col("start_t")).alias("run_start"),
        _ts(F.col("end_t")).alias("run_end"),
        "readings",
        "max_heart_rate",
    )
