"""Reports on the readings stream that are final once no reading can change them.

A reading counts if it was received within ``LATENESS_HOURS`` of its event time;
only its own two times decide this. So once the stream has come to readings
received at ``r``, nothing earlier than ``r - LATENESS_HOURS`` can still count.
That is the watermark here: it lies on the time of receipt, and a patient's
minute or hour is written, and its state released, when the watermark has passed
its end. ``SLACK_HOURS`` more let the stream bring readings in the order of
either time, give or take so much.

What is still open when the input ends is read from the checkpoint's state.
State is kept per patient and minute or hour, so a patient with a large share of
all readings is spread over many small keys.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from obsflow.rules import HEART_RATE_CODE, SPO2_CODE, is_critical
from obsflow.session import fresh_path, ship_library
from obsflow.streaming.jobs import start_append

LATENESS_HOURS = 48
SLACK_HOURS = 2
PAIR_SLOT = 60_000_000  # microseconds of a patient's readings that are paired together
HOUR = 3_600_000_000

PAIR_DDL = "patient_id string, event_time timestamp, heart_rate int, spo2 int, status string"
HOURLY_DDL = (
    "patient_id string, hour_start timestamp, hr_count bigint, hr_avg double, hr_max int, "
    "spo2_count bigint, spo2_avg double, spo2_min int"
)


def counting_readings(readings: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Heart rates and oxygen saturations with a patient, a value and a time,
    received at most ``lateness_hours`` after that time."""
    return readings.filter(
        F.col("patient_id").isNotNull()
        & F.col("metric_value").isNotNull()
        & F.col("loinc_code").isin(HEART_RATE_CODE, SPO2_CODE)
        & (F.col("received_at") <= F.col("event_time") + F.expr(f"INTERVAL {lateness_hours} HOURS"))
    )


def _keyed(readings: DataFrame, slots: Column):
    """Counting readings by patient and slot, with the watermark on their receipt."""
    ship_library(readings.sparkSession)
    return (
        counting_readings(readings)
        .withWatermark("received_at", f"{LATENESS_HOURS + SLACK_HOURS} hours")
        .select(
            "patient_id",
            F.explode(slots).alias("slot"),
            F.unix_micros("event_time").alias("t"),
            F.col("metric_value").alias("value"),
            (F.col("loinc_code") == HEART_RATE_CODE).alias("is_hr"),
            "received_at",
        )
        .groupBy("patient_id", "slot")
    )


def _hold_until(add, finish, end_of_slot):
    """A state function: ``add`` readings to a key's state until the watermark
    has passed the end of its slot, then write what ``finish`` makes of it."""

    def run(key, batches, state):
        if state.hasTimedOut:
            held = state.get
            state.remove()
            yield finish([key[0]], [key[1]], [held])
            return
        held = state.get if state.exists else None
        for batch in batches:
            held = add(held, batch)
        closes = end_of_slot(int(key[1])) // 1000 + 1
        if closes > state.getCurrentWatermarkMs():
            state.update(held)
            state.setTimeoutTimestamp(closes)
        else:
            if state.exists:
                state.remove()
            yield finish([key[0]], [key[1]], [held])

    return run


def _open_state(spark: SparkSession, checkpoint: str, finish, ddl: str) -> DataFrame:
    """What ``finish`` makes of all keys that the last micro-batch left open."""

    def run(batches):
        for batch in batches:
            if len(batch):
                yield finish(batch["patient_id"], batch["slot"], batch.drop(columns=["patient_id", "slot"]).itertuples(index=False, name=None))

    ship_library(spark)
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.patient_id", "key.slot", "value.groupState.*").mapInPandas(run, ddl)


# --------------------------------------------------------------------------
# Paired status
# --------------------------------------------------------------------------

_PAIR = "patient_id string, t bigint, heart_rate int, spo2 int"


def _add_readings(held, batch: pd.DataFrame):
    hr, spo2 = batch[batch["is_hr"]], batch[~batch["is_hr"]]
    new = (hr["t"].tolist(), hr["value"].tolist(), spo2["t"].tolist(), spo2["value"].tolist())
    return new if held is None else tuple(list(old) + more for old, more in zip(held, new))


def _pairs(tolerance: int):
    """Each heart rate with the value of the first saturation at most
    ``tolerance`` microseconds later, the least of equally early ones."""

    def finish(patients, slots, states) -> pd.DataFrame:
        parts = []
        for patient, (hr_t, hr_value, spo2_t, spo2_value) in zip(patients, states):
            hr_t, spo2_t, spo2_value = (np.asarray(x, dtype=np.int64) for x in (hr_t, spo2_t, spo2_value))
            order = np.lexsort((spo2_value, spo2_t))
            spo2_t, spo2_value = np.append(spo2_t[order], np.iinfo(np.int64).max), np.append(spo2_value[order], 0)
            first = np.searchsorted(spo2_t, hr_t)
            found = pd.arrays.IntegerArray(spo2_value[first], spo2_t[first] > hr_t + tolerance)
            parts.append(pd.DataFrame({"patient_id": patient, "t": hr_t, "heart_rate": np.asarray(hr_value, dtype=np.int32), "spo2": found}))
        return pd.concat(parts)

    return finish


def _labelled(pairs: DataFrame) -> DataFrame:
    critical = is_critical(F.lit(HEART_RATE_CODE), F.col("heart_rate")) | F.coalesce(is_critical(F.lit(SPO2_CODE), F.col("spo2")), F.lit(False))
    return pairs.select(
        "patient_id", F.timestamp_micros("t").alias("event_time"), "heart_rate", "spo2",
        F.when(critical, F.lit("CRITICAL")).otherwise(F.lit("NORMAL")).alias("status"),
    )


def start_paired_status(
    readings: DataFrame,
    path: str,
    checkpoint: str,
    tolerance_seconds: float = 0.5,
    available_now: bool = False,
    processing_time: str = "5 seconds",
) -> StreamingQuery:
    """Pair each heart rate with the patient's next saturation within the
    tolerance, label the pair, and append it to ``path`` once it is final.

    Repeated readings are paired each. A restart on the same checkpoint goes on
    with the waiting readings and neither loses nor repeats a pair.
    """
    tolerance = round(tolerance_seconds * 1_000_000)
    t = F.unix_micros("event_time")
    own = F.floor(t / PAIR_SLOT)
    before = F.floor((t - tolerance) / PAIR_SLOT)  # a saturation may belong to a heart rate of the slot before
    slots = F.when(F.col("loinc_code") == HEART_RATE_CODE, F.array(own)).otherwise(F.sequence(before, own))
    pairs = _keyed(readings, slots).applyInPandasWithState(
        _hold_until(_add_readings, _pairs(tolerance), lambda slot: (slot + 1) * PAIR_SLOT + tolerance),
        _PAIR,
        "hr_t array<bigint>, hr_value array<bigint>, spo2_t array<bigint>, spo2_value array<bigint>",
        "append",
        "EventTimeTimeout",
    )
    return start_append(_labelled(pairs), path, checkpoint, available_now, processing_time)


def all_pairs_at_end(spark: SparkSession, path: str, checkpoint: str, tolerance_seconds: float = 0.5) -> DataFrame:
    """All pairs once the input has ended and the stream has stopped: those
    written when they became final, and those that were still waiting."""
    waiting = _labelled(_open_state(spark, checkpoint, _pairs(round(tolerance_seconds * 1_000_000)), _PAIR))
    return _with_open(spark, path, waiting, PAIR_DDL)


def _with_open(spark: SparkSession, path: str, still_open: DataFrame, ddl: str) -> DataFrame:
    """Write the open results to a folder of their own, as a stream that goes on
    would write them again, and return them with the final ones."""
    closing = fresh_path(spark, "closing")
    still_open.write.parquet(closing)
    return spark.read.schema(ddl).parquet(path).unionByName(spark.read.schema(ddl).parquet(closing))


# --------------------------------------------------------------------------
# Hourly summary
# --------------------------------------------------------------------------


def _add_to_hour(held, batch: pd.DataFrame):
    hr_count, hr_sum, hr_max, spo2_count, spo2_sum, spo2_min = held or (0, 0, None, 0, 0, None)
    hr, spo2 = batch.loc[batch["is_hr"], "value"], batch.loc[~batch["is_hr"], "value"]
    if len(hr):
        hr_max = int(hr.max()) if hr_max is None else max(hr_max, int(hr.max()))
    if len(spo2):
        spo2_min = int(spo2.min()) if spo2_min is None else min(spo2_min, int(spo2.min()))
    return hr_count + len(hr), hr_sum + int(hr.sum()), hr_max, spo2_count + len(spo2), spo2_sum + int(spo2.sum()), spo2_min


_HOURLY_STATE = "hr_count bigint, hr_sum bigint, hr_max int, spo2_count bigint, spo2_sum bigint, spo2_min int"
_HOUR = f"patient_id string, slot bigint, {_HOURLY_STATE}"


def _hours(patients, slots, states) -> pd.DataFrame:
    hours = pd.DataFrame(list(states), columns=["hr_count", "hr_sum", "hr_max", "spo2_count", "spo2_sum", "spo2_min"])
    hours = hours.astype({"hr_max": "Int32", "spo2_min": "Int32"})
    hours.insert(0, "patient_id", list(patients))
    hours.insert(1, "slot", list(slots))
    return hours


def _averaged(hours: DataFrame) -> DataFrame:
    def mean(vital: str) -> Column:
        return F.when(F.col(f"{vital}_count") > 0, F.col(f"{vital}_sum") / F.col(f"{vital}_count"))

    return hours.select(
        "patient_id", F.timestamp_micros(F.col("slot") * HOUR).alias("hour_start"),
        "hr_count", mean("hr").alias("hr_avg"), "hr_max", "spo2_count", mean("spo2").alias("spo2_avg"), "spo2_min",
    )


def start_hourly_vitals(
    readings: DataFrame, path: str, checkpoint: str, available_now: bool = False, processing_time: str = "5 seconds"
) -> StreamingQuery:
    """Keep each patient's heart rate and saturation per UTC clock hour as
    running sums, and append the hour to ``path`` once it is final. A restart on
    the same checkpoint continues the open hours."""
    hours = _keyed(readings, F.array(F.floor(F.unix_micros("event_time") / HOUR))).applyInPandasWithState(
        _hold_until(_add_to_hour, _hours, lambda slot: (slot + 1) * HOUR), _HOUR, _HOURLY_STATE, "append", "EventTimeTimeout"
    )
    return start_append(_averaged(hours), path, checkpoint, available_now, processing_time)


def open_hours(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The hours that readings may still change, as of the last micro-batch."""
    return _averaged(_open_state(spark, checkpoint, _hours, _HOUR))


def all_hours_at_end(spark: SparkSession, path: str, checkpoint: str) -> DataFrame:
    """All hours once the input has ended and the stream has stopped."""
    return _with_open(spark, path, open_hours(spark, checkpoint), HOURLY_DDL)
