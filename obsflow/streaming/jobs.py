"""Structured Streaming jobs.

Every job checkpoints its source offsets (and state, where it keeps any), so
a restart on the same checkpoint resumes with no loss. Append jobs write
through the file sink, whose commit log makes each micro-batch land exactly
once. Stateful jobs that emit a full table each trigger publish it as a new
version of a catalog table, so readers always see one complete snapshot.

``available_now=True`` processes everything present and stops, which serves
backfills and tests; otherwise a micro-batch starts every ``processing_time``.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from obsflow.operators.fhir import to_messages, to_observations, publishable
from obsflow.operators.messages import flatten_all_observations
from obsflow.operators.readings import latest_vitals
from obsflow.rules import is_critical, is_hypoxemia, is_tachycardia
from obsflow.schemas import READING_COLUMNS
from obsflow.sources.messages import DEFAULT_PARTITIONS, topic_partition
from obsflow.sources.tables import publish_version


def _trigger(writer: DataStreamWriter, available_now: bool, processing_time: str) -> DataStreamWriter:
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)


def anomaly_counts(messages: DataFrame) -> DataFrame:
    """Running per-patient counts of critical readings (a streaming aggregate
    with map-side partial aggregation in every micro-batch)."""
    flat = flatten_all_observations(messages)
    code, val = F.col("loinc_code"), F.col("metric_value")
    return (
        flat.filter(is_critical(code, val))
        .groupBy("patient_id")
        .agg(
            F.count(F.when(is_tachycardia(code, val), 1)).alias("tachycardia"),
            F.count(F.when(is_hypoxemia(code, val), 1)).alias("hypoxemia"),
        )
    )


def start_snapshot_table(
    aggregate: DataFrame,
    table: str,
    versions_root: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str = "5 seconds",
) -> StreamingQuery:
    """Run a streaming aggregate in complete mode and publish each trigger's
    full result as a new version of ``table`` (which must exist). A re-run
    micro-batch publishes the same content again, so the table is correct
    after any restart."""

    def publish(batch: DataFrame, epoch_id: int) -> None:
        publish_version(batch, table, versions_root)

    writer = aggregate.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).foreachBatch(publish).start()


def deduplicated(anomalies: DataFrame) -> DataFrame:
    """Drop rows equal in all four columns to an earlier one (nulls equal);
    the seen rows are kept in checkpointed state that never expires."""
    return anomalies.select(*READING_COLUMNS).dropDuplicates(list(READING_COLUMNS))


def start_dedup(
    anomalies: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str = "5 seconds",
) -> StreamingQuery:
    """Write each first occurrence of an anomaly row once, to
    ``<path>/batch=<n>/``.

    The seen rows are the groups of a streaming aggregate, so copies are
    combined map-side before the shuffle (a row repeated many times in a
    micro-batch sends one row per task, not every copy). Each group keeps the
    batch times it was first and last seen; a micro-batch's new rows are the
    updated groups whose two times are equal. A re-run micro-batch rewrites
    its own folder with the same rows.
    """
    seen = (
        anomalies.select(*READING_COLUMNS)
        .withColumn("_at", F.current_timestamp())
        .groupBy(*READING_COLUMNS)
        .agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    )

    def write_new(batch: DataFrame, epoch_id: int) -> None:
        new = batch.filter(F.col("_first") == F.col("_last")).select(*READING_COLUMNS)
        new.write.mode("overwrite").parquet(f"{path}/batch={epoch_id}")

    writer = seen.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).foreachBatch(write_new).start()


def start_append(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str = "5 seconds",
    partition_by: tuple[str, ...] = (),
    fmt: str = "parquet",
) -> StreamingQuery:
    """Append a stream to a folder through the file sink (exactly once)."""
    writer = stream.writeStream.outputMode("append").format(fmt).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, available_now, processing_time).start(path)


def messages_for_publish(readings: DataFrame, partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Keyed FHIR messages with the topic partition chosen by the key."""
    messages = to_messages(to_observations(publishable(readings)))
    return messages.withColumn("partition", topic_partition(F.col("key"), partitions))


def latest_vitals_state(readings: DataFrame) -> DataFrame:
    """Per-patient latest HR and SpO2 by event time; the same aggregate as
    the batch view, so a late row with an older time never wins."""
    return latest_vitals(readings)


def run_batches(query_factory, batches: int, poll_seconds: float = 0.2, timeout_seconds: float = 600.0) -> StreamingQuery:
    """Start a query and stop it once ``batches`` micro-batches have
    committed (or it finished on its own); used to drain part of a backlog.
    Raises TimeoutError if they take longer than ``timeout_seconds``."""
    query = query_factory()
    deadline = time.time() + timeout_seconds
    while query.isActive:
        done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
        if len(done) >= batches:
            break
        if time.time() > deadline:
            query.stop()
            raise TimeoutError(f"{batches} micro-batches took longer than {timeout_seconds} s")
        time.sleep(poll_seconds)
    query.stop()
    return query
