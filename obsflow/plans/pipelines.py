"""The three end-to-end jobs.

* ingest: topic -> parse -> gate -> anomaly table, as one stateless append
  stream (or the same transform over a bounded batch);
* vectorize: anomaly table -> sentences -> vectors -> points -> collection
  upsert, all on the executors;
* publish: flat readings -> FHIR documents -> keyed messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from obsflow.functions.sentences import describe_anomalies
from obsflow.operators.anomaly_table import has_anomalies
from obsflow.operators.fhir import messages_to_readings, publishable, to_messages, to_observations
from obsflow.operators.points import assign_ordinal_ids, build_points, match_payloads, payload_order
from obsflow.rules import DEFAULT_RULES, detect_anomalies
from obsflow.schemas import MESSAGE_DDL, READING_COLUMNS
from obsflow.sources.collection import ensure_collection, upsert_points
from obsflow.sources.messages import TopicSource, publish_messages, read_message_stream, read_messages
from obsflow.sources.tables import append_batch, append_micro_batch, ensure_anomaly_table, ensure_table, switch_version, write_version

DEFAULT_TRIGGER = "5 seconds"


def anomalies_from_messages(messages: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Decode, parse, flatten and gate: the ingest transform, shared by batch
    and streaming. It has no shuffle, so each micro-batch is one narrow stage."""
    return detect_anomalies(messages_to_readings(messages), rules).select(*READING_COLUMNS)


def start_ingest(
    spark: SparkSession,
    source: TopicSource,
    table: str,
    checkpoint: str,
    location: str | None = None,
    processing_time: str = DEFAULT_TRIGGER,
    available_now: bool = False,
    provider: str = "parquet",
) -> StreamingQuery:
    """Start the streaming ingest into ``table``.

    The table is created if absent. Each micro-batch is committed once, so a
    restart on its checkpoint resumes with no loss and no repeats. Batch jobs
    may append to the same table meanwhile, and it may be rewritten or compacted.
    Keep one checkpoint per table.
    ``available_now`` processes everything present and stops (backfill);
    otherwise a micro-batch starts every ``processing_time``.
    """
    ensure_anomaly_table(spark, table, location, provider)
    anomalies = anomalies_from_messages(read_message_stream(spark, source))
    writer = anomalies.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time)
    if provider != "parquet":  # table formats with transactions of their own
        return writer.toTable(table)
    return writer.foreachBatch(append_micro_batch(spark, table, checkpoint)).start()


MESSAGE_KEY = ["topic", "partition", "offset"]


def start_archive(
    spark: SparkSession,
    source: TopicSource,
    table: str,
    checkpoint: str,
    location: str | None = None,
    processing_time: str = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep every message of the topic as received, also those that cannot be
    read, in a table that outlives the broker's copy.

    A message is stored once, known by topic, partition and offset: a restart goes
    on where it stopped, and if the checkpoint is lost, a new one reads the topic
    from its start and adds only what is missing.
    """
    ensure_table(spark, table, MESSAGE_DDL, location, nested=True)

    def missing(batch: DataFrame) -> DataFrame:
        least, most = batch.agg(F.min("offset"), F.max("offset")).first()
        stored = spark.table(table).filter(F.col("offset").between(least, most)).select(MESSAGE_KEY)
        dealt = batch.repartition(*MESSAGE_KEY)  # first, as copies are found by sorting whole messages
        return dealt.dropDuplicates(MESSAGE_KEY).join(stored, MESSAGE_KEY, "left_anti")

    writer = read_message_stream(spark, source).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.foreachBatch(append_micro_batch(spark, table, checkpoint, missing)).start()


def ingest_batch(
    spark: SparkSession, source: TopicSource, table: str, location: str | None = None, provider: str = "parquet"
) -> None:
    """The same transform over a bounded set of messages, appended in one write."""
    ensure_anomaly_table(spark, table, location, provider)
    append_batch(anomalies_from_messages(read_messages(spark, source)), table)


def vectorize(
    spark: SparkSession,
    anomalies: DataFrame,
    collection: str,
    location: str,
    encoder,
    provider: str = "parquet",
) -> bool:
    """Sentence, vector and payload for every anomaly row, upserted into the
    collection under ordinal ids. The collection is created if absent and
    refused on a dimension or encoder mismatch; an empty table writes nothing.
    Returns whether points were written."""
    ensure_collection(spark, collection, location, encoder.name, encoder.dim, provider=provider)
    if not has_anomalies(anomalies):
        return False
    described = assign_ordinal_ids(describe_anomalies(anomalies))
    points = build_points(described, encoder.vector(described["context"]))
    upsert_points(spark, points, collection, location.rstrip("/") + "-versions", provider)
    return True


def refresh_collection(spark: SparkSession, anomalies: DataFrame, collection: str, root: str, encoder) -> tuple[int, int]:
    """Bring a collection in step with the anomalies; returns how many points
    were added and removed.

    One point stays for each distinct payload. Only payloads without a current
    point are embedded, under ids that run on from the greatest one; stale,
    repeated and unusable points go. The new content is a new version of the table
    under ``root``; when nothing has changed, nothing is written.
    """
    points = spark.table(collection)
    matched = spark.read.parquet(write_version(match_payloads(points, anomalies, encoder.dim), f"{root}-matched"))
    kept, missing = matched.filter("id is not null").select("id"), matched.filter("id is null").select("payload")
    greatest, total = points.agg(F.max("id"), F.count(F.lit(1))).first()
    added, removed = missing.count(), total - kept.count()
    if not added and not removed:
        return 0, 0
    numbered = assign_ordinal_ids(missing, payload_order())
    new = numbered.select((F.col("id") + (greatest or 0)).alias("id"), encoder.vector(F.col("payload.context")).alias("vector"), "payload")
    switch_version(spark, collection, write_version(points.join(kept, "id", "left_semi").unionByName(new), root))
    return added, removed


def publish_readings(readings: DataFrame, sink: TopicSource, partitions: int = 12) -> None:
    """Encode readings as FHIR Observation messages keyed by patient and write them."""
    messages = to_messages(to_observations(publishable(readings)), keep=("event_time",))
    publish_messages(messages, sink, partitions)


def critical_via_messages(readings: DataFrame) -> DataFrame:
    """Encode readings as keyed Observation messages, then decode, parse and
    gate them: the full wire round trip of the ingest transform."""
    messages = to_messages(to_observations(readings))
    return anomalies_from_messages(messages)
