"""Message topic sources and sinks.

The topic is Kafka when a broker is configured. Offline, a folder of Parquet
files with the same ``key``/``value`` columns stands in for it: the batch
reader scans it, the stream reader picks up new files in order, and the sink
writes one sub-folder per topic partition.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.schemas import MESSAGE_SCHEMA

DEFAULT_PARTITIONS = 12


@dataclass
class TopicSource:
    """Where messages come from.

    ``format="kafka"`` passes ``options`` (``kafka.bootstrap.servers``,
    ``subscribe``, ``startingOffsets``, ``maxOffsetsPerTrigger`` ...) to Spark's
    Kafka source. Any file format reads ``path`` (a folder, file or glob) with
    the message schema; ``maxFilesPerTrigger`` bounds a micro-batch.
    """

    path: str | None = None
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    schema: T.StructType = MESSAGE_SCHEMA


def read_messages(spark: SparkSession, source: TopicSource) -> DataFrame:
    """A bounded set of messages (batch)."""
    if source.format == "kafka":
        return spark.read.format("kafka").options(**source.options).load()
    reader = spark.read.format(source.format).options(**source.options)
    if source.format != "parquet":
        reader = reader.schema(source.schema)
    return reader.load(source.path)


def stream_path(path: str) -> str:
    """The file stream source treats a plain file path as its base folder;
    a one-file glob reads the file itself."""
    if path.endswith(".parquet") and not any(ch in path for ch in "*?["):
        return path[:-1] + "[t]"
    return path


def read_message_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """The topic as an unbounded stream. Kafka starts at ``startingOffsets``
    on the first run (the caller chooses ``latest`` or ``earliest``); a file
    source reads every file present and then each new one."""
    if source.format == "kafka":
        return spark.readStream.format("kafka").options(**source.options).load()
    return (
        spark.readStream.format(source.format)
        .schema(source.schema)
        .options(**source.options)
        .load(stream_path(source.path))
    )


def topic_partition(key_col, partitions: int = DEFAULT_PARTITIONS):
    """Partition number chosen by the key, so one patient maps to one
    partition; null keys hash to a fixed partition."""
    return F.pmod(F.xxhash64(key_col), F.lit(partitions)).cast("int")


SLICE_MESSAGES = 20_000_000  # sent to Kafka by one job, so at most so many of one patient by one task


def time_slices(messages: DataFrame, order_col: str = "event_time", rows: int = SLICE_MESSAGES) -> list[DataFrame]:
    """The messages in parts of about ``rows``, each later than the one before;
    messages without a time are in the first. Equal times are never parted."""
    parts = math.ceil(messages.count() / rows)
    if parts <= 1:
        return [messages]
    time = F.unix_micros(order_col)
    shares = [i / parts for i in range(1, parts)]
    cuts = sorted(set(messages.select(time.cast("double").alias("t")).approxQuantile("t", shares, 0.1 / parts)))
    edges = zip([None, *cuts], [*cuts, None])
    whole = F.lit(True)
    return [
        messages.filter((whole if low is None else time > int(low)) & (whole if high is None else F.coalesce(time <= int(high), F.lit(low is None))))
        for low, high in edges
    ]


def publish_messages(
    messages: DataFrame,
    sink: TopicSource,
    partitions: int = DEFAULT_PARTITIONS,
    order_col: str = "event_time",
) -> None:
    """Write keyed messages. ``messages`` holds ``key``, ``value`` and the
    ``order_col`` used to send each patient's messages in event-time order.

    Kafka hashes the key to a partition itself; Spark sends each task's rows
    in order, so rows are clustered by key and sorted within tasks first. Slices
    of time are sent one after another, so no task has all of a busy patient. The
    folder sink writes ``partition=<n>/`` sub-folders; rows are range
    partitioned on (partition, key, time) so a hot patient is spread over
    several tasks whose files, taken in task order, are in time order.
    """
    if sink.format == "kafka":
        for part in time_slices(messages, order_col):
            (
                part.repartition("key")
                .sortWithinPartitions("key", order_col)
                .select("key", "value")
                .write.format("kafka")
                .options(**sink.options)
                .save()
            )
        return
    with_partition = messages.withColumn("partition", topic_partition(F.col("key"), partitions))
    (
        with_partition.repartitionByRange("partition", "key", order_col)
        .sortWithinPartitions("partition", "key", order_col)
        .select("key", "value", "partition")
        .write.mode("errorifexists")
        .format(sink.format)
        .partitionBy("partition")
        .save(sink.path)
    )
