"""Point ids, point building and checks of a vector collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions.hashing import hashed_entries, hashed_vector
from obsflow.functions.sentences import SENTENCE_TEMPLATE, as_text, describe_anomalies
from obsflow.functions.timefmt import python_time_text
from obsflow.schemas import READING_COLUMNS, VECTOR_DIM

# Point order of ordinal ids: time, then id (nulls last), code and value.
def point_order() -> tuple[Column, ...]:
    return (
        F.col("event_time").asc_nulls_last(),
        F.col("observation_id").asc_nulls_last(),
        F.col("loinc_code").asc_nulls_last(),
        F.col("metric_value").asc_nulls_last(),
    )

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def assign_ordinal_ids(df: DataFrame, order=None, id_col: str = "id") -> DataFrame:
    """Number the rows 1..N in ``order``, independent of input partitioning.

    A global sort range-partitions the rows (a final tie-break on the input
    position splits a block of identical rows across partitions), then each
    row's position within its sorted partition is known from
    ``monotonically_increasing_id``. The sorted rows are checkpointed so the
    per-partition counts and the final ids come from one and the same sort; the
    counts table has one row per partition, so broadcasting its running totals
    is bounded by the partition count, not the data.
    """
    order = point_order() if order is None else order
    tie = "_input_pos"
    pos = "_sorted_pos"
    sorted_rows = (
        df.withColumn(tie, F.monotonically_increasing_id())
        .orderBy(*order, F.col(tie))
        .withColumn(pos, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col(pos), _POSITION_BITS)
    offsets = (
        sorted_rows.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    local = F.col(pos).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (
        sorted_rows.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(id_col, (F.col("_offset") + local + 1).cast("bigint"))
        .drop(tie, pos, "_part", "_offset")
    )


def content_id(*parts: Column) -> Column:
    """MD5 of the ``|``-joined parts (nulls as empty text), written as a UUID
    string ``8-4-4-4-12``."""
    digest = F.md5(F.concat_ws("|", *(F.coalesce(p, F.lit("")) for p in parts)))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )


def assign_content_ids(anomalies: DataFrame) -> DataFrame:
    """One row per distinct anomaly row with a content-derived id, stable
    across reloads and late rows (exact repeats merge)."""
    distinct = anomalies.select(*READING_COLUMNS).dropDuplicates()
    cid = content_id(
        F.col("observation_id"),
        F.col("loinc_code"),
        F.col("metric_value").cast("string"),
        python_time_text(F.col("event_time"), null_text=None),
    )
    return distinct.select(cid.alias("id"), *READING_COLUMNS)


def point_payload() -> Column:
    return F.struct(
        F.col("observation_id").alias("observation_id"),
        F.col("anomaly_type").alias("anomaly_type"),
        F.col("metric_value").alias("metric_value"),
        F.col("time_text").alias("event_time"),
        F.col("context").alias("context"),
    )


def build_points(described: DataFrame, vector: Column) -> DataFrame:
    """Pack id, vector and the five payload fields so that retrieval needs no
    join back to the anomaly table."""
    return described.select("id", vector.alias("vector"), point_payload().alias("payload"))


def hashed_points(anomalies: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Ordinal ids, hashed sentence vectors and payloads for anomaly rows."""
    described = assign_ordinal_ids(describe_anomalies(anomalies))
    return build_points(described, hashed_vector(F.col("context"), dim))


def hashed_sentence_entries(anomalies: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Sparse ``(id, dimension, value)`` rows of the hashed sentence vectors,
    values rounded to six decimals."""
    described = assign_ordinal_ids(describe_anomalies(anomalies))
    return described.select(
        "id", F.explode(hashed_entries(F.col("context"), dim)).alias("e")
    ).select("id", F.col("e.dimension").alias("dimension"), F.round(F.col("e.value"), 6).alias("value"))


# --------------------------------------------------------------------------
# Collection checks
# --------------------------------------------------------------------------


def vector_norm(vector: Column) -> Column:
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    )


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def is_searchable(vector: Column, dim: int = VECTOR_DIM) -> Column:
    """``dim`` finite values and a non-zero norm."""
    return (
        vector.isNotNull()
        & (F.size(vector) == F.lit(dim))
        & F.forall(vector, _finite)
        & (vector_norm(vector) > F.lit(0.0))
    )


def match_payloads(points: DataFrame, anomalies: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Each distinct payload that the anomalies give, with the ``id`` of its
    current point: the smallest id of a searchable point with an equal payload,
    null if there is none. One aggregate over both tables; no vector is moved."""
    wanted = describe_anomalies(anomalies).select(point_payload().alias("payload"), F.lit(None).cast("bigint").alias("id"))
    stored = points.filter(is_searchable(F.col("vector"), dim)).select("payload", "id")
    both = wanted.withColumn("wanted", F.lit(True)).unionByName(stored.withColumn("wanted", F.lit(False)))
    return both.groupBy("payload").agg(F.min("id").alias("id"), F.max("wanted").alias("wanted")).filter("wanted").drop("wanted")


def payload_order() -> tuple[Column, ...]:
    """Payloads by time (the text None last), observation, type and value."""
    time = F.col("payload.event_time")
    return (
        time == F.lit("None"),
        time,
        F.col("payload.observation_id").asc_nulls_last(),
        F.col("payload.anomaly_type"),
        F.col("payload.metric_value"),
    )


def expected_context(payload: Column) -> Column:
    kind = payload["anomaly_type"]
    metric = F.when(kind == F.lit("Tachycardia"), F.lit("Heart rate")).otherwise(F.lit("SpO2"))
    return F.format_string(
        SENTENCE_TEMPLATE, as_text(kind), metric, as_text(payload["metric_value"]), as_text(payload["event_time"])
    )


def validate_points(points: DataFrame, dim: int = VECTOR_DIM, unit_tolerance: float = 1e-3) -> DataFrame:
    """Each failing point with the first failed check."""
    v, p = F.col("vector"), F.col("payload")
    norm = vector_norm(v)
    reason = (
        F.when(v.isNull(), F.lit("no_vector"))
        .when(F.size(v) != F.lit(dim), F.lit("wrong_dimension"))
        .when(~F.forall(v, _finite), F.lit("bad_value"))
        .when(norm == F.lit(0.0), F.lit("zero_vector"))
        .when(F.abs(norm - F.lit(1.0)) > F.lit(unit_tolerance), F.lit("not_unit"))
        .when(p.isNull(), F.lit("no_payload"))
        .when(p["context"].isNull(), F.lit("no_context"))
        .when(p["context"] != expected_context(p), F.lit("context_mismatch"))
    )
    return points.select("id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def encoder_check(points: DataFrame, dim: int = VECTOR_DIM, unit_tolerance: float = 1e-3) -> DataFrame:
    """Per vector length: points, all-zero vectors, unit vectors and whether the
    length matches the collection."""
    v = F.col("vector")
    length = F.when(v.isNotNull(), F.size(v))
    return points.groupBy(length.alias("dimension")).agg(
        F.count(F.lit(1)).alias("points"),
        F.count(F.when(F.forall(v, lambda x: x == F.lit(0.0)), 1)).alias("zero_norm"),
        F.count(F.when(F.abs(vector_norm(v) - F.lit(1.0)) <= F.lit(unit_tolerance), 1)).alias("unit"),
    ).withColumn("matches", F.coalesce(F.col("dimension") == F.lit(dim), F.lit(False)))


def orphan_points(points: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Points whose payload names no observation of the anomaly table (null
    payloads and ids included). The anomaly side is reduced to distinct ids
    first, so a repeated id cannot skew the anti join."""
    known = anomalies.select(F.col("observation_id").alias("_known")).filter(
        F.col("_known").isNotNull()
    ).distinct()
    return (
        points.select(
            "id",
            F.col("payload.observation_id").alias("observation_id"),
            F.col("payload.anomaly_type").alias("anomaly_type"),
        )
        .join(known, F.col("observation_id") == F.col("_known"), "left_anti")
    )
