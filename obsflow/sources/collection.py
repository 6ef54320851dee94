"""The vector collection: a catalog table of points plus its settings.

A collection records its dimension, metric and the encoder that filled it as
table properties. Creating it keeps an existing collection but refuses one
whose settings differ, so vectors of two encoders never mix. An upsert inserts
new ids, replaces matching ids whole and keeps the rest, written as a new
table version (Parquet has no ``MERGE``; table formats that do use it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.schemas import POINT_DDL, VECTOR_DIM
from obsflow.sources.tables import ensure_table, switch_version, write_version

_PREFIX = "obsflow."


class CollectionMismatch(ValueError):
    """An existing collection has other settings than requested."""


def collection_settings(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    return {r["key"][len(_PREFIX):]: r["value"] for r in rows if r["key"].startswith(_PREFIX)}


def ensure_collection(
    spark: SparkSession,
    name: str,
    location: str,
    encoder: str,
    dim: int = VECTOR_DIM,
    metric: str = "cosine",
    provider: str = "parquet",
) -> dict[str, str]:
    """Create the collection if absent; fail on a dimension, metric or encoder
    mismatch with an existing one. Returns the settings in force."""
    wanted = {"dimension": str(dim), "metric": metric, "encoder": encoder}
    if not spark.catalog.tableExists(name):
        ensure_table(
            spark,
            name,
            POINT_DDL,
            location,
            provider,
            properties={_PREFIX + k: v for k, v in wanted.items()},
        )
        return wanted
    found = collection_settings(spark, name)
    for k, v in wanted.items():
        if found.get(k) != v:
            raise CollectionMismatch(f"collection {name} has {k}={found.get(k)!r}, not {v!r}")
    return found


def check_points(points: DataFrame, dim: int) -> None:
    """Refuse points with repeated ids or vectors of another dimension (one
    aggregate pass)."""
    bad = points.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(F.col("vector").isNull() | (F.size("vector") != F.lit(dim)), 1).otherwise(0)).alias("wrong"),
    ).filter((F.col("n") > 1) | (F.col("wrong") == 1))
    if not bad.isEmpty():
        raise ValueError(f"points repeat an id or have vectors whose length is not {dim}")


def upsert_points(
    spark: SparkSession, points: DataFrame, name: str, root: str, provider: str = "parquet"
) -> None:
    """Insert new ids, replace matching ids whole, keep the rest.

    New points are written once and checked there (ids unique, dimension
    right) before the collection is touched; a failed check leaves it as it
    was. Points already in the collection are kept as they are.
    """
    dim = int(collection_settings(spark, name)["dimension"])
    if provider in ("iceberg", "delta"):
        check_points(points, dim)
        points.createOrReplaceTempView("_obsflow_upsert")
        spark.sql(
            f"MERGE INTO {name} t USING _obsflow_upsert s ON t.id = s.id "
            "WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *"
        )
        return
    current = spark.table(name)
    incoming = spark.read.schema(current.schema).parquet(write_version(points.select(*current.columns), f"{root}-incoming"))
    check_points(incoming, dim)
    kept = current.join(incoming.select("id"), "id", "left_anti")
    switch_version(spark, name, write_version(kept.unionByName(incoming), root))
