"""Shard documents along a Hilbert curve through their metadata.

Each dimension is cut into bins that hold about as many documents each. The
Hilbert curve visits the cells of the resulting grid so that neighbours on the
curve are neighbours in every dimension. Documents are sorted by their place
on the curve and cut into runs, so each shard covers a small box of the grid
and readers skip shards by the ranges of several columns at once.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.session import fresh_path, ship_library

BITS = 5  # 32 bins for each dimension
SHARDS = 24
_ROW_BITS = 33  # monotonically_increasing_id keeps the row's place in the low bits


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the curve of cells given as rows of coordinates under 2^bits,
    by Skilling's transform."""
    x = cells.T.astype(np.int64).copy()
    dims = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        low = q - 1
        for i in range(dims):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    fold = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        fold ^= np.where((x[-1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= fold
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            place = place << 1 | (x[i] >> bit) & 1
    return place


def _scale(docs: DataFrame, columns: list[str]) -> list[Column]:
    """Each column as a number in the same order: strings by the seven bytes
    after the start that all of them share. Nulls come first."""
    kinds = dict(docs.dtypes)
    texts = [c for c in columns if kinds[c] == "string"]
    ends = docs.agg(*(f(c).alias(f"{f.__name__}{i}") for i, c in enumerate(texts) for f in (F.min, F.max))).first() if texts else None
    scaled = []
    for c in columns:
        value = F.col(c).cast("double")
        if c in texts:
            i = texts.index(c)
            shared = len(os.path.commonprefix([ends[f"min{i}"] or "", ends[f"max{i}"] or ""]).encode())
            value = F.conv(F.rpad(F.hex(F.substring(F.encode(c, "UTF-8"), shared + 1, 7)), 14, "0"), 16, 10).cast("double")
        scaled.append(F.coalesce(value, F.lit(-1.0)))
    return scaled


def curve_place(docs: DataFrame, dimensions: list[Column]) -> Column:
    """The place on the curve of each document, by the given numeric dimensions."""
    ship_library(docs.sparkSession)
    shares = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    named = docs.select(*(d.alias(f"d{i}") for i, d in enumerate(dimensions)))
    cuts = named.agg(*(F.percentile_approx(c, shares, 10_000).alias(c) for c in named.columns)).first()
    bounds = [np.array(c if c is not None else [0.0]) for c in cuts]

    @F.pandas_udf("bigint")
    def place(grid: pd.DataFrame) -> pd.Series:
        cells = np.stack([np.searchsorted(b, grid[c], side="left") for b, c in zip(bounds, grid)], axis=1)
        return pd.Series(hilbert_index(cells))

    return place(F.struct(*(d.alias(f"d{i}") for i, d in enumerate(dimensions))))


def _ranked(rows: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """The rows with their rank (from 0) in the order, and their number. Rows
    that are equal in it keep their order in the input. The sorted rows are
    written once, so that ranks come from one and the same sort."""
    spark = rows.sparkSession
    path = fresh_path(spark, "sorted")
    rows.withColumn("_tie", F.monotonically_increasing_id()).orderBy(*order, "_tie").drop("_tie").withColumn(
        "_at", F.monotonically_increasing_id()
    ).write.parquet(path)
    done = spark.read.parquet(path)
    part = F.shiftright("_at", _ROW_BITS)
    sizes = done.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", "_rows", F.coalesce(before, F.lit(0)).alias("_before")).toPandas()
    starts = spark.createDataFrame(offsets[["_part", "_before"]], "_part bigint, _before bigint")
    local = F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    ranked = done.join(F.broadcast(starts), part == F.col("_part")).withColumn("_rank", F.col("_before") + local)
    return ranked.drop("_part", "_before", "_at"), int(offsets["_rows"].sum())


def _dealt(rank: Column, total: int, shards: int) -> tuple[Column, Column]:
    """Shard and slot of a rank: runs whose lengths differ by one at most."""
    long, rest = total // shards, total % shards
    edge = F.lit(rest * (long + 1))
    shard = F.when(rank < edge, F.floor(rank / (long + 1))).otherwise(rest + F.floor((rank - edge) / max(long, 1))).cast("int")
    start = shard * long + F.least(shard, F.lit(rest))
    return shard, (rank - start).cast("bigint")


def shard_map(docs: DataFrame, dimensions: tuple[str, ...] = ("source", "lang"), shards: int = SHARDS) -> DataFrame:
    """Where each document goes, without its text: ``doc_id``, ``size`` (UTF-8
    bytes and eight more), ``text_crc32``, ``law`` (``rows``: shards differ by
    one document at most), ``shard`` and ``slot`` (from 0 in each shard), and
    ``grown_shard``, null as this law moves documents when shards are added.

    The size is a dimension of its own beside the named ones. A null text has
    size 8 and the checksum of the empty text. Equal texts with the same
    metadata stand together.
    """
    bytes_ = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    size = (F.length(bytes_) + 8).cast("bigint")
    rows = docs.select(
        "doc_id", size.alias("size"), F.crc32(bytes_).alias("text_crc32"), *(s.alias(f"_d{i}") for i, s in enumerate(_scale(docs, list(dimensions))))
    )
    path = fresh_path(docs.sparkSession, "sizes")
    rows.write.parquet(path)
    rows = docs.sparkSession.read.schema(rows.schema).parquet(path)
    grid = [F.col(f"_d{i}") for i in range(len(dimensions))] + [F.col("size").cast("double")]
    ranked, total = _ranked(
        rows.select("doc_id", "size", "text_crc32", curve_place(rows, grid).alias("_curve")), ["_curve", "text_crc32", "doc_id"]
    )
    shard, slot = _dealt(F.col("_rank"), total, shards)
    return ranked.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), shard.alias("shard"), slot.alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def shard_documents(docs: DataFrame, dimensions: tuple[str, ...] = ("source", "lang"), shards: int = SHARDS) -> DataFrame:
    """The documents with all their columns, and ``shard`` and ``slot``, in
    the order of the curve. Columns of those names are replaced. Write the
    result with ``partitionBy("shard")`` to give each shard its own folder.
    Null metadata comes first, and a null text has no length; repeated rows
    have a slot each."""
    grid = _scale(docs, list(dimensions)) + [F.coalesce(F.octet_length("text"), F.lit(0)).cast("double")]
    kept = F.struct(*docs.drop("shard", "slot").columns).alias("_doc")  # packed, so that its columns may have any names
    rows = docs.select(kept, "doc_id", curve_place(docs, grid).alias("_curve"))
    ranked, total = _ranked(rows, ["_curve", "doc_id"])
    shard, slot = _dealt(F.col("_rank"), total, shards)
    return ranked.select("_doc.*", shard.alias("shard"), slot.alias("slot"))
