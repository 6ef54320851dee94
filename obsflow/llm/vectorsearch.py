"""Exact search for the vectors with the greatest inner products, skipping
blocks that cannot hold any.

Vectors are turned into whole numbers, so scores are exact, and cut into blocks
of ``BLOCK_ROWS``, in an order that puts vectors with the same leading terms
side by side. A block keeps the greatest and least value of every term: the sum
over the terms of the greatest products bounds every score in it. A query goes
through the blocks by falling bound and stops when the bound is below its k-th
score.

Blocks are dealt to shards and queries to chunks of bounded size; one task
searches one shard for one chunk, and the best of all shards are ranked.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.session import fresh_path, ship_library

SCALE = 256  # a component counts as so many parts of one, rounded down
BLOCK_ROWS = 256
TASK_BLOCKS = 256  # blocks of vectors, and of queries, that one task holds at most
LEADING_TERMS = 3

_BLOCK = "ids binary, vectors binary, terms int"


def _leading_terms(vectors: pd.Series) -> pd.Series:
    """The positions and signs of the vector's largest terms as one number."""

    def lead(vector) -> int:
        if vector is None:
            return 0
        top = np.argsort(-np.abs(vector), kind="stable")[:LEADING_TERMS]
        number = 0
        for term, sign in zip(top.tolist(), (vector[top] < 0).tolist()):
            number = number * 65536 + (2 * term + sign) % 65536
        return number

    return vectors.map(lead, na_action=None)


def _pack(batches):
    """Rows in the order given, ``BLOCK_ROWS`` to a block."""

    def block(rows):
        rows.sort(key=lambda row: row[0])
        vectors = np.zeros((len(rows), max(len(vector) for _, vector in rows)))
        for filled, (_, vector) in zip(vectors, rows):
            filled[: len(vector)] = vector
        ids = np.array([number for number, _ in rows], dtype=np.int64)
        with np.errstate(over="ignore"):
            whole = np.floor(vectors * SCALE)
        return pd.DataFrame({"ids": [ids.tobytes()], "vectors": [whole.tobytes()], "terms": [vectors.shape[1]]})

    held = []
    for batch in batches:
        for number, vector in zip(batch["id"], batch["vector"]):
            if vector is not None and np.isfinite(np.asarray(vector, dtype=np.float64)).all():
                held.append((number, vector))
            if len(held) == BLOCK_ROWS:
                yield block(held)
                held = []
    if held:
        yield block(held)


def _unpack(packed: pd.DataFrame, terms: int) -> list[tuple[np.ndarray, np.ndarray]]:
    found = []
    for ids, vectors, width in zip(packed["ids"], packed["vectors"], packed["terms"]):
        ids = np.frombuffer(ids, dtype=np.int64)
        rows = np.zeros((len(ids), terms))
        rows[:, :width] = np.frombuffer(vectors).reshape(len(ids), width)
        found.append((ids, rows))
    return found


class BlockIndex:
    """The blocks of one shard with the bounds of their terms."""

    def __init__(self, blocks: list[tuple[np.ndarray, np.ndarray]]):
        self.blocks = blocks
        self.most = np.array([rows.max(axis=0) for _, rows in blocks])
        self.least = np.array([rows.min(axis=0) for _, rows in blocks])
        self.first = np.array([ids[0] for ids, _ in blocks])

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For every query and block, the sum over the terms of the greatest product."""
        return np.maximum(queries, 0) @ self.most.T + np.minimum(queries, 0) @ self.least.T

    def search(self, own: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of each query's best k, ties to the smaller id;
        unfilled places have the score minus infinity. ``own`` holds the id that
        each query must not find."""
        bounds = self.bounds(queries)
        order = np.argsort(-bounds, axis=1, kind="stable")
        scores = np.full((len(queries), k), -np.inf)
        ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        going = np.arange(len(queries))
        for step in range(len(self.blocks)):
            block = order[going, step]
            bound, last = bounds[going, block], scores[going, -1]
            going, block = going[bound >= last], block[bound >= last]
            if not len(going):
                break
            useful = (bounds[going, block] > scores[going, -1]) | (self.first[block] < ids[going, -1])
            by_block = np.flatnonzero(useful)[np.argsort(block[useful], kind="stable")]
            for group in np.split(by_block, np.flatnonzero(np.diff(block[by_block])) + 1):
                if len(group):
                    self._score(self.blocks[block[group[0]]], going[group], own, queries, scores, ids)
        return scores, ids

    @staticmethod
    def _score(block, asking, own, queries, scores, ids) -> None:
        names, rows = block
        found = queries[asking] @ rows.T
        found[own[asking][:, None] == names] = -np.inf
        better = (found >= scores[asking, -1:]).any(axis=1)
        asking = asking[better]
        all_scores = np.hstack([scores[asking], found[better]])
        all_ids = np.hstack([ids[asking], np.broadcast_to(names, (len(asking), len(names)))])
        best = np.lexsort((all_ids, -all_scores), axis=1)[:, : scores.shape[1]]
        scores[asking] = np.take_along_axis(all_scores, best, axis=1)
        ids[asking] = np.take_along_axis(all_ids, best, axis=1)


def _search_shard(k: int):
    def run(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or shard.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        terms = int(max(queries["terms"].max(), shard["terms"].max()))
        index = BlockIndex(_unpack(shard, terms))
        parts = []
        for own, vectors in _unpack(queries, terms):
            scores, ids = index.search(own, vectors, k)
            filled = np.isfinite(scores)
            whole = np.clip(scores[filled], -(2.0**63), 2.0**63 - 1024).astype(np.int64)
            parts.append(pd.DataFrame({"query_id": np.repeat(own, k)[filled.ravel()], "vec_id": ids[filled], "score": whole}))
        return pd.concat(parts)

    return run


def _dealt(blocks: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
    """The blocks in ``parts`` groups, each once for every group of the other side."""
    return blocks.select(
        "ids", "vectors", "terms",
        F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int").alias(own),
        F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
    )


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the greatest inner products for each query, its
    own id left out: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Both tables have ``id`` and ``vector``; other columns are ignored. Equal
    scores go by the smaller id. Rows take no part if the id or the vector is
    null or the vector holds a null or a value that is not finite. A shorter
    vector counts as filled up with zeros. Ids are taken as unique: candidates
    that repeat an id are listed each, and queries that repeat one share their
    ``k`` places. Scores are exact up to 2^53 and stay within 64 bits.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    sorted_vectors = (
        vectors.filter("id is not null and vector is not null")
        .select("id", "vector", F.pandas_udf(_leading_terms, "bigint")("vector").alias("lead"))
        .repartitionByRange("lead", "id")
        .sortWithinPartitions("lead", "id")
    )
    saved = []
    for name, rows in (("vector-blocks", sorted_vectors), ("query-blocks", queries.filter("id is not null"))):
        path = fresh_path(spark, name)
        rows.select("id", "vector").mapInPandas(_pack, _BLOCK).write.parquet(path)
        saved.append(spark.read.parquet(path))
    index, asked = saved
    n_index, n_asked = index.count(), asked.count()
    shards = max(math.ceil(n_index / TASK_BLOCKS), min(n_index, 2 * spark.sparkContext.defaultParallelism), 1)
    chunks = max(math.ceil(n_asked / TASK_BLOCKS), 1)
    found = (
        _dealt(asked, "chunk", chunks, "shard", shards)
        .groupBy("chunk", "shard")
        .cogroup(_dealt(index, "shard", shards, "chunk", chunks).groupBy("chunk", "shard"))
        .applyInPandas(_search_shard(k), "query_id bigint, vec_id bigint, score bigint")
    )
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
