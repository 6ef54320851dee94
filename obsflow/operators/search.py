"""Cosine search over a point collection: exact top-k for a set of requests,
nearest neighbours of every point, near-copy pairs and groups, k-means
clusters and an inverted-file approximate search.

Scores are cosine similarities computed in double precision and reported
rounded to six decimals; ranks run from 1 by score descending, ties to the
smaller id. Only searchable points take part: the collection's dimension,
finite values and a non-zero norm.

Exact search never materialises all (request, point) pairs. The request set
is broadcast in chunks of a checked size; each partition of points keeps its
own top-k per request with NumPy, and a window over the few surviving
candidates per request picks the final ranks. All-pairs operators split the
points into hash blocks of bounded size and compare block with block, so a
task holds two blocks, never a whole collection or a whole group. Scores in
single precision, or bounds from short sketches of the vectors, tell which pairs
are worth an exact one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.operators.points import is_searchable
from obsflow.schemas import VECTOR_DIM
from obsflow.session import fresh_path, saved, ship_library

# Requests broadcast per pass over the points; more requests take more passes.
MAX_QUERIES_PER_PASS = 2048
# Points per block in all-pairs comparisons (two blocks per task).
BLOCK_ROWS = 8192
# Scores that a search holds at a time.
SCORES_AT_A_TIME = 1 << 21

SKETCH_AXES = 31  # directions in which near copies are compared first

_ROUGH = 1e-4  # more than single precision can be off in the score of two unit vectors

_MICRO = 1_000_000.0


def _unit(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / norms


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.vstack(vectors.to_numpy()).astype(np.float64)


def _micro_round(scores: np.ndarray) -> np.ndarray:
    # Half-up rounding to six decimals, as an integer count of millionths.
    return np.floor(scores * _MICRO + 0.5)


def _rank_keys(scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Integer keys ordering by rounded score descending, then id ascending,
    along axis 0."""
    id_rank = np.argsort(np.argsort(ids, kind="stable"), kind="stable").astype(np.int64)
    span = np.int64(len(ids) + 1)
    neg = (np.int64(_MICRO) + 1 - _micro_round(scores).astype(np.int64)).astype(np.int64)
    if scores.ndim == 2:
        return neg * span + id_rank[:, None]
    return neg * span + id_rank


def searchable_points(points: DataFrame, dim: int = VECTOR_DIM, id_col: str = "id", vec_col: str = "vector") -> DataFrame:
    return points.filter(is_searchable(F.col(vec_col), dim)).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vec_col).alias("vector")
    )


def runnable_queries(queries: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Requests with a searchable vector and ``top_k`` of at least 1."""
    return queries.filter(
        is_searchable(F.col("vector"), dim) & F.col("top_k").isNotNull() & (F.col("top_k") >= 1)
    ).select(F.col("query_id").cast("bigint").alias("query_id"), "vector", F.col("top_k").cast("bigint").alias("top_k"))


def _local_top_k(qids: np.ndarray, qmat: np.ndarray, ks: np.ndarray, allowed=None):
    """mapInPandas body: each request's best k among all points of a partition."""

    def best(request: np.ndarray, ids: np.ndarray, scores: np.ndarray):
        order = np.lexsort((ids, -_micro_round(scores), request))
        request, ids, scores = request[order], ids[order], scores[order]
        keep = np.arange(len(request)) - np.searchsorted(request, request) < ks[request]
        return request[keep], ids[keep], scores[keep]

    def run(batches):
        kept = (np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0))
        rows = max(1, SCORES_AT_A_TIME // len(qids))
        least = np.full(len(qids), -np.inf)  # what a point must reach to be among a request's best
        for pdf in (batch.iloc[at : at + rows] for batch in batches for at in range(0, len(batch), rows)):
            ids = pdf["id"].to_numpy(dtype=np.int64)
            scores = _unit(_stack(pdf["vector"])) @ qmat.T
            keys = _rank_keys(scores, ids)
            if allowed is not None:
                mask = allowed[:, pdf["cluster"].to_numpy()].T  # (points, queries)
                keys = np.where(mask, keys, np.iinfo(np.int64).max)
            b = len(ids)
            kmax = int(min(b, ks.max()))
            if kmax < b:
                top = np.argpartition(keys, kmax - 1, axis=0)[:kmax].ravel()
            else:
                top = np.repeat(np.arange(b), len(qids))
            request = np.tile(np.arange(len(qids)), kmax)
            new = (keys[top, request] != np.iinfo(np.int64).max) & (_micro_round(scores[top, request]) >= least[request])
            top, request = top[new], request[new]
            kept = best(*(np.concatenate(column) for column in zip(kept, (request, ids[top], scores[top, request]))))
            ends = np.searchsorted(kept[0], np.arange(len(qids)), side="right")
            full = ends - np.searchsorted(kept[0], np.arange(len(qids))) >= ks
            least[full] = _micro_round(kept[2][ends[full] - 1])
        request, ids, scores = kept
        yield pd.DataFrame({"query_id": qids[request], "id": ids, "score": scores})

    return run


def _rank(candidates: DataFrame, group: str, item: str, limit_col: str | None = None, k: int | None = None) -> DataFrame:
    order = Window.partitionBy(group).orderBy(F.col("score").desc(), F.col(item).asc())
    ranked = candidates.withColumn("score", F.round(F.col("score"), 6)).withColumn(
        "rank", F.row_number().over(order)
    )
    if limit_col is not None:
        return ranked.filter(F.col("rank") <= F.col(limit_col))
    return ranked.filter(F.col("rank") <= F.lit(k))


def _query_chunks(runnable: DataFrame) -> tuple[int, Iterator[list]]:
    """The number of request sets of about ``MAX_QUERIES_PER_PASS`` rows, and the
    sets, each fetched when it is asked for (by a hash of the request id)."""
    head = runnable.limit(MAX_QUERIES_PER_PASS + 1).collect()
    if len(head) <= MAX_QUERIES_PER_PASS:
        return min(len(head), 1), iter([head] if head else [])
    chunks = math.ceil(runnable.count() / MAX_QUERIES_PER_PASS)
    chunk = F.pmod(F.xxhash64("query_id"), F.lit(chunks))
    return chunks, (rows for c in range(chunks) if (rows := runnable.filter(chunk == c).collect()))


def top_k_search(
    spark: SparkSession,
    points: DataFrame,
    queries: DataFrame,
    dim: int = VECTOR_DIM,
    probe=None,
) -> DataFrame:
    """Exact top-k per request. ``queries`` has ``query_id``, ``vector`` and
    ``top_k``; ``points`` has ``id`` and ``vector``. Returns ``query_id, rank,
    id, score``. ``probe`` (internal) restricts requests to some clusters.
    More requests than one pass takes are answered pass by pass, each written
    before the next is fetched."""
    ship_library(spark)
    pts = points if probe is not None else searchable_points(points, dim)
    answers = fresh_path(spark, "answers")
    passes, chunks = _query_chunks(runnable_queries(queries, dim))
    if not passes:
        return spark.createDataFrame([], "query_id bigint, rank int, id bigint, score double")
    for rows in chunks:
        qids = np.array([r["query_id"] for r in rows], dtype=np.int64)
        qmat = _unit(np.array([r["vector"] for r in rows], dtype=np.float64))
        ks = np.array([r["top_k"] for r in rows], dtype=np.int64)
        allowed = probe(qmat) if probe is not None else None
        fn = _local_top_k(qids, qmat, ks, allowed)
        near = pts if allowed is None else pts.filter(F.col("cluster").isin(np.flatnonzero(allowed.any(axis=0)).tolist()))
        cand = near.mapInPandas(fn, "query_id bigint, id bigint, score double")
        limits = spark.createDataFrame(
            [(int(q), int(k)) for q, k in zip(qids, ks)], "query_id bigint, top_k bigint"
        )
        ranked = _rank(cand.join(F.broadcast(limits), "query_id"), "query_id", "id", limit_col="top_k")
        found = ranked.select("query_id", "rank", "id", "score")
        if passes == 1:
            return found
        found.write.mode("append").parquet(answers)
    return spark.read.parquet(answers)


# Result rows at most this many are broadcast when joined back to payloads.
MAX_BROADCAST_RESULTS = 2_000_000


def with_payload(results: DataFrame, points: DataFrame, bound: int) -> DataFrame:
    """Attach each hit's payload. The hit list is broadcast when its size
    bound (the sum of requested k) allows, so the collection is not shuffled."""
    hits = F.broadcast(results) if bound <= MAX_BROADCAST_RESULTS else results
    return points.select("id", "payload").join(hits, "id").select("query_id", "rank", "id", "score", "payload")


def result_bound(queries: DataFrame) -> int:
    total = queries.agg(F.sum(F.greatest(F.col("top_k"), F.lit(0)))).first()[0]
    return int(total or 0)


# --------------------------------------------------------------------------
# All-pairs operators on blocks
# --------------------------------------------------------------------------


def _sketches(unit: np.ndarray) -> np.ndarray:
    """Unit vectors made short: their parts along a few random axes that are at
    right angles, and the length of the rest. The product of two sketches is at
    least that of the vectors, as the rests add at most the product of their lengths."""
    dim = unit.shape[1]
    axes, _ = np.linalg.qr(np.random.default_rng(5).normal(size=(dim, min(dim, SKETCH_AXES))))
    along = unit @ axes
    rest = np.sqrt(np.maximum(0, 1 - np.square(along).sum(axis=1, keepdims=True)))
    return np.hstack([along, rest]).astype("<f4")


def _packed_blocks(pts: DataFrame, block_rows: int) -> DataFrame:
    """The points dealt into blocks by a hash of the id: ``block``, ``ids``,
    ``vectors`` and their ``sketches``, one row and about one partition for each
    block."""
    m = max(1, math.ceil(pts.count() / block_rows))
    kind = "<f4" if dict(pts.dtypes)["vector"] == "array<float>" else "<f8"

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.vstack(rows["vector"].to_numpy()).astype(kind)
        sketches = _sketches(_unit(vectors.astype(np.float64)))
        packed = {"ids": rows["id"].to_numpy(dtype="<i8"), "vectors": vectors, "sketches": sketches}
        return pd.DataFrame({"block": rows["block"].iloc[:1]} | {name: [column.tobytes()] for name, column in packed.items()})

    dealt = pts.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(m)).cast("int"))
    packed = dealt.groupBy("block").applyInPandas(pack, "block int, ids binary, vectors binary, sketches binary")
    return packed.repartition(m, "block").checkpoint()


def _compare_blocks(pts: DataFrame, block_rows: int, compare, schema: str) -> DataFrame:
    """Apply ``compare`` to every pair of blocks, each once. It gets the ids,
    vectors and sketches of both, and whether the two are one block. Blocks are
    read where they are stored and never shuffled."""
    blocks = _packed_blocks(pts, block_rows)
    kind = "<f4" if dict(pts.dtypes)["vector"] == "array<float>" else "<f8"
    other = blocks.select(*(F.col(c).alias(f"other_{c}") for c in blocks.columns))

    def unpacked(ids: bytes, vectors: bytes, sketches: bytes):
        ids = np.frombuffer(ids, dtype="<i8")
        return ids, np.frombuffer(vectors, dtype=kind).reshape(len(ids), -1), np.frombuffer(sketches, dtype="<f4").reshape(len(ids), -1)

    def run(batches):
        for batch in batches:
            for row in batch.itertuples():
                left = unpacked(row.ids, row.vectors, row.sketches)
                right = unpacked(row.other_ids, row.other_vectors, row.other_sketches)
                yield compare(*left, *right, row.block == row.other_block)

    return blocks.join(other, F.col("block") <= F.col("other_block")).mapInPandas(run, schema)


def _exact_scores(left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    scores = np.empty(len(i))
    for at in range(0, len(i), BLOCK_ROWS):
        part = slice(at, at + BLOCK_ROWS)
        scores[part] = np.einsum("ij,ij->i", left[i[part]], right[j[part]])
    return scores


def _nearest_in_block(k: int, lid, left, rid, right, rough: np.ndarray) -> pd.DataFrame:
    """The best ``k`` right points of every left one. The k-th greatest of the
    maxima of groups of columns is a bound that the best k reach."""
    groups = np.maximum.reduceat(rough, np.arange(0, len(rid), max(1, len(rid) // (8 * k))), axis=1)
    found = []
    bound = np.partition(groups, -k, axis=1)[:, -k] - _ROUGH if groups.shape[1] >= k else np.full(len(lid), -np.inf)
    for at in range(0, len(lid), 256):
        i, j = np.nonzero(rough[at : at + 256] >= bound[at : at + 256, None])
        i += at
        apart = np.isfinite(rough[i, j])
        i, j = i[apart], j[apart]
        scores = _exact_scores(left, right, i, j)
        order = np.lexsort((rid[j], -_micro_round(scores), i))
        i, j, scores = i[order], j[order], scores[order]
        best = np.arange(len(i)) - np.searchsorted(i, i) < k
        found.append(pd.DataFrame({"id": lid[i[best]], "neighbor_id": rid[j[best]], "score": scores[best]}))
    return pd.concat(found)


def nearest_neighbors(points: DataFrame, k: int = 5, dim: int = VECTOR_DIM, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` most similar other points of every searchable point (copies
    of its vector under other ids count; a point never lists itself)."""
    ship_library(points.sparkSession)

    def compare(lid, left, _, rid, right, __, same_block):
        left, right = _unit(left.astype(np.float64)), _unit(right.astype(np.float64))
        rough = left.astype(np.float32) @ right.astype(np.float32).T
        if same_block:
            for at in range(0, len(lid), 256):
                rough[at : at + 256][lid[at : at + 256, None] == rid] = -np.inf
            return _nearest_in_block(k, lid, left, rid, right, rough)
        return pd.concat([_nearest_in_block(k, lid, left, rid, right, rough), _nearest_in_block(k, rid, right, lid, left, np.ascontiguousarray(rough.T))])

    cand = _compare_blocks(searchable_points(points, dim), block_rows, compare, "id bigint, neighbor_id bigint, score double")
    return _rank(cand, "id", "neighbor_id", k=k).select("id", "rank", "neighbor_id", "score")


def similar_pairs(points: DataFrame, threshold: float = 0.999, dim: int = VECTOR_DIM, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pairs ``id_a < id_b`` of searchable points with cosine at least
    ``threshold``; each unordered pair once."""
    ship_library(points.sparkSession)

    def compare(lid, left, left_sketches, rid, right, right_sketches, same_block):
        found = []
        for at in range(0, len(lid), 256):
            close = left_sketches[at : at + 256] @ right_sketches.T >= threshold - _ROUGH
            i, j = np.divmod(np.flatnonzero(close), len(rid))
            i += at
            if same_block:
                once = lid[i] < rid[j]
                i, j = i[once], j[once]
            for some in range(0, len(i), BLOCK_ROWS):
                a, b = i[some : some + BLOCK_ROWS], j[some : some + BLOCK_ROWS]
                scores = np.einsum("ij,ij->i", _unit(left[a].astype(np.float64)), _unit(right[b].astype(np.float64)))
                near = scores >= threshold
                a, b = lid[a[near]], rid[b[near]]
                found.append(pd.DataFrame({"id_a": np.minimum(a, b), "id_b": np.maximum(a, b), "score": scores[near]}))
        return pd.concat(found) if found else pd.DataFrame({"id_a": [], "id_b": [], "score": []})

    pairs = _compare_blocks(searchable_points(points, dim), block_rows, compare, "id_a bigint, id_b bigint, score double")
    return pairs.withColumn("score", F.round("score", 6))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex ``v`` of an undirected edge list ``(src, dst)`` with the
    smallest vertex id of its component.

    Each round merges every vertex into the lowest of its neighbours and itself,
    in an order by a hash, so that chains of ids soon become short. Only edges
    between vertices that are still apart go on to the next round. In the end the
    merges are followed from the last round back to the first. A round is joins
    and aggregates over the edges left, never a whole component in one task.
    """

    def place(vertex: str):
        return F.struct(F.xxhash64(vertex), F.col(vertex).alias("v"))

    left, rounds = saved(edges.select("src", "dst"), "edges"), []
    while not rounds or not left.isEmpty():
        both = left.unionByName(left.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        lowest = both.groupBy("src").agg(F.min(place("dst")).alias("near"))
        merged = saved(lowest.select(F.col("src").alias("v"), F.least("near", place("src"))["v"].alias("root")), "merged")
        rounds.append(merged)
        ends = left.join(merged.toDF("src", "a"), "src").join(merged.toDF("dst", "b"), "dst")
        left = saved(ends.filter("a != b").select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct(), "edges")
    roots = rounds.pop()
    while rounds:
        later = roots.toDF("root", "last")
        roots = rounds.pop().join(later, "root", "left").select("v", F.coalesce("last", "root").alias("root"))
    roots = saved(roots, "roots")
    return roots.join(roots.groupBy("root").agg(F.min("v").alias("label")), "root").select("v", "label")


def near_duplicate_groups(points: DataFrame, threshold: float = 0.999, dim: int = VECTOR_DIM, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Connected components of the near-copy relation, each named by its
    smallest id; points without a link are not listed.

    Exact copies are collapsed first (one representative per distinct vector,
    with partial aggregation), so a vector copied many times adds no pairs;
    links are then found between distinct vectors only.
    """
    pts = searchable_points(points, dim)
    copies = saved(pts.groupBy("vector").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    members = pts.join(copies.select("vector", "rep"), "vector").select("id", "rep")
    reps = copies.select(F.col("rep").alias("id"), "vector")
    links = similar_pairs(reps, threshold, dim, block_rows).select(F.col("id_a").alias("src"), F.col("id_b").alias("dst"))
    labels = connected_components(links)
    rep_group = copies.select("rep", "copies").join(labels, copies.rep == labels.v, "left").select(
        "rep", F.coalesce(F.col("label"), F.col("rep")).alias("group_id"), "copies"
    )
    sizes = rep_group.groupBy("group_id").agg(F.sum("copies").alias("group_size"))
    grouped = rep_group.join(sizes, "group_id").filter(F.col("group_size") >= 2)
    return members.join(grouped.select("rep", "group_id", "group_size"), "rep").select(
        "id", "group_id", F.col("group_size").cast("bigint").alias("group_size")
    )


# --------------------------------------------------------------------------
# Clustering and approximate search
# --------------------------------------------------------------------------


def _fit_centres(pts: DataFrame, k: int, seed: int) -> np.ndarray:
    """Unit centres by MLlib's spherical k-means."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    features = pts.select(array_to_vector(F.col("vector")).alias("features"))
    model = KMeans(k=k, seed=seed, distanceMeasure="cosine", maxIter=50).fit(features)
    return _unit(np.array(model.clusterCenters(), dtype=np.float64))


def _nearest(centres: np.ndarray):
    """The number of each vector's most similar centre, ties to the lower one."""

    @F.pandas_udf("int")
    def nearest(vectors: pd.Series) -> pd.Series:
        if vectors.empty:
            return pd.Series([], dtype=np.int32)
        return pd.Series(np.argmax(_unit(_stack(vectors)) @ centres.T, axis=1).astype(np.int32))

    return nearest


def _would_move(centres: np.ndarray):
    """Whether another centre is more similar to a vector than its own, by more
    than rounding can explain."""

    @F.pandas_udf("boolean")
    def would_move(vectors: pd.Series, clusters: pd.Series) -> pd.Series:
        if vectors.empty:
            return pd.Series([], dtype=bool)
        scores = _unit(_stack(vectors)) @ centres.T
        return pd.Series(scores.max(axis=1) - scores[np.arange(len(scores)), clusters] > 1e-12)

    return would_move


def kmeans_clusters(points: DataFrame, k: int = 8, dim: int = VECTOR_DIM, seed: int = 7) -> tuple[DataFrame, np.ndarray]:
    """Spherical k-means run to a fixed point: every point is assigned to its
    most similar centre (ties to the lower cluster number), and every centre is
    the normalised mean of its members' normalised vectors. Returns the
    assignments ``(id, cluster)`` and the centres.

    MLlib stops when the centres hardly move, which in a large cluster can be
    before the last points have settled; further passes follow until none moves.
    """
    from pyspark.ml.feature import Normalizer
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    ship_library(points.sparkSession)
    pts = searchable_points(points, dim)
    centres = _fit_centres(pts, k, seed)
    unit = Normalizer(p=2.0, inputCol="features", outputCol="unit")
    while True:
        assigned = pts.withColumn("cluster", _nearest(centres)("vector"))
        members = unit.transform(assigned.select("cluster", array_to_vector(F.col("vector")).alias("features")))
        renewed = centres.copy()
        for row in members.groupBy("cluster").agg(Summarizer.mean(F.col("unit")).alias("mean")).collect():
            renewed[row["cluster"]] = row["mean"].toArray()
        renewed = _unit(renewed)
        if assigned.filter(_would_move(renewed)("vector", "cluster")).isEmpty():
            return assigned.select("id", "cluster"), renewed
        centres = renewed


CANDIDATES_PER_RESULT = 20
TRAINING_PER_CELL = 256  # points that the cells of an index are fitted on, for each cell


def _probe_mask(centres: np.ndarray, sizes: np.ndarray, nprobe: int, candidates: int):
    """Each request's nearest cells: ``nprobe`` of them, and more until they
    hold ``candidates`` points."""

    def probe(qmat: np.ndarray) -> np.ndarray:
        sims = qmat @ centres.T  # (queries, clusters)
        order = np.argsort(-sims, axis=1, kind="stable")
        before = np.cumsum(sizes[order], axis=1) - sizes[order]
        wanted = (np.arange(len(centres)) < nprobe) | (before < candidates)
        allowed = np.zeros_like(sims, dtype=bool)
        np.put_along_axis(allowed, order, wanted, axis=1)
        return allowed

    return probe


def build_index(points: DataFrame, path: str, dim: int = VECTOR_DIM, nlist: int | None = None, seed: int = 7) -> np.ndarray:
    """Store all searchable points in a new folder, sorted by cell
    (``id, vector, cluster``), and return the cells' centres.

    The ``nlist`` cells (by default the square root of the number of points)
    are fitted on about ``TRAINING_PER_CELL`` points each. Readers that ask for
    some cells skip the files and row groups of the others.
    """
    ship_library(points.sparkSession)
    pts = searchable_points(points, dim)
    n = pts.count()
    nlist = nlist or max(1, round(math.sqrt(n)))
    share = nlist * TRAINING_PER_CELL / max(n, 1)
    sample = pts if share >= 1 else pts.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    centres = _fit_centres(sample, nlist, seed)
    celled = pts.withColumn("cluster", _nearest(centres)("vector"))
    celled.repartitionByRange("cluster", "id").sortWithinPartitions("cluster").write.parquet(path)
    return centres


def search_index(spark: SparkSession, path: str, centres: np.ndarray, queries: DataFrame, dim: int = VECTOR_DIM, nprobe: int | None = None) -> DataFrame:
    """Search a stored index: each request scores only the points of its
    ``nprobe`` nearest cells (by default half of them), or of as many as hold
    ``CANDIDATES_PER_RESULT`` points for each result wanted, so that no request
    comes up short. Scores are exact; recall depends on ``nprobe``."""
    cells = spark.read.parquet(path)
    sizes = np.zeros(len(centres), dtype=np.int64)
    for row in cells.groupBy("cluster").count().collect():
        sizes[row["cluster"]] = row["count"]
    largest = runnable_queries(queries, dim).agg(F.max("top_k")).first()[0] or 1
    wanted = CANDIDATES_PER_RESULT * min(largest, int(sizes.sum()))
    probe = _probe_mask(centres, sizes, nprobe or math.ceil(len(centres) / 2), wanted)
    return top_k_search(spark, cells, queries, dim, probe=probe)


def ann_search(spark: SparkSession, points: DataFrame, queries: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Index the points in the session's work folder and search them once."""
    path = fresh_path(spark, "cells")
    return search_index(spark, path, build_index(points, path, dim), queries, dim)
