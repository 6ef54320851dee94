"""Exact word-shingle Jaccard join and the near-copy groups it gives.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.75. The join runs in five steps:

1. Each text is reduced to its set's size, a 128-bit name of the set, join
   keys and a vector of counts: the set's members are hashed into 256 groups
   and counted. Documents with the same set become one class; only the class
   representative (smallest id) goes on.
2. A join key is two neighbouring shingles among the set's 32 smallest
   hashes. A pair at the threshold misses all common keys with a chance of
   about 2e-9, and never when both sets have at most 32 shingles.
3. Every member of a key's group is compared with the group's first member,
   so a family of near copies costs as many comparisons as it has members.
4. Members of one key that are still in different components (of three or
   more: the only pair of two has been compared) are searched
   with an R-tree over the count vectors, in blocks of bounded size. The sum
   of coordinate minima bounds the intersection of two sets from above, for
   single vectors as for the boxes of the tree.
5. Pairs that the bound lets through are verified on their whole texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.llm.shingles import mix64, shingle_set
from obsflow.operators.search import connected_components
from obsflow.session import fresh_path, ship_library

GROUPS = 256
SKETCH = 32
BLOCK_ROWS = 2000
FANOUT = 8


def _saved(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _sketch(batches):
    for batch in batches:
        sizes, names, keys, counts = [], [], [], []
        for text in batch["text"]:
            found = shingle_set(text)
            sizes.append(len(found))
            if not len(found):
                names.append(None), keys.append(None), counts.append(None)
                continue
            again = mix64(found ^ np.uint64(0x5851F42D4C957F2D))
            names.append(found.sum(dtype=np.uint64).tobytes() + again.sum(dtype=np.uint64).tobytes())
            low = found[:SKETCH]
            keys.append(mix64(low[:-1] * np.uint64(3) + low[1:]).view(np.int64))
            groups = (found >> np.uint64(20)).astype(np.int64) % GROUPS
            counts.append(np.bincount(groups, minlength=GROUPS).astype("<u4").tobytes())
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes, "name": names, "keys": keys, "counts": counts})


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Per document: set size, name of the set, join keys and count vector;
    all but the size are null for a text without words."""
    ship_library(docs.sparkSession)
    return docs.select("doc_id", "text").mapInPandas(
        _sketch, "doc_id bigint, n_shingles bigint, name binary, keys array<bigint>, counts binary"
    )


def _needed(a, b):
    """The least intersection of linked sets of these sizes: 3/7 of their sum."""
    return 3 * (a + b) / 7 - 1e-6


class CountTree:
    """An R-tree over count vectors, packed bottom-up from an order by set size
    and leading counts. A box keeps its members' greatest count per
    coordinate, their least size, and their label if they all share one."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, labels: np.ndarray):
        self.order = np.lexsort((counts[:, 1], counts[:, 0], sizes))
        level = (counts[self.order], sizes[self.order], labels[self.order])
        self.levels = [level]
        while len(level[1]) > FANOUT:
            cuts = np.arange(0, len(level[1]), FANOUT)
            least, most = np.minimum.reduceat(level[2], cuts), np.maximum.reduceat(level[2], cuts)
            level = (
                np.maximum.reduceat(level[0], cuts, axis=0),
                np.minimum.reduceat(level[1], cuts),
                np.where(least == most, least, -1),
            )
            self.levels.append(level)

    def search(self, counts: np.ndarray, size: int, label: int) -> np.ndarray:
        """Positions of the vectors under other labels that may link with this one."""
        at = np.arange(len(self.levels[-1][1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            boxes, sizes, labels = self.levels[depth]
            at = at[(labels[at] != label) & (3 * sizes[at] <= 4 * size)]
            at = at[np.minimum(boxes[at], counts).sum(axis=1, dtype=np.int64) >= _needed(size, sizes[at])]
            if depth:
                at = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                at = at[at < len(self.levels[depth - 1][1])]
        return self.order[at]


def _vectors(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype="<u4").reshape(-1, GROUPS)


def _tree_pairs(block: pd.DataFrame) -> pd.DataFrame:
    """Pairs of one block that the bound lets through. Rows of the first half
    index the tree, rows of the second search it; in a block paired with
    itself, every row does both."""
    first, second = block[block["side"] <= 0], block[block["side"] >= 0]
    found = []
    if len(first) and len(second):
        tree = CountTree(_vectors(first["counts"]), first["n_shingles"].to_numpy(), first["label"].to_numpy())
        ids = first["doc_id"].to_numpy()
        for doc, size, label, counts in zip(second["doc_id"], second["n_shingles"], second["label"], _vectors(second["counts"])):
            near = ids[tree.search(counts, size, label)]
            found.append(np.stack([np.minimum(near, doc), np.maximum(near, doc)]))
    a, b = np.concatenate(found, axis=1) if found else np.empty((2, 0), dtype=np.int64)
    return pd.DataFrame({"a": a, "b": b}).drop_duplicates()


def _bounded(batches):
    for batch in batches:
        if len(batch):
            overlap = np.minimum(_vectors(batch["counts_a"]), _vectors(batch["counts_b"])).sum(axis=1, dtype=np.int64)
            batch = batch[overlap >= _needed(batch["n_a"], batch["n_b"])]
        yield batch[["a", "b"]]


def _linked(batches):
    last, left = None, shingle_set(None)
    for batch in batches:
        keep = []
        for text_a, text_b in zip(batch["text_a"], batch["text_b"]):
            if text_a != last:
                last, left = text_a, shingle_set(text_a)
            right = shingle_set(text_b)
            common = len(np.intersect1d(left, right, assume_unique=True))
            keep.append(100 * common >= 75 * (len(left) + len(right) - common))
        yield batch.loc[keep, ["a", "b"]]


def verified_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose whole texts have a similarity of 0.75 or more."""
    texts = docs.select("doc_id", "text")
    return (
        pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b")
        .mapInPandas(_linked, "a bigint, b bigint")
    )


def near_copy_groups(docs: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (distinct shingles) and
    ``component_id``, the smallest id that links reach from it.

    A text that is null, empty or without words has no shingles and is a
    component of its own. Ids are taken as unique; a repeated id gives repeated
    rows, and a null id is a component named null. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketches = _saved(sketch_documents(docs), "sketches")
    classes = _saved(
        sketches.filter("name is not null and doc_id is not null")
        .groupBy("name")
        .agg(F.min(F.struct("doc_id", "n_shingles", "keys", "counts")).alias("least"))
        .select("name", "least.*"),
        "shingle-classes",
    )
    vectors = classes.select("doc_id", "n_shingles", "counts")

    keyed = classes.select("doc_id", F.explode("keys").alias("key"))
    groups = (
        keyed.groupBy("key")
        .agg(F.count(F.lit(1)).alias("members"), F.min("doc_id").alias("hub"), F.bit_xor(F.xxhash64("doc_id")).alias("who"))
        .filter("members > 1")
        .groupBy("members", "hub", "who")  # keys with the same members say the same
        .agg(F.min("key").alias("key"))
    )
    shared = _saved(keyed.join(groups.drop("who"), "key"), "shared-keys")

    first = (
        shared.filter("doc_id != hub")
        .select(F.col("hub").alias("a"), F.col("doc_id").alias("b"))
        .distinct()
        .join(vectors.toDF("a", "n_a", "counts_a"), "a")
        .join(vectors.toDF("b", "n_b", "counts_b"), "b")
        .filter("4 * least(n_a, n_b) >= 3 * greatest(n_a, n_b)")
        .mapInPandas(_bounded, "a bigint, b bigint")
    )
    links = _saved(verified_pairs(first, docs), "hub-links")
    labels = connected_components(links.toDF("src", "dst"))

    apart = shared.filter("members > 2").join(labels.withColumnRenamed("v", "doc_id"), "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    open_keys = apart.groupBy("key").agg(F.min("label").alias("l"), F.max("label").alias("m")).filter("l != m").select("key")
    parts = F.ceil(F.col("members") / F.lit(block_rows)).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    blocks = (
        apart.join(open_keys, "key")
        .join(vectors, "doc_id")
        .withColumn("parts", parts)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            "key", "doc_id", "n_shingles", "label", "counts",
            F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
            F.signum(F.col("own") - F.col("other")).cast("int").alias("side"),
        )
    )
    second = blocks.groupBy("key", "low", "high").applyInPandas(_tree_pairs, "a bigint, b bigint").distinct()
    more = _saved(verified_pairs(second, docs), "tree-links")

    found = classes.select("name", "doc_id").join(labels, F.col("doc_id") == F.col("v"), "left")
    found = found.select("name", "doc_id", F.coalesce("label", "doc_id").alias("component_id"))
    if not more.isEmpty():  # links between components join them under the least label
        ends = found.select("doc_id", "component_id")
        joins = more.join(ends.toDF("a", "src"), "a").join(ends.toDF("b", "dst"), "b").select("src", "dst").distinct()
        merged = connected_components(joins)
        found = found.join(merged, F.col("component_id") == F.col("v"), "left").select("name", F.coalesce("label", "component_id").alias("component_id"))
    return sketches.select("doc_id", "n_shingles", "name").join(found.select("name", "component_id"), "name", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The documents with one of each near-copy group, the one with the
    smallest id, and all their columns.

    Documents without words are linked with nothing and stay. Of several rows
    with one id, the row with the least text stays; rows with a null id stay.
    """
    groups = near_copy_groups(docs)
    copies = groups.filter("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = _saved(groups.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id").select("doc_id", F.struct(*docs.columns).alias("row"), "text")
    first = once.withColumn("place", F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))).filter("place = 1").select("row.*")
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(first)
