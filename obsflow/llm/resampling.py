"""Draw the documents that are most like a target collection.

Documents and target texts are compared by hashed features: all runs of one to
three words, counted in ``BUCKETS`` buckets. A bucket's gain says how much more
often it occurs in the target than in the documents; a document's weight is the
sum of the gains of its features. Noise that follows from the document's id
alone (Gumbel noise) makes the highest scores a draw without replacement, with
odds that grow with the weight.

The draw finds its cut-off without sorting the documents: jobs count the stored
scores in slices of an ever smaller range until one value is left, and then,
among documents with that very score, the ids. Only the drawn rows are sorted,
in ranges, to be numbered.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.operators.points import assign_ordinal_ids
from obsflow.session import fresh_path, ship_library

BUCKETS = 10_000
LEAST_WORDS = 20  # documents with fewer are scored but not drawn
SEED = 42
SLICES = 64  # counted by one job when the cut-off is searched: as much as six halvings of the range

_PIECE = 1 << 16  # words of a long text that are held at a time
# Lower-cases letters and makes a space of every other ASCII character but digits.
_WORDS_ONLY = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def feature_buckets(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """For each piece of a text: its number of words, and the bucket of every
    run of one to three words that ends there. Words are runs of letters, digits
    and characters outside ASCII, with A-Z lower-cased."""
    rest = (text or "").encode("utf-8", "surrogatepass").translate(_WORDS_ONLY)
    before = []
    while new := rest.split(None, _PIECE):
        rest = new.pop() if len(new) > _PIECE else b""
        words = before + new
        following = [b" " + word for word in words]
        ones = list(map(crc32, words))
        twos = list(map(crc32, following[1:], ones))  # goes on from the sum of the word before
        threes = list(map(crc32, following[2:], twos))
        known = len(before)
        runs = ones[known:] + twos[max(known - 1, 0) :] + threes[max(known - 2, 0) :]
        yield len(new), np.array(runs, dtype=np.int64) % BUCKETS
        before = words[-2:]


def _count(batches):
    total = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for text in batch["text"]:
            for _, buckets in feature_buckets(text):
                total += np.bincount(buckets, minlength=BUCKETS)
    seen = np.flatnonzero(total)
    yield pd.DataFrame({"bucket": seen, "n": total[seen]})


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all the texts fall into each bucket."""
    ship_library(texts.sparkSession)
    total = np.zeros(BUCKETS, dtype=np.int64)
    counted = texts.select("text").mapInPandas(_count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in counted.collect():  # one row for each bucket at most
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more frequent each bucket is
    in the target, with one feature added to every bucket, rounded down."""
    s, t = documents.astype(np.float64), target.astype(np.float64)
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigh(gains: np.ndarray):
    def run(batches):
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = features = weight = 0
                for new, buckets in feature_buckets(text):
                    words, features, weight = words + new, features + len(buckets), weight + int(gains[buckets].sum())
                rows.append((words, features, weight))
            counted = np.array(rows, dtype=np.int64).reshape(-1, 3)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": counted[:, 0], "n_features": counted[:, 1], "weight": counted[:, 2]})

    return run


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, rounded down, that follows from the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def value_at(rows: DataFrame, column: str, place: int) -> tuple[int, int]:
    """The ``place``-th greatest value of a whole-number column, and how many
    rows have greater ones. There must be that many rows."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    while low < high:
        width = (high - low) // SLICES + 1
        inside = rows.filter(F.col(column).between(low, high))
        counts = dict(inside.groupBy(F.expr(f"({column} - ({low})) div {width}").alias("slice")).count().collect())
        for number in sorted(counts, reverse=True):
            if above + counts[number] >= place:
                break
            above += counts[number]
        low, high = low + number * width, min(high, low + (number + 1) * width - 1)
    return low, above


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 5) -> DataFrame:
    """One row per document: ``doc_id``, ``n_features``, ``weight``, ``score``
    and ``rank``, the place among the drawn documents (null for others).

    ``percent`` of the documents with at least ``LEAST_WORDS`` words are drawn,
    rounded down; equal scores go by the smaller id. A null or empty text has no
    features and weight 0. A row with a null id has no score and is not drawn.
    Ids are taken as unique: rows that repeat one are documents of their own,
    and which of them gets the better rank is open. Other columns are ignored.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    path = fresh_path(spark, "scores")
    (
        docs.select("doc_id", "text")
        .mapInPandas(_weigh(gains), "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
        .withColumn("score", F.col("weight") + noise(F.col("doc_id")))
        .write.parquet(path)
    )
    scored = spark.read.parquet(path)
    able = scored.filter(f"n_words >= {LEAST_WORDS} and doc_id is not null")
    wanted = able.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if wanted == 0:
        return scored.select(*columns, F.lit(None).cast("bigint").alias("rank"))

    score, above = value_at(able, "score", wanted)
    tied = able.filter(F.col("score") == score).select((-F.col("doc_id")).alias("back"))
    last = -value_at(tied, "back", wanted - above)[0]
    drawn = F.expr(f"n_words >= {LEAST_WORDS} and doc_id is not null and (score > {score} or (score = {score} and doc_id <= {last}))")
    ranked = assign_ordinal_ids(scored.filter(drawn).select(*columns), (F.col("score").desc(), F.col("doc_id")), "rank")
    return ranked.select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")).unionByName(
        scored.filter(~drawn | drawn.isNull()).select(*columns, F.lit(None).cast("bigint").alias("rank"))
    )
