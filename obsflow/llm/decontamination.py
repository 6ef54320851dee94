"""Find passages of benchmark items in documents.

A window of a document as long as an item is compared with the items in three
steps. Windows are laid where the document shares a word shingle with an item;
a window without one has a similarity of zero, so none is lost. Each window's
SimHash is then looked up in an index that splits fingerprints into eight
blocks of one byte: two fingerprints at most 23 bits apart differ by at most
two bits in one block at least, so the blocks within two bits hold all of them.
Last, the window and each item found are compared by their shingles, weighted
by how often they occur; 0.75 or more is a leak.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from obsflow.llm.shingles import SHINGLE_WORDS, shingle_hashes, word_hashes
from obsflow.session import ship_library

SIMILARITY = 0.75
RADIUS = 23
MAX_INDEX_BYTES = 16 << 20  # benchmark text indexed at a time

_FLIPS = np.array([0] + [1 << i for i in range(8)] + [1 << i | 1 << j for i, j in combinations(range(8), 2)], dtype=np.uint8)
_BITS = np.arange(64, dtype=np.uint64)
_FILTER = np.uint64((1 << 20) - 1)


def simhash(words: np.ndarray) -> np.ndarray:
    """The 64-bit SimHash of a run of word hashes, as eight bytes."""
    ones = ((words[:, None] >> _BITS) & np.uint64(1)).sum(axis=0)
    return np.packbits(2 * ones > len(words))


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over total shingle counts of two lists of shingle hashes."""
    x, count_x = np.unique(a, return_counts=True)
    y, count_y = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = int(np.minimum(count_x[i], count_y[j]).sum())
    return shared / (len(a) + len(b) - shared)


class BenchmarkIndex:
    """Benchmark items by shingle and by SimHash block. Items without words are left out."""

    def __init__(self, items):
        self.ids, self.shingles, prints, anchors = [], [], [], []
        for item_id, text in items:
            words = word_hashes((text or "").lower())
            if len(words):
                found = shingle_hashes(words)
                anchors.append(np.stack([found, np.arange(len(found), dtype=np.uint64), np.full(len(found), len(words), dtype=np.uint64)]))
                prints.append(simhash(words))
                self.ids.append(item_id)
                self.shingles.append(found)
        anchors = np.unique(np.concatenate(anchors, axis=1), axis=1) if anchors else np.empty((3, 0), dtype=np.uint64)
        self.hashes = anchors[0]
        self.offsets, self.lengths = anchors[1].astype(np.int64), anchors[2].astype(np.int64)
        self.sizes = sorted({min(SHINGLE_WORDS, int(n)) for n in self.lengths})
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[self.hashes & _FILTER] = True
        self.prints = np.array(prints, dtype=np.uint8).reshape(-1, 8)
        self.order = np.argsort(self.prints, axis=0, kind="stable")
        self.starts = np.stack([np.searchsorted(np.sort(self.prints[:, b]), np.arange(257)) for b in range(8)])

    def within_radius(self, fingerprint: np.ndarray) -> np.ndarray:
        """Positions of all items at most RADIUS bits from the fingerprint."""
        near = [
            self.order[self.starts[b, value] : self.starts[b, value + 1], b]
            for b in range(8)
            for value in (fingerprint[b] ^ _FLIPS).astype(int)
        ]
        near = np.unique(np.concatenate(near))
        apart = np.unpackbits(self.prints[near] ^ fingerprint, axis=1).sum(axis=1)
        return near[apart <= RADIUS]

    def windows(self, words: np.ndarray) -> np.ndarray:
        """First and end word of every item-sized window that shares a shingle with an item."""
        found = []
        for size in self.sizes:
            if len(words) < size:
                continue
            hashes = shingle_hashes(words, size)
            at = np.flatnonzero(self.seen[hashes & _FILTER])
            low, high = np.searchsorted(self.hashes, hashes[at], "left"), np.searchsorted(self.hashes, hashes[at], "right")
            times = high - low
            entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            first = np.repeat(at, times) - self.offsets[entry]
            found.append(np.stack([np.maximum(first, 0), np.minimum(first + self.lengths[entry], len(words))], axis=1))
        return np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), dtype=np.int64)

    def leaks(self, text: str | None) -> dict:
        """The best window of each item that the text holds: item id to
        (similarity, first word, number of words)."""
        words, best = word_hashes((text or "").lower()), {}
        for first, end in self.windows(words):
            window = words[first:end]
            shingles = shingle_hashes(window)
            for k in self.within_radius(simhash(window)):
                likeness = weighted_similarity(shingles, self.shingles[k])
                if likeness >= SIMILARITY and likeness > best.get(self.ids[k], (0,))[0]:
                    best[self.ids[k]] = (likeness, int(first), int(end - first))
        return best


def _indexes(benchmark: DataFrame):
    """Broadcast indexes over parts of the benchmark, each of a bounded size."""
    spark = benchmark.sparkSession
    ship_library(spark)
    items = benchmark.select("item_id", "text").filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // MAX_INDEX_BYTES
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toLocalIterator()
        yield spark.sparkContext.broadcast(BenchmarkIndex(rows))


def _search(index):
    def search(batches):
        for batch in batches:
            rows = [
                (doc, item, *where)
                for doc, text in zip(batch["doc_id"], batch["text"])
                for item, where in index.value.leaks(text).items()
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "similarity", "first_word", "n_words"])

    return search


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it holds: ``doc_id``,
    ``item_id``, ``similarity``, ``first_word`` (from 0) and ``n_words`` of the
    best window.

    A text or item that is null, empty or without words leaks nothing. A null
    or repeated ``doc_id`` is reported as it is; other columns are ignored. A
    benchmark too large for one index is searched in parts.
    """
    result = None
    item_type = dict(benchmark.dtypes)["item_id"]
    for index in _indexes(benchmark):
        found = docs.select("doc_id", "text").mapInPandas(
            _search(index), f"doc_id bigint, item_id {item_type}, similarity double, first_word bigint, n_words bigint"
        )
        result = found if result is None else result.unionByName(found)
    return result


def _is_clean(index):
    @F.pandas_udf(BooleanType())
    def is_clean(texts: pd.Series) -> pd.Series:
        return pd.Series([not index.value.leaks(text) for text in texts], dtype=bool)

    return is_clean


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for index in _indexes(benchmark):
        docs = docs.filter(_is_clean(index)("text"))
    return docs
