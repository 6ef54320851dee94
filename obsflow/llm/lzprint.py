"""Fingerprints that tell how alike two texts compress.

A text is parsed into phrases as a dictionary compressor does it (LZ78): each
phrase is the longest one seen before and one more character. Texts that repeat
each other's wording share phrases, however the wording is cut into words. The
set of phrases is hashed and its 128 smallest hashes are kept; the share of
equal hashes among the smallest of two fingerprints estimates the share of
common phrases.
"""

from __future__ import annotations

import hashlib
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.shingles import mix64
from obsflow.session import ship_library

SIGNATURE = 128
BUCKETS_PER_PARTITION = 4
_FIRST = -(2**63)


def parse_phrases(text: str, known: set[str]) -> list[str]:
    """The phrases that ``text`` adds to those known, which are extended."""
    added, phrase = [], ""
    for character in text:
        phrase += character
        if phrase not in known:
            known.add(phrase)
            added.append(phrase)
            phrase = ""
    return added


def _hashes(phrases: list[str]) -> np.ndarray:
    found = np.fromiter(map(crc32, map(str.encode, phrases)), dtype=np.uint64, count=len(phrases))
    return (mix64(found) >> np.uint64(32)).astype(np.uint32)


def _smallest(hashes: np.ndarray) -> np.ndarray:
    if len(hashes) > 4 * SIGNATURE:  # a first cut, so that only few are sorted
        few = np.unique(np.partition(hashes, 2 * SIGNATURE)[: 2 * SIGNATURE])
        if len(few) >= SIGNATURE:
            return few[:SIGNATURE]
    return np.unique(hashes)[:SIGNATURE]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases, from 0 to 1; exact for small sets."""
    if not len(a) and not len(b):
        return 1.0
    union = np.union1d(a, b)[:SIGNATURE]
    return float(np.isin(union, np.intersect1d(a, b, assume_unique=True), assume_unique=True).sum() / len(union))


def fingerprints(text: str, tail: str) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the text, and of the text with its end replaced by
    ``tail``, which is as long as the part replaced or shorter than it.
    The start that both share is parsed once."""
    half = len(text) - len(text) // 2
    known: set[str] = set()
    start = parse_phrases(text[:half], known)
    ended = sum(map(len, start))  # the rest of the start is a phrase that goes on behind it
    shared = _smallest(_hashes(start))
    rest = parse_phrases(text[ended:], known)
    known.difference_update(rest)
    edited = parse_phrases(text[ended:half] + tail, known)
    own, other = (_smallest(np.concatenate([shared, _smallest(_hashes(new))])) for new in (rest, edited))
    return own, other


def _hex(signature: np.ndarray) -> str:
    return signature.astype(">u4").tobytes().hex()


def _fingerprinted(batches):
    """Rows come in order of bucket and id, and a bucket ends with the row that
    follows it. A row's text is edited when the next one is seen, and its
    result leaves when the next one's fingerprint is known."""
    at = doc = text = ready = None
    for batch in batches:
        done = []
        for bucket, follows, next_doc, next_text in zip(batch["bucket"], batch["follows"], batch["doc_id"], batch["text"]):
            next_text = next_text or ""
            if text is not None and bucket == at:
                half = len(text) // 2
                own, edited = fingerprints(text, next_text[:half])
                if ready:
                    done.append((*ready[0], likeness(ready[1], own)))
                whole = text[: len(text) - half] + next_text[:half]
                digest = hashlib.sha256(whole.encode()).hexdigest()
                ready = (doc, len(text), digest, _hex(own), _hex(edited), likeness(own, edited)), own
            if follows:
                if ready:
                    done.append((*ready[0], likeness(ready[1], fingerprints(next_text, "")[0])))
                text = ready = None
            else:
                at, doc, text = bucket, next_doc, next_text
        yield pd.DataFrame(done, columns=_COLUMNS).astype({"doc_id": "Int64"})


_COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_SCHEMA = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _with_followers(docs: DataFrame) -> DataFrame:
    """The documents in buckets of neighbouring ids. Each bucket also gets the
    first document of the next one, marked; the last gets the very first."""
    spark = docs.sparkSession
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(_FIRST)).alias("key")).withColumn("place", F.col("key").cast("double"))
    shares = [i / buckets for i in range(1, buckets)]
    cuts = rows.agg(F.percentile_approx("place", shares, 10_000)).first()[0] or []
    splits = [-float("inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    rows = Bucketizer(splits=splits, inputCol="place", outputCol="bucket").transform(rows)
    heads = rows.groupBy("bucket").agg(F.min("key").alias("head")).orderBy("bucket").collect()  # one row a bucket
    before = [(h.bucket, h.head, heads[i - 1].bucket) for i, h in enumerate(heads)]
    known = F.broadcast(spark.createDataFrame(before, "bucket double, head bigint, before double"))
    own = F.struct(F.col("bucket").alias("bucket"), F.lit(False).alias("follows"))
    ahead = F.struct(F.col("before").alias("bucket"), F.lit(True).alias("follows"))
    places = F.explode(F.when(F.col("key") == F.col("head"), F.array(own, ahead)).otherwise(F.array(own)))
    return rows.join(known, "bucket").select("doc_id", "text", "key", places.alias("to")).select("to.*", "key", "doc_id", "text")


def compression_fingerprints(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_chars``, its ``fingerprint``, and how it
    compares with its text edited, whose last half is replaced by the start of
    the next document's (by id; the first follows the last): ``edited_sha256``,
    ``edited_fingerprint``, ``near_edited`` and, for the next document itself,
    ``near_next``.

    A null text counts as empty, and two empty texts are alike. Null ids come
    first; rows with equal ids follow each other by text. Other columns are
    ignored.
    """
    ship_library(docs.sparkSession)
    return (
        _with_followers(docs)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "follows", "key", F.coalesce("text", F.lit("")))
        .mapInPandas(_fingerprinted, _SCHEMA)
    )
