"""Phrase fingerprints against a plain parse of every text and edited text."""

import hashlib
import os

import numpy as np
import pytest

from obsflow.llm.lzprint import compression_fingerprints, likeness, parse_phrases


def phrases(text):
    return set(parse_phrases(text, set()))


def check(rows, texts):
    texts = sorted(((d, t or "") for d, t in texts), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    got = {}
    for r in rows:
        got.setdefault(r.doc_id, []).append(r)
    assert len(rows) == len(texts)
    prints = {}
    for k, (doc, text) in enumerate(texts):
        after = texts[(k + 1) % len(texts)][1]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        digest = hashlib.sha256(edited.encode()).hexdigest()
        row = next(r for r in got[doc] if r.n_chars == len(text) and r.edited_sha256 == digest)
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint
        a, b = phrases(text), phrases(edited)
        if len(a | b) <= 100:
            assert row.near_edited == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
        else:
            assert abs(row.near_edited - len(a & b) / len(a | b)) < 0.25
        c = phrases(after)
        assert abs(row.near_next - (len(a & c) / len(a | c) if a | c else 1.0)) < 0.25


def test_small_table(spark):
    texts = [(1, "abab" * 30), (2, "été " * 50), (5, None), (6, ""), (9, "x"), (9, "xy"), (None, "null id"), (7, "ab" * 5000)]
    docs = spark.createDataFrame([(*t, 1.0) for t in texts], "doc_id bigint, text string, bucket double")
    check(compression_fingerprints(docs).collect(), texts)
    check(compression_fingerprints(docs.limit(1)).collect(), texts[:1])
    assert compression_fingerprints(docs.limit(0)).count() == 0


def test_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
        check(compression_fingerprints(docs).collect(), [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def test_likeness():
    a, b = np.arange(0, 20, dtype=np.uint32), np.arange(10, 30, dtype=np.uint32)
    assert likeness(a, b) == pytest.approx(1 / 3)
    assert likeness(a, a[:0]) == 0
