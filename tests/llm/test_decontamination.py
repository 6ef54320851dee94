"""Benchmark passages in documents; all texts are made up for the test."""

import random

import numpy as np

from obsflow.llm.decontamination import RADIUS, BenchmarkIndex, benchmark_leaks, without_benchmark

rnd = random.Random(3)


def prose(n):
    return " ".join("".join(rnd.choices("abcdeghé", k=rnd.randint(2, 7))) for _ in range(n))


ITEMS = [(i, prose(rnd.randint(15, 60))) for i in range(30)] + [(30, "what is two"), (31, None), (32, " ")]


def rows():
    edited = ITEMS[4][1].split()
    edited[1] = "changed"
    return [
        (0, prose(80)),
        (1, f"{prose(300)} {ITEMS[3][1].upper()}\n{prose(50)}"),
        (2, f"{prose(20)} {' '.join(edited)} {prose(20)}"),
        (3, " ".join(ITEMS[5][1].split()[:8]) + " " + prose(50)),
        (4, f"so WHAT is\ttwo {ITEMS[7][1]}"),
        (5, None), (6, ""), (7, prose(30000) + " " + ITEMS[8][1]), (None, ITEMS[9][1]), (1, ITEMS[3][1]),
    ]


def test_passages_are_found_and_clean_documents_stay(spark):
    docs = spark.createDataFrame([(*r, 1) for r in rows()], "doc_id bigint, text string, item_id int")
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    found = sorted(((r.doc_id, r.item_id) for r in benchmark_leaks(docs, items).collect()), key=str)
    assert found == sorted([(1, 3), (1, 3), (2, 4), (4, 30), (4, 7), (7, 8), (None, 9)], key=str)
    kept = without_benchmark(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 5, 6]


def test_index_finds_every_fingerprint_within_the_radius():
    index = BenchmarkIndex(ITEMS)
    make = np.random.default_rng(1)
    for k in range(300):
        bits = np.unpackbits(index.prints[k % len(index.prints)])
        bits[make.choice(64, make.integers(0, 30), replace=False)] ^= 1
        probe = np.packbits(bits)
        apart = np.unpackbits(index.prints ^ probe, axis=1).sum(axis=1)
        assert sorted(index.within_radius(probe)) == list(np.flatnonzero(apart <= RADIUS))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    assert benchmark_leaks(none, items).count() == 0
    docs = spark.createDataFrame([(1, "a b c")], "doc_id bigint, text string")
    assert benchmark_leaks(docs, items.limit(0)).count() == 0
    assert without_benchmark(docs, items.limit(0)).count() == 1
