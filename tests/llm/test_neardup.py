"""Near-copy groups against a brute-force comparison of all pairs."""

import os
import random

import numpy as np
import pandas as pd
import pytest

from obsflow.llm import neardup
from obsflow.llm.neardup import near_copy_groups


def shingles(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ").replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {d: shingles(t) for d, t in rows}
    parent = {d: d for d in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {d: (len(sets[d]), root(d)) for d in ids}


def made_up_rows():
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choices("abcdeé", k=4))
    rows, shared = [], [word() for _ in range(40)]
    for family in range(12):
        base = [word() for _ in range(rnd.choice([3, 6, 30, 200]))] + (shared if family % 2 else [])
        for _ in range(12):
            own = list(base)
            for _ in range(rnd.randrange(4)):
                own[rnd.randrange(len(own))] = word()
            rows.append(" ".join(own).upper() if rnd.random() < 0.2 else " \t".join(own))
    rows += [None, "", "  \n", "one", "ONE", "one two", "x " * 3000, "x " * 2999, "a b c", "A B C"]
    return list(enumerate(rows))


@pytest.mark.parametrize("block_rows", [2000, 3])
def test_groups_equal_brute_force(spark, block_rows):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id bigint, text string, label int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_groups(docs, block_rows).collect()}
    assert got == brute_force(rows)


def test_odd_rows(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    got = near_copy_groups(docs)
    assert got.count() == docs.count()
    assert got.filter("component_id > doc_id").count() == 0


def test_empty_table(spark):
    assert near_copy_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_counts_of_large_sets_are_whole(monkeypatch):
    monkeypatch.setattr(neardup, "shingle_set", lambda text: np.arange(70_000, dtype=np.uint64))  # all in one group
    sketch = next(neardup._sketch([pd.DataFrame({"doc_id": [1], "text": ["any"]})]))
    assert neardup._vectors(sketch["counts"]).sum() == 70_000
