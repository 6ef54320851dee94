"""Drawing documents like a target against a plain version of the same scores."""

import hashlib
import math
import random
import re
import zlib

import pytest

from obsflow.llm import resampling
from obsflow.llm.resampling import BUCKETS, draw_like_target, feature_buckets, value_at

SCHEMA = "doc_id bigint, text string, score int, bucket int"


def plain_features(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % BUCKETS for run in runs]


def plain_draw(docs, target, percent):
    found = {doc: plain_features(text) for doc, text in docs}
    s, t = [0] * BUCKETS, [0] * BUCKETS
    for counts, texts in ((s, [f for _, f in found.values()]), (t, [plain_features(x)[1] for x in target])):
        for bucket in (b for features in texts for b in features):
            counts[bucket] += 1
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + BUCKETS) / ((s[b] + 1) * (sum(t) + BUCKETS)))) for b in range(BUCKETS)]
    rows = {}
    for doc, (_, features) in found.items():
        weight = sum(gain[b] for b in features)
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        rows[doc] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((doc for doc in rows if found[doc][0] >= 20), key=lambda doc: (-rows[doc][2], doc))
    for rank, doc in enumerate(able[: percent * len(able) // 100], 1):
        rows[doc][3] = rank
    return {doc: tuple(row) for doc, row in rows.items()}


@pytest.mark.parametrize("percent", [5, 60, 100])
def test_draw_equals_plain_version(spark, percent):
    rnd = random.Random(1)
    word = lambda: "".join(rnd.choices("abÉ1", k=3))
    docs = [(doc, " ".join(word() for _ in range(rnd.choice([3, 19, 20, 60])))) for doc in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "one"), (1003, "ONE-two"), (2**40, " - ".join(["long"] * 90_000)), (-5, "x " * 25)]
    target = ["abÉ a1b " * 20, None, "long long"]
    got = draw_like_target(
        spark.createDataFrame([(doc, text, 1, 2) for doc, text in docs], SCHEMA),
        spark.createDataFrame([(text, 3) for text in target], "text string, n int"),
        percent,
    )
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got.collect()} == plain_draw(docs, target, percent)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(doc, "same words " * 12, 1, 2) for doc in [3] * 50 + [None] * 50], SCHEMA)
    got = draw_like_target(docs, spark.createDataFrame([], "text string"), 10).collect()
    assert len(got) == 100
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4, 5]
    assert all(r.score is None and r["rank"] is None for r in got if r.doc_id is None)


def test_empty_table(spark):
    assert draw_like_target(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "text string")).count() == 0


def test_pieces_of_a_long_text_lose_no_feature(monkeypatch):
    text = " ".join(f"w{i % 7}" for i in range(50))
    for piece in (1, 2, 3, 50, 64):
        monkeypatch.setattr(resampling, "_PIECE", piece)
        parts = list(feature_buckets(text))
        assert sum(words for words, _ in parts) == 50
        assert sorted(b for _, buckets in parts for b in buckets) == sorted(plain_features(text)[1])


def test_value_at_each_place(spark):
    values = [-(2**50), -3, -3, 0, 7, 7, 7, 2**60]
    rows = spark.createDataFrame([(v,) for v in values], "v bigint")
    for place in range(1, len(values) + 1):
        wanted = sorted(values, reverse=True)[place - 1]
        assert value_at(rows, "v", place) == (wanted, sum(v > wanted for v in values))
