"""Repeated lines against a comparison of all pairs of lines."""

import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from obsflow.llm import linededup
from obsflow.llm.linededup import LEAST_LENGTH, MAX_EDITS, allowed_edits, line_keys, near_lines, repeated_lines, within_edits, without_repeated_lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def edited(rnd, text, edits, letters="ab"):
    out = list(text)
    for _ in range(edits):
        k, what = rnd.randint(0, len(out)), rnd.random()
        if what < 0.4 or k == len(out):
            out.insert(k, rnd.choice(letters))
        elif what < 0.7:
            del out[k]
        else:
            out[k] = rnd.choice(letters)
    return "".join(out)


def test_distance_and_keys():
    rnd = random.Random(1)
    for _ in range(5000):
        a = "".join(rnd.choices("ab", k=rnd.randint(0, 30)))
        b, most = edited(rnd, a, rnd.randint(0, 4)), rnd.randint(1, 3)
        near = distance(a, b) <= most
        assert within_edits(a, b, most) == near
        shorter = min(len(a), len(b))
        if shorter >= LEAST_LENGTH and distance(a, b) <= allowed_edits(shorter):
            assert {k >> 1 for k in line_keys(a)} & {k >> 1 for k in line_keys(b)}


def test_near_lines_share_a_segment():
    rnd, met = random.Random(3), 0
    for _ in range(3000):
        a = "".join(rnd.choices("abcdefgh", k=rnd.randint(LEAST_LENGTH, 420)))
        b = edited(rnd, a, rnd.randint(1, allowed_edits(len(a))))
        shorter = min(len(a), len(b))
        if shorter >= LEAST_LENGTH and within_edits(a, b, allowed_edits(shorter)):
            met += 1
            for x, y in ((a, b), (b, a)):
                assert {k for k in line_keys(x) if k % 2 == 0} & {k & ~1 for k in line_keys(y)}
    assert met > 2500


def test_long_lines_with_a_changed_word_repeat(spark):
    rnd = random.Random(6)
    words = ["".join(rnd.choices("abcdefghij", k=rnd.randint(3, 8))) for _ in range(100)]
    rows = []
    for d, length in enumerate((30, 60, 100)):
        line = rnd.choices(words, k=length)
        rows += [(2 * d, " ".join(line)), (2 * d + 1, " ".join([*line[:17], "zzzzzzzz", *line[18:]]))]
    got = {r.doc_id: r.repeated for r in repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {d: [0] * (d % 2) for d, _ in rows}


def brute_force(rows):
    places = sorted({(d is not None, d or 0, i, line) for d, t in rows for i, line in enumerate((t or "").split("\n")) if line.strip(" ")})
    names = sorted({p[3] for p in places})
    group = {n: n for n in names}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            shorter = min(len(a), len(b))
            if shorter >= LEAST_LENGTH and abs(len(a) - len(b)) <= MAX_EDITS and root(a) != root(b) and distance(a, b) <= allowed_edits(shorter):
                group[root(a)] = root(b)
    seen, repeated = set(), {}
    for _, doc, i, line in places:
        if root(line) in seen:
            repeated.setdefault(doc, []).append(i)
        seen.add(root(line))
    return repeated


@pytest.mark.parametrize("block_rows, filter_bits", [(500, linededup.FILTER_BITS), (3, 1 << 10)])
def test_repeated_lines_equal_brute_force(spark, block_rows, filter_bits, monkeypatch):
    monkeypatch.setattr(near_lines, "__defaults__", (MAX_EDITS, block_rows))
    monkeypatch.setattr(linededup, "FILTER_BITS", filter_bits)  # the small filter is full, and in several ranges
    rnd = random.Random(4)
    stock = ["".join(rnd.choices("abcdé ", k=rnd.randint(3, 40))) for _ in range(12)]
    stock += ["".join(rnd.choices("abcdé ", k=rnd.randint(40, 130))) for _ in range(6)]
    rows = [(d, "\n".join(edited(rnd, rnd.choice(stock), rnd.randint(0, 4)) for _ in range(rnd.randint(1, 8)))) for d in range(1, 50)]
    rows += [(50, None), (51, ""), (52, "\n\n"), (53, rows[3][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, line int")
    want = brute_force(rows)
    got = {r.doc_id: r.repeated for r in repeated_lines(docs).collect()}
    assert got == {d: want.get(d, []) for d, _ in rows}
    texts = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert texts[50] is None and texts[53] == "" and texts[52] == "\n\n"
    assert texts[1] == "\n".join(x for i, x in enumerate(rows[0][1].split("\n")) if i not in want.get(1, []))


def test_odd_and_empty_rows(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).withColumn("line", F.lit(0))
    assert repeated_lines(docs).count() == docs.count()
    cut = without_repeated_lines(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    assert repeated_lines(docs.limit(0)).count() == 0


def test_many_pairs_measured_at_once_agree_with_one_at_a_time():
    rng = np.random.default_rng(5)
    texts_a, texts_b, most = [], [], []
    for _ in range(3000):
        a = "".join(rng.choice(list("abcdé😀"), rng.integers(0, 90)))
        b = list(a)
        for _ in range(rng.integers(0, 24)):
            place = int(rng.integers(0, len(b) + 1))
            b[place : place + int(rng.integers(0, 2))] = list("xa")[: int(rng.integers(0, 2))]
        texts_a.append(a)
        texts_b.append("".join(b))
        most.append(int(rng.choice([1, 2, 5, 16, 31, 40])))
    expected = [linededup.within_edits(*pair) for pair in zip(texts_a, texts_b, most)]
    assert linededup.all_within_edits(texts_a, texts_b, np.array(most)).tolist() == expected
    assert 500 < sum(expected) < 2900


def test_a_line_with_many_keys_is_counted_once(monkeypatch):
    counted, letters = [], linededup._letters
    monkeypatch.setattr(linededup, "_letters", lambda texts: counted.extend(texts) or letters(texts))
    texts = ["the first line of a long text", "the first lime of a long text", "something else that is as long"]
    rows = [(key, 0, 0, 0, line, line, len(text), text) for key in range(20) for line, text in enumerate(texts)]
    found = linededup._near_in_blocks(16)(pd.DataFrame(rows, columns=["key", "low", "high", "side", "line", "label", "size", "text"]))
    assert sorted(counted) == sorted(texts)
    assert [sorted(link) for link in found.to_numpy().tolist()] == [[0, 1]]


def test_long_lines_measured_at_once_agree_with_one_at_a_time():
    rnd, pairs = random.Random(7), []
    for _ in range(400):
        a = "".join(rnd.choices("abcdefgh", k=rnd.randint(300, 900)))
        pairs.append((a, edited(rnd, a, rnd.randint(0, 24)), rnd.choice([15, 16])))
    expected = [within_edits(*pair) for pair in pairs]
    texts_a, texts_b, most = zip(*pairs)
    assert linededup.all_within_edits(texts_a, texts_b, np.array(most)).tolist() == expected
    assert 100 < sum(expected) < 350


def test_lines_with_the_same_keys_have_one_hub():
    lines = [[5, 3, 9], [9, 5, 3], [3, 9, 5], [9, 3, 5]]
    rows = np.array([(2 * key, line) for key, names in enumerate(lines, 1) for line in names], dtype=np.uint64)
    met = linededup._meetings(pd.DataFrame({"packed": [rows.tobytes()]}))
    assert len(met) == 12 and set(met["hub"]) == {3}


def test_only_lines_in_pairs_are_passed_on_with_their_texts(spark):
    long = spark.range(2000).selectExpr("xxhash64(id) as line", "concat('a line of the text ', id) as text")
    names = [r.line for r in long.limit(4).collect()]
    pairs = spark.createDataFrame([(names[0], names[1]), (names[0], names[3])], "src bigint, dst bigint")
    found = linededup._texts(long.unionByName(long), pairs).collect()
    assert sorted(r.line for r in found) == sorted([names[0], names[1], names[3]])
