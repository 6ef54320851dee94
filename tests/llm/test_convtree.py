"""The tree of shared beginnings against one built from plain dictionaries."""

import hashlib
import os
import random
import re
import zlib

import pytest

from obsflow.llm.convtree import conversation_tree

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node int, words int"


def plain_tree(rows):
    def order(turn):
        number, role, text = turn
        return number is not None, number or 0, hashlib.md5(f"{len(role)}:{role}{text}".encode()).hexdigest()

    turns = {}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn, role or "", text or ""))
    turns = {conv: [t[1:] for t in sorted(found, key=order)] for conv, found in turns.items()}
    members, ends = {}, {}
    for conv, own in turns.items():
        h = zlib.crc32(str(conv).encode()) % 4
        path = tuple(turns.get(conv - conv % 20, [])[:h] + own[h:])
        ends.setdefault(path, []).append(conv)
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    children, leaves, saved = ({node: 0 for node in members} for _ in range(3))
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        words = len(re.findall("[^\x20\x09-\x0d]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(convs) - 1) * words
            leaves[node[:depth]] += children[node] == 0
    return sorted(
        (
            len(node), min(convs), min(members[node[:-1]]) if node else -1, len(convs), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


def found_tree(conversations, **options):
    return sorted(
        (r.depth, r.conv_id, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
        for r in conversation_tree(conversations, **options).collect()
    )


def made_up_turns():
    """Invented chats with common openings, whole copies, a very long one, and
    missing turns, roles and texts."""
    rnd = random.Random(3)
    rows = []
    for conv in list(range(0, 130)) + [9_000, 12_345_678_901]:
        seed = rnd.choice([1, 2, conv])
        for turn in range(rnd.choice([1, 2, 3, 6])):
            rows.append((conv, turn, rnd.choice(["user", "user", None]), f"turn {turn} of {seed}\n" * (turn % 3), 1, 2))
    rows += [(7, None, "user", "before all others", 1, 2), (8, 1, "user", "again", 1, 2), (8, 1, "user", "again", 1, 2), (None, 0, "user", "nobody's", 1, 2)]
    rows += [(41, turn, "user", f"long {turn}", 1, 2) for turn in range(700)] + [(61, turn, "user", f"long {turn}", 1, 2) for turn in range(600)]
    return rows


@pytest.mark.parametrize("trie_turns", [200_000, 9])
def test_tree_equals_plain_tree(spark, trie_turns):
    rows = made_up_turns()
    assert found_tree(spark.createDataFrame(rows, SCHEMA), trie_turns=trie_turns) == plain_tree(rows)


def test_odd_rows(spark, odd):
    conversations = spark.read.parquet(os.path.join(odd, "conversations.parquet"))
    assert found_tree(conversations, trie_turns=50) == plain_tree(map(tuple, conversations.select("conv_id", "turn", "role", "text").collect()))


def test_no_conversations(spark):
    assert found_tree(spark.createDataFrame([], SCHEMA)) == []
