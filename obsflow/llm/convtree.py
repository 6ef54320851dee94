"""The tree of shared beginnings of conversations.

A node is a distinct sequence of first turns; conversations that start with it
are its members. Turns that many conversations share need to be computed, or
stored, only once: the tree says where, and how many words that saves.

1. Every turn becomes a 128-bit key of its role and text, with its number of
   words; texts are not needed after that. Conversations with the same turns are
   collapsed into one path.
2. The paths are sorted, so each task holds a run of neighbouring paths. Per run
   of bounded size a double-array trie is packed: turns are numbered densely, and
   node ``s`` has its child by turn ``c`` at slot ``BASE[s] + c``, where ``CHECK``
   says ``s``. Following the paths through the arrays gives the nodes' members.
3. Only nodes on the first and last path of a run can also lie in other runs.
   Their partial figures are merged over all runs; sums over subtrees then climb
   from them to their ancestors in steps of 1, 2, 4, ... levels.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.shingles import mix64
from obsflow.session import fresh_path, ship_library

KEY_BYTES = 16
TRIE_TURNS = 200_000  # turns packed into one trie, unless a single path has more
ID_GROUP_BITS = 12  # ids that agree but for so many last bits are joined before they are hashed
SALTS = 32  # copies of shared nodes, so that the children of one need not meet in one task

_NO_IDS = hashlib.sha256(b"").hexdigest()
_NODE = (
    "node binary, parent binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved_tokens bigint, ends_sha256 string, words bigint, shared boolean, jumps array<binary>"
)
_RESULT = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


# --------------------------------------------------------------------------
# Conversations as paths
# --------------------------------------------------------------------------


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``turns`` in order, each a
    key of role and text and the number of words. Null turns come first, null
    roles and texts count as empty, and turns with equal numbers go by key."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    turns = conversations.filter("conv_id is not null").select("conv_id", F.struct("turn", key.alias("key"), words.alias("words")).alias("t"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))


def with_shared_heads(paths: DataFrame, every: int = 20) -> DataFrame:
    """Rebuild each conversation so that it starts like the one whose id is the
    next lower multiple of ``every``: the first h turns of that one, then its own
    after the first h, where h is 0 to 3, by a checksum of the id."""
    h = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4).cast("int")
    head_of = F.col("conv_id") - F.col("conv_id") % every
    heads = paths.filter(F.col("conv_id") % every == 0).select(F.col("conv_id").alias("head_id"), F.slice("turns", 1, 3).alias("head"))
    none = F.slice("turns", 1, 0)
    rebuilt = F.concat(F.coalesce(F.slice("head", F.lit(1), h), none), F.slice("turns", h + 1, F.greatest(F.size("turns"), F.lit(1))))
    return paths.join(heads, head_of == F.col("head_id"), "left").select("conv_id", rebuilt.alias("turns"))


def _merge_equal(batches):
    """One row for each path from rows sorted by path and ids: how many
    conversations take it, the smallest of them, and the hash of all their ids."""
    now, count, least, turns, digest = None, 0, 0, None, None

    def row():
        return now, turns, count, least, digest.hexdigest()

    for batch in batches:
        done = []
        for path, words, n, first, ids in zip(batch["path"], batch["words"], batch["n"], batch["first"], batch["ids"]):
            if path != now or digest is None:
                if digest is not None:
                    done.append(row())
                now, count, least, turns, digest = path, 0, first, words, hashlib.sha256()
            digest.update((("," if count else "") + ids).encode())
            count += n
        yield pd.DataFrame(done, columns=["path", "words", "n_convs", "conv_id", "ends_sha256"])
    if digest is not None:
        yield pd.DataFrame([row()], columns=["path", "words", "n_convs", "conv_id", "ends_sha256"])


def distinct_paths(paths: DataFrame) -> DataFrame:
    """Conversations with the same turns as one row. Ids are first joined in
    groups of neighbours, so a path that very many take is a few rows here."""
    packed = paths.select(
        "conv_id",
        F.unhex(F.array_join(F.col("turns.key"), "")).alias("path"),
        F.col("turns.words").alias("words"),
    )
    return (
        packed.groupBy(F.md5("path").alias("name"), F.shiftright("conv_id", ID_GROUP_BITS).alias("group"))
        .agg(F.sort_array(F.collect_list("conv_id")).alias("ids"), F.first("path").alias("path"), F.first("words").alias("words"))
        .select("name", "path", "words", F.size("ids").alias("n"), F.col("ids")[0].alias("first"), F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
        .repartition("name")
        .sortWithinPartitions("path", "first")
        .select("path", "words", "n", "first", "ids")
        .mapInPandas(_merge_equal, "path binary, words array<int>, n_convs bigint, conv_id bigint, ends_sha256 string")
    )


# --------------------------------------------------------------------------
# Double-array tries
# --------------------------------------------------------------------------


class Trie:
    """A double-array trie over sorted, distinct paths of turn numbers.

    ``base`` and ``check`` are the arrays; slot 0 is the root and ``check`` is -1
    at free slots. ``levels`` lists the nodes' slots by depth, ``reached`` the
    paths that go through them and the slot each is at.
    """

    def __init__(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.base, self.check = np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64)
        self.used = 1
        self.holes = np.empty(0, dtype=np.int64)
        self.levels, self.reached = [np.zeros(1, dtype=np.int64)], [(np.arange(len(starts)), np.zeros(len(starts), dtype=np.int64))]
        self.turn = [np.zeros(1, dtype=np.int64)]
        at = np.zeros(len(starts), dtype=np.int64)
        going = np.flatnonzero(lengths > 0)
        depth = 0
        while len(going):
            code = codes[starts[going] + depth]
            new = np.ones(len(going), dtype=bool)  # sorted paths: a node's paths are neighbours
            new[1:] = (at[going[1:]] != at[going[:-1]]) | (code[1:] != code[:-1])
            slots = self._place(at[going[new]], code[new])
            at[going] = self.follow(at[going], code)
            self.levels.append(slots)
            self.turn.append(code[new])
            self.reached.append((going, at[going]))
            depth += 1
            going = going[lengths[going] > depth]

    def follow(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The child of each node by its turn; -1 where there is none."""
        slots = self.base[nodes] + codes
        inside = (slots > 0) & (slots < self.used)
        return np.where(inside & (self.check[np.where(inside, slots, 0)] == nodes), slots, -1)

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, dtype=np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1)])

    def _place(self, parents: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Find a slot for each child; a parent's children are neighbours here."""
        cuts = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(cuts, append=len(parents))
        slots = np.empty(len(parents), dtype=np.int64)
        for cut, size in zip(cuts[sizes > 1], sizes[sizes > 1]):
            kids = slice(cut, cut + size)
            slots[kids] = self._fit(codes[kids]) + codes[kids]
            self.check[slots[kids]] = parents[cut]
        single = cuts[sizes == 1]
        if len(cuts) > len(single):
            self.holes = np.flatnonzero(self.check[: self.used] < 0)
        filled, self.holes = self.holes[: len(single)], self.holes[len(single) :]
        fresh = len(single) - len(filled)
        self._grow(self.used + fresh)
        slots[single] = np.concatenate([filled, np.arange(self.used, self.used + fresh)])
        self.used += fresh
        self.check[slots[single]] = parents[single]
        self.base[parents[cuts]] = slots[cuts] - codes[cuts]
        return slots

    def _fit(self, codes: np.ndarray) -> int:
        """A base at which all these children find free slots: at one of the first
        holes or of some places all over the arrays, or else behind the last slot."""
        least, most = int(codes.min()), int(codes.max())
        room = self.used - (most - least)
        if room > 0:
            tried = np.concatenate([self.holes[:64], np.arange(0, room, room // 256 + 1)])
            tried = tried[tried < room]
            free = (self.check[tried[:, None] + (codes - least)] < 0).all(axis=1)
            if free.any():
                return int(tried[free.argmax()]) - least
        start = self.used
        self.used += most - least + 1
        self._grow(self.used)
        return start - least


def _dense(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct turns from 0 in the order in which levels of the tree
    first show them, so that siblings mostly have neighbouring numbers; with one
    place of each."""
    _, first, code = np.unique(turns, return_index=True, return_inverse=True)
    depth = np.arange(len(turns)) - np.repeat(starts, lengths)
    seen = np.full(len(first), len(turns), dtype=np.int64)
    place = np.empty(len(turns), dtype=np.int64)
    place[np.argsort(depth, kind="stable")] = np.arange(len(turns))
    np.minimum.at(seen, code, place)
    order = np.argsort(seen, kind="stable")
    number = np.empty(len(first), dtype=np.int64)
    number[order] = np.arange(len(first))
    return number[code], first[order]


def _jumps(path: np.ndarray, names: list[bytes]) -> dict[int, list[bytes]]:
    """For each slot of a path from the root: its ancestors 1, 2, 4, ... levels up."""
    found = {}
    for depth, slot in enumerate(path.tolist()):
        found[slot] = [names[depth - (1 << k)] for k in range(depth.bit_length())]
    return found


def trie_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """All nodes of the tree of some neighbouring paths. Of nodes on the first
    and last path (``shared``) the figures cover only what lies below other nodes."""
    lengths = rows["path"].map(len).to_numpy() // KEY_BYTES
    starts = np.cumsum(lengths) - lengths
    turns = np.frombuffer(b"".join(rows["path"]), dtype=f"S{KEY_BYTES}")
    words = np.concatenate([np.asarray(w, dtype=np.int64) for w in rows["words"]])
    codes, example = _dense(turns, starts, lengths)
    trie = Trie(codes, starts, lengths)
    halves = np.frombuffer(b"".join(rows["path"]), dtype="<u8").reshape(-1, 2)[example]

    size = trie.used
    name = np.zeros((size, 2), dtype=np.uint64)
    depth, own_words, convs, leaves, saved, kids = (np.zeros(size, dtype=np.int64) for _ in range(6))
    least = np.full(size, np.iinfo(np.int64).max)
    copies, ids = rows["n_convs"].to_numpy(), rows["conv_id"].to_numpy()
    for level, (slots, turn, (paths, at)) in enumerate(zip(trie.levels, trie.turn, trie.reached)):
        np.add.at(convs, at, copies[paths])
        np.minimum.at(least, at, ids[paths])
        if level:
            depth[slots], own_words[slots] = level, words[example[turn]]
            above = name[trie.check[slots]]
            name[slots, 0] = mix64(above[:, 0] * np.uint64(3) + halves[turn, 0])
            name[slots, 1] = mix64(above[:, 1] * np.uint64(5) + halves[turn, 1] + name[slots, 0])

    ends = np.full(size, None, dtype=object)
    last = np.zeros(len(rows), dtype=np.int64)
    for paths, at in trie.reached:
        last[paths] = at
    ends[last] = rows["ends_sha256"].to_numpy()

    packed = [bytes(row) for row in name]
    shared = np.zeros(size, dtype=bool)
    jumps = {}
    for end in (0, len(rows) - 1):
        path = np.array([at[np.searchsorted(paths, end)] for paths, at in trie.reached[: lengths[end] + 1]])
        shared[path] = True
        jumps |= _jumps(path, [packed[slot] for slot in path])

    has_child = np.zeros(size, dtype=bool)
    for slots in trie.levels[1:]:
        has_child[trie.check[slots]] = True
    for level in range(len(trie.levels) - 1, -1, -1):
        slots = trie.levels[level]
        own = slots[~shared[slots]]
        leaves[own] += ~has_child[own]
        saved[own] += (convs[own] - 1) * own_words[own]
        if level:
            parent = trie.check[slots]
            np.add.at(leaves, parent[~shared[slots]], leaves[own])
            np.add.at(saved, parent[~shared[slots]], saved[own])
            np.add.at(kids, parent[~shared[slots]], 1)

    nodes = np.concatenate(trie.levels)
    parents = trie.check[nodes]
    return pd.DataFrame({
        "node": [packed[i] for i in nodes], "parent": [None if i == 0 else packed[p] for i, p in zip(nodes, parents)],
        "depth": depth[nodes], "conv_id": least[nodes],
        "parent_conv_id": pd.arrays.IntegerArray(least[parents], shared[parents]),
        "n_convs": convs[nodes], "n_children": kids[nodes], "n_leaves": leaves[nodes], "saved_tokens": saved[nodes],
        "ends_sha256": ends[nodes], "words": own_words[nodes], "shared": shared[nodes], "jumps": [jumps.get(i) for i in nodes.tolist()],
    })


def _tries(most_turns: int):
    def run(batches):
        held, turns = [], 0
        for batch in batches:
            held.append(batch)
            turns += int(batch["path"].map(len).sum()) // KEY_BYTES
            if turns >= most_turns:
                yield trie_nodes(pd.concat(held, ignore_index=True))
                held, turns = [], 0
        if sum(map(len, held)):
            yield trie_nodes(pd.concat(held, ignore_index=True))

    return run


# --------------------------------------------------------------------------
# The whole tree
# --------------------------------------------------------------------------


def _saved(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _merge_shared(nodes: DataFrame) -> DataFrame:
    """One row for each node that several tries may hold, with whole figures."""
    parts = nodes.filter("shared").groupBy("node").agg(
        *(F.first(c).alias(c) for c in ("parent", "depth", "words", "jumps")),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.min("conv_id").alias("conv_id"),
        F.max("ends_sha256").alias("ends_sha256"),
    )
    parts = _saved(parts, "shared-nodes")
    kids = parts.filter("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("more"))
    merged = _saved(
        parts.join(kids, "node", "left")
        .withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
        .withColumn("n_leaves", F.col("n_leaves") + F.when(F.col("n_children") == 0, 1).otherwise(0))
        .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words"))
        .drop("more"),
        "merged-nodes",
    )
    deepest = merged.agg(F.max("depth")).first()[0] or 0
    sums = merged.select("node", "jumps", "n_leaves", "saved_tokens")
    for step in range(deepest.bit_length()):  # each node has the sum of 2^step levels; add those of the nodes 2^step below
        kept = F.struct("node", "jumps", "n_leaves", "saved_tokens")
        sent = F.struct(F.get("jumps", F.lit(step)).alias("node"), F.lit(None).cast("array<binary>").alias("jumps"), "n_leaves", "saved_tokens")
        sums = (
            sums.select(F.inline(F.array(kept, sent)))
            .filter("node is not null")
            .groupBy("node")
            .agg(F.first("jumps", ignorenulls=True).alias("jumps"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
        )
    return merged.drop("n_leaves", "saved_tokens").join(sums.drop("jumps"), "node")


def conversation_tree(conversations: DataFrame, every: int = 20, trie_turns: int = TRIE_TURNS) -> DataFrame:
    """The tree of the rebuilt conversations (see :func:`with_shared_heads`), one
    row per node: ``conv_id``, its smallest member; ``depth``; ``parent_conv_id``,
    that of its parent; ``n_convs``, members; ``n_children``; ``n_leaves``, nodes
    without children in its subtree; ``saved_tokens``, the words that members
    after the first repeat, summed over its subtree; and ``ends_sha256``, the hash
    of the ids of the conversations that end there.

    Null roles and texts count as empty, rows with a null id are left out, and
    repeated rows are turns of their own. Without conversations there is no tree
    and no row. Other columns are ignored. A conversation's turns are one row of
    about 40 bytes a turn.
    """
    ship_library(conversations.sparkSession)
    paths = _saved(distinct_paths(with_shared_heads(conversation_paths(conversations), every)), "conversation-paths")
    nodes = _saved(paths.repartitionByRange("path").sortWithinPartitions("path").mapInPandas(_tries(trie_turns), _NODE), "tree-nodes")
    shared = _saved(_merge_shared(nodes), "upper-nodes")

    columns = ["parent", "parent_conv_id", *(c for c in _RESULT if c != "parent_conv_id")]
    every_node = nodes.filter("not shared").select(columns).unionByName(shared.withColumn("parent_conv_id", F.lit(None).cast("bigint")).select(columns))
    open_parent = F.col("parent_conv_id").isNull() & F.col("parent").isNotNull()
    names = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("known"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    found = (
        every_node.filter(open_parent)
        .withColumn("salt", F.pmod(F.xxhash64("conv_id", "depth"), F.lit(SALTS)).cast("int"))
        .join(names, ["parent", "salt"])
        .withColumn("parent_conv_id", F.col("known"))
    )
    return found.select(*_RESULT).unionByName(every_node.filter(~open_parent).select(*_RESULT)).fillna({"ends_sha256": _NO_IDS})
