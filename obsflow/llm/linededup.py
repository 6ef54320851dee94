"""Drop lines that repeat earlier ones, with edits allowed.

Two lines are near when a few insertions, deletions and replacements of
characters turn one into the other: one in twenty characters, and at most
``max_edits``, so that a long line with a changed word is still a repeat.

Lines are dealt into classes by length, each with its number of edits. A line is
cut into one segment more than that; near lines have an unchanged one in common,
displaced by no more than the edits on either side of it. Each line is listed
under its own segments and looks for those of others. It looks for many, and
hardly any exist: a bit for each hash of a segment tells so before anything is
shuffled. Lines that meet under a key are verified: many pairs at once are
followed along the diagonals of their distance tables. Of every group of near
lines, the first in the corpus stays.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.shingles import mix64, span_hashes
from obsflow.operators.search import connected_components
from obsflow.session import saved, ship_library

MAX_EDITS = 16  # about the longest word
EDIT_EVERY = 20  # characters of a line for each edit; one edit is always allowed
LEAST_LENGTH = 16  # shorter lines must be equal: an edit changes too much of them
BLOCK_ROWS = 500
BUCKET_LINES = 20_000  # lines for each bucket of keys
LETTERS = 32
FILTER_BITS = 1 << 29  # 64 MB: bits of the segment filter that are sent to the workers at a time
FILTER_RANGES = 4  # times that this happens at most
_SLICE_BITS = 1 << 22  # bits set by one task
_CHUNK = 1 << 20  # characters hashed at a time
_STEP = 64  # characters compared at a time
PAIRS = 1024  # pairs of lines measured at a time
CELLS = 1 << 24  # cells of their distance tables
MEETINGS = 1 << 18  # pairs of lines looked at a time, of which few are measured

_CLASSES = [LEAST_LENGTH]  # least length of each class
while _CLASSES[-1] < 2**31:
    _CLASSES.append(_CLASSES[-1] * 5 // 4)


def _edits(least: int, max_edits: int) -> int:
    return max(1, min(max_edits, least // EDIT_EVERY))


def allowed_edits(length: int, max_edits: int = MAX_EDITS) -> int:
    """Edits between near lines of which the shorter has this length."""
    return _edits(_CLASSES[bisect_right(_CLASSES, length) - 1], max_edits)


def _all_allowed_edits(lengths: np.ndarray, max_edits: int) -> np.ndarray:
    """``allowed_edits`` for each length."""
    return np.array([_edits(least, max_edits) for least in _CLASSES])[np.searchsorted(_CLASSES, lengths, side="right") - 1]


@lru_cache(maxsize=None)
def _substrings(least: int, max_edits: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where a line near one of the class has the class's segments: their width,
    and for each substring its place, whether that counts from the line's end,
    the segment's number, and whether it is displaced.

    Take the first segment that has no more edits up to its end than segments
    before it. It is unchanged, with at most ``i`` edits before it and
    ``edits - i`` after it. Segments of the first half are placed from the line's
    start and the others from its end, where the fewer edits displace them.
    """
    edits = _edits(least, max_edits)
    width, rows = least // (edits + 1), []
    for i in range(edits + 1):
        moves, late = min(i, edits - i), 2 * i > edits
        place = -(edits + 1 - i) * width if late else i * width
        rows += [(place + move, late, i, move != 0) for move in range(-moves, moves + 1)]
    places, late, numbers, moved = np.array(rows, dtype=np.int64).T
    return width, places, late, numbers, moved


def _chunks(texts: list[str]) -> Iterator[tuple[int, int]]:
    start = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text) > _CHUNK:
            yield start, k
            start, size = k, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def _keys(texts: list[str], max_edits: int, displaced: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of the lines, and each key's line by number: their own segments, which
    are even, and the substrings that could be a segment of a near line, which
    are odd and left out unless ``displaced``."""
    for first, last in _chunks(texts):
        part = texts[first:last]
        hashes = span_hashes(np.frombuffer("".join(part).encode("utf-32-le", "surrogatepass"), dtype="<u4"))
        sizes = np.fromiter(map(len, part), dtype=np.int64, count=len(part))
        starts = np.cumsum(sizes) - sizes
        at = np.searchsorted(_CLASSES, sizes, side="right") - 1
        for c in np.unique(np.maximum(np.r_[at, at - 1], 0)).tolist():
            least, longer = _CLASSES[c], _CLASSES[c + 1]
            lines = np.flatnonzero((at == c) | (at == c + 1) & (sizes - _edits(least, max_edits) < longer))
            width, places, late, numbers, moved = _substrings(least, max_edits)
            if not displaced:
                places, late, numbers, moved = (x[moved == 0] for x in (places, late, numbers, moved))
            begin = places + late * sizes[lines, None]
            inside = (begin >= 0) & (begin + width <= sizes[lines, None])
            line, which = np.nonzero(inside)
            begin = begin[inside] + starts[lines[line]]
            name = mix64((least * 64 + numbers).astype(np.uint64))[which]
            yield mix64(hashes(begin, begin + width) ^ name) & ~np.uint64(1) | moved[which].astype(np.uint64), first + lines[line]


def line_keys(line: str, max_edits: int = MAX_EDITS) -> set[int]:
    """Keys of one line; near lines have one in common, but for its last bit."""
    return {key for keys, _ in _keys([line], max_edits) for key in keys.tolist()}


def _trimmed(a: str, b: str) -> tuple[str, str]:
    """The shorter and the longer string, without most of their common start and end."""
    if len(a) > len(b):
        a, b = b, a
    start, end, more = 0, len(a), len(b) - len(a)
    while start < end and a[start : start + _STEP] == b[start : start + _STEP]:
        start += _STEP
    while end - _STEP > start and a[end - _STEP : end] == b[end + more - _STEP : end + more]:
        end -= _STEP
    return a[start:end], b[start : end + more]


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether the edit distance is at most ``most``. Bit vectors hold the
    differences between neighbouring cells of the distance table, for the
    2 * most + 1 diagonals about the main one."""
    a, b = _trimmed(a, b)
    if len(b) - len(a) > most:
        return False
    if len(b) <= most:
        return True
    width = 2 * most + 1
    full, last = (1 << width) - 1, 1 << (width - 1)
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i + most
    # In column j, bit r stands for row j - most + r. The distance is followed
    # down the lowest diagonal to the last row, and then along that row.
    up, down, distance = full << most & full, 0, min(most, len(a))
    for j, c in enumerate(b, 1):
        equal = places.get(c, 0) >> j - 1 & full
        diagonal = (((equal & up) + up ^ up) | equal | down) & full
        right, left = down | ~(diagonal | up) & full, diagonal & up
        if j + most <= len(a):
            distance += not diagonal & last
            if distance > 2 * most + len(b) - len(a):
                return False  # the last row can't make up for it
        else:
            row = len(a) - j + most
            distance += (right >> row & 1) - (left >> row & 1)
        up, down = left | ~(diagonal >> 1 | right) & full, diagonal >> 1 & right
    return distance <= most


def _columns(codes: np.ndarray, sizes: np.ndarray, before: np.ndarray, height: int, fill: int) -> np.ndarray:
    """One text a column, after so many places that are filled."""
    out = np.full((len(sizes), height), fill, dtype=codes.dtype)
    starts = np.arange(len(sizes)) * height + before
    out.reshape(-1)[np.arange(len(codes)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)] = codes
    return np.ascontiguousarray(out.T)


def _within_runs(texts_a: list[str], texts_b: list[str], most: np.ndarray) -> np.ndarray:
    """What ``within_edits`` says of many pairs. The first text of a pair is the
    shorter one, by ``most`` characters at most.

    With each further edit, every diagonal of a pair's distance table is followed
    as far as the texts are equal on it. Only ``most`` + 1 diagonals matter: from
    others the way back to the last one takes too many edits.
    """
    rows, columns = (np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) for texts in (texts_a, texts_b))
    pairs, band, height = len(most), int(most.max()) + 1, int(rows.max())
    first = (most - columns + rows) // 2  # the diagonal that begins at the start of both texts
    codes = np.frombuffer("".join([*texts_a, *texts_b]).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    if codes.max() < 254:  # a byte is enough for them and two fillings
        codes = codes.astype(np.uint8)
    fill = np.iinfo(codes.dtype).max
    a = _columns(codes[: rows.sum()], rows, np.zeros_like(most), height, fill)
    b = _columns(codes[rows.sum() :], columns, first, max(height + band, int((first + columns).max())), fill - 1)
    # How many characters are equal from each row on, 255 at most. The rows before
    # the texts are for diagonals that no edits have led to yet.
    ahead = band + 1
    runs = np.zeros((ahead + height + 1, band, pairs), dtype=np.uint8)
    for i in range(height - 1, -1, -1):
        equal, after, run = (a[i] == b[i : i + band]).view(np.uint8), runs[ahead + i + 1], runs[ahead + i]
        np.add(after, equal, out=run)
        np.maximum(run, after, out=run)  # 255 and one more is 0
        np.multiply(run, equal, out=run)
    runs, down = runs.reshape(-1), band * pairs
    # Places in the table: a row further is ``down``, a diagonal further ``pairs``.
    pair, top = np.arange(pairs), np.arange(down).reshape(band, pairs)
    ends, last = top + (ahead + rows) * down, first + columns - rows
    reached = top.copy()
    reached[first, pair] += ahead * down
    near = np.zeros(pairs, dtype=bool)
    for edits in range(band):
        if edits:
            further = reached + down
            np.maximum(further[:-1], reached[1:] + (down - pairs), out=further[:-1])
            np.maximum(further[1:], reached[:-1] + pairs, out=further[1:])
            reached = np.minimum(further, ends)
        run = runs[reached]
        reached += run.astype(np.int64) * down
        on = np.flatnonzero(run == 255)
        while len(on):
            run = runs[reached.reshape(-1)[on]]
            reached.reshape(-1)[on] += run.astype(np.int64) * down
            on = on[run == 255]
        near |= (reached[last, pair] == ends[last, pair]) & (edits <= most)
        if near.all():
            break
    return near


def all_within_edits(texts_a: list[str], texts_b: list[str], most: np.ndarray) -> np.ndarray:
    """``within_edits`` for each pair of texts."""
    near, rest = np.zeros(len(most), dtype=bool), []
    for i, (a, b, edits) in enumerate(zip(texts_a, texts_b, most.tolist())):
        if abs(len(a) - len(b)) > edits:
            continue
        a, b = _trimmed(a, b)
        if len(b) <= edits:
            near[i] = True
        elif len(b) * (edits + 1) > CELLS:
            near[i] = within_edits(a, b, edits)
        else:
            rest.append((len(b), i, a, b))
    rest.sort()
    start = 0
    while start < len(rest):  # so many at a time that their tables stay small
        end = min(len(rest), start + PAIRS)
        while end - start > 1 and (end - start) * rest[end - 1][0] * (int(most.max()) + 1) > CELLS:
            end = start + (end - start) // 2
        _, which, a, b = zip(*rest[start:end])
        near[list(which)] = _within_runs(a, b, most[list(which)])
        start = end
    return near


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that is not blank, with its document and position, and named
    by a 64-bit hash."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("position", "text"))
    return rows.filter("trim(text) != ''").withColumn("line", F.xxhash64("text"))


def _letters(texts: pd.Series) -> np.ndarray:
    """How often each text has the letters of each of 32 groups. An edit changes
    two of the counts by one at most."""
    texts, counts = texts.tolist(), [np.empty((0, LETTERS), dtype=np.int32)]
    for first, last in _chunks(texts):
        part = texts[first:last]
        codes = np.frombuffer("".join(part).encode("utf-32-le", "surrogatepass"), dtype="<u4") % LETTERS
        cells = np.repeat(np.arange(len(part)) * LETTERS, np.fromiter(map(len, part), dtype=np.int64, count=len(part))) + codes
        counts.append(np.bincount(cells, minlength=len(part) * LETTERS).reshape(-1, LETTERS).astype(np.int32))
    return np.concatenate(counts)


def _near(max_edits: int):
    def verify(batches):
        for batch in batches:
            most = _all_allowed_edits(np.minimum(batch["text_a"].str.len(), batch["text_b"].str.len()), max_edits)
            alike = np.abs(_letters(batch["text_a"]) - _letters(batch["text_b"])).sum(axis=1) <= 2 * most
            batch = batch[alike]
            yield batch.loc[all_within_edits(batch["text_a"].tolist(), batch["text_b"].tolist(), most[alike]), ["src", "dst"]]

    return verify


def _near_in_blocks(max_edits: int):
    """Links between lines of a block that are in different groups so far, for
    any number of blocks. A block paired with itself has all of its rows on both
    sides."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["key", "low", "high", "side", "size"])
        block, side = rows[["key", "low", "high"]].to_numpy(), rows["side"].to_numpy()
        _, first, number = np.unique(rows["line"], return_index=True, return_inverse=True)
        lines, sizes, texts = (rows[name].to_numpy()[first] for name in ("line", "size", "text"))
        counts = _letters(pd.Series(texts))  # a line is here for each of its keys
        names, group = np.unique(rows["label"].to_numpy()[first], return_inverse=True)
        joined = np.arange(len(names))  # the group that each group is part of by now
        found, measured = [], np.empty(0, dtype=np.int64)

        def root(x):
            while joined[x] != x:
                x = joined[x]
            return x

        # A row's partners are the rows before it in a block paired with itself, or
        # those of the block's other side, as far as their sizes are near enough.
        part = 2 * (np.cumsum(np.r_[True, (block[1:] != block[:-1]).any(axis=1)]) - 1) + (side > 0)
        place, size = part * 2**32 + sizes[number], sizes[number]
        most, other = _all_allowed_edits(size, max_edits), (part + (side < 0)) * 2**32
        begin = np.searchsorted(place, other + size - most)
        end = np.where(side == 0, np.arange(len(rows)), np.searchsorted(place, other + size + most, side="right"))
        partners = np.where(side > 0, 0, np.maximum(end - begin, 0))
        total = np.cumsum(partners)
        for rank in range(0, int(total[-1]), MEETINGS):
            at = np.arange(rank, min(rank + MEETINGS, int(total[-1])))
            row = np.searchsorted(total, at, side="right")
            i, k = number[row], number[begin[row] + at - total[row] + partners[row]]
            apart = joined[group[i]] != joined[group[k]]
            pairs = np.unique(np.minimum(i, k)[apart] * len(lines) + np.maximum(i, k)[apart])
            pairs = pairs[~np.isin(pairs, measured)]
            i, k = pairs // len(lines), pairs % len(lines)
            alike = np.abs(counts[i] - counts[k]).sum(axis=1) <= 2 * _all_allowed_edits(np.minimum(sizes[i], sizes[k]), max_edits)
            i, k, measured = i[alike], k[alike], np.concatenate([measured, pairs[alike]])
            while len(i):
                x, y = i[:PAIRS], k[:PAIRS]
                near = all_within_edits(texts[x].tolist(), texts[y].tolist(), _all_allowed_edits(np.minimum(sizes[x], sizes[y]), max_edits))
                for a, b in zip(x[near], y[near]):
                    one, two = root(group[a]), root(group[b])
                    if one != two:
                        joined[one] = two
                        found.append((lines[a], lines[b]))
                while (joined[joined] != joined).any():
                    joined = joined[joined]
                i, k = i[PAIRS:], k[PAIRS:]
                apart = joined[group[i]] != joined[group[k]]
                i, k = i[apart], k[apart]
        return pd.DataFrame(found, columns=["src", "dst"], dtype="int64")

    return compare


def _by_slice(spots: np.ndarray, slice_bits: int) -> pd.DataFrame:
    """Bits of a filter to set, packed by slice."""
    number = (spots // np.uint64(slice_bits)).astype(np.uint16)
    order = np.argsort(number, kind="stable")
    slices, starts = np.unique(number[order], return_index=True)
    places = np.split((spots[order] % np.uint64(slice_bits)).astype(np.uint32), starts[1:]) if len(spots) else []
    return pd.DataFrame({"slice": slices.astype(np.int64), "packed": [p.tobytes() for p in places]})


def _segment_places(max_edits: int, spots: int, slice_bits: int):
    """The bits of the filter that the lines' segments set, packed by slice."""

    def pack(batches):
        for batch in batches:
            found = [keys for keys, _ in _keys(batch["text"].drop_duplicates().tolist(), max_edits, displaced=False)]
            if found:
                yield _by_slice(np.concatenate(found) >> np.uint64(1) & np.uint64(spots - 1), slice_bits)

    return pack


def _line_places(spots: int, slice_bits: int):
    """The bits of a filter that the names of lines in pairs set, packed by slice."""

    def pack(batches):
        for batch in batches:
            yield _by_slice(np.unique(batch[["src", "dst"]].to_numpy()).view(np.uint64) & np.uint64(spots - 1), slice_bits)

    return pack


def _filter_slice(slice_bits: int):
    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(slice_bits, dtype=bool)
        for packed in rows["packed"]:
            bits[np.frombuffer(packed, dtype=np.uint32)] = True
        return pd.DataFrame({"slice": rows["slice"].iloc[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    return fill


def _filter(places: DataFrame, slice_bits: int, name: str) -> DataFrame:
    return saved(places.groupBy("slice").applyInPandas(_filter_slice(slice_bits), "slice bigint, bits binary"), name)


def _sent_bits(slices: DataFrame, first: int, spots: int, slice_bits: int):
    """So many bits of a filter, from ``first`` on, sent to the workers."""
    bits = bytearray(spots // 8)
    for row in slices.filter(F.col("slice").between(first // slice_bits, (first + spots) // slice_bits - 1)).toLocalIterator():
        at = (row.slice * slice_bits - first) // 8
        bits[at : at + slice_bits // 8] = row.bits
    return slices.sparkSession.sparkContext.broadcast(bytes(bits))


def _packed_keys(max_edits: int, buckets: int, spots: int, first: int, segments):
    """Keys that are a segment of some line, and the lines that have them, packed
    by bucket. ``segments`` holds the filter's bits from ``first`` on."""

    def pack(batches):
        bits = np.frombuffer(segments.value, dtype=np.uint8)
        for batch in batches:
            batch = batch.drop_duplicates("line")
            names, found = batch["line"].to_numpy().view(np.uint64), []
            for keys, line in _keys(batch["text"].tolist(), max_edits):
                spot = (keys >> np.uint64(1) & np.uint64(spots - 1)).view(np.int64) - first
                here = np.flatnonzero((spot >= 0) & (spot < 8 * len(bits)))
                here = here[bits[spot[here] >> 3] >> (spot[here] & 7).astype(np.uint8) & 1 == 1]
                found.append(np.stack([keys[here], names[line[here]]], axis=1))
            if found:
                rows = np.concatenate(found)
                bucket = (rows[:, 0] >> np.uint64(32)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                numbers, starts = np.unique(bucket[order], return_index=True)
                yield pd.DataFrame({"bucket": numbers.astype(np.int32), "packed": [part.tobytes() for part in np.split(rows[order], starts[1:])] if len(numbers) else []})

    return pack


def _meetings(bucket: pd.DataFrame) -> pd.DataFrame:
    """Lines that share a key which is a segment of one of them, the hub. Of
    several, it is the one with the least name, so that a family of near lines
    has few hubs. The key is null if it joins two lines only."""
    keys, lines = np.frombuffer(b"".join(bucket["packed"]), dtype=np.uint64).reshape(-1, 2).T
    order = np.argsort(keys)
    keys, lines = keys[order], lines[order].view(np.int64)
    whole = keys >> np.uint64(1)
    starts = np.flatnonzero(np.r_[True, whole[1:] != whole[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    used = (sizes > 1) & (keys[starts] & np.uint64(1) == 0)
    rows = np.repeat(used, sizes)
    keys, lines, sizes = keys[rows], lines[rows], sizes[used]
    owners = np.where(keys & np.uint64(1) == 0, lines, np.iinfo(np.int64).max)
    hubs = np.minimum.reduceat(owners, np.cumsum(sizes) - sizes) if len(sizes) else owners
    met = pd.DataFrame({"key": (keys >> np.uint64(1)).view(np.int64), "hub": np.repeat(hubs, sizes), "line": lines}).drop_duplicates()
    members = met.groupby("key")["line"].transform("size")
    pairs = met[(members == 2) & (met["hub"] != met["line"])].drop_duplicates(["hub", "line"])
    return pd.concat([met[members > 2].astype({"key": "Int64"}), pairs.assign(key=pd.array([None] * len(pairs), dtype="Int64"))])


def _all_meetings(long: DataFrame, sizes: DataFrame, max_edits: int) -> tuple[DataFrame, int]:
    """Lines that share keys, as ``_meetings`` gives them, and the number of
    buckets that the keys were dealt to.

    The filter has 16 to 32 bits for each segment. If that is more than
    ``FILTER_BITS``, keys are taken range by range, each with its part of it.
    After ``FILTER_RANGES`` it stops growing: a fuller filter lets more keys
    pass, but never holds one back that is a segment.
    """
    segments = F.least(F.lit(max_edits), F.col("size") / EDIT_EVERY) + 1
    rows, total = sizes.filter(F.col("size") >= LEAST_LENGTH).agg(F.count(F.lit(1)), F.coalesce(F.sum(segments), F.lit(0))).first()
    buckets = rows // BUCKET_LINES + 1
    slice_bits = min(_SLICE_BITS, FILTER_BITS)
    spots = min(max(_SLICE_BITS, 1 << int(16 * total).bit_length()), FILTER_BITS * FILTER_RANGES)
    places = long.select("text").mapInPandas(_segment_places(max_edits, spots, slice_bits), "slice bigint, packed binary")
    slices = _filter(places, slice_bits, "line-segments")
    met = []
    for first in range(0, spots, FILTER_BITS):
        sent = _sent_bits(slices, first, min(FILTER_BITS, spots), slice_bits)
        packed = long.select("line", "text").mapInPandas(_packed_keys(max_edits, buckets, spots, first, sent), "bucket int, packed binary")
        met.append(saved(packed.groupBy("bucket").applyInPandas(_meetings, "key bigint, hub bigint, line bigint"), "line-meetings"))
        sent.unpersist()
    return reduce(DataFrame.unionByName, met), buckets


def _texts(long: DataFrame, pairs: DataFrame) -> DataFrame:
    """The lines in pairs with their texts. A filter of their names, with 16 to 32
    bits for each, passes over nearly all others before anything is shuffled."""
    slice_bits = min(_SLICE_BITS, FILTER_BITS)
    spots = min(max(slice_bits, 1 << int(32 * pairs.count()).bit_length()), FILTER_BITS)
    slices = _filter(pairs.mapInPandas(_line_places(spots, slice_bits), "slice bigint, packed binary"), slice_bits, "line-names")
    sent = _sent_bits(slices, 0, spots, slice_bits)

    @F.pandas_udf("boolean")
    def listed(lines: pd.Series) -> pd.Series:
        spot = (lines.to_numpy().view(np.uint64) & np.uint64(spots - 1)).view(np.int64)
        return pd.Series(np.frombuffer(sent.value, dtype=np.uint8)[spot >> 3] >> (spot & 7).astype(np.uint8) & 1 == 1)

    used = pairs.select(F.col("src").alias("line")).unionByName(pairs.select(F.col("dst").alias("line"))).distinct()
    texts = saved(long.select("line", "text").filter(listed("line")).dropDuplicates(["line"]).join(used, "line", "left_semi"), "line-texts")
    sent.unpersist()
    return texts


def near_lines(lines: DataFrame, max_edits: int = MAX_EDITS, block_rows: int = BLOCK_ROWS, *, sizes: DataFrame | None = None) -> DataFrame:
    """Groups of near lines: ``v``, a line's name, and ``label``, the least name
    in its group. Lines without a near one are not listed. ``sizes`` has the
    lines' lengths, ``size``, if they are stored already.

    Every line is first compared with one line for each of its keys, so a large
    family of near lines costs no more than its size. Only keys whose lines are
    then still in different groups are searched pair by pair, in blocks.
    """
    long = lines.filter(F.length("text") >= LEAST_LENGTH)
    ship_library(lines.sparkSession)
    if sizes is None:
        sizes = lines.select(F.length("text").alias("size"))
    met, buckets = _all_meetings(long, sizes, max_edits)
    shared = met.filter("key is not null").select("key", "line")
    pairs = saved(met.filter("line != hub").select(F.col("hub").alias("src"), F.col("line").alias("dst")).distinct(), "line-pairs")
    texts = _texts(long, pairs)

    near = (
        pairs.join(texts.select(F.col("line").alias("src"), F.col("text").alias("text_a")), "src")
        .join(texts.select(F.col("line").alias("dst"), F.col("text").alias("text_b")), "dst")
        .select("src", "dst", "text_a", "text_b")
        .mapInPandas(_near(max_edits), "src bigint, dst bigint")
    )
    links = saved(near, "line-links")
    labels = connected_components(links).withColumnRenamed("v", "line")

    apart = shared.join(labels, "line", "left").withColumn("label", F.coalesce("label", "line"))
    open_keys = (
        apart.groupBy("key")
        .agg(
            F.min("label").alias("least"), F.max("label").alias("most"), F.bit_xor(F.xxhash64("line")).alias("who"),
            F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("parts"),
        )
        .filter("least != most")
        .groupBy("who", "parts")  # keys with the same lines say the same
        .agg(F.min("key").alias("key"), F.min("least").alias("least"))
        .select("key", "parts", "least")
    )
    own = F.pmod(F.xxhash64("line"), F.col("parts")).cast("int")
    blocks = (
        apart.join(open_keys, "key")
        .join(texts, "line")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            "key", "line", "label", "text", F.length("text").alias("size"),
            F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
            F.signum(F.col("own") - F.col("other")).cast("int").alias("side"),
            F.when(F.col("parts") == 1, F.pmod(F.xxhash64("least"), F.lit(8 * buckets))).alias("together"),
        )
    )
    task = F.coalesce("together", F.xxhash64("key", "low", "high"))  # small keys share a task, so that lines with many common keys are compared once
    more = blocks.groupBy(task.alias("task")).applyInPandas(_near_in_blocks(max_edits), "src bigint, dst bigint")
    return connected_components(saved(links.unionByName(more), "all-line-links"))


def repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Per document: ``doc_id``, ``n_lines``, ``n_repeated`` and ``repeated``,
    the positions (from 0) of lines that repeat one earlier in the corpus, by
    document id and position; and ``version``, a hash of the text.

    Blank lines never count as repeated. A null text has no lines. Equal rows
    count as one document and get the same result; rows with equal ids and
    different texts are told apart by their text, and null ids come first.
    Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    lines = _lines(docs)
    places = saved(lines.select("doc_id", "version", "position", "line", F.length("text").alias("size")), "line-places")
    labels = near_lines(lines, max_edits, sizes=places).withColumnRenamed("v", "line")
    named = places.join(labels, "line", "left").select(F.coalesce("label", "line").alias("group"), F.struct("doc_id", "version", "position").alias("place"))
    first = named.groupBy("group").agg(F.min("place").alias("first"), F.max("place").alias("last")).filter("first != last")
    again = (
        named.join(first.select("group", "first"), "group")
        .filter("place != first")
        .select("place.*")
        .distinct()
        .groupBy("doc_id", "version")
        .agg(F.sort_array(F.collect_list("position")).alias("repeated"))
    )
    every = docs.select("doc_id", F.xxhash64("text").alias("version"), F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    same = every.doc_id.eqNullSafe(again.doc_id) & (every.version == again.version)
    return every.join(again, same, "left").select(
        every.doc_id,
        F.greatest("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("repeated"), F.lit(0)).cast("bigint").alias("n_repeated"),
        F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated"),
        every.version,
    )


def without_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """The documents with all their columns, and repeated lines taken out of
    their texts. A document whose lines all repeat keeps an empty text."""
    found = repeated_lines(docs, max_edits).filter("n_repeated > 0").select(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"), F.col("repeated").alias("_repeated")).distinct()
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))  # packed, so that its columns may have any names
    same = rows.doc_id.eqNullSafe(found["_doc"]) & (F.xxhash64(rows.text) == found["_version"])
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_repeated", i)), "\n")
    text = F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(kept)
    return rows.join(found, same, "left").select(F.col("row").withField("text", text).alias("row")).select("row.*")
