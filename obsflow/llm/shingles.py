"""Word shingles of a text as 64-bit hashes, computed with NumPy.

Words are the runs of characters other than space, tab, newline, vertical tab,
form feed and carriage return, with A-Z lower-cased. A text's shingles are its
runs of five words; a shorter text has one shingle, the whole word sequence,
and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

SHINGLE_WORDS = 5
_SEGMENT = 1 << 20  # bytes hashed at a time, so that a long text needs no more memory

_rng = np.random.Generator(np.random.PCG64(20240517))
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = _rng.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_LENGTH = _rng.integers(1, 2**63, SHINGLE_WORDS + 1, dtype=np.uint64)
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, 1 << 14), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table[:n]


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(codes: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from the starts and ends of runs of the codes to their hashes,
    which takes as long for long runs as for short ones. Only the whole 64 bits
    tell runs apart; scramble them before using a part."""
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _power_table(_BASE, len(codes)), out=total[1:])
    inverse = _power_table(_BASE_INVERSE, len(codes) + 1)
    return lambda starts, ends: (total[ends] - total[starts]) * inverse[starts]


def _segment_words(raw: np.ndarray) -> np.ndarray:
    separator = _SEPARATOR[raw]
    edges = np.flatnonzero(np.diff(separator.view(np.int8), prepend=1, append=1))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[raw] * _power_table(_BASE, len(raw)), out=total[1:])
    value = (total[ends] - total[starts]) * _power_table(_BASE_INVERSE, len(raw))[starts]
    return mix64(value + (ends - starts).astype(np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in order; equal words have equal hashes."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    raw = np.frombuffer(data, dtype=np.uint8)
    if len(raw) <= _SEGMENT:
        return _segment_words(raw)
    parts, at = [], 0
    while at < len(raw):
        end = min(at + _SEGMENT, len(raw))
        while end < len(raw) and not _SEPARATOR[raw[end]]:  # never cut a word
            end += 1
        parts.append(_segment_words(raw[at:end]))
        at = end
    return np.concatenate(parts)


_LETTER = np.zeros(256, dtype=bool)
_LETTER[np.r_[65:91, 97:123, 128:256]] = True


def prefix_hashes(text: str | None, lengths: tuple[int, ...]) -> tuple[np.ndarray, int, int]:
    """Hashes of the first bytes of every word, a run of letters, for each of
    the lengths; with the number of bytes in words and in the text."""
    data = (text or "").lower().encode("utf-8", "surrogatepass")
    found, inside = [], 0
    at = 0
    while at < len(data):
        end = min(at + _SEGMENT, len(data))
        while end < len(data) and _LETTER[data[end]]:
            end += 1
        raw = np.frombuffer(data, dtype=np.uint8, count=end - at, offset=at)
        letter = _LETTER[raw]
        edges = np.flatnonzero(np.diff(letter.view(np.int8), prepend=0, append=0))
        starts, sizes = edges[::2], edges[1::2] - edges[::2]
        inside += int(sizes.sum())
        value = np.zeros(len(starts), dtype=np.uint64)
        for k in range(max(lengths)):
            here = sizes > k
            value[here] += _BYTE[raw[starts[here] + k]] * _power_table(_BASE, k + 1)[k]
            if k + 1 in lengths:
                found.append(mix64(value + np.uint64(k + 1)))
        at = end
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64), inside, len(data)


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in order, repeats included."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    value = np.full(count, _LENGTH[size], dtype=np.uint64)
    for k in range(size):
        value += words[k : k + count] * _PLACE[k]
    return mix64(value)


def shingle_set(text: str | None) -> np.ndarray:
    """The text's distinct shingles, sorted by hash."""
    return np.unique(shingle_hashes(word_hashes(text)))
