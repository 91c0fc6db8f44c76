"""Words, word sequences and their 64-bit keys for whole Arrow batches of text.

Everything here works on the UTF-8 bytes of many texts at once with NumPy, so a
task spends its time in vector operations and not in a Python loop over words. A
word is a maximal run of bytes other than the six ASCII white-space characters.
Keys depend on the bytes alone: they are equal in every process and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18  # texts handled together, unless one alone is longer; arrays for them take some 50 times as much

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
PUNCTUATION = np.ones(256, dtype=bool)  # all ASCII but letters and digits
PUNCTUATION[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def random_words(seed: int, size: int) -> np.ndarray:
    """``size`` fixed odd 64-bit constants."""
    return np.random.default_rng(seed).integers(0, 1 << 64, size=size, dtype=np.uint64) | np.uint64(1)


_EXACT = random_words(11, 256)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_PLACES = random_words(12, 64)
_powers = {_BASE: np.ones(1, dtype=np.uint64), _BASE_INVERSE: np.ones(1, dtype=np.uint64)}


def _power(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64."""
    if len(_powers[base]) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table, dtype=np.uint64)
    return _powers[base][:size]


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole key."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


class Slice(NamedTuple):
    """Some consecutive texts of a batch: their bytes, and where each begins and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """One entry per word: row within the slice, byte range, key."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a column of texts into slices of about ``limit`` bytes; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, at, data = texts.buffers()
    at = np.frombuffer(at, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(at, at[row] + limit, side="right")) - 1)
        yield Slice(row, data[at[row] : at[last]], at[row : last + 1] - at[row])
        row = last


def split_words(
    part: Slice, fold_case: bool = True, gaps: np.ndarray = _SPACE, cuts: np.ndarray | None = None
) -> Words:
    """The words of a slice; with ``fold_case``, A-Z and a-z give equal keys.

    ``gaps`` says for each byte value whether it separates words, ``cuts`` for each byte of
    the slice whether a word is cut before it.
    """
    data, offsets = part.data, part.offsets
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none, none.astype(np.uint64))
    inside = ~gaps[data]
    fresh = np.zeros(len(data) + 1, dtype=bool)
    fresh[offsets] = True
    if cuts is not None:
        fresh[:-1] |= cuts
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | fresh[1:-1]
    ends[:-1] &= ~inside[1:] | fresh[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_FOLDED if fold_case else _EXACT)[data] * _power(_BASE, len(data)), out=total[1:])
    key = mix((total[end] - total[start]) * _power(_BASE_INVERSE, len(data))[start])
    return Words(np.searchsorted(offsets, start, side="right") - 1, start, end, key)


def run_keys(key: np.ndarray, length: int) -> np.ndarray:
    """A key for each run of ``length`` consecutive entries, by its first position."""
    count = max(0, len(key) - length + 1)
    total = np.zeros(count, dtype=np.uint64)
    for place in range(length if count else 0):
        total += key[place : place + count] * _PLACES[place]
    return mix(total)


class Shingles(NamedTuple):
    """Keys of all shingles of a slice, by row; rows without words have none."""

    row: np.ndarray
    key: np.ndarray


def shingles(words: Words, length: int) -> Shingles:
    """Runs of ``length`` words; a text with fewer words gives its whole sequence."""
    if not len(words.row):
        return Shingles(words.row, words.key)
    keys = run_keys(words.key, length)
    whole = words.row[: len(keys)] == words.row[length - 1 :] if len(keys) else np.zeros(0, dtype=bool)
    first = np.flatnonzero(np.r_[True, words.row[1:] != words.row[:-1]])
    counts = np.diff(np.r_[first, len(words.row)])
    place = np.arange(len(words.row)) - np.repeat(first, counts)
    short = np.repeat(counts < length, counts)
    if short.any():
        row, at = words.row[short], place[short]
        start = np.flatnonzero(at == 0)
        keys_short = mix(np.add.reduceat(words.key[short] * _PLACES[at], start) + np.uint64(length))
        rows = np.r_[words.row[: len(keys)][whole], row[start]]
        keys = np.r_[keys[whole], keys_short]
        order = np.argsort(rows, kind="stable")
        return Shingles(rows[order], keys[order])
    return Shingles(words.row[: len(keys)][whole], keys[whole])


def distinct(found: Shingles) -> Shingles:
    """Each row's shingles sorted, without repeats."""
    if not len(found.row):
        return found
    key = found.key.copy()
    edges = np.r_[np.flatnonzero(np.r_[True, found.row[1:] != found.row[:-1]]), len(key)]
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        key[start:end].sort()
    new = np.r_[True, (key[1:] != key[:-1]) | (found.row[1:] != found.row[:-1])]
    return Shingles(found.row[new], key[new])


def ragged(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The indices start[0], start[0]+1, .. (count[0] of them), then those of start[1], and so on."""
    total = np.cumsum(count)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(start - total + count, count)
