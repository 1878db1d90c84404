"""Words of Arrow text columns as 64-bit hashes, computed for whole batches.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; ``A`` to ``Z`` count as lower case unless asked
otherwise.  All work is numpy on the column's UTF-8 buffer, so no Python object is made per word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
STEP = 1 << 20
SLICE = 2 << 20     # bytes of text worked on at a time, where arrays several times that size are made of it
BASE = 0x9E3779B97F4A7C15

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each row; null is empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def row_slices(column: pa.Array, size: int = SLICE) -> list[tuple[int, int]]:
    """Neighbouring rows in slices of about ``size`` bytes, at least one row each."""
    ends = text_bytes(column)[1][1:]
    cuts, at = [0], 0
    while at < len(ends):
        before = int(ends[at - 1]) if at else 0
        at = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        cuts.append(at)
    return list(zip(cuts, cuts[1:]))


def count_per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of set flags in each row, without a running total over all bytes."""
    counts, filled = np.zeros(len(offsets) - 1, np.int64), offsets[1:] > offsets[:-1]
    if filled.any():
        counts[filled] = np.add.reduceat(flags, offsets[:-1][filled], dtype=np.int64)
    return counts


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.full(n, r % 2**64, np.uint64)) for r in (BASE, pow(BASE, -1, 2**64)))


def _pieces(data: np.ndarray, in_word: np.ndarray):
    """Cut the buffer into pieces of about STEP bytes that end between words."""
    a = 0
    while a < len(data):
        z = min(a + STEP, len(data))
        while z < len(data):
            gaps = np.flatnonzero(~in_word[data[a:z]])
            if len(gaps):
                z = a + int(gaps[-1]) + 1
                break
            z = min(z + STEP, len(data))
        yield a, z
        a = z


def word_places(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True,
                between: bytes = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and last byte of every word in the texts that begin at ``offsets``.

    Words are what stands between the ASCII characters ``between``.
    """
    in_word = np.ones(256, bool)
    in_word[list(between)] = False
    as_read = _LOWER if fold_case else np.arange(256, dtype=np.uint8)
    starts, ends, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for a, z in _pieces(data, in_word):
        inside = in_word[data[a:z]]
        edge = np.zeros(z - a + 1, bool)  # a row begins here
        edge[offsets[np.searchsorted(offsets, a):np.searchsorted(offsets, z)] - a] = True
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | edge[1:-1]
        last[:-1] &= ~inside[1:] | edge[1:-1]
        s, e = np.flatnonzero(first), np.flatnonzero(last)
        up, down = _powers(max(STEP, -(-(z - a) // STEP) * STEP))
        total = np.cumsum((as_read[data[a:z]].astype(np.uint64) + np.uint64(1)) * up[:z - a])
        before = np.where(s > 0, total[s - 1], np.uint64(0)) if len(s) else total[:0]
        hashes.append(mix((total[e] - before) * down[s]))
        starts.append(s + a)
        ends.append(e + a)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends)


def words(column: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the column, and the index of each row's first word.

    The second array has one entry more than the column has rows.
    """
    data, offsets = text_bytes(column)
    hashes, starts, _ = word_places(data, offsets, fold_case)
    return hashes, np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring words."""
    n = max(0, len(hashes) - width + 1)
    out = np.full(n, width, np.uint64)
    for i in range(width):
        out = mix(out * np.uint64(BASE) + hashes[i:i + n])
    return out


def shingle_sets(column: pa.Array, width: int):
    """Sorted distinct shingle hashes of each row.

    A row with fewer words than ``width`` has one shingle, its whole sequence;
    a row without words has none.
    """
    for start, end in row_slices(column):
        hashes, first = words(column.slice(start, end - start))
        all_windows = windows(hashes, width)
        for a, z in zip(first[:-1].tolist(), first[1:].tolist()):
            if z - a >= width:
                yield np.unique(all_windows[a:z - width + 1])
            else:
                yield windows(hashes[a:z], z - a) if z > a else hashes[:0]
