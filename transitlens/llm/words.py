"""Hashes of the words of whole Arrow text columns, computed with numpy inside tasks.

A column is walked in slices of half a megabyte, so that a task's memory follows
the slice and not the Arrow batch. A single text is never cut: one longer than a
slice is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def byte_class(characters: bytes | None = None, above_ascii: bool = True) -> np.ndarray:
    """Which of the 256 byte values belong to a word."""
    inside = np.zeros(256, bool)
    inside[list(characters or b"")] = True
    inside[128:] = above_ascii
    return inside


#: Letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_class(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
#: Everything but the space and the control characters from tab to carriage return.
NOT_SPACE = ~byte_class(b" \t\n\v\f\r", above_ascii=False)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: One random-looking value for each byte, equal for A-Z and a-z.
_CODES = mix(_LOWER.astype(np.uint64) + np.uint64(1))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the (odd) base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        n = max(n, SLICE_BYTES + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        _powers = tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, b)])) for b in (_BASE, inverse))
    return _powers


@dataclass
class Words:
    """Words of consecutive texts: of text i, those from first[i] to first[i + 1]."""

    row: int  # of the slice's first text in the column
    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray  # byte offsets in data
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray  # of the texts in data


def slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts: row of the first, their UTF-8 bytes, offsets. A null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
    pa.default_memory_pool().release_unused()


def words(column: pa.Array | pa.ChunkedArray, inside: np.ndarray = NOT_SPACE) -> Iterator[Words]:
    """Maximal runs of the bytes `inside` of every text, hashed without regard to the case of A-Z."""
    for row, data, offsets in slices(column):
        flags = np.zeros(len(data) + 1, bool)
        np.take(inside, data, out=flags[:-1])
        # A text's first byte starts a word even if the text before ends in one.
        begins = flags.copy()
        begins[1:] &= ~flags[:-1]
        edges = offsets[:-1][np.diff(offsets) > 0]
        begins[edges] = flags[edges]
        starts = np.flatnonzero(begins)
        stops = flags[:-1] & ~flags[1:]
        stops[edges[1:] - 1] = flags[edges[1:] - 1]
        if len(data):
            stops[-1] = flags[len(data) - 1]
        ends = np.flatnonzero(stops) + 1
        power, inverse = _powers_up_to(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        codes = _CODES[data]
        codes *= power[: len(data)]
        np.cumsum(codes, out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
        yield Words(row, hashes, np.searchsorted(starts, offsets), starts, ends, data, offsets)


def shingles(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of k consecutive words (none if there are fewer)."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out *= _BASE
        out += hashes[i : i + n]
    return mix(out)


def shingle_sets(column: pa.Array | pa.ChunkedArray, k: int, inside: np.ndarray = NOT_SPACE) -> Iterator[np.ndarray]:
    """Each text's sorted distinct k-word shingles; a text of fewer words has its whole sequence as one."""
    for part in words(column, inside):
        all_of_them = shingles(part.hashes, k)
        for a, b in zip(part.first[:-1].tolist(), part.first[1:].tolist()):
            if b - a >= k:
                own = np.sort(all_of_them[a : b - k + 1])
                keep = np.ones(len(own), bool)
                np.not_equal(own[1:], own[:-1], out=keep[1:])
                yield own[keep]
            else:
                yield shingles(part.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)
