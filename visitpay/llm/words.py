"""Vectorised word splitting and hashing over Arrow text columns.

A word is a run of characters other than space and ``\\x09``-``\\x0D``, unless a caller
names other characters that separate words.  These functions work on the UTF-8 bytes of
many texts at once with numpy, so a word costs a few nanoseconds and no Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Every byte as it stands once A-Z are lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BYTE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 0xC2B2AE3D27D4EB4F


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_SEGMENT = 1 << 18
_UP, _DOWN = _powers(_BASE, _SEGMENT), _powers(_BASE_INVERSE, _SEGMENT)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset at which each text starts (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``limit`` bytes of text; a longer text stands alone."""
    _, at = buffers(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(at, at[start] + limit, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes; spans are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + _SEGMENT, "right")))
        size = int(ends[j - 1] - first)
        if size <= _SEGMENT:
            up, down = _UP, _DOWN
        else:  # one span longer than a segment
            up, down = _powers(_BASE, size), _DOWN
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE[data[first:first + size]] * up[:size], out=sums[1:])
        s, e = starts[i:j] - first, ends[i:j] - first
        out[i:j] = (sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)
        i = j
    return mix(out)


class Words(NamedTuple):
    """The words of several texts, in order."""

    hashes: np.ndarray
    starts: np.ndarray  # byte positions
    ends: np.ndarray
    bounds: np.ndarray  # words of text i are bounds[i]:bounds[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def find_words(data: np.ndarray, at: np.ndarray, separators: np.ndarray = SPACE) -> Words:
    """Words of the texts whose bytes are ``data[at[i]:at[i + 1]]``."""
    space = separators[data]
    before = np.empty(len(data) + 1, bool)
    before[0] = True
    before[1:] = space
    before[at] = True  # a word never runs on from one text into the next
    starts = np.flatnonzero(~space & before[:-1])
    ends = np.flatnonzero(~space & (before[1:] | np.append(space[1:], True))) + 1
    return Words(span_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, at))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``size`` consecutive words of one text, and the first word of each."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    whole, covered = None, 0
    part, length, left = words.hashes, 1, size
    while left:
        if left & 1:
            if whole is None:
                whole = part
            else:
                m = len(part) - covered
                whole = whole[:m] * np.uint64(pow(_STEP, length, 1 << 64)) + part[covered:]
            covered += length
        left >>= 1
        if left:
            part = part[:-length] * np.uint64(pow(_STEP, length, 1 << 64)) + part[length:]
            length *= 2
    last = np.repeat(words.bounds[1:], words.counts)[:n]
    first = np.flatnonzero(np.arange(n) + size <= last)
    return mix(whole[first]), first


def sum_by_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of ``flags[at[i]:at[i + 1]]`` for each text i."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[at])
