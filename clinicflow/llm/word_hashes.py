"""Words and word windows of many texts at once, as 64-bit hashes in numpy arrays.

Texts are read straight from Arrow's string buffers.  A word is a run of bytes
other than space and the control characters 9 to 13; ASCII letters can be
lower-cased first.  A word's hash is a polynomial over its bytes modulo 2**64,
taken from running sums, so that no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are taken together up to about this many bytes; a longer text comes alone.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[32, 9, 10, 11, 12, 13]] = True
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order is random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_MIXERS[0])
    values = (values ^ (values >> np.uint64(27))) * np.uint64(_MIXERS[1])
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


@dataclass
class Texts:
    """Some texts with their words; word ``i`` of text ``t`` is at ``first[t] + i``."""

    rows: slice
    data: np.ndarray  # the texts' bytes, one after another
    offsets: np.ndarray  # where each text begins, and the end
    first: np.ndarray  # index of each text's first word, and the number of words
    starts: np.ndarray  # byte positions of the words
    ends: np.ndarray
    hashes: np.ndarray


def read_texts(column: pa.Array, lower: bool = False) -> Iterator[Texts]:
    """Cut a string column into slices of bounded size and find their words.

    A null counts as an empty text.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    begin = 0
    while begin < len(column):
        end = int(np.searchsorted(offsets, offsets[begin] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, begin + 1), len(column))
        own = offsets[begin : end + 1]
        yield _words(slice(begin, end), data[own[0] : own[-1]], own - own[0], lower)
        begin = end


def _words(rows: slice, data: np.ndarray, offsets: np.ndarray, lower: bool) -> Texts:
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACES[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    letters = (_LOWER if lower else _SAME)[data].astype(np.uint64) + np.uint64(1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(letters * _powers(_BASE, len(data)), dtype=np.uint64, out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts]
    return Texts(rows, data, offsets, np.searchsorted(starts, offsets), starts, ends, mix(hashes))


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all windows of ``length`` words; a shorter text is one window, an empty one has none."""
    count = min(length, len(hashes))
    if not count:
        return hashes
    out = np.full(len(hashes) - count + 1, count, dtype=np.uint64)
    for i in range(count):
        out = mix(out * np.uint64(_BASE) + hashes[i : len(hashes) - count + 1 + i])
    return out
