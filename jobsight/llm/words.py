"""Words of whole Arrow text columns as numpy hash arrays.

A word is a run of bytes other than space and 0x09-0x0D. All texts of a slice
are hashed together, so the cost per byte is a few vectorised operations, and
slices keep the working memory bounded however many texts a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_BYTES = np.ones(256, dtype=bool)
_WORD_BYTES[[9, 10, 11, 12, 13, 32]] = False
_LETTER_BYTES = _WORD_BYTES.copy()
_LETTER_BYTES[[b for b in range(128) if not chr(b).isalnum()]] = False


class _Powers(dict):
    """Powers by base. They are 8 MB each and every process makes its own, so they never travel with a function."""

    def __reduce__(self):
        return _Powers, ()


_KNOWN_POWERS = _Powers()


class Words(NamedTuple):
    """Words of some texts: text ``i`` has the words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    data: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _powers(length: int, base: int) -> np.ndarray:
    known = _KNOWN_POWERS.get(base)
    if known is None or len(known) < length:
        known = np.full(max(length, _BLOCK), base, dtype=np.uint64)
        known[0] = 1
        _KNOWN_POWERS[base] = np.cumprod(known, out=known)
    return known[:length]


def _span_sums(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Polynomial hash (mod 2**64) of each span of ``values``, wherever it lies."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(len(values), _BASE), out=sums[1:])
    return (sums[stop] - sums[start]) * _powers(len(values) + 1, _INVERSE)[start]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly; each seed gives another order of the same values."""
    out = values ^ np.uint64(seed)
    out = (out ^ (out >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    out = (out ^ (out >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return out ^ (out >> np.uint64(31))


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` values, by its first position."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    at = np.arange(count)
    return mix(_span_sums(hashes, at, at + length), length)


def spans(hashes: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash of each given run of values, its length included."""
    return mix(_span_sums(hashes, start, stop) + (stop - start).astype(np.uint64))


def find_words(texts: pa.Array, letters_only: bool = False) -> Words:
    """Words of all texts; NULL counts as empty. ``letters_only`` splits at ASCII punctuation too."""
    joined = pc.binary_join_element_wise(texts.fill_null(""), pa.scalar("", texts.type), pa.scalar("\n", texts.type))
    kind = np.int64 if pa.types.is_large_string(joined.type) else np.int32
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, dtype=kind)[joined.offset : joined.offset + len(joined) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[1:] = (_LETTER_BYTES if letters_only else _WORD_BYTES)[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, stop = edges[0::2], edges[1::2]
    hashes = np.empty(len(start), dtype=np.uint64)
    cuts = np.unique(np.append(np.searchsorted(start, np.arange(0, len(data), _BLOCK)), len(start)))
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        at = start[low]
        block = data[at : stop[high - 1]].astype(np.uint64) + np.uint64(1)
        hashes[low:high] = spans(block, start[low:high] - at, stop[low:high] - at)
    return Words(hashes, np.searchsorted(start, offsets - offsets[0]), data, start, stop)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts of at most ``limit`` bytes (a longer text stands alone), with their offset."""
    ends = np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0)), dtype=np.int64)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield at, texts.slice(at, end - at)
        at = end
