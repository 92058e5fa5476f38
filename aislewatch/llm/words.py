"""Words of whole Arrow text columns as NumPy arrays, for tasks that read every word of a corpus.

A word is a maximal run of bytes other than the six ASCII white-space characters (space and
0x09 to 0x0D). Texts are taken in slices of about a megabyte, cut between rows, so a task's
memory depends on the slice and on the longest single text, not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


class TextSlice(NamedTuple):
    """Rows ``first`` to ``first + rows`` of a column: their bytes, and where each row starts."""

    first: int
    rows: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of one slice: byte starts and ends, and per row the index of its first word."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Slices of a string column; a null text is an empty one, a longer text is one slice."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextSlice(first, last - first, raw[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def find_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Byte positions of the words of consecutive texts."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, np.zeros(len(bounds), dtype=np.int64))
    inside = ~_SPACE[data]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    begins[cuts] = inside[cuts]
    stops[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds))


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = pow(int(_BASE), -1, 2**64)
        _powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, _BASE)]), dtype=np.uint64)
        _inverses = np.cumprod(
            np.concatenate([np.ones(1, np.uint64), np.full(size - 1, inverse, np.uint64)]), dtype=np.uint64
        )
    return _powers[:n], _inverses[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    powers, inverses = _tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """One 64-bit hash per word; equal words have equal hashes in every task."""
    return _range_hashes(_BYTE_VALUES[data], words.starts, words.ends)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` consecutive words that start at each word, while enough follow."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    at = np.arange(n)
    return _range_hashes(hashes, at, at + size)


def ngrams_within_rows(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """N-gram hashes that lie in one text, and the index of the word where each starts."""
    grams = ngram_hashes(hashes, size)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    at = np.flatnonzero(row[: len(grams)] == row[size - 1 :]) if len(grams) else np.zeros(0, np.int64)
    return grams[at], at


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + size - 1`` of every range, in a row."""
    total = int(sizes.sum())
    ends = np.cumsum(sizes)
    return np.arange(total) + np.repeat(starts - (ends - sizes), sizes)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data).astype(np.uint8)
