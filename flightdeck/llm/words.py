"""Word and shingle hashes of whole Arrow text columns, computed without a Python loop per word.

Words are runs of bytes other than space and the ASCII controls 0x09-0x0D. All hashes are
functions of the words alone, so tasks, runs and machines agree on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; bounds the memory of the intermediate arrays.
SLICE_BYTES = 4 << 20
#: Bytes hashed at once.
PIECE_BYTES = 1 << 18

_ODD = 0x9E3779B97F4A7C15
_ODD_INVERSE = pow(_ODD, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix64 finaliser)."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUE[~_IS_WORD] = 0
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]


def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_POWERS = _powers(_ODD, 2 * PIECE_BYTES)
_INVERSES = _powers(_ODD_INVERSE, 2 * PIECE_BYTES)


class Words(NamedTuple):
    """Hashes of the words of a column; those of row ``r`` are ``hashes[rows[r]:rows[r + 1]]``."""

    hashes: np.ndarray
    rows: np.ndarray
    #: Bytes of each word; only ``word_hashes`` sets them.
    lengths: np.ndarray | None = None

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    offsets = np.frombuffer(offsets, dtype=width)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch cut into runs of whole rows of about ``limit`` bytes of text each."""
    _, offsets = text_bytes(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[begin] + limit, side="right")) - 1
        end = min(max(end, begin + 1), batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end


def word_hashes(column: pa.Array, fold_case: bool = False) -> Words:
    """Hash every word of every row; ``fold_case`` treats A-Z as a-z."""
    data, offsets = text_bytes(column)
    if len(data) == 0:
        return Words(np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64), np.zeros(0, dtype=np.int64))
    inside = _IS_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[edges - 1] = inside[edges - 1]
    rows = np.searchsorted(starts, offsets)
    value = _FOLDED_VALUE if fold_case else _BYTE_VALUE
    hashes = np.empty(len(starts), dtype=np.uint64)
    bounds = np.append(starts, len(data))
    begin = 0
    while begin < len(starts):
        end = int(np.searchsorted(bounds, bounds[begin] + PIECE_BYTES, side="right")) - 1
        end = min(max(end, begin + 1), len(starts))
        low, high = bounds[begin], bounds[end]
        powers, inverses = _POWERS, _INVERSES
        if high - low > len(powers):
            powers, inverses = _powers(_ODD, high - low), _powers(_ODD_INVERSE, high - low)
        at = starts[begin:end] - low
        hashes[begin:end] = np.add.reduceat(value[data[low:high]] * powers[:high - low], at) * inverses[at]
        begin = end
    return Words(mix(hashes), rows, np.flatnonzero(last) + 1 - starts)


def ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of ``size`` consecutive words from each position on, ignoring row ends."""
    count = max(len(hashes) - size + 1, 0)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total *= _STEP
        total += hashes[k:k + count]
    return mix(total)


def shingles(words: Words, size: int) -> Words:
    """Hashes of ``size`` consecutive words within each row, in text order. A row with fewer
    words, but at least one, has a single shingle of all its words."""
    hashes, rows = words.hashes, words.rows
    counts = np.diff(rows)
    values = np.zeros(len(hashes), dtype=np.uint64)
    grams = ngrams(hashes, size)
    values[:len(grams)] = grams
    keep = np.arange(len(hashes)) + size <= np.repeat(rows[1:], counts)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        total = counts[short].astype(np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            total[has] = total[has] * _STEP + hashes[rows[short[has]] + k]
        values[rows[short]] = mix(total)
        keep[rows[short]] = True
    return Words(values[keep], np.concatenate([[0], np.cumsum(keep)])[rows])
