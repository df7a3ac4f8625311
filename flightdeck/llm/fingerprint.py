"""Fixed-size document fingerprints by one-permutation MinHash.

Every five-word shingle is hashed once: the high bits choose one of ``BINS`` bins, the rest
competes for the bin's minimum. An empty bin copies a filled one found by hashing (bin,
attempt), the same walk for every document, which keeps the estimate unbiased with optimal
variance. Only ``BITS`` low-order bits of each minimum are stored; chance agreement of such
short values is taken out of the similarity estimate.

Null, empty and blank texts have no shingle and get an empty fingerprint: it is like another
empty one (1.0) and unlike any other (0.0). Texts of fewer than five words count as one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from flightdeck.llm.words import mix, shingles, slices, word_hashes

SHINGLE_WORDS = 5
BINS = 512
BITS = 4

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def _densify(minima: np.ndarray) -> None:
    """Fill every empty bin of each row from one of the row's own filled bins."""
    filled = minima != _EMPTY
    counts = filled.sum(axis=1)
    single = np.flatnonzero(counts == 1)
    minima[single] = minima[single].min(axis=1, keepdims=True)
    row, empty = np.nonzero(~filled & (counts > 1)[:, None])
    attempt = 0
    while len(row):
        attempt += 1
        walk = mix(np.arange(BINS, dtype=np.uint64) + np.uint64(attempt * BINS)) % np.uint64(BINS)
        source = walk[empty].astype(np.int64)
        found = filled[row, source]
        minima[row[found], empty[found]] = minima[row[found], source[found]]
        row, empty = row[~found], empty[~found]


def sketch(column: pa.Array) -> list[bytes]:
    """The packed fingerprint of each text of a column."""
    found = shingles(word_hashes(column), SHINGLE_WORDS)
    values, rows = found.hashes, found.rows
    counts = np.diff(rows)
    minima = np.full((len(counts), BINS), _EMPTY, dtype=np.uint64)
    slot = np.repeat(np.arange(len(counts)), counts) * BINS + (values % np.uint64(BINS)).astype(np.int64)
    np.minimum.at(minima.reshape(-1), slot, values // np.uint64(BINS))
    _densify(minima)
    low = (mix(minima) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    packed = low[:, 0::2] << BITS | low[:, 1::2]
    return [packed[k].tobytes() if counts[k] else b"" for k in range(len(counts))]


def with_fingerprints(docs: DataFrame, columns: dict[str, str],
                      compared: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """``docs`` without the text columns named by the keys of ``columns``, each replaced by its
    binary fingerprint under the name given as value. ``compared`` adds the similarity of pairs
    of these fingerprints. Other columns pass unchanged, but for those that bear a new name."""
    compared = compared or {}
    added = [*columns.values(), *compared]
    kept = [c for c in docs.columns if c not in columns and c not in added]
    schema = T.StructType([docs.schema[c] for c in kept]
                          + [T.StructField(name, T.BinaryType()) for name in columns.values()]
                          + [T.StructField(name, T.DoubleType()) for name in compared])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, next(iter(columns))):
                prints = {name: sketch(part.column(c)) for c, name in columns.items()}
                likeness = [[similarity(*pair) for pair in zip(prints[a], prints[b], strict=True)]
                            for a, b in compared.values()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in kept] + [pa.array(x, pa.binary()) for x in prints.values()]
                    + [pa.array(x, pa.float64()) for x in likeness], names=[*kept, *added])

    return docs.select(*kept, *columns).mapInArrow(run, schema)


def similarity(left: bytes, right: bytes) -> float:
    """Estimated Jaccard similarity of the shingle sets behind two fingerprints."""
    if not left or not right:
        return float(not left and not right)
    differ = np.frombuffer(left, np.uint8) ^ np.frombuffer(right, np.uint8)
    equal = np.count_nonzero(differ & 15 == 0) + np.count_nonzero(differ >> 4 == 0)
    chance = 1 / (1 << BITS)
    return float(min(max((equal / BINS - chance) / (1 - chance), 0.0), 1.0))
