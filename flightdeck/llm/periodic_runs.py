"""Periodic runs in texts: stretches of words that repeat a block at least three times.

A run is a stretch of consecutive words with smallest period ``p`` (words ``p`` apart are the
same) that is at least ``LEAST_REPEATS`` periods and ``LEAST_WORDS`` words long and that no
neighbouring word extends. Words are runs of characters other than space and 0x09-0x0D.

Runs are found with string synchronising sets. At each dyadic scale ``t`` a hash of ``t`` words
selects positions by their next ``2t`` words alone, so the copies of a repeated block are selected
at the same places. Two selected positions with equal contexts propose their distance as a period,
which is then extended word by word in both directions. Stretches with a period of at most ``t/3``
have no selected positions; such periods are known from the smaller scales, and those below
``DIRECT`` words are found by comparing the text with itself shifted.

Every text is handled whole and in one task; nothing is shuffled. Null, empty and blank texts have
no words and no runs. Equal rows get equal results. Other columns of the input can be kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flightdeck.llm.words import mix, slices

LEAST_REPEATS = 3
LEAST_WORDS = 24
#: Periods below this many words are found directly; three times the smallest scale.
DIRECT = 12

_STEP = np.uint64(0xD6E8FEB86659FD93)
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


class Run(NamedTuple):
    start: int
    length: int
    period: int


def _has_shorter_period(words: np.ndarray, run: Run) -> bool:
    """Whether a divisor of the run's period is one too (no other smaller period is possible)."""
    block = words[run.start:run.start + run.period]
    rest, factor = run.period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            shift = run.period // factor
            if np.array_equal(block[shift:], block[:-shift]):
                return True
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return False


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """Number of leading places at which two arrays of one length agree."""
    begin, size = 0, 64
    while begin < len(left):
        differ = left[begin:begin + size] != right[begin:begin + size]
        if differ.any():
            return begin + int(differ.argmax())
        begin, size = begin + size, size * 2
    return len(left)


def _extended(words: np.ndarray, place: int, period: int) -> Run:
    """The longest stretch around ``place`` that keeps ``period``."""
    ahead = _agreeing(words[place:len(words) - period], words[place + period:])
    behind = _agreeing(words[:place][::-1], words[period:place + period][::-1])
    return Run(place - behind, behind + ahead + period, period)


def _short_periods(words: np.ndarray) -> Iterator[Run]:
    for period in range(1, min(DIRECT, len(words))):
        same = np.concatenate([[False], words[:-period] == words[period:], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        starts, lengths = edges[::2], edges[1::2] - edges[::2] + period
        for k in np.flatnonzero(lengths >= LEAST_REPEATS * period):
            yield Run(int(starts[k]), int(lengths[k]), period)


def _synchronising(hashes: np.ndarray, scale: int, runs: list[Run]) -> np.ndarray:
    """Selected positions: the hash of their next ``scale`` words, or of the ``scale`` words after
    those, is the least of all that start in between. Windows with a period of at most a third of
    the scale don't take part."""
    hashes = hashes.copy()
    for start, length, period in runs:
        if 3 * period <= scale <= length:
            hashes[start:start + length - scale + 1] = _NEVER
    least, width = hashes, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    first, last = hashes[:-scale], hashes[scale:]
    least = np.minimum(least[:len(first)], last)
    return np.flatnonzero((least != _NEVER) & ((least == first) | (least == last)))


def _proposals(places: np.ndarray, contexts: np.ndarray, scale: int) -> list[tuple[int, int]]:
    """(period, place) of selected positions with equal contexts between 3 and 6 scales apart.
    Equal contexts are more than a third of a scale apart, so few lie within that reach."""
    order = np.argsort(contexts, kind="stable")
    places, contexts = places[order], contexts[order]
    found, ahead = [], 1
    while ahead < len(places):
        apart = places[ahead:] - places[:-ahead]
        near = (contexts[ahead:] == contexts[:-ahead]) & (apart < 6 * scale)
        if not near.any():
            break
        hit = np.flatnonzero(near & (apart >= 3 * scale))
        found += zip(apart[hit].tolist(), places[hit].tolist())
        ahead += 1
    return sorted(found)


def periodic_runs(words: np.ndarray) -> list[Run]:
    """All runs of a sequence of word numbers, by start, then period."""
    runs = [run for run in _short_periods(words) if not _has_shorter_period(words, run)]
    scale, hashes = 1, mix(words.astype(np.uint64))
    while 3 * LEAST_REPEATS * scale <= len(words):
        if 3 * scale >= DIRECT:
            places = _synchronising(hashes, scale, runs)
            contexts = hashes[places] * _STEP + hashes[places + scale]
            seen_period, seen_end = 0, 0
            for period, place in _proposals(places, contexts, scale):
                if period == seen_period and place + period < seen_end:
                    continue
                run = _extended(words, place, period)
                seen_period, seen_end = period, run.start + run.length
                if run.length >= LEAST_REPEATS * period and not _has_shorter_period(words, run):
                    runs.append(run)
        hashes = mix(hashes[:-scale] * _STEP + hashes[scale:])
        scale *= 2
    return sorted(run for run in runs if run.length >= LEAST_WORDS)


def _split(texts: list[str | None]) -> list[list[bytes]]:
    # bytes.split() splits at space and 0x09-0x0D only, unlike str.split().
    return [(text or "").encode().split() for text in texts]


def _numbered(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as numbers, each text closed by one that occurs nowhere else, and
    the place of each text's first word. Equal words have equal numbers."""
    sizes = np.array([len(x) for x in words], dtype=np.int64)
    numbers: dict[bytes, int] = {}
    flat = np.array([numbers.setdefault(w, len(numbers)) for x in words for w in x], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    result = np.empty(starts[-1], dtype=np.int64)
    closing = np.zeros(len(result), dtype=bool)
    closing[starts[1:] - 1] = True
    result[~closing] = flat
    result[closing] = np.arange(len(words)) + len(numbers)
    return result, starts


def _collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words outside runs and those of each run's first period, joined by one space."""
    dropped = np.zeros(len(words), dtype=bool)
    for start, length, period in runs:
        dropped[start + period:start + length] = True
    return b" ".join(words[k] for k in np.flatnonzero(~dropped))


def find_runs(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``columns`` of each row (doc_id if not given) with n_words, ``runs`` by start, then period,
    ``strongest`` (the run with the greatest length/period; of equal ones the first; null without
    runs) and ``collapsed_text``, which has each run cut to its first period."""
    columns = columns or ["doc_id"]
    kind = "struct<start: long, length: long, period: long>"
    run_type = pa.struct([(f, pa.int64()) for f in Run._fields])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            words = _split(part.column("text").to_pylist())
            numbers, starts = _numbered(words)
            found: list[list[Run]] = [[] for _ in words]
            runs = periodic_runs(numbers)
            for row, run in zip(np.searchsorted(starts, [r.start for r in runs], side="right") - 1, runs, strict=True):
                found[row].append(run._replace(start=run.start - int(starts[row])))
            strongest = []
            for own in found:
                best = None
                for run in own:
                    if best is None or run.length * best.period > best.length * run.period:
                        best = run
                strongest.append(best and best._asdict())
            texts = [_collapsed(x, own) if own else b" ".join(x) for x, own in zip(words, found, strict=True)]
            yield pa.RecordBatch.from_arrays([
                *(part.column(f"row_{k}") for k in range(len(columns))), pa.array(map(len, words), pa.int64()),
                pa.array([[r._asdict() for r in own] for own in found], pa.list_(run_type)),
                pa.array(strongest, run_type), pa.array(texts, pa.binary()).cast(pa.string())], names=names)

    # Kept columns travel under other names, so one called text or runs does no harm.
    kept = [f"row_{k}" for k in range(len(columns))]
    names = [*kept, "n_words", "runs", "strongest", "collapsed_text"]
    types = [docs.schema[c].dataType.simpleString() for c in columns]
    schema = ", ".join([*(f"{c} {t}" for c, t in zip(kept, types, strict=True)), "n_words long",
                        f"runs array<{kind}>", f"strongest {kind}", "collapsed_text string"])
    source = docs.select("text", *[docs[c].alias(k) for c, k in zip(columns, kept, strict=True)])
    return source.mapInArrow(find, schema).toDF(*columns, *names[len(kept):])
