"""Removal of long word passages that an earlier document already holds.

Seed and extend. Each run of ``THRESHOLD`` words picks one five-word anchor inside it by
winnowing, a choice that depends on the run's words only, so equal runs pick equal anchors.
Documents meet on their anchors, each bringing digests of the runs around the anchor, i.e. of
every way to extend the seed left and right to the threshold. Runs that an earlier document
shares are joined into maximal repeats, which are cut out of the text.

Anchors start at long words where they can: common phrases of short words then seed nothing.
A passage that many documents share is settled first among the documents of a slice, which
sends one copy of it on, so no anchor gathers all copies of a passage in one task.

"Earlier" means a smaller doc_id. Null ids count as larger than all others and as equal to each
other; rows of one id do not remove from each other. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.words import mix, ngrams, slices, text_bytes, word_hashes

#: Shortest repeat, in words.
THRESHOLD = 13
ANCHOR_WORDS = 5
#: Bytes kept of each run's digest; the anchor's own 8 bytes tell runs apart as well.
DIGEST_BYTES = 5
SEED_SLICE_BYTES = 8 << 20

_SEED_SCHEMA = "anchor long, id long, place long, settled int, runs binary"
_NAMES = ["anchor", "id", "place", "settled", "runs"]


def _stretches(position: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes of the stretches in which ``position`` rises by one without a break."""
    if len(position) == 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    fresh = np.concatenate([[True], (np.diff(position) != 1) | breaks[1:]])
    starts = np.flatnonzero(fresh)
    return starts, np.diff(np.append(starts, len(position)))


def _repeated(digest: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which digests an earlier owner also has; equal digests must come in order of owner."""
    order = np.argsort(digest, kind="stable")
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = digest[order[1:]] != digest[order[:-1]]
    leader = order[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]] if len(order) else order
    found = np.zeros(len(order), dtype=bool)
    found[order] = owner[order] > owner[leader]
    return found


def _seeds(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Anchors of a slice of documents with the digests of their runs, and settled repeats."""
    batch = batch.take(pa.array(np.argsort(batch.column("id").to_numpy(), kind="stable")))
    ids, tags = batch.column("id").to_numpy(), batch.column("tag").to_numpy()
    words = word_hashes(batch.column("text"))
    hashes, rows = words.hashes, words.rows
    count = max(len(hashes) - THRESHOLD + 1, 0)
    row = words.row_of()[:count]
    index = np.arange(count)
    grams = ngrams(hashes, ANCHOR_WORDS)
    rank = np.minimum(words.lengths[:len(grams)], 15).astype(np.uint64) << np.uint64(60) | grams >> np.uint64(4)
    best, anchor = rank[:count].copy(), index.copy()
    for k in range(1, THRESHOLD - ANCHOR_WORDS + 1):
        other = rank[k:k + count]
        better = other >= best
        np.copyto(best, other, where=better)
        np.copyto(anchor, index + k, where=better)
    inside = np.flatnonzero(index + THRESHOLD <= rows[1:][row])
    runs, anchor, row = ngrams(hashes, THRESHOLD)[inside], anchor[inside], row[inside]
    settled = _repeated(runs, ids[row])

    place = (tags[row].astype(np.int64) << 32) + inside - rows[row]
    open_runs = np.flatnonzero(~settled)
    starts, sizes = _stretches(inside[open_runs], np.diff(anchor[open_runs], prepend=-1) != 0)
    lead = open_runs[starts]
    data = np.ascontiguousarray(runs[open_runs].view(np.uint8).reshape(-1, 8)[:, :DIGEST_BYTES])
    offsets = np.append(starts, len(open_runs)) * DIGEST_BYTES
    binary = pa.Array.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
    seeds = [grams[anchor[lead]].view(np.int64), ids[row[lead]], place[lead], np.zeros(len(lead), np.int32)]

    closed = np.flatnonzero(settled)
    starts, sizes = _stretches(inside[closed], np.zeros(len(closed), dtype=bool))
    lead = closed[starts]
    done = [mix(place[lead].view(np.uint64) + mix(ids[row[lead]].view(np.uint64))).view(np.int64), ids[row[lead]],
            place[lead], (sizes + THRESHOLD - 1).astype(np.int32)]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(pair)) for pair in zip(seeds, done, strict=True)]
        + [pa.concat_arrays([binary, pa.array([b""] * len(lead), pa.binary())])], names=_NAMES)


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", SEED_SLICE_BYTES):
            yield _seeds(part)


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among seeds that come ordered by anchor and document. What is known of the last
    anchor's runs is carried into the next batch."""
    known, owners, last = np.zeros(0, np.uint64), np.zeros(0, np.int64), None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        anchor, ids, place, settled = (batch.column(c).to_numpy() for c in _NAMES[:4])
        column = batch.column("runs")
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        runs = np.zeros((len(data) // DIGEST_BYTES, 8), np.uint8)
        runs[:, :DIGEST_BYTES] = data.reshape(-1, DIGEST_BYTES)
        sizes = np.diff(offsets) // DIGEST_BYTES
        row = np.repeat(np.arange(len(sizes)), sizes)
        digest = mix(runs.view(np.uint64).reshape(-1) + mix(anchor.view(np.uint64))[row])
        if last != anchor[0]:
            known, owners = known[:0], owners[:0]
        digest, owner = np.concatenate([known, digest]), np.concatenate([owners, ids[row]])
        found = _repeated(digest, owner)[len(known):]
        same = np.concatenate([np.full(len(known), anchor[0] == anchor[-1]), anchor[row] == anchor[-1]])
        known, first = np.unique(digest[same], return_index=True)
        owners, last = owner[same][first], anchor[-1]

        within = np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]
        hit = np.flatnonzero(found)
        starts, lengths = _stretches(within[hit], np.diff(row[hit], prepend=-1) != 0)
        lead = hit[starts]
        done = np.flatnonzero(settled)
        at = np.concatenate([place[row[lead]] + within[lead], place[done]])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([ids[row[lead]], ids[done]])), pa.array(at >> 32),
            pa.array((at & 0xFFFFFFFF).astype(np.int32)),
            pa.array(np.concatenate([lengths + THRESHOLD - 1, settled[done]]).astype(np.int32)),
        ], names=["id", "tag", "begin", "length"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's repeats into maximal ones and drop their words."""
    names = ["doc_id", "n_words", "n_removed", "kept_text", "repeats"]
    span = pa.list_(pa.struct([("begin", pa.int32()), ("length", pa.int32())]))
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = text_bytes(part.column("text"))
            data = data.tobytes()
            out = []
            for k, found in enumerate(part.column("repeats").to_pylist()):
                words = data[offsets[k]:offsets[k + 1]].split()
                total, kept, merged, end = len(words), [], [], 0
                for x in sorted(found or [], key=lambda x: x["begin"]):
                    begin, stop = x["begin"], x["begin"] + x["length"]
                    if merged and begin <= end:
                        merged[-1]["length"] = max(end, stop) - merged[-1]["begin"]
                    else:
                        kept += words[end:begin]
                        merged.append({"begin": begin, "length": x["length"]})
                    end = max(end, stop)
                kept += words[end:]
                out.append((total, total - len(kept), b" ".join(kept).decode(), merged))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(c, t) for c, t in
                                          zip(zip(*out), (pa.int64(), pa.int64(), pa.string(), span)))], names=names)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_text (the words left, joined by
    one space) and repeats (begin and length, in words, of each maximal repeat cut out)."""
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"),
                        F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("tag", F.xxhash64("text").bitwiseAND(0x7FFFFFFF))
    seeds = texts.select("id", "tag", "text").mapInArrow(_plant, _SEED_SCHEMA)
    repeats = (seeds.repartition("anchor").sortWithinPartitions("anchor", "id")
               .mapInArrow(_extend, "id long, tag long, begin int, length int")
               .groupBy("id", "tag").agg(F.collect_list(F.struct("begin", "length")).alias("repeats")))
    return (texts.join(repeats, ["id", "tag"], "left").select("doc_id", "text", "repeats")
            .mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string, "
                              "repeats array<struct<begin:int,length:int>>"))
