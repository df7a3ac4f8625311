"""Packing of documents into sequences of fixed capacity, best fit under conflicts.

A sequence never holds two documents of one source or of one duplicate cluster. Each open
sequence keeps its free room and a bitmap of the sources and clusters in it; sequences are
ordered by room. A document goes to the tightest one that has room and no conflicting bit: the
search starts at the first with enough room and moves on to the next larger until one fits.

Documents are dealt by hash into shards of about ``SHARD_ROWS``, each packed in one task from
long to short, so copies and hot sources spread evenly. A document longer than the capacity
fills sequences of its own; its rest is packed like any other.

A null source or cluster conflicts with nothing. Null and negative lengths count as zero.
Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 8192
SHARD_ROWS = 4096

_SCHEMA = "shard long, sequence long, place int, doc_id long, begin long, length long, source string"


def pack_shard(rows: list[dict], capacity: int) -> list[tuple]:
    """(sequence, place, doc_id, begin, length, source) for rows of doc_id, source, cluster, length."""
    repeated = {x for x, n in Counter(r["cluster"] for r in rows).items() if n > 1 and x is not None}
    bits: dict[tuple, int] = {}
    placed, room, count = [], [], 0  # room: (free, sequence, bitmap, documents), ordered
    pieces = []
    for r in rows:
        length = max(r["length"] or 0, 0)
        whole = length // capacity
        for k in range(whole):
            placed.append((count, 0, r["doc_id"], k * capacity, capacity, r["source"]))
            count += 1
        if length % capacity or not length:
            pieces.append((length % capacity, whole * capacity, r))
    pieces.sort(key=lambda x: (-x[0], x[2]["doc_id"] is None, x[2]["doc_id"] or 0))
    for length, begin, r in pieces:
        mask = 0
        if r["source"] is not None:
            mask |= 1 << bits.setdefault(("source", r["source"]), len(bits))
        if r["cluster"] in repeated:
            mask |= 1 << bits.setdefault(("cluster", r["cluster"]), len(bits))
        k = bisect_left(room, (length,))
        while k < len(room) and room[k][2] & mask:
            k += 1
        free, sequence, held, documents = room.pop(k) if k < len(room) else (capacity, count, 0, 0)
        count += sequence == count
        placed.append((sequence, documents, r["doc_id"], begin, length, r["source"]))
        insort(room, (free - length, sequence, held | mask, documents + 1))
    return placed


def pack(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes: shard and sequence, place in it, doc_id, begin and
    length of the piece, and source. ``docs`` has doc_id, source, cluster and length."""
    rows = docs.select("doc_id", F.col("source").cast("string"), F.col("cluster").cast("string"),
                       F.col("length").cast("long"))
    shards = max(math.ceil(docs.count() / SHARD_ROWS), 1)

    def run(table: pa.Table) -> pa.Table:
        placed = pack_shard(table.to_pylist(), capacity)
        columns = list(zip(*placed, strict=True))
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string())
        names = ("sequence", "place", "doc_id", "begin", "length", "source")
        return pa.table({"shard": pa.array([table.column("shard")[0].as_py()] * len(placed), pa.int64()),
                         **{n: pa.array(c, t) for n, c, t in zip(names, columns, kinds, strict=True)}})

    return (rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", "length", "cluster"), F.lit(shards)))
            .groupBy("shard").applyInArrow(run, _SCHEMA))


def measured(docs: DataFrame) -> DataFrame:
    """Documents as ``pack`` takes them: length in UTF-8 bytes, the tokens of a byte-level model,
    and equal texts as one cluster. Clusters cover exact copies only: texts that differ in one word
    may share a sequence."""
    return docs.select("doc_id", "source", F.xxhash64("text").alias("cluster"),
                       F.coalesce(F.octet_length("text"), F.lit(0)).alias("length"))
