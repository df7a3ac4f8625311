"""Shards of near-equal size in which equal texts stay together.

Documents with equal texts form a group that is never divided. Groups are taken by falling size,
and each enters the shard whose remaining capacity fits it most tightly (best-fit decreasing). The
capacity is the smallest one found at which the wanted number of shards is enough. A group larger
than a fair share of what is left gets a shard to itself, and the others share the rest.

Only large groups enter one by one. All groups below a ``BUNDLES``-th of the corpus are first dealt
into bundles of about that size by a hash of their text. So at most about twice ``BUNDLES`` sizes
are packed, however large the corpus is, and each task can look up the shard of its documents: no
text is shuffled, and a text that makes up much of the corpus is counted in every task first.

The size of a document is the number of its UTF-8 bytes plus one. A null text counts as empty and
falls into the group of the empty texts. Repeated rows are kept. An empty table gives no rows.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.llm.tables import written
from flightdeck.session import run_dir

#: Part of the corpus below which groups travel in bundles; also the number of bundles.
BUNDLES = 4096
#: The capacity is searched to this part of a shard.
PRECISION = 1e-5

_BITS = 6


def _lowest(marks: int) -> int:
    return (marks & -marks).bit_length() - 1


class OpenBins:
    """Bins by remaining capacity: a tree of equal depth in which each node marks its up to 64
    children in one integer, so the tightest fit is found in as many steps as there are levels."""

    def __init__(self, largest: int) -> None:
        self.depth = max(-(-largest.bit_length() // _BITS), 1)
        self.marks: list[dict[int, int]] = [{} for _ in range(self.depth)]

    def add(self, key: int) -> None:
        for level in self.marks:
            key, child = key >> _BITS, key & 63
            seen = level.get(key, 0)
            level[key] = seen | 1 << child
            if seen:
                return

    def remove(self, key: int) -> None:
        for level in self.marks:
            key, child = key >> _BITS, key & 63
            level[key] ^= 1 << child
            if level[key]:
                return
            del level[key]

    def successor(self, key: int) -> int | None:
        """The smallest key from ``key`` on."""
        for height, level in enumerate(self.marks):
            node, child = key >> _BITS, key & 63
            later = level.get(node, 0) >> child << child
            if later:
                key = node << _BITS | _lowest(later)
                for below in reversed(self.marks[:height]):
                    key = key << _BITS | _lowest(below[key])
                return key
            key = node + 1
        return None


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[int]:
    """The bin of each size; sizes must fall and none may exceed ``capacity``. Of equally tight
    bins the one opened first is taken, and a new bin is opened only if none has room."""
    sizes = list(sizes)
    room = max(len(sizes), 1)
    bins, result, opened = OpenBins((capacity + 1) * room), [], 0
    for size in sizes:
        key = bins.successor(size * room)
        if key is None:
            key, opened = capacity * room + opened, opened + 1
        else:
            bins.remove(key)
        bins.add(key - size * room)
        result.append(key % room)
    return result


def balanced(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size (which must fall) for ``shards`` shards of near-equal total."""
    alone, total = 0, sum(sizes)
    while alone < min(len(sizes), shards - 1) and sizes[alone] * (shards - alone) >= total:
        total -= sizes[alone]
        alone += 1
    rest, left = sizes[alone:], shards - alone
    if not rest:
        return list(range(alone))
    low = max(-(-total // left), rest[0])
    high, step = low, max(int(low * PRECISION), 1)
    best = best_fit_decreasing(rest, high)
    while max(best) >= left:
        low, high, step = high + 1, high + step, step * 2
        best = best_fit_decreasing(rest, high)
    while high - low > low * PRECISION:
        middle = (low + high) // 2
        tried = best_fit_decreasing(rest, middle)
        low, high, best = (low, middle, tried) if max(tried) < left else (middle + 1, high, best)
    return [*range(alone), *(alone + k for k in best)]


def shard_groups(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard (from 0 to ``shards`` - 1) and slot, its
    place in the shard, without gaps from 0."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "sharding")
    text = F.coalesce("text", F.lit(""))
    # Texts that share these 60 bits would only share a shard.
    key = F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")
    members = written(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                  F.crc32(text).alias("text_crc32"), key.alias("key"),
                                  F.spark_partition_id().alias("part")), folder, "members")

    groups = written(members.groupBy("key").agg(F.sum("size").alias("size")), folder, "groups")
    least = groups.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] // BUNDLES + 1
    # Fewer than BUNDLES groups reach this size; the others fall into BUNDLES bundles.
    alone, bundle = F.col("size") >= least, F.pmod("key", F.lit(BUNDLES))
    items = (groups.groupBy(F.when(alone, F.col("key")).alias("group"), F.when(~alone, bundle).alias("bundle"))
             .agg(F.sum("size").alias("size")).orderBy(F.desc("size"), "group", "bundle").collect())
    placed = list(zip(items, balanced([x["size"] for x in items], shards), strict=True))
    own = spark.createDataFrame([(x["group"], k) for x, k in placed if x["group"] is not None], "key long, own int")
    shared = spark.createDataFrame([(x["bundle"], k) for x, k in placed if x["group"] is None], "bundle long, shared int")
    dealt = (members.join(F.broadcast(own), "key", "left").withColumn("bundle", bundle)
             .join(F.broadcast(shared), "bundle", "left").withColumn("shard", F.coalesce("own", "shared")))

    # Slots are counted within each written part, then moved behind those of the parts before it.
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = dealt.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "key")
    return dealt.withColumn("place", F.row_number().over(within) - 1).join(first, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot"))
