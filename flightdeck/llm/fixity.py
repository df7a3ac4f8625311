"""Fixity audit of two replicas of a web archive by Merkle trees.

Every record is hashed with its header. The records, in order of record_id, are the leaves of a
tree in which each node covers a range of ids, and so a range of bytes, and hashes its children.
Replicas with equal roots are equal. Otherwise only branches that differ are descended, down to
the records that are damaged, missing or added, with their byte offsets in the first replica.

Records without an id are kept under id -1. Rows repeated whole count: a replica with a record
once too often differs. Null parts of a record count as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.llm.tables import written
from flightdeck.session import run_dir

#: A node has up to 2 ** FANOUT_BITS children.
FANOUT_BITS = 4


def archived(pages: DataFrame) -> DataFrame:
    """Pages (page_id, url, html) as WARC response records: record_id and content."""
    size = F.octet_length(F.coalesce("html", F.lit(""))).cast("string")
    return pages.select(F.col("page_id").alias("record_id"), F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Length: "), size, F.lit("\r\n\r\n"), F.coalesce("html", F.lit("")),
        F.lit("\r\n\r\n")).alias("content"))


def _nodes(children: DataFrame, parent) -> DataFrame:
    """Nodes over ``children`` (replica, node, digest, bytes), each hashing its children in order."""
    return (children.groupBy("replica", parent.alias("parent"))
            .agg(F.array_sort(F.collect_list(F.struct("node", "digest"))).alias("parts"), F.sum("bytes").alias("bytes"))
            .select("replica", F.col("parent").alias("node"), F.sha2(F.to_json("parts"), 256).alias("digest"), "bytes"))


def _differing(nodes: DataFrame) -> DataFrame:
    """One row per node with both digests and their sizes; offsets need the equal siblings too."""
    def one(replica: int, name: str):
        return F.max(F.when(F.col("replica") == replica, F.col(name)))

    return nodes.groupBy("node").agg(one(0, "digest").alias("digest"), one(1, "digest").alias("replica_digest"),
                                     F.coalesce(one(0, "bytes"), F.lit(0)).alias("bytes"))


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """One row per record that differs between the replicas (record_id, content): record_id,
    finding (damaged, missing or added in the second), offset and bytes in the first, and both digests."""
    folder = run_dir(first.sparkSession, "fixity")

    def records(df: DataFrame, replica: int) -> DataFrame:
        text = F.coalesce("content", F.lit(""))
        return df.select(F.lit(replica).alias("replica"), F.coalesce("record_id", F.lit(-1)).alias("node"),
                         F.sha2(text, 256).alias("digest"), F.octet_length(text).cast("long").alias("bytes"))

    # Equal records are counted first, so that a record repeated very often is one child.
    counted = (records(first, 0).union(records(second, 1)).groupBy("replica", "node", "digest")
               .agg(F.count("*").alias("copies"), F.sum("bytes").alias("bytes")))
    leaves = (counted.groupBy("replica", "node")
              .agg(F.array_sort(F.collect_list(F.struct("digest", "copies"))).alias("all"), F.sum("bytes").alias("bytes"))
              .select("replica", "node", F.when((F.size("all") == 1) & (F.col("all")[0]["copies"] == 1), F.col("all")[0]["digest"])
                      .otherwise(F.sha2(F.to_json("all"), 256)).alias("digest"), "bytes"))
    levels = [written(leaves, folder, "level_0")]
    # Ids below zero end in a root of their own, as the shift never takes them to zero.
    while levels[-1].where("node not in (-1, 0)").limit(1).count():
        levels.append(written(_nodes(levels[-1], F.shiftright("node", FANOUT_BITS)), folder, f"level_{len(levels)}"))

    before = Window.partitionBy("parent").orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("start") + F.coalesce(F.sum("bytes").over(before), F.lit(0))
    differ = "not (digest <=> replica_digest)"
    open_nodes = (_differing(levels[-1]).withColumns({"parent": F.lit(0), "start": F.lit(0).cast("long")})
                  .withColumn("offset", start).where(differ))
    for children in reversed(levels[:-1]):
        above = open_nodes.select(F.col("node").alias("parent"), F.col("offset").alias("start"))
        open_nodes = (_differing(children.withColumn("parent", F.shiftright("node", FANOUT_BITS))
                                 .join(above, "parent", "left_semi"))
                      .withColumn("parent", F.shiftright("node", FANOUT_BITS)).join(above, "parent")
                      .withColumn("offset", start).where(differ))
    finding = (F.when(F.col("replica_digest").isNull(), "missing").when(F.col("digest").isNull(), "added")
               .otherwise("damaged"))
    return open_nodes.select(F.col("node").alias("record_id"), finding.alias("finding"), "offset", "bytes",
                             "digest", "replica_digest")
