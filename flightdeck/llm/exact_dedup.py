"""Exact duplicates between an immutable snapshot and a new batch of documents.

The snapshot's text digests are dealt into buckets, each with a static binary fuse filter. The
batch's digests are grouped among themselves and screened by the filters; only those that may
be known join the snapshot's exact buckets. Texts behind every digest that occurs more than
once are then compared byte by byte.

Copies are combined inside each task before any shuffle, so a text that makes up a third of
all rows costs no more than another. Null counts as the empty text. The row with the largest
doc_id stays; a null id is smaller than any other. Rows repeated whole share their doc_id and
are all marked as kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm import fuse_filter
from flightdeck.llm.tables import written
from flightdeck.session import run_dir

#: Digests of the snapshot behind one filter, about.
BUCKET_KEYS = 50_000


def _keys(table: pa.Table) -> np.ndarray:
    return table.column("screen").to_numpy().view(np.uint64)


def snapshot_filters(digests: DataFrame) -> DataFrame:
    """One fuse filter for each bucket of a snapshot's digests (columns bucket and screen)."""
    def run(table: pa.Table) -> pa.Table:
        seed, segment, cells = fuse_filter.build(np.unique(_keys(table)))
        return pa.table({"bucket": table.column("bucket")[:1], "seed": [seed], "segment": [segment],
                         "cells": pa.array([cells], pa.binary())})

    return (digests.select("bucket", "screen").groupBy("bucket")
            .applyInArrow(run, "bucket long, seed long, segment long, cells binary"))


def screened(digests: DataFrame, filters: DataFrame) -> DataFrame:
    """``digests`` (digest, bucket, screen) with ``known``: whether the snapshot may hold them."""
    def run(table: pa.Table, found: pa.Table) -> pa.Table:
        known = np.zeros(table.num_rows, dtype=bool)
        if found.num_rows and table.num_rows:
            row = found.to_pylist()[0]
            known = fuse_filter.contains(_keys(table), row["seed"], row["segment"], row["cells"])
        return pa.table({"digest": table.column("digest").cast(pa.binary()), "known": known})

    return (digests.select("bucket", "digest", "screen").groupBy("bucket").cogroup(filters.groupBy("bucket"))
            .applyInArrow(run, "digest binary, known boolean"))


def exact_duplicates(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """One row per document of both: doc_id, keep_id (the row that stays), group_size, kept and
    text_sha256."""
    folder = run_dir(snapshot.sparkSession, "exact-dedup")

    def texts(docs: DataFrame, fresh: bool) -> DataFrame:
        return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
                .select("doc_id", "text", F.unhex(F.sha2("text", 256)).alias("digest"), F.lit(fresh).alias("fresh")))

    rows = texts(snapshot, False).union(texts(batch, True))
    listed = written(rows.drop("text"), folder, "rows")
    groups = listed.groupBy("fresh", "digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    old, new = groups.where("not fresh"), groups.where("fresh")

    buckets = max(math.ceil(listed.where("not fresh").count() / BUCKET_KEYS), 1)
    screen = F.xxhash64("digest")
    dealt = [df.select("digest", screen.alias("screen"), F.pmod(screen, F.lit(buckets)).alias("bucket"))
             for df in (old, new)]
    filters = written(snapshot_filters(dealt[0]), folder, "filters")
    marks = written(screened(dealt[1], filters), folder, "screened")

    marked = new.join(marks, "digest")
    maybe = marked.where("known").select("digest", F.col("keep_id").alias("new_id"), F.col("group_size").alias("more"))
    met = (old.join(maybe, "digest", "full")
           .select("digest", F.greatest("keep_id", "new_id").alias("keep_id"),
                   (F.coalesce("group_size", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("group_size")))
    decided = written(met.union(marked.where("not known").select("digest", "keep_id", "group_size")),
                      folder, "decided")

    # Copies are combined before the join, so that a very common text is not shuffled whole.
    repeated = decided.where("group_size > 1").select("digest")
    versions = (rows.select("digest", "text").distinct().join(repeated, "digest", "left_semi")
                .groupBy("digest").agg(F.count("*").alias("texts")))
    final = decided.join(versions, "digest", "left").where(F.when(F.col("texts") > 1, F.raise_error(
        F.lit("different texts share a SHA-256 digest")).cast("boolean")).otherwise(True)).drop("texts")
    return listed.join(final, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def halves(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Older and newer documents: below the middle of the range of doc_id, and the rest."""
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = ((low or 0) + (high or 0)) // 2
    return docs.where(F.col("doc_id") <= middle), docs.where(F.col("doc_id").isNull() | (F.col("doc_id") > middle))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; of rows repeated whole, one."""
    kept = exact_duplicates(*halves(docs)).where("kept").select(
        F.col("doc_id").alias("id"), F.unhex("text_sha256").alias("digest")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"),
                       F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    met = rows.join(kept, (rows.digest == kept.digest) & rows.id.eqNullSafe(kept.id), "left_semi")
    return met.dropDuplicates(["digest"]).select("row.*")
