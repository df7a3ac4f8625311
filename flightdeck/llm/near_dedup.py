"""Near-duplicate documents by Order MinHash and banded alignment.

Each text is a sequence of five-word shingles, repeated ones labelled by occurrence. Every one
of ``SKETCHES`` seeded hashes picks the ``PICKS`` smallest labelled shingles and keeps them in
text order, so texts that hold the same passages in another order do not collide. Texts that
share a sketch are aligned, and count as near-duplicates when the shingles they have in common
in the same order make up ``SIMILARITY`` of all their shingles. Classes are the connected
components of these links; texts of equal words are represented once.

Texts sharing a sketch are not all aligned. First each meets one centre of the sketch's group.
Only texts outside the group's largest component then meet the others, in blocks of bounded
size, so that no link found by a sketch is lost. A block aligns the pairs that have enough
shingles in common and emits links alone, never the pairs it has tried.

Null, empty and blank texts are near-duplicates of none but their exact copies. Repeated rows
fall into one class. A class is named by its smallest doc_id (null if it has none).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.tables import connected_components, written
from flightdeck.llm.words import mix, shingles, slices, word_hashes
from flightdeck.session import run_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 16
PICKS = 3
#: Shingles of each text, about, among which its smallest are searched. If they are too few, all are.
LOW_DRAWS = 24
#: Texts of one sketch's group that meet in a block, on either side.
BLOCK_TEXTS = 512

_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: One offset for each sketch.
_SEEDS = np.arange(1, SKETCHES + 1, dtype=np.uint64) * _STEP


def _places(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in the sorted ``known`` ones, and whether it is there."""
    if len(known) == 0:
        return np.zeros(len(values), dtype=np.int64), np.zeros(len(values), dtype=bool)
    at = np.searchsorted(known, values) % len(known)
    return at, known[at] == values


def order_sketches(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """``SKETCHES`` hashes for each row of shingles; rows without shingles get zeros."""
    counts = np.diff(rows)
    row = np.repeat(np.arange(len(counts)), counts)
    group = values ^ mix(row.astype(np.uint64))
    # Only shingles that a text repeats have to be told apart.
    in_order = np.sort(group)
    repeated = np.flatnonzero(_places(group, np.unique(in_order[1:][in_order[1:] == in_order[:-1]]))[1])
    order = repeated[np.argsort(group[repeated], kind="stable")]
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = group[order[1:]] != group[order[:-1]]
    first = np.flatnonzero(fresh)
    occurrence = np.zeros(len(group), dtype=np.uint64)
    occurrence[order] = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    labelled = mix(values + occurrence * _STEP)

    result = np.zeros((len(counts), SKETCHES), dtype=np.uint64)
    few = np.flatnonzero((counts > 0) & (counts < PICKS))
    for k in few:
        total = np.zeros(SKETCHES, dtype=np.uint64)
        for x in labelled[rows[k]:rows[k + 1]]:
            total = mix(total + x)
        result[k] = mix(total + _SEEDS)
    many = np.flatnonzero(counts >= PICKS)
    if len(many):
        inside = counts[row] >= PICKS
        labelled, sizes = labelled[inside], counts[many]
        starts = np.cumsum(sizes) - sizes
        limits = np.repeat((np.minimum(LOW_DRAWS / sizes, 1 - 1e-15) * 2.0**64).astype(np.uint64), sizes)
        for k in range(SKETCHES):
            drawn = mix(labelled + _SEEDS[k])
            low = drawn <= limits
            found = np.add.reduceat(low, starts, dtype=np.int64)
            if found.min() < PICKS:
                low, found = np.ones(len(drawn), dtype=bool), sizes
            low = np.flatnonzero(low)
            drawn, begins = drawn[low], np.cumsum(found) - found
            picks = np.empty((PICKS, len(many)), dtype=np.int64)
            for pick in range(PICKS):
                least = np.minimum.reduceat(drawn, begins)
                picks[pick] = np.flatnonzero(drawn == np.repeat(least, found))
                drawn[picks[pick]] = _LAST
            picks = np.sort(low[picks], axis=0)
            total = np.full(len(many), k, dtype=np.uint64)
            for pick in picks:
                total = mix(total * _STEP + labelled[pick])
            result[many, k] = total
    return result


def common_in_order(left: np.ndarray, right: np.ndarray, band: int) -> int:
    """Length of the longest common subsequence among alignments that stray at most ``band``
    positions from the diagonal: a bit-parallel dynamic programme over a sliding window."""
    places: dict[int, list[int] | int] = {}
    for k, x in enumerate(left.tolist()):
        places.setdefault(x, []).append(k)
    state, low, matched = -1, 0, 0
    for k, x in enumerate(right.tolist()):
        found = places.get(x)
        if found is None:
            continue
        if k - band - low >= 256:
            gone = min(k - band, len(left)) - low
            if gone > 0:
                matched += gone - (state & ((1 << gone) - 1)).bit_count()
                state >>= gone
                low += gone
        if isinstance(found, list) and len(found) > 16:
            bits = np.zeros(found[-1] + 1, dtype=np.uint8)
            bits[found] = 1
            found = places[x] = int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
        if isinstance(found, list):
            here = sum(1 << (p - low) for p in found if low <= p and abs(p - k) <= band)
        else:
            here = (found >> low) & ((1 << max(k + band + 1 - low, 0)) - 1)
        hit = state & here
        if hit:
            state = (state + hit) | (state - hit)
    rest = len(left) - low
    return matched + rest - (state & ((1 << rest) - 1)).bit_count()


def _without_ends(left: np.ndarray, right: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """How many values two sequences begin and end with alike, and what is between."""
    ends = 0
    for step in (1, -1):
        size = min(len(left), len(right))
        differ = np.flatnonzero(left[::step][:size] != right[::step][:size])
        size = int(differ[0]) if len(differ) else size
        left, right = (x[size:] if step > 0 else x[:len(x) - size] for x in (left, right))
        ends += size
    return ends, left, right


def aligned(left: np.ndarray, right: np.ndarray) -> bool:
    """Whether two shingle sequences are near-duplicates. Only shingles that both have can be in
    common, and where these are in the same order they need no search. The band is as wide as the
    number of shingles that near-duplicates may have apart, so it excludes none."""
    total = len(left) + len(right)

    def enough(common: int) -> bool:
        return common >= SIMILARITY * (total - common) - 1e-9

    outer, left, right = _without_ends(left, right)
    inner, left, right = _without_ends(
        left[_places(left, np.sort(right))[1]], right[_places(right, np.sort(left))[1]])
    common = outer + inner
    if enough(common) or not enough(common + min(len(left), len(right))):
        return enough(common)
    band = int(total * (1 - SIMILARITY) / (1 + SIMILARITY)) + 1
    return enough(common + common_in_order(left, right, band))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            values = shingles(word_hashes(part.column("text")), SHINGLE_WORDS)
            found = order_sketches(values.hashes, values.rows).view(np.int64)
            sizes = np.diff(values.rows)
            offsets = np.append(0, np.cumsum(np.where(sizes > 0, SKETCHES, 0)))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), part.column("key"), pa.array(sizes.astype(np.int32)),
                pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(found[sizes > 0].reshape(-1))),
            ], names=["doc_id", "key", "size", "sketches"])


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "left_text"):
            left, right = (shingles(word_hashes(part.column(c)), SHINGLE_WORDS) for c in ("left_text", "right_text"))
            near = [aligned(left.hashes[left.rows[k]:left.rows[k + 1]], right.hashes[right.rows[k]:right.rows[k + 1]])
                    for k in range(part.num_rows)]
            yield part.select(["a", "b"]).filter(pa.array(near, pa.bool_()))


class _Text(NamedTuple):
    key: bytes
    component: bytes
    stray: bool
    shingles: np.ndarray


def _links(block: list[_Text]) -> Iterator[tuple[bytes, bytes]]:
    """Links between the strays of a block and its other side that join two components."""
    strays, others = ([x for x in block if x.stray is stray] for stray in (True, False))
    if not strays or not others:
        return
    linked = set()
    # Every text of a group has a shingle.
    sizes = np.array([len(y.shingles) for y in others])
    known, codes = np.unique(np.concatenate([y.shingles for y in others]), return_inverse=True)
    for x in strays:
        at, there = _places(x.shingles, known)
        shared = np.zeros(len(known), dtype=bool)
        shared[at[there]] = True
        less, more = np.minimum(sizes, len(x.shingles)), np.maximum(sizes, len(x.shingles))
        # No more shingles than these can be in common, in whatever order.
        common = np.minimum(np.add.reduceat(shared[codes], np.cumsum(sizes) - sizes, dtype=np.int64), less)
        for k in np.flatnonzero(common >= SIMILARITY * (less + more - common) - 1e-9):
            y = others[k]
            both = frozenset((x.component, y.component))
            if len(both) == 2 and both not in linked and aligned(x.shingles, y.shingles):
                linked.add(both)
                yield x.key, y.key


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within blocks whose rows follow one another."""
    def blocks() -> Iterator[list[_Text]]:
        place, block = None, []
        for batch in batches:
            for part in slices(batch, "text"):
                values = shingles(word_hashes(part.column("text")), SHINGLE_WORDS)
                columns = (part.column(c).to_pylist() for c in ("sketch", "row", "column", "key", "component", "stray"))
                for k, (sketch, row, column, *text) in enumerate(zip(*columns, strict=True)):
                    if place != (sketch, row, column):
                        yield block
                        place, block = (sketch, row, column), []
                    own = values.hashes[values.rows[k]:values.rows[k + 1]]
                    block.append(_Text(*text, own))
        yield block

    for block in blocks():
        found = list(_links(block))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*found)], names=["a", "b"])


def _met_centres(shared: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between texts and the centres of their sketches' groups."""
    close = F.least("size", "centre_size") >= SIMILARITY * F.greatest("size", "centre_size")
    pairs = (shared.where("key != centre").where(close)
             .select(F.col("key").alias("a"), F.col("centre").alias("b")).distinct())
    left = texts.select(F.col("key").alias("a"), F.col("text").alias("left_text"))
    right = texts.select(F.col("key").alias("b"), F.col("text").alias("right_text"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(_align, "a binary, b binary")


def _met_others(shared: DataFrame, parts: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """Links (a, b) that join texts outside the largest component of a group to the group."""
    placed = written(shared.join(parts.withColumnRenamed("node", "key"), "key", "left").select(
        "sketch", "key", F.coalesce("component", "key").alias("component")), folder, "placed")
    main = (placed.groupBy("sketch", "component").count().groupBy("sketch")
            .agg(F.max(F.struct("count", "component")).alias("main"), F.sum("count").alias("members"))
            .where("members > main.count")
            .select("sketch", F.col("main.component").alias("main"),
                    F.ceil((F.col("members") - F.col("main.count")) / BLOCK_TEXTS).cast("int").alias("rows"),
                    F.ceil(F.col("members") / BLOCK_TEXTS).cast("int").alias("columns")))

    def side(df: DataFrame, stray: bool) -> DataFrame:
        """Every text has a block row or column of its own and goes to all blocks along it."""
        own, across = ("rows", "columns") if stray else ("columns", "rows")
        dealt = F.pmod(F.xxhash64("key", "sketch"), F.col(own)).cast("int")
        along = F.explode(F.sequence(F.lit(0), F.col(across) - 1))
        return df.select("sketch", "key", "component", F.lit(stray).alias("stray"),
                         (dealt if stray else along).alias("row"), (along if stray else dealt).alias("column"))

    open_groups = placed.join(main, "sketch")
    blocks = side(open_groups.where("component != main"), True).union(side(open_groups, False))
    place = ["sketch", "row", "column"]
    return (blocks.join(texts, "key").repartition(*place).sortWithinPartitions(*place)
            .mapInArrow(_meet, "a binary, b binary"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id, class_size (documents), kept (whether it stands
    for its class) and key, a digest of its text."""
    folder = run_dir(docs.sparkSession, "near-dedup")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.unhex(F.md5("text")))
    members = written(texts.mapInArrow(_sketch, "doc_id long, key binary, size int, sketches array<long>"),
                      folder, "members")

    grouped = members.groupBy("key").agg(F.first("size").alias("size"), F.first("sketches").alias("sketches"))
    sketched = grouped.select(F.explode(F.array_distinct("sketches")).alias("sketch"), "key", "size")
    centres = (sketched.groupBy("sketch")
               .agg(F.count("*").alias("texts"),
                    F.min(F.struct(F.xxhash64("sketch", "key"), "key", "size")).alias("centre"))
               .where("texts > 1").select("sketch", F.col("centre.key").alias("centre"),
                                          F.col("centre.size").alias("centre_size")))
    shared = written(sketched.join(centres, "sketch"), folder, "shared")
    wanted = shared.select("key").distinct()
    candidates = written(texts.select("key", "text").join(wanted, "key").dropDuplicates(["key"]), folder, "texts")

    first = written(_met_centres(shared, candidates), folder, "first_links")
    parts = connected_components(first, f"{folder}/first")
    second = written(_met_others(shared, parts, candidates, folder), folder, "second_links")
    joined = parts.select(F.col("node").alias("a"), F.col("component").alias("b"))
    classes = connected_components(joined.union(second), f"{folder}/second")

    labelled = (members.select("doc_id", "key").join(classes.withColumnRenamed("node", "key"), "key", "left")
                .withColumn("component", F.coalesce("component", "key")))
    named = labelled.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("best"),
        F.count("*").alias("class_size"))
    return labelled.join(named, "component").select(
        "doc_id", F.col("best.doc_id").alias("class_id"), "class_size",
        (F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("key") == F.col("best.key"))).alias("kept"), "key")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each class, with all columns of ``docs``."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("id"), "key").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"),
                       F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("key"))
    met = rows.join(kept, (rows.key == kept.key) & rows.id.eqNullSafe(kept.id), "left_semi")
    return met.dropDuplicates(["key"]).select("row.*")
