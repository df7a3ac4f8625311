"""A probabilistic suffix tree over words, and the probability it gives to whole texts.

The root holds the smoothed frequency of every word of the training texts. Longer contexts of
up to ``LONGEST`` words become states if they pass a divergence test: their next words must
differ from what the next shorter state predicts by enough to pay for the entries. A word is
predicted by the state of the longest suffix of the text before it; what that state does not
list falls back, with its leftover probability, to the next shorter one.

A next word is listed if it followed the context ``LEAST_COUNT`` times, whatever the size of the
corpus, so the tree grows with the corpus and stays in distributed tables. There it is kept as
weights: the log-probability of a text is the sum of the weights of all runs of words in it. A
run has one weight for its last word as an entry, relative to the shorter state's prediction
times the leftover, and one for the leftover of the state that the run itself is.

Runs of words meet in buckets, which are ranges of their hashes. Each slice of texts sends a
bucket one packed row, so a run that is very common costs no more than another. The weights of
the ``COMMON`` most frequent runs are also sent to every task, which only saves traffic.

Words are split at space and 0x09-0x0D, with A-Z lower-cased, and each text ends with an end
token. Words never seen share one class. Null counts as the empty text.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.llm.tables import removed, written_once
from flightdeck.llm.words import slices, word_hashes
from flightdeck.session import run_dir

#: Words of the longest context.
LONGEST = 2
#: Occurrences that a next word needs to be listed in a state.
LEAST_COUNT = 2
#: Log-likelihood (nats) that a state has to gain for each of its entries.
NATS_PER_ENTRY = 2.0
DISCOUNT = 0.75
SLICE_BYTES = 8 << 20
#: Training words for each bucket, about.
BUCKET_WORDS = 1 << 18
COMMON = 300_000
#: Parts of the documents that are scored one after another. Their word runs are the largest
#: shuffle; only one part's files are on disk at a time.
PARTS = 3

_END = np.uint64(0x0E0D0E0D0E0D0E0D)
_STEP = np.uint64(0xD6E8FEB86659FD93)


class SuffixTree(NamedTuple):
    """``weights`` has the columns key, n (occurrences), word (whether it is the root's entry of
    a single word) and weight (nats); the weights of one key add up. ``unseen`` is the chance of
    the class of unseen words."""

    total: int
    vocabulary: int
    unseen: float
    weights: DataFrame


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of a text column, an end after each text, and the offsets of the rows."""
    words = word_hashes(column, fold_case=True)
    offsets = words.rows + np.arange(len(words.rows))
    result = np.full(offsets[-1], _END, dtype=np.uint64)
    inside = np.ones(len(result), dtype=bool)
    inside[offsets[1:] - 1] = False
    result[inside] = words.hashes
    return result, offsets


def runs(found: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length from one word on: keys of the runs within a text, keys of the runs without
    their last word (their contexts), and the place of their last word. The key of a run less
    ``_STEP`` times that of its context is the key of the run without its first word."""
    place = np.arange(len(found)) - np.repeat(offsets[:-1], np.diff(offsets))
    keys = found
    yield keys, np.zeros_like(keys), np.arange(len(keys))
    for length in range(2, LONGEST + 2):
        context = np.roll(keys, 1)
        keys = context * _STEP + keys
        inside = np.flatnonzero(place >= length - 1)
        yield keys[inside], context[inside], inside


def _packed(values: np.ndarray) -> bytes:
    """The compressed values, all first bytes first: the high bytes are often equal."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(4, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    size = np.dtype(kind).itemsize

    def unpacked(data: bytes) -> np.ndarray:
        if not data:
            return np.zeros(0, dtype=kind)
        planes = pa.decompress(data[4:], int.from_bytes(data[:4], "little") * size, "zstd")
        return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)

    return [unpacked(x) for x in column.to_pylist()]


def _dealt(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice, bytes]]:
    """Buckets of sorted keys: number, place and packed keys."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    bounds = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
    for bucket in np.flatnonzero(np.diff(bounds)):
        at = slice(bounds[bucket], bounds[bucket + 1])
        yield int(bucket), at, _packed(np.diff(keys[at], prepend=np.uint64(0)))


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts the keys, and where each distinct one starts in it."""
    order = np.argsort(keys)
    found = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])[:len(keys)])


def _word_counts(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                found, counts = np.unique(tokens(part.column("text"))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["key", "n"])

    return texts.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _run_counts(texts: DataFrame, length: int, bits: int) -> DataFrame:
    """Runs of ``length`` words seen often enough: key, context, shorter (the key without the
    first word) and n."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                keys, context, _ = next(itertools.islice(runs(*tokens(part.column("text"))), length - 1, None))
                order, starts = _distinct(keys)
                counts = np.diff(np.append(starts, len(keys))).astype(np.uint32)
                keys, context = keys[order[starts]], context[order[starts]]
                rows = [(k, packed, _packed(context[at]), _packed(counts[at])) for k, at, packed in _dealt(keys, bits)]
                yield pa.RecordBatch.from_pylist([dict(zip(sent.names, row)) for row in rows], schema=sent)

    def count(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.cumsum(x, dtype=np.uint64) for x in _unpacked(table.column("keys"), np.uint64)])
        order, starts = _distinct(keys)
        counts = np.concatenate(_unpacked(table.column("counts"), np.uint32)).astype(np.int64)
        counts = np.add.reduceat(counts[order], starts)
        often = counts >= LEAST_COUNT
        first = order[starts[often]]
        keys, context = keys[first], np.concatenate(_unpacked(table.column("contexts"), np.uint64))[first]
        return pa.table({"key": keys.view(np.int64), "context": context.view(np.int64),
                         "shorter": (keys - context * _STEP).view(np.int64), "n": counts[often]})

    sent = pa.schema([("bucket", pa.int32()), ("keys", pa.binary()), ("contexts", pa.binary()), ("counts", pa.binary())])
    return (texts.select("text").mapInArrow(send, "bucket int, keys binary, contexts binary, counts binary")
            .groupBy("bucket").applyInArrow(count, "key long, context long, shorter long, n long"))


def _grown(found: DataFrame, known: DataFrame) -> DataFrame:
    """``found`` runs with the chance of their last word. If their context diverges enough from
    the shorter one to be a state, ``entry`` is their weight in it; ``rest`` is the state's own.
    ``known`` has n and chance of the runs that are one word shorter."""
    sizes = known.select(F.col("key").alias("context"), F.col("n").alias("size"))
    below = known.select(F.col("key").alias("shorter"), F.col("chance").alias("before"))
    # The next words of a context are at most the vocabulary, however often it occurs.
    of_context = Window.partitionBy("context")
    listed, entries = F.sum("n").over(of_context), F.count("*").over(of_context)
    rows = (found.join(below, "shorter").drop("shorter").join(sizes, "context")
            .withColumns({"listed": listed, "entries": entries})
            .withColumn("leftover", F.greatest(
                1 - (F.col("listed") - DISCOUNT * F.col("entries")) / F.col("size"), F.lit(1e-12)))
            .withColumn("own", (F.col("n") - DISCOUNT) / F.col("size") + F.col("leftover") * F.col("before")))
    gain = (F.sum(F.col("n") * F.log(F.col("own") / F.col("before"))).over(of_context)
            + (F.col("size") - F.col("listed")) * F.log("leftover"))
    return rows.withColumn("state", gain > NATS_PER_ENTRY * F.col("entries")).select(
        "key", "n", "context", "size", F.when(F.col("state"), F.col("own")).otherwise(F.col("before")).cast("float").alias("chance"),
        F.when(F.col("state"), F.log(F.col("own") / (F.col("leftover") * F.col("before")))).cast("float").alias("entry"),
        F.log("leftover").cast("float").alias("rest"))


def fit(texts: DataFrame, folder: str) -> SuffixTree:
    """The tree of ``texts``; its tables are written to ``folder``."""
    counts = written_once(_word_counts(texts), folder, "word_counts")
    total, vocabulary, once, twice = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
    unseen = discount * vocabulary / total if total else 1.0
    known = counts.withColumn("chance", (F.col("n") - discount) / max(total, 1))
    weights = [known.select("key", "n", F.lit(True).alias("word"), F.log(F.col("chance") / unseen).alias("weight"))]
    for length in range(2, LONGEST + 2):
        found = written_once(_run_counts(texts, length, bucket_bits(total)), folder, f"runs_{length}")
        grown = _grown(found, known.where(F.col("n") >= LEAST_COUNT))
        known = written_once(grown if length <= LONGEST else grown.where("entry is not null"), folder, f"states_{length}")
        removed(found, folder, f"runs_{length}")
        states = known.where("entry is not null")
        weights += [states.select("key", "n", F.lit(False).alias("word"), F.col("entry").alias("weight")),
                    states.groupBy("context").agg(F.first("size").alias("n"), F.first("rest").alias("weight"))
                    .select(F.col("context").alias("key"), "n", F.lit(False).alias("word"), "weight")]
    return SuffixTree(total, vocabulary, unseen, written_once(reduce(DataFrame.union, weights), folder, "tree"))


def bucket_bits(total: int) -> int:
    return max(math.ceil(math.log2(max(total / BUCKET_WORDS, 1))), 1)


def _common(weights: DataFrame) -> tuple[pd.DataFrame, int]:
    """Weights of the most frequent runs, and the number of occurrences from which on they are."""
    least, room = 1 << 62, COMMON
    for n, size in weights.groupBy("n").count().orderBy(F.desc("n")).limit(COMMON).toLocalIterator():
        room -= size
        if room < 0:
            break
        least = n
    found = weights.where(F.col("n") >= least).toArrow().to_pandas()
    found["base"] = np.where(found["word"], np.log10(2.0 * found["n"] + 1), 0)
    return found.groupby("key")[["weight", "base"]].sum(), least


def _by_bucket(weights: DataFrame, bits: int) -> DataFrame:
    """One packed row for each bucket: its keys, their weights and their terms of the base score."""
    def pack(table: pa.Table) -> pa.Table:
        n = np.where(table.column("word").to_numpy(), table.column("n").to_numpy(), 0)
        keys, place = np.unique(table.column("key").to_numpy(), return_inverse=True)
        weight = np.bincount(place, table.column("weight").to_numpy()).astype(np.float32)
        base = np.log10(2 * np.bincount(place, n) + 1).astype(np.float32)
        packed = (_packed(np.diff(keys.view(np.uint64), prepend=np.uint64(0))), _packed(weight), _packed(base))
        return pa.table([table.column("bucket")[:1], *(pa.array([x], pa.binary()) for x in packed)],
                        names=["bucket", "keys", "weights", "bases"])

    return (weights.withColumn("bucket", F.shiftrightunsigned("key", 64 - bits).cast("int"))
            .groupBy("bucket").applyInArrow(pack, "bucket int, keys binary, weights binary, bases binary"))


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Learn from the texts of ``training`` and score those of ``docs``.

    One row per document: doc_id, n_tokens, n_known, train_tokens, base_score (each token by its
    own frequency, with half a count added to every word and to the unseen class) and score, the
    tree's log10 probability of the text. With no training text every token counts as unseen."""
    folder = run_dir(docs.sparkSession, "suffix-tree")
    tree = fit(training, folder)
    common, least = _common(tree.weights)
    shared = docs.sparkSession.sparkContext.broadcast((common.index.to_numpy(), common["weight"].to_numpy(), common["base"].to_numpy()))
    bits, total = bucket_bits(tree.total), tree.total
    nothing = math.log10(0.5 / (total + 0.5 * (tree.vocabulary + 1)))
    unseen = math.log10(tree.unseen)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, weight, base = shared.value
        index, numbers = pd.Index(keys), itertools.count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                found, offsets = tokens(part.column("text"))
                row = np.repeat(np.arange(part.num_rows, dtype=np.uint32), np.diff(offsets))
                sums, others, rows = np.zeros((3, part.num_rows)), [], []
                for key, _, last in runs(found, offsets):
                    at = index.get_indexer(key.view(np.int64)) if len(index) else np.full(len(key), -1)
                    hit, owner = at >= 0, row[last]
                    # Only single words count towards the base score.
                    for k, values in enumerate((weight, base, base > 0) if key is found else (weight,)):
                        sums[k] += np.bincount(owner[hit], values[at[hit]], part.num_rows)
                    others.append(key[~hit])
                    rows.append(owner[~hit])
                others, rows = np.concatenate(others), np.concatenate(rows)
                order = np.argsort(others)
                others, rows, number = others[order], rows[order], next(numbers)
                own = pa.StructArray.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(np.diff(offsets)), *map(pa.array, sums)], fields=list(about))
                own = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number % (1 << bits)], pa.int32()), pa.array([number]), pa.array([b""], pa.binary()),
                     pa.array([b""], pa.binary()), own], names=names)
                dealt = [(k, packed, _packed(rows[at])) for k, at, packed in _dealt(others, bits)]
                if dealt:
                    bucket, packed, owners = zip(*dealt)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bucket, pa.int32()), pa.array([number] * len(dealt)), pa.array(packed, pa.binary()),
                         pa.array(owners, pa.binary()), pa.nulls(len(dealt), own.type)], names=names)

    def weigh(asked: pa.Table, held: pa.Table) -> pa.Table:
        """The weights of the runs that each slice asked for, with the rows they belong to."""
        keys, weight, base = (np.concatenate([np.zeros(0, kind), *_unpacked(held.column(c), kind)]) for c, kind in (
            ("keys", np.uint64), ("weights", np.float32), ("bases", np.float32)))
        keys, out = np.cumsum(keys, dtype=np.uint64), []
        for asks, rows in zip(_unpacked(asked.column("keys"), np.uint64), _unpacked(asked.column("rows"), np.uint32)):
            asks = np.cumsum(asks, dtype=np.uint64)
            at = np.searchsorted(keys, asks)
            hit = np.append(keys, np.uint64(0))[at] == asks
            hit &= at < len(keys)
            out.append((_packed(rows[hit]), _packed(weight[at[hit]]), _packed(base[at[hit]])))
        columns = zip(*out) if out else ([], [], [])
        return pa.table([asked.column("slice"), *(pa.array(c, pa.binary()) for c in columns), asked.column("own")],
                        names=["slice", "rows", "weights", "bases", "own"])

    def add(table: pa.Table) -> pa.Table:
        own = pa.concat_arrays(table.column("own").chunks).flatten()
        doc_id, sizes, weight, base, seen = own.flatten()
        rows = np.concatenate(_unpacked(table.column("rows"), np.uint32))
        weights, bases = (np.concatenate(_unpacked(table.column(c), np.float32)) for c in ("weights", "bases"))
        weight, base, seen = (x.to_numpy() + np.bincount(rows, more, len(own)) for x, more in (
            (weight, weights), (base, bases), (seen, bases > 0)))
        sizes = sizes.to_numpy()
        return pa.table({"doc_id": doc_id, "n_tokens": sizes, "n_known": np.rint(seen).astype(np.int64),
                         "train_tokens": np.full(len(own), total, np.int64), "base_score": base + sizes * nothing,
                         "score": weight / math.log(10) + sizes * unseen})

    names = ["bucket", "slice", "keys", "rows", "own"]
    about = pa.struct([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("weight", pa.float64()),
                       ("base", pa.float64()), ("seen", pa.float64())])
    own = "own array<struct<doc_id: long, n_tokens: long, weight: double, base: double, seen: double>>"
    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    held = written_once(_by_bucket(tree.weights.where(F.col("n") < least), bits), folder, "weights")
    removed(docs, folder, "tree")
    scored = []
    for part in range(PARTS):
        asked = (docs.select("doc_id", "text").where(F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)) == part)
                 .mapInArrow(send, f"bucket int, slice long, keys binary, rows binary, {own}"))
        found = (asked.groupBy("bucket").cogroup(held.groupBy("bucket"))
                 .applyInArrow(weigh, f"slice long, rows binary, weights binary, bases binary, {own}")
                 .groupBy("slice").applyInArrow(add, schema))
        scored.append(written_once(found, folder, f"scores_{part}"))
    return reduce(DataFrame.union, scored)
