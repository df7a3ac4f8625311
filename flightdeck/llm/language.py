"""Language identification by prediction by partial matching (PPM) over bytes.

Each language has a tree of byte contexts up to ``ORDER`` long with frozen counts. The code
length of a byte is that of its longest known context; where the byte is new to a context, the
coder pays for an escape and goes on with the next shorter one, at last with 8 bits. The
language that codes the whole text in the fewest bits wins. Texts are lower-cased first.

The counts come from a sample of the labelled texts: all of them are cut into pieces of up to
``PIECE`` characters, and at most ``SAMPLE_PIECES`` of each language are drawn by a hash, from
wherever in a text they stand. That bounds the model, which is sent to every task. Everything else
covers all rows and whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.llm.words import slices, text_bytes

ORDER = 3
SAMPLE_PIECES = 4000
PIECE = 2048
#: Text scored at once; each byte takes some 40 bytes of working memory.
SLICE_BYTES = 1 << 20
UNDETERMINED = "und"
#: Languages up to which their thresholds are broadcast; more are joined by shuffle.
BROADCAST_LANGUAGES = 10_000


class ContextTrees(NamedTuple):
    """Frozen counts of all languages. ``grams[k]`` holds the distinct runs of k context bytes
    and the byte after them, the latest byte lowest; ``counts[k]`` their count per language."""

    languages: list[str]
    grams: list[np.ndarray]
    counts: list[np.ndarray]


def byte_grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the lower-cased texts with the ``ORDER`` bytes before it (zeros before the
    start of a text), and the offsets of the rows."""
    data, offsets = text_bytes(pc.utf8_lower(column))
    grams = data.astype(np.uint32)
    for k in range(1, ORDER + 1):
        grams[k:] |= data[:-k].astype(np.uint32) << np.uint32(8 * k)
    for k in range(ORDER):
        at = offsets[:-1] + k
        at = at[at < offsets[1:]]
        grams[at] &= np.uint32((1 << 8 * (k + 1)) - 1)
    return grams, offsets


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            grams, offsets = byte_grams(part.column("text"))
            names = part.column("lang").dictionary_encode()
            language = np.repeat(names.indices.to_numpy().astype(np.uint64), np.diff(offsets))
            found, counts = np.unique(language << np.uint64(32) | grams, return_counts=True)
            yield pa.RecordBatch.from_arrays([
                names.dictionary.take(pa.array((found >> np.uint64(32)).astype(np.int64))),
                pa.array((found & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(counts)],
                names=["lang", "gram", "n"])


def fit(labelled: DataFrame) -> ContextTrees:
    """Learn from the columns text and lang; rows without either are left out."""
    number = F.explode(F.sequence(F.lit(0), F.floor((F.greatest(F.char_length("text"), F.lit(1)) - 1) / PIECE)))
    pieces = (labelled.where("text is not null and lang is not null").select("text", "lang", number.alias("number"))
              .withColumn("draw", F.shiftrightunsigned(F.xxhash64("text", "number"), 1)))
    # Copies count once. Only about twice the sample of each language is ordered.
    marks = pieces.select("lang", "draw").distinct()
    sizes = marks.groupBy("lang").agg(F.count("*").alias("pieces"))
    few = sizes.limit(BROADCAST_LANGUAGES + 1).count() <= BROADCAST_LANGUAGES

    def met(df: DataFrame, table: DataFrame) -> DataFrame:
        return df.join(F.broadcast(table) if few else table, "lang")

    low = met(marks, sizes).where(F.col("draw") / float(1 << 63) <= 2.0 * SAMPLE_PIECES / F.col("pieces"))
    order = Window.partitionBy("lang").orderBy("draw")
    drawn = (low.withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_PIECES)
             .groupBy("lang").agg(F.max("draw").alias("last")))
    piece = F.substr("text", (F.col("number") * PIECE + 1).cast("int"), F.lit(PIECE))
    sample = met(pieces, drawn).where("draw <= last").select("lang", "draw", piece.alias("text")).distinct()
    table = (sample.mapInArrow(_count, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(table["lang"].unique())
    column = table["lang"].map({x: k for k, x in enumerate(languages)}).to_numpy(dtype=np.int64)
    grams, counts = [], []
    for k in range(ORDER + 1):
        mask = np.uint32((1 << 8 * (k + 1)) - 1)
        found, place = np.unique(table["gram"].to_numpy().astype(np.uint32) & mask, return_inverse=True)
        total = np.zeros((len(found), len(languages)))
        np.add.at(total, (place, column), table["n"].to_numpy())
        grams.append(found)
        counts.append(total)
    return ContextTrees(languages, grams, counts)


class Coder:
    """Exact code lengths, in bits, under frozen context trees."""

    def __init__(self, trees: ContextTrees):
        self.trees = trees
        self.grams = [pd.Index(g) for g in trees.grams]
        self.contexts, self.totals = [], []
        for found, counts in zip(trees.grams, trees.counts, strict=True):
            contexts, place = np.unique(found >> np.uint32(8), return_inverse=True)
            totals = np.zeros((2, len(contexts) + 1, counts.shape[1]))
            np.add.at(totals[0], place, counts)
            np.add.at(totals[1], place, counts > 0)
            self.contexts.append(pd.Index(contexts))
            self.totals.append(totals)
        self.counts = [np.vstack([c, np.zeros((1, c.shape[1]))]) for c in trees.counts]

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Bits for the last byte of each gram, by language."""
        bits = np.zeros((len(grams), len(self.trees.languages)))
        waiting = np.ones(bits.shape, dtype=bool)
        for k in range(ORDER, -1, -1):
            part = grams & np.uint32((1 << 8 * (k + 1)) - 1)
            count = self.counts[k][self.grams[k].get_indexer(part)]
            total, distinct = self.totals[k][:, self.contexts[k].get_indexer(part >> np.uint32(8))]
            coded = waiting & (count > 0)
            escaped = waiting & (count == 0) & (total > 0)
            bits[coded] += np.log2((total + distinct)[coded] / count[coded])
            bits[escaped] += np.log2((total + distinct)[escaped] / distinct[escaped])
            waiting &= ~coded
        bits[waiting] += 8
        return bits

    def text_bits(self, column: pa.Array) -> np.ndarray:
        """Bits for each whole text, by language."""
        grams, offsets = byte_grams(column)
        code, distinct = pd.factorize(grams)
        bits = self.bits(distinct)
        result = np.zeros((len(offsets) - 1, bits.shape[1]))
        some = np.flatnonzero(np.diff(offsets))
        for k in range(bits.shape[1] if len(some) else 0):
            result[some, k] = np.add.reduceat(np.ascontiguousarray(bits[:, k])[code], offsets[some])
        return result


def identify(docs: DataFrame, trees: ContextTrees, columns: list[str] | None = None) -> DataFrame:
    """``columns`` (all by default) of ``docs`` with lang_pred and score, the winner's share of probability among all languages.

    A text that is null or has no letter is ``und`` with score 0, as is every text when nothing
    was learned. Equal code lengths go to the first language by name. Columns of the same names
    are replaced."""
    kept = [c for c in columns or docs.columns if c.lower() not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(shared.value)
        names = [*coder.trees.languages, UNDETERMINED]
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                column = part.column("text")
                best = np.full(part.num_rows, len(names) - 1)
                score = np.zeros(part.num_rows)
                if len(names) > 1:
                    lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False)
                    lettered = lettered.to_numpy(zero_copy_only=False)
                    bits = coder.text_bits(column)
                    best[lettered] = bits.argmin(axis=1)[lettered]
                    share = np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
                    score[lettered] = 1 / share[lettered]
                yield pa.RecordBatch.from_arrays(
                    [*part.select(kept).columns, pa.array([names[k] for k in best], pa.string()), pa.array(score)],
                    names=[*kept, "lang_pred", "score"])

    schema = T.StructType([*docs.select(*kept).schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return docs.select(*[c for c in kept if c != "text"], "text").mapInArrow(run, schema)
