"""Corpus jobs over a folder of Parquet tables, as functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm import exact_dedup, language, mixture, near_dedup, packing, sharding, substring_dedup, suffix_tree
from flightdeck.session import table_path


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to the held-out fold, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, those cut as part of a passage that an earlier document holds,
    and a digest of what is left."""
    found = substring_dedup.remove_repeats(_documents(spark, data_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "repeats")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the one that stays of all with the same text; the newer half of the
    table is deduplicated against the older half as its snapshot."""
    return exact_dedup.exact_duplicates(*exact_dedup.halves(_documents(spark, data_dir)))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under a suffix tree that never saw the held-out fifth."""
    held_out = _in_fold(5, 1)
    docs = _documents(spark, data_dir)
    # The fold follows from the id, so it is added to the result.
    scores = suffix_tree.score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document, or piece of one, in sequences of 8,192 bytes."""
    return packing.pack(packing.measured(_documents(spark, data_dir)))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a mixture as large as the corpus, each at most twice."""
    chosen = mixture.mixed(_documents(spark, data_dir), columns=["doc_id"])
    return chosen.select("row.doc_id", "domain", "lang", "source", "tokens", "epoch")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of each document."""
    return near_dedup.near_duplicates(_documents(spark, data_dir)).drop("key")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document by a model that never saw the held-out quarter."""
    docs, held_out = _documents(spark, data_dir), _in_fold(4, 2)
    trees = language.fit(docs.where(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), trees,
                             columns=["doc_id", "held_out"])


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in eight shards of nearly equal bytes that never part equal texts."""
    return sharding.shard_groups(_documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
