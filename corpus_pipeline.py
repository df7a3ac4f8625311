"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written as Parquet
and read again as the next stage's documents. All but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm import exact_dedup, language, mixture, near_dedup, packing
from flightdeck.llm.tables import written
from flightdeck.session import run_dir, table_path

#: Share of the tokens that the mixture keeps; each document is taken once at most.
MIXTURE_SHARE = 0.8


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which a language can be told; texts that are null or without letters go. A
    document without a language gets the one that was found."""
    others = [c for c in docs.columns if c != "text"]
    found = language.identify(docs.select(F.struct(*others).alias("row"), "text"), language.fit(docs))
    columns = {c: F.col("row")[c] for c in others} | {"text": F.col("text")}
    columns["lang"] = F.coalesce(columns["lang"], "lang_pred")
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select(*[columns[c].alias(c) for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, the one with the largest doc_id."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates, the one with the smallest doc_id."""
    return near_dedup.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents chosen so that domains, languages and sources come near their target weights."""
    return mixture.mixed(docs, share=MIXTURE_SHARE, max_epochs=1).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each document, or piece of one, in the training sequences."""
    return packing.pack(packing.measured(docs))


STAGES = [
    ("language identification", identify_language),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last stage's result."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for k, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, data_dir), folder, f"stage_{k}")
    return docs
