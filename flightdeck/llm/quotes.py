"""Conversations rebuilt from messages that quote each other.

Leading ``>`` marks give each line its quote level. Paragraphs are the passages: those of level
0 are the message's own words, the others quote earlier messages. Passages are normalised (case
and white space) and hashed, and a quoted one is linked to the latest earlier message that has
it among its own. A message answers the message behind its shallowest linked level, which is
its direct parent unless that one is missing. Replies lead back to the message that started the
conversation; the result is in reply order and free of quotes.

Earlier means a smaller message_id. A passage that very many messages share, such as a greeting,
is searched in ranges of ids: inside the range first, then in the sums of the ranges before.

A null text is empty. Messages with a null id are returned unlinked. Of repeated ids each row
is returned, with the same links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.llm.tables import written
from flightdeck.session import run_dir

_MARKS = re.compile(r"(?:[ \t]*>)*")


def passages(text: str) -> list[tuple[int, str]]:
    """(quote level, passage) of each paragraph, in order."""
    found: list[tuple[int, list[str]]] = []
    fresh = True
    for line in text.split("\n"):
        marks = _MARKS.match(line).group()
        level, words = marks.count(">"), line[len(marks):].removeprefix(" " if marks else "")
        if not words.strip():
            fresh = True
        elif fresh or found[-1][0] != level:
            found.append((level, [words]))
            fresh = False
        else:
            found[-1][1].append(words)
    return [(level, "\n".join(lines)) for level, lines in found]


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parsed = [passages(text) for text in batch["text"]]
        batch["body"] = ["\n\n".join(p for level, p in found if level == 0) for found in parsed]
        batch["passages"] = [[{"level": level, "passage": " ".join(p.lower().split())} for level, p in found]
                             for found in parsed]
        yield batch[["message_id", "body", "passages"]]


def _latest_holder(quoted: DataFrame, own: DataFrame) -> DataFrame:
    """``quoted`` (message_id, level, hash) with ``origin``, the latest earlier message of ``own``."""
    parts = max(int(own.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2)
    bounds = sorted(set(own.select(F.col("message_id").cast("double").alias("id"))
                        .approxQuantile("id", [k / parts for k in range(1, parts)], 0.2 / parts)))
    part = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("message_id"))) if bounds else F.lit(0)
    rows = (own.select("message_id", F.lit(None).cast("int").alias("level"), "hash")
            .union(quoted.select("message_id", "level", "hash")).withColumn("part", part))
    holder = F.when(F.col("level").isNull(), F.col("message_id"))
    near = Window.partitionBy("hash", "part").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    far = Window.partitionBy("hash").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("hash", "part").agg(F.max(holder).alias("last"))
              .select("hash", "part", F.max("last").over(far).alias("before")))
    return (rows.withColumn("near", F.max(holder).over(near)).where("level is not null")
            .join(before, ["hash", "part"])
            .select("message_id", "level", F.coalesce("near", "before").alias("origin")).where("origin is not null"))


def conversations(messages: DataFrame) -> DataFrame:
    """One row per message: conversation_id (the first message's id), depth (replies since then),
    message_id, parent_id and body, ordered by conversation and depth."""
    folder = run_dir(messages.sparkSession, "conversations")
    parsed = written(messages.select("message_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        _parse, "message_id long, body string, passages array<struct<level:int,passage:string>>"), folder, "parsed")
    found = (parsed.where("message_id is not null").select("message_id", F.inline("passages"))
             .select("message_id", "level", F.unhex(F.md5("passage")).alias("hash")).distinct())
    origins = _latest_holder(found.where("level > 0"), found.where("level = 0"))
    links = written(origins.groupBy("message_id").agg(F.max(F.struct(-F.col("level"), "origin")).alias("best"))
                    .select("message_id", F.col("best.origin").alias("parent_id")), folder, "links")

    # Each pass doubles how far back the open messages have followed their replies.
    ids = parsed.where("message_id is not null").select("message_id").distinct()
    paths = written(ids.join(links, "message_id", "left").select(
        "message_id", F.coalesce("parent_id", "message_id").alias("root"),
        F.col("parent_id").isNotNull().cast("long").alias("depth"), F.col("parent_id").isNotNull().alias("open")),
        folder, "paths_0")
    steps = 0
    while not paths.where("open").isEmpty():
        further = paths.where("depth > 0").select(F.col("message_id").alias("root"), F.col("root").alias("next"),
                                                  F.col("depth").alias("more"))
        moved = paths.where("open").join(further, "root", "left").select(
            "message_id", F.coalesce("next", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("open"))
        steps += 1
        paths = written(paths.where("not open").union(moved), folder, f"paths_{steps}")
    paths = paths.drop("open")
    order = ["conversation_id", "depth", "message_id"]
    return (parsed.select("message_id", "body").join(paths, "message_id", "left").join(links, "message_id", "left")
            .select(F.col("root").alias("conversation_id"), "depth", "message_id", "parent_id", "body")
            .repartitionByRange(*order).sortWithinPartitions(*order))
