"""Hand-typed airport names that differ only by typing errors, grouped by their commonest spelling.

Two spellings are close if at most two errors turn one into the other. Then one error in each leads
to a common text. So every spelling is sent to all texts that one error makes of it, and each such
text tells its spellings which of them is mentioned most. No pair of spellings is compared, and the
work grows with the number of spellings, also where an airport has very many of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.session import run_dir, saved


def spelling(name: Column) -> Column:
    """Lower case, no outer white space, one space for each inner run of it; null if nothing is left."""
    text = F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))
    return F.when(text != "", text)


def one_error(text: Column, letters: Column) -> Column:
    """The text and all texts that one error makes of it: a character inserted, removed or replaced (by
    one of the array ``letters``) or two neighbours swapped. Repeats are possible."""
    size = F.char_length(text)

    def part(begin: Column | int, length: Column | int) -> Column:
        return F.substr(text, begin if isinstance(begin, Column) else F.lit(begin), length if isinstance(length, Column) else F.lit(length))

    places = F.sequence(F.lit(1), size)
    removed = F.transform(places, lambda k: F.concat(part(1, k - 1), part(k + 1, size)))
    swapped = F.transform(places, lambda k: F.concat(part(1, k - 1), part(k + 1, 1), part(k, 1), part(k + 2, size)))
    replaced = F.flatten(F.transform(places, lambda k: F.transform(letters, lambda x: F.concat(part(1, k - 1), x, part(k + 1, size)))))
    inserted = F.flatten(F.transform(F.sequence(F.lit(0), size), lambda k: F.transform(
        letters, lambda x: F.concat(part(1, k), x, part(k + 1, size)))))
    return F.concat(F.array(text), removed, swapped, replaced, inserted)


def name_variants(spark: SparkSession, mentions: DataFrame) -> DataFrame:
    """One row per airport_code and spelling of ``mentions`` (airport_code, airport_name): mentions and
    main_spelling. Each spelling points to the most mentioned of those close to it (of equal ones the
    smallest text), and the main spelling is where the pointers end. Rows without a code or a name
    are left out."""
    folder = run_dir(spark, "name_variants")
    counted = saved(mentions.select("airport_code", spelling(F.col("airport_name")).alias("spelling"))
                    .where("airport_code is not null and spelling is not null")
                    .groupBy("airport_code", "spelling").agg(F.count(F.lit(1)).alias("mentions")), f"{folder}/spellings")
    # A character that no spelling of the airport has can't stand in a text between two of them.
    letters = (counted.select("airport_code", F.explode(F.array_distinct(F.split("spelling", ""))).alias("letter"))
               .where("letter != ''").groupBy("airport_code").agg(F.collect_set("letter").alias("letters")))
    texts = F.array_distinct(F.transform(one_error(F.col("spelling"), F.col("letters")), lambda x: F.xxhash64(x)))
    sent = counted.join(letters, "airport_code").select("airport_code", "spelling", "mentions", F.explode(texts).alias("between"))
    # One text is one error away from a bounded number of spellings, so no group is large.
    best = F.min(F.struct(-F.col("mentions"), "spelling")).over(Window.partitionBy("airport_code", "between"))
    pointers = saved(sent.select("airport_code", "spelling", best.alias("best")).groupBy("airport_code", "spelling")
                     .agg(F.min("best")["spelling"].alias("main")), f"{folder}/pointers_0")

    # Each round doubles the length of the way that has been followed.
    step, moved = 0, True
    while moved:
        step += 1
        onward = pointers.select("airport_code", F.col("spelling").alias("main"), F.col("main").alias("next"))
        pointers = saved(pointers.join(onward, ["airport_code", "main"]).select(
            "airport_code", "spelling", F.col("next").alias("main"), (F.col("next") != F.col("main")).alias("moved")),
            f"{folder}/pointers_{step}")
        moved = pointers.where("moved").limit(1).count() > 0
    return counted.join(pointers, ["airport_code", "spelling"]).select(
        "airport_code", "spelling", "mentions", F.col("main").alias("main_spelling"))
