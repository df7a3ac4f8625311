"""Day summaries of distinct flights, and groups of misspelt airport names."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pytest

from helpers import sf_dir
from flightdeck import queries as q
from flightdeck.operators.name_variants import name_variants

MENTIONS = "airport_code string, airport_name string"


def one_error(text: str, letters: str) -> set[str]:
    cuts = [(text[:k], text[k:]) for k in range(len(text) + 1)]
    return ({text} | {a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
            | {a + x + b[1:] for a, b in cuts if b for x in letters} | {a + x + b for a, b in cuts for x in letters})


def plain_variants(rows) -> dict:
    """Two errors after one another, tried on every spelling."""
    counts = Counter((code, " ".join(name.lower().split())) for code, name in rows if code is not None and name and name.strip())
    main = {}
    for code in {c for c, _ in counts}:
        own = {s: n for (c, s), n in counts.items() if c == code}
        letters = "".join(sorted(set("".join(own))))
        near = {s: {t for m in one_error(s, letters) for t in one_error(m, letters)} & own.keys() for s in own}
        best = {s: min(near[s], key=lambda t: (-own[t], t)) for s in own}
        for s in own:
            end = s
            while best[end] != end:
                end = best[end]
            main[code, s] = (own[s], end)
    return main


def test_variants_equal_a_plain_search(spark):
    """The names and their errors are made up."""
    draw = random.Random(4)
    rows = [("A", "ca"), ("A", "abc"), ("A", "abc"), ("B", "abc"), ("A", "x"), ("A", "é"), (None, "abc"), ("A", None), ("A", " "),
            ("C", "North  Field"), ("C", "north field "), ("C", "NORTH FIELD"), ("D", "ab"), ("D", "ba"), ("", "nowhere")]
    for code in "EF":
        for _ in range(120):
            name = list(draw.choice(["lima", "limoges", "lisbon", "li"]))
            for _ in range(draw.choice([0, 0, 1, 2, 3])):
                name.insert(draw.randrange(len(name) + 1), draw.choice("ae ño"))
                del name[draw.randrange(len(name))]
            rows.append((code, "".join(name)))
    found = name_variants(spark, spark.createDataFrame(rows, MENTIONS))
    assert {(r.airport_code, r.spelling): (r.mentions, r.main_spelling) for r in found.collect()} == plain_variants(rows)
    assert name_variants(spark, spark.createDataFrame([], MENTIONS)).count() == 0


def test_variants_of_the_sample_equal_a_plain_search(spark):
    for folder in ("sf0.001", "odd"):
        rows = duckdb.sql(f"SELECT airport_code, airport_name FROM '{sf_dir(folder)}/airport_mentions.parquet'").fetchall()
        rows = [r for r in rows if r[0] is None or r[0] < "G"]
        found = q.airport_name_variants(spark, sf_dir(folder)).where("airport_code < 'G'")
        assert {(r.airport_code, r.spelling): (r.mentions, r.main_spelling) for r in found.collect()} == plain_variants(rows)
