"""Periodic runs, conversation repair and sharding against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import heapq
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from flightdeck.llm import sharding
from flightdeck.llm.periodic_runs import find_runs, periodic_runs
from flightdeck.llm.turn_repair import repair

TEXTS = "doc_id long, text string"


# --- periodic runs -----------------------------------------------------------------------

def runs_by_brute_force(words: list) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 3 + 1):
        begin = 0
        while begin + period < len(words):
            end = begin
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - begin + period
            if end > begin and length >= max(24, 3 * period):
                stretch = words[begin:begin + length]
                if not any(stretch[q:] == stretch[:-q] for q in range(1, period)):
                    found.append((begin, length, period))
            begin = max(end, begin + 1)
    return sorted(found)


@pytest.mark.parametrize("letters", [1, 2, 3, 40])
def test_runs_equal_brute_force(letters):
    draw = random.Random(letters)
    for _ in range(150):
        words: list[int] = []
        while len(words) < 300:
            block = [draw.randrange(letters) for _ in range(draw.choice([1, 2, 5, 13, 29, 47]))]
            if words and draw.random() < 0.3:
                block = words[-draw.randrange(1, 60):]
            words += block * draw.choice([1, 1, 2, 3, 4, 7])
        words = words[:draw.randrange(1, 500)]
        assert [tuple(r) for r in periodic_runs(np.array(words))] == runs_by_brute_force(words)


def test_runs_of_fibonacci_words():
    a, b = [0], [0, 1]
    while len(b) < 500:
        a, b = b, b + a
    assert [tuple(r) for r in periodic_runs(np.array(b))] == runs_by_brute_force(b)


def test_odd_texts_have_defined_runs(spark):
    line = " ".join(f"w{k}" for k in range(40))
    rows = [(1, None, "x"), (2, "", "x"), (3, " \t\n", "x"), (4, "go on " * 30, "x"), (4, "go on " * 30, "x"),
            (None, f"before {line} {line}\n{line} after", None), (6, "long " * 200_000, "x")]
    docs = spark.createDataFrame(rows, f"{TEXTS}, runs string")
    found = find_runs(docs, ["doc_id", "runs"]).toDF("doc_id", "mine", "n_words", "runs", "strongest", "collapsed_text").collect()
    by_id = defaultdict(list)
    for r in found:
        by_id[r.doc_id].append((r.mine, r.n_words, [tuple(x) for x in r.runs], r.strongest and tuple(r.strongest), r.collapsed_text))
    assert by_id[1] == by_id[2] == by_id[3] == [("x", 0, [], None, "")]
    assert by_id[4] == [("x", 30, [(0, 30, 1)], (0, 30, 1), "go on")] * 2
    assert by_id[None] == [(None, 122, [(1, 120, 40)], (1, 120, 40), f"before {line} after")]
    assert by_id[6] == [("x", 200_000, [(0, 200_000, 1)], (0, 200_000, 1), "long")]
    assert find_runs(docs.limit(0)).count() == 0


# --- conversation repair -------------------------------------------------------------------

def repaired_by_uniform_cost(turns: list[tuple]) -> tuple:
    """Expands states by (cost, letters), so the first complete one is the answer."""
    seen, faults = set(), []
    for _, role, text in turns:
        last = text.strip(" \t\n\x0b\f\r")[-1:]
        faults.append("b" if not last else "d" if (role, text) in seen else "t" if last not in ".!?" else "-")
        seen.add((role, text))
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, place, state, kept = heapq.heappop(heap)
        if place == len(turns) and state in ("", "a"):
            break
        if (place, state) in done:
            continue
        done.add((place, state))
        follows = "a" if state == "u" else "u"
        role = "assistant" if follows == "a" else "user"
        heapq.heappush(heap, (cost + 5, letters + "I", place, follows, (*kept, f"{role}:")))
        if place == len(turns):
            continue
        _, own, text = turns[place]
        heapq.heappush(heap, (cost + 2, letters + "D", place + 1, state, kept))
        if faults[place] not in "bd":
            extra = 5 * (faults[place] == "t")
            heapq.heappush(heap, (cost + 1 + extra, letters + "R", place + 1, follows, (*kept, f"{role}:{text}")))
            if own[:1] == follows or (state == "" and own[:1] == "s"):
                heapq.heappush(heap, (cost + extra, letters + "K", place + 1, own[:1], (*kept, f"{own}:{text}")))
    numbers = {t for t, _, _ in turns if t is not None}
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("b"), faults.count("d"),
            faults.count("t"), illegal, cost, letters, hashlib.sha256("\n".join(kept).encode()).hexdigest())


def test_repairs_equal_uniform_cost_search(spark):
    """The turns are made up; conversation 0 is far longer than a segment of the search."""
    draw = random.Random(7)
    texts = ["Yes.", "No!", "Maybe", "", " \n", "Why?", "So it is. ", "and then"]
    conversations = {}
    for conv_id in range(60):
        size = 700 if conv_id == 0 else draw.randrange(1, 12)
        numbers = sorted((draw.choice([None, *range(15)]) if conv_id else k for k in range(size)), key=lambda t: (t is not None, t or 0))
        turns = [(t, draw.choice(["user", "assistant", "user", "assistant", "system", "tool", " "]),
                  draw.choice([*texts, f"Turn {k}."])) for k, t in enumerate(numbers)]
        conversations[conv_id] = sorted(turns, key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
    rows = [(c, *turn) for c, turns in conversations.items() for turn in turns]
    draw.shuffle(rows)
    found = repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: tuple(r)[1:] for r in found.collect()} == {
        c: repaired_by_uniform_cost(turns) for c, turns in conversations.items()}


def test_odd_conversations_are_repaired(spark):
    kind = "conv_id long, turn int, role string, text string, row string, first string"
    rows = [(None, None, None, None, "a", "b"), (1, 1, "user", "Hello.", None, None), (1, 1, "user", "Hello.", None, None),
            (2, 5, "system", "Be brief.", "a", "b")]
    turns = spark.createDataFrame(rows, kind)
    every = spark.createDataFrame([(1,), (9,), (None,)], "conv_id long")
    found = {r.conv_id: (r.blank, r.duplicate, r.cost, r.audit) for r in repair(turns, every).collect()}
    # A lone user turn is cheaper to delete than to answer.
    assert found == {None: (1, 0, 2, "D"), 1: (0, 1, 4, "DD"), 9: (0, 0, 0, "")}
    assert repair(turns.limit(0)).count() == 0


# --- sharding ------------------------------------------------------------------------------

def test_best_fit_takes_the_tightest_bin():
    draw = random.Random(3)
    for _ in range(200):
        sizes = sorted((draw.randrange(1, draw.choice([10, 5000])) for _ in range(draw.randrange(60))), reverse=True)
        capacity = max(sizes, default=1) + draw.randrange(3000)
        rooms, expected = [], []
        for size in sizes:
            fitting = [(room, k) for k, room in enumerate(rooms) if room >= size]
            if not fitting:
                rooms.append(capacity)
            k = min(fitting)[1] if fitting else len(rooms) - 1
            rooms[k] -= size
            expected.append(k)
        assert sharding.best_fit_decreasing(sizes, capacity) == expected


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = [(k, f"text {k} " * (1 + k % 50)) for k in range(3000)]
    # One text makes up a third of the bytes; repeated rows, nulls and empty texts are in between.
    total = sum(len(t) + 1 for _, t in rows)
    rows += [(5000 + k, "copy " * 20) for k in range(total // 2 // 101)] + [(7, "twice é")] * 2 + [(None, None), (None, ""), (8, None)]
    docs = spark.createDataFrame(rows, TEXTS).withColumnRenamed("doc_id", "x").selectExpr("x as doc_id", "text", "x as shard", "text as key")
    found = sharding.shard_groups(docs.repartition(7)).collect()
    expected = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == expected
    slots, sizes, homes = defaultdict(list), Counter(), defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
        homes[r.text_crc32].add(r.shard)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert all(len(x) == 1 for x in homes.values())
    largest, *others = sorted(sizes.values(), reverse=True)
    assert largest == sum(n for (_, _, c), n in expected.items() if c == zlib.crc32(b"copy " * 20)) * 101
    assert len(others) == 7 and max(others) - min(others) <= 0.001 * max(others)


def test_few_or_no_texts_give_fewer_shards(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], TEXTS)
    assert sorted((r.doc_id, r.slot) for r in sharding.shard_groups(docs).collect()) == [(1, 0), (2, 0)]
    assert sharding.shard_groups(docs.limit(0)).count() == 0
