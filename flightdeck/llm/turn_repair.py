"""Repair of conversations whose turns are damaged: the cheapest edits that restore their structure.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Roles are told by their first letter. Edits, in order of their letters:

- D deletes a turn (cost 2). Blank turns and repeats of an earlier role and text must be deleted.
- I inserts an empty user or assistant turn anywhere (5).
- K keeps a turn (0).
- R gives a turn the role user or assistant (1).

A turn that ends without ``.``, ``!`` or ``?`` is truncated; keeping or rerolling it costs 5 more.
The repair is the cheapest sequence of edits, and of equally cheap ones the first in ASCII order.

It is found by iterative-deepening A*: a depth-first search that tries the edits in ASCII order
under a rising bound on the cost, and remembers for each state the budget with which it failed. The
first sequence accepted is the answer. The search covers at most ``SEGMENT`` turns at a time, from
each state in which a segment can begin to each in which it can end, and the segments of a
conversation are then chained. So a conversation of any length is searched by many tasks. Only its
chain of segments and the SHA-256 of its repaired text, which cannot be divided, pass through one
task, turn by turn.

Turns are taken by number, null first; equal numbers by role, then text, compared by its beginning.
Null roles and texts count as one space. A null conversation id is a conversation like others.
Repeated rows are repeats of a turn. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.tables import written
from flightdeck.session import run_dir

SEGMENT = 32
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5

_SPACE = " \t\n\x0b\f\r"
#: States by the last turn kept: none, system, user, assistant; and what may follow each.
_FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The user or assistant turn that may follow in each state.
_NEXT = ("u", "u", "a", "u")
_ROLES = {"u": "user", "a": "assistant"}
#: What has to be inserted at the end of a conversation in each state.
_CLOSING = ("", "II", "I", "")
_LEGAL = {"su", "ua", "au"}


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str, begin: int, end: int) -> tuple[int, str] | None:
    """Cost and letters of the repair that leads from state ``begin`` to ``end`` and closes with an
    edit of the last turn; None if there is none. Each turn is its role's initial, in upper case
    if truncated, or ``x`` if it must be deleted."""
    least = [0]
    for turn in reversed(turns):
        least.append(least[-1] + (DELETE if turn == "x" or turn.isupper() else 0 if turn in "sua" else REROLE))
    least.reverse()
    failed: dict[tuple[int, int], int] = {}

    def search(place: int, state: int, budget: int) -> str | None:
        if place == len(turns):
            return "" if state == end else None
        if budget < least[place] or failed.get((place, state), -1) >= budget:
            return None
        turn = turns[place]
        extra = TRUNCATED if turn.isupper() else 0
        after = _FOLLOWS[state][_NEXT[state]]
        edits = [("D", DELETE, place + 1, state), ("I", INSERT, place, after)]
        if turn != "x":
            if turn.lower() in _FOLLOWS[state]:
                edits.append(("K", extra, place + 1, _FOLLOWS[state][turn.lower()]))
            edits.append(("R", REROLE + extra, place + 1, after))
        for letter, cost, then, reached in edits:
            if cost <= budget:
                rest = search(then, reached, budget - cost)
                if rest is not None:
                    return letter + rest
        failed[place, state] = budget
        return None

    # Two insertions and a deletion of every turn reach any state that can be reached without
    # keeping a system turn; keeping a truncated one costs less than that.
    for bound in range(least[0], DELETE * len(turns) + 2 * INSERT + 1):
        found = search(0, begin, bound)
        if found is not None:
            return bound, found
    return None


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of consecutive turns of one conversation, each with its repairs by first and last
    state. Segments are numbered in the order of the partitions."""
    number = TaskContext.get().partitionId() << 32
    schema = pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("initials", pa.string()), ("faults", pa.string()),
                        ("turns", pa.list_(pa.int64())), ("routes", pa.list_(pa.struct(_ROUTE)))])

    def segments() -> Iterator[list[tuple]]:
        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "initial", "fault", "turn")), strict=True):
                if held and (len(held) == SEGMENT or row[0] != held[0][0]):
                    yield held
                    held = []
                held.append(row)
        if held:
            yield held

    rows, before = [], None
    for held in segments():
        conversations, initials, faults, turns = zip(*held, strict=True)
        opens = before is not None and before != conversations[:1]
        shape = "".join("x" if f in "bd" else i.upper() if f == "t" else i for i, f in zip(initials, faults, strict=True))
        routes = [{"begin": b, "end": e, "cost": found[0], "edits": found[1]}
                  for b in range(1 if opens else 4) for e in range(4) if (found := cheapest_edits(shape, b, e))]
        rows.append(dict(conv_id=held[0][0], segment=number, initials="".join(initials), faults="".join(faults),
                         turns=turns, routes=routes))
        number, before = number + 1, conversations[:1]
        if len(rows) == 1000:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, schema=schema)


_ROUTE = [("begin", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]


class _Conversation:
    """One conversation, read in two passes over its turns: first the segments, then the texts."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys("bdt", 0)
        self.illegal = self.distinct = 0
        self.initial, self.first, self.last = "", None, None
        # For each state: cost so far, rank of its edits among those of all states.
        self.reached = {0: (0, 0)}
        self.steps: list[dict[int, tuple[int, str]]] = []
        self.digest, self.state, self.separator = hashlib.sha256(), 0, b""
        self.edits = self.pending = None
        self.cost = 0

    def add(self, initials: str, faults: str, turns: list[int | None], routes: list[dict]) -> None:
        for fault in self.counts:
            self.counts[fault] += faults.count(fault)
        initials = self.initial + initials
        self.illegal += sum(initials[k:k + 2] not in _LEGAL for k in range(len(initials) - 1))
        self.initial = initials[-1]
        for turn in turns:
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.distinct, self.last = self.distinct + 1, turn
        # No edits of all turns so far are the beginning of others, so ranks settle every tie.
        best: dict[int, tuple[int, int, str, int]] = {}
        for route in routes:
            if route["begin"] in self.reached:
                cost, rank = self.reached[route["begin"]]
                way = (cost + route["cost"], rank, route["edits"], route["begin"])
                best[route["end"]] = min(best.get(route["end"], way), way)
        order = sorted(best, key=lambda end: best[end][1:3])
        self.reached = {end: (best[end][0], order.index(end)) for end in best}
        self.steps.append({end: (way[3], way[2]) for end, way in best.items()})

    def settle(self) -> None:
        """Chooses the way through all segments."""
        self.cost, _, state = min((cost + INSERT * len(_CLOSING[end]), rank, end)
                                  for end, (cost, rank) in self.reached.items())
        parts = [_CLOSING[state]]
        for step in reversed(self.steps):
            state, edits = step[state]
            parts.append(edits)
        self.edits = "".join(reversed(parts))
        self.pending, self.steps = iter(self.edits), []

    def write(self, role: str, text: str) -> None:
        self.digest.update(self.separator + f"{role}:{text}".encode())
        self.separator = b"\n"
        self.state = _FOLLOWS[self.state][role[0]]

    def edit(self, role: str | None = None, text: str = "") -> None:
        """Applies the edits up to that of the given turn, or all that are left."""
        for letter in self.pending:
            if letter == "K":
                self.write(role, text)
            elif letter != "D":
                self.write(_ROLES[_NEXT[self.state]], text if letter == "R" else "")
            if letter != "I" and role is not None:
                return

    def result(self) -> dict:
        self.edit()
        return {"gaps": self.last - self.first + 1 - self.distinct if self.distinct else 0,
                "blank": self.counts["b"], "duplicate": self.counts["d"], "truncated": self.counts["t"],
                "illegal": self.illegal, "cost": self.cost, "audit": self.edits, "repaired_sha256": self.digest.hexdigest()}


_FIGURES = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repairs conversations whose segments, then texts, follow one another."""
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in _FIGURES),
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])
    current, place, rows = None, None, []
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "initials", "faults", "turns", "routes", "role", "text"))
        for conv_id, initials, faults, turns, routes, role, text in zip(*columns, strict=True):
            if current is None or conv_id != place:
                if current is not None:
                    rows.append({"conv_id": place, **current.result()})
                current, place = _Conversation(), conv_id
            if routes is not None:
                current.add(initials, faults, turns, routes)
            else:
                if current.edits is None:
                    current.settle()
                current.edit(role, text)
        yield pa.RecordBatch.from_pylist(rows, schema=schema)
        rows = []
    if current is not None:
        yield pa.RecordBatch.from_pylist([{"conv_id": place, **current.result()}], schema=schema)


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): gaps (turn numbers that are
    missing between the first and the last), the blank, duplicate and truncated turns (each turn
    counts for its first fault), illegal (neighbours that may not follow one another), the cost and
    letters (``audit``) of the repair, and the SHA-256 of the repaired ``role:text`` lines.

    Conversations of ``conversations`` (conv_id) that have no turns get zeros and an empty repair."""
    folder = run_dir(turns.sparkSession, "turn-repair")
    rows = written(turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"), F.monotonically_increasing_id().alias("row")
    ).withColumns({"head": F.substring("text", 1, 32),
                   "digest": F.unhex(F.md5(F.concat(F.char_length("role"), F.lit(":"), "role", "text")))}), folder, "rows")

    repeats = (rows.groupBy(F.col("conv_id").alias("of"), F.col("digest").alias("same"))
               .agg(F.count("*").alias("copies"), F.min(F.struct("turn", "row")).alias("first")).where("copies > 1"))
    order = ["turn", "role", "head", "digest", "row"]
    initial, last = F.substring("role", 1, 1), F.substring(F.rtrim(F.col("text"), F.lit(_SPACE)), -1, 1)
    narrow = rows.select("conv_id", *order, F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"),
                         last.alias("last"))
    marked = narrow.join(repeats, narrow.conv_id.eqNullSafe(repeats.of) & (narrow.digest == repeats.same), "left").withColumn(
        "fault", F.when(F.col("last") == "", "b").when(F.col("first.row") != F.col("row"), "d")
        .when(~F.col("last").isin(".", "!", "?"), "t").otherwise("-"))
    segments = written(
        marked.repartitionByRange("conv_id", *order).sortWithinPartitions("conv_id", *order)
        .select("conv_id", "turn", "initial", "fault")
        .mapInArrow(_cut, "conv_id long, segment long, initials string, faults string, turns array<long>, "
                          "routes array<struct<begin: int, end: int, cost: long, edits: string>>"), folder, "segments")

    both = segments.unionByName(rows.select("conv_id", "text", *order), allowMissingColumns=True)
    found = (both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("segment").asc_nulls_last(), *order)
             .select("conv_id", "initials", "faults", "turns", "routes", "role", "text")
             .mapInArrow(_finish, ", ".join(["conv_id long", *(f"{c} long" for c in _FIGURES),
                                             "audit string, repaired_sha256 string"])))
    if conversations is None:
        return found
    every = conversations.select(F.col("conv_id").cast("long").alias("every")).distinct()
    nothing = {c: F.lit(0) for c in _FIGURES} | {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return every.join(found, every.every.eqNullSafe(found.conv_id), "left").select(
        F.col("every").alias("conv_id"), *(F.coalesce(c, other).alias(c) for c, other in nothing.items()))
