"""The current state of every flight, kept as a table, and the history behind it.

Layout of the state table::

    <root>/change-<number>-<id>/   the states of the flights in one delivery
    <root>/base-<number>-<id>/     every flight's state after the delivery of that number

A delivery is stored as a small change, so its cost does not depend on the size of the
table. Readers merge the newest base with the changes after it; every ``FOLD_EVERY``
deliveries a new base is written, which bounds what they have to merge. A delivery that is
written twice, as after a restart, has the same number and counts once. Deliveries may
come in any order of their times. The table assumes one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.session import committed_folders, write_committed

FOLD_EVERY = 24
STATE_KEY = ["flight_date", "flight_iata", "departure_iata", "departure_scheduled"]
STATE_COLUMNS = STATE_KEY + ["flight_status", "departure_delay", "arrival_delay",
                             "last_ingested_at", "versions"]
STATE = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in STATE_KEY]
    + [T.StructField("flight_status", T.StringType(), True),
       T.StructField("departure_delay", T.LongType(), True),
       T.StructField("arrival_delay", T.LongType(), True),
       T.StructField("last_ingested_at", T.TimestampType(), True),
       T.StructField("versions", T.LongType(), True),
       T.StructField("_batch", T.LongType(), True)])


def latest_state(deliveries: DataFrame) -> DataFrame:
    """Per flight key (flight date, flight code, departure code, scheduled departure),
    the most recently delivered state and the number of stored versions.

    The newest row is the greatest ingestion time, then batch, then status (null
    lowest); ``max`` over a struct ordered that way picks it inside the aggregate, so
    partial aggregation keeps one candidate per key and task.
    """
    newest = F.max(F.struct(
        F.col("ingested_at"), F.col("batch_id"), F.col("flight_status"),
        F.col("departure.delay").alias("departure_delay"),
        F.col("arrival.delay").alias("arrival_delay")))
    return (deliveries.groupBy(
        "flight_date", F.col("flight.iata").alias("flight_iata"),
        F.col("departure.iata").alias("departure_iata"),
        F.col("departure.scheduled").alias("departure_scheduled"))
        .agg(newest.alias("_n"), F.count(F.lit(1)).alias("versions"))
        .select("flight_date", "flight_iata", "departure_iata", "departure_scheduled",
                F.col("_n.flight_status").alias("flight_status"),
                F.col("_n.departure_delay").alias("departure_delay"),
                F.col("_n.arrival_delay").alias("arrival_delay"),
                F.col("_n.ingested_at").alias("last_ingested_at"),
                F.col("_n.batch_id").alias("_batch"), "versions"))


def merge_states(states: DataFrame) -> DataFrame:
    """One row per flight from several states of it, each made from other deliveries
    (``_batch`` carried along): the newest state wins and version counts add up. Keys
    compare null-equal."""
    newest = F.max(F.struct("last_ingested_at", "_batch", "flight_status",
                            "departure_delay", "arrival_delay"))
    return (states.groupBy(*STATE_KEY)
            .agg(newest.alias("_n"), F.sum("versions").cast("long").alias("versions"))
            .select(*STATE_KEY, F.col("_n.flight_status").alias("flight_status"),
                    F.col("_n.departure_delay").alias("departure_delay"),
                    F.col("_n.arrival_delay").alias("arrival_delay"),
                    F.col("_n.last_ingested_at").alias("last_ingested_at"),
                    "versions", F.col("_n._batch").alias("_batch")))


def _parts(spark: SparkSession, root: str) -> tuple[int, dict[int, str]]:
    """The number of the newest delivery, and the folders that make up the state by number:
    the newest base and one folder for each later change."""
    def numbered(kind: str) -> dict[int, str]:
        return {int(name.split("-")[1]): name for name in committed_folders(spark, root, f"{kind}-")}

    bases, changes = numbered("base"), numbered("change")
    start = max(bases, default=-1)
    parts = {n: name for n, name in changes.items() if n > start}
    if bases:
        parts[start] = bases[start]
    return max(parts, default=-1), parts


def read_state(spark: SparkSession, root: str) -> DataFrame:
    """The current state table: one row per flight; no rows before the first delivery."""
    _, parts = _parts(spark, root)
    if not parts:
        return spark.createDataFrame([], STATE)
    states = spark.read.schema(STATE).parquet(*[f"{root}/{name}" for name in parts.values()])
    return states if len(parts) == 1 else merge_states(states)


def merge_delivery(spark: SparkSession, root: str, deliveries: DataFrame, number: int | None = None,
                   fold_every: int = FOLD_EVERY) -> None:
    """Merges delivered records into the state table. ``number`` orders the deliveries and
    is the next free one by default; a number the table already holds changes nothing."""
    newest, _ = _parts(spark, root)
    number = newest + 1 if number is None else number
    if number <= newest:
        return
    write_committed(latest_state(deliveries).select(*STATE.names), f"{root}/change-{number:012d}-{uuid.uuid4().hex}")
    if (number + 1) % fold_every == 0:
        write_committed(read_state(spark, root), f"{root}/base-{number:012d}-{uuid.uuid4().hex}")


def state_history(deliveries: DataFrame) -> DataFrame:
    """Every state a flight went through: its status and delays, the time from which they
    held, the time the next state replaced them (null for the last) and the number of
    deliveries that confirmed them.

    A flight's deliveries are ordered by time, batch and content. Equal neighbours form one
    state; one that comes back later is a new state. Copies are counted before the shuffle,
    so a record delivered very often is one row in its flight's window.
    """
    content = ["flight_status", "departure_delay", "arrival_delay"]
    order = ["ingested_at", "batch_id", *content]
    rows = (deliveries.select(
        "flight_date", F.col("flight.iata").alias("flight_iata"), F.col("departure.iata").alias("departure_iata"),
        F.col("departure.scheduled").alias("departure_scheduled"), "ingested_at", "batch_id", "flight_status",
        F.col("departure.delay").alias("departure_delay"), F.col("arrival.delay").alias("arrival_delay"))
        .groupBy(*STATE_KEY, *order).agg(F.count(F.lit(1)).alias("n")))
    flight = Window.partitionBy(*STATE_KEY)
    in_order = flight.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    state = F.struct(*content)
    numbered = (rows.withColumn("_new", ~state.eqNullSafe(F.lag(state).over(in_order)))
                .withColumn("state_no", F.sum(F.col("_new").cast("int")).over(in_order).cast("int")))
    states = (numbered.groupBy(*STATE_KEY, "state_no", *content)
              .agg(F.min("ingested_at").alias("valid_from"), F.sum("n").alias("deliveries")))
    return states.select(*STATE_KEY, "state_no", *content, "valid_from",
                         F.lead("valid_from").over(flight.orderBy("state_no")).alias("valid_to"), "deliveries")


# Reference SQL (DuckDB).
LATEST_FLIGHT_STATE_SQL = """
WITH k AS (
  SELECT flight_date, flight.iata AS flight_iata, departure.iata AS departure_iata,
         departure.scheduled AS departure_scheduled, flight_status,
         departure.delay AS departure_delay, arrival.delay AS arrival_delay, ingested_at, batch_id
  FROM flight_records
), ranked AS (
  SELECT *, count(*) OVER w AS versions,
         row_number() OVER (PARTITION BY flight_date, flight_iata, departure_iata, departure_scheduled
           ORDER BY ingested_at DESC, batch_id DESC, flight_status DESC NULLS LAST,
                    departure_delay DESC NULLS LAST, arrival_delay DESC NULLS LAST) AS rn
  FROM k
  WINDOW w AS (PARTITION BY flight_date, flight_iata, departure_iata, departure_scheduled)
)
SELECT flight_date, flight_iata, departure_iata, departure_scheduled, flight_status,
       departure_delay, arrival_delay, ingested_at AS last_ingested_at, versions
FROM ranked WHERE rn = 1
"""

FLIGHT_STATE_HISTORY_SQL = """
WITH k AS (
  SELECT flight_date, flight.iata AS flight_iata, departure.iata AS departure_iata,
         departure.scheduled AS departure_scheduled, flight_status,
         departure.delay AS departure_delay, arrival.delay AS arrival_delay, ingested_at, batch_id
  FROM flight_records
), o AS (
  SELECT *, row_number() OVER (PARTITION BY flight_date, flight_iata, departure_iata, departure_scheduled
    ORDER BY ingested_at NULLS FIRST, batch_id NULLS FIRST, flight_status NULLS FIRST,
             departure_delay NULLS FIRST, arrival_delay NULLS FIRST) AS rn
  FROM k
), c AS (
  SELECT o.*, CASE WHEN rn > 1
      AND flight_status IS NOT DISTINCT FROM lag(flight_status) OVER w
      AND departure_delay IS NOT DISTINCT FROM lag(departure_delay) OVER w
      AND arrival_delay IS NOT DISTINCT FROM lag(arrival_delay) OVER w THEN 0 ELSE 1 END AS changed
  FROM o WINDOW w AS (PARTITION BY flight_date, flight_iata, departure_iata, departure_scheduled ORDER BY rn)
), s AS (
  SELECT *, sum(changed) OVER (PARTITION BY flight_date, flight_iata, departure_iata, departure_scheduled
                               ORDER BY rn) AS state_no
  FROM c
), g AS (
  SELECT flight_date, flight_iata, departure_iata, departure_scheduled, CAST(state_no AS INTEGER) AS state_no,
         flight_status, departure_delay, arrival_delay, min(ingested_at) AS valid_from, count(*) AS deliveries
  FROM s GROUP BY ALL
)
SELECT flight_date, flight_iata, departure_iata, departure_scheduled, state_no, flight_status,
       departure_delay, arrival_delay, valid_from,
       lead(valid_from) OVER (PARTITION BY flight_date, flight_iata, departure_iata, departure_scheduled
                              ORDER BY state_no) AS valid_to,
       deliveries
FROM g
"""
