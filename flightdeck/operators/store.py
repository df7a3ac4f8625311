"""The rolling-window flight store: backfill, daily append and retention.

Layout under a store root::

    loads/load=<id>/day=<day>/part-*.parquet   one folder per write, never rewritten
    days/<snapshot>/part-*.parquet             which (load, day) pairs are live

Every write of new days goes to a fresh ``load=<id>`` folder, and every change of
the live set writes a new ``days`` snapshot; nothing is rewritten or deleted in
place. Adding a day therefore writes only that day's rows and leaves every stored
day untouched; retention drops expired days by leaving them out of the next
snapshot, in one small write. Readers scan only the live (load, day) partitions,
which Spark prunes from the file listing. Files of expired days stay on disk until
the store's owner removes them.

A day is the exact ``flight_date`` text, null included: the store keeps whatever the
feed sent, and only retention requires a valid ``yyyy-MM-dd`` date. The text itself stays
in the files, because a folder name cannot tell empty text from null; folders are named
after the valid date, and every other text shares the folder ``day=other``.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck import schema as S
from flightdeck.functions.dates import as_date, utc_date, utc_midnight_epoch, valid_date
from flightdeck.session import committed_folders, write_committed

WINDOW_DAYS = 10  # days kept by the first load
LAG_DAYS = 2  # the newest day is two days before the run date

_DAYS = T.StructType([T.StructField("flight_date", T.StringType(), True),
                      T.StructField("load", T.StringType(), True)])
_LOADED = T.StructType(S.STORE.fields + [T.StructField("load", T.StringType(), True),
                                         T.StructField("day", T.StringType(), True)])


def window_bounds(as_of: str | dt.date, days: int = WINDOW_DAYS,
                  lag: int = LAG_DAYS) -> tuple[dt.date, dt.date]:
    """First and last day of the window that ends ``lag`` days before ``as_of``."""
    end = as_date(as_of) - dt.timedelta(days=lag)
    return end - dt.timedelta(days=days - 1), end


def days_kept(empty: bool, days: int = WINDOW_DAYS) -> int:
    """Days of the window in a daily run: ``days`` while the store is empty, then one less."""
    return days if empty else days - 1


def in_window(rows: DataFrame, as_of: str | dt.date, days: int = WINDOW_DAYS,
              lag: int = LAG_DAYS) -> DataFrame:
    """Rows whose ``flight_date`` is a valid date within the window; null and
    malformed dates are dropped."""
    start, end = window_bounds(as_of, days, lag)
    return rows.filter(valid_date(F.col("flight_date")).between(F.lit(start), F.lit(end)))


def _snapshot_name() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def live_days(spark: SparkSession, root: str) -> DataFrame:
    """The live (flight_date, load) pairs of the store's newest committed snapshot."""
    names = committed_folders(spark, f"{root}/days")
    if not names:
        return spark.createDataFrame([], _DAYS)
    return spark.read.schema(_DAYS).parquet(f"{root}/days/{names[-1]}")


def publish_days(days: DataFrame, root: str) -> None:
    """Makes ``days`` (flight_date, load) the live days of the store."""
    write_committed(days.select("flight_date", "load").coalesce(1), f"{root}/days/{_snapshot_name()}")


def by_day(rows: DataFrame) -> DataFrame:
    """``rows`` with the partition column ``day``, brought together by it before a write: a
    small day gives one file, and adaptive execution splits a large one over several tasks."""
    day = F.when(valid_date(F.col("flight_date")).isNotNull(), F.col("flight_date")).otherwise("other")
    keyed = rows.withColumn("day", day)
    return keyed if rows.isStreaming else keyed.hint("rebalance", F.col("day"))


def _live_predicate(pairs: list[tuple[str | None, str]]) -> Column:
    """Filter selecting the live days of each load: by folder, then by the exact text."""
    by_load: dict[str, list[str | None]] = {}
    for day, load in pairs:
        by_load.setdefault(load, []).append(day)
    terms = []
    for load, days in by_load.items():
        values = [d for d in days if d is not None]
        day_cond = F.col("flight_date").isin(values) if values else F.lit(False)
        if len(values) < len(days):
            day_cond = day_cond | F.col("flight_date").isNull()
        folders = F.col("day").isin([*values, "other"])
        terms.append((F.col("load") == load) & folders & day_cond)
    return reduce(lambda a, b: a | b, terms)


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """The store's live rows, nested, in the store's column order.

    The live set is one row per stored day, so it is read to the driver to build a
    partition filter; the rows themselves are only ever scanned by the executors.
    """
    pairs = [(r["flight_date"], r["load"]) for r in live_days(spark, root).collect()]
    if not pairs:
        return spark.createDataFrame([], S.STORE)
    rows = spark.read.schema(_LOADED).parquet(f"{root}/loads")
    return rows.filter(_live_predicate(pairs)).select(*S.STORE_COLUMNS)


def _first_load(as_of: str | dt.date) -> str:
    """How the names of loads begin that filled an empty store on the run of ``as_of``."""
    return f"first-{as_date(as_of)}-"


def add_days(spark: SparkSession, root: str, rows: DataFrame, prefix: str = "") -> DataFrame:
    """Writes ``rows`` (whose days the store does not hold) as a new load, partitioned
    by flight date, and publishes a snapshot with their days added. The load's name begins with
    ``prefix``. Returns the live days after the change."""
    load = prefix + uuid.uuid4().hex
    path = f"{root}/loads/load={load}"
    by_day(rows.select(*S.STORE_COLUMNS)).write.mode("error").partitionBy("day").parquet(path)
    written = (spark.read.schema(_LOADED).parquet(f"{root}/loads")
               .filter(F.col("load") == load).select("flight_date", "load").distinct())
    days = live_days(spark, root).unionByName(written)
    publish_days(days, root)
    return live_days(spark, root)


def backfill_window(spark: SparkSession, root: str, source: DataFrame, as_of: str | dt.date,
                    days: int = WINDOW_DAYS, lag: int = LAG_DAYS) -> bool:
    """First load: when the store is missing or empty, loads the source rows of the
    ``days`` days that end ``lag`` days before ``as_of``. Returns whether it loaded."""
    if live_days(spark, root).limit(1).count() > 0:
        return False
    add_days(spark, root, in_window(source, as_of, days, lag), _first_load(as_of))
    return True


def missing_day_rows(batch: DataFrame, held: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose flight date (exact text, null equal to null) is not held."""
    held_days = held.select(F.col("flight_date").alias("_held")).distinct()
    return batch.join(held_days, batch["flight_date"].eqNullSafe(held_days["_held"]), "left_anti")


def append_missing_days(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Adds the batch's rows for days the store does not hold yet. A rerun adds
    nothing; days already stored are never touched. Returns the live days."""
    add = missing_day_rows(batch, live_days(spark, root))
    if add.limit(1).count() == 0:
        return live_days(spark, root)
    return add_days(spark, root, add)


def retain_window(spark: SparkSession, root: str, as_of: str | dt.date,
                  days: int = WINDOW_DAYS, lag: int = LAG_DAYS) -> DataFrame:
    """Drops every day outside the window (and every null or malformed day) from the
    live set. Returns the live days."""
    start, end = window_bounds(as_of, days, lag)
    kept = live_days(spark, root).filter(
        valid_date(F.col("flight_date")).between(F.lit(start), F.lit(end)))
    publish_days(kept, root)
    return live_days(spark, root)


def daily_update(spark: SparkSession, root: str, feed: DataFrame, as_of: str | dt.date,
                 days: int = WINDOW_DAYS, lag: int = LAG_DAYS) -> None:
    """The store's daily run. Of the feed's rows delivered by the end of the UTC day ``as_of``, an
    empty store loads the window's ``days`` days. Later runs add the days that are missing in a
    window one day shorter, which ends on the same day, and drop the days before it. A repeated run
    keeps the window that the first one of its day had."""
    delivered = feed.filter(F.unix_seconds("ingested_at") < utc_midnight_epoch(as_date(as_of) + dt.timedelta(days=1)))
    if not backfill_window(spark, root, delivered, as_of, days, lag):
        began_empty = live_days(spark, root).filter(F.col("load").startswith(_first_load(as_of))).limit(1).count() > 0
        later = days_kept(began_empty, days)
        append_missing_days(spark, root, in_window(delivered, as_of, later, lag))
        retain_window(spark, root, as_of, later, lag)


def replayed_days(first_seen: dict[dt.date, dt.date], first: dt.date, last: dt.date,
                  days: int = WINDOW_DAYS, lag: int = LAG_DAYS) -> dict[dt.date, dt.date]:
    """The flight days that daily runs from ``first`` to ``last`` leave in the store, with the run that
    loaded each. ``first_seen`` has the delivery day of each flight day's first row.

    A run ends with all days of its window that have rows by then, because it loads those that
    are missing; the window's length depends on what the run before left."""
    held: dict[dt.date, dt.date] = {}
    for ordinal in range(first.toordinal(), last.toordinal() + 1):
        start, end = window_bounds(dt.date.fromordinal(ordinal), days_kept(not held, days), lag)
        window = map(dt.date.fromordinal, range(start.toordinal(), end.toordinal() + 1))
        held = {t: max(t + dt.timedelta(days=lag), first, first_seen[t]) for t in window
                if t in first_seen and first_seen[t].toordinal() <= ordinal}
    return held


def replay_window(flights: DataFrame, days: int = WINDOW_DAYS, lag: int = LAG_DAYS) -> DataFrame:
    """Final store of replaying :func:`daily_update` over every delivery day, without building it:
    one row per stored flight date with its rows and distinct batches.

    A stored day keeps exactly the rows delivered by the day of its load. Only one row per flight
    date reaches the driver, to tell which days are stored.
    """
    delivered = utc_date(F.col("ingested_at"))
    # Only counts are shuffled: a few rows per flight date, however busy the day was.
    counts = (flights.select("flight_date", delivered.alias("d"), "batch_id")
              .groupBy("flight_date", "d", "batch_id").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("t", valid_date(F.col("flight_date"))))
    seen = counts.groupBy("t").agg(F.min("d").alias("first"), F.max("d").alias("last")).collect()
    held = {}
    if seen:
        held = replayed_days({r["t"]: r["first"] for r in seen if r["t"]}, min(r["first"] for r in seen),
                             max(r["last"] for r in seen), days, lag)
    # The store holds a window's days at most, so their loads are looked up in a literal.
    loaded_on = F.create_map(*[F.lit(x) for pair in held.items() for x in pair])[F.col("t")] if held else F.lit(None).cast("date")
    return (counts.filter(F.col("d") <= loaded_on)
            .groupBy("flight_date")
            .agg(F.sum("n").alias("rows"), F.count_distinct("batch_id").alias("batches")))


def merge_batch(existing: DataFrame | None, batch: DataFrame, mode: str = "append") -> DataFrame:
    """Stored records plus a new batch, duplicates kept (``UNION ALL`` by column name;
    a column missing on one side is null there). ``mode="overwrite"`` or a missing
    store gives the batch alone."""
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    if existing is None or mode == "overwrite":
        return batch
    return existing.unionByName(batch, allowMissingColumns=True)


def latest_delivery_day(flights: DataFrame) -> dt.date | None:
    """The UTC date of the newest delivery: the natural run date of the daily job."""
    return flights.select(F.max(utc_date(F.col("ingested_at")))).first()[0]


# Reference SQL (DuckDB). The run date is the UTC date of the newest delivery.
_RUN_DATE = "(SELECT max(CAST(timezone('UTC', ingested_at) AS DATE)) FROM flight_records)"
_VALID_DAY = ("CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
              "THEN CAST(try_strptime(flight_date, '%Y-%m-%d') AS DATE) END")


def _flat_rows_sql(where: str) -> str:
    from flightdeck.operators.flatten import FLATTEN_FLIGHT_RECORDS_SQL

    return f"SELECT * FROM ({FLATTEN_FLIGHT_RECORDS_SQL}) f WHERE {where}"


ROLLING_WINDOW_BACKFILL_SQL = _flat_rows_sql(
    f"{_VALID_DAY} BETWEEN {_RUN_DATE} - 11 AND {_RUN_DATE} - 2")

# The recursive part carries the number of stored days from one delivery day to the next.
REPLAY_RUNS_SQL = f"""
WITH RECURSIVE r AS (
  SELECT *, {_VALID_DAY} AS t,
         CAST(timezone('UTC', ingested_at) AS DATE) AS d
  FROM flight_records
), b AS (SELECT min(d) AS first_d, max(d) AS last_d FROM r),
seen AS (SELECT t, min(d) AS seen_on FROM r WHERE t IS NOT NULL GROUP BY t),
runs AS (
  SELECT first_d AS d, first_d - 11 AS start,
         (SELECT count(*) FROM seen WHERE t BETWEEN first_d - 11 AND first_d - 2 AND seen_on <= first_d) AS held
  FROM b
  UNION ALL
  SELECT n.d, n.start, (SELECT count(*) FROM seen WHERE t BETWEEN n.start AND n.d - 2 AND seen_on <= n.d)
  FROM (SELECT d + 1 AS d, d + 1 - CASE WHEN held = 0 THEN 11 ELSE 10 END AS start FROM runs
        WHERE d < (SELECT last_d FROM b)) n
)"""
ROLLING_WINDOW_REPLAY_SQL = f"""
{REPLAY_RUNS_SQL}
SELECT r.flight_date, count(*) AS rows, count(DISTINCT r.batch_id) AS batches
FROM r JOIN seen USING (t), b
WHERE t BETWEEN (SELECT start FROM runs WHERE runs.d = last_d) AND last_d - 2 AND seen_on <= last_d
  AND r.d <= greatest(t + 2, first_d, seen_on)
GROUP BY r.flight_date
"""
