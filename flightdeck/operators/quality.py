"""Data quality of the delivered records: validity rules, duplicates, late deliveries.

The feed has no key, so tables are bags: the same record arrives in several
batches, exact copies occur, and whole batches are sometimes delivered twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck import schema as S
from flightdeck.functions.dates import iso_timestamp, utc_date, valid_date

RULES = ("bad_date", "bad_status", "bad_schedule", "no_route")
LATE_AFTER_DAYS = 2  # the feed normally delivers a day two days after it


def rule_flags(flights: DataFrame) -> dict[str, Column]:
    """Boolean column per validity rule; true means the row fails the rule."""
    def blank(c: Column) -> Column:
        return c.isNull() | (c == "")

    return {
        "bad_date": valid_date(F.col("flight_date")).isNull(),
        "bad_status": ~F.coalesce(F.col("flight_status").isin(S.STATUSES), F.lit(False)),
        "bad_schedule": iso_timestamp(F.col("departure.scheduled")).isNull(),
        "no_route": blank(F.col("departure.iata")) | blank(F.col("arrival.iata")),
    }


def with_failed_rules(flights: DataFrame) -> DataFrame:
    """Adds ``failed_rules``: the names of the rules a row fails, in rule order."""
    flags = rule_flags(flights)
    failed = F.filter(F.array(*[F.when(flags[r], F.lit(r)) for r in RULES]),
                      lambda x: x.isNotNull())
    return flights.withColumn("failed_rules", failed)


def rule_counts(checked: DataFrame) -> DataFrame:
    """Rows failing each rule (a row may fail several) plus the clean rows, one row per
    rule even at 0. ``checked`` carries ``failed_rules``."""
    aggs = [F.sum(F.array_contains("failed_rules", r).cast("long")).alias(r) for r in RULES]
    aggs.append(F.sum((F.size("failed_rules") == 0).cast("long")).alias("clean"))
    wide = checked.agg(*aggs)
    names = list(RULES) + ["clean"]
    stacked = F.inline(F.array(*[F.struct(F.lit(n).alias("rule"),
                                          F.coalesce(F.col(n), F.lit(0)).cast("long").alias("rows"))
                                 for n in names]))
    return wide.select(stacked)


def duplicate_report(flights: DataFrame) -> DataFrame:
    """Per batch: rows, distinct rows, exact duplicates and rows already delivered in an
    earlier batch.

    Records are told apart by a digest of their JSON text with nulls written out, so only
    digests, batches and counts are shuffled, never whole records. Exact copies are first
    counted per digest, batch and delivery time, which collapses a record copied many times
    inside each task. Those rows are then partitioned once by digest for both the per-batch
    counts and the earliest batch of each record.
    """
    record = F.to_json(F.struct(*S.CONTENT_COLUMNS), {"ignoreNullFields": "false"})
    distinct = (flights.select(F.unhex(F.sha2(record, 256)).alias("digest"), "batch_id", "ingested_at")
                .groupBy("digest", "batch_id", "ingested_at").agg(F.count(F.lit(1)).alias("copies"))
                .repartition("digest"))
    per_batch = (distinct.groupBy("digest", "batch_id")
                 .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")))
    first_batch = F.min("batch_id").over(Window.partitionBy("digest"))
    marked = per_batch.select(
        "batch_id", "rows", "distinct_rows",
        F.when(F.col("batch_id") > first_batch, F.col("rows")).otherwise(0).alias("redelivered"))
    return (marked.groupBy("batch_id")
            .agg(F.sum("rows").cast("long").alias("rows"),
                 F.sum("distinct_rows").cast("long").alias("distinct_rows"),
                 F.sum("redelivered").cast("long").alias("redelivered_rows"))
            .select("batch_id", "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
                    "redelivered_rows"))


def late_arrivals(flights: DataFrame, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per UTC delivery day: rows with a valid flight date, those delivered more than
    ``late_after`` days after it, and the largest lag in days."""
    day = valid_date(F.col("flight_date"))
    delivery = utc_date(F.col("ingested_at"))
    lagged = (flights.select(delivery.alias("delivery_date"),
                             F.datediff(delivery, day).alias("lag"))
              .filter(F.col("lag").isNotNull()))
    return (lagged.groupBy("delivery_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum((F.col("lag") > late_after).cast("long")).alias("late_rows"),
                 F.max("lag").cast("int").alias("max_lag_days")))


def loaded_dates(flights: DataFrame) -> DataFrame:
    """Distinct ``flight_date`` values as stored, with their row counts."""
    return flights.groupBy("flight_date").agg(F.count(F.lit(1)).alias("rows"))


def table_profile(flat: DataFrame) -> DataFrame:
    """Rows, columns and labelled rows (known arrival delay) of a flat table."""
    return flat.agg(F.count(F.lit(1)).alias("row_count"),
                    F.lit(len(flat.columns)).alias("column_count"),
                    F.count("arrival_delay").alias("labelled_rows"))


QUARANTINE_INVALID_RECORDS_SQL = """
WITH f AS (
  SELECT
    (flight_date IS NULL OR NOT regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       OR try_strptime(flight_date, '%Y-%m-%d') IS NULL) AS bad_date,
    (flight_status IS NULL OR flight_status NOT IN
       ('scheduled', 'active', 'landed', 'cancelled', 'delayed')) AS bad_status,
    (departure.scheduled IS NULL OR NOT regexp_full_match(departure.scheduled,
       '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})')
       OR try_strptime(substr(departure.scheduled, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NULL)
       AS bad_schedule,
    (departure.iata IS NULL OR departure.iata = '' OR arrival.iata IS NULL
       OR arrival.iata = '') AS no_route
  FROM flight_records
)
SELECT 'bad_date' AS rule, count(*) FILTER (WHERE bad_date) AS rows FROM f
UNION ALL SELECT 'bad_status', count(*) FILTER (WHERE bad_status) FROM f
UNION ALL SELECT 'bad_schedule', count(*) FILTER (WHERE bad_schedule) FROM f
UNION ALL SELECT 'no_route', count(*) FILTER (WHERE no_route) FROM f
UNION ALL SELECT 'clean', count(*) FILTER (WHERE NOT (bad_date OR bad_status OR bad_schedule
                                                      OR no_route)) FROM f
"""

DUPLICATE_RECORD_REPORT_SQL = """
WITH c AS (
  SELECT batch_id, ingested_at,
         (flight_date, flight_status, departure, arrival, airline, flight, aircraft, live) AS content
  FROM flight_records
), firsts AS (
  SELECT content, min(batch_id) AS first_batch FROM c GROUP BY content
), per_batch AS (
  SELECT batch_id, count(*) AS rows,
         count(DISTINCT (content, ingested_at)) AS distinct_rows
  FROM c GROUP BY batch_id
), redelivered AS (
  SELECT c.batch_id, count(*) FILTER (WHERE c.batch_id > f.first_batch) AS redelivered_rows
  FROM c JOIN firsts f ON c.content IS NOT DISTINCT FROM f.content
  GROUP BY c.batch_id
)
SELECT p.batch_id, p.rows, p.distinct_rows, p.rows - p.distinct_rows AS duplicate_rows,
       r.redelivered_rows
FROM per_batch p JOIN redelivered r USING (batch_id)
"""

LATE_ARRIVING_RECORDS_SQL = """
WITH f AS (
  SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS delivery_date,
         CAST(try_strptime(flight_date, '%Y-%m-%d') AS DATE) AS d
  FROM flight_records
  WHERE regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT delivery_date, count(*) AS rows, count(*) FILTER (WHERE delivery_date - d > 2) AS late_rows,
       CAST(max(delivery_date - d) AS INTEGER) AS max_lag_days
FROM f WHERE d IS NOT NULL GROUP BY delivery_date
"""

LOADED_DATES_SQL = """
SELECT flight_date, count(*) AS rows FROM flight_records GROUP BY flight_date
"""

TABLE_PROFILE_SQL = """
SELECT count(*) AS row_count, 48 AS column_count, count(arrival.delay) AS labelled_rows
FROM flight_records
"""
