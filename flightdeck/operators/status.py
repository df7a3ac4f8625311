"""Flight status reports: counts, the cancelled/delayed trend, shares and peak days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREND_STATUSES = ("cancelled", "delayed")


def status_counts(flights: DataFrame) -> DataFrame:
    """Rows per ``flight_status`` exactly as stored (null is one group), largest first."""
    return (flights.groupBy("flight_status").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("flight_status").asc_nulls_first()))


def filter_status(flights: DataFrame, statuses=TREND_STATUSES) -> DataFrame:
    """Rows whose status is exactly one of ``statuses``."""
    return flights.filter(F.col("flight_status").isin(list(statuses)))


def status_trend(flights: DataFrame, statuses=TREND_STATUSES) -> DataFrame:
    """Rows per (flight date, status) for the given statuses; empty combinations absent."""
    return (filter_status(flights, statuses)
            .groupBy("flight_date", "flight_status").agg(F.count(F.lit(1)).alias("count")))


def status_share(flights: DataFrame) -> DataFrame:
    """Each status's count and share of all rows.

    The total is an uncorrelated scalar subquery, computed once by its own job.
    """
    total = flights.select(F.count(F.lit(1))).scalar()
    counts = flights.groupBy("flight_status").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("flight_status", "count",
                         (F.col("count") / total).cast("double").alias("share"))


def status_peaks(trend: DataFrame) -> DataFrame:
    """For each status of a trend table, the date with the highest count.

    Ties go to the earliest date in text order, a null date sorting last.
    """
    w = Window.partitionBy("flight_status").orderBy(F.col("count").desc(),
                                                    F.col("flight_date").asc_nulls_last())
    return (trend.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .select("flight_status", "flight_date", "count"))


FLIGHT_STATUS_COUNTS_SQL = """
SELECT flight_status, count(*) AS count FROM flight_records GROUP BY flight_status
"""

FLIGHT_STATUS_TREND_SQL = """
SELECT flight_date, flight_status, count(*) AS count FROM flight_records
WHERE flight_status IN ('cancelled', 'delayed') GROUP BY flight_date, flight_status
"""

CANCELLED_DELAYED_FLIGHTS_SQL = """
SELECT batch_id, flight_date, flight_status, flight.iata AS flight_iata,
       departure.iata AS departure_iata, arrival.iata AS arrival_iata,
       departure.delay AS departure_delay, arrival.delay AS arrival_delay
FROM flight_records WHERE flight_status IN ('cancelled', 'delayed')
"""

STATUS_SHARE_SQL = """
SELECT flight_status, count(*) AS count,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM flight_records) AS share
FROM flight_records GROUP BY flight_status
"""

STATUS_PEAKS_SQL = """
WITH trend AS (
  SELECT flight_date, flight_status, count(*) AS count FROM flight_records
  WHERE flight_status IN ('cancelled', 'delayed') GROUP BY flight_date, flight_status
)
SELECT flight_status, flight_date, count FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_status
                               ORDER BY count DESC, flight_date ASC NULLS LAST) AS rn
  FROM trend) t
WHERE rn = 1
"""
