"""Report tables brought up to date each day from stored day totals.

A loaded flight day never changes, so its counts are taken once and kept: flights per airport and
per status. A run reads the flights of the days that are new in its window, adds their totals,
leaves out expired days and makes the five report tables from the totals of the others. Its cost
follows from one day's flights and not from the length of the window.

Layout under the job's folder; a run only adds folders::

    totals/run=<run>/                 totals of the days that the run loaded
    reports/run=<run>/report=<table>/ the report tables as of that run
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.functions.dates import as_date, utc_date, utc_midnight_epoch
from flightdeck.operators import store, traffic
from flightdeck.operators.status import TREND_STATUSES
from flightdeck.plans.reports import STATUS_TABLES, TRAFFIC_TABLES, traffic_reports
from flightdeck.session import committed_folders, write_committed

#: The item and the figure of each report table.
REPORTS = dict(zip((*TRAFFIC_TABLES, *STATUS_TABLES), (
    ("airport_code", "total_traffic"), ("airport_code", "departure_count"), ("airport_code", "arrival_count"),
    ("flight_status", "count"), ("flight_status", "count")), strict=True))

_TOTALS = ("date string, airport_code string, airport_name string, departure_count long, arrival_count long, "
           "flight_status string, count long, run string")


def day_totals(flights: DataFrame) -> DataFrame:
    """Per flight day one row for each airport (its traffic) and one for each status (``count``)."""
    statuses = flights.groupBy(F.col("flight_date").alias("date"), "flight_status").agg(F.count(F.lit(1)).alias("count"))
    return traffic.airport_traffic(flights).unionByName(statuses, allowMissingColumns=True)


def reports_of(totals: DataFrame) -> dict[str, DataFrame]:
    """The five report tables of the days in ``totals``."""
    statuses = totals.filter(F.col("count").isNotNull())
    airports = traffic.with_total_traffic(totals.filter(F.col("count").isNull()))
    return traffic_reports(airports) | {
        "flight_status_counts": statuses.groupBy("flight_status").agg(F.sum("count").alias("count")),
        "flight_status_trend": statuses.filter(F.col("flight_status").isin(*TREND_STATUSES)).select(
            "date", "flight_status", "count")}


def stored_totals(spark: SparkSession, root: str, as_of: dt.date, days: int = store.WINDOW_DAYS,
                  lag: int = store.LAG_DAYS) -> DataFrame:
    """Totals of the days that the run before ``as_of`` could have kept, with the run that loaded them."""
    oldest = as_of - dt.timedelta(days=days + lag - 1)
    runs = [name for name in committed_folders(spark, f"{root}/totals") if name >= f"run={oldest}"]
    if not runs:
        return spark.createDataFrame([], _TOTALS)
    found = spark.read.schema(_TOTALS).option("basePath", f"{root}/totals").parquet(*(f"{root}/totals/{run}" for run in runs))
    return found.filter(F.col("date") >= str(oldest))


def update_reports(spark: SparkSession, root: str, flights: DataFrame, as_of: str | dt.date,
                   days: int = store.WINDOW_DAYS, lag: int = store.LAG_DAYS) -> None:
    """One day's run with the flights delivered by the end of the UTC day ``as_of``. The window is that
    of :func:`flightdeck.operators.store.daily_update`, for a job that runs every day. A repeated
    run loads nothing and writes the same reports again."""
    as_of = as_date(as_of)
    loaded = stored_totals(spark, root, as_of, days, lag).select("date", "run").distinct().collect()
    held, earlier = {r["date"] for r in loaded}, any(r["run"] < str(as_of) for r in loaded)
    start, end = store.window_bounds(as_of, store.days_kept(not earlier, days), lag)
    missing = {(start + dt.timedelta(days=k)).isoformat() for k in range((end - start).days + 1)} - held
    run = f"run={as_of}-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    if missing:
        write_committed(day_totals(flights.filter(
            F.col("flight_date").isin(*missing)
            & (F.unix_seconds("ingested_at") < utc_midnight_epoch(as_of + dt.timedelta(days=1))))), f"{root}/totals/{run}")

    # A window's totals are a row per airport and day, so one task makes the reports without a shuffle.
    totals = stored_totals(spark, root, as_of, days, lag).filter(F.col("date") >= str(start)).coalesce(1).persist()
    try:
        tables = [report.withColumn("report", F.lit(name)) for name, report in reports_of(totals).items()]
        together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
        write_committed(together, f"{root}/reports/{run}", partition_by=("report",))
    finally:
        totals.unpersist()


def report_history(spark: SparkSession, root: str) -> DataFrame:
    """The report tables of every finished run, told apart by ``report`` and ``run``. Runs begin with
    their date; the greatest is the current one."""
    path = f"{root}/reports"
    return spark.read.option("basePath", path).parquet(*(f"{path}/{run}" for run in committed_folders(spark, path)))


def replay_reports(spark: SparkSession, root: str, flights: DataFrame) -> DataFrame:
    """Runs the job for every calendar day from the first delivery to the last. Returns the rows of all
    report tables after each run: run_date, report, flight_date, item and value."""
    first, last = flights.select(F.min(utc_date(F.col("ingested_at"))), F.max(utc_date(F.col("ingested_at")))).first()
    if first is None:
        return spark.createDataFrame([], "run_date date, report string, flight_date string, item string, value long")
    for ordinal in range(first.toordinal(), last.toordinal() + 1):
        update_reports(spark, root, flights, dt.date.fromordinal(ordinal))

    def of_report(place: int):
        return F.coalesce(*(F.when(F.col("report") == name, F.col(columns[place])) for name, columns in REPORTS.items()))

    return report_history(spark, root).select(
        F.substring("run", 1, 10).cast("date").alias("run_date"), "report", F.col("date").alias("flight_date"),
        of_report(0).alias("item"), of_report(1).alias("value"))


# Reference SQL (DuckDB): the reports of every run from the rows that its store held.
INCREMENTAL_DAILY_REPORTS_SQL = f"""
{store.REPLAY_RUNS_SQL}, held AS (
  SELECT runs.d AS run_date, r.* EXCLUDE (d, t)
  FROM runs JOIN seen ON t BETWEEN start AND runs.d - 2 AND seen_on <= runs.d JOIN r USING (t), b
  WHERE r.d <= greatest(t + 2, first_d, seen_on)
), legs AS (
  SELECT run_date, flight_date, departure.iata AS item, 1 AS dep, 0 AS arr FROM held
  UNION ALL SELECT run_date, flight_date, arrival.iata, 0, 1 FROM held
), daily AS (
  SELECT run_date, flight_date, item, sum(dep) AS dep, sum(arr) AS arr FROM legs GROUP BY ALL
), figures AS (
  SELECT run_date, 'top_3_busiest_airports_daily' AS report, flight_date, item, dep + arr AS value FROM daily
  UNION ALL SELECT run_date, 'top_3_busiest_departure_airports_daily', flight_date, item, dep FROM daily
  UNION ALL SELECT run_date, 'top_3_busiest_arrival_airports_daily', flight_date, item, arr FROM daily
)
SELECT run_date, report, flight_date, item, CAST(value AS BIGINT) AS value FROM figures
QUALIFY row_number() OVER (PARTITION BY run_date, report, flight_date ORDER BY value DESC, item NULLS FIRST) <= 3
UNION ALL
SELECT run_date, 'flight_status_counts', NULL, flight_status, count(*) FROM held GROUP BY run_date, flight_status
UNION ALL
SELECT run_date, 'flight_status_trend', flight_date, flight_status, count(*) FROM held
WHERE flight_status IN ('cancelled', 'delayed') GROUP BY run_date, flight_date, flight_status
"""
