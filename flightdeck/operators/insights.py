"""Dashboard figures computed from the top-three reports and the store.

The latest day of a table is found with an uncorrelated scalar subquery, so the
table is filtered by a constant that Spark computes once, instead of being joined
to an aggregate of itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions import display

from flightdeck.functions.dates import DATE_PATTERN, valid_date


def latest_day(df: DataFrame, date_col: str = "flight_date") -> DataFrame:
    """Rows on the latest valid date of ``date_col``; malformed and null dates never
    qualify, even where they sort later as text.

    The date is found first (one small aggregate over the date column), so the row
    filter is a literal that reaches the scan: Parquet skips row groups by their
    statistics, and a store partitioned by date reads one partition.
    """
    day = df.select(F.date_format(F.max(valid_date(F.col(date_col))), DATE_PATTERN)).first()[0]
    if day is None:
        return df.limit(0)
    return df.filter(F.col(date_col) == F.lit(day))


def listed_share(top: DataFrame, metric: str) -> DataFrame:
    """Per date of a top-three report, each listed airport's share of the listed airports'
    ``metric``; null when their sum is 0."""
    total = F.sum(metric).over(Window.partitionBy("date"))
    return top.select("date", "airport_code", "airport_name", metric,
                      F.when(total != 0, F.col(metric) / total).cast("double").alias("share"))


def airport_totals_long(top: DataFrame) -> DataFrame:
    """Per metric and airport code of a long-form top-three table (metric, date,
    airport_code, value): the summed value and the number of days listed."""
    return (top.groupBy("metric", "airport_code")
            .agg(F.sum("value").cast("long").alias("total"), F.count(F.lit(1)).alias("days_in_top3")))


def top_hub_long(top: DataFrame) -> DataFrame:
    """Per metric of a long-form top-three table, the airport-day with the highest
    value; ties go to the earliest date, then the smallest code."""
    w = Window.partitionBy("metric").orderBy(F.col("value").desc(), F.col("date").asc_nulls_last(),
                                             F.col("airport_code").asc_nulls_first())
    return (top.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select("metric", "date", "airport_code", "airport_name",
                    F.col("value").cast("long").alias("value")))


def traffic_pivot(top: DataFrame, metric: str, codes: list[str] | None = None) -> DataFrame:
    """Date-by-airport matrix of a top-three report: one column per airport code, 0 where
    the airport was not in that day's top three, rows in date order.

    ``codes`` fixes the column list; without it the codes come from the report,
    ordered by their summed metric (largest first, then code).
    """
    if codes is None:
        ranked = (top.groupBy("airport_code").agg(F.sum(metric).alias("_t"))
                  .orderBy(F.col("_t").desc(), F.col("airport_code").asc_nulls_first()))
        # One column per airport: the list is read to the driver, so its size is
        # checked against Spark's own bound on pivot values first.
        limit = int(top.sparkSession.conf.get("spark.sql.pivotMaxValues", "10000"))
        codes = [r[0] for r in ranked.select("airport_code").limit(limit + 1).collect()]
        if len(codes) > limit:
            raise ValueError(f"more than {limit} airports to pivot; pass the codes to show")
    # Codes may differ in case only, so no column is looked up by its name.
    cells = [F.coalesce(F.sum(F.when(F.col("airport_code").eqNullSafe(F.lit(c)), F.col(metric))), F.lit(0))
             .cast("long").alias("null" if c is None else c) for c in codes]
    by_date = top.groupBy("date")
    dates = by_date.agg(*cells) if cells else top.select("date").distinct()
    return dates.orderBy(F.col("date").asc_nulls_last())


def sort_report(df: DataFrame, keys: list[tuple[str, str]]) -> DataFrame:
    """Sorts by ``keys`` given as (column, 'asc' | 'desc'); nulls go first when
    ascending and last when descending, stated so on every key."""
    order = [F.col(c).asc_nulls_first() if d == "asc" else F.col(c).desc_nulls_last()
             for c, d in keys]
    return df.orderBy(*order)


def preview(df: DataFrame, n: int, keys: list[tuple[str, str]]) -> DataFrame:
    """The first ``n`` rows in a stated order (a top-n, planned without a full sort)."""
    return sort_report(df, keys).limit(n)


def status_board(shares: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent statuses as a dashboard shows them: capitalised, with a readable count
    and share. A missing status is shown as a dash."""
    first = preview(shares, n, [("count", "desc"), ("flight_status", "asc")])
    return first.select(F.coalesce(display.capitalised(F.trim("flight_status")), F.lit("–")).alias("status"),
                        display.thousands(F.col("count")).alias("flights"), display.percent(F.col("share")).alias("share"))


LATEST_DAY_FLIGHTS_SQL = """
WITH v AS (
  SELECT max(try_strptime(flight_date, '%Y-%m-%d')) AS d FROM flight_records
  WHERE regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT batch_id, ingested_at, flight_date, flight_status, flight.iata AS flight_iata,
       departure.iata AS departure_iata, arrival.iata AS arrival_iata
FROM flight_records WHERE flight_date = (SELECT strftime(d, '%Y-%m-%d') FROM v)
"""


def _latest_share_sql(report_sql: str, metric: str) -> str:
    return f"""
WITH report AS ({report_sql}),
v AS (
  SELECT strftime(max(try_strptime(date, '%Y-%m-%d')), '%Y-%m-%d') AS d FROM report
  WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
), day AS (SELECT * FROM report WHERE date = (SELECT d FROM v))
SELECT date, airport_code, airport_name, {metric},
       CASE WHEN sum({metric}) OVER () <> 0
            THEN CAST({metric} AS DOUBLE) / sum({metric}) OVER () END AS share
FROM day
"""


def _top3_sql(metric_expr: str, cols: str) -> str:
    return f"""
WITH legs AS (
  SELECT flight_date AS date, departure.iata AS airport_code, departure.airport AS airport_name,
         1 AS dep FROM flight_records
  UNION ALL
  SELECT flight_date, arrival.iata, arrival.airport, 0 FROM flight_records
), traffic AS (
  SELECT date, airport_code, min(airport_name) AS airport_name,
         CAST(sum(dep) AS BIGINT) AS departure_count,
         CAST(sum(1 - dep) AS BIGINT) AS arrival_count,
         CAST(count(*) AS BIGINT) AS total_traffic
  FROM legs GROUP BY date, airport_code
)
SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY {metric_expr} DESC,
                               airport_code ASC NULLS FIRST) AS rn FROM traffic) t
WHERE rn <= 3"""


# Reference SQL (DuckDB) for the three top-three reports, used by the figures below.
TOP3_TOTAL_SQL = _top3_sql(
    "total_traffic", "date, airport_code, airport_name, departure_count, arrival_count, total_traffic")
TOP3_DEPARTURES_SQL = _top3_sql("departure_count", "date, airport_code, airport_name, departure_count")
TOP3_ARRIVALS_SQL = _top3_sql("arrival_count", "date, airport_code, airport_name, arrival_count")

LATEST_DAY_ARRIVAL_SHARE_SQL = _latest_share_sql(TOP3_ARRIVALS_SQL, "arrival_count")
LATEST_DAY_DEPARTURE_SHARE_SQL = _latest_share_sql(TOP3_DEPARTURES_SQL, "departure_count")

AIRPORT_TOTALS_SQL = f"""
WITH t AS ({TOP3_TOTAL_SQL}), d AS ({TOP3_DEPARTURES_SQL}), a AS ({TOP3_ARRIVALS_SQL})
SELECT 'total_traffic' AS metric, airport_code, CAST(sum(total_traffic) AS BIGINT) AS total,
       count(*) AS days_in_top3 FROM t GROUP BY airport_code
UNION ALL
SELECT 'departure_count', airport_code, CAST(sum(departure_count) AS BIGINT), count(*)
FROM d GROUP BY airport_code
UNION ALL
SELECT 'arrival_count', airport_code, CAST(sum(arrival_count) AS BIGINT), count(*)
FROM a GROUP BY airport_code
"""

TOP_HUB_BY_METRIC_SQL = f"""
WITH t AS ({TOP3_TOTAL_SQL}), d AS ({TOP3_DEPARTURES_SQL}), a AS ({TOP3_ARRIVALS_SQL}),
u AS (
  SELECT 'total_traffic' AS metric, date, airport_code, airport_name, total_traffic AS value FROM t
  UNION ALL SELECT 'departure_count', date, airport_code, airport_name, departure_count FROM d
  UNION ALL SELECT 'arrival_count', date, airport_code, airport_name, arrival_count FROM a
)
SELECT metric, date, airport_code, airport_name, value FROM (
  SELECT *, row_number() OVER (PARTITION BY metric ORDER BY value DESC, date ASC NULLS LAST,
                               airport_code ASC NULLS FIRST) AS rn FROM u) x
WHERE rn = 1
"""
