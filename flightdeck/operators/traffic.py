"""Airport traffic: daily departures and arrivals per airport, and the daily top three.

Every flight is one departure from ``departure.iata`` and one arrival at
``arrival.iata``, both counted on ``flight_date``. Instead of aggregating each side
and full-outer-joining them on (date, code), each row is turned into its two legs
with ``inline`` and counted in one aggregate: one scan, one shuffle, and partial
aggregation absorbs hub airports before anything moves. The daily top three is a
``row_number`` filter, which Spark plans as a ``WindowGroupLimit`` ahead of the
shuffle on date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAFFIC_COLUMNS = ["date", "airport_code", "airport_name", "departure_count", "arrival_count"]
METRICS = ("total_traffic", "departure_count", "arrival_count")


def traffic_view(flights: DataFrame) -> DataFrame:
    """The ten traffic columns of every flight record under report names."""
    return flights.select(
        F.col("flight_date").alias("date"),
        F.col("flight_status").alias("status"),
        F.col("departure.airport").alias("departure_airport_name"),
        F.col("departure.iata").alias("departure_airport_code"),
        F.col("departure.scheduled").alias("departure_time"),
        F.col("arrival.airport").alias("arrival_airport_name"),
        F.col("arrival.iata").alias("arrival_airport_code"),
        F.col("arrival.scheduled").alias("arrival_time"),
        F.col("airline.name").alias("airline"),
        F.col("airline.iata").alias("airline_code"),
    )


def legs(flights: DataFrame) -> DataFrame:
    """One row per flight end: (date, airport_code, airport_name, is_departure)."""
    def leg(side: str, is_dep: int) -> Column:
        return F.struct(
            F.col(f"{side}.iata").alias("airport_code"),
            F.col(f"{side}.airport").alias("airport_name"),
            F.lit(is_dep).alias("is_departure"),
        )

    return flights.select(
        F.col("flight_date").alias("date"),
        F.inline(F.array(leg("departure", 1), leg("arrival", 0))),
    )


def daily_departures(flights: DataFrame) -> DataFrame:
    """Rows per flight date, departure code and departure name (names as exact text)."""
    return (flights.groupBy(F.col("flight_date").alias("date"),
                            F.col("departure.iata").alias("airport_code"),
                            F.col("departure.airport").alias("airport_name"))
            .agg(F.count(F.lit(1)).alias("departure_count")))


def daily_arrivals(flights: DataFrame) -> DataFrame:
    """Rows per flight date, arrival code and arrival name; the day is ``flight_date``."""
    return (flights.groupBy(F.col("flight_date").alias("date"),
                            F.col("arrival.iata").alias("airport_code"),
                            F.col("arrival.airport").alias("airport_name"))
            .agg(F.count(F.lit(1)).alias("arrival_count")))


def airport_traffic(flights: DataFrame) -> DataFrame:
    """Departures and arrivals per (flight date, airport code), null a value of its own.

    ``airport_name`` is the smallest non-null name seen with the code that day at
    either end. Departure counts sum to the row count, and so do arrival counts.
    """
    # Counting per (date, code, name) first keeps the raw-row aggregate hash-based
    # (string minima need a sort-based aggregate); the name minimum then runs on the
    # few distinct names of each airport-day.
    per_name = (legs(flights)
                .groupBy("date", "airport_code", "airport_name")
                .agg(F.sum("is_departure").alias("dep"), F.count(F.lit(1)).alias("legs")))
    return (per_name.groupBy("date", "airport_code")
            .agg(F.min("airport_name").alias("airport_name"),
                 F.sum("dep").cast("long").alias("departure_count"),
                 F.sum(F.col("legs") - F.col("dep")).cast("long").alias("arrival_count"))
            .select(*TRAFFIC_COLUMNS))


def airport_traffic_by_name(flights: DataFrame) -> DataFrame:
    """Traffic by name: each side grouped by date, code and name, then the two
    sides full-outer-joined on date and code.

    A code with two names pairs every departure group with every arrival group of
    that code and date, so it can yield four rows a day. Null dates or codes never
    pair. Date, code and name come from the departure side when it exists.
    """
    dep = daily_departures(flights).select(
        F.col("date").alias("d_date"), F.col("airport_code").alias("d_code"),
        F.col("airport_name").alias("d_name"), "departure_count", F.lit(True).alias("d_present"))
    arr = daily_arrivals(flights).select(
        F.col("date").alias("a_date"), F.col("airport_code").alias("a_code"),
        F.col("airport_name").alias("a_name"), "arrival_count")
    joined = dep.join(arr, (F.col("d_date") == F.col("a_date")) & (F.col("d_code") == F.col("a_code")),
                      "full_outer")
    from_dep = F.col("d_present").isNotNull()
    return joined.select(
        F.when(from_dep, F.col("d_date")).otherwise(F.col("a_date")).alias("date"),
        F.when(from_dep, F.col("d_code")).otherwise(F.col("a_code")).alias("airport_code"),
        F.when(from_dep, F.col("d_name")).otherwise(F.col("a_name")).alias("airport_name"),
        F.coalesce("departure_count", F.lit(0)).cast("long").alias("departure_count"),
        F.coalesce("arrival_count", F.lit(0)).cast("long").alias("arrival_count"),
    )


def with_total_traffic(traffic: DataFrame) -> DataFrame:
    """Adds ``total_traffic = departure_count + arrival_count``."""
    return traffic.withColumn("total_traffic", F.col("departure_count") + F.col("arrival_count"))


def _daily_order(metric: str) -> list[Column]:
    return [F.col(metric).desc(), F.col("airport_code").asc_nulls_first()]


def rank_daily(traffic: DataFrame, metric: str = "total_traffic") -> DataFrame:
    """``rank_raw``: 1, 2, 3, ... per date by ``metric`` descending, then code ascending
    with null first, so no two airports of a date share a rank."""
    w = Window.partitionBy("date").orderBy(*_daily_order(metric))
    return traffic.withColumn("rank_raw", F.row_number().over(w))


def top_k_daily(traffic: DataFrame, metric: str, k: int = 3) -> DataFrame:
    """The ``k`` rows of each date that come first by ``metric`` descending, then code.

    Ties never add rows: a date has ``min(k, airports that day)`` rows.
    """
    return rank_daily(traffic, metric).filter(F.col("rank_raw") <= k).drop("rank_raw")


def busiest_airports(flights: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` airports per flight date by departures plus arrivals."""
    top = top_k_daily(with_total_traffic(airport_traffic(flights)), "total_traffic", k)
    return top.select(*TRAFFIC_COLUMNS, "total_traffic")


def busiest_departures(flights: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` airports per flight date by departures."""
    top = top_k_daily(airport_traffic(flights), "departure_count", k)
    return top.select("date", "airport_code", "airport_name", "departure_count")


def busiest_arrivals(flights: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` airports per flight date by arrivals."""
    top = top_k_daily(airport_traffic(flights), "arrival_count", k)
    return top.select("date", "airport_code", "airport_name", "arrival_count")


def top_k_all_metrics(flights: DataFrame, k: int = 3) -> DataFrame:
    """The three daily top-``k`` reports in long form (``metric``, ``date``,
    ``airport_code``, ``airport_name``, ``value``) from one traffic aggregate: the three
    rankings are window functions over one partitioning by date, so the flights are
    scanned and aggregated once."""
    daily = with_total_traffic(airport_traffic(flights))
    by_date = Window.partitionBy("date")
    ranked = daily.select(
        "date", "airport_code", "airport_name",
        *[F.col(m) for m in METRICS],
        *[F.row_number().over(by_date.orderBy(*_daily_order(m))).alias(f"_rank_{m}") for m in METRICS])
    stacked = F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.col(f"_rank_{m}").alias("rank"))
        for m in METRICS]))
    return (ranked.select("date", "airport_code", "airport_name", stacked)
            .filter(F.col("rank") <= k).drop("rank"))


def busiest_airports_by_name(flights: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` per date from the by-name join, keeping one best row per code.

    Rows of a date are ordered by total descending, code, name (nulls first), then
    departures descending. Only the best row of each (date, code) is kept, and the
    kept rows are renumbered in that same order.
    """
    order = [F.col("total_traffic").desc(), F.col("airport_code").asc_nulls_first(),
             F.col("airport_name").asc_nulls_first(), F.col("departure_count").desc()]
    traffic = with_total_traffic(airport_traffic_by_name(flights))
    best_per_code = (traffic
                     .withColumn("_rn", F.row_number().over(
                         Window.partitionBy("date", "airport_code").orderBy(*order)))
                     .filter(F.col("_rn") == 1).drop("_rn"))
    ranked = best_per_code.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("date").orderBy(*order)))
    return ranked.filter(F.col("_rank") <= k).select(*TRAFFIC_COLUMNS, "total_traffic")


def live_airport_traffic(flights: DataFrame) -> DataFrame:
    """Active flights per (flight date, airport code): departures and arrivals."""
    active = legs(flights.filter(F.col("flight_status") == "active"))
    return (active.groupBy(F.col("date").alias("flight_date"), "airport_code")
            .agg(F.sum("is_departure").cast("long").alias("active_departures"),
                 F.sum(1 - F.col("is_departure")).cast("long").alias("active_arrivals")))


def airport_code_conflicts(flights: DataFrame) -> DataFrame:
    """Airport codes seen under two or more names (exact text), with the names.

    Counting (code, name) pairs first collapses hub traffic before the per-code
    step, which then only sees each code's few distinct names.
    """
    pairs = (legs(flights)
             .filter(F.col("airport_code").isNotNull() & F.col("airport_name").isNotNull())
             .groupBy("airport_code", "airport_name").agg(F.count(F.lit(1)).alias("legs")))
    return (pairs.groupBy("airport_code")
            .agg(F.count(F.lit(1)).alias("name_count"),
                 F.sort_array(F.collect_list("airport_name")).alias("names"),
                 F.sum("legs").cast("long").alias("legs"))
            .filter(F.col("name_count") >= 2))


# Reference SQL (DuckDB) for the traffic reports over the ``flight_records`` table.
# Each flight contributes a departure leg and an arrival leg on its flight date.
_TRAFFIC_CTE = """
WITH legs AS (
  SELECT flight_date AS date, departure.iata AS airport_code, departure.airport AS airport_name,
         1 AS dep
  FROM flight_records
  UNION ALL
  SELECT flight_date, arrival.iata, arrival.airport, 0 FROM flight_records
), traffic AS (
  SELECT date, airport_code, min(airport_name) AS airport_name,
         CAST(sum(dep) AS BIGINT) AS departure_count,
         CAST(sum(1 - dep) AS BIGINT) AS arrival_count
  FROM legs GROUP BY date, airport_code
)"""

AIRPORT_DAILY_TRAFFIC_SQL = _TRAFFIC_CTE + """
SELECT date, airport_code, airport_name, departure_count, arrival_count FROM traffic
"""

AIRPORT_DAILY_RANK_SQL = _TRAFFIC_CTE + """
SELECT date, airport_code, airport_name, departure_count, arrival_count,
       departure_count + arrival_count AS total_traffic,
       CAST(row_number() OVER (PARTITION BY date ORDER BY departure_count + arrival_count DESC,
                                airport_code ASC NULLS FIRST) AS INTEGER) AS rank_raw
FROM traffic
"""

BUSIEST_AIRPORTS_DAILY_SQL = _TRAFFIC_CTE + """
SELECT date, airport_code, airport_name, departure_count, arrival_count, total_traffic
FROM (SELECT *, departure_count + arrival_count AS total_traffic,
             row_number() OVER (PARTITION BY date ORDER BY departure_count + arrival_count DESC,
                                airport_code ASC NULLS FIRST) AS rn
      FROM traffic) t
WHERE rn <= 3
"""

BUSIEST_DEPARTURE_AIRPORTS_DAILY_SQL = _TRAFFIC_CTE + """
SELECT date, airport_code, airport_name, departure_count
FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY departure_count DESC,
                                   airport_code ASC NULLS FIRST) AS rn
      FROM traffic) t
WHERE rn <= 3
"""

BUSIEST_ARRIVAL_AIRPORTS_DAILY_SQL = _TRAFFIC_CTE + """
SELECT date, airport_code, airport_name, arrival_count
FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY arrival_count DESC,
                                   airport_code ASC NULLS FIRST) AS rn
      FROM traffic) t
WHERE rn <= 3
"""

DAILY_DEPARTURES_SQL = """
SELECT flight_date AS date, departure.iata AS airport_code, departure.airport AS airport_name,
       count(*) AS departure_count
FROM flight_records GROUP BY 1, 2, 3
"""

DAILY_ARRIVALS_SQL = """
SELECT flight_date AS date, arrival.iata AS airport_code, arrival.airport AS airport_name,
       count(*) AS arrival_count
FROM flight_records GROUP BY 1, 2, 3
"""

_BY_NAME_CTE = """
WITH d AS (
  SELECT flight_date AS date, departure.iata AS code, departure.airport AS name, count(*) AS n
  FROM flight_records GROUP BY 1, 2, 3
), a AS (
  SELECT flight_date AS date, arrival.iata AS code, arrival.airport AS name, count(*) AS n
  FROM flight_records GROUP BY 1, 2, 3
), j AS (
  SELECT CASE WHEN d.n IS NOT NULL THEN d.date ELSE a.date END AS date,
         CASE WHEN d.n IS NOT NULL THEN d.code ELSE a.code END AS airport_code,
         CASE WHEN d.n IS NOT NULL THEN d.name ELSE a.name END AS airport_name,
         CAST(coalesce(d.n, 0) AS BIGINT) AS departure_count,
         CAST(coalesce(a.n, 0) AS BIGINT) AS arrival_count
  FROM d FULL OUTER JOIN a ON d.date = a.date AND d.code = a.code
)"""

AIRPORT_DAILY_TRAFFIC_BY_NAME_SQL = _BY_NAME_CTE + """
SELECT * FROM j
"""

BUSIEST_AIRPORTS_DAILY_BY_NAME_SQL = _BY_NAME_CTE + """
, ranked AS (
  SELECT *, departure_count + arrival_count AS total_traffic,
         row_number() OVER (PARTITION BY date ORDER BY departure_count + arrival_count DESC,
           airport_code ASC NULLS FIRST, airport_name ASC NULLS FIRST,
           departure_count DESC) AS rank_raw
  FROM j
), best AS (
  SELECT *, row_number() OVER (PARTITION BY date, airport_code ORDER BY rank_raw) AS k FROM ranked
)
SELECT date, airport_code, airport_name, departure_count, arrival_count, total_traffic
FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY rank_raw) AS r FROM best WHERE k = 1) t
WHERE r <= 3
"""

LIVE_AIRPORT_TRAFFIC_SQL = """
WITH legs AS (
  SELECT flight_date, departure.iata AS airport_code, 1 AS dep FROM flight_records
  WHERE flight_status = 'active'
  UNION ALL
  SELECT flight_date, arrival.iata, 0 FROM flight_records WHERE flight_status = 'active'
)
SELECT flight_date, airport_code, CAST(sum(dep) AS BIGINT) AS active_departures,
       CAST(sum(1 - dep) AS BIGINT) AS active_arrivals
FROM legs GROUP BY 1, 2
"""

AIRPORT_CODE_CONFLICTS_SQL = """
WITH legs AS (
  SELECT departure.iata AS code, departure.airport AS name FROM flight_records
  UNION ALL
  SELECT arrival.iata, arrival.airport FROM flight_records
)
SELECT code AS airport_code, count(DISTINCT name) AS name_count,
       list_sort(list(DISTINCT name)) AS names, count(*) AS legs
FROM legs WHERE code IS NOT NULL AND name IS NOT NULL
GROUP BY code HAVING count(DISTINCT name) >= 2
"""

TRAFFIC_VIEW_SQL = """
SELECT flight_date AS date, flight_status AS status, departure.airport AS departure_airport_name,
       departure.iata AS departure_airport_code, departure.scheduled AS departure_time,
       arrival.airport AS arrival_airport_name, arrival.iata AS arrival_airport_code,
       arrival.scheduled AS arrival_time, airline.name AS airline, airline.iata AS airline_code
FROM flight_records
"""
