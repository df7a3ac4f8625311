"""Flights linked in time: delays that an aircraft carries on, and connections at an airport.

The feed delivers a flight several times, so its rows are merged first. Times are the planned ones.
Both jobs meet flights by place and part of the day, so a busy aircraft or hub is spread over many
tasks and nothing is compared with all flights.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions.dates import iso_timestamp, utc_date
from flightdeck.model.features import iso_timestamp_sql
from flightdeck.session import run_dir, saved

LEAST_CONNECTION, LONGEST_CONNECTION = 3600, 6 * 3600  # seconds between landing and departure
_NEVER = 1 << 60  # seconds
_SPANS = 20  # spans that a task takes together
_CELLS = 1 << 21  # arrivals times destinations that are counted at once


def planned_flights(flights: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """One row per flight: ``keys``, planned_departure and planned_arrival, which tell flights apart
    (null equal to null), and the greatest delay at either end. Flights that were ever cancelled,
    or have no planned departure before their planned arrival, are left out."""
    times = {"planned_departure": iso_timestamp(F.col("departure.scheduled")),
             "planned_arrival": iso_timestamp(F.col("arrival.scheduled"))}
    rows = flights.select(*(c.alias(name) for name, c in (keys | times).items()), "flight_status",
                          F.col("departure.delay").alias("departure_delay"), F.col("arrival.delay").alias("arrival_delay"))
    merged = rows.where("planned_departure < planned_arrival").groupBy(*keys, *times).agg(
        F.max("departure_delay").alias("departure_delay"), F.max("arrival_delay").alias("arrival_delay"),
        F.coalesce(F.max(F.col("flight_status") == "cancelled"), F.lit(False)).alias("cancelled"))
    return merged.where("not cancelled").drop("cancelled")


def knock_on_delays(flights: DataFrame) -> DataFrame:
    """Each flight with the last planned arrival of its aircraft before it departs (``previous_arrival``),
    that arrival's delay, and whether the aircraft came in after the planned departure
    (``late_inbound``, null if either is unknown)."""
    own = saved(planned_flights(flights.where("aircraft.registration is not null"),
                                {"registration": F.col("aircraft.registration"), "flight_iata": F.col("flight.iata")}),
                run_dir(flights.sparkSession, "aircraft_flights"))
    landed = F.struct(F.col("planned_arrival").alias("time"), F.max("arrival_delay").alias("delay"))
    arrivals = own.groupBy("registration", "planned_arrival").agg(landed.alias("landed"))
    events = own.drop("arrival_delay").withColumn("at", F.col("planned_departure")).unionByName(
        arrivals.select("registration", "landed", F.col("landed.time").alias("at")), allowMissingColumns=True)
    # An arrival at the minute of a departure comes before it.
    events = events.withColumns({"day": utc_date(F.col("at")), "departs": F.col("landed").isNull()})

    earlier = Window.partitionBy("registration", "day").orderBy("at", "departs").rowsBetween(Window.unboundedPreceding, 0)
    today = events.withColumn("today", F.last("landed", ignorenulls=True).over(earlier)).where("departs")
    # Of landings at one time, the greatest is the one with the greatest known delay.
    landings = own.select("registration", utc_date(F.col("planned_arrival")).alias("day"),
                          F.struct(F.col("planned_arrival").alias("time"), F.col("arrival_delay").alias("delay")).alias("landed"))
    days = (own.select("registration", utc_date(F.col("planned_departure")).alias("day"))
            .unionByName(landings, allowMissingColumns=True)
            .groupBy("registration", "day").agg(F.max("landed").alias("landed")))
    before = Window.partitionBy("registration").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("registration", "day", F.last("landed", ignorenulls=True).over(before).alias("carried"))

    late = F.unix_seconds("previous_arrival") + F.col("previous_delay") * 60 > F.unix_seconds("planned_departure")
    previous = F.coalesce("today", "carried")
    return today.join(carried, ["registration", "day"]).select(
        "registration", "flight_iata", "planned_departure", "planned_arrival", "departure_delay",
        previous["time"].alias("previous_arrival"), previous["delay"].alias("previous_delay")).withColumn("late_inbound", late)


def connecting_flights(flights: DataFrame, least: int = LEAST_CONNECTION, longest: int = LONGEST_CONNECTION) -> DataFrame:
    """Journeys with one change of plane, ``least`` to ``longest`` seconds after landing and not back to
    the origin: per origin, via and destination the pairs of flights (``connections``) and the
    shortest time from the first departure to the second arrival in whole minutes.

    Pairs of flights are counted without being formed. An airport's time is cut into spans as long as
    the time in which a passenger can leave. Arrivals of one span meet the totals of each destination's
    departures in two spans, so the work grows with flights times destinations, also at a busy hub."""
    own = planned_flights(flights.where("departure.iata is not null and arrival.iata is not null"),
                          {"flight_iata": F.col("flight.iata"), "start": F.col("departure.iata"), "end": F.col("arrival.iata")})
    departs, lands = F.unix_seconds("planned_departure"), F.unix_seconds("planned_arrival")
    width = longest - least + 1
    span = F.floor((departs - least) / width)

    def end(arrives: bool, via: str, span: Column, other: str, at: Column, far: Column) -> Column:
        return F.struct(F.lit(arrives).alias("arrives"), F.col(via).alias("via"), span.alias("span"),
                        F.col(other).alias("other"), at.alias("at"), far.alias("far"))

    # The other end of a flight counts from the change of plane: the least time in the air is the best.
    ends = own.select(F.inline(F.array(end(True, "end", F.floor(lands / width), "start", lands, -departs),
                                       end(False, "start", span, "end", departs, lands),
                                       end(False, "start", span - 1, "end", departs, lands))))
    counted = ends.groupBy("via", "span", "arrives", "other", "at").agg(F.count(F.lit(1)).alias("flights"), F.min("far").alias("far"))

    def connect(group: pd.DataFrame) -> pd.DataFrame:
        return _connections(group, least, longest)

    found = counted.groupBy("via", F.floor(F.col("span") / _SPANS)).applyInPandas(connect, "origin string, via string, destination string, connections long, seconds long")
    return found.groupBy("origin", "via", "destination").agg(
        F.sum("connections").alias("connections"), F.floor(F.min("seconds") / 60).alias("shortest_minutes"))


def _connections(group: pd.DataFrame, least: int, longest: int) -> pd.DataFrame:
    """Connections at one airport in some consecutive spans, for each origin and destination."""
    names, group["code"] = np.unique(group["other"].to_numpy(), return_inverse=True)
    pairs, seconds = np.zeros((len(names), len(names)), np.int64), np.full((len(names), len(names)), _NEVER)
    for span, rows in group.sort_values(["span", "code"]).groupby("span"):
        arrives = rows["arrives"].to_numpy()
        if arrives.all() or not arrives.any():
            continue
        (origin, origin_at, arriving, left), (column, departs, departing, lands) = (
            [rows[c].to_numpy()[side] for c in ("code", "at", "flights", "far")] for side in (arrives, ~arrives))
        # Row i of ``before`` counts the departures before time i.
        times, place = np.unique(departs, return_inverse=True)
        before = np.zeros((len(times) + 1, len(names)), np.int64)
        before[place + 1, column] = departing
        before = before.cumsum(axis=0)
        # All arrivals of the span can reach a departure at ``middle``, so the earliest arrival at a
        # destination is the least of those from a first departure up to there and from there to a last one.
        middle = np.searchsorted(times, span * (longest - least + 1) + longest)
        there = np.full((len(times) + 1, len(names)), _NEVER)
        there[np.where(place < middle, place, place + 1), column] = lands
        there[:middle + 1] = np.minimum.accumulate(there[:middle + 1][::-1])[::-1]
        there[middle + 1:] = np.minimum.accumulate(there[middle + 1:])

        first, last = np.searchsorted(times, origin_at + least), np.searchsorted(times, origin_at + longest, "right")
        origins, begins = np.unique(origin, return_index=True)
        step = max(1, _CELLS // len(origin))
        for k in range(0, len(names), step):
            some = slice(k, k + step)
            pairs[origins, some] += np.add.reduceat((before[last, some] - before[first, some]) * arriving[:, None], begins)
            best = np.minimum.reduceat(np.minimum(there[first, some], there[last, some]) + left[:, None], begins)
            seconds[origins, some] = np.minimum(seconds[origins, some], best)
    np.fill_diagonal(pairs, 0)
    x, y = np.nonzero(pairs)
    return pd.DataFrame({"origin": names[x], "via": group["via"].iloc[0], "destination": names[y],
                         "connections": pairs[x, y], "seconds": seconds[x, y]})


# Reference SQL (DuckDB).
def _planned_sql(keys: str, condition: str) -> str:
    return f"""
SELECT {keys}, dep, arr, max(departure_delay) AS departure_delay, max(arrival_delay) AS arrival_delay
FROM (SELECT *, departure.delay AS departure_delay, arrival.delay AS arrival_delay,
             {iso_timestamp_sql("departure.scheduled")} AS dep, {iso_timestamp_sql("arrival.scheduled")} AS arr
      FROM flight_records) t
WHERE dep < arr AND {condition}
GROUP BY ALL HAVING NOT coalesce(bool_or(flight_status = 'cancelled'), false)"""


KNOCK_ON_DELAYS_SQL = f"""
WITH f AS ({_planned_sql("aircraft.registration AS registration, flight.iata AS flight_iata", "aircraft.registration IS NOT NULL")}),
a AS (SELECT registration AS reg, arr AS previous_arrival, max(arrival_delay) AS previous_delay FROM f GROUP BY ALL)
SELECT registration, flight_iata, dep AS planned_departure, arr AS planned_arrival, departure_delay,
       previous_arrival, previous_delay, previous_arrival + to_minutes(previous_delay) > dep AS late_inbound
FROM f ASOF LEFT JOIN a ON registration = reg AND dep >= previous_arrival
"""

CONNECTING_FLIGHTS_SQL = f"""
WITH f AS ({_planned_sql("flight.iata AS flight_iata, departure.iata AS a, arrival.iata AS b",
                         "departure.iata IS NOT NULL AND arrival.iata IS NOT NULL")})
SELECT x.a AS origin, x.b AS via, y.b AS destination, count(*) AS connections,
       CAST(floor(min(epoch(y.arr) - epoch(x.dep)) / 60) AS BIGINT) AS shortest_minutes
FROM f x JOIN f y ON y.a = x.b AND y.dep BETWEEN x.arr + INTERVAL 1 HOUR AND x.arr + INTERVAL 6 HOUR AND y.b <> x.a
GROUP BY ALL
"""
