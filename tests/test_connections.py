"""Connections at a busy airport: counted exactly, without a row for each pair of flights."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightdeck.operators import journeys
from helpers import make_flights


@pytest.fixture(scope="module")
def hub(spark):
    """1,200 made-up flights from four airports to a hub and on, a few minutes apart and some at odd seconds."""
    begin, specs = dt.datetime(2026, 3, 1), []
    for k in range(600):
        at = begin + dt.timedelta(seconds=k * 180 + 60 * (k * k % 13))
        for name, start, end, leaves in (("I", "ABCD"[k % 4], "HUB", at), ("O", "HUB", "ABCDE"[k * 7 % 5], at + dt.timedelta(hours=1))):
            lands = leaves + dt.timedelta(minutes=50 + k * 31 % 90)
            specs.append({"flight": f"{name}{k}", "dep": start, "arr": end, "dep_sched": f"{leaves.isoformat()}+00:00",
                          "arr_sched": f"{lands.isoformat()}+00:00"})
    return make_flights(spark, specs).repartition(4).persist()


@pytest.mark.parametrize("least, longest", [(3600, 6 * 3600), (1800, 1800)])
def test_connections_equal_all_pairs(hub, least, longest):
    own = journeys.planned_flights(hub, {"code": F.col("flight.iata"), "a": F.col("departure.iata"), "b": F.col("arrival.iata")})
    flights = [(r.a, r.b, r.dep, r.arr) for r in own.select("a", "b", F.unix_seconds("planned_departure").alias("dep"),
                                                           F.unix_seconds("planned_arrival").alias("arr")).collect()]
    wanted = {}
    for a, via, left, landed in flights:
        for start, b, departs, there in flights:
            if start == via and b != a and least <= departs - landed <= longest:
                count, best = wanted.get((a, via, b), (0, there - left))
                wanted[a, via, b] = count + 1, min(best, there - left)
    found = journeys.connecting_flights(hub, least, longest)
    assert {(r.origin, r.via, r.destination): (r.connections, r.shortest_minutes) for r in found.collect()} == {
        key: (count, best // 60) for key, (count, best) in wanted.items()}
    assert wanted


def test_pairs_of_flights_are_not_formed(hub):
    assert "Join" not in journeys.connecting_flights(hub)._jdf.queryExecution().optimizedPlan().toString()
