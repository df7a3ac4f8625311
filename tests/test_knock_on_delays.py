"""Delays that an aircraft carries on to its next flight."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

from flightdeck.operators import journeys
from helpers import make_flights


def _flight(code, leaves, lands, late=None, plane="N1", **more):
    return {"flight": code, "registration": plane, "dep_sched": f"2026-03-{leaves}:00+00:00",
            "arr_sched": f"2026-03-{lands}:00+00:00", "arr_delay": late} | more


#: Made-up flights.
FLIGHTS = [
    _flight("A", "01T08:00", "01T09:00", None),
    _flight("B", "01T07:00", "01T09:00", 50),  # lands with A
    _flight("B", "01T07:00", "01T09:00", 20),  # delivered again with another delay
    _flight("C", "01T09:00", "01T10:00", None),  # leaves at the minute of a landing
    _flight(None, "01T23:00", "02T01:00", 5),
    _flight("X", "02T02:00", "02T03:00", 500, status="cancelled"),
    _flight("D", "05T06:00", "05T07:00"),  # days after the last landing
    _flight("E", "05T06:00", "05T06:00"),  # never in the air
    _flight("F", "05T06:00", "05T07:00", plane=None),
    _flight("G", "05T06:00", "05T07:00", plane="N2"),
]


def test_previous_landing_of_the_aircraft(spark):
    found = journeys.knock_on_delays(make_flights(spark, FLIGHTS + FLIGHTS[:4])).selectExpr(
        "registration", "flight_iata", "date_format(previous_arrival, 'dd HH:mm')", "previous_delay", "late_inbound")
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("N1", "A", None, None, None), ("N1", "B", None, None, None), ("N1", "C", "01 09:00", 50, True),
        ("N1", None, "01 10:00", None, None), ("N1", "D", "02 01:00", 5, False), ("N2", "G", None, None, None)], key=str)


def test_flights_are_read_once(spark):
    rows = spark.sparkContext.accumulator(0)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    flights = make_flights(spark, FLIGHTS)
    assert journeys.knock_on_delays(flights.mapInArrow(counted, flights.schema)).count() == 6
    assert rows.value == len(FLIGHTS)
