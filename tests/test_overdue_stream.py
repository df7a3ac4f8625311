"""Overdue flights reported once, whatever the micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_matches_sql, make_flights
from flightdeck import schema as S
from flightdeck.sources import tables
from flightdeck.streaming import jobs as streams


@pytest.mark.parametrize("cuts", [["2026-03-09 12:00:00"], ["2026-03-04 06:00:00", "2026-03-15 23:59:59", "2026-03-27 00:00:00"]])
def test_reports_survive_restarts(spark, small_dir, tmp_path, cuts):
    """The stream is stopped at each cut, and rows of one instant are parted between two batches."""
    flights, source = tables.flight_records(spark, small_dir), tmp_path / "source"
    source.mkdir()
    bounds = ["1970-01-01 00:00:00", *cuts, "2100-01-01 00:00:00"]
    same = flights.select(F.max(F.when(F.col("ingested_at") < F.lit(cuts[0]), F.col("ingested_at")))).first()[0]
    at, odd = F.col("ingested_at"), F.abs(F.hash("flight.iata", "flight_date")) % 2 == 1
    for k, (begin, end) in enumerate(zip(bounds, bounds[1:])):
        part = flights.where((at >= F.lit(begin)) & (at < F.lit(end)))
        held_back = flights.where((at == F.lit(same)) & odd)
        if k == 0:
            part = part.where(~((at == F.lit(same)) & odd))
        elif k == 1:
            part = part.union(held_back)
        part.coalesce(1).write.parquet(str(tmp_path / f"part_{k}"))
        for name in os.listdir(tmp_path / f"part_{k}"):
            if name.endswith(".parquet"):
                os.link(tmp_path / f"part_{k}" / name, source / name)
        stream = streams.read_stream(spark, str(source), S.STORE, files_per_trigger=1)
        streams.run(streams.overdue_stream(stream, str(tmp_path / "table"), str(tmp_path / "checkpoint")))
    found = spark.read.schema(streams.OVERDUE).parquet(str(tmp_path / "table"))
    assert_matches_sql(found, small_dir, streams.STREAM_OVERDUE_FLIGHTS_SQL)
    assert found.count() > 50


def test_deadlines_are_exact_and_flights_cost_no_python(spark, tmp_path):
    """A row delivered at the deadline counts, a later one doesn't. Spark itself keeps the flights' state, as a
    Python call for each flight is too slow for a large feed. The flights are made up for this test."""
    due = dt.datetime(2026, 3, 5, 10, tzinfo=dt.timezone.utc)
    rows = [("A1", "active", -9000), ("A1", "landed", 0), ("B2", None, -9000), ("B2", "diverted", 0), ("B2", "landed", 1),
            (None, "active", -1), ("C3", "active", 1)]
    make_flights(spark, [{"flight": code, "status": status, "arr_sched": "2026-03-03T10:00:00+00:00",
                          "ingested": due + dt.timedelta(seconds=late)} for code, status, late in rows]).write.parquet(str(tmp_path / "source"))
    stream = streams.read_stream(spark, str(tmp_path / "source"), S.STORE)
    assert "Pandas" not in streams.overdue_flights(stream)._jdf.queryExecution().analyzed().toString()
    streams.run(streams.overdue_stream(stream, str(tmp_path / "table"), str(tmp_path / "checkpoint")))
    found = spark.read.schema(streams.OVERDUE).parquet(str(tmp_path / "table"))
    assert {(row.flight_iata, row.last_status) for row in found.collect()} == {("B2", "diverted"), (None, "active")}
    assert found.where(F.unix_seconds("overdue_since") != int(due.timestamp())).isEmpty()
