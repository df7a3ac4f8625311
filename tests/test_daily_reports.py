"""Reports kept up to date from day totals equal those computed from the whole store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flightdeck.functions.dates import utc_midnight_epoch
from flightdeck.operators import status, store, traffic
from flightdeck.plans import daily_reports
from flightdeck.sources import tables


def rows_of(report, day, item, value):
    date = next((c for c in ("date", "flight_date") if c in report.columns), None)
    return {(str(day), r[date] if date else None, r[item], r[value]) for r in report.collect()}


def test_every_run_reports_the_store_as_it_is(spark, tmp_path, odd_dir):
    flights = tables.flight_records(spark, odd_dir).filter(
        F.unix_seconds("ingested_at") < utc_midnight_epoch("2026-03-04")).persist()
    found = daily_reports.replay_reports(spark, str(tmp_path / "reports"), flights).collect()
    days = sorted({r.run_date for r in found})
    assert days == [dt.date(2026, 3, k) for k in range(days[0].day, 4)] and len(days) >= 2
    computed = {"top_3_busiest_airports_daily": traffic.busiest_airports,
                "top_3_busiest_departure_airports_daily": traffic.busiest_departures,
                "top_3_busiest_arrival_airports_daily": traffic.busiest_arrivals,
                "flight_status_counts": status.status_counts, "flight_status_trend": status.status_trend}
    for day in days:
        store.daily_update(spark, str(tmp_path / "store"), flights, day)
        held = store.read_store(spark, str(tmp_path / "store"))
        for table, compute in computed.items():
            mine = {(str(r.run_date), r.flight_date, r.item, r.value) for r in found if r.report == table and r.run_date == day}
            assert mine == rows_of(compute(held), day, *daily_reports.REPORTS[table])


def test_a_run_reads_new_days_only(spark, tmp_path, small_dir):
    """Flights of days already loaded may vanish from the source without changing the reports."""
    flights, root = tables.flight_records(spark, small_dir), str(tmp_path)
    daily_reports.update_reports(spark, root, flights, "2026-03-20")
    first = daily_reports.stored_totals(spark, root, dt.date(2026, 3, 20))
    loaded = [r.date for r in first.select("date").distinct().collect()]
    before = {tuple(r) for r in first.collect()}
    daily_reports.update_reports(spark, root, flights.filter(~F.col("flight_date").isin(loaded)), "2026-03-21")
    after = {tuple(r) for r in daily_reports.stored_totals(spark, root, dt.date(2026, 3, 21)).collect()}
    assert {r[0] for r in after - before} == {"2026-03-19"}
    assert {r[0] for r in before - after} == {"2026-03-09"}
    current = daily_reports.report_history(spark, root).filter(F.col("run").startswith("2026-03-21"))
    assert {r.date for r in current.select("date").distinct().collect()} - {None} == {
        f"2026-03-{day}" for day in range(11, 20)}


def test_a_repeated_first_run_gives_the_same_reports(spark, tmp_path, small_dir):
    flights = tables.flight_records(spark, small_dir)
    for _ in range(2):
        daily_reports.update_reports(spark, str(tmp_path), flights, "2026-03-20")
    history = daily_reports.report_history(spark, str(tmp_path))
    runs = {}
    for row in history.collect():
        runs.setdefault(row.run, set()).add(tuple(row[c] for c in history.columns if c != "run"))
    first, second = runs.values()
    assert first == second and len({r[history.columns.index("date")] for r in first} - {None}) == 10
