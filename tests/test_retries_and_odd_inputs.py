"""Envelope bodies, files, retries and counts at the edges. All inputs are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import make_flights
from flightdeck import schema as S
from flightdeck.model import forest, metrics
from flightdeck.operators import cleanse, insights, quality, store
from flightdeck.plans import delay_model, refresh
from flightdeck.sources import tables

BODIES = {
    '{"data": []}\n': (None, 0), '{"data": [{"a": 1, "a": 2}, 5]}': (None, 2), '{"x": 1, "x": 2, "data": [1]}': (None, 1),
    " \t\n\r": ("empty_body", None), "": ("empty_body", None), '{"data": []} {}': ("invalid_json", None),
    '{"data": []}}': ("invalid_json", None), "5 x": ("invalid_json", None), '{"data": [': ("invalid_json", None),
    "null": ("no_data", None), "5": ("no_data", None), '{"data": null}': ("no_data", None), "{}": ("no_data", None),
    '[{"data": []}]': ("no_data", None), '{"data": 3}': ("data_not_array", None), '{"data": {}}': ("data_not_array", None),
}


def test_auc_of_billions_of_rows(spark):
    many = 3_000_000_000
    points = spark.createDataFrame([(many, many, 0)], "pos long, neg long, pos_above long")
    row = metrics._auc_row(points).first()
    assert row.auc == pytest.approx(0.5) and (row.positives, row.negatives) == (many, many)


def test_pivot_tells_codes_apart_by_case(spark):
    top = spark.createDataFrame([("d1", "DEL", 3), ("d1", "del", 2), ("d2", None, 1)], "date string, airport_code string, n int")
    found = insights.traffic_pivot(top, "n")
    assert found.columns == ["date", "DEL", "del", "null"]
    assert [tuple(r) for r in found.collect()] == [("d1", 3, 2, 0), ("d2", 0, 0, 1)]


def test_refresh_caches_no_whole_records(spark, small_dir, tmp_path, monkeypatch):
    cached, write = [], refresh.reports.write_status_reports
    monkeypatch.setattr(refresh.reports, "write_status_reports",
                        lambda session, live, path: cached.append(live.storageLevel.useMemory) or write(session, live, path))
    refresh.refresh(spark, tables.api_responses(spark, small_dir), tables.flight_records(spark, small_dir), str(tmp_path),
                    dt.date(2026, 3, 20), train_model=False)
    assert cached == [False]


def test_store_keeps_odd_days_and_small_files(spark, tmp_path):
    # Made-up dates: empty text, null and a path-like one are days of their own.
    dates = ["", None, "a/b", "2026-03-01", "2026-03-02"]
    batch = make_flights(spark, [dict(date=d, flight=f"F{k}") for k in range(20) for d in dates]).repartition(16)
    root = str(tmp_path / "store")
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        for _ in range(3):
            store.append_missing_days(spark, root, batch)
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    kept = store.read_store(spark, root)
    assert kept.exceptAll(batch).count() == 0 and kept.count() == batch.count()
    assert len(list((tmp_path / "store" / "loads").rglob("*.parquet"))) == 3


def test_window_replay_shuffles_counts_only(spark, small_dir):
    replay = store.replay_window(tables.flight_records(spark, small_dir))
    plan = replay._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    # Counting comes first, so every shuffle on the day reads rows already counted.
    scans = [step for step in plan.splitlines() if "Exchange" in step and "ingested_at" in step]
    assert "partial_count(1)" in plan and not scans


def test_records_that_differ_in_the_null_field_are_no_duplicates(spark):
    flights = make_flights(spark, [dict(dep="A"), dict(arr="A"), dict(arr="A"), dict(status="null"), dict()])
    row = quality.duplicate_report(flights).first()
    assert (row.rows, row.distinct_rows, row.duplicate_rows, row.redelivered_rows) == (5, 4, 1, 0)


def test_cleansed_records_merge_whatever_the_writing(spark):
    # Made-up copies of one flight that differ in white space, case and time format.
    flights = make_flights(spark, [
        dict(date="2026/03/01", status=" Landed\t", dep_sched="2026-03-01 10:00", airline="  "),
        dict(date="2026-03-01 ", status="LANDED", dep_sched="2026-03-01T15:30:00+05:30"),
        dict(date="2026-02-30", status="Diverted", dep_sched="TBD")])
    found = {r.flight_status: r for r in cleanse.cleanse(flights).collect()}
    assert {k: (r.flight_date, r.deliveries) for k, r in found.items()} == {
        "landed": (dt.date(2026, 3, 1), 2), "diverted": (None, 1)}
    assert found["diverted"].departure_scheduled is None and found["landed"].airline_iata is None


def test_planned_time_replaces_the_calendar_of_a_request(spark):
    requests = spark.createDataFrame(
        [(1, 10, 1, 1, 3, 9), (2, 11, None, 1, 3, 9), (3, 24, 1, 1, 3, 9)],
        "request_id long, sched_hour int, sched_dayofweek int, sched_dayofmonth int, sched_month int, sched_weekofyear int")
    planned = spark.createDataFrame(
        [(1, "2026-03-01T10:00:00Z"), (1, "2026-03-01T10:00:00Z"), (2, "2026-03-01T15:30:00+05:30"), (3, "TBD")],
        S.REQUEST_SCHEDULE)
    found = {r.request_id: r for r in forest.with_planned_times(requests, planned).collect()}
    assert [found[k].wrong_inputs for k in (1, 2, 3)] == [[], ["sched_hour", "sched_dayofweek"], None]
    assert [found[k].sched_hour for k in (1, 2, 3)] == [10, 10, 24] and len(found) == 3


def test_backtest_trains_on_the_window_and_tests_the_week_after(spark):
    # Made-up flights: airline DL is always late; one training flight was delivered too late to count.
    day = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
    specs = [dict(date=f"2026-03-{d:02}", airline=("DL", "AA")[k % 2], arr_delay=(40, 0)[k % 2],
                  arr_sched=f"2026-03-{d:02}T10:00:00Z", dep_name="P", arr_name="Q", model="M", ingested=day + dt.timedelta(days=d))
             for d in (1, 2, 3, 12, 13) for k in range(20)]
    specs.append(dict(specs[0], ingested=day + dt.timedelta(days=20)))
    runs = [dt.date(2026, 3, 12), dt.date(2026, 3, 1)]
    good, empty = delay_model.backtest(make_flights(spark, specs), runs, trees=3, depth=2).collect()
    assert (good.train_rows, good.test_rows, good.delayed_rows, good.majority_share) == (60, 40, 20, 0.5)
    assert good.auc == 1.0
    assert (empty.train_rows, empty.test_rows, empty.accuracy, empty.auc) == (0, 61, None, None)
