"""Rolling-window store, envelopes, flattening, file formats, generator and streams."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import make_flights, multiset
from flightdeck import queries as q
from flightdeck import schema as S
from flightdeck.operators import generate, state, store
from flightdeck.sources import files, tables
from flightdeck.streaming import jobs as streams

UTC = dt.timezone.utc


def days_between(start: str, end: str) -> list[str]:
    a, b = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return [(a + dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


def live(spark, root):
    return sorted(r.flight_date for r in store.live_days(spark, root).collect())


def test_backfill_rerun_and_retention(spark, tmp_path):
    source = make_flights(spark, [dict(date=d) for d in days_between("2025-08-15", "2025-09-05")]
                          + [dict(date=None), dict(date="2025/08/30")])
    root = str(tmp_path / "store")
    assert store.backfill_window(spark, root, source, "2025-09-02")
    assert live(spark, root) == days_between("2025-08-22", "2025-08-31")
    assert not store.backfill_window(spark, root, source, "2025-09-02")
    held = store.read_store(spark, root).count()
    store.append_missing_days(spark, root, source.filter(F.col("flight_date").between("2025-08-25", "2025-08-31")))
    assert store.read_store(spark, root).count() == held
    store.append_missing_days(spark, root, source.filter(F.col("flight_date") == "2025-09-01"))
    store.append_missing_days(spark, root, source.filter(F.col("flight_date") == "2025-09-01"))
    assert store.read_store(spark, root).count() == held + 1
    store.retain_window(spark, root, "2025-09-03")
    assert live(spark, root) == days_between("2025-08-23", "2025-09-01")
    store.retain_window(spark, root, "2025-09-03", days=9)
    assert live(spark, root) == days_between("2025-08-24", "2025-09-01")
    assert store.read_store(spark, root).count() == 9


def test_missing_store_reads_empty_and_null_days_append_once(spark, tmp_path):
    root = str(tmp_path / "nothing")
    assert store.read_store(spark, root).count() == 0
    batch = make_flights(spark, [dict(date=None), dict(date="2026/03/17"), dict(date="2026-03-17")])
    store.append_missing_days(spark, root, batch)
    store.append_missing_days(spark, root, batch)
    assert store.read_store(spark, root).count() == 3
    assert sorted(r.flight_date or "" for r in store.read_store(spark, root).collect()) == [
        "", "2026-03-17", "2026/03/17"]


def plain_replay(rows, first, last):
    """The daily run on plain rows (flight date, delivery time, batch), day by day; the stored rows
    after each run."""
    held, after = [], {}
    for ordinal in range(first.toordinal(), last.toordinal() + 1):
        day = dt.date.fromordinal(ordinal)
        start, end = day - dt.timedelta(days=10 if held else 11), day - dt.timedelta(days=2)
        window = {(start + dt.timedelta(days=k)).isoformat() for k in range((end - start).days + 1)}
        missing = window - {r[0] for r in held}
        held = [r for r in held if r[0] in window] + [r for r in rows if r[0] in missing and r[1].date() <= day]
        after[day] = sorted(held)
    return after


def scattered_deliveries(seed):
    """Made-up deliveries of 40 days with gaps of up to two weeks, in which the store runs empty."""
    draw, rows, day = random.Random(seed), [], 0
    while day < 40:
        at = dt.datetime(2026, 3, 1, draw.randrange(24), tzinfo=UTC) + dt.timedelta(days=day)
        late = draw.choice([2, 2, 3, 1, 0, -1, 9, 10, 11, 11, 12])
        rows.append(((at.date() - dt.timedelta(days=late)).isoformat(), at, draw.randrange(4)))
        day += draw.choice([0, 0, 0, 1, 1, 2, 13])
    return [*rows, ("bad", rows[0][1], 1), (None, rows[0][1], 1)]


@pytest.mark.parametrize("seed", range(6))
def test_replay_in_one_pass_equals_day_by_day(spark, seed):
    rows = scattered_deliveries(seed)
    after = plain_replay(rows, rows[0][1].date(), max(r[1] for r in rows).date())
    flights = make_flights(spark, [dict(date=d, ingested=at, batch=b) for d, at, b in rows])
    last = after[max(after)]
    assert sorted(tuple(r) for r in store.replay_window(flights).collect()) == sorted(
        (d, sum(r[0] == d for r in last), len({r[2] for r in last if r[0] == d})) for d in {r[0] for r in last})


def test_replay_of_nothing_gives_nothing(spark):
    assert store.replay_window(make_flights(spark, [dict(date="2026-03-01")]).limit(0)).count() == 0


def test_daily_runs_keep_ten_days_first_and_nine_later(spark, tmp_path):
    rows = [((dt.date(2026, 3, 1) + dt.timedelta(days=k)).isoformat(), dt.datetime(2026, 3, 3, 12, tzinfo=UTC) + dt.timedelta(days=k), k)
            for k in range(-12, 5)]
    rows = [(d, max(at, dt.datetime(2026, 3, 3, tzinfo=UTC)), b) for d, at, b in rows]
    flights = make_flights(spark, [dict(date=d, ingested=at, batch=b) for d, at, b in rows])
    after = plain_replay(rows, dt.date(2026, 3, 3), dt.date(2026, 3, 6))
    for day, expected in after.items():
        store.daily_update(spark, str(tmp_path), flights, day)
        assert sorted(r.flight_date for r in store.read_store(spark, str(tmp_path)).collect()) == [r[0] for r in expected]
    assert [len(x) for x in after.values()] == [10, 9, 9, 9]


def test_state_merged_per_delivery_equals_one_merge(spark, tmp_path):
    specs = [dict(date="2026-03-01", flight="AB1", dep="X", dep_sched="s", status=st, batch=b,
                  ingested=dt.datetime(2026, 3, b, tzinfo=UTC))
             for b, st in [(1, "scheduled"), (2, "active"), (3, "landed")]]
    specs.append(dict(date="2026-03-01", flight="AB1", dep="X", dep_sched="s", status="active", batch=2,
                      ingested=dt.datetime(2026, 3, 2, tzinfo=UTC)))
    flights = make_flights(spark, specs)
    table, once = str(tmp_path / "table"), str(tmp_path / "once")
    for b in (3, 1, 2):
        state.merge_delivery(spark, table, flights.filter(F.col("batch_id") == b), fold_every=2)
    state.merge_delivery(spark, table, flights, number=2)
    state.merge_delivery(spark, once, flights)
    rows = state.read_state(spark, table).collect()
    assert rows == state.read_state(spark, once).collect()
    assert [(r.flight_status, r.versions) for r in rows] == [("landed", 4)]


# Made-up API bodies for validation: valid, empty, malformed and wrongly shaped.
BODIES = [
    (1, '{"pagination": {"count": 1, "total": 5}, "data": [{"flight_date": "2026-03-01", '
        '"departure": {"iata": "AAA", "delay": "late"}}]}'),
    (2, '{"data": []}'),
    (3, '{"p": 1}'),
    (4, '{"data": 3}'),
    (5, '{"data": [1, 2'),
    (6, ''),
    (7, None),
    (8, '[{"data": []}]'),
    (9, '{"pagination": {"count": "2"}, "data": [5, {"flight_date": null}]}'),
]


def responses(spark):
    return spark.createDataFrame(
        [(i, dt.datetime(2026, 3, 1, tzinfo=UTC), "/v1/flights", 200, b) for i, b in BODIES], S.API_RESPONSE)


def test_csv_round_trip_keeps_text(spark, tmp_path):
    df = spark.createDataFrame([("007", " landed ", None), ("", "x,\"y\"\nz", 5)],
                               "code string, status string, n long")
    path = str(tmp_path / "csv")
    files.write_csv(df, path)
    back = files.read_parquet_or_csv(spark, path, df.schema).collect()
    assert sorted(map(tuple, back), key=str) == sorted(
        [("007", " landed ", None), (None, "x,\"y\"\nz", 5)], key=str) or sorted(
        map(tuple, back), key=str) == sorted([("007", " landed ", None), ("", "x,\"y\"\nz", 5)], key=str)
    with pytest.raises(FileNotFoundError):
        files.read_parquet_or_csv(spark, str(tmp_path / "empty"), df.schema)


def test_generator_rules_and_determinism(spark, small_dir):
    from flightdeck.sources import tables

    days = spark.createDataFrame([("2026-03-01",), ("2026-03-02",), ("2026-03-03",)], "flight_date string")
    gen = generate.generate_flights(spark, tables.airports(spark, small_dir),
                                    tables.airlines(spark, small_dir), days, 500, "2026-03-02",
                                    chunk_rows=64)
    rows = gen.collect()
    assert gen.schema.simpleString() == S.RECORD.simpleString()
    assert len(rows) == 1500
    by_day = {}
    for r in rows:
        by_day.setdefault(r.flight_date, set()).add(r.flight_status)
        assert 100 <= int(r.flight.number) <= 9999
        assert r.flight.iata == r.airline.iata + r.flight.number
        assert r.departure.estimated == r.departure.scheduled
        assert (r.departure.gate is not None) == (r.flight_status == "landed")
        if r.departure.delay is not None:
            assert r.flight_status in ("landed", "delayed") and 5 <= r.departure.delay <= 60
        if r.flight.codeshared is not None:
            assert r.flight.codeshared.airline_iata == r.flight.codeshared.airline_iata.lower()
        assert r.aircraft.registration.split("-")[0] in generate.REGISTRATION_PREFIXES
        assert r.live is None
    assert by_day["2026-03-01"] <= {"landed", "cancelled", "delayed"}
    assert by_day["2026-03-03"] <= {"scheduled", "cancelled"}
    again = generate.generate_flights(spark, tables.airports(spark, small_dir),
                                      tables.airlines(spark, small_dir), days.repartition(3), 500,
                                      "2026-03-02")
    assert gen.exceptAll(again).count() == 0


@pytest.mark.parametrize(("start", "read", "batch_job"), [
    (streams.airport_traffic_stream, streams.latest_snapshot, q.airport_daily_traffic),
    (streams.status_counts_stream, streams.latest_snapshot, q.flight_status_counts),
    (streams.latest_state_stream, state.read_state, q.latest_flight_state)])
def test_report_streams_continue_after_a_stop(spark, tmp_path, small_dir, start, read, batch_job):
    source = spark.read.schema(S.STORE).parquet(os.path.join(small_dir, "flight_records.parquet"))
    inbox, out, progress = (str(tmp_path / name) for name in ("inbox", "out", "progress"))
    for k, part in enumerate(source.randomSplit([0.5, 0.5], seed=3)):
        part.coalesce(1).write.parquet(f"{inbox}/{k}")
        streams.run(start(streams.read_stream(spark, f"{inbox}/*", S.STORE), out, progress))
    want = batch_job(spark, small_dir)
    assert multiset(read(spark, out).select(*want.columns).collect()) == multiset(want.collect())


def test_csv_files_hold_a_bounded_number_of_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "CSV_FILE_ROWS", 100)
    df = spark.range(1000).coalesce(1)
    files.write_csv(df, str(tmp_path / "csv"))
    files.write_csv(df, str(tmp_path / "one"), single_file=True)
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 10 and len(list((tmp_path / "one").glob("*.csv"))) == 1
    assert files.read_parquet_or_csv(spark, str(tmp_path / "csv"), df.schema).distinct().count() == 1000
