"""Hand-computed cases for traffic, ranking, status and insight operators."""

from __future__ import annotations

from helpers import make_flights
from flightdeck.operators import insights, status, traffic

D = "2025-09-01"

# One day: XXX has two names, VVV only departs, WWW only arrives, and VVV/WWW tie.
TWO_NAMES = (
    [dict(date=D, dep="XXX", dep_name="X One", arr="YYY", arr_name="Y")] * 3
    + [dict(date=D, dep="XXX", dep_name="X Two", arr="ZZZ", arr_name="Z")] * 2
    + [dict(date=D, dep="YYY", dep_name="Y", arr="XXX", arr_name="X One")] * 2
    + [dict(date=D, dep="ZZZ", dep_name="Z", arr="XXX", arr_name="X Two")]
    + [dict(date=D, dep="YYY", dep_name="Y", arr="WWW", arr_name="W")]
    + [dict(date=D, dep="VVV", dep_name="V", arr="ZZZ", arr_name="Z")]
)


def test_default_traffic_groups_by_code(spark):
    flights = make_flights(spark, TWO_NAMES)
    rows = {r.airport_code: r for r in traffic.airport_traffic(flights).collect()}
    assert len(rows) == 5
    assert (rows["XXX"].departure_count, rows["XXX"].arrival_count) == (5, 3)
    assert rows["XXX"].airport_name == "X One"
    assert (rows["VVV"].departure_count, rows["VVV"].arrival_count) == (1, 0)
    assert (rows["WWW"].departure_count, rows["WWW"].arrival_count) == (0, 1)
    top = traffic.busiest_airports(flights).collect()
    assert [(r.airport_code, r.total_traffic) for r in sorted(top, key=lambda r: -r.total_traffic)] == [
        ("XXX", 8), ("YYY", 6), ("ZZZ", 4)]
    ranked = traffic.rank_daily(traffic.with_total_traffic(traffic.airport_traffic(flights)))
    fourth = ranked.filter("rank_raw = 4").first()
    assert fourth.airport_code == "VVV" and fourth.total_traffic == 1


def test_by_name_join_fans_out_and_keeps_best_row(spark):
    flights = make_flights(spark, TWO_NAMES)
    assert traffic.airport_traffic_by_name(flights).count() == 8
    top = traffic.busiest_airports_by_name(flights).collect()
    assert sorted((r.airport_code, r.total_traffic) for r in top) == [
        ("XXX", 5), ("YYY", 6), ("ZZZ", 4)]


def test_one_sided_airports_fill_zero_in_by_name_join(spark):
    flights = make_flights(spark, TWO_NAMES)
    rows = {r.airport_code: r for r in traffic.airport_traffic_by_name(flights).collect()
            if r.airport_code in ("VVV", "WWW")}
    assert (rows["VVV"].departure_count, rows["VVV"].arrival_count) == (1, 0)
    assert (rows["WWW"].departure_count, rows["WWW"].arrival_count) == (0, 1)


def test_null_codes_and_dates_are_groups_of_their_own(spark):
    flights = make_flights(spark, [
        dict(date=None, dep=None, dep_name="A", arr="B", arr_name="B"),
        dict(date=None, dep=None, dep_name="C", arr="B", arr_name="B"),
        dict(date=D, dep="B", dep_name=None, arr=None, arr_name=None),
    ])
    rows = traffic.airport_traffic(flights).collect()
    by_key = {(r.date, r.airport_code): r for r in rows}
    assert by_key[(None, None)].departure_count == 2
    assert by_key[(None, None)].airport_name == "A"
    assert by_key[(D, "B")].airport_name is None
    assert sum(r.departure_count for r in rows) == 3
    assert sum(r.arrival_count for r in rows) == 3
    # Null codes never pair in the by-name join.
    by_name = traffic.airport_traffic_by_name(flights).collect()
    assert sum(r.departure_count for r in by_name) == 3


def test_fewer_airports_than_k_and_zero_metric_rows(spark):
    flights = make_flights(spark, [dict(date=D, dep="AAA", dep_name="A", arr="BBB", arr_name="B")])
    deps = traffic.busiest_departures(flights).collect()
    assert sorted((r.airport_code, r.departure_count) for r in deps) == [("AAA", 1), ("BBB", 0)]


def test_status_counts_keep_dirty_values(spark):
    flights = make_flights(spark, [dict(status=s) for s in
                                   ["landed", "Landed", " landed ", None, None, "landed"]])
    counts = {r.flight_status: r["count"] for r in status.status_counts(flights).collect()}
    assert counts == {"landed": 2, "Landed": 1, " landed ": 1, None: 2}
    shares = {r.flight_status: r.share for r in status.status_share(flights).collect()}
    assert abs(sum(shares.values()) - 1.0) < 1e-12


def test_status_peaks_break_ties_to_earliest_date(spark):
    flights = make_flights(spark, [
        dict(date="2025-09-02", status="delayed"), dict(date="2025-09-01", status="delayed"),
        dict(date=None, status="cancelled"), dict(date=None, status="cancelled"),
        dict(date="2025-09-03", status="cancelled"), dict(date="2025-09-03", status="cancelled"),
    ])
    peaks = {r.flight_status: (r.flight_date, r["count"])
             for r in status.status_peaks(status.status_trend(flights)).collect()}
    assert peaks == {"delayed": ("2025-09-01", 1), "cancelled": ("2025-09-03", 2)}


def test_latest_day_ignores_malformed_dates(spark):
    flights = make_flights(spark, [dict(date="2026/03/30"), dict(date="2026-03-05"),
                                   dict(date="2026-03-05"), dict(date=None), dict(date="2026-03-04")])
    assert [r.flight_date for r in insights.latest_day(flights).collect()] == ["2026-03-05"] * 2


def test_latest_day_share_is_among_listed_airports(spark):
    top = spark.createDataFrame(
        [("2026-03-05", "A", "a", 6), ("2026-03-05", "B", "b", 3), ("2026-03-05", "C", "c", 1),
         ("2026-03-04", "A", "a", 100)],
        "date string, airport_code string, airport_name string, arrival_count long")
    shares = {r.airport_code: r.share for r in insights.listed_share(insights.latest_day(top, "date"), "arrival_count").collect()}
    assert shares == {"A": 0.6, "B": 0.3, "C": 0.1}
    zero = spark.createDataFrame([("2026-03-05", "A", "a", 0)],
                                 "date string, airport_code string, airport_name string, arrival_count long")
    assert insights.listed_share(zero, "arrival_count").first().share is None


def test_top_hub_ties_go_to_earliest_date(spark):
    top = spark.createDataFrame(
        [("m", "2026-03-05", "B", "b", 9), ("m", "2026-03-04", "C", "c", 9), ("m", "2026-03-04", "A", "a", 9)],
        "metric string, date string, airport_code string, airport_name string, value long")
    hub = insights.top_hub_long(top).first()
    assert (hub.date, hub.airport_code, hub.value) == ("2026-03-04", "A", 9)


def test_traffic_pivot_fills_zero_and_orders_columns(spark):
    top = spark.createDataFrame(
        [("2026-03-02", "A", "a", 5), ("2026-03-01", "B", "b", 7), ("2026-03-01", "A", "a", 4)],
        "date string, airport_code string, airport_name string, total_traffic long")
    pivot = insights.traffic_pivot(top, "total_traffic")
    assert pivot.columns == ["date", "A", "B"]
    assert [tuple(r) for r in pivot.collect()] == [("2026-03-01", 4, 7), ("2026-03-02", 5, 0)]
