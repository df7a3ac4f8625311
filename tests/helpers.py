"""Helpers shared by the tests: data folders, result comparison and nested test rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

from pyspark.sql import Row


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def normalise(value):
    """A comparable, hashable form of a value from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, Row):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return "timestamp " + value.astimezone(dt.timezone.utc).isoformat()
    if isinstance(value, dt.date):
        return "date " + value.isoformat()
    return value


def multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(normalise(v) for v in row) for row in rows)


def duckdb_rows(data_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("flight_records", "api_responses", "prediction_requests", "airports", "airlines"):
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    """The DataFrame holds exactly the rows (as a multiset) and columns the SQL returns."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = multiset(df.collect())
    want = multiset(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")


def make_flights(spark, specs):
    """Nested flight rows from short specs (dicts); unspecified fields are null.

    Keys: date, status, dep, dep_name, arr, arr_name, dep_delay, arr_delay,
    dep_sched, arr_sched, airline, flight, model, registration, batch, ingested,
    codeshare (partner code).
    """
    from flightdeck import schema as S

    rows = []
    for s in specs:
        dep = (s.get("dep_name"), None, s.get("dep"), None, None, None, s.get("dep_delay"),
               s.get("dep_sched"), None, None, None, None)
        arr = (s.get("arr_name"), None, s.get("arr"), None, None, None, None, s.get("arr_sched"),
               s.get("arr_delay"), None, None, None, None)
        airline = (None, s.get("airline"), None)
        cs = None
        if s.get("codeshare") is not None:
            cs = (None, s["codeshare"], None, None, None, None)
        flight = (None, s.get("flight"), None, cs)
        aircraft = None
        if s.get("model") is not None or s.get("registration") is not None:
            aircraft = (s.get("registration"), None, None, None, None, s.get("model"))
        ingested = s.get("ingested", dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc))
        rows.append((s.get("batch", 1), ingested, s.get("date"), s.get("status"), dep, arr,
                     airline, flight, aircraft, None))
    return spark.createDataFrame(rows, S.STORE)
