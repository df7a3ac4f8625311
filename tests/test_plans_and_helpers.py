"""Physical plan shapes of the main reports, and the smaller helpers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import make_flights
from flightdeck import queries as q
from flightdeck.functions import display
from flightdeck.model import metrics
from flightdeck.operators import insights, store


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_prunes_nested_columns_and_limits_per_date(spark, small_dir):
    text = plan(q.busiest_airports_daily(spark, small_dir))
    assert "WindowGroupLimit" in text
    schema = q.busiest_airports_daily(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<flight_date:string,departure:struct<airport:string,iata:string>" in schema
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_status_filter_reaches_the_scan(spark, small_dir):
    text = q.flight_status_trend(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [In(flight_status" in text


def test_traffic_aggregates_raw_rows_with_a_hash_aggregate(spark, small_dir):
    text = plan(q.airport_daily_traffic(spark, small_dir))
    assert "HashAggregate" in text
    assert "SortMergeJoin" not in text


@pytest.mark.parametrize("job", [q.busiest_airports_daily, q.duplicate_record_report,
                                 q.roc_auc, q.latest_flight_state])
def test_no_python_work_in_the_plans(spark, small_dir, job):
    text = plan(job(spark, small_dir))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_sort_report_and_preview(spark):
    df = spark.createDataFrame([("b", 1), ("a", 3), (None, 3), ("c", None)], "k string, v long")
    assert [tuple(r) for r in insights.sort_report(df, [("v", "desc"), ("k", "asc")]).collect()] == [
        (None, 3), ("a", 3), ("b", 1), ("c", None)]
    assert [r.k for r in insights.preview(df, 2, [("k", "asc")]).collect()] == [None, "a"]


def test_merge_batch_keeps_duplicates(spark):
    batch = make_flights(spark, [dict(date="2026-03-01")] * 2)
    assert store.merge_batch(batch, batch).count() == 4
    assert store.merge_batch(None, batch).count() == 2
    assert store.merge_batch(batch, batch, mode="overwrite").count() == 2
    narrower = batch.drop("live")
    assert store.merge_batch(narrower, batch).filter(F.col("live").isNull()).count() == 4


def test_display_formats(spark):
    row = spark.createDataFrame([(1234567, 0.4251)], "n long, s double").select(
        display.thousands(F.col("n")).alias("n"), display.percent(F.col("s")).alias("s"),
        display.capitalised(F.lit("landed")).alias("c")).first()
    assert (row.n, row.s, row.c) == ("1,234,567", "42.5%", "Landed")


def test_compare_auc_matches_single_model(spark):
    a = spark.createDataFrame([(1, 0.9), (1, 0.7), (0, 0.7), (1, 0.6), (1, 0.4), (0, 0.2)],
                              "label int, score double")
    b = a.withColumn("score", 1 - F.col("score"))
    rows = {r.model: r.auc for r in metrics.compare_auc({"a": a, "b": b}).collect()}
    assert rows["a"] == pytest.approx(0.6875) and rows["b"] == pytest.approx(1 - 0.6875)
