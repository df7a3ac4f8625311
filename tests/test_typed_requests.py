"""Typed inputs turned into names that the model knows, the minutes model and display tables."""

from __future__ import annotations

from collections import defaultdict

import duckdb
import pytest
from pyspark.ml import PipelineModel

from helpers import make_flights, sf_dir
from flightdeck import queries as q
from flightdeck.model import features
from flightdeck.operators import insights
from flightdeck.plans import delay_model
from flightdeck.sources import files, tables

WHITE = " \t\n\r\f\v"


def plain_repairs(folder: str, vocabulary) -> dict:
    """The repair rule on plain rows."""
    path = f"{sf_dir(folder)}/%s.parquet"
    names, models = defaultdict(set), defaultdict(set)
    for pairs in duckdb.sql(f"""SELECT DISTINCT departure.iata, departure.airport, arrival.iata, arrival.airport,
                                aircraft.iata, aircraft.icao, aircraft.model FROM '{path % "flight_records"}'""").fetchall():
        for code, name, into in ((*pairs[:2], names), (*pairs[2:4], names), (pairs[4], pairs[6], models), (pairs[5], pairs[6], models)):
            if code is not None:
                into[code.strip(WHITE).lower()].add(name)
    index = {(r.feature, r.value): r.idx for r in vocabulary}
    found = {}
    for request in duckdb.sql(f"SELECT DISTINCT request_id, {', '.join(features.CATEGORICAL)} FROM '{path % 'prediction_requests'}'").fetchall():
        results, changed = [], []
        for feature, value in zip(features.CATEGORICAL, request[1:]):
            result = value if (feature, value) in index else None
            if result is None and value is not None:
                typed = value.strip(WHITE).lower()
                near = {v for f, v in index if f == feature and v.strip(WHITE).lower() == typed}
                beside = names if feature.endswith("_airport") else models if feature == "aircraft_model" else {}
                near = near or {v for v in beside.get(typed, ()) if (feature, v) in index}
                result = min(near, key=lambda v: index[feature, v], default=None)
            results.append(result)
            if result is not None and result != value:
                changed.append(feature)
        found[request[0]] = (*results, changed)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_typed_inputs_are_repaired_by_the_rule(spark, folder):
    flights, vocabulary = tables.flight_records(spark, sf_dir(folder)), q.category_vocabulary(spark, sf_dir(folder))
    requests = tables.prediction_requests(spark, sf_dir(folder)).dropDuplicates(["request_id"])
    found = features.repaired_requests(requests, vocabulary, features.input_aliases(flights, vocabulary))
    expected = plain_repairs(folder, vocabulary.collect())
    assert {r.request_id: (*(r[f] for f in features.CATEGORICAL), r.repaired_inputs) for r in found.collect()} == expected
    assert any(x[4] for x in expected.values())


def test_requests_without_repairs_get_the_usual_answer(spark, small_dir):
    usual = {r.request_id: (r.probability, r.label) for r in q.predict_delay_requests(spark, small_dir).collect()}
    typed = q.answer_typed_requests(spark, small_dir).collect()
    assert {r.request_id for r in typed} == set(usual)
    assert all((r.probability, r.label) == usual[r.request_id] for r in typed if not r.repaired_inputs)


def test_minutes_model_is_judged_as_saved(spark, mid_dir, tmp_path):
    flights = tables.flight_records(spark, mid_dir)
    found = delay_model.delay_minutes_training(flights, str(tmp_path / "model"), trees=10, depth=6).first()
    rows = delay_model.prepared_rows(flights).filter("side = 'test'")
    scored = PipelineModel.load(str(tmp_path / "model")).transform(rows).select("arrival_delay", "prediction").collect()
    assert found.test_rows == len(scored)
    assert found.rmse == pytest.approx((sum((r[0] - r[1]) ** 2 for r in scored) / len(scored)) ** 0.5)
    assert found.mae == pytest.approx(sum(abs(r[0] - r[1]) for r in scored) / len(scored))
    assert found.rmse < 1.05 * found.baseline_rmse and 0.5 < found.auc <= 1


def test_minutes_model_needs_rows(spark, tmp_path):
    found = delay_model.delay_minutes_training(make_flights(spark, [dict(date="2026-03-01")]), str(tmp_path / "model"))
    assert [tuple(r) for r in found.collect()] == [(0, None, None, None, None)]


def test_status_board_is_readable(spark):
    shares = spark.createDataFrame([("landed", 12345, 0.75), (None, 9, 0.01), (" delayed ", 4000, 0.24)],
                                   "flight_status string, count long, share double")
    assert [tuple(r) for r in insights.status_board(shares, 3).collect()] == [
        ("Landed", "12,345", "75.0%"), ("Delayed", "4,000", "24.0%"), ("–", "9", "1.0%")]


def test_parquet_is_preferred_to_csv(spark, tmp_path):
    schema = "x int"
    spark.createDataFrame([(1,)], schema).write.csv(str(tmp_path / "t"), header=True)
    kind = spark.createDataFrame([], schema).schema
    assert files.read_parquet_or_csv(spark, str(tmp_path / "t"), kind).collect() == [(1,)]
    spark.createDataFrame([(2,)], schema).write.mode("append").parquet(str(tmp_path / "t"))
    assert files.read_parquet_or_csv(spark, str(tmp_path / "t"), kind).collect() == [(2,)]
