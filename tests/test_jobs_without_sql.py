"""Jobs whose results no SQL states exactly, checked against their laws and brute force."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flightdeck import queries as q
from flightdeck import schema as S
from flightdeck.model import features
from flightdeck.plans import delay_model
from flightdeck.sources import tables


def test_binned_auc_close_to_exact(spark, mid_dir):
    exact = q.roc_auc(spark, mid_dir).first()
    binned = q.binned_roc_auc(spark, mid_dir).first()
    assert abs(binned.auc - exact.auc) <= 0.01
    assert (binned.positives, binned.negatives) == (exact.positives, exact.negatives)


def test_traffic_report_job_writes_min_three_rows_per_date(spark, small_dir):
    written = {r.table_name: r.row_count for r in q.airport_traffic_reports(spark, small_dir).collect()}
    traffic = q.airport_daily_traffic(spark, small_dir)
    expected = traffic.groupBy("date").count().select(
        F.sum(F.least(F.col("count"), F.lit(3)))).first()[0]
    assert set(written.values()) == {expected} and len(written) == 3


def test_status_report_job_writes_the_report_rows(spark, small_dir):
    written = {r.table_name: r.row_count for r in q.flight_status_reports(spark, small_dir).collect()}
    assert written == {"flight_status_counts": q.flight_status_counts(spark, small_dir).count(),
                       "flight_status_trend": q.flight_status_trend(spark, small_dir).count()}


def test_traffic_pivot_agrees_with_its_report(spark, small_dir):
    pivot = q.traffic_pivot(spark, small_dir)
    report = q.busiest_airports_daily(spark, small_dir)
    assert pivot.count() == report.select("date").distinct().count()
    cells = pivot.select("date", F.explode(F.map_from_arrays(
        F.array(*[F.lit(c) for c in pivot.columns[1:]]),
        F.array(*[F.col(f"`{c}`") for c in pivot.columns[1:]])))).filter("value > 0")
    assert cells.count() == report.filter("total_traffic > 0").count()


def test_synthesized_days_follow_the_store(spark, small_dir):
    synthetic = q.synthesize_flight_days(spark, small_dir)
    assert synthetic.schema.simpleString() == S.RECORD.simpleString()
    valid_days = (tables.flight_records(spark, small_dir)
                  .filter(F.col("flight_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"))
                  .select("flight_date").distinct().count())
    assert synthetic.select("flight_date").distinct().count() == valid_days


@pytest.fixture(scope="module")
def model_results(spark, mid_dir):
    return q.delay_model_training(spark, mid_dir).collect()


def test_model_job_laws(spark, mid_dir, model_results):
    split = q.keyed_train_test_split(spark, mid_dir)
    test_side = split.filter("side = 'test'").count()
    assert {r.model for r in model_results} == {"unweighted", "weighted"}
    for r in model_results:
        assert r.tp + r.fp + r.tn + r.fn == r.test_rows == test_side
        assert r.accuracy == pytest.approx((r.tp + r.tn) / r.test_rows)
        assert r.precision == (pytest.approx(r.tp / (r.tp + r.fp)) if r.tp + r.fp else 0.0)
        assert r.recall == (pytest.approx(r.tp / (r.tp + r.fn)) if r.tp + r.fn else 0.0)
        assert 0.0 <= r.weighted_f1 <= 1.0
        assert r.auc >= 0.58


def test_feature_vectors_match_the_vocabulary(spark, small_dir):
    vocabulary = {(r.feature, r.value): r.idx for r in q.category_vocabulary(spark, small_dir).collect()}
    sizes = [sum(feature == c for feature, _ in vocabulary) for c in features.CATEGORICAL]
    rows = delay_model.prepared_rows(tables.flight_records(spark, small_dir)).collect()
    want = Counter()
    for r in rows:
        vector = []
        for c, size in zip(features.CATEGORICAL, sizes, strict=True):
            vector += [float(vocabulary.get((c, r[c])) == k) for k in range(size)]
        vector += [-1.0 if r[c] is None else float(r[c]) for c in features.CALENDAR]
        want[(r.batch_id, r.flight_iata, r.flight_date, r[features.LABEL], tuple(vector))] += 1
    found = q.feature_vectors(spark, small_dir).collect()
    assert Counter((*r[:4], tuple(r.features)) for r in found) == want


@pytest.mark.parametrize("job", [q.train_delay_forest, q.train_weighted_delay_forest])
def test_training_jobs_report_the_test_side(spark, small_dir, job):
    row = job(spark, small_dir).first()
    assert row.test_rows == q.keyed_train_test_split(spark, small_dir).filter("side = 'test'").count()
    assert 0 < row.accuracy <= 1 and 0 < row.weighted_f1 <= 1 and 0 <= row.auc <= 1


def test_scored_test_rows_are_the_test_side(spark, small_dir):
    scored = q.score_test_rows(spark, small_dir)
    split = q.keyed_train_test_split(spark, small_dir).filter("side = 'test'")
    keys = ["batch_id", "flight_iata", "flight_date", "label_delay_binary"]
    assert scored.select(*keys).exceptAll(split.select(*keys)).count() == 0
    assert split.select(*keys).exceptAll(scored.select(*keys)).count() == 0
    assert scored.filter((F.col("probability") > 0.5) != (F.col("prediction") == 1)).count() == 0


def test_predictions_answer_each_request_once(spark, small_dir):
    answers = q.predict_delay_requests(spark, small_dir)
    requests = tables.prediction_requests(spark, small_dir).select("request_id").distinct()
    assert answers.count() == requests.count() == answers.select("request_id").distinct().count()
    check = q.request_vocabulary_check(spark, small_dir).select("request_id", "unknown_inputs")
    assert answers.select("request_id", "unknown_inputs").exceptAll(check).count() == 0
    labels = {r.label for r in answers.collect()}
    assert labels <= {"Delayed", "On-time", None}
    assert answers.filter(F.col("probability").isNull() != F.col("label").isNull()).count() == 0
