"""Metrics, features, split and the delay forest."""

from __future__ import annotations

import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from helpers import make_flights
from flightdeck.model import features, forest, metrics
from flightdeck.plans import delay_model
from flightdeck.sources import tables

SIX = [(1, 0.9), (1, 0.7), (0, 0.7), (1, 0.6), (1, 0.4), (0, 0.2)]


def scored(spark, pairs, threshold=0.5):
    return spark.createDataFrame([(lab, s, int(s > threshold)) for lab, s in pairs],
                                 "label int, score double, prediction int")


def test_confusion_precision_recall_f1(spark):
    counts = metrics.confusion_counts(scored(spark, SIX))
    pr = metrics.precision_recall(counts).first()
    assert (pr.tp, pr.fp, pr.tn, pr.fn) == (3, 1, 1, 1)
    assert pr.precision == pytest.approx(0.75) and pr.recall == pytest.approx(0.75)
    acc = metrics.accuracy_f1(counts).first()
    assert acc.accuracy == pytest.approx(2 / 3) and acc.weighted_f1 == pytest.approx(2 / 3)


def test_all_positive_predictions_have_no_error(spark):
    pairs = [(lab, 0.9) for lab, _ in SIX]
    pr = metrics.precision_recall(metrics.confusion_counts(scored(spark, pairs))).first()
    assert (pr.tn, pr.fn) == (0, 0)
    assert sorted(tuple(r) for r in metrics.confusion_matrix(scored(spark, pairs)).collect()) == [
        (0, 1, 2), (1, 1, 4)]


def test_roc_curve_and_auc_of_the_six_rows(spark):
    curve = sorted((r.fpr, r.tpr) for r in metrics.roc_curve(scored(spark, SIX)).collect())
    assert curve == [(0.0, 0.25), (0.5, 0.5), (0.5, 0.75), (0.5, 1.0), (1.0, 1.0)]
    auc = metrics.roc_auc(scored(spark, SIX)).first()
    assert auc.auc == pytest.approx(0.6875) and (auc.positives, auc.negatives) == (4, 2)


def test_auc_is_null_with_one_class(spark):
    assert metrics.roc_auc(scored(spark, [(1, 0.3), (1, 0.8)])).first().auc is None
    curve = metrics.roc_curve(scored(spark, [(1, 0.3), (1, 0.8)])).collect()
    assert all(r.fpr is None for r in curve)


def brute_force_auc(pairs):
    pos = [s for lab, s in pairs if lab == 1]
    neg = [s for lab, s in pairs if lab == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("buckets", [1, 3, 17, 1000])
def test_bucketed_roc_equals_brute_force(spark, buckets):
    rng = random.Random(buckets)
    pairs = [(rng.random() < 0.4, round(rng.random(), 2)) for _ in range(400)]
    pairs = [(int(lab), s) for lab, s in pairs]
    df = scored(spark, pairs)
    auc = metrics.roc_auc(df, buckets=buckets).first().auc
    assert auc == pytest.approx(brute_force_auc(pairs), abs=1e-12)
    p = sum(lab for lab, _ in pairs)
    n = len(pairs) - p
    for r in metrics.roc_curve(df, buckets=buckets).collect():
        assert r.tpr == pytest.approx(sum(1 for lab, s in pairs if lab == 1 and s >= r.threshold) / p)
        assert r.fpr == pytest.approx(sum(1 for lab, s in pairs if lab == 0 and s >= r.threshold) / n)


def test_binned_auc_is_close_to_exact(spark):
    rng = random.Random(7)
    pairs = [(int(rng.random() < 0.5), rng.random()) for _ in range(3000)]
    pairs = [(lab, min(1.0, s * 0.7 + 0.3 * lab)) for lab, s in pairs]
    df = scored(spark, pairs)
    binned = metrics.binned_roc_auc(df, bins=50).first()
    assert binned.auc == pytest.approx(brute_force_auc(pairs), abs=0.01)


def test_calendar_features_in_utc(spark):
    flights = make_flights(spark, [
        dict(arr_sched="2025-08-31T20:00:00+00:00"), dict(arr_sched="2021-01-01T10:00:00Z"),
        dict(arr_sched="2024-12-30T10:00:00+00:00"), dict(arr_sched="2026-03-05T20:00:00+05:30"),
        dict(arr_sched="2026-03-05 20:00"), dict(arr_sched="TBD"), dict(arr_sched=None)])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = features.with_calendar_features(flights).select(*features.CALENDAR).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(rows[0]) == (20, 1, 31, 8, 35)
    assert rows[1].sched_weekofyear == 53 and rows[2].sched_weekofyear == 1
    assert rows[3].sched_hour == 14
    assert all(v is None for r in rows[4:] for v in r)


def test_schedule_column_is_chosen_by_schema(spark):
    flights = make_flights(spark, [dict(dep_sched="2025-08-31T20:00:00+00:00")])
    no_arrival = flights.drop("arrival")
    assert no_arrival.select(features.schedule_timestamp(no_arrival)).first()[0] is not None
    with pytest.raises(ValueError):
        features.schedule_timestamp(no_arrival.drop("departure"))


def test_labels_drop_unknown_delays(spark):
    flights = make_flights(spark, [dict(arr_delay=None), dict(arr_delay=15), dict(arr_delay=16),
                                   dict(arr_delay=-3)])
    assert [r.label_delay_binary for r in features.labelled(flights).collect()] == [0, 1, 0]


def test_vocabulary_order_and_unknowns(spark):
    rows = spark.createDataFrame([(v, "x", "y", "m") for v in ["b", "a", "c", "c", None]],
                                 "airline_iata string, departure_airport string, "
                                 "arrival_airport string, aircraft_model string")
    vocab = {r.value: r.idx for r in features.category_vocabulary(rows)
             .filter("feature = 'airline_iata'").collect()}
    assert vocab == {"c": 0, "a": 1, "b": 2}
    prep = forest.fit_preparation(rows.withColumns({c: F.lit(1) for c in features.CALENDAR}))
    requests = spark.createDataFrame([("z", "x", "y", "m"), (None, "x", "y", "m"), ("a", "x", "y", "m")],
                                     "airline_iata string, departure_airport string, "
                                     "arrival_airport string, aircraft_model string")
    encoded = prep.transform(requests.withColumns({c: F.lit(1) for c in features.CALENDAR}))
    vecs = [r.airline_iata_ohe for r in encoded.collect()]
    assert all(v.size == 3 for v in vecs)
    assert vecs[0].numNonzeros() == 0 and vecs[1].numNonzeros() == 0
    assert vecs[2][1] == 1.0


def test_keyed_split_is_stable_and_keeps_copies_together(spark):
    specs = [dict(flight=f"AB{i}", date="2026-03-01", arr_sched=f"2026-03-01T{i % 24:02d}:00:00+00:00",
                  arr_delay=i % 30) for i in range(300)]
    flights = make_flights(spark, specs + specs[:50])
    a = features.with_split(features.labelled(flights))
    b = features.with_split(features.labelled(flights.repartition(7)))
    key = ["flight", "flight_date", "arrival"]
    assert a.select(*key, "side").exceptAll(b.select(*key, "side")).count() == 0
    sides = a.groupBy(features.split_key(a).alias("k")).agg(F.count_distinct("side").alias("n"))
    assert sides.filter("n > 1").count() == 0
    share = a.filter("side = 'train'").count() / a.count()
    assert 0.65 < share < 0.95


def test_forest_learns_planted_signal_and_reloads(spark, tmp_path):
    # Made-up flights: airline DL is late, AA is on time; calendar values are fixed.
    rng = random.Random(1)
    specs = []
    for i in range(600):
        late = rng.random() < 0.5
        specs.append(dict(date="2026-03-01", flight=f"X{i}", airline="DL" if late else "AA",
                          arr_sched="2026-03-01T10:00:00+00:00", arr_delay=40 if late else 0,
                          dep_name="P", arr_name="Q", model="M1"))
    flights = make_flights(spark, specs)
    rows = delay_model.prepared_rows(flights)
    model = forest.train(rows, weighted=False, trees=5, depth=3)
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    first = delay_model.test_scores(model, rows).select("probability").collect()
    again = delay_model.test_scores(loaded, rows).select("probability").collect()
    assert first == again
    quality = forest.evaluate(delay_model.test_scores(loaded, rows), "unweighted").first()
    assert quality.auc > 0.95
    assert quality.tp + quality.fp + quality.tn + quality.fn == quality.test_rows
    assert all(0.0 <= r.probability <= 1.0 for r in first)


def test_predict_marks_out_of_range_calendar_values(spark, tmp_path):
    rng = random.Random(2)
    specs = [dict(date="2026-03-01", flight=f"X{i}", airline="DL", arr_sched="2026-03-01T10:00:00Z",
                  arr_delay=rng.choice([0, 40]), dep_name="P", arr_name="Q", model="M1")
             for i in range(200)]
    rows = delay_model.prepared_rows(make_flights(spark, specs))
    model = forest.train(rows, weighted=True, trees=3, depth=2)
    requests = spark.createDataFrame(
        [(1, "DL", None, None, None, 10, 1, 1, 3, 9), (2, "DL", None, None, None, 24, 1, 1, 3, 9),
         (3, "ZZ", None, None, None, 10, 0, 1, 3, 9), (4, None, None, None, None, 10, 7, 31, 12, 53)],
        "request_id long, airline_iata string, departure_airport string, arrival_airport string, "
        "aircraft_model string, sched_hour int, sched_dayofweek int, sched_dayofmonth int, "
        "sched_month int, sched_weekofyear int")
    out = {r.request_id: r for r in forest.predict(model, requests).collect()}
    assert out[2].probability is None and out[3].label is None
    assert out[1].label in ("Delayed", "On-time") and out[4].probability is not None


def test_forest_depends_on_the_rows_alone(spark, small_dir):
    flights = tables.flight_records(spark, small_dir)
    # A made-up burst of copies: one labelled flight makes up a third of the table.
    copied = flights.filter("arrival.delay is not null").limit(1).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(500)))).drop("copy")
    rows = flights.unionByName(copied).persist()
    relaid = rows.withColumn("draw", F.rand(1)).repartition(5, "draw").sortWithinPartitions("draw").drop("draw")
    found = delay_model.compare_layouts(rows, relaid, trees=8, depth=6).first()
    assert found.test_rows > 0 and found.differing_predictions == 0 and found.max_probability_gap <= 1e-9


def test_fixed_order_keeps_every_copy(spark, monkeypatch):
    monkeypatch.setattr(forest, "COPIES_AT_ONCE", 10)
    rows = spark.createDataFrame([(1, "a")] * 95 + [(None, "b"), (None, None), (2, "a")], "x int, y string")
    ordered = forest.in_fixed_order(rows, ["x", "y"])
    parts = ordered.withColumn("part", F.spark_partition_id()).collect()
    assert sorted(((r.x, r.y) for r in parts), key=repr) == sorted(((r.x, r.y) for r in rows.collect()), key=repr)
    assert len({r.part for r in parts if r.x == 1}) > 4
    again = forest.in_fixed_order(rows.repartition(7), ["x", "y"]).withColumn("part", F.spark_partition_id()).collect()
    assert again == parts


def test_training_partitions_stay_small(spark):
    rows = spark.range(600_000).select((F.col("id") % 1000).alias("x"))
    sizes = forest.in_fixed_order(rows, ["x"]).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 600_000
    assert max(r["count"] for r in sizes) < 60_000
