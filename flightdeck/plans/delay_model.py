"""The delay model job: labels and features, keyed split, two forests, evaluation, save."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.dates import utc_midnight_epoch, valid_date
from flightdeck.model import features, forest, metrics
from flightdeck.operators.store import LAG_DAYS, WINDOW_DAYS, window_bounds


def prepared_rows(flights: DataFrame) -> DataFrame:
    """Labelled rows with inputs, weight and split side (not yet cached)."""
    return features.model_rows(flights).select(
        "batch_id", "flight_date", F.col("flight.iata").alias("flight_iata"), F.col("arrival.delay").alias("arrival_delay"),
        *features.CATEGORICAL, *features.CALENDAR, features.LABEL, "weight", "side")


def test_scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """The model's scores of the test side."""
    return forest.score(model, rows.filter(F.col("side") == "test"))


def _materialise(df: DataFrame) -> DataFrame:
    """A small result computed now, while its inputs are still cached."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def _quality(model: PipelineModel, rows: DataFrame, name: str) -> DataFrame:
    """Quality row of a model; its test scores are cached because every metric reads
    them and scoring runs every tree."""
    scored = test_scores(model, rows).persist()
    try:
        return _materialise(forest.evaluate(scored, name))
    finally:
        scored.unpersist()


SUMMARY = ["test_rows", "accuracy", "weighted_f1", "auc"]


def save(model: PipelineModel, path: str) -> None:
    """Saves preparation and forest as one model at the new path ``path``. A model loaded
    from there with ``PipelineModel.load`` gives the same predictions."""
    model.save(path)


def train_and_save(flights: DataFrame, model_path: str, trees: int = forest.TREES,
                   depth: int = forest.DEPTH) -> PipelineModel:
    """Trains the weighted forest, saves it and returns the model as loaded again. Nothing is
    evaluated; see :func:`train_and_evaluate` for that."""
    rows = prepared_rows(flights).persist()
    try:
        save(forest.train(rows, weighted=True, trees=trees, depth=depth), model_path)
    finally:
        rows.unpersist()
    return PipelineModel.load(model_path)


BACKTEST = ("run_date date, train_rows long, test_rows long, delayed_rows long, majority_share double, "
            "accuracy double, auc double")


def backtest(flights: DataFrame, run_dates: list[dt.date], test_days: int = 7, days: int = WINDOW_DAYS,
             lag: int = LAG_DAYS, trees: int = forest.TREES, depth: int = forest.DEPTH) -> DataFrame:
    """How well the daily retrained model would have done: for each run date, the weighted
    forest is trained on the window's flights delivered before that day and judged on the
    flights of the ``test_days`` days from it on.

    Only labelled flights with a valid date and known calendar inputs take part. Vocabularies
    come from the training flights. ``accuracy`` and ``auc`` are null when there is nothing to
    train or test on, and ``auc`` also when all tested flights are of one class.
    """
    day, known = valid_date(F.col("flight_date")), F.lit(True)
    for c in features.CALENDAR:
        known = known & F.col(c).isNotNull()
    rows = features.model_rows(flights).filter(known & day.isNotNull()).select(
        day.alias("day"), "ingested_at", *features.CATEGORICAL, *features.CALENDAR, features.LABEL, "weight").persist()
    found = []
    try:
        for run_date in run_dates:
            start, end = window_bounds(run_date, days, lag)
            delivered = F.unix_micros("ingested_at") < utc_midnight_epoch(run_date) * 1_000_000
            last = run_date + dt.timedelta(days=test_days - 1)
            side = (F.when(F.col("day").between(F.lit(start), F.lit(end)) & delivered, "train")
                    .when(F.col("day").between(F.lit(run_date), F.lit(last)), "test"))
            sides = rows.withColumn("side", side).filter(F.col("side").isNotNull())
            test, delayed = F.col("side") == "test", F.col(features.LABEL) == 1
            n = sides.agg(F.count_if(~test).alias("train"), F.count_if(test).alias("test"),
                          F.count_if(test & delayed).alias("delayed")).first()
            quality = None
            if n.train and n.test:
                model = forest.train(sides, True, forest.fit_preparation(sides.filter(~test)), trees, depth)
                quality = _quality(model, sides, "weighted").first()
            found.append((run_date, n.train, n.test, n.delayed,
                          max(n.delayed, n.test - n.delayed) / n.test if n.test else None,
                          quality.accuracy if quality else None, quality.auc if quality else None))
    finally:
        rows.unpersist()
    return flights.sparkSession.createDataFrame(found, BACKTEST)


def train_and_evaluate(flights: DataFrame, weighted: bool, model_path: str | None = None,
                       trees: int = forest.TREES, depth: int = forest.DEPTH) -> DataFrame:
    """Trains one forest and returns its quality on the test side (test rows, accuracy,
    weighted F1, AUC). With ``model_path`` the model is saved there."""
    rows = prepared_rows(flights).persist()
    try:
        model = forest.train(rows, weighted, trees=trees, depth=depth)
        if model_path:
            save(model, model_path)
        name = "weighted" if weighted else "unweighted"
        return _quality(model, rows, name).select(*SUMMARY)
    finally:
        rows.unpersist()


MINUTES = "test_rows long, baseline_rmse double, rmse double, mae double, auc double"


def delay_minutes_training(flights: DataFrame, model_path: str, trees: int = forest.TREES,
                           depth: int = forest.DEPTH) -> DataFrame:
    """Trains the model of how many minutes late a flight arrives, saves it at ``model_path`` and judges the
    model loaded again on the test side. One row: the root mean squared error beside that of
    always answering the training rows' mean, the mean absolute error, and how well the minutes
    tell delayed flights from others (``auc``, null with one class). Without training or test
    rows only test_rows is known."""
    spark, rows = flights.sparkSession, prepared_rows(flights).persist()
    try:
        known = F.lit(True)
        for c in features.CALENDAR:
            known = known & F.col(c).isNotNull()
        test = F.col("side") == "test"
        size = rows.agg(F.count_if(test).alias("test"), F.avg(F.when(~test & known, F.col("arrival_delay"))).alias("mean")).first()
        if not size.test or size.mean is None:
            return spark.createDataFrame([(size.test, None, None, None, None)], MINUTES)
        save(forest.train_minutes(rows, trees, depth), model_path)
        scored = PipelineModel.load(model_path).transform(rows.filter(test)).select("arrival_delay", features.LABEL, "prediction").persist()
        error, flat = F.col("arrival_delay") - F.col("prediction"), F.col("arrival_delay") - size.mean
        found = scored.agg(F.sqrt(F.avg(flat * flat)), F.sqrt(F.avg(error * error)), F.avg(F.abs(error))).first()
        auc = metrics.roc_auc(scored, features.LABEL, "prediction").first()["auc"]
        return spark.createDataFrame([(size.test, *found, auc)], MINUTES)
    finally:
        rows.unpersist()


def compare_models(flights: DataFrame, trees: int = forest.TREES, depth: int = forest.DEPTH) -> DataFrame:
    """Exact AUC on the test side of the unweighted and the weighted forest, and of the departure delay
    as the simplest predictor: one row per model."""
    rows = prepared_rows(flights).persist()
    try:
        scored = {name: test_scores(forest.train(rows, weighted, trees=trees, depth=depth), rows).select(
            F.col(features.LABEL).alias("label"), F.col("probability").alias("score"))
            for name, weighted in (("unweighted", False), ("weighted", True))}
        simple = features.with_split(features.labelled(flights)).filter(F.col("side") == "test")
        scored["departure_delay"] = features.departure_delay_scores(simple)
        return _materialise(metrics.compare_auc(scored))
    finally:
        rows.unpersist()


def compare_layouts(flights: DataFrame, relaid: DataFrame, trees: int = forest.TREES,
                    depth: int = forest.DEPTH) -> DataFrame:
    """Trains the weighted forest on each of two tables that should hold the same rows, and scores the
    first one's test rows with both. One row: test_rows, differing_predictions (test rows given
    another class), max_probability_gap and the first model's auc."""
    rows = prepared_rows(flights).persist()
    try:
        first = forest.train(rows, weighted=True, trees=trees, depth=depth)
        second = forest.train(prepared_rows(relaid), weighted=True, trees=trees, depth=depth)
        scored = test_scores(first, rows).withColumnsRenamed({"probability": "first_probability", "prediction": "first_prediction"})
        both = forest.score(second, scored).persist()
        auc = forest.evaluate(both.select(features.LABEL, F.col("first_prediction").alias("prediction"),
                                          F.col("first_probability").alias("probability")), "first").select("auc").first()
        found = both.agg(F.count(F.lit(1)).alias("test_rows"),
                         F.count_if(F.col("prediction") != F.col("first_prediction")).alias("differing_predictions"),
                         F.max(F.abs(F.col("probability") - F.col("first_probability"))).alias("max_probability_gap"))
        return _materialise(found.withColumn("auc", F.lit(auc["auc"]).cast("double")))
    finally:
        rows.unpersist()


def delay_model_training(flights: DataFrame, model_path: str, trees: int = forest.TREES,
                         depth: int = forest.DEPTH) -> DataFrame:
    """Fits the feature preparation once, trains the unweighted and the weighted forest
    on the same split (concurrently), evaluates both on the test side and saves the
    weighted model with its preparation. Returns one quality row per model."""
    rows = prepared_rows(flights).persist()
    table = None
    try:
        prep = forest.fit_preparation(rows)
        table = forest.training_table(rows, prep).persist()

        def fit(weighted: bool) -> DataFrame:
            model = forest.fit_forest(table, prep, weighted, trees=trees, depth=depth)
            if weighted:
                save(model, model_path)
            return _quality(model, rows, "weighted" if weighted else "unweighted")

        # The two forests read the same cached training table and are otherwise
        # independent: fitting them from two threads lets their jobs share the
        # executors instead of leaving cores idle between tree levels.
        with ThreadPoolExecutor(max_workers=2) as pool:
            unweighted, weighted = pool.map(fit, (False, True))
        return unweighted.unionByName(weighted)
    finally:
        if table is not None:
            table.unpersist()
        rows.unpersist()
