"""Random-forest delay classifier: feature preparation, training, scoring and prediction.

The feature preparation is an MLlib pipeline fitted on the labelled flights: the four
categorical inputs indexed by descending frequency (null and unseen values share
the last index, which one-hot encoding drops, so they encode as all zeros), then
the five calendar features. It is saved together with the forest, so a loaded model
takes raw request columns.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.dates import calendar_fields, iso_timestamp
from flightdeck.model import metrics
from flightdeck.model.features import CALENDAR, CATEGORICAL, LABEL

TREES = 50
DEPTH = 10
SEED = 42
#: Rows of a partition of the training table, and the fewest partitions it has. Trees are
#: sampled by partition, so their number follows from the rows and not from the cluster. Each tree
#: level reads a partition's rows, two to four kilobytes each in memory, in one task.
PARTITION_ROWS = 50_000
LEAST_PARTITIONS = 8
#: Copies of one training row that a task numbers at once.
COPIES_AT_ONCE = 100_000
#: Share of the training rows that a node of the minutes model needs, so that a few extreme delays
#: don't get leaves of their own.
LEAST_SHARE = 0.01
# Calendar values outside their range: null features are encoded as this value.
MISSING = -1.0
CALENDAR_RANGES = {
    "sched_hour": (0, 23),
    "sched_dayofweek": (1, 7),
    "sched_dayofmonth": (1, 31),
    "sched_month": (1, 12),
    "sched_weekofyear": (1, 53),
}


def _fill_calendar() -> SQLTransformer:
    filled = ", ".join(f"CAST(coalesce({c}, {MISSING}) AS DOUBLE) AS {c}_value" for c in CALENDAR)
    return SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__")


def preparation_stages() -> list:
    """Unfitted stages turning raw inputs into the ``features`` vector."""
    idx = [f"{c}_idx" for c in CATEGORICAL]
    ohe = [f"{c}_ohe" for c in CATEGORICAL]
    return [
        _fill_calendar(),
        StringIndexer(inputCols=list(CATEGORICAL), outputCols=idx, handleInvalid="keep",
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=idx, outputCols=ohe, dropLast=True),
        VectorAssembler(inputCols=ohe + [f"{c}_value" for c in CALENDAR], outputCol="features"),
    ]


def fit_preparation(rows: DataFrame) -> PipelineModel:
    """Fits the vocabularies and encoders on ``rows`` (the labelled flights)."""
    return Pipeline(stages=preparation_stages()).fit(rows)


def forest(weighted: bool, trees: int = TREES, depth: int = DEPTH,
           seed: int = SEED) -> RandomForestClassifier:
    """The delay forest; the weighted one reads the ``weight`` column."""
    params = dict(labelCol=LABEL, featuresCol="features", numTrees=trees, maxDepth=depth,
                  seed=seed, maxMemoryInMB=1024, cacheNodeIds=True)
    if weighted:
        params["weightCol"] = "weight"
    return RandomForestClassifier(**params)


def in_fixed_order(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` of ``rows``, dealt to partitions and ordered in them by their values alone.

    Bootstrap samples and split candidates are drawn by partition and place, so a forest trained
    on this depends on the rows and not on the files or tasks that they came from. Equal rows are
    counted, then numbered, and each number has a place of its own: many copies of one row are
    made by several tasks and spread evenly.
    """
    partitions = max(math.ceil(rows.count() / PARTITION_ROWS), LEAST_PARTITIONS)
    counted = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    first = F.explode(F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_AT_ONCE)))
    runs = counted.withColumn("first", first).repartition(partitions, *columns, "first")
    last = F.least(F.col("first") + COPIES_AT_ONCE, "copies") - 1
    copies = runs.withColumn("copy", F.explode(F.sequence("first", last)))
    return (copies.withColumn("place", F.xxhash64(*columns, "copy")).repartition(partitions, "place")
            .sortWithinPartitions("place", "copy", *columns).select(*columns))


def training_table(rows: DataFrame, preparation: PipelineModel, targets: tuple[str, ...] = (LABEL, "weight")) -> DataFrame:
    """Encoded training rows: the 'train' side of ``rows`` (from ``model_rows``) whose
    calendar features are all known, as features and ``targets``, in a fixed order. Test rows
    with an unknown calendar value are still scored later (the value encodes as out of range).

    Each tree level is one pass over this table, so the caller caches it.
    """
    complete = F.lit(True)
    for c in CALENDAR:
        complete = complete & F.col(c).isNotNull()
    known = rows.filter((F.col("side") == "train") & complete)
    ordered = in_fixed_order(known, [*CATEGORICAL, *CALENDAR, *targets])
    return preparation.transform(ordered).select("features", *targets)


def fit_forest(table: DataFrame, preparation: PipelineModel, weighted: bool,
               trees: int = TREES, depth: int = DEPTH) -> PipelineModel:
    """Fits a forest on a training table; returns preparation and forest as one model."""
    fitted = forest(weighted, trees, depth).fit(table)
    return PipelineModel(stages=list(preparation.stages) + [fitted])


def train_minutes(rows: DataFrame, trees: int = TREES, depth: int = DEPTH, seed: int = SEED) -> PipelineModel:
    """A forest that predicts ``arrival_delay`` in minutes, trained on the same rows and inputs as the
    delay classifier; preparation and forest as one model."""
    preparation = fit_preparation(rows)
    table = training_table(rows, preparation, ("arrival_delay",)).persist()
    try:
        fitted = RandomForestRegressor(labelCol="arrival_delay", featuresCol="features", numTrees=trees, maxDepth=depth,
                                       minWeightFractionPerNode=LEAST_SHARE, seed=seed, maxMemoryInMB=1024, cacheNodeIds=True).fit(table)
        return PipelineModel(stages=[*preparation.stages, fitted])
    finally:
        table.unpersist()


def train(rows: DataFrame, weighted: bool, preparation: PipelineModel | None = None,
          trees: int = TREES, depth: int = DEPTH) -> PipelineModel:
    """Trains one forest on the training side of ``rows``; see :func:`training_table`."""
    preparation = preparation or fit_preparation(rows)
    table = training_table(rows, preparation).persist()
    try:
        return fit_forest(table, preparation, weighted, trees, depth)
    finally:
        table.unpersist()


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``probability`` (of delay) and ``prediction`` (0 or 1) to ``rows``."""
    scored = model.transform(rows)
    # A forest that saw on-time flights only knows one class and gives one probability.
    prob = F.coalesce(F.get(vector_to_array(F.col("probability")), 1), F.lit(0.0))
    keep = [c for c in rows.columns]
    return scored.select(*keep, prob.alias("probability"),
                         F.col("prediction").cast("int").alias("prediction"))


def evaluate(scored: DataFrame, name: str) -> DataFrame:
    """One row of quality figures for a model's scored test rows."""
    rows = scored.select(F.col(LABEL).alias("label"), "prediction",
                         F.col("probability").alias("score"))
    auc = metrics.roc_auc(rows).select("auc").scalar()
    return metrics.quality_row(metrics.confusion_counts(rows), auc).select(
        F.lit(name).alias("model"), "*")


def valid_calendar(df: DataFrame):
    """True when every calendar input is present and within its range."""
    cond = F.lit(True)
    for c, (lo, hi) in CALENDAR_RANGES.items():
        cond = cond & F.col(c).isNotNull() & F.col(c).between(lo, hi)
    return cond


def predict(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Scores requests: probability of delay and 'Delayed' / 'On-time'. Requests with a
    missing or out-of-range calendar input get null probability and label."""
    ok = requests.filter(valid_calendar(requests))
    scored = score(model, ok.select("request_id", *CATEGORICAL, *CALENDAR))
    answers = scored.select("request_id", "probability",
                            F.when(F.col("prediction") == 1, "Delayed").otherwise("On-time").alias("label"))
    return requests.select("request_id").join(answers, "request_id", "left")


def with_planned_times(requests: DataFrame, schedules: DataFrame) -> DataFrame:
    """``requests`` (unique by request_id) with the calendar inputs of their flights' planned
    arrival, where that is known.

    Adds ``sched_ts``, the planned arrival as an instant, and ``wrong_inputs``, the names of
    the calendar values that the request had null or different. Without a planned time both
    are null and the request keeps its own values.
    """
    planned = schedules.select("request_id", iso_timestamp(F.col("scheduled_arrival")).alias("sched_ts"))
    joined = requests.join(planned.dropDuplicates(["request_id"]), "request_id", "left")
    derived = calendar_fields(F.col("sched_ts"))
    wrong = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(derived[c]), F.lit(c)) for c in CALENDAR]))
    known = F.col("sched_ts").isNotNull()
    return (joined.withColumn("wrong_inputs", F.when(known, wrong))
            .withColumns({c: F.when(known, derived[c]).otherwise(F.col(c)) for c in CALENDAR}))
