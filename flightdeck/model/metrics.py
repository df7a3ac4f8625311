"""Evaluation of binary delay predictions: confusion counts, F1 and ROC.

The exact ROC curve needs cumulative class counts in descending score order. A
running sum over one unpartitioned window would move every distinct score into a
single task, so scores are cut into ``buckets`` ranges at approximate quantiles:
each range is summed in its own task and shifted by the totals of the ranges above
it (a table of at most ``buckets`` rows, broadcast by its fixed bound).
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1000


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when the denominator is 0."""
    return F.when(den != 0, num.cast("double") / den).otherwise(F.lit(0.0))


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: tp, fp, tn and fn with 1 as the positive class; absent cells count 0."""
    lab, pred = F.col(label), F.col(prediction)
    return scored.agg(
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 0) & (pred == 0)).alias("tn"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
    )


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair that occurs."""
    return (scored.groupBy(F.col(label).cast("int").alias("label"),
                           F.col(prediction).cast("int").alias("prediction"))
            .agg(F.count(F.lit(1)).alias("count")))


def precision_recall(counts: DataFrame) -> DataFrame:
    """Adds precision and recall of class 1 to a confusion-count row (0 on a zero
    denominator)."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select("tp", "fp", "tn", "fn", _ratio(tp, tp + fp).alias("precision"),
                         _ratio(tp, tp + fn).alias("recall"))


def _f1(p: Column, r: Column) -> Column:
    return F.when(p + r != 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def accuracy_f1(counts: DataFrame) -> DataFrame:
    """Rows, accuracy and class-size-weighted F1 from a confusion-count row."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    rows = tp + fp + tn + fn
    f1_pos = _f1(_ratio(tp, tp + fp), _ratio(tp, tp + fn))
    f1_neg = _f1(_ratio(tn, tn + fn), _ratio(tn, tn + fp))
    weighted = F.when(rows != 0, (f1_pos * (tp + fn) + f1_neg * (tn + fp)) / rows)
    return counts.select(rows.cast("long").alias("rows"),
                         F.when(rows != 0, (tp + tn) / rows).cast("double").alias("accuracy"),
                         weighted.cast("double").alias("weighted_f1"))


def quality_row(counts: DataFrame, auc: Column) -> DataFrame:
    """All figures of a confusion-count row: test rows, counts, accuracy, weighted F1,
    precision, recall and the given AUC."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    rows = tp + fp + tn + fn
    f1_pos = _f1(_ratio(tp, tp + fp), _ratio(tp, tp + fn))
    f1_neg = _f1(_ratio(tn, tn + fn), _ratio(tn, tn + fp))
    return counts.select(
        rows.cast("long").alias("test_rows"), "tp", "fp", "tn", "fn",
        F.when(rows != 0, (tp + tn) / rows).cast("double").alias("accuracy"),
        F.when(rows != 0, (f1_pos * (tp + fn) + f1_neg * (tn + fp)) / rows).cast("double")
        .alias("weighted_f1"),
        _ratio(tp, tp + fp).alias("precision"), _ratio(tp, tp + fn).alias("recall"),
        auc.cast("double").alias("auc"))


def _score_points(scored: DataFrame, label: str, score: str) -> DataFrame:
    """One row per distinct score: positives and negatives with that score."""
    return (scored.groupBy(F.col(score).cast("double").alias("score"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"),
                 F.count_if(F.col(label) == 0).alias("neg")))


def _bucketed(df: DataFrame, buckets: int) -> DataFrame:
    """Adds ``bucket``: the index of the quantile range of ``score``, ascending."""
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.select(F.percentile_approx("score", probs, 10 * buckets)).first()[0] or []
    splits = [float("-inf")] + sorted({float(b) for b in bounds}) + [float("inf")]
    if len(splits) < 3:
        return df.withColumn("bucket", F.lit(0.0))
    return Bucketizer(splits=splits, inputCol="score", outputCol="bucket").transform(df)


def cumulative_counts(scored: DataFrame, label: str = "label", score: str = "score",
                      buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per distinct score s: pos, neg, cum_pos / cum_neg = rows of each class with score >= s,
    and all_pos / all_neg = rows of each class. Computed range by range; see the module notes."""
    points = _bucketed(_score_points(scored, label, score), buckets)
    totals = points.groupBy("bucket").agg(F.sum("pos").alias("b_pos"), F.sum("neg").alias("b_neg"))
    above = Window.orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("bucket",
                            F.coalesce(F.sum("b_pos").over(above), F.lit(0)).alias("off_pos"),
                            F.coalesce(F.sum("b_neg").over(above), F.lit(0)).alias("off_neg"),
                            F.sum("b_pos").over(Window.partitionBy()).alias("all_pos"),
                            F.sum("b_neg").over(Window.partitionBy()).alias("all_neg"))
    within = (Window.partitionBy("bucket").orderBy(F.col("score").desc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (points.join(F.broadcast(offsets), "bucket")
            .select("score", "pos", "neg", "all_pos", "all_neg",
                    (F.sum("pos").over(within) + F.col("off_pos")).alias("cum_pos"),
                    (F.sum("neg").over(within) + F.col("off_neg")).alias("cum_neg")))


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score",
              buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact ROC: per distinct score, the false- and true-positive rates of predicting 1
    at score >= threshold. Null rates when a class is absent."""
    p, n = F.col("all_pos"), F.col("all_neg")
    cum = cumulative_counts(scored, label, score, buckets)
    return cum.select(F.col("score").alias("threshold"),
                      F.when(n > 0, F.col("cum_neg") / n).cast("double").alias("fpr"),
                      F.when(p > 0, F.col("cum_pos") / p).cast("double").alias("tpr"))


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score",
            buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact area under the ROC curve (trapezoids from (0, 0), ties counting one half),
    with the class counts. Null when a class is absent."""
    cum = cumulative_counts(scored, label, score, buckets)
    return _auc_row(cum.withColumn("pos_above", F.col("cum_pos") - F.col("pos")))


def _auc_row(points: DataFrame) -> DataFrame:
    """The area from the points of a curve: positives and negatives (``pos``, ``neg``) at each
    and the positives above it. The class counts are sums over the same points."""
    # Trapezoid of one point: (neg / N) * (tpr + previous tpr) / 2.
    area = F.sum(F.col("neg").cast("double") * (2 * F.col("pos_above") + F.col("pos")))
    p, n = (F.coalesce(F.sum(c), F.lit(0)).cast("long") for c in ("pos", "neg"))
    return (points.agg(area.alias("a"), p.alias("positives"), n.alias("negatives"))
            .select(F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                           F.col("a") / (F.lit(2.0) * F.col("positives") * F.col("negatives"))).alias("auc"),
                    "positives", "negatives"))


def compare_auc(scored_by_model: dict[str, DataFrame], label: str = "label",
                score: str = "score", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact AUC of several models' scores, one row per model, in one pass: the scored
    rows are stacked with a ``model`` column and each model's ranges are summed apart."""
    stacked = None
    for name, df in scored_by_model.items():
        part = df.select(F.lit(name).alias("model"), F.col(label).alias("label"),
                         F.col(score).cast("double").alias("score"))
        stacked = part if stacked is None else stacked.unionByName(part)
    points = (stacked.groupBy("model", "score")
              .agg(F.count_if(F.col("label") == 1).alias("pos"),
                   F.count_if(F.col("label") == 0).alias("neg")))
    points = _bucketed(points, buckets)
    totals = points.groupBy("model", "bucket").agg(F.sum("pos").alias("b_pos"))
    above = (Window.partitionBy("model").orderBy(F.col("bucket").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("model", "bucket",
                            F.coalesce(F.sum("b_pos").over(above), F.lit(0)).alias("off_pos"))
    within = (Window.partitionBy("model", "bucket").orderBy(F.col("score").desc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = (points.join(offsets, ["model", "bucket"])
           .withColumn("cum_pos", F.sum("pos").over(within) + F.col("off_pos")))
    agg = cum.groupBy("model").agg(
        F.sum(F.col("neg").cast("double") * (2 * F.col("cum_pos") - F.col("pos"))).alias("a"),
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    p, n = F.col("positives"), F.col("negatives")
    return agg.select("model", F.when((p > 0) & (n > 0), F.col("a") / (F.lit(2.0) * p * n)).cast("double")
                      .alias("auc"), p.cast("long").alias("positives"),
                      n.cast("long").alias("negatives"))


def binned_roc_auc(scored: DataFrame, label: str = "label", score: str = "score",
                   bins: int = DEFAULT_BUCKETS) -> DataFrame:
    """Area under the ROC curve from at most ``bins`` thresholds at approximate score
    quantiles; scores within one bin count as tied. Class counts are exact."""
    rows = scored.select(F.col(score).cast("double").alias("score"), F.col(label).alias("_label"))
    binned = (_bucketed(rows, bins).groupBy("bucket")
              .agg(F.count_if(F.col("_label") == 1).alias("pos"),
                   F.count_if(F.col("_label") == 0).alias("neg")))
    above = Window.orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return _auc_row(binned.withColumn("pos_above", F.coalesce(F.sum("pos").over(above), F.lit(0))))


def _scores_cte(scores_sql: str) -> str:
    return f"WITH s AS ({scores_sql})"


def confusion_matrix_sql(scores_sql: str) -> str:
    return _scores_cte(scores_sql) + """
SELECT label, prediction, count(*) AS count FROM s GROUP BY 1, 2
"""


def precision_recall_sql(scores_sql: str) -> str:
    return _scores_cte(scores_sql) + """
, c AS (
  SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM s
)
SELECT tp, fp, tn, fn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall
FROM c
"""


def accuracy_weighted_f1_sql(scores_sql: str) -> str:
    return _scores_cte(scores_sql) + """
, c AS (
  SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM s
), pr AS (
  SELECT *, tp + fp + tn + fn AS n,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS p1,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS r1,
    CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fn) END AS p0,
    CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn::DOUBLE / (tn + fp) END AS r0
  FROM c
), f AS (
  SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
            CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0
  FROM pr
)
SELECT n AS rows, (tp + tn)::DOUBLE / n AS accuracy,
       (f1 * (tp + fn) + f0 * (tn + fp)) / n AS weighted_f1
FROM f
"""


def roc_curve_sql(scores_sql: str) -> str:
    return _scores_cte(scores_sql) + """
, pts AS (
  SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM s GROUP BY score
), tot AS (SELECT sum(pos) AS p, sum(neg) AS n FROM pts)
SELECT score AS threshold,
       CASE WHEN tot.n > 0 THEN sum(neg) OVER w / tot.n END::DOUBLE AS fpr,
       CASE WHEN tot.p > 0 THEN sum(pos) OVER w / tot.p END::DOUBLE AS tpr
FROM pts, tot
WINDOW w AS (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def roc_auc_sql(scores_sql: str) -> str:
    return _scores_cte(scores_sql) + """
, pts AS (
  SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM s GROUP BY score
), cum AS (
  SELECT *, sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cum_pos
  FROM pts
), tot AS (SELECT sum(pos) AS p, sum(neg) AS n, sum(neg * (2 * cum_pos - pos)) AS a FROM cum)
SELECT CASE WHEN p > 0 AND n > 0 THEN a::DOUBLE / (2 * p * n) END AS auc,
       CAST(coalesce(p, 0) AS BIGINT) AS positives, CAST(coalesce(n, 0) AS BIGINT) AS negatives
FROM tot
"""
