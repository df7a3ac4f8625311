"""Labels, calendar features, the keyed split and the category vocabulary of the delay model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions.dates import calendar_fields, iso_timestamp

DELAY_THRESHOLD = 15  # minutes: an arrival more than this late is "delayed"
CLASS_WEIGHTS = {0: 4.0, 1: 1.0}  # on-time flights weigh four times as much in training
SPLIT_SEED = 42
TRAIN_PERCENT = 80
CATEGORICAL = ("airline_iata", "departure_airport", "arrival_airport", "aircraft_model")
CALENDAR = ("sched_hour", "sched_dayofweek", "sched_dayofmonth", "sched_month", "sched_weekofyear")
LABEL = "label_delay_binary"


def schedule_timestamp(flights: DataFrame) -> Column:
    """The scheduled time the model uses: the arrival's if the records have that field,
    else the departure's. The choice is by schema, not a per-row fallback."""
    fields = {}
    for side in ("arrival", "departure"):
        if side in flights.columns:
            fields[side] = flights.schema[side].dataType.fieldNames()
    if "scheduled" in fields.get("arrival", []):
        return iso_timestamp(F.col("arrival.scheduled"))
    if "scheduled" in fields.get("departure", []):
        return iso_timestamp(F.col("departure.scheduled"))
    raise ValueError("records have neither arrival.scheduled nor departure.scheduled")


def with_calendar_features(flights: DataFrame) -> DataFrame:
    """Adds ``sched_ts`` and its UTC hour, weekday (1 = Sunday), day, month and ISO week."""
    with_ts = flights.withColumn("sched_ts", schedule_timestamp(flights))
    return with_ts.withColumns(calendar_fields(F.col("sched_ts")))


def delay_label(delay: Column, threshold: int = DELAY_THRESHOLD) -> Column:
    """1 when the delay exceeds ``threshold`` minutes, else 0 (null gives 0)."""
    return F.when(delay > threshold, 1).otherwise(0).cast("int")


def labelled(flights: DataFrame, threshold: int = DELAY_THRESHOLD) -> DataFrame:
    """Rows with a known arrival delay, with ``label_delay_binary``."""
    return (flights.filter(F.col("arrival.delay").isNotNull())
            .withColumn(LABEL, delay_label(F.col("arrival.delay"), threshold)))


def class_distribution(rows: DataFrame) -> DataFrame:
    """Labelled rows per class."""
    return rows.groupBy(LABEL).agg(F.count(F.lit(1)).alias("count"))


def class_weight(label: Column, weights: dict[int, float] = CLASS_WEIGHTS) -> Column:
    """Training weight of a row by its label."""
    expr = None
    for cls, w in weights.items():
        expr = (F.when(label == cls, F.lit(float(w))) if expr is None
                else expr.when(label == cls, F.lit(float(w))))
    return expr.otherwise(F.lit(1.0))


def class_weights(rows: DataFrame, weights: dict[int, float] = CLASS_WEIGHTS) -> DataFrame:
    """Per class: rows, weight and weighted rows."""
    counts = class_distribution(rows)
    w = class_weight(F.col(LABEL), weights)
    return counts.select(LABEL, F.col("count").alias("rows"), w.alias("weight"),
                         (F.col("count") * w).alias("weighted_rows"))


def split_key(flights: DataFrame) -> Column:
    """Key of the keyed split: flight code, flight date and scheduled arrival joined by
    '|', a null part written as empty text. Copies of a record share it."""
    parts = [F.col("flight.iata"), F.col("flight_date"), F.col("arrival.scheduled")]
    return F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts])


def split_side(key: Column, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> Column:
    """'train' or 'test' from a hash of the key: the first 8 hex digits of
    md5('<seed>:' || key), as an unsigned integer, modulo 100, below ``train_percent``.

    The side depends only on the key, never on partitioning or row order.
    """
    bucket = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key)), 1, 8), 16, 10)
    return F.when(bucket.cast("long") % 100 < train_percent, "train").otherwise("test")


def with_split(rows: DataFrame, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Adds ``side`` ('train' or 'test') by the keyed split."""
    return rows.withColumn("side", split_side(split_key(rows), seed, train_percent))


def categorical_inputs(flights: DataFrame) -> dict[str, Column]:
    """The four categorical model inputs of a nested record."""
    return {
        "airline_iata": F.col("airline.iata"),
        "departure_airport": F.col("departure.airport"),
        "arrival_airport": F.col("arrival.airport"),
        "aircraft_model": F.col("aircraft.model"),
    }


def category_vocabulary(rows: DataFrame) -> DataFrame:
    """Per categorical feature, the distinct non-null values indexed 0, 1, ... by
    descending frequency, ties by value. Null and unseen values map to the number of
    indexed values, which is also the one-hot width.

    ``rows`` carries the four feature columns. The four features are unpivoted
    into one (feature, value) aggregate, so all are counted in one pass.
    """
    pairs = rows.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in CATEGORICAL])))
    counts = (pairs.filter(F.col("value").isNotNull())
              .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("frequency")))
    w = Window.partitionBy("feature").orderBy(F.col("frequency").desc(), F.col("value").asc())
    return counts.select("feature", "value", (F.row_number().over(w) - 1).cast("int").alias("idx"),
                         "frequency")


def model_rows(flights: DataFrame) -> DataFrame:
    """Labelled rows with the model's inputs, label, weight and split side."""
    rows = with_calendar_features(labelled(flights))
    rows = rows.withColumns(categorical_inputs(rows))
    rows = rows.withColumn("weight", class_weight(F.col(LABEL)))
    return with_split(rows)


def unknown_inputs(requests: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per request, the categorical inputs that are null or not in the vocabulary.

    The vocabulary is joined on (feature, value), so each request is checked with
    one equi-join instead of a lookup per field. ``requests`` must be unique by
    ``request_id``.
    """
    pairs = requests.select("request_id", F.posexplode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in CATEGORICAL])))
    pairs = pairs.select("request_id", "pos", "col.feature", "col.value")
    known = vocabulary.select("feature", "value", F.lit(True).alias("_known"))
    checked = pairs.join(known, ["feature", "value"], "left")
    unknown = (checked.filter(F.col("_known").isNull())
               .groupBy("request_id")
               .agg(F.sort_array(F.collect_list(F.struct("pos", "feature"))).alias("_u")))
    out = requests.select("request_id").join(unknown, "request_id", "left")
    names = F.coalesce(F.transform("_u", lambda s: s["feature"]), F.array().cast("array<string>"))
    return out.select("request_id", names.alias("unknown_inputs"),
                      F.size(names).cast("int").alias("unknown_count"))


def _folded(value: Column) -> Column:
    return F.lower(F.btrim(value, F.lit(" \t\r\n\f\x0b")))


def input_aliases(flights: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """What users type for an indexed value: per feature and ``alias`` (lower case, trimmed) the ``value``
    meant. Aliases are the values themselves, then the codes that ``flights`` hold beside an
    airport's name or an aircraft's model; of several values the most frequent one is meant."""
    beside = flights.select(F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(code).alias("code"), F.col(value).alias("value")) for kind, code, value in (
            ("airport", "departure.iata", "departure.airport"), ("airport", "arrival.iata", "arrival.airport"),
            ("model", "aircraft.iata", "aircraft.model"), ("model", "aircraft.icao", "aircraft.model"))]))).distinct()
    kind = F.when(F.col("feature").endswith("_airport"), "airport").when(F.col("feature") == "aircraft_model", "model")
    indexed = vocabulary.select("feature", "value", "idx", kind.alias("kind"))
    codes = indexed.join(beside, ["kind", "value"]).select("feature", _folded(F.col("code")).alias("alias"), F.lit(1).alias("rank"), "idx", "value")
    names = indexed.select("feature", _folded(F.col("value")).alias("alias"), F.lit(0).alias("rank"), "idx", "value")
    return (names.union(codes).where("alias is not null").groupBy("feature", "alias")
            .agg(F.min(F.struct("rank", "idx", "value"))["value"].alias("meant")))


def repaired_requests(requests: DataFrame, vocabulary: DataFrame, aliases: DataFrame) -> DataFrame:
    """``requests`` (unique by request_id) with categorical inputs that the model knows: an indexed value
    stays, another is replaced by the one that its alias stands for, or by null. ``repaired_inputs``
    names those replaced by a value."""
    typed = requests.select("request_id", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in CATEGORICAL])))
    known = vocabulary.select("feature", "value", F.lit(True).alias("known"))
    meant = (typed.join(known, ["feature", "value"], "left").withColumn("alias", _folded(F.col("value")))
             .join(aliases, ["feature", "alias"], "left")
             .withColumn("result", F.when(F.col("known"), F.col("value")).otherwise(F.col("meant"))))
    results = meant.groupBy("request_id").agg(*[F.max(F.when(F.col("feature") == f, F.col("result"))).alias(f"{f}_meant") for f in CATEGORICAL])
    joined = requests.join(results, "request_id")
    repaired = F.array_compact(F.array(*[F.when(F.col(f"{f}_meant") != F.col(f), F.lit(f)) for f in CATEGORICAL]))
    return (joined.withColumn("repaired_inputs", repaired)
            .withColumns({f: F.col(f"{f}_meant") for f in CATEGORICAL}).drop(*(f"{f}_meant" for f in CATEGORICAL)))


def departure_delay_scores(flights: DataFrame, cap_minutes: int = 60) -> DataFrame:
    """Stand-in scored rows for checking the evaluation code on real records.

    The departure delay, clipped to [0, ``cap_minutes``] and scaled to [0, 1], serves
    as the score of a late arrival (0.0 when unknown); prediction is score > 0.5.
    """
    rows = labelled(flights)
    dep = F.col("departure.delay")
    score = F.coalesce(F.least(F.greatest(dep, F.lit(0)), F.lit(cap_minutes)) / cap_minutes,
                       F.lit(0.0)).cast("double")
    return rows.select("batch_id", F.col("flight.iata").alias("flight_iata"),
                       F.col(LABEL).alias("label"), score.alias("score"),
                       (score > 0.5).cast("int").alias("prediction"))


# Reference SQL (DuckDB) for the feature queries over ``flight_records``.
def iso_timestamp_sql(text: str) -> str:
    """DuckDB expression for :func:`flightdeck.functions.dates.iso_timestamp`."""
    return f"""try_strptime(CASE WHEN regexp_full_match({text},
      '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
    THEN regexp_replace({text}, 'Z$', '+00:00') END, '%Y-%m-%dT%H:%M:%S%z')"""


_SCHED_TS = iso_timestamp_sql("arrival.scheduled")

SCHEDULE_TIMESTAMPS_SQL = f"""
SELECT batch_id, flight.iata AS flight_iata, arrival.scheduled AS arrival_scheduled,
       {_SCHED_TS} AS sched_ts
FROM flight_records
"""

CALENDAR_FEATURES_SQL = f"""
WITH t AS (
  SELECT batch_id, flight.iata AS flight_iata, arrival.scheduled AS arrival_scheduled,
         timezone('UTC', {_SCHED_TS}) AS u
  FROM flight_records
)
SELECT batch_id, flight_iata, arrival_scheduled,
       CAST(hour(u) AS INTEGER) AS sched_hour, CAST(dayofweek(u) + 1 AS INTEGER) AS sched_dayofweek,
       CAST(day(u) AS INTEGER) AS sched_dayofmonth, CAST(month(u) AS INTEGER) AS sched_month,
       CAST(weekofyear(u) AS INTEGER) AS sched_weekofyear
FROM t
"""

_LABELLED = """
SELECT *, CAST(CASE WHEN arrival.delay > 15 THEN 1 ELSE 0 END AS INTEGER) AS label_delay_binary
FROM flight_records WHERE arrival.delay IS NOT NULL"""

DELAY_LABELS_SQL = f"""
SELECT batch_id, flight_date, flight.iata AS flight_iata, arrival.delay AS arrival_delay,
       label_delay_binary
FROM ({_LABELLED}) l
"""

CLASS_DISTRIBUTION_SQL = f"""
SELECT label_delay_binary, count(*) AS count FROM ({_LABELLED}) l GROUP BY 1
"""

CLASS_WEIGHTS_SQL = f"""
SELECT label_delay_binary, count(*) AS rows,
       CASE WHEN label_delay_binary = 0 THEN 4.0 ELSE 1.0 END::DOUBLE AS weight,
       count(*) * (CASE WHEN label_delay_binary = 0 THEN 4.0 ELSE 1.0 END)::DOUBLE AS weighted_rows
FROM ({_LABELLED}) l GROUP BY 1
"""

KEYED_TRAIN_TEST_SPLIT_SQL = f"""
SELECT batch_id, flight.iata AS flight_iata, flight_date, arrival.scheduled AS arrival_scheduled,
       label_delay_binary,
       CASE WHEN CAST('0x' || substr(md5('42:' || concat_ws('|', coalesce(flight.iata, ''),
              coalesce(flight_date, ''), coalesce(arrival.scheduled, ''))), 1, 8) AS UBIGINT) % 100 < 80
            THEN 'train' ELSE 'test' END AS side
FROM ({_LABELLED}) l
"""

CATEGORY_VOCABULARY_SQL = f"""
WITH l AS ({_LABELLED}),
pairs AS (
  SELECT 'airline_iata' AS feature, airline.iata AS value FROM l
  UNION ALL SELECT 'departure_airport', departure.airport FROM l
  UNION ALL SELECT 'arrival_airport', arrival.airport FROM l
  UNION ALL SELECT 'aircraft_model', aircraft.model FROM l
), counts AS (
  SELECT feature, value, count(*) AS frequency FROM pairs WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT feature, value,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY frequency DESC, value ASC) - 1
            AS INTEGER) AS idx,
       frequency
FROM counts
"""

REQUEST_VOCABULARY_CHECK_SQL = f"""
WITH vocab AS ({CATEGORY_VOCABULARY_SQL}),
r AS (SELECT DISTINCT request_id, airline_iata, departure_airport, arrival_airport, aircraft_model
      FROM prediction_requests),
flags AS (
  SELECT request_id,
    list_filter([
      CASE WHEN NOT EXISTS (SELECT 1 FROM vocab v WHERE v.feature = 'airline_iata'
                            AND v.value = r.airline_iata) THEN 'airline_iata' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM vocab v WHERE v.feature = 'departure_airport'
                            AND v.value = r.departure_airport) THEN 'departure_airport' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM vocab v WHERE v.feature = 'arrival_airport'
                            AND v.value = r.arrival_airport) THEN 'arrival_airport' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM vocab v WHERE v.feature = 'aircraft_model'
                            AND v.value = r.aircraft_model) THEN 'aircraft_model' END
    ], lambda x: x IS NOT NULL) AS unknown_inputs
  FROM r
)
SELECT request_id, unknown_inputs, CAST(len(unknown_inputs) AS INTEGER) AS unknown_count FROM flags
"""

DEPARTURE_DELAY_SCORES_SQL = f"""
SELECT batch_id, flight.iata AS flight_iata, label_delay_binary AS label,
       coalesce(least(greatest(departure.delay, 0), 60) / 60.0, 0.0)::DOUBLE AS score,
       CAST(coalesce(least(greatest(departure.delay, 0), 60) / 60.0, 0.0) > 0.5 AS INTEGER)
         AS prediction
FROM ({_LABELLED}) l
"""
