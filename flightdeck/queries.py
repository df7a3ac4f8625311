"""Named jobs over a folder of tables.

Each function takes a session and the folder holding the Parquet tables
(``flight_records.parquet``, ``api_responses.parquet``, ...) and returns the result
as a DataFrame. Jobs that write tables put them in a new run folder under the
session's shared folder (see :func:`flightdeck.session.run_dir`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck import schema as S
from flightdeck.model import features, forest, metrics
from flightdeck.functions.dates import valid_date
from flightdeck.operators import (cleanse, generate, insights, journeys,
                                  name_variants, quality, state, status, store, traffic)
from flightdeck.plans import daily_reports, delay_model, refresh, reports, wrangle
from flightdeck.session import run_dir, saved
from flightdeck.sources import tables
from flightdeck.streaming import jobs as streams

#: Mondays on which the backtest retrains the delay model.
BACKTEST_RUN_DATES = [dt.date(2026, 3, 9), dt.date(2026, 3, 16), dt.date(2026, 3, 23)]


# --- airport traffic -------------------------------------------------------------------

def traffic_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten traffic columns of every flight record under report names."""
    return traffic.traffic_view(tables.flight_records(spark, data_dir))


def daily_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per flight date, departure code and departure name."""
    return traffic.daily_departures(tables.flight_records(spark, data_dir))


def daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per flight date, arrival code and arrival name."""
    return traffic.daily_arrivals(tables.flight_records(spark, data_dir))


def airport_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and arrivals per flight date and airport code."""
    return traffic.airport_traffic(tables.flight_records(spark, data_dir))


def airport_daily_traffic_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic from per-name counts of each side, full-outer-joined on date and code."""
    return traffic.airport_traffic_by_name(tables.flight_records(spark, data_dir))


def airport_daily_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every airport of every date ranked by total traffic, ties broken on the code."""
    flights = tables.flight_records(spark, data_dir)
    ranked = traffic.rank_daily(traffic.with_total_traffic(traffic.airport_traffic(flights)))
    return ranked


def busiest_airports_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest airports of every flight date by departures plus arrivals."""
    return traffic.busiest_airports(tables.flight_records(spark, data_dir))


def busiest_departure_airports_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three airports with most departures on every flight date."""
    return traffic.busiest_departures(tables.flight_records(spark, data_dir))


def busiest_arrival_airports_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three airports with most arrivals on every flight date."""
    return traffic.busiest_arrivals(tables.flight_records(spark, data_dir))


def busiest_airports_daily_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily top three from the by-name join, one best row per code."""
    return traffic.busiest_airports_by_name(tables.flight_records(spark, data_dir))


def live_airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active flights per flight date and airport: departures and arrivals."""
    return traffic.live_airport_traffic(tables.flight_records(spark, data_dir))


def airport_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport codes that appear under more than one name."""
    return traffic.airport_code_conflicts(tables.flight_records(spark, data_dir))


# --- flight status -----------------------------------------------------------------------

def flight_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored flights per status, exactly as stored."""
    return status.status_counts(tables.flight_records(spark, data_dir))


def flight_status_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of cancelled and delayed flights."""
    return status.status_trend(tables.flight_records(spark, data_dir))


def cancelled_delayed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cancelled and delayed flights of the store."""
    flights = status.filter_status(tables.flight_records(spark, data_dir))
    return flights.select("batch_id", "flight_date", "flight_status",
                          F.col("flight.iata").alias("flight_iata"),
                          F.col("departure.iata").alias("departure_iata"),
                          F.col("arrival.iata").alias("arrival_iata"),
                          F.col("departure.delay").alias("departure_delay"),
                          F.col("arrival.delay").alias("arrival_delay"))


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight status's share of all stored flights."""
    return status.status_share(tables.flight_records(spark, data_dir))


def status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent flight statuses as a dashboard shows them."""
    return insights.status_board(status_share(spark, data_dir))


def status_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For cancelled and for delayed flights, the flight date with the most flights."""
    return status.status_peaks(status.status_trend(tables.flight_records(spark, data_dir)))


# --- dashboard insights ------------------------------------------------------------------

def latest_day_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight records of the latest valid flight date in the store."""
    day = insights.latest_day(tables.flight_records(spark, data_dir))
    return day.select("batch_id", "ingested_at", "flight_date", "flight_status",
                      F.col("flight.iata").alias("flight_iata"),
                      F.col("departure.iata").alias("departure_iata"),
                      F.col("arrival.iata").alias("arrival_iata"))


def latest_day_arrival_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of arrivals among the latest day's three busiest arrival airports. Daily
    rankings are per date, so only the latest day's flights are read and ranked."""
    day = insights.latest_day(tables.flight_records(spark, data_dir))
    return insights.listed_share(traffic.busiest_arrivals(day), "arrival_count")


def latest_day_departure_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of departures among the latest day's three busiest departure airports,
    ranked from the latest day's flights only."""
    day = insights.latest_day(tables.flight_records(spark, data_dir))
    return insights.listed_share(traffic.busiest_departures(day), "departure_count")


def airport_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airport's summed top-three values per metric, ordering the report charts."""
    top = traffic.top_k_all_metrics(tables.flight_records(spark, data_dir))
    return insights.airport_totals_long(top).orderBy(
        "metric", F.col("total").desc(), F.col("airport_code").asc_nulls_first())


def traffic_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date-by-airport matrix of the busiest-airports report (total traffic)."""
    top = traffic.busiest_airports(tables.flight_records(spark, data_dir))
    return insights.traffic_pivot(top, "total_traffic")


def top_hub_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per traffic metric, the single busiest airport-day of the top-three reports."""
    return insights.top_hub_long(traffic.top_k_all_metrics(tables.flight_records(spark, data_dir)))


# --- exploration -------------------------------------------------------------------------


def knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flight with its aircraft's previous arrival, and whether that came in too late."""
    return journeys.knock_on_delays(tables.flight_records(spark, data_dir))


def connecting_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys with one change of plane, one to six hours after landing."""
    return journeys.connecting_flights(tables.flight_records(spark, data_dir))


def airport_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-typed airport names grouped by their commonest spelling."""
    return name_variants.name_variants(spark, tables.airport_mentions(spark, data_dir))


# --- data quality ------------------------------------------------------------------------

def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: rows, distinct rows, exact duplicates and redelivered records."""
    return quality.duplicate_report(tables.flight_records(spark, data_dir))


def late_arriving_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery day: records delivered more than two days after their flight date."""
    return quality.late_arrivals(tables.flight_records(spark, data_dir))


def loaded_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flight dates held in the store, with row counts."""
    return quality.loaded_dates(tables.flight_records(spark, data_dir))


# --- delay model features and stand-in evaluation ------------------------------------------


def schedule_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled arrival text parsed to a UTC instant."""
    flights = tables.flight_records(spark, data_dir)
    return flights.select("batch_id", F.col("flight.iata").alias("flight_iata"),
                          F.col("arrival.scheduled").alias("arrival_scheduled"),
                          features.schedule_timestamp(flights).alias("sched_ts"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC hour, weekday, day, month and ISO week of each scheduled arrival."""
    rows = features.with_calendar_features(tables.flight_records(spark, data_dir))
    return rows.select("batch_id", F.col("flight.iata").alias("flight_iata"),
                       F.col("arrival.scheduled").alias("arrival_scheduled"), *features.CALENDAR)


def delay_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with a known arrival delay, labelled delayed (> 15 minutes) or not."""
    rows = features.labelled(tables.flight_records(spark, data_dir))
    return rows.select("batch_id", "flight_date", F.col("flight.iata").alias("flight_iata"),
                       F.col("arrival.delay").alias("arrival_delay"), features.LABEL)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled flights per delay class."""
    return features.class_distribution(features.labelled(tables.flight_records(spark, data_dir)))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class training weights and weighted class sizes."""
    return features.class_weights(features.labelled(tables.flight_records(spark, data_dir)))


def keyed_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The layout-independent 80/20 split of the labelled flights."""
    rows = features.with_split(features.labelled(tables.flight_records(spark, data_dir)))
    return rows.select("batch_id", F.col("flight.iata").alias("flight_iata"), "flight_date",
                       F.col("arrival.scheduled").alias("arrival_scheduled"), features.LABEL, "side")


def _labelled_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = features.labelled(tables.flight_records(spark, data_dir))
    return rows.withColumns(features.categorical_inputs(rows))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four categorical inputs indexed by descending frequency."""
    return features.category_vocabulary(_labelled_inputs(spark, data_dir))


def request_vocabulary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inputs of each prediction request that the model never saw in training."""
    vocab = features.category_vocabulary(_labelled_inputs(spark, data_dir))
    requests = tables.prediction_requests(spark, data_dir).dropDuplicates(["request_id"])
    return features.unknown_inputs(requests, vocab)


def departure_delay_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in scored rows: departure delay as a predictor of a late arrival."""
    return features.departure_delay_scores(tables.flight_records(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per true and predicted label of the stand-in predictions."""
    return metrics.confusion_matrix(departure_delay_scores(spark, data_dir))


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall of the stand-in predictions."""
    return metrics.precision_recall(metrics.confusion_counts(departure_delay_scores(spark, data_dir)))


def accuracy_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and class-size-weighted F1 of the stand-in predictions."""
    return metrics.accuracy_f1(metrics.confusion_counts(departure_delay_scores(spark, data_dir)))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC curve of the stand-in scores."""
    return metrics.roc_curve(departure_delay_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the stand-in scores."""
    return metrics.roc_auc(departure_delay_scores(spark, data_dir))


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the stand-in scores from at most 1,000 thresholds."""
    return metrics.binned_roc_auc(departure_delay_scores(spark, data_dir))


# --- API envelopes, NDJSON ---------------------------------------------------------------


# --- rolling-window store and current state -----------------------------------------------


def rolling_window_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store left by replaying daily window maintenance over every delivery day."""
    return store.replay_window(tables.flight_records(spark, data_dir))


def latest_flight_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current state of every flight: the newest day's deliveries merged into the state
    table that the earlier ones left."""
    flights = tables.flight_records(spark, data_dir)
    newest_day = F.date_trunc("day", flights.select(F.max("ingested_at")).scalar())
    newest = F.coalesce(F.col("ingested_at") >= newest_day, F.lit(False))
    root = run_dir(spark, "flight_state")
    state.merge_delivery(spark, root, flights.filter(~newest))
    state.merge_delivery(spark, root, flights.filter(newest))
    return state.read_state(spark, root).select(*state.STATE_COLUMNS)


def flight_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state each flight went through, with the time span in which it was current."""
    return state.state_history(tables.flight_records(spark, data_dir))


# --- delay model -------------------------------------------------------------------------

def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled flight encoded as the model's feature vector (as an array)."""
    rows = delay_model.prepared_rows(tables.flight_records(spark, data_dir))
    encoded = forest.fit_preparation(rows).transform(rows)
    return encoded.select("batch_id", "flight_iata", "flight_date", features.LABEL,
                          vector_to_array("features").alias("features"))


def train_delay_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains the unweighted forest and reports its quality on the held-out flights."""
    return delay_model.train_and_evaluate(tables.flight_records(spark, data_dir), weighted=False)


def train_weighted_delay_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains the class-weighted forest, saves it with its feature preparation as one
    model and reports the reloaded model's quality on the held-out flights."""
    return delay_model.train_and_evaluate(tables.flight_records(spark, data_dir), weighted=True,
                                          model_path=run_dir(spark, "delay_model"))


def score_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The held-out flights scored by the weighted model."""
    flights = tables.flight_records(spark, data_dir)
    model = delay_model.train_and_save(flights, run_dir(spark, "delay_model"))
    scored = delay_model.test_scores(model, delay_model.prepared_rows(flights))
    return scored.select("batch_id", "flight_iata", "flight_date", features.LABEL,
                         "prediction", "probability")


def predict_delay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers each prediction request with the saved weighted model."""
    model = delay_model.train_and_save(tables.flight_records(spark, data_dir), run_dir(spark, "delay_model"))
    requests = tables.prediction_requests(spark, data_dir).dropDuplicates(["request_id"])
    unknown = request_vocabulary_check(spark, data_dir).select("request_id", "unknown_inputs")
    return forest.predict(model, requests).join(unknown, "request_id").select(
        "request_id", "probability", "label", "unknown_inputs")


def predict_planned_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers each prediction request from its flight's planned arrival time and names the
    calendar values that the request got wrong."""
    model = delay_model.train_and_save(tables.flight_records(spark, data_dir), run_dir(spark, "delay_model"))
    requests = forest.with_planned_times(
        tables.prediction_requests(spark, data_dir).dropDuplicates(["request_id"]),
        tables.request_schedules(spark, data_dir))
    unknown = request_vocabulary_check(spark, data_dir).select("request_id", "unknown_inputs")
    return (requests.select("request_id", "sched_ts", "wrong_inputs")
            .join(forest.predict(model, requests), "request_id").join(unknown, "request_id")
            .select("request_id", "sched_ts", "wrong_inputs", "unknown_inputs", "probability", "label"))


def answer_typed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers each prediction request after turning typed codes and careless spellings into the names
    that the model learned."""
    flights = tables.flight_records(spark, data_dir)
    model = delay_model.train_and_save(flights, run_dir(spark, "delay_model"))
    vocabulary = saved(category_vocabulary(spark, data_dir), run_dir(spark, "vocabulary"))
    requests = features.repaired_requests(tables.prediction_requests(spark, data_dir).dropDuplicates(["request_id"]),
                                          vocabulary, features.input_aliases(flights, vocabulary))
    return requests.select("request_id", *features.CATEGORICAL, "repaired_inputs").join(forest.predict(model, requests), "request_id")


def train_delay_minutes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains, saves and judges the model of how many minutes late a flight arrives."""
    return delay_model.delay_minutes_training(tables.flight_records(spark, data_dir), run_dir(spark, "delay_minutes"))


def delay_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well both delay forests and the plain departure delay tell late flights from others."""
    return delay_model.compare_models(tables.flight_records(spark, data_dir))


def delay_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily retrained delay model judged on the week after each of three run dates."""
    return delay_model.backtest(tables.flight_records(spark, data_dir), BACKTEST_RUN_DATES)


def delay_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay model job: both forests trained and evaluated, the weighted one saved."""
    return delay_model.delay_model_training(tables.flight_records(spark, data_dir),
                                            run_dir(spark, "delay_model"))


# --- report, quality and wrangling jobs ---------------------------------------------------

def airport_traffic_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the three top-three traffic tables; returns rows written per table."""
    return reports.write_traffic_reports(spark, tables.flight_records(spark, data_dir),
                                         run_dir(spark, "airport_traffic_reports"))


def flight_status_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the status count and trend tables; returns rows written per table."""
    return reports.write_status_reports(spark, tables.flight_records(spark, data_dir),
                                        run_dir(spark, "flight_status_reports"))


def incremental_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five report tables as they stood after the run of each delivery day, kept up to date
    from stored day totals."""
    return daily_reports.replay_reports(spark, run_dir(spark, "daily_reports"), tables.flight_records(spark, data_dir))


def quarantine_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits the records into a validated table and a quarantine; rows per failed rule."""
    return reports.quarantine(spark, tables.flight_records(spark, data_dir),
                              run_dir(spark, "quarantine"))


def cleanse_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the cleansed table for analysts, one typed row per record, and returns it."""
    path = f"{run_dir(spark, 'cleansed')}/flights"
    cleansed = cleanse.cleanse(tables.flight_records(spark, data_dir))
    cleansed.write.mode("error").parquet(path)
    return spark.read.schema(cleansed.schema).parquet(path)


def wrangle_flat_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattens the nested store into the flat Parquet table and its CSV copy; returns
    the flat table as written."""
    out = run_dir(spark, "wrangle")
    wrangle.wrangle(spark, tables.flight_records(spark, data_dir), f"{out}/parquet", f"{out}/csv")
    return spark.read.schema(S.FLAT).parquet(f"{out}/parquet")


# --- streaming -----------------------------------------------------------------------------


def stream_airport_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-date airport departure and arrival counts kept current from the record stream."""
    out = run_dir(spark, "stream_traffic")
    flights = streams.read_stream(spark, streams.table_glob(data_dir, "flight_records"), S.STORE)
    streams.run(streams.airport_traffic_stream(flights, f"{out}/table", f"{out}/checkpoint"))
    return streams.latest_snapshot(spark, f"{out}/table")


def stream_flight_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight status counts kept current from the record stream."""
    out = run_dir(spark, "stream_status")
    flights = streams.read_stream(spark, streams.table_glob(data_dir, "flight_records"), S.STORE)
    streams.run(streams.status_counts_stream(flights, f"{out}/table", f"{out}/checkpoint"))
    return streams.latest_snapshot(spark, f"{out}/table")


def stream_latest_flight_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current state of every flight, maintained from the record stream."""
    out = run_dir(spark, "stream_state")
    flights = streams.read_stream(spark, streams.table_glob(data_dir, "flight_records"), S.STORE)
    streams.run(streams.latest_state_stream(flights, f"{out}/table", f"{out}/checkpoint"))
    return state.read_state(spark, f"{out}/table").select(*state.STATE_COLUMNS)


def stream_overdue_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights that the record stream shows without a landing two days after their planned arrival."""
    out = run_dir(spark, "stream_overdue")
    flights = streams.read_stream(spark, streams.table_glob(data_dir, "flight_records"), S.STORE)
    overdue = streams.overdue_stream(flights, f"{out}/table", f"{out}/checkpoint")
    streams.run(overdue)
    return spark.read.schema(streams.OVERDUE).parquet(f"{out}/table")


# --- synthetic data and the daily entry point ----------------------------------------------

def synthesize_flight_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic records for every valid flight day of the store, at the store's mean
    rate per day, drawn from the airport and airline lists."""
    flights = tables.flight_records(spark, data_dir)
    days = flights.select(F.date_format(valid_date(F.col("flight_date")), "yyyy-MM-dd")
                          .alias("flight_date")).filter(F.col("flight_date").isNotNull())
    stats = days.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("flight_date").alias("d")).first()
    rate = max(1, round(stats["n"] / max(stats["d"], 1)))
    return generate.generate_flights(spark, tables.airports(spark, data_dir),
                                     tables.airlines(spark, data_dir), days.distinct(), rate,
                                     store.latest_delivery_day(flights))


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily entry point run for the newest delivery day: ingestion, window
    maintenance, flattening, the five reports and retraining, in one session."""
    flights = tables.flight_records(spark, data_dir)
    return refresh.refresh(spark, tables.api_responses(spark, data_dir), flights,
                           run_dir(spark, "daily_refresh"), store.latest_delivery_day(flights))
