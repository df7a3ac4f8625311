"""Readers of the stored tables: the nested flight store, API responses, requests and lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck import schema as S
from flightdeck.session import table_path


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Scan a Parquet table, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested flight store: one delivered flight record per row."""
    return read_parquet(spark, table_path(data_dir, "flight_records"), S.STORE)


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored answers of the feed's web API, one JSON body per row."""
    return read_parquet(spark, table_path(data_dir, "api_responses"), S.API_RESPONSE)


def prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests sent to the delay predictor."""
    return read_parquet(spark, table_path(data_dir, "prediction_requests"), S.PREDICTION_REQUEST)


def request_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned arrival times of the flights behind prediction requests."""
    return read_parquet(spark, table_path(data_dir, "request_schedules"), S.REQUEST_SCHEDULE)


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference list of airports."""
    return read_parquet(spark, table_path(data_dir, "airports"), S.AIRPORTS)


def airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference list of airlines."""
    return read_parquet(spark, table_path(data_dir, "airlines"), S.AIRLINES)


def airport_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport names as station staff typed them, one row per mention."""
    return read_parquet(spark, table_path(data_dir, "airport_mentions"), S.AIRPORT_MENTION)
