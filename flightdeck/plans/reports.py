"""Report jobs: compute the report tables from the store and write them.

The traffic reports share one airport-traffic aggregate, which is persisted while
the three top-three tables are written and released afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.operators import quality, status, traffic
from flightdeck.sources import files

TRAFFIC_TABLES = ("top_3_busiest_airports_daily", "top_3_busiest_departure_airports_daily",
                  "top_3_busiest_arrival_airports_daily")
STATUS_TABLES = ("flight_status_counts", "flight_status_trend")


def traffic_reports(daily: DataFrame, k: int = 3) -> dict[str, DataFrame]:
    """The three top-``k`` tables from one airport-traffic table with totals."""
    cols = traffic.TRAFFIC_COLUMNS
    return {
        "top_3_busiest_airports_daily":
            traffic.top_k_daily(daily, "total_traffic", k).select(*cols, "total_traffic"),
        "top_3_busiest_departure_airports_daily":
            traffic.top_k_daily(daily, "departure_count", k).select(*cols[:3], "departure_count"),
        "top_3_busiest_arrival_airports_daily":
            traffic.top_k_daily(daily, "arrival_count", k).select(*cols[:3], "arrival_count"),
    }


def status_reports(flights: DataFrame) -> dict[str, DataFrame]:
    """Status counts and the cancelled/delayed trend."""
    return {"flight_status_counts": status.status_counts(flights),
            "flight_status_trend": status.status_trend(flights)}


def _write_all(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    counts = []
    for name, df in tables.items():
        path = f"{out_dir}/{name}"
        files.write_parquet(df, path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def write_traffic_reports(spark: SparkSession, flights: DataFrame, out_dir: str) -> DataFrame:
    """Writes the three top-three tables under the new folder ``out_dir``; returns rows written."""
    daily = traffic.with_total_traffic(traffic.airport_traffic(flights)).persist()
    try:
        return _write_all(spark, traffic_reports(daily), out_dir)
    finally:
        daily.unpersist()


def write_status_reports(spark: SparkSession, flights: DataFrame, out_dir: str) -> DataFrame:
    """Writes the status count and trend tables under the new folder ``out_dir``."""
    return _write_all(spark, status_reports(flights), out_dir)


def quarantine(spark: SparkSession, flights: DataFrame, out_dir: str) -> DataFrame:
    """Checks every record once and writes both outcomes in one pass: rows passing
    every validity rule to ``<out_dir>/table=validated`` and failing rows with their
    rule names to ``<out_dir>/table=quarantine``. Returns rows per failed rule and the
    clean count, read from the written tables."""
    checked = quality.with_failed_rules(flights).withColumn(
        "table", F.when(F.size("failed_rules") == 0, "validated").otherwise("quarantine"))
    checked.write.mode("error").partitionBy("table").parquet(out_dir)
    return quality.rule_counts(spark.read.parquet(out_dir).select("failed_rules"))
