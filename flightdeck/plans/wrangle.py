"""Wrangling job: nested store -> flat Parquet table plus a CSV copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck import schema as S
from flightdeck.operators import flatten
from flightdeck.sources import files


def wrangle(spark: SparkSession, nested: DataFrame, parquet_path: str,
            csv_path: str | None = None) -> DataFrame:
    """Flattens the nested records, writes the flat Parquet table and, when asked, a
    CSV copy made from the Parquet just written (so the nested input is read once).
    Returns the rows written per format (both hold the same rows). Errors propagate
    and fail the run."""
    flat = flatten.flatten_structs(nested.select(*S.STORE_COLUMNS))
    files.write_parquet(flat, parquet_path)
    written = spark.read.schema(S.FLAT).parquet(parquet_path)
    out = [("parquet", parquet_path, written.count())]
    if csv_path:
        files.write_csv(written, csv_path)
        out.append(("csv", csv_path, out[0][2]))
    return spark.createDataFrame(out, "format string, path string, row_count bigint")
