"""Relational sink and source for the report tables, over JDBC.

Reads can be split over a numeric column so several executors fetch ranges in
parallel; writes go out from every partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MODES = ("overwrite", "append", "ignore", "error")


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict[str, str] | None = None) -> None:
    """Writes ``df`` to ``table``: overwrite (default) replaces it, append adds rows,
    ignore leaves an existing table alone, error fails when it exists."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Reads a whole table, optionally split into ranges of ``partition_column``."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)
