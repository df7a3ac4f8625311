"""Flat-file sinks and sources: Parquet, CSV with a header, and reading either one.

CSV is always read with the declared schema: inference would turn ``007`` into 7
and depends on the file. Nested columns cannot go to CSV, so they are written as
JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options shared by writer and reader. Text keeps its surrounding spaces (the
# writer trims by default), instants keep microseconds and an offset, quotes are
# escaped by doubling, and quoted fields may span lines.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "escape": '"',
    "multiLine": "true",
}

#: Rows of a CSV file.
CSV_FILE_ROWS = 250_000


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                  mode: str = "error") -> None:
    """Writes Parquet, optionally partitioned. By default a table already there is an error."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def csv_ready(df: DataFrame) -> DataFrame:
    """Nested and array columns as JSON text, so that CSV can hold them."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            cols.append(F.to_json(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "error") -> None:
    """Writes CSV with a header, in files of at most ``CSV_FILE_ROWS`` rows: fields may hold line
    breaks, so a reader takes each file whole. One file only on request: it funnels every
    row through one task."""
    out = csv_ready(df)
    if single_file:
        out = out.coalesce(1)
    rows = 0 if single_file else CSV_FILE_ROWS  # 0 is no limit
    out.write.mode(mode).option("maxRecordsPerFile", rows).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads CSV with a header and the declared schema."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def _has_files(spark: SparkSession, path: str, suffix: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return False
    files = fs.listFiles(p, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if name.endswith(suffix) and not name.startswith(("_", ".")):
            return True
    return False


def read_parquet_or_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path`` from its Parquet files, or from its CSV copy when there are
    no Parquet files. A path holding neither is an error, not an empty table."""
    if _has_files(spark, path, ".parquet"):
        # A CSV copy may lie in the same folder.
        return spark.read.option("pathGlobFilter", "*.parquet").schema(schema).parquet(path)
    if _has_files(spark, path, ".csv"):
        return read_csv(spark, path, schema)
    raise FileNotFoundError(f"no Parquet or CSV files under {path}")
