"""Intermediate tables in shared storage, and connected components over them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` as a Parquet table in ``folder``: computed once and safe from lost executors."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_once(df: DataFrame, folder: str, name: str) -> DataFrame:
    """As ``written``, and the shuffle files of ``df`` go as soon as the table is there, instead of
    when the driver next collects garbage."""
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting, "false")
    conf.set(setting, "true")
    try:
        return written(df, folder, name)
    finally:
        conf.set(setting, before)


def removed(df: DataFrame, folder: str, name: str) -> None:
    """Deletes a table that ``written`` made in this run and no later step reads."""
    spark = df.sparkSession.sparkContext
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """(node, component) of every node of the undirected ``links`` (a, b); the component is its
    smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours are linked to its
    smallest neighbour, then its smaller ones are. Both only need the minimum per node, which
    Spark combines before the shuffle, so a node with very many links is no burden. The number
    of passes grows with the logarithm of the component's size.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    state, step = None, 0
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .distinct())
        large = written(large, folder, f"links_{step}_large")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
                 .select("x.*").where("a != b").distinct())
        pairs = written(small, folder, f"links_{step}_small")
        seen = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state, step = seen, step + 1
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
