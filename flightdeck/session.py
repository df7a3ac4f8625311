"""Session helpers: building a session for the command line and locating shared storage.

Jobs that write tables or cut lineage need a folder every executor can reach. On a
cluster that folder is the one named by ``spark.checkpoint.dir``; it is read from the
session and never replaced. Only a local-mode session without that setting (a laptop
or a test) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Marks a folder whose write has finished; readers of Parquet ignore names with an underscore.
COMMITTED = "_committed"


def build_session(app_name: str = "flightdeck", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and timestamps shown in UTC."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the session
    runs in local mode, a new temporary folder is made and registered as the
    checkpoint folder. A cluster session without the setting is an error: a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="flightdeck-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a Parquet table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def _hadoop_path(spark: SparkSession, path: str):
    """``path`` and its file system, as Hadoop objects."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_committed(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Writes ``df`` as a new Parquet folder and then marks it as complete.

    The marker is the library's own: Spark's ``_SUCCESS`` file can be switched off, and
    finished tables would then look unfinished.
    """
    df.write.mode("error").partitionBy(*partition_by).parquet(path)
    marker, fs = _hadoop_path(df.sparkSession, f"{path}/{COMMITTED}")
    fs.create(marker, True).close()


def saved(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to the new folder ``path`` and read back: computed once, and safe from lost
    executors."""
    write_committed(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def committed_folders(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the sub-folders of ``path`` (starting with ``prefix``) that
    :func:`write_committed` finished, in name order. A folder left by a failed or running
    write is skipped."""
    markers, fs = _hadoop_path(spark, f"{path}/{prefix}*/{COMMITTED}")
    return sorted(status.getPath().getParent().getName() for status in fs.globStatus(markers) or [])
