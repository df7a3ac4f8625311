"""Structured Streaming jobs over arriving files of API responses or flight records.

Sources are file streams over a folder (or glob) where new Parquet files land; each
job keeps its progress in a checkpoint under the shared folder, so a stopped job
resumes where it left off. Sinks are exactly-once: the file sink commits its files
through its own log, and ``foreachBatch`` writers number their output by micro-batch, of
which readers take one finished folder each, so a batch replayed after a failure adds
nothing. ``available_now=True`` processes everything present and stops, which
suits a daily run; without it the job keeps running.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightdeck.functions.dates import iso_timestamp
from flightdeck.model.features import iso_timestamp_sql
from flightdeck.operators import state, store, traffic
from flightdeck.session import committed_folders, write_committed
from flightdeck.sources import envelopes


def table_glob(data_dir: str, name: str) -> str:
    """A stream source path matching exactly the Parquet table ``name`` of ``data_dir``
    (file stream sources read folders or globs, not single files)."""
    return f"{data_dir}/{name}.{{parquet}}"


def read_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def ingest_stream(responses: DataFrame, store_path: str, quarantine_path: str,
                  checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Streams stored API responses into the nested landing store (records keyed by
    response and position, in one folder per flight date) and invalid bodies with their
    reason into a quarantine; both through the exactly-once file sink."""
    rows = envelopes.unpack_records(responses)
    q1 = _start(store.by_day(rows).writeStream.format("parquet").option("path", store_path)
                .partitionBy("day").outputMode("append"), f"{checkpoint}/store", available_now)
    bad = envelopes.invalid_responses(responses)
    q2 = _start(bad.writeStream.format("parquet").option("path", quarantine_path)
                .outputMode("append"), f"{checkpoint}/quarantine", available_now)
    return [q1, q2]


def _snapshot_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_committed(batch, f"{path}/batch={batch_id:012d}-{uuid.uuid4().hex}")
    return write


def latest_snapshot(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The newest committed snapshot written by a snapshot stream."""
    names = committed_folders(spark, path, "batch=")
    if not names:
        raise FileNotFoundError(f"no committed snapshot under {path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{path}/{names[-1]}")


def airport_traffic_stream(flights: DataFrame, out_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keeps per-(flight date, airport) departure and arrival counts current. Each
    micro-batch writes the complete table as a new snapshot; state is one row per
    airport-day, so it grows with days times airports, not with flights."""
    counts = (traffic.legs(flights).groupBy("date", "airport_code")
              .agg(F.min("airport_name").alias("airport_name"),
                   F.sum("is_departure").cast("long").alias("departure_count"),
                   F.sum(1 - F.col("is_departure")).cast("long").alias("arrival_count")))
    return _start(counts.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(out_path)),
                  checkpoint, available_now)


def status_counts_stream(flights: DataFrame, out_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keeps flight status counts current, as complete snapshots per micro-batch."""
    counts = flights.groupBy("flight_status").agg(F.count(F.lit(1)).alias("count"))
    return _start(counts.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(out_path)),
                  checkpoint, available_now)


def latest_state_stream(flights: DataFrame, state_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Maintains the current state of every flight: each micro-batch is merged into the
    state table at ``state_path`` under its own number. The stream itself keeps no state;
    read the table with :func:`flightdeck.operators.state.read_state`."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        state.merge_delivery(batch.sparkSession, state_path, batch, batch_id)

    return _start(flights.writeStream.foreachBatch(merge), checkpoint, available_now)


#: Hours after the planned arrival by which the feed has reported a landing.
OVERDUE_HOURS = 48
OVERDUE = "flight_iata string, arrival_iata string, arrival_scheduled string, overdue_since timestamp, last_status string"
_FLIGHT = ["flight_iata", "arrival_iata", "arrival_scheduled"]


def overdue_flights(flights: DataFrame, hours: int = OVERDUE_HOURS) -> DataFrame:
    """Flights that were delivered, but not as landed or cancelled, by ``hours`` after their planned
    arrival: the flight, that deadline (``overdue_since``) and its last status before it.

    Each flight is a session that lasts from its first row to its deadline, and ends once a row is
    delivered after it. What comes later changes nothing. Rows must arrive in the order of
    ``ingested_at``.
    """
    planned = F.unix_seconds(iso_timestamp(F.col("arrival.scheduled")))
    status = F.lower(F.btrim("flight_status", F.lit(" \t\r\n\f\x0b")))
    # The watermark counts every row.
    rows = flights.withWatermark("ingested_at", "0 seconds").select(
        F.col("flight.iata").alias("flight_iata"), F.col("arrival.iata").alias("arrival_iata"),
        F.col("arrival.scheduled").alias("arrival_scheduled"), "ingested_at", "batch_id", "flight_status",
        F.coalesce(status.isin("landed", "cancelled"), F.lit(False)).alias("closed"),
        F.timestamp_seconds(planned + hours * 3600).alias("overdue_since"))
    # A session ends a microsecond after the deadline, so a row delivered at the deadline is in it.
    left = F.unix_micros("overdue_since") - F.unix_micros("ingested_at") + 1
    session = F.session_window("ingested_at", F.make_interval(secs=(left / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")))
    last = F.max(F.struct("ingested_at", "batch_id", F.col("flight_status").isNotNull(), "flight_status"))
    found = rows.where(F.col("ingested_at") <= F.col("overdue_since")).groupBy(*_FLIGHT, "overdue_since", session).agg(
        F.bool_or("closed").alias("closed"), last["flight_status"].alias("last_status"))
    return found.where("not closed").select(*_FLIGHT, "overdue_since", "last_status")


def overdue_stream(flights: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Adds each overdue flight to the table at ``out_path`` once, also over restarts."""
    return _start(overdue_flights(flights).writeStream.format("parquet").option("path", out_path).outputMode("append"),
                  checkpoint, available_now)


def run(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Waits for available-now queries to finish, raising on failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


# Reference SQL (DuckDB).
STREAM_OVERDUE_FLIGHTS_SQL = f"""
WITH f AS (
  SELECT flight.iata AS flight_iata, arrival.iata AS arrival_iata, arrival.scheduled AS arrival_scheduled, flight_status,
         ingested_at, batch_id, {iso_timestamp_sql("arrival.scheduled")} + INTERVAL {OVERDUE_HOURS} HOUR AS overdue_since
  FROM flight_records
)
SELECT flight_iata, arrival_iata, arrival_scheduled, overdue_since,
       arg_max(struct_pack(s := flight_status), (ingested_at, batch_id, flight_status IS NOT NULL, coalesce(flight_status, ''))).s AS last_status
FROM f WHERE ingested_at <= overdue_since
GROUP BY ALL
HAVING NOT bool_or(coalesce(lower(trim(flight_status)) IN ('landed', 'cancelled'), false))
   AND overdue_since < (SELECT max(ingested_at) FROM f)
"""
