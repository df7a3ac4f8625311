"""The daily refresh: one Spark application doing the whole day's work.

1. Ingest: valid stored API responses are unpacked into the landing table, invalid
   ones quarantined.
2. Store: an empty store is backfilled with the window's days; otherwise the deliveries so
   far add the days that the store lacks, and expired days are dropped.
3. Flatten the live store to the flat Parquet table.
4. Write the five report tables from the live store. Each step reads the columns it needs from the
   store's files: whole records take many times as much room in a cache.
5. Retrain the delay model and save it with its feature preparation.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from flightdeck.operators import store
from flightdeck.plans import delay_model, ingest, reports, wrangle


def refresh(spark: SparkSession, responses: DataFrame, feed: DataFrame, work_dir: str,
            as_of: dt.date, days: int = store.WINDOW_DAYS, lag: int = store.LAG_DAYS,
            train_model: bool = True) -> DataFrame:
    """Runs the day's steps under ``work_dir`` and returns one row per step with the
    table it wrote and its row count. The landing table and the store carry over from day to
    day; the flat table, reports and model of each run go to a new folder
    ``runs/<as_of>-<id>``, so earlier ones stay readable."""
    steps: list[tuple[str, str, int]] = []
    landed = ingest.land_envelopes(responses, f"{work_dir}/landing", f"{work_dir}/quarantine")
    # Records from the web API join the day's deliveries.
    feed = feed.unionByName(ingest.responses_to_store_rows(landed).select(*feed.columns))
    steps.append(("ingest", "landing", landed.count()))
    root, out = f"{work_dir}/store", f"{work_dir}/runs/{as_of}-{uuid.uuid4().hex[:12]}"
    store.daily_update(spark, root, feed, as_of, days, lag)
    live = store.read_store(spark, root)
    steps.append(("store", "store", live.count()))
    flat = wrangle.wrangle(spark, live, f"{out}/flat")
    steps.append(("flatten", "flat", flat.first()["row_count"]))
    for table, n in reports.write_traffic_reports(spark, live, f"{out}/reports").collect():
        steps.append(("report", table, n))
    for table, n in reports.write_status_reports(spark, live, f"{out}/reports").collect():
        steps.append(("report", table, n))
    if train_model:
        quality = delay_model.delay_model_training(live, f"{out}/model")
        steps.append(("model", "delay_model", quality.first()["test_rows"]))
    return spark.createDataFrame(steps, "step string, table_name string, row_count bigint")
