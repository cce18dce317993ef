"""Run log of the nightly load.

Every stage of every batch appends a ``Running`` event when it starts and a
``Success`` or ``Failed`` event when it ends, with the rows it wrote, the error
text and the folders it wrote. The log is an append-only Parquet table; the
latest event per (batch, stage) is its current state, and the latest
successful event of a stage names the published tables.
"""

from __future__ import annotations

import datetime as dt
import json
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.store import Warehouse

# What the IDs of batches that run all stages begin with.
NIGHTLY = "nightly-"

LOG_SCHEMA = (
    "log_id bigint, batch_id string, package_name string, start_time timestamp_ntz, end_time timestamp_ntz, "
    "rows_processed bigint, status string, error_message string, outputs string, note string"
)


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def append_event(spark: SparkSession, wh: Warehouse, batch_id: str, stage: str, status: str,
                 start_time: dt.datetime, end_time: dt.datetime | None = None, rows: int | None = None,
                 error: str | None = None, outputs: dict | None = None, note: str | None = None) -> None:
    row = (time.time_ns(), batch_id, stage, start_time, end_time, rows, status, error,
           json.dumps(outputs, sort_keys=True) if outputs is not None else None, note)
    spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(wh.log_path("etl_log"))


def read_events(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """All events; none if no log was written yet. Any other trouble with the log is an error."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(wh.log_path("etl_log"))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def run_log(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """One row per (batch, stage): first start, latest end, rows, status and error."""
    e = read_events(spark, wh)
    return e.groupBy("batch_id", "package_name").agg(
        F.min("start_time").alias("start_time"),
        F.max_by("end_time", "log_id").alias("end_time"),
        F.max_by("rows_processed", "log_id").alias("rows_processed"),
        F.max_by("status", "log_id").alias("status"),
        F.max_by("error_message", "log_id").alias("error_message"),
        F.max_by("note", "log_id").alias("note"),
    )


def latest_successes(spark: SparkSession, wh: Warehouse) -> dict[str, dict]:
    """Per stage: outputs and batch of its latest successful run (one small read of the log)."""
    e = read_events(spark, wh).where(F.col("status") == "Success")
    rows = e.groupBy("package_name").agg(
        F.max_by(F.struct("batch_id", "outputs", "note"), "log_id").alias("last")).collect()
    return {r["package_name"]: {"batch_id": r["last"]["batch_id"], "outputs": json.loads(r["last"]["outputs"] or "{}"),
                                "note": r["last"]["note"]} for r in rows}


def latest_success(spark: SparkSession, wh: Warehouse, stage: str) -> dict | None:
    """Outputs and batch of the stage's latest successful run, or None."""
    return latest_successes(spark, wh).get(stage)


def stage_states(spark: SparkSession, wh: Warehouse, batch_id: str) -> dict[str, str]:
    """Current status of each stage of one batch."""
    rows = run_log(spark, wh).where(F.col("batch_id") == batch_id).select("package_name", "status").collect()
    return {r[0]: r[1] for r in rows}


def stage_outputs(spark: SparkSession, wh: Warehouse, batch_id: str) -> dict[str, dict]:
    """What each stage of one batch that succeeded has written."""
    done = read_events(spark, wh).where((F.col("batch_id") == batch_id) & (F.col("status") == "Success"))
    return {r["package_name"]: json.loads(r["outputs"]) for r in done.orderBy("log_id").collect()}


def last_nightly_batch(spark: SparkSession, wh: Warehouse) -> str | None:
    """The latest batch that was started as a run of all stages."""
    nightly = read_events(spark, wh).where(F.col("batch_id").startswith(NIGHTLY))
    return nightly.agg(F.max_by("batch_id", "log_id")).first()[0]
