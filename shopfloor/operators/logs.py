"""Rows for the append-only logs: status history and process failures (dead letters).

New ids continue after the largest stored id without gaps; rows are numbered in ranges, never
in one task.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.common import dense_index

HISTORY_COLUMNS = ("history_id", "order_id", "status", "notes", "timestamp")
FAILURE_COLUMNS = ("failure_id", "related_id", "process_name", "details", "payload", "timestamp")


def next_id(existing: DataFrame, id_col: str) -> int:
    """One more than the largest id already stored (1 for an empty log)."""
    return (existing.agg(F.max(id_col)).first()[0] or 0) + 1


def history_rows(events: DataFrame, existing_history: DataFrame) -> DataFrame:
    """Status history rows from ``order_id``, ``status``, ``notes``, ``timestamp`` columns, with
    ids that follow the stored ones in order of time."""
    rows = events.select("order_id", "status", F.col("notes").cast("string").alias("notes"),
                         F.col("timestamp").cast("timestamp").alias("timestamp"))
    return dense_index(rows, ["timestamp", "order_id", "status"], "history_id", next_id(existing_history, "history_id")) \
        .select(*HISTORY_COLUMNS)


def failure_rows(events: DataFrame, existing_failures: DataFrame | None = None) -> DataFrame:
    """Dead-letter rows from ``related_id``, ``process_name``, ``details``, ``payload``,
    ``timestamp``; a structured payload becomes JSON text. Ids follow the stored ones."""
    payload = F.col("payload")
    if events.schema["payload"].dataType.simpleString() != "string":
        payload = F.to_json(payload)
    rows = events.select("related_id", "process_name", F.col("details").cast("string").alias("details"),
                         payload.alias("payload"), F.col("timestamp").cast("timestamp").alias("timestamp"))
    start = 1 if existing_failures is None else next_id(existing_failures, "failure_id")
    return dense_index(rows, ["timestamp", "related_id", "process_name"], "failure_id", start).select(*FAILURE_COLUMNS)


def stored_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been stored there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def append_failures(events: DataFrame, path: str,
                    same: tuple[str, ...] = ("related_id", "process_name", "timestamp")) -> None:
    """Append dead letters to the log at ``path``, numbered after the stored ones. One that
    equals a stored one in the columns ``same`` is left out."""
    stored = stored_rows(events.sparkSession, path)
    if stored is not None:
        events = events.join(stored.select(*same), list(same), "left_anti")
    failure_rows(events, stored).write.mode("append").parquet(path)


def new_events_only(events: DataFrame, history: DataFrame) -> DataFrame:
    """Drop events already recorded (same order, status and time), so reruns append nothing."""
    return events.join(history.select("order_id", "status", "timestamp"),
                       ["order_id", "status", "timestamp"], "left_anti")


def materialize(df: DataFrame, runs_dir: str) -> DataFrame:
    """Write a run's decisions once and read them back.

    Later appends to the logs the decisions came from cannot change them, and the
    lineage is cut before anything is appended.
    """
    path = f"{runs_dir.rstrip('/')}/run=r{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def begin_run(decisions: DataFrame, runs_dir: str, key: str) -> DataFrame:
    """Store a run's decisions before any of its other writes, and return them.

    Decisions of earlier runs that stopped before ``finish_runs`` join in and come first:
    what they decided for a ``key`` stands, so a rerun completes their writes.
    """
    spark = decisions.sparkSession
    left = _unfinished(spark, runs_dir)
    if left is not None:
        left = left.dropDuplicates([key]).select(*decisions.columns)
        decisions = decisions.join(left.select(key), key, "left_anti").select(*decisions.columns).unionByName(left)
    return materialize(decisions, runs_dir)


def _unfinished(spark: SparkSession, runs_dir: str) -> DataFrame | None:
    runs, finished = stored_rows(spark, runs_dir), stored_rows(spark, f"{runs_dir}_finished")
    return runs if runs is None or finished is None else runs.join(finished, "run", "left_anti")


def finish_runs(spark: SparkSession, runs_dir: str) -> None:
    """Mark all stored runs as finished, once everything they decided is written."""
    _unfinished(spark, runs_dir).select("run").distinct().write.mode("append").parquet(f"{runs_dir}_finished")
