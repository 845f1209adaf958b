"""Keep each order's latest status and work queue current as history rows stream in.

A streaming aggregation keeps, per order, the greatest (timestamp, history_id) row
in the state store (update mode), so a late row with an older time never replaces
a newer one. After every micro-batch the updated orders get their queue from the
fixed order store and shipments and are written to the batch's own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.operators.common import top_per_key
from shopfloor.operators.orders import assign_queue
from shopfloor.streaming.common import batch_sink, read_sink, run_to_end, stream_source

QUEUE_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("status_at", T.TimestampType()), T.StructField("history_id", T.LongType()),
    T.StructField("queue", T.StringType()),
])


def start_order_queue_stream(spark: SparkSession, history_path: str, order_docs: DataFrame,
                             shipments: DataFrame, out_dir: str, checkpoint: str,
                             max_files_per_trigger: int | None = None):
    schema = spark.read.parquet(history_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(stream_source(history_path))
    latest = rows.groupBy("order_id").agg(
        F.max(F.struct("timestamp", "history_id", "status")).alias("l"))
    sink = batch_sink(out_dir)

    def emit(batch: DataFrame, batch_id: int) -> None:
        cur = batch.select("order_id", F.col("l.status").alias("status"),
                           F.col("l.timestamp").alias("status_at"), F.col("l.history_id").alias("history_id"))
        sink(assign_queue(cur, order_docs, shipments), batch_id)

    return (latest.writeStream.outputMode("update").foreachBatch(emit)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_queues(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each order's row from the batch that last updated it (its latest status)."""
    rows = read_sink(spark, out_dir, QUEUE_SCHEMA)
    return top_per_key(rows, ["order_id"], [F.col("status_at").desc(), F.col("history_id").desc()]) \
        .select(*QUEUE_SCHEMA.fieldNames())


def run_order_queues(spark: SparkSession, history_path: str, order_docs: DataFrame, shipments: DataFrame,
                     work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the history with the stored and shipped order ids written once to the
    work folder, so each micro-batch joins small stored tables."""
    order_docs.select("order_id").distinct().write.mode("overwrite").parquet(f"{work_dir}/orders")
    shipments.select("order_id").distinct().write.mode("overwrite").parquet(f"{work_dir}/shipped")
    docs, ships = spark.read.parquet(f"{work_dir}/orders"), spark.read.parquet(f"{work_dir}/shipped")
    run_to_end(start_order_queue_stream(spark, history_path, docs, ships, f"{work_dir}/queues",
                                        f"{work_dir}/checkpoint", max_files_per_trigger))
    return current_queues(spark, f"{work_dir}/queues")
