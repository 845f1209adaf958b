"""Land message threads as they arrive.

Each micro-batch flattens its thread pages into message copies and keeps, within
the batch, the earliest copy of each message; the batch is written to its own
folder (replays rewrite it). Reading the store keeps the earliest copy per message
over all batches, so the result equals landing the whole table at once whatever
the batch boundaries. Customers and conversations are derived from the stored
messages (first seen wins). Progress is committed by the checkpoint only after the
batch is written, so a restart resumes from the last stored batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.operators import support as sup
from shopfloor.streaming.common import batch_sink, read_sink, run_to_end, stream_source


def _copies_schema(threads_schema: T.StructType) -> T.StructType:
    msg = threads_schema["messages"].dataType.elementType
    return T.StructType([
        T.StructField("thread_id", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
        T.StructField("pos", T.IntegerType()), T.StructField("m", msg),
        T.StructField("message_id", T.StringType()),
        T.StructField("topic_value", T.StringType()), T.StructField("order_id", T.StringType()),
    ])


def start_message_stream(spark: SparkSession, threads_path: str, store_dir: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start landing ``threads_path`` into ``store_dir``; returns the StreamingQuery."""
    schema = spark.read.parquet(threads_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_source(threads_path))
    sink = batch_sink(f"{store_dir}/copies")

    def land(batch: DataFrame, batch_id: int) -> None:
        copies = sup.message_copies(batch.withColumn(
            "topic_value", F.col("topic.value")).withColumn(
            "first_order", F.try_element_at("entities", F.lit(1))["id"]), ("topic_value", "first_order"))
        copies = copies.select("thread_id", "fetched_at", F.col("pos").cast("int").alias("pos"), "m",
                               "message_id", "topic_value", F.col("first_order").alias("order_id"))
        sink(sup.earliest_copies(copies), batch_id)

    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_copies(spark: SparkSession, store_dir: str, threads_schema: T.StructType) -> DataFrame:
    return read_sink(spark, f"{store_dir}/copies", _copies_schema(threads_schema))


def stored_messages(spark: SparkSession, store_dir: str, threads_schema: T.StructType) -> DataFrame:
    """Messages table over all landed batches (earliest copy per message)."""
    return sup.messages_from_copies(stored_copies(spark, store_dir, threads_schema))


def stored_headers(spark: SparkSession, store_dir: str, threads_schema: T.StructType) -> DataFrame:
    """Per thread, the order and subject of its earliest-fetched landing."""
    c = stored_copies(spark, store_dir, threads_schema)
    first = c.groupBy("thread_id").agg(F.min_by(F.struct("order_id", "topic_value"), "fetched_at").alias("h"))
    return first.select("thread_id", F.col("h.order_id").alias("order_id"),
                        F.col("h.topic_value").alias("subject"))


def stored_customers(spark: SparkSession, store_dir: str, threads_schema: T.StructType) -> DataFrame:
    return sup.customers(stored_messages(spark, store_dir, threads_schema))


def stored_conversations(spark: SparkSession, store_dir: str, threads_schema: T.StructType) -> DataFrame:
    msgs = stored_messages(spark, store_dir, threads_schema)
    conv = sup.conversations(msgs, stored_headers(spark, store_dir, threads_schema))
    return conv.join(sup.conversation_state(msgs), "thread_id")


def land_threads(spark: SparkSession, threads_path: str, work_dir: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the landing stream to the end of its input and return the messages table."""
    schema = spark.read.parquet(threads_path).schema
    run_to_end(start_message_stream(spark, threads_path, f"{work_dir}/store", f"{work_dir}/checkpoint",
                                    max_files_per_trigger))
    return sup.message_columns(stored_messages(spark, f"{work_dir}/store", schema))
