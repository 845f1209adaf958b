"""Classify packing-station events as they stream in.

Events land by chunk of ``seq``. For each order and chunk the stream saves the state in which
the packing session enters it and what the chunk does to a session. A micro-batch sums up only
the chunks that it touches, follows the saved rows of its orders, and replays those chunks and
any later ones that a late event makes a session enter in another state. So files may arrive
in any order and more than once, sessions survive restarts, and an order's old events are not
read again. An event's latest replay counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.operators import fulfilment as ful
from shopfloor.operators.common import top_per_key
from shopfloor.streaming.common import batch_sink, read_sink, run_to_end, stream_source

RESULT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("order_id", T.StringType()),
    T.StructField("action", T.StringType()), T.StructField("result", T.StringType()),
])
CHUNK = ["order_id", "chunk"]
PASSAGE = "order_id string, chunk long, full long, closed long, gained long, exits array<long>, ends array<long>, entry long"


def changed_chunks(touched: DataFrame, saved: DataFrame) -> DataFrame:
    """The chunks to replay, with their entry states: the ``touched`` ones (new summaries) and
    those of the ``saved`` ones that sessions now enter in another state."""
    saved = saved.join(touched.select("order_id").distinct(), "order_id", "left_semi") \
        .join(touched.select(CHUNK), CHUNK, "left_anti").withColumnRenamed("entry", "entered")
    passages = touched.withColumn("entered", F.lit(None).cast("long")).unionByName(saved)
    return passages.join(ful.entry_states(passages), CHUNK) \
        .filter("entered is null or entry != entered").drop("entered")


def start_scan_stream(spark: SparkSession, scans_path: str, requirements: DataFrame, out_dir: str,
                      checkpoint: str, max_files_per_trigger: int | None = None,
                      chunk_span: int = ful.DEFAULT_CHUNK_SPAN):
    """``chunk_span`` must stay the same for all runs over one ``out_dir``."""
    schema = spark.read.parquet(scans_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    land, save, classify = (batch_sink(f"{out_dir}/{name}") for name in ("events", "sessions", "results"))
    chunk = F.floor(F.col("seq") / F.lit(chunk_span)).cast("long")

    def replay(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        land(batch.withColumn("chunk", chunk), batch_id, "chunk")
        landed = read_sink(session, f"{out_dir}/events", T.StructType([*schema, T.StructField("chunk", T.LongType())]))
        arrived = landed.filter(F.col("batch_id") == batch_id)

        def events_of(chunks: DataFrame) -> DataFrame:
            events = landed.join(chunks.select(CHUNK).distinct(), CHUNK, "left_semi").dropDuplicates(["seq"])
            return ful.coded_events(events, requirements, chunk_span).filter("has_wo")

        # What a stopped attempt at this batch saved doesn't count.
        saved = read_sink(session, f"{out_dir}/sessions", PASSAGE)
        if "batch_id" in saved.columns:
            saved = top_per_key(saved.filter(F.col("batch_id") < batch_id), CHUNK, [F.col("batch_id").desc()]).drop("batch_id")
        save(changed_chunks(ful.chunk_passages(events_of(arrived)), saved), batch_id)
        changed = session.read.schema(PASSAGE).parquet(f"{out_dir}/sessions/batch_id={batch_id}")
        idle = ful.without_work_order(ful.coded_events(arrived.dropDuplicates(["seq"]), requirements, chunk_span))
        classify(ful.replay_chunks(events_of(changed), changed).unionByName(idle)
                 .select(*RESULT_SCHEMA.fieldNames()), batch_id)

    return (reader.parquet(stream_source(scans_path)).writeStream.foreachBatch(replay)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_results(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = read_sink(spark, f"{out_dir}/results", RESULT_SCHEMA)
    if "batch_id" in rows.columns:
        rows = top_per_key(rows, ["seq"], [F.col("batch_id").desc()])
    return rows.select(*RESULT_SCHEMA.fieldNames())


def run_scan_stream(spark: SparkSession, scans_path: str, requirements: DataFrame, work_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the scans with the work orders written once to the work folder, so every
    micro-batch joins a stored table instead of recomputing it."""
    requirements.write.mode("overwrite").parquet(f"{work_dir}/work_orders")
    fixed = spark.read.parquet(f"{work_dir}/work_orders")
    run_to_end(start_scan_stream(spark, scans_path, fixed, f"{work_dir}/results",
                                 f"{work_dir}/checkpoint", max_files_per_trigger))
    return stream_results(spark, f"{work_dir}/results")
