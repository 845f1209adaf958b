"""Fire auto-replies as conversations wait after the last customer message.

A customer message that nothing followed for the delay gets a reply. The first such message
gets the first template; the second template follows as soon as the conversation holds two
customer messages, so never more than two replies. A reply that has fired stays.

Messages are landed as they stream in. A micro-batch plans anew only the conversations that it
touches, over all their landed messages, late ones included, and saves the times at which
replies will be due. As the newest message seen moves the clock on, saved replies whose time
has come fire too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.operators import support as sup
from shopfloor.streaming.common import batch_sink, read_sink, run_to_end, stream_source

REPLY_SCHEMA = T.StructType([
    T.StructField("thread_id", T.StringType()), T.StructField("template", T.IntegerType()),
    T.StructField("customer_messages", T.IntegerType()), T.StructField("auto_replies", T.IntegerType()),
    T.StructField("last_customer_at", T.TimestampType()), T.StructField("reply_at", T.TimestampType()),
])
PLAN_SCHEMA = T.StructType([*REPLY_SCHEMA, T.StructField("seen_at", T.TimestampType())])
MESSAGE_SCHEMA = "thread_id string, message_id string, sender_type string, sent_at timestamp"


def planned_replies(messages: DataFrame, delay: dt.timedelta = sup.REPLY_DELAY) -> DataFrame:
    """The replies each conversation gets, at most one a template, if no message follows."""
    messages = messages.select("thread_id", "message_id", "sender_type", "sent_at") \
        .dropDuplicates(["thread_id", "message_id"])
    order = Window.partitionBy("thread_id").orderBy("sent_at", "message_id")
    reply_at = F.col("sent_at") + F.lit(delay)
    waiting = messages.select(
        "thread_id", "sent_at", (F.col("sender_type") == sup.CUSTOMER).alias("is_customer"),
        F.count_if(F.col("sender_type") == sup.CUSTOMER).over(order).cast("int").alias("customer_messages"),
        F.lead("sent_at").over(order).alias("next_at"), reply_at.alias("reply_at")) \
        .filter(F.col("is_customer") & (F.col("next_at").isNull() | (F.col("next_at") > F.col("reply_at"))))

    reply = F.struct("reply_at", "customer_messages", F.col("sent_at").alias("last_customer_at"))
    firsts = waiting.groupBy("thread_id").agg(
        F.min(reply).alias("first"), F.min(F.when(F.col("customer_messages") >= 2, reply)).alias("second"))
    return firsts.select("thread_id", F.posexplode(F.array("first", "second")).alias("auto_replies", "m")) \
        .filter("m is not null").select(
            "thread_id", (F.col("auto_replies") + 1).alias("template"), "m.customer_messages", "auto_replies",
            "m.last_customer_at", "m.reply_at")


def replies_due(messages: DataFrame, delay: dt.timedelta = sup.REPLY_DELAY) -> DataFrame:
    """Replies due by the time of the newest of ``messages``, each counted once."""
    newest = messages.agg(F.max("sent_at").alias("newest"))
    return planned_replies(messages, delay).join(F.broadcast(newest), F.col("reply_at") <= F.col("newest")).drop("newest")


def due_now(plans: DataFrame, batch_id: int) -> DataFrame:
    """Of the saved ``plans``, the replies whose time has come with the given batch: those it
    planned itself, and older ones that the clock has passed since, unless their conversation
    was planned anew."""
    plans = plans.filter(F.col("batch_id") <= batch_id)
    seen = F.unix_micros("seen_at")
    before, now = (F.timestamp_micros(F.lit(at).cast("long"))
                   for at in plans.agg(F.max(F.when(F.col("batch_id") < batch_id, seen)), F.max(seen)).first())
    due = plans.filter((F.col("reply_at") <= now) & ((F.col("batch_id") == batch_id) | (F.col("reply_at") > before)))
    latest = plans.join(due.select("thread_id").distinct(), "thread_id", "left_semi") \
        .groupBy("thread_id").agg(F.max("batch_id").alias("batch_id"))
    return due.join(latest, ["thread_id", "batch_id"]).select(*REPLY_SCHEMA.fieldNames())


def start_auto_reply_stream(spark: SparkSession, threads_path: str, out_dir: str, checkpoint: str,
                            delay: dt.timedelta = sup.REPLY_DELAY,
                            max_files_per_trigger: int | None = None):
    schema = spark.read.parquet(threads_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    copies = sup.message_copies(reader.parquet(stream_source(threads_path)))
    sender = F.col("m.from")
    msgs = copies.filter(sender["id"].isNotNull() & (sender["id"] != "")).select(
        "thread_id", "message_id",
        F.coalesce(F.lower(sender["type"]), F.lit(sup.CUSTOMER)).alias("sender_type"),
        F.col("m.date_created").try_cast("timestamp").alias("sent_at"))
    msgs = msgs.filter(F.col("sent_at").isNotNull())
    land, save, fire = (batch_sink(f"{out_dir}/{name}") for name in ("messages", "plans", "fired"))

    def reply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        land(batch, batch_id)
        landed = read_sink(session, f"{out_dir}/messages", MESSAGE_SCHEMA)
        touched = landed.filter(F.col("batch_id") == batch_id).groupBy("thread_id").agg(F.max("sent_at").alias("seen_at"))
        # A conversation without replies to come gets a row too, which replaces its older plans.
        planned = touched.join(planned_replies(landed.join(touched, "thread_id", "left_semi"), delay), "thread_id", "left")
        save(planned.select(*PLAN_SCHEMA.fieldNames()), batch_id)
        due = due_now(read_sink(session, f"{out_dir}/plans", PLAN_SCHEMA), batch_id)
        fired = read_sink(session, f"{out_dir}/fired", REPLY_SCHEMA)
        if "batch_id" in fired.columns:  # a batch that runs again fires its own replies again
            due = due.join(fired.filter(F.col("batch_id") < batch_id), ["thread_id", "template"], "left_anti")
        fire(due, batch_id)

    return (msgs.writeStream.foreachBatch(reply)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def run_auto_reply_stream(spark: SparkSession, threads_path: str, work_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    run_to_end(start_auto_reply_stream(spark, threads_path, f"{work_dir}/replies", f"{work_dir}/checkpoint",
                                       max_files_per_trigger=max_files_per_trigger))
    return read_sink(spark, f"{work_dir}/replies/fired", REPLY_SCHEMA).select(*REPLY_SCHEMA.fieldNames())
