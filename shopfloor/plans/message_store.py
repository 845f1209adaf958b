"""The stored customer-service tables: messages, customers, conversations and outbox.

All of them are only ever added to. A run writes its rows to new folders and then adds its rows
to ``runs``, which makes them count and saves the fetch cursor in the same step; a run that
stopped before that leaves nothing that is read. Conversations and customers are stored as what
each run's messages say about them and put together when read, so a run never looks at the
messages of earlier ones. ``seen`` holds the ids of all messages met, dropped ones included, in
buckets: a sync reads the buckets of the ids it lands.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import logs
from shopfloor.operators import support as sup
from shopfloor.operators.common import top_per_key
from shopfloor.plans.orders import DEFAULT_AS_OF
from shopfloor.plans.support import AUTO_REPLY_TEMPLATES
from shopfloor.session import work_folder
from shopfloor.sources.tables import Store
from shopfloor.streaming.common import read_sink

KEY = "sent_at:timestamp,reply_no:bigint,message_id:string"
SCHEMAS = {
    "runs": "run string, run_date date, threads_read long, messages_added long, conversations_added long, "
            "customers_added long, cursor timestamp",
    "seen": "message_id string, run string, bucket int",
    "messages": "message_id string, thread_id string, sender_type string, sender_id string, body string, "
                "sent_at timestamp, message_type string, reply_no long, run string",
    "customers": "customer_id string, run string, "
                 "first struct<sent_at:timestamp,message_id:string,firstname:string,lastname:string,email:string>",
    "conversations": f"thread_id string, first struct<{KEY},sender_id:string>, latest_own struct<{KEY},sender_type:string>, "
                     "last_message_at timestamp, last_customer_at timestamp, "
                     "latest_reply struct<sent_at:timestamp,reply_no:bigint,sender_id:string>, message_count long, "
                     "customer_messages int, auto_replies int, manual_replies int, run string",
    "headers": "thread_id string, header struct<fetched_at:timestamp,order_id:string,subject:string>, run string",
    "outbox": "message_id string, thread_id string, body string, run string",
    "rejected": "reply_no long, thread_id string, reason string, run string",
}
BUCKETS = 16
CYCLE = dt.timedelta(minutes=15)


class MessageStore:
    """The tables under one folder, which may lie in any store that Spark reads."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _read(self, name: str) -> DataFrame:
        return read_sink(self.spark, f"{self.path}/{name}", SCHEMAS[name])

    def rows(self, name: str) -> DataFrame:
        """A table's rows as written, without those of unfinished runs."""
        return self._read(name).join(self._read("runs").select("run").distinct(), "run", "left_semi").drop("run")

    def runs(self) -> DataFrame:
        return self._read("runs").drop("run")

    def facts(self) -> DataFrame:
        """What is known of every conversation's messages (``support.thread_facts``)."""
        return sup.merge_facts(self.rows("conversations"))

    def conversations(self) -> DataFrame:
        """Every conversation with its first sender, order, subject and current state."""
        headers = self.rows("headers").groupBy("thread_id").agg(F.min("header").alias("header"))
        return self.facts().join(headers, "thread_id", "left").select(
            "thread_id", F.col("first.sender_id").alias("customer_id"), "header.order_id", "header.subject",
            sup.conversation_status().alias("status"), "last_message_at", "message_count")

    def customers(self) -> DataFrame:
        """Every sender, as in the earliest message."""
        return self.rows("customers").groupBy("customer_id").agg(F.min("first").alias("f")).select(
            "customer_id", "f.firstname", "f.lastname", "f.email", F.col("f.sent_at").alias("first_seen_at"))

    def unseen(self, rows: DataFrame) -> DataFrame:
        """``rows`` (message_id, bucket, ...) whose ids no finished run has met."""
        buckets = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
        known = self.rows("seen").filter(F.col("bucket").isin(buckets))
        return rows.join(known.select("message_id", "bucket"), ["message_id", "bucket"], "left_anti")

    def add(self, messages: DataFrame, seen: DataFrame, log: DataFrame | None = None, **others: DataFrame) -> None:
        """Store messages with what they say about their conversations, then the run itself."""
        run = f"r{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        seen.select("message_id", bucket_of("message_id").alias("bucket")).repartition("bucket") \
            .write.partitionBy("bucket").parquet(f"{self.path}/seen/run={run}")
        for name, rows in {"messages": messages, "conversations": sup.thread_facts(messages), **others}.items():
            columns = [c for c in self._read(name).columns if c != "run"]
            rows.select(*columns).write.parquet(f"{self.path}/{name}/run={run}")
        if log is None:
            log = self.spark.range(1)
        names = self._read("runs").schema
        log.select(*[F.lit(run).alias("run") if f.name == "run" else F.col(f.name) if f.name in log.columns
                     else F.lit(None).cast(f.dataType).alias(f.name) for f in names]) \
            .coalesce(1).write.mode("append").parquet(f"{self.path}/runs")


def bucket_of(column: str):
    return F.pmod(F.xxhash64(column), F.lit(BUCKETS)).cast("int")


def run_message_sync(spark: SparkSession, threads: DataFrame, store_dir: str) -> DataFrame:
    """Store what landed since the last sync; returns the log, a row per day of landing.

    Only threads fetched after the stored cursor are read. A message counts as it was first
    fetched, so one that had no sender then stays out. Days that were missed are caught up in
    one go; each gets the log that a sync at its end would have written.
    """
    store = MessageStore(spark, store_dir)
    cursor = store.runs().agg(F.unix_micros(F.max("cursor"))).first()[0]
    pages = threads.filter("fetched_at is not null")
    if cursor is not None:
        pages = pages.filter(F.col("fetched_at") > F.timestamp_micros(F.lit(cursor)))
    first = sup.earliest_copies(sup.message_copies(pages)).withColumn("bucket", bucket_of("message_id"))
    landed = logs.materialize(first, f"{store.path}/landings")
    new = store.unseen(landed)
    messages = sup.messages_from_copies(new).withColumn("reply_no", F.lit(None).cast("long"))
    sender = F.struct("sent_at", "message_id", "firstname", "lastname", "email")
    customers = messages.groupBy(F.col("sender_id").alias("customer_id")).agg(F.min(sender).alias("first"))
    header = F.struct("fetched_at", F.try_element_at("entities", F.lit(1))["id"].alias("order_id"), F.col("topic.value").alias("subject"))
    headers = top_per_key(pages, ["thread_id"], [F.col("fetched_at")]).select("thread_id", header.alias("header"))
    log = logs.materialize(_sync_log(store, pages, new), f"{store.path}/logs")
    store.add(messages, new, log, customers=customers, headers=headers)
    return log


def _sync_log(store: MessageStore, pages: DataFrame, new: DataFrame) -> DataFrame:
    """Per day on which threads were fetched: what was read, what it added, and the cursor."""
    day, sender = F.to_date("fetched_at").alias("run_date"), F.col("m.from.id")
    kept = new.filter(sender.isNotNull() & (sender != "")).select(day, "thread_id", sender.alias("customer_id"))

    def added(name: str, key: str) -> DataFrame:
        first = kept.groupBy(key).agg(F.min("run_date").alias("run_date"))
        return first.join(store.rows(name).select(key), key, "left_anti").groupBy("run_date").agg(F.count("*").alias(f"{name}_added"))

    read = pages.groupBy(day).agg(F.countDistinct("thread_id").alias("threads_read"), F.max("fetched_at").alias("cursor"))
    return read.join(kept.groupBy("run_date").agg(F.count("*").alias("messages_added")), "run_date", "left") \
        .join(added("conversations", "thread_id"), "run_date", "left").join(added("customers", "customer_id"), "run_date", "left") \
        .fillna(0).select("run_date", "threads_read", "messages_added", "conversations_added", "customers_added", "cursor")


def store_replies(spark: SparkSession, replies: DataFrame, store_dir: str, rejected: DataFrame | None = None) -> DataFrame:
    """Store reply messages with one outbox row each; returns those added. A reply that is
    stored already is left out, so a rerun stores and sends each one once."""
    store = MessageStore(spark, store_dir)
    if "reply_no" not in replies.columns:
        replies = replies.withColumn("reply_no", F.lit(None).cast("long"))
    new = logs.materialize(store.unseen(replies.withColumn("bucket", bucket_of("message_id"))), f"{store.path}/replies")
    others = {} if rejected is None else {"rejected": rejected.join(store.rows("rejected").select("reply_no"), "reply_no", "left_anti")}
    store.add(new, new, outbox=new, **others)
    return new


def manual_reply_storage_job(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Conversations after storing the replies that technicians submitted, with the number of
    replies and who sent the latest."""
    store_dir, s = store_dir or work_folder(spark, "manual-replies"), Store(spark, data_dir)
    run_message_sync(spark, s.threads, store_dir)
    store = MessageStore(spark, store_dir)
    replies, rejected = sup.submitted_replies(s.technician_replies, store.rows("conversations"))
    store_replies(spark, replies, store_dir, rejected)
    return store.facts().select(
        "thread_id", sup.conversation_status().alias("status"), "last_message_at",
        F.col("manual_replies").cast("long").alias("manual_replies"), F.col("latest_reply.sender_id").alias("last_technician"))


def auto_reply_storage_job(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                           cycles: int = 3, store_dir: str | None = None) -> DataFrame:
    """Conversations after several auto-reply cycles that store their replies.

    The cycles are a quarter of an hour apart, beginning at ``as_of`` (by default the time
    of the newest message), and each sees the replies of those before it.
    """
    store_dir = store_dir or work_folder(spark, "auto-reply-storage")
    run_message_sync(spark, Store(spark, data_dir).threads, store_dir)
    store = MessageStore(spark, store_dir)
    as_of = as_of or store.facts().agg(F.max("last_message_at")).first()[0] or DEFAULT_AS_OF
    body = F.create_map(*[F.lit(x) for template in AUTO_REPLY_TEMPLATES.items() for x in template])
    for cycle in range(cycles):
        at = as_of + cycle * CYCLE
        due = sup.replies_due(store.facts(), at).select("thread_id", F.element_at(body, F.col("template")).alias("body"))
        store_replies(spark, sup.reply_messages(due, at, automatic=True), store_dir)
    return store.facts().select(
        "thread_id", sup.conversation_status().alias("status"), "last_message_at",
        *[F.col(c).cast("long").alias(c) for c in ("customer_messages", "auto_replies")])


def message_sync_catch_up_job(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """What the sync of each day added, for every day on which threads were fetched."""
    store_dir = store_dir or work_folder(spark, "message-sync")
    run_message_sync(spark, Store(spark, data_dir).threads, store_dir)
    return MessageStore(spark, store_dir).runs()
