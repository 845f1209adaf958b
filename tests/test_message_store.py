"""Syncs and replies over the stored customer-service tables."""

import os

import pytest
from pyspark.sql import functions as F
from shopfloor.plans.message_store import (
    MessageStore, auto_reply_storage_job, manual_reply_storage_job, message_sync_catch_up_job, run_message_sync,
)
from shopfloor.sources.tables import Store


def rows(df):
    return sorted(map(repr, df.collect()))


def test_a_message_dropped_once_stays_out(spark, scratch):
    """The sender is missing when the thread is fetched first. The messages are made up here."""
    schema = ("thread_id string, fetched_at timestamp, topic struct<value:string>, entities array<struct<id:string>>, messages array<struct<"
              "id:string,body:string,date_created:string,from:struct<id:string,type:string,firstname:string,lastname:string,email:string>>>")

    def page(day, sender):
        return spark.createDataFrame([("t", None, None, [], [{"id": "m", "body": "hello", "date_created": "2025-01-01T00:00:00Z",
                                                              "from": {"id": sender, "type": "CUSTOMER"}}])], schema) \
            .withColumn("fetched_at", F.lit(f"2025-01-0{day}").cast("timestamp"))

    assert [r["messages_added"] for r in run_message_sync(spark, page(1, None), scratch).collect()] == [0]
    assert [r["messages_added"] for r in run_message_sync(spark, page(2, "c1"), scratch).collect()] == [0]
    assert MessageStore(spark, scratch).rows("messages").count() == 0


def test_submitted_replies_are_stored_and_sent_once(spark, small_dir, scratch):
    first = rows(manual_reply_storage_job(spark, small_dir, scratch))
    store, submitted = MessageStore(spark, scratch), Store(spark, small_dir).technician_replies.count()
    assert rows(manual_reply_storage_job(spark, small_dir, scratch)) == first
    sent = store.rows("outbox")
    assert sent.count() == sent.select("message_id").distinct().count() == store.rows("messages").filter("reply_no is not null").count() > 0
    rejected = store.rows("rejected")
    assert rejected.count() == submitted - sent.count() and rejected.filter("reason is null").count() == 0
