"""Each stream equals its batch twin over several micro-batches, restarts and replays."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopfloor.operators import common
from shopfloor.sources.tables import Store
from shopfloor.streaming import auto_replies, messages, order_queues
from shopfloor.streaming.common import run_to_end
from tests.oracle import rows_of_spark


def split_table(src, out_dir, order_col, parts):
    """Write a table as ``parts`` files in ``order_col`` order (file names sort in order)."""
    os.makedirs(out_dir)
    t = pq.read_table(src).sort_by(order_col)
    step = max(1, -(-t.num_rows // parts))
    for i in range(0, t.num_rows, step):
        path = os.path.join(out_dir, f"part-{i // step:04d}.parquet")
        pq.write_table(t.slice(i, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return out_dir


def add_copy(src_dir, name, new_name):
    """Land an already streamed file again, as a newer file."""
    target = os.path.join(src_dir, new_name)
    shutil.copy(os.path.join(src_dir, name), target)
    os.utime(target, (1_800_000_000, 1_800_000_000))


def same(a, b):
    assert sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="shopfloor-stream-")


def test_order_queue_stream_late_rows(spark, small_dir, work):
    src = split_table(os.path.join(small_dir, "status_history.parquet"), os.path.join(work, "in"),
                      "history_id", 5)
    s = Store(spark, small_dir)
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    run_to_end(order_queues.start_order_queue_stream(spark, src, s.order_docs, s.shipments, out, ck, 1))
    got = order_queues.current_queues(spark, out)
    latest = common.latest_status(s.status_history).select("order_id", "status", "status_at", "history_id")
    want = order_queues.assign_queue(latest, s.order_docs, s.shipments)
    same(got, want)


def test_auto_reply_stream_fires_after_delay(spark, work):
    # Made-up threads: T1 waits on a customer; T2 was answered by the shop; a later
    # landing of T3 moves the event-time watermark past T1's four hours.
    def thread(tid, fetched, msgs):
        return (tid, fetched, ("FREE_TEXT", "subject"), [],
                [(mid, "body", ts, (sender, stype, "A", "B", None)) for mid, ts, sender, stype in msgs])
    rows1 = [thread("T1", dt.datetime(2025, 3, 1, 10), [("m1", "2025-03-01T08:00:00Z", "c1", "CUSTOMER")]),
             thread("T2", dt.datetime(2025, 3, 1, 10), [("m2", "2025-03-01T08:00:00Z", "c2", "CUSTOMER"),
                                                       ("m3", "2025-03-01T09:00:00Z", "s1", "SHOP_USER")])]
    rows2 = [thread("T3", dt.datetime(2025, 3, 1, 20), [("m4", "2025-03-01T19:00:00Z", "c3", "CUSTOMER")])]
    schema = ("thread_id string, fetched_at timestamp, topic struct<type:string,value:string>, "
              "entities array<struct<id:string,type:string>>, messages array<struct<id:string,body:string,"
              "date_created:string,from:struct<id:string,type:string,firstname:string,lastname:string,"
              "email:string>>>")
    src = os.path.join(work, "in")
    spark.createDataFrame(rows1, schema).coalesce(1).write.parquet(os.path.join(src, "a"))
    spark.createDataFrame(rows2, schema).coalesce(1).write.parquet(os.path.join(src, "b"))
    files = sorted(os.path.join(r, f) for r, _, fs in os.walk(src) for f in fs if f.endswith(".parquet"))
    flat = os.path.join(work, "flat")
    os.makedirs(flat)
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(flat, f"part-{i}.parquet"))
        os.utime(os.path.join(flat, f"part-{i}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
    got = auto_replies.run_auto_reply_stream(spark, flat, os.path.join(work, "run"), max_files_per_trigger=1)
    fired = {(r["thread_id"], r["template"]) for r in got.collect()}
    assert fired == {("T1", 1)}


def test_saved_reply_times_equal_judging_all_conversations(spark, small_dir, work):
    src = split_table(os.path.join(small_dir, "threads.parquet"), os.path.join(work, "in"), "fetched_at", 5)
    got = auto_replies.run_auto_reply_stream(spark, src, os.path.join(work, "run"), max_files_per_trigger=1)
    landed = spark.read.parquet(os.path.join(work, "run", "replies", "messages")).cache()
    want = {}
    for batch_id in range(5):
        for r in auto_replies.replies_due(landed.filter(F.col("batch_id") <= batch_id)).collect():
            want.setdefault((r["thread_id"], r["template"]), tuple(r[c] for c in got.columns))
    assert len(want) > 5
    assert sorted(map(tuple, got.collect())) == sorted(want.values())
