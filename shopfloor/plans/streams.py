"""Streaming jobs run over a store folder: the stream drains the table (trigger
availableNow) and the query returns the state the stream left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import fulfilment as ful
from shopfloor.session import work_folder
from shopfloor.sources.tables import Store, table_path
from shopfloor.streaming import auto_replies, messages, order_queues, scans


def message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages table after landing the thread pages as a stream."""
    return messages.land_threads(spark, table_path(data_dir, "threads"), work_folder(spark, "messages"))


def order_queue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest status and queue per order after streaming the status history."""
    s = Store(spark, data_dir)
    return order_queues.run_order_queues(spark, table_path(data_dir, "status_history"), s.order_docs,
                                         s.shipments, work_folder(spark, "order-queues"))


def scan_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result of every packing-station event after streaming the scans."""
    s = Store(spark, data_dir)
    req = ful.work_order_requirements(s.order_docs, s.catalogue)
    return scans.run_scan_stream(spark, table_path(data_dir, "scans"), req, work_folder(spark, "scans"))


def auto_reply_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Auto-replies fired while the thread pages stream in."""
    return auto_replies.run_auto_reply_stream(spark, table_path(data_dir, "threads"),
                                              work_folder(spark, "auto-replies"))
