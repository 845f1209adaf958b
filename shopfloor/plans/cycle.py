"""One scheduler cycle replayed over recorded calls.

Acceptance, then labelling, then tracking. Each stage appends its history events
(and labelling its shipment rows) as a written table in the run's work folder,
and the next stage reads the store plus everything written before it. Writing
between stages also cuts the plan's lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import logs
from shopfloor.operators import orders as ops
from shopfloor.operators import shipping as shp
from shopfloor.plans.orders import acceptance_run
from shopfloor.session import work_folder
from shopfloor.sources.tables import Store

EVENT_COLUMNS = ("order_id", "stage", "history_id", "status", "notes", "timestamp")


def _append(spark: SparkSession, events: DataFrame, history: DataFrame, path: str, stage: str) -> DataFrame:
    rows = logs.history_rows(events, history)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).withColumn("stage", F.lit(stage))


def run_order_cycle(spark: SparkSession, order_docs: DataFrame, history: DataFrame,
                    shipments: DataFrame, api_calls: DataFrame, work_dir: str) -> DataFrame:
    """Run the three stages and return every history event the cycle appended."""
    hist_cols = list(logs.HISTORY_COLUMNS)
    accepted = acceptance_run(order_docs, history, api_calls).filter(F.col("outcome").isNotNull())
    ev1 = accepted.select("order_id", F.col("outcome").alias("status"),
                          F.lit("order acceptance").alias("notes"), F.col("decided_at").alias("timestamp"))
    out1 = _append(spark, ev1, history, f"{work_dir}/history_acceptance", "acceptance")
    hist1 = history.select(*hist_cols).unionByName(out1.select(*hist_cols))

    queue = ops.shippable_orders(order_docs, hist1, shipments)
    labels = shp.decide_labels(api_calls, order_docs, require_label=False) \
        .join(queue.select("order_id"), "order_id", "left_semi")
    ev2 = labels.select("order_id", F.col("outcome").alias("status"),
                        F.coalesce(F.col("failure_process"), F.lit("label created")).alias("notes"),
                        F.col("decided_at").alias("timestamp"))
    out2 = _append(spark, ev2, hist1, f"{work_dir}/history_labelling", "labelling")
    base = F.lit(logs.next_id(shipments, "shipment_id")).cast("long")
    new_ships = labels.select(
        (base + F.monotonically_increasing_id()).alias("shipment_id"), "order_id",
        F.when(F.col("outcome") == "label_created", F.col("tracking_pin")).alias("tracking_pin"),
        F.when(F.col("outcome") == "label_created", F.col("label_href")).alias("label_url"),
        F.col("first_attempt_at").alias("created_at"))
    new_ships.write.mode("overwrite").parquet(f"{work_dir}/shipments_labelling")
    ships2 = shipments.select("shipment_id", "order_id", "tracking_pin", "label_url", "created_at") \
        .unionByName(spark.read.parquet(f"{work_dir}/shipments_labelling"))
    hist2 = hist1.unionByName(out2.select(*hist_cols))

    tq = ops.tracking_queue(ships2, hist2).join(ships2.select("shipment_id", "created_at"), "shipment_id")
    tracked = shp.tracking_update(tq, api_calls).filter(F.col("outcome").isNotNull())
    ev3 = tracked.select("order_id", F.col("outcome").alias("status"),
                         F.coalesce(F.col("stage"), F.lit("marked as shipped")).alias("notes"),
                         F.col("decided_at").alias("timestamp"))
    out3 = _append(spark, ev3, hist2, f"{work_dir}/history_tracking", "tracking")
    return out1.unionByName(out2).unionByName(out3).select(*EVENT_COLUMNS)


def order_cycle_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """History events appended by one acceptance -> labelling -> tracking cycle."""
    s = Store(spark, data_dir)
    return run_order_cycle(spark, s.order_docs, s.status_history, s.shipments, s.api_calls,
                           work_folder(spark, "order-cycle"))
