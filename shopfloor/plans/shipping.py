"""Shipping, tracking, cancellation and export queries and jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import exports as exp
from shopfloor.operators import logs
from shopfloor.operators import quality as qa
from shopfloor.operators import orders as ops
from shopfloor.operators import shipping as shp
from shopfloor.plans.orders import DEFAULT_AS_OF
from shopfloor.session import work_folder
from shopfloor.sources.files import write_manifest
from shopfloor.sources.tables import Store


def _shippable(s: Store) -> DataFrame:
    return ops.shippable_orders(s.order_docs, s.status_history, s.shipments)


def label_requests_xml(spark: SparkSession, data_dir: str, shipper: dict | None = None) -> DataFrame:
    """Post-carrier XML label request per shippable order."""
    s = Store(spark, data_dir)
    return shp.label_requests_xml(_shippable(s), s.order_docs, shipper)


def label_request_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-carrier label request per shippable order, as the XML text that is sent."""
    s = Store(spark, data_dir)
    return shp.label_request_documents(_shippable(s), s.order_docs)


def label_requests_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcel-carrier label request per shippable order."""
    s = Store(spark, data_dir)
    return shp.label_requests_flat(_shippable(s), s.order_docs)


def carrier_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged post-carrier XML replies as typed columns."""
    return shp.carrier_responses(Store(spark, data_dir).api_calls)


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of every successful label reply against its order and label text."""
    s = Store(spark, data_dir)
    return shp.label_audit(s.api_calls, s.order_docs)


def label_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label outcome per order from up to three recorded attempts."""
    s = Store(spark, data_dir)
    return shp.label_outcomes(s.api_calls, s.order_docs)


def shipment_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments after merging every created label's pin and link."""
    s = Store(spark, data_dir)
    d = shp.decide_labels(s.api_calls, s.order_docs, require_label=True)
    changes = d.filter(F.col("outcome") == "label_created").select("order_id", "tracking_pin", "label_href")
    return shp.merge_shipments(s.shipments, logs.materialize(changes, work_folder(spark, "label-changes")))


def write_shipments_snapshot(merged: DataFrame, shipments: DataFrame, out_path: str,
                             created_at: dt.datetime | None = None) -> None:
    """Write the merged shipments as a new snapshot (never over the one being read).

    Rejected changes leave their rows as they were; new orders get a shipment id
    after the largest stored one and ``created_at`` (by default the time of writing).
    """
    base = F.lit(logs.next_id(shipments, "shipment_id")).cast("long")
    full = merged.join(shipments.drop("tracking_pin", "label_url"), ["order_id", "shipment_id"], "left")
    full = full.withColumn("shipment_id", F.coalesce(
        F.col("shipment_id"), base + F.monotonically_increasing_id()))
    full = full.withColumn("created_at", F.coalesce("created_at", F.lit(created_at) if created_at else F.now()))
    full.drop("rejected").write.mode("errorifexists").parquet(out_path)


def tracking_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped or tracking_failed per order from recorded marketplace calls."""
    return shp.tracking_outcomes(Store(spark, data_dir).api_calls)


def carrier_cancellation_targets(spark: SparkSession, data_dir: str, identifiers: DataFrame,
                                 kind: str) -> DataFrame:
    """Match a list of identifiers to shipments and derive void and refund URLs."""
    return shp.cancellation_targets(identifiers, Store(spark, data_dir).shipments, kind)


def cancellation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of each recorded cancellation."""
    return shp.cancellation_outcomes(Store(spark, data_dir).api_calls)


def bulk_cancellation(spark: SparkSession, data_dir: str, identifiers: DataFrame) -> DataFrame:
    """Cancellation outcome per identifier (order id) from recorded carrier replies."""
    s = Store(spark, data_dir)
    return shp.bulk_cancellation(identifiers, s.shipments, s.api_calls).drop("notes")


def shipment_cancellation_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                   as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The shipments after all recorded void and refund replies are applied."""
    s = Store(spark, data_dir)
    out_dir = out_dir or work_folder(spark, "cancellations")
    record_cancellations(s.shipments, shp.recorded_cancellations(s.api_calls), s.status_history, out_dir,
                         f"{out_dir}/shipments", as_of)
    return spark.read.parquet(f"{out_dir}/shipments")


def label_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcel-carrier replies as a table of labels and errors."""
    return shp.label_artifacts(Store(spark, data_dir).api_calls)


def artifact_events(artifacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(history rows, process failures): a success emits label_created then shipped;
    a failure emits only a process failure."""
    calls = artifacts
    ok = calls.filter("success")
    history = ok.select("order_id", F.explode(F.array(
        F.struct(F.lit(0).alias("n"), F.lit("label_created").alias("status")),
        F.struct(F.lit(1).alias("n"), F.lit("shipped").alias("status")))).alias("e"),
        "tracking_pin").select("order_id", "e.status", F.col("tracking_pin").alias("notes"), "e.n")
    failures = calls.filter(~F.col("success")).select(
        F.col("order_id").alias("related_id"), F.lit("ParcelLabel").alias("process_name"),
        F.col("error").alias("details"), F.to_json(F.struct("call_id")).alias("payload"))
    return history, failures


def label_creation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label outcome for every shippable order with recorded label attempts."""
    s = Store(spark, data_dir)
    return shp.label_creation(_shippable(s), s.api_calls, s.order_docs)


def tracking_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracking update request and outcome per shipment ready for tracking."""
    s = Store(spark, data_dir)
    return shp.tracking_update(
        ops.tracking_queue(s.shipments, s.status_history).join(
            s.shipments.select("shipment_id", "created_at"), "shipment_id"), s.api_calls)


def parcel_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcel-carrier label requests for shippable orders and their recorded results."""
    s = Store(spark, data_dir)
    return shp.parcel_labels(_shippable(s), s.order_docs, s.api_calls)


def run_summary(outcomes: DataFrame, run_id: str) -> DataFrame:
    """Orders found, succeeded and failed in one workflow run."""
    return qa.workflow_summary(outcomes, "label_created").withColumn("run_id", F.lit(run_id))


def address_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows whose billing and shipping address differ."""
    return exp.address_mismatches(Store(spark, data_dir).order_export)


def already_exported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Awaiting order numbers already in the import ledger.

    The import ledger here is the export's own Shipped rows.
    """
    export = Store(spark, data_dir).order_export
    ledger = export.filter(F.col("status") == exp.SHIPPED).select("order_number")
    return exp.already_exported(export, ledger)


def sku_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows with their universal SKU."""
    s = Store(spark, data_dir)
    return exp.remap_skus(s.order_export, s.sku_listings).select("order_number", "offer_sku", "sku")


def export_manifest_job(spark: SparkSession, data_dir: str,
                        as_of: dt.date = DEFAULT_AS_OF.date(),
                        ledger_numbers: DataFrame | None = None) -> DataFrame:
    """The parcel carrier's import manifest from the order export."""
    s = Store(spark, data_dir)
    return exp.carrier_manifest(s.order_export, s.sku_listings, as_of, ledger_numbers).drop("street_3")


def run_export_manifest(manifest: DataFrame, manifest_path: str, ledger_path: str,
                        as_of: dt.datetime, sep: str = ",", shipper: exp.Shipper = exp.Shipper()) -> None:
    """Replace the manifest file, in the carrier's import layout, and append the manifest's rows
    to the import ledger. Take ``manifest`` from ``carrier_manifest`` to fill every column."""
    write_manifest(exp.import_file_rows(manifest, shipper), manifest_path,
                   manifest.drop("mismatches", "already", "street_3"), ledger_path, as_of, sep)


def export_label_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order export with parcel-carrier label results written back."""
    s = Store(spark, data_dir)
    return exp.apply_label_results(s.order_export, s.api_calls).select(
        "order_number", "offer_sku", "quantity", "status", "tracking_number")


def _append_history(events: DataFrame, history: DataFrame, history_path: str) -> None:
    """Append history events not recorded yet (events must already be materialized)."""
    logs.history_rows(logs.new_events_only(events, history), history).write.mode("append").parquet(history_path)


def _append_failures(failures: DataFrame, failures_path: str) -> None:
    logs.append_failures(failures, failures_path)


def record_label_creation(spark: SparkSession, order_docs: DataFrame, history: DataFrame,
                          shipments: DataFrame, api_calls: DataFrame, store_dir: str,
                          shipments_out: str, label_dir: str) -> DataFrame:
    """Label creation with its writes: a shipment row per decided order (pin, label URL
    and file path on success), label_created or shipping_failed in the history, a
    process failure per failed order. Shipments go to the new snapshot
    ``shipments_out``; history and failures are appended under ``store_dir``. A
    failed order keeps its row and never requeues. After a stop between two writes, a
    rerun completes them; nothing is recorded twice."""
    queue = ops.shippable_orders(order_docs, history, shipments)
    decided = logs.begin_run(shp.decide_labels(api_calls, order_docs, require_label=False)
                             .join(queue.select("order_id"), "order_id", "left_semi"),
                             f"{store_dir}/label_runs", "order_id")
    rows = shp.new_shipment_rows(decided.join(shipments.select("order_id"), "order_id", "left_anti"), F.lit(logs.next_id(shipments, "shipment_id")).cast("long"), label_dir)
    shipments.select(*shp.SHIPMENT_COLUMNS).unionByName(rows.select(*shp.SHIPMENT_COLUMNS)) \
        .write.mode("errorifexists").parquet(shipments_out)
    events = decided.select("order_id", F.col("outcome").alias("status"),
                            F.col("failure_process").alias("notes"), F.col("decided_at").alias("timestamp"))
    _append_history(events, history, f"{store_dir}/status_history")
    _append_failures(decided.filter(F.col("outcome") == "shipping_failed").select(
        F.col("order_id").alias("related_id"), F.col("failure_process").alias("process_name"),
        F.lit("label not created").alias("details"),
        F.to_json(F.struct("attempts", "deciding_call_id")).alias("payload"),
        F.col("decided_at").alias("timestamp")), f"{store_dir}/process_failures")
    logs.finish_runs(spark, f"{store_dir}/label_runs")
    return decided.select("order_id", "outcome", "tracking_pin", "label_href", "failure_process")


def record_tracking(result: DataFrame, history: DataFrame, store_dir: str) -> None:
    """Append shipped / tracking_failed history rows and a process failure naming the
    failed stage. Undecided shipments stay queued. After a stop between the two, a rerun
    completes them; nothing is recorded twice."""
    decided = logs.begin_run(result.filter(F.col("outcome").isNotNull()), f"{store_dir}/tracking_runs", "shipment_id")
    events = decided.select("order_id", F.col("outcome").alias("status"), F.col("stage").alias("notes"),
                            F.col("decided_at").alias("timestamp"))
    _append_history(events, history, f"{store_dir}/status_history")
    _append_failures(decided.filter(F.col("outcome") == "tracking_failed").select(
        F.col("order_id").alias("related_id"), F.lit("TrackingUpdate").alias("process_name"),
        F.col("stage").alias("details"), F.col("request_json").alias("payload"),
        F.col("decided_at").alias("timestamp")), f"{store_dir}/process_failures")
    logs.finish_runs(result.sparkSession, f"{store_dir}/tracking_runs")


def record_cancellations(shipments: DataFrame, decisions: DataFrame, history: DataFrame,
                         store_dir: str, shipments_out: str, as_of: dt.datetime) -> None:
    """Write a new shipments snapshot with the status and notes of cancelled shipments, and
    append a shipment_cancelled or refund_requested history row for each one voided or refunded.

    ``decisions``: order_id, status and notes. Failed refunds leave a shipment as it was. After a
    stop between the two writes, a rerun completes them; nothing is recorded twice."""
    changed = logs.begin_run(shp.cancelled_shipments(shipments, decisions).withColumn("timestamp", F.lit(as_of).cast("timestamp")),
                             f"{store_dir}/cancellation_runs", "shipment_id")
    shp.update_shipments(shipments, changed.select("order_id", "status", "notes")).write.mode("errorifexists").parquet(shipments_out)
    done = F.when(F.col("status") == "cancelled", "shipment_cancelled").otherwise(F.col("status"))
    events = changed.filter("status <> 'cancellation_failed'").select("order_id", done.alias("status"), "notes", "timestamp")
    _append_history(events, history, f"{store_dir}/status_history")
    logs.finish_runs(shipments.sparkSession, f"{store_dir}/cancellation_runs")


def record_bulk_cancellation(shipments: DataFrame, outcomes: DataFrame, history: DataFrame,
                             store_dir: str, shipments_out: str, as_of: dt.datetime) -> None:
    """Record the outcomes of ``operators.shipping.bulk_cancellation``, whose identifiers are
    order ids."""
    decided = outcomes.filter(F.col("outcome").isin("cancelled", "refund_requested", "cancellation_failed"))
    record_cancellations(shipments, decided.select(F.col("identifier").alias("order_id"), F.col("outcome").alias("status"), "notes"),
                         history, store_dir, shipments_out, as_of)


def record_parcel_labels(results: DataFrame, history: DataFrame, store_dir: str,
                         as_of: dt.datetime, run_id: str) -> DataFrame:
    """Write the label table keyed by file name, append label_created then shipped per
    success (one second apart at ``as_of``), a process failure per failure, and return
    the run summary (orders found, succeeded, failed)."""
    results = logs.materialize(results, f"{store_dir}/parcel_runs")
    ok = results.filter(F.col("outcome") == "label_created")
    labels = ok.select("file_name", "order_id", "tracking_pin", "label")
    stored = logs.stored_rows(results.sparkSession, f"{store_dir}/labels")
    if stored is not None:
        labels = labels.join(stored.select("file_name"), "file_name", "left_anti")
    labels.write.mode("append").parquet(f"{store_dir}/labels")
    ts = F.lit(as_of).cast("timestamp")
    events = ok.select("order_id", F.explode(F.array(
        F.struct(F.lit("label_created").alias("status"), ts.alias("timestamp")),
        F.struct(F.lit("shipped").alias("status"), (ts + F.expr("INTERVAL 1 SECOND")).alias("timestamp"))
    )).alias("e"), F.col("tracking_pin").alias("notes")).select("order_id", "e.status", "notes", "e.timestamp")
    _append_history(events, history, f"{store_dir}/status_history")
    # A failed order stays queued, so later runs meet the same failure again.
    logs.append_failures(results.filter(F.col("outcome") == "failed").select(
        F.col("order_id").alias("related_id"), F.lit("ParcelLabel").alias("process_name"),
        F.coalesce("error", F.lit("no label in the reply")).alias("details"), F.lit(None).cast("string").alias("payload"),
        ts.alias("timestamp")), f"{store_dir}/process_failures", same=("related_id", "process_name", "details"))
    return run_summary(results, run_id)


def run_export_label_results(export: DataFrame, api_calls: DataFrame, out_path: str,
                             log_path: str) -> DataFrame:
    """Rewrite the order export with the label results (awaiting rows become Shipped or
    Failed, even when nothing succeeded) and log each changed row."""
    marked = exp.apply_label_results(export, api_calls, changed="_changed")
    updated = marked.drop("_changed")
    updated.write.mode("overwrite").option("header", True).csv(out_path)
    marked.filter("_changed").select("order_number", "offer_sku", "status", "tracking_number") \
        .write.mode("append").parquet(log_path)
    return updated


def carrier_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post-carrier error codes per endpoint with affected orders and first/last seen."""
    return shp.carrier_error_summary(Store(spark, data_dir).api_calls)
