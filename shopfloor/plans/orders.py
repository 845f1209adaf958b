"""Order queries and jobs: queues, acceptance, imports, backfill and overview."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import accounting as acc
from shopfloor.operators import common, logs
from shopfloor.operators import orders as ops
from shopfloor.operators.call_sequences import match_calls
from shopfloor.sources.tables import Store

# Run time used when a job is started without one.
DEFAULT_AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status of every order from the status log."""
    return common.latest_status(Store(spark, data_dir).status_history)


def acceptance_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored orders waiting for acceptance."""
    s = Store(spark, data_dir)
    return ops.acceptance_queue(s.order_docs, s.status_history)


def shippable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted orders without any shipment row."""
    s = Store(spark, data_dir)
    return ops.shippable_orders(s.order_docs, s.status_history, s.shipments)


def tracking_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments ready for a tracking update."""
    s = Store(spark, data_dir)
    return ops.tracking_queue(s.shipments, s.status_history)


def order_lines_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order line of each order's latest document."""
    return ops.flatten_order_lines(Store(spark, data_dir).order_docs)


def acceptance_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept-all request bodies for orders waiting for acceptance."""
    s = Store(spark, data_dir)
    return ops.acceptance_requests(s.order_docs, s.status_history)


def acceptance_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptance outcome per order from recorded accept and poll calls."""
    return ops.acceptance_outcomes(Store(spark, data_dir).api_calls)


def prune_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending orders that have no tracking pin in the label log."""
    s = Store(spark, data_dir)
    return ops.prune_pending(s.order_docs, s.shipments)


def write_pruned_pending(pruned: DataFrame, out_path: str) -> None:
    """Rewrite the pending list without the pruned orders."""
    pruned.write.mode("overwrite").parquet(out_path)


def order_doc_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reasons each landed order document fails the fields later jobs need."""
    return ops.order_doc_problems(Store(spark, data_dir).order_docs)


def quarantine_documents(order_docs: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Write failing documents with their reasons to quarantine; pass the rest on."""
    valid, quarantine = ops.split_valid_documents(order_docs)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    valid.write.mode("overwrite").parquet(valid_path)


def order_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest status, tracking pin, net revenue and thread count per stored order."""
    s = Store(spark, data_dir)
    return ops.order_overview(s.order_docs, s.status_history, s.shipments,
                              acc.order_financials(s.ledger), s.threads)


def shipped_order_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHIPPING orders not stored yet, first landing wins."""
    s = Store(spark, data_dir)
    return ops.shipped_order_import(s.order_docs, s.status_history)


def _append_new(rows: DataFrame, path: str, key: str) -> None:
    """Append the rows whose key is not stored at ``path`` yet."""
    stored = logs.stored_rows(rows.sparkSession, path)
    if stored is not None:
        rows = rows.join(stored.select(key), key, "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(path)


def run_shipped_order_import(order_docs: DataFrame, history: DataFrame, out_dir: str,
                             as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Store new SHIPPING orders with their raw documents and lines, and append one
    'accepted' history row per newly stored order at ``as_of``. A line id is stored once,
    as it first occurred.

    Appending the history rows makes the orders "stored", so a rerun adds nothing. After a stop
    between two writes, a rerun completes them.
    """
    spark, runs_dir = order_docs.sparkSession, f"{out_dir}/import_runs"
    new = logs.begin_run(ops.new_shipping_orders(order_docs, history).withColumn("imported_at", F.lit(as_of).cast("timestamp")),
                         runs_dir, "order_id")
    _append_new(new.drop("imported_at"), f"{out_dir}/orders", "order_id")
    _append_new(ops.flatten_order_lines(new), f"{out_dir}/order_lines", "order_line_id")
    events = new.select("order_id", F.lit(ops.ACCEPTED).alias("status"), F.lit(None).cast("string").alias("notes"),
                        F.col("imported_at").alias("timestamp"))
    logs.history_rows(logs.new_events_only(events, history), history).write.mode("append").parquet(f"{out_dir}/status_history")
    logs.finish_runs(spark, runs_dir)
    return new.select("order_id", "fetched_at", "created_date",
                      F.size("order_lines").cast("int").alias("line_count"),
                      F.try_element_at("order_lines", F.lit(1))["offer_sku"].alias("first_sku"))


def order_migration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: pending orders with their status from the accepted and shipped logs.

    The three document files are the store's landed documents by marketplace state:
    WAITING_ACCEPTANCE (pending), SHIPPING (accepted log), SHIPPED (shipped log).
    """
    docs = Store(spark, data_dir).order_docs

    def by_state(state: str) -> DataFrame:
        return docs.filter(F.col("order_state") == state)

    return ops.backfill_orders(by_state("WAITING_ACCEPTANCE"), by_state("SHIPPING"),
                               by_state("SHIPPED"))


def order_acceptance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptance end to end: the queue, its request bodies and recorded outcomes."""
    s = Store(spark, data_dir)
    return acceptance_run(s.order_docs, s.status_history, s.api_calls)


def acceptance_run(order_docs: DataFrame, history: DataFrame, api_calls: DataFrame) -> DataFrame:
    requests = ops.acceptance_requests(order_docs, history)
    outcomes = ops.acceptance_outcomes(api_calls).select("order_id", "outcome", "decided_at")
    return requests.join(outcomes, "order_id", "left").select(
        "order_id", "request_json", "outcome",
        F.when(F.col("outcome").isNotNull(), F.col("decided_at")).alias("decided_at"))


def record_acceptance(result: DataFrame, history: DataFrame, history_path: str,
                      failures_path: str, runs_dir: str | None = None) -> None:
    """Append one history row per decided order and a dead letter per failed one.

    Undecided orders stay queued. After a stop between the two, a rerun completes them;
    nothing is recorded twice.
    """
    runs_dir = runs_dir or f"{history_path.rstrip('/')}_runs"
    decided = logs.begin_run(result.filter(F.col("outcome").isNotNull()).select(
        "order_id", F.col("outcome").alias("status"), F.lit(None).cast("string").alias("notes"),
        F.col("decided_at").alias("timestamp")), runs_dir, "order_id")
    logs.history_rows(logs.new_events_only(decided, history), history).write.mode("append").parquet(history_path)
    logs.append_failures(decided.filter(F.col("status") == "acceptance_failed").select(
        F.col("order_id").alias("related_id"), F.lit("OrderAcceptance").alias("process_name"),
        F.lit("acceptance failed").alias("details"), F.lit(None).cast("string").alias("payload"),
        "timestamp"), failures_path)
    logs.finish_runs(history.sparkSession, runs_dir)


def acceptance_history_append(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The history rows that an acceptance run adds: one per queued order that its recorded
    calls decide, at ``as_of`` (by default the time of the newest status or call)."""
    s = Store(spark, data_dir)
    newest = s.status_history.select("timestamp").unionByName(s.api_calls.select("timestamp")).agg(F.max("timestamp"))
    at = F.lit(as_of or newest.first()[0] or DEFAULT_AS_OF).cast("timestamp")
    decisions = ops.acceptance_decisions(match_calls(s.api_calls, {"acceptance": ops.ACCEPTANCE}))
    return ops.acceptance_history(ops.acceptance_queue(s.order_docs, s.status_history), decisions, at,
                                  logs.next_id(s.status_history, "history_id"))


def append_acceptance_history(rows: DataFrame, history_path: str) -> None:
    """Append the rows to the stored history. An order leaves the queue with its row, so a rerun
    finds nothing to add."""
    rows.write.mode("append").parquet(history_path)


def stored_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """The order store: each order with its last landed document. Newer documents are appended
    beside older ones, so the store is complete at any time."""
    return common.latest_documents(spark.read.parquet(f"{out_dir}/orders"))


def run_order_migration(order_docs: DataFrame, history: DataFrame, out_dir: str) -> DataFrame:
    """Backfill writes: the pending orders' documents that the order store lacks, and one
    status_history row per order with its backfilled status, at the document's landing time.
    Ids found only in the logs are ignored.

    Nothing stored is replaced, so a run may stop anywhere; a rerun adds what is missing.
    """

    def by_state(state: str) -> DataFrame:
        return order_docs.filter(F.col("order_state") == state)

    result = logs.materialize(
        ops.backfill_orders(by_state("WAITING_ACCEPTANCE"), by_state("SHIPPING"), by_state("SHIPPED")),
        f"{out_dir}/migration_runs")
    docs = common.latest_documents(by_state("WAITING_ACCEPTANCE"))
    stored = logs.stored_rows(order_docs.sparkSession, f"{out_dir}/orders")
    if stored is not None:
        newest = stored.groupBy("order_id").agg(F.max("fetched_at").alias("stored_at"))
        docs = docs.join(newest, "order_id", "left") \
            .filter("stored_at is null or fetched_at > stored_at").drop("stored_at")
    docs.write.mode("append").parquet(f"{out_dir}/orders")
    events = result.select("order_id", "status", F.lit("backfill").alias("notes"),
                           F.col("fetched_at").alias("timestamp"))
    logs.history_rows(logs.new_events_only(events, history), history) \
        .write.mode("append").parquet(f"{out_dir}/status_history")
    return result


def queue_aging(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Orders waiting in each work queue (acceptance, labelling, tracking) by age."""
    s = Store(spark, data_dir)
    latest = common.latest_status(s.status_history).select("order_id", "status", "status_at", "history_id")
    return ops.queue_aging(latest, s.order_docs, s.shipments, as_of)


def stalled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfinished orders that no workflow picks up again, for manual review."""
    s = Store(spark, data_dir)
    return ops.stalled_orders(s.order_docs, s.status_history, s.shipments, s.api_calls)


def order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order's statuses as periods, with the time spent in each."""
    return ops.order_timeline(Store(spark, data_dir).status_history)
