"""Order store: status queues, line flattening, acceptance, imports and backfills.

Status lives in the append-only status history; an order's current status is its
latest history row (see ``common.latest_status``). Queues filter on that status
*after* the ranking, with exact text comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.columns import MONEY, blank, json_field
from shopfloor.operators.call_sequences import Sequence, match_calls
from shopfloor.operators.common import dense_index, latest_documents, latest_status, top_per_key

PENDING = "pending_acceptance"
ACCEPTED = "accepted"
LABEL_CREATED = "label_created"

# Marketplace order states the acceptance poll treats as decisive.
ACCEPTED_STATES = ("WAITING_DEBIT_PAYMENT", "SHIPPING")
CANCELLED_STATE = "CANCELLED"
MAX_POLLS = 3


def _known_orders(order_docs: DataFrame) -> DataFrame:
    return order_docs.select("order_id").distinct()


def orders_in_status(order_docs: DataFrame, history: DataFrame, status: str) -> DataFrame:
    """Orders present in the order store whose latest status is exactly ``status``."""
    latest = latest_status(history).filter(F.col("status") == status)
    return latest.join(_known_orders(order_docs), "order_id", "left_semi")


def acceptance_queue(order_docs: DataFrame, history: DataFrame) -> DataFrame:
    """Stored orders whose latest status is pending_acceptance, with their line count."""
    pending = latest_status(history).filter(F.col("status") == PENDING)
    docs = latest_documents(order_docs).select(
        "order_id", F.size("order_lines").cast("int").alias("line_count"))
    return pending.join(docs, "order_id").select(
        "order_id", F.col("status_at").alias("pending_since"), "line_count")


def shippable_orders(order_docs: DataFrame, history: DataFrame, shipments: DataFrame) -> DataFrame:
    """Stored orders whose latest status is accepted and that have no shipment row at all."""
    accepted = orders_in_status(order_docs, history, ACCEPTED)
    return (accepted.join(shipments.select("order_id"), "order_id", "left_anti")
            .select("order_id", F.col("status_at").alias("accepted_at")))


def tracking_queue(shipments: DataFrame, history: DataFrame) -> DataFrame:
    """Shipments whose order's latest status is label_created."""
    labelled = latest_status(history).filter(F.col("status") == LABEL_CREATED).select("order_id")
    return shipments.join(labelled, "order_id", "left_semi").select(
        "shipment_id", "order_id", "tracking_pin")


def flatten_order_lines(order_docs: DataFrame) -> DataFrame:
    """One row per order line of each order's latest document.

    Lines without an id are skipped; an id seen more than once keeps its first
    occurrence (smallest position, then smallest order id).
    """
    lines = latest_documents(order_docs).select(
        "order_id", F.posexplode("order_lines").alias("pos", "l"))
    lines = lines.filter(~blank_id(F.col("l.order_line_id")))
    lines = lines.withColumn("order_line_id", F.col("l.order_line_id"))
    first = top_per_key(lines, ["order_line_id"], [F.col("pos"), F.col("order_id")])
    return first.select(
        "order_line_id", "order_id", (F.col("pos") + 1).cast("int").alias("line_no"),
        F.col("l.offer_sku").alias("offer_sku"), F.col("l.quantity").alias("quantity"))


def blank_id(c: Column) -> Column:
    return c.isNull() | (c == "")


def acceptance_request_json(lines: Column) -> Column:
    """``{"order_lines":[{"accepted":true,"id":...},...]}`` over the lines, in order."""
    entries = F.transform(lines, lambda l: F.struct(F.lit(True).alias("accepted"),
                                                     l["order_line_id"].alias("id")))
    return F.to_json(F.struct(entries.alias("order_lines")), {"ignoreNullFields": "false"})


def acceptance_requests(order_docs: DataFrame, history: DataFrame) -> DataFrame:
    """Accept-all request body for every order waiting for acceptance."""
    pending = latest_status(history).filter(F.col("status") == PENDING).select("order_id")
    docs = latest_documents(order_docs).join(pending, "order_id", "left_semi")
    return docs.select(
        "order_id", acceptance_request_json(F.col("order_lines")).alias("request_json"),
        F.size("order_lines").cast("int").alias("line_count"))


def _polled_state() -> Column:
    return json_field("response_body", "$.order_state")


ACCEPTANCE = Sequence("marketplace", "AcceptOrder", "GetOrder", later_text=_polled_state, laters=MAX_POLLS)


def acceptance_decisions(accepts: DataFrame) -> DataFrame:
    """Decide each matched accept call (``first``) by its polls (``later``): order_id, outcome,
    polls, ``deciding`` (the call that decided, or the last one looked at) and final_state.

    A failed accept call fails the order. Otherwise the first poll whose state is
    WAITING_DEBIT_PAYMENT or SHIPPING accepts it and CANCELLED cancels it; three
    indecisive polls fail it; fewer than three leave it undecided (null).
    """
    state = F.when(F.col("poll.is_success"), F.col("poll.text"))
    decision = F.when(state.isin(*ACCEPTED_STATES), "accepted").when(state == CANCELLED_STATE, "cancelled")
    polls = accepts.select("order_id", "first", F.size("later").alias("n"), F.posexplode_outer("later").alias("at", "poll")) \
        .select("order_id", "first", "n", "at", "poll", state.alias("state"), decision.alias("decision"))
    poll = F.struct("at", "decision", "state", "poll")
    found = polls.groupBy("order_id").agg(
        F.first("first").alias("first"), F.first("n").alias("n"), F.max_by(poll, "at").alias("last"),
        F.min_by(poll, F.when(F.col("decision").isNotNull(), F.col("at"))).alias("decisive"))
    failed, enough = ~F.col("first.is_success"), F.col("n") >= MAX_POLLS
    by = F.coalesce("decisive", "last")
    return found.select(
        "order_id",
        F.when(failed | (F.col("decisive").isNull() & enough), "acceptance_failed").otherwise(F.col("decisive.decision")).alias("outcome"),
        F.when(failed, 0).when(F.col("decisive").isNotNull(), F.col("decisive.at") + 1).otherwise(F.col("n")).cast("int").alias("polls"),
        F.when(failed | (F.col("n") == 0), F.col("first")).otherwise(by["poll"]).alias("deciding"),
        F.when(~failed, by["state"]).alias("final_state"))


def acceptance_outcomes(api_calls: DataFrame) -> DataFrame:
    """Acceptance outcome per order from its first accept call and up to three polls."""
    return outcomes_of_acceptance(acceptance_decisions(match_calls(api_calls, {"acceptance": ACCEPTANCE})))


def outcomes_of_acceptance(decisions: DataFrame) -> DataFrame:
    return decisions.select(
        "order_id", "outcome", "polls", F.when(F.col("outcome").isNotNull(), F.col("deciding.timestamp")).alias("decided_at"),
        F.coalesce(F.col("outcome") == "acceptance_failed", F.lit(False)).alias("dead_letter"))


def acceptance_history(queue: DataFrame, decisions: DataFrame, as_of: Column, first_id: int) -> DataFrame:
    """Status history rows of the queued orders that were decided, with the reason in the notes.
    Ids count up from ``first_id`` in the order of the deciding calls."""
    refused = F.concat(F.lit("Initial API call to accept order failed with status "),
                       F.coalesce("deciding.status_code", F.lit(500)).cast("string"), F.lit("."))
    state = F.coalesce("final_state", F.lit("None"))
    notes = F.when(F.col("polls") == 0, refused) \
        .when(F.col("outcome") == "acceptance_failed", F.concat(F.lit(f"Validation failed after {MAX_POLLS} attempts. Final status was '"),
                                                                state, F.lit("'."))) \
        .otherwise(F.concat(F.lit("Validated as '"), state, F.lit("'.")))
    rows = decisions.filter("outcome is not null").join(queue.select("order_id"), "order_id", "left_semi").select(
        "order_id", F.col("outcome").alias("status"), notes.alias("notes"), as_of.alias("timestamp"),
        F.col("deciding.timestamp").alias("decided_at"), F.col("deciding.call_id").alias("deciding_id"))
    return dense_index(rows, ["decided_at", "deciding_id"], "history_id", first_id) \
        .select("history_id", "order_id", "status", "notes", "timestamp")


def prune_pending(order_docs: DataFrame, shipments: DataFrame) -> DataFrame:
    """Pending orders (latest document WAITING_ACCEPTANCE) without a tracking pin in the
    label log."""
    pending = latest_documents(order_docs).filter(F.col("order_state") == "WAITING_ACCEPTANCE")
    pinned = shipments.filter(F.col("tracking_pin").isNotNull() & (F.col("tracking_pin") != ""))
    return pending.join(pinned.select("order_id"), "order_id", "left_anti").select(
        "order_id", "fetched_at")


# Reasons a landed order document cannot go through acceptance and labelling.
VALIDATION_REASONS = ("no_lines", "line_without_id", "no_total", "no_postal_code", "no_name")


def order_doc_problems(order_docs: DataFrame) -> DataFrame:
    """One row per failing (order_id, fetched_at) and reason; copies give one row."""
    ship = F.col("customer.shipping_address")
    checks = {
        "no_lines": F.size("order_lines") == 0,
        "line_without_id": F.exists("order_lines", lambda l: blank_id(l["order_line_id"])),
        "no_total": F.col("total_price").isNull(),
        "no_postal_code": blank(ship["zip_code"]),
        "no_name": blank(ship["firstname"]) | blank(ship["lastname"]),
    }
    reasons = F.array_compact(F.array(*[
        F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in VALIDATION_REASONS]))
    return (order_docs.select("order_id", "fetched_at", F.explode(reasons).alias("reason"))
            .distinct())


def split_valid_documents(order_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents that pass, quarantine rows of failing documents with their reasons)."""
    problems = order_doc_problems(order_docs)
    reasons = problems.groupBy("order_id", "fetched_at").agg(
        F.array_sort(F.collect_set("reason")).alias("reasons"))
    quarantine = order_docs.join(reasons, ["order_id", "fetched_at"]).dropDuplicates(
        ["order_id", "fetched_at"])
    valid = order_docs.join(reasons, ["order_id", "fetched_at"], "left_anti")
    return valid, quarantine


def order_overview(order_docs: DataFrame, history: DataFrame, shipments: DataFrame,
                   financials: DataFrame, threads: DataFrame) -> DataFrame:
    """One line per stored order: latest status, tracking pin, net revenue, thread count."""
    orders = _known_orders(order_docs)
    status = latest_status(history).select("order_id", F.col("status").alias("latest_status"))
    pins = top_per_key(shipments, ["order_id"], [F.col("shipment_id")]).select(
        "order_id", "tracking_pin")
    money = financials.select("order_id", "net_revenue")
    counts = (threads.select("thread_id",
                             F.try_element_at("entities", F.lit(1))["id"].alias("order_id"))
              .filter(F.col("order_id").isNotNull()).distinct()
              .groupBy("order_id").agg(F.count(F.lit(1)).alias("threads")))
    return (orders.join(status, "order_id", "left").join(pins, "order_id", "left")
            .join(money, "order_id", "left").join(counts, "order_id", "left")
            .select("order_id", "latest_status", "tracking_pin",
                    F.col("net_revenue").cast(MONEY).alias("net_revenue"),
                    F.coalesce(F.col("threads"), F.lit(0)).cast("long").alias("threads")))


def new_shipping_orders(order_docs: DataFrame, history: DataFrame) -> DataFrame:
    """Marketplace orders in SHIPPING state not yet stored; the earliest landing wins."""
    incoming = order_docs.filter(F.col("order_state") == "SHIPPING")
    stored = history.select("order_id")
    fresh = incoming.join(stored, "order_id", "left_anti")
    return top_per_key(fresh, ["order_id"], [F.col("fetched_at")])


def shipped_order_import(order_docs: DataFrame, history: DataFrame) -> DataFrame:
    """New SHIPPING orders to store, with line count and first SKU."""
    return new_shipping_orders(order_docs, history).select(
        "order_id", "fetched_at", "created_date",
        F.size("order_lines").cast("int").alias("line_count"),
        F.try_element_at("order_lines", F.lit(1))["offer_sku"].alias("first_sku"))


def backfill_orders(pending: DataFrame, accepted: DataFrame, shipped: DataFrame) -> DataFrame:
    """Backfill from document files: pending orders (the last landing wins), promoted to
    accepted when in the accepted log and to shipped when in the shipped log. Ids only
    in the logs are ignored."""
    last = latest_documents(pending)
    acc = accepted.select("order_id").distinct().withColumn("_acc", F.lit(True))
    shp = shipped.select("order_id").distinct().withColumn("_shp", F.lit(True))
    j = last.join(acc, "order_id", "left").join(shp, "order_id", "left")
    status = (F.when(F.col("_shp"), "shipped").when(F.col("_acc"), ACCEPTED).otherwise(PENDING))
    return j.select("order_id", "fetched_at", status.alias("status"))


def assign_queue(latest: DataFrame, order_docs: DataFrame, shipments: DataFrame) -> DataFrame:
    """Queue of each order from its latest status: acceptance, labelling or tracking."""
    docs = order_docs.select("order_id").distinct().withColumn("_doc", F.lit(True))
    ships = shipments.select("order_id").distinct().withColumn("_ship", F.lit(True))
    j = latest.join(docs, "order_id", "left").join(ships, "order_id", "left")
    doc, ship = F.coalesce(F.col("_doc"), F.lit(False)), F.coalesce(F.col("_ship"), F.lit(False))
    st = F.col("status")
    queue = (F.when((st == "pending_acceptance") & doc, "acceptance")
             .when((st == "accepted") & doc & ~ship, "labelling")
             .when((st == "label_created") & ship, "tracking"))
    return j.select("order_id", "status", "status_at", "history_id", queue.alias("queue"))


# Age buckets of the queue report, as (column, lower bound in days, upper bound in days).
AGE_BUCKETS = (("under_1d", 0, 1), ("d1_to_3", 1, 3), ("d3_to_7", 3, 7), ("over_7d", 7, None))


def queue_aging(latest: DataFrame, order_docs: DataFrame, shipments: DataFrame, as_of) -> DataFrame:
    """Orders per work queue at ``as_of``, with the oldest waiting time and age buckets
    measured from the time the order entered its current status."""
    q = assign_queue(latest, order_docs, shipments).filter(F.col("queue").isNotNull())
    age = (F.lit(as_of).cast("timestamp").cast("double") - F.col("status_at").cast("double")) / 86400.0
    buckets = []
    for name, lo, hi in AGE_BUCKETS:
        cond = age >= lo if hi is None else (age >= lo) & (age < hi)
        buckets.append(F.count_if(cond).alias(name))
    return q.groupBy("queue").agg(F.count(F.lit(1)).alias("orders"),
                                  F.min("status_at").alias("oldest_since"), *buckets)


# Latest statuses of orders that need nothing more.
FINISHED = ("shipped", "cancelled", "shipment_cancelled", "refund_requested")


def stalled_orders(order_docs: DataFrame, history: DataFrame, shipments: DataFrame, api_calls: DataFrame) -> DataFrame:
    """Unfinished orders that acceptance, labelling, tracking and the import all pass over, with
    their last status and their last failed call."""
    docs = order_docs.groupBy("order_id").agg(F.max(F.col("order_state") == "SHIPPING").alias("importable"))
    shipped = shipments.select("order_id").distinct().withColumn("has_shipment", F.lit(True))
    failed = api_calls.filter(~F.col("is_success")).groupBy(F.col("related_id").alias("order_id")).agg(
        F.max(F.struct("timestamp", "call_id", "endpoint", "status_code")).alias("failed"))
    found = latest_status(history).join(docs.withColumn("has_document", F.lit(True)), "order_id", "full_outer") \
        .join(shipped, "order_id", "left").fillna(False, ["has_document", "has_shipment", "importable"])
    status, document, shipment = F.col("status"), F.col("has_document"), F.col("has_shipment")
    picked_up = F.when(status.isNull(), F.col("importable")).when(status == PENDING, document) \
        .when(status == ACCEPTED, document & ~shipment).when(status == LABEL_CREATED, shipment).otherwise(status.isin(*FINISHED))
    return found.filter(~picked_up).join(failed, "order_id", "left").select(
        "order_id", "status", "notes", F.col("status_at").alias("since"), "has_document", "has_shipment",
        F.col("failed.endpoint").alias("failed_endpoint"), F.col("failed.status_code").alias("failed_code"),
        F.col("failed.timestamp").alias("failed_at"))


def order_timeline(history: DataFrame) -> DataFrame:
    """Each order's statuses as periods that follow each other without gaps, with the time spent
    and the history rows in each.

    Rows are compared with the one before them within a day, the first of a day with the last of
    the day before, so an order with very many rows spreads over tasks. Only rows at which
    the status changes are then put in order per order.
    """
    turn = ["timestamp", "history_id"]
    rows = history.select("order_id", "status", *turn, F.to_date("timestamp").alias("day"))
    in_day, by_day = Window.partitionBy("order_id", "day").orderBy(*turn), Window.partitionBy("order_id").orderBy("day")
    days = rows.groupBy("order_id", "day").agg(F.count("*").alias("n"), F.max_by("status", F.struct(*turn)).alias("last"))
    days = days.select("order_id", "day", F.lag("last").over(by_day).alias("yesterday"), F.sum("n").over(by_day).alias("upto"), "n",
                       F.sum("n").over(Window.partitionBy("order_id")).alias("total"))
    placed = rows.withColumn("before", F.lag("status").over(in_day)).withColumn("at", F.row_number().over(in_day)) \
        .join(days, ["order_id", "day"])
    before = F.when(F.col("at") == 1, F.col("yesterday")).otherwise(F.col("before"))
    starts = placed.filter(~before.eqNullSafe(F.col("status"))).select(
        "order_id", "status", *turn, (F.col("upto") - F.col("n") + F.col("at")).alias("place"), "total")
    periods = Window.partitionBy("order_id").orderBy("place")
    left = F.lead("timestamp").over(periods)
    return starts.select(
        "order_id", F.row_number().over(periods).alias("period_no"), "status", F.col("timestamp").alias("entered_at"), left.alias("left_at"),
        F.floor((F.unix_micros(left) - F.unix_micros("timestamp")) / 1_000_000).alias("seconds"),
        (F.coalesce(F.lead("place").over(periods), F.col("total") + 1) - F.col("place")).alias("entries"))
