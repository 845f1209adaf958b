"""Shipping and tracking: label requests, carrier replies, label audits and outcomes,
shipment merges, tracking updates and cancellations.

Remote calls are never made from Spark tasks. Each workflow is split into a table
of requests to send and a decision over the log of recorded calls (``api_calls``),
ordered per order by (timestamp, call_id).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.carrier_xml import parse_reply
from shopfloor.functions.columns import MONEY, join_name, line_label, json_field, strip_ws
from shopfloor.functions.parcel_json import (
    decode_label, first_package, has_packages, parse_parcel_reply,
)
from shopfloor.functions.xml_text import xml_text
from shopfloor.operators.call_sequences import Sequence, match_calls, reply_body
from shopfloor.operators.common import follow_ups, latest_documents, top_per_key

POST = "carrier_post"
PARCEL = "carrier_parcel"
MARKETPLACE = "marketplace"
MAX_LABEL_ATTEMPTS = 3

# Fixed parts of a post-carrier label request.
POST_NAMESPACE = "http://www.example.com/ws/shipment-v8"
POST_SERVICE_CODE = "DOM.EP"
POST_OPTION_CODE = "DC"
POST_WEIGHT_KG = 1.8
POST_DIMENSIONS_CM = (35, 25, 5)
PARCEL_WEIGHT = 2.0

# Carrier codes sent with tracking numbers: post carrier, parcel carrier.
CARRIER_CODE_POST = "CPCL"
CARRIER_CODE_PARCEL = "CPAR"

# Void reply code meaning the label was already transmitted, so a refund is needed.
ALREADY_TRANSMITTED = "8064"


def _tracking_request() -> Column:
    return F.col("request_payload")


def _parcel_result() -> Column:
    return F.when(parcel_success(parse_parcel_reply("response_body")), "label")


# The calls that decide each workflow.
POST_LABELS = Sequence(POST, "CreateShipment", "GetLabel", reply_body, reply_body, starts=MAX_LABEL_ATTEMPTS, same_time=True)
PARCEL_LABELS = Sequence(PARCEL, "ProcessShipment", start_text=_parcel_result, newest=True, unassigned=True)
TRACKING = Sequence(MARKETPLACE, "UpdateTracking", "MarkAsShipped", _tracking_request)
CANCELLATION = Sequence(POST, "VoidShipment", "RequestRefund", reply_body, reply_body)

DEFAULT_SHIPPER = {
    "name": "Shop Warehouse", "street": "100 Example Road", "city": "Toronto",
    "province": "ON", "postal_code": "M5V 0A1", "phone": "555-0100",
}


def _queue_documents(queue: DataFrame, order_docs: DataFrame) -> DataFrame:
    return latest_documents(order_docs).join(queue.select("order_id"), "order_id", "left_semi")


def label_requests_xml(queue: DataFrame, order_docs: DataFrame,
                       shipper: dict | None = None) -> DataFrame:
    """One post-carrier XML label request per queued order; only the first line is
    described (company ``{qty}x {sku}``)."""
    shipper = shipper or DEFAULT_SHIPPER
    d = _queue_documents(queue, order_docs)
    ship = F.col("customer.shipping_address")
    first = F.try_element_at("order_lines", F.lit(1))
    length, width, height = POST_DIMENSIONS_CM
    cols = d.select(
        "order_id",
        join_name(ship["firstname"], ship["lastname"]).alias("name"),
        F.when(first.isNotNull(), line_label(first["quantity"], first["offer_sku"])).alias("company"),
        ship["zip_code"].alias("postal_code"), ship["city"].alias("city"),
        ship["state"].alias("province"),
        F.lit(POST_SERVICE_CODE).alias("service_code"), F.lit(POST_OPTION_CODE).alias("option_code"),
        F.lit(POST_WEIGHT_KG).alias("weight"), F.lit(length).alias("length"),
        F.lit(width).alias("width"), F.lit(height).alias("height"),
        F.col("order_id").alias("reference"), ship["street_1"].alias("_street"))
    doc = F.struct(
        F.struct(
            F.col("service_code").alias("service-code"),
            F.struct(F.lit(shipper["name"]).alias("name"), F.struct(
                F.lit(shipper["street"]).alias("address-line-1"), F.lit(shipper["city"]).alias("city"),
                F.lit(shipper["province"]).alias("prov-state"),
                F.lit(shipper["postal_code"]).alias("postal-zip-code")).alias("address-details"),
                F.lit(shipper["phone"]).alias("contact-phone")).alias("sender"),
            F.struct(F.col("name").alias("name"), F.col("company").alias("company"), F.struct(
                F.col("_street").alias("address-line-1"), F.col("city").alias("city"),
                F.col("province").alias("prov-state"),
                F.col("postal_code").alias("postal-zip-code")).alias("address-details")
            ).alias("destination"),
            F.struct(F.struct(F.col("option_code").alias("option-code")).alias("option")).alias("options"),
            F.struct(F.col("weight").alias("weight"), F.struct(
                F.col("length").alias("length"), F.col("width").alias("width"),
                F.col("height").alias("height")).alias("dimensions")).alias("parcel-characteristics"),
            F.struct(F.col("reference").alias("customer-ref-1")).alias("references"),
        ).alias("delivery-spec"))
    return cols.select(*[c for c in cols.columns if c != "_street"],
                       F.to_xml(doc, {"rowTag": "shipment"}).alias("xml"))


class Sender(NamedTuple):
    """The seller's part of a post-carrier request."""
    name: str = "SELLER"
    phone: str = "5552001000"
    street: str = "WAREHOUSE"
    city: str = "Brenvale"
    province: str = "ON"
    postal_code: str = "A1A1A1"
    customer: str = "0000000"
    contract: str = "0000000"


def label_request_documents(queue: DataFrame, order_docs: DataFrame, sender: Sender = Sender()) -> DataFrame:
    """The post carrier's request document per queued order, as it is sent. The company line
    describes the first order line."""
    ship, line = F.col("customer.shipping_address"), F.try_element_at("order_lines", F.lit(1))
    length, width, height = POST_DIMENSIONS_CM
    document = {f'shipment xmlns="{POST_NAMESPACE}"': {
        "transmit-shipment": "true", "requested-shipping-point": sender.postal_code, "delivery-spec": {
            "service-code": POST_SERVICE_CODE,
            "sender": {"name": sender.name, "company": sender.name, "contact-phone": sender.phone, "address-details": {
                "address-line-1": sender.street, "city": sender.city, "prov-state": sender.province,
                "postal-zip-code": sender.postal_code}},
            "destination": {
                "name": F.concat_ws(" ", ship["firstname"], ship["lastname"]),
                "company": F.when(line.isNotNull(), line_label(line["quantity"], line["offer_sku"])),
                "address-details": {"address-line-1": ship["street_1"], "city": ship["city"], "prov-state": ship["state"],
                                    "postal-zip-code": ship["zip_code"]}},
            "options": {"option": {"option-code": POST_OPTION_CODE}},
            "parcel-characteristics": {"weight": str(POST_WEIGHT_KG), "dimensions": {
                "length": str(length), "width": str(width), "height": str(height)}},
            "preferences": {"show-packing-instructions": "true", "show-postage-rate": "false"},
            "references": {"customer-ref-1": F.col("order_id")},
            "settlement-info": {"paid-by-customer": sender.customer, "contract-id": sender.contract}}}}
    return _queue_documents(queue, order_docs).select("order_id", xml_text(document).alias("xml"))


def attention_all_lines(lines: Column) -> Column:
    """``{qty}x {sku}`` of every line in list order joined by ', ' ('' without lines)."""
    return F.array_join(F.transform(lines, lambda l: line_label(l["quantity"], l["offer_sku"])), ", ")


def label_requests_flat(queue: DataFrame, order_docs: DataFrame) -> DataFrame:
    """Parcel-carrier label request per queued order: the address, all lines in the
    attention field and the order total as declared value."""
    d = _queue_documents(queue, order_docs)
    ship = F.col("customer.shipping_address")
    return d.select(
        "order_id", join_name(ship["firstname"], ship["lastname"]).alias("name"),
        ship["street_1"].alias("street_1"), ship["city"].alias("city"), ship["state"].alias("state"),
        ship["zip_code"].alias("zip_code"), ship["phone"].alias("phone"),
        attention_all_lines(F.col("order_lines")).alias("attention"),
        F.lit(PARCEL_WEIGHT).alias("weight"),
        F.coalesce(F.col("total_price"), F.lit(0)).cast(MONEY).alias("declared_value"),
        F.col("order_id").alias("reference"))


def carrier_responses(api_calls: DataFrame) -> DataFrame:
    """Post-carrier replies as typed columns; ``parsed`` is false for text that is not
    well-formed XML (all parsed columns null then)."""
    sel = api_calls.filter((F.col("service") == POST) & F.col("response_body").isNotNull()
                           & (F.col("response_body") != ""))
    r = parse_reply("response_body")
    return sel.select("call_id", F.col("related_id").alias("order_id"), "endpoint",
                      r.alias("r")).select(
        "call_id", "order_id", "endpoint", "r.parsed", "r.tracking_pin", "r.label_href",
        "r.dest_name", "r.dest_postal", "r.error_code", "r.error_description", "r.refund_ticket")


def _compact_upper(c: Column) -> Column:
    return F.upper(F.replace(c, F.lit(" "), F.lit("")))


def label_checks(doc_ship: Column, dest_postal: Column, dest_name: Column, pin: Column,
                 label_text: Column) -> tuple[Column, Column, Column]:
    """(postal_ok, name_ok, pin_ok); anything missing makes a check false."""
    postal_ok = F.coalesce(_compact_upper(doc_ship["zip_code"]) == _compact_upper(dest_postal),
                           F.lit(False))
    full = F.upper(F.concat(doc_ship["firstname"], F.lit(" "), doc_ship["lastname"]))
    name_ok = F.coalesce(F.contains(F.upper(dest_name), full), F.lit(False))
    pin_ok = F.coalesce(F.contains(label_text, pin), F.lit(False))
    return postal_ok, name_ok, pin_ok


def _with_label_texts(attempts: DataFrame, api_calls: DataFrame) -> DataFrame:
    """Attempts with the body of the earliest GetLabel call at or after each one.

    An order's attempts and label calls are read in one sequence, latest first, in which an
    attempt takes the last label seen. The sequence is cut into days, so an order with very
    many calls spreads over tasks; what finds no label on its day takes the first one of the
    next day that has any.
    """
    labels = api_calls.filter((F.col("service") == POST) & (F.col("endpoint") == "GetLabel")
                              & F.col("related_id").isNotNull() & F.col("timestamp").isNotNull()) \
        .select("related_id", "timestamp", F.col("call_id").alias("id"),
                F.struct(F.col("response_body").alias("text")).alias("label"))
    tried = attempts.select("related_id", "timestamp", F.col("attempt_id").alias("id"),
                            F.struct(*attempts.columns).alias("tried"))
    calls = tried.unionByName(labels, allowMissingColumns=True).withColumn("day", F.to_date("timestamp"))
    seen = Window.partitionBy("related_id", "day").orderBy(
        F.desc("timestamp"), F.col("tried").isNotNull(), F.desc("id")).rowsBetween(Window.unboundedPreceding, 0)
    later_days = Window.partitionBy("day_order").orderBy(F.desc("of_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = calls.groupBy(F.col("related_id").alias("day_order"), F.col("day").alias("of_day")).agg(
        F.min_by("label", F.when(F.col("label").isNotNull(), F.struct("timestamp", "id"))).alias("first_label"))
    days = days.withColumn("next_label", F.last("first_label", ignorenulls=True).over(later_days))
    found = calls.withColumn("label", F.last("label", ignorenulls=True).over(seen)).filter(F.col("tried").isNotNull()) \
        .join(days, (F.col("related_id") == F.col("day_order")) & (F.col("day") == F.col("of_day")), "left")
    label = F.coalesce("label", "next_label")
    return found.select("tried.*", label["text"].alias("label_text"), label.isNotNull().alias("has_label"))


def _parsed_creates(api_calls: DataFrame) -> DataFrame:
    """CreateShipment calls with parsed replies."""
    sel = api_calls.filter((F.col("service") == POST) & (F.col("endpoint") == "CreateShipment")
                           & F.col("related_id").isNotNull())
    return sel.select("related_id", F.col("call_id").alias("attempt_id"), "timestamp", "is_success",
                      parse_reply("response_body").alias("r"))


def _ship_addresses(order_docs: DataFrame) -> DataFrame:
    return latest_documents(order_docs).select(
        F.col("order_id").alias("related_id"), F.col("customer.shipping_address").alias("ship"))


def label_audit(api_calls: DataFrame, order_docs: DataFrame) -> DataFrame:
    """Audit each successful shipment-info reply against its order document and label."""
    creates = _parsed_creates(api_calls).filter(
        F.col("is_success") & F.col("r.parsed") & (F.col("r.root") == "shipment-info"))
    j = _with_label_texts(creates, api_calls).join(_ship_addresses(order_docs), "related_id", "left")
    postal_ok, name_ok, pin_ok = label_checks(F.col("ship"), F.col("r.dest_postal"),
                                              F.col("r.dest_name"), F.col("r.tracking_pin"),
                                              F.col("label_text"))
    return j.select(F.col("attempt_id").alias("call_id"), F.col("related_id").alias("order_id"),
                    F.col("r.tracking_pin").alias("tracking_pin"),
                    postal_ok.alias("postal_ok"), name_ok.alias("name_ok"), pin_ok.alias("pin_ok"),
                    (postal_ok & name_ok & pin_ok).alias("valid"))


def decide_labels(api_calls: DataFrame, order_docs: DataFrame, require_label: bool) -> DataFrame:
    """Label outcome per order from its first CreateShipment calls."""
    return label_decisions(match_calls(api_calls, {"post_labels": POST_LABELS}), order_docs, require_label)


def label_decisions(attempts: DataFrame, order_docs: DataFrame, require_label: bool) -> DataFrame:
    """Label outcome per order from its matched attempts (``first``) and the label call behind
    each (``later``).

    An attempt succeeds when the call succeeded and its reply is a shipment-info with a
    tracking pin (and, when ``require_label``, a GetLabel call follows it). The first
    success decides: a valid label gives ``label_created``, an invalid one
    ``shipping_failed`` (ShippingLabelValidation) with no retry. No success gives
    ``shipping_failed`` (ShippingLabelCreation).
    """
    label = F.get("later", F.lit(0))
    a = attempts.select(F.col("order_id").alias("related_id"), F.col("nth").alias("attempt"), F.col("first.call_id").alias("attempt_id"),
                        "first.timestamp", "first.is_success", parse_reply(F.col("first.text")).alias("r"),
                        label["text"].alias("label_text"), label.isNotNull().alias("has_label"))
    ok = (F.col("is_success") & F.col("r.parsed") & (F.col("r.root") == "shipment-info")
          & F.col("r.tracking_pin").isNotNull())
    if require_label:
        ok = ok & F.col("has_label")
    a = a.withColumn("ok", F.coalesce(ok, F.lit(False)))
    summary = a.groupBy("related_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("last_ts"),
        F.min("timestamp").alias("first_ts"),
        F.min(F.when(F.col("ok"), F.struct(
            "attempt", "attempt_id", "timestamp", F.col("r.tracking_pin").alias("pin"),
            F.col("r.label_href").alias("href"), F.col("r.dest_postal").alias("postal"),
            F.col("r.dest_name").alias("dest"), "label_text"))).alias("win"))
    j = summary.join(_ship_addresses(order_docs), "related_id", "left")
    w = F.col("win")
    postal_ok, name_ok, pin_ok = label_checks(F.col("ship"), w["postal"], w["dest"], w["pin"],
                                              w["label_text"])
    valid = postal_ok & name_ok & pin_ok
    outcome = F.when(w.isNull(), "shipping_failed").when(valid, "label_created") \
        .otherwise("shipping_failed")
    process = F.when(w.isNull(), "ShippingLabelCreation") \
        .when(~valid, "ShippingLabelValidation")
    return j.select(
        F.col("related_id").alias("order_id"), outcome.alias("outcome"),
        process.alias("failure_process"),
        F.when(w.isNull(), F.col("n")).otherwise(w["attempt"]).cast("int").alias("attempts"),
        w["attempt_id"].alias("deciding_call_id"), w["pin"].alias("tracking_pin"),
        w["href"].alias("label_href"),
        F.coalesce(w["timestamp"], F.col("last_ts")).alias("decided_at"),
        F.col("first_ts").alias("first_attempt_at"))


def label_outcomes(api_calls: DataFrame, order_docs: DataFrame) -> DataFrame:
    return decide_labels(api_calls, order_docs, require_label=True).select(
        "order_id", "outcome", "failure_process", "attempts", "deciding_call_id", "tracking_pin")


def label_creation(queue: DataFrame, api_calls: DataFrame, order_docs: DataFrame) -> DataFrame:
    """Label outcome for each shippable order that has a CreateShipment call."""
    d = decide_labels(api_calls, order_docs, require_label=False)
    d = d.join(queue.select("order_id"), "order_id", "left_semi")
    return d.select("order_id", "outcome", "tracking_pin", "label_href", "failure_process")


def merge_shipments(shipments: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge label results (``order_id, tracking_pin, label_href``) into shipments.

    One row per order in either input. A change sets pin and label URL where it has
    values; an order without a shipment gets a new row (null shipment_id). A change
    whose pin already belongs to another order's shipment, or to a change of an order
    with a smaller id, is rejected and the row stays as it was. Replaying the same changes gives the same table.
    """
    ch = changes.select("order_id", F.col("tracking_pin").alias("c_pin"),
                        F.col("label_href").alias("c_href"))
    owners = shipments.filter(F.col("tracking_pin").isNotNull()).select(
        F.col("order_id").alias("owner"), F.col("tracking_pin").alias("c_pin"))
    first = ch.filter(F.col("c_pin").isNotNull()).groupBy("c_pin").agg(F.min("order_id").alias("owner"))
    clash = ch.join(owners, "c_pin").filter(F.col("owner") != F.col("order_id")).select("order_id") \
        .unionByName(ch.join(first, "c_pin").filter(F.col("owner") != F.col("order_id")).select("order_id")) \
        .select("order_id").distinct().withColumn("rejected", F.lit(True))
    ch = ch.join(clash, "order_id", "left")
    base = shipments.select("order_id", "shipment_id", "tracking_pin", "label_url")
    j = base.join(ch, "order_id", "full_outer")
    rej = F.coalesce(F.col("rejected"), F.lit(False))
    take = F.col("c_pin").isNotNull() | F.col("c_href").isNotNull()
    return j.select(
        "order_id", "shipment_id",
        F.when(~rej, F.coalesce(F.col("c_pin"), F.col("tracking_pin"))).otherwise(F.col("tracking_pin"))
        .alias("tracking_pin"),
        F.when(~rej, F.coalesce(F.col("c_href"), F.col("label_url"))).otherwise(F.col("label_url"))
        .alias("label_url"),
        F.when(take, rej).otherwise(F.lit(False)).alias("rejected"))


def _tracking_result(update: Column, mark: Column) -> Column:
    """Struct of outcome, stage (where it failed) and decided_at for an UpdateTracking call and
    the MarkAsShipped call after it (null if there is none)."""
    updated, marked = update["is_success"], F.coalesce(mark["is_success"], F.lit(False))
    return F.struct(
        F.when(updated & marked, "shipped").otherwise("tracking_failed").alias("outcome"),
        F.when(~updated, "UpdateTracking").when(~marked, "MarkAsShipped").alias("stage"),
        F.when(updated & mark.isNotNull(), mark["timestamp"]).otherwise(update["timestamp"]).alias("decided_at"))


def tracking_outcomes(api_calls: DataFrame) -> DataFrame:
    """Shipped or tracking_failed per order from its first UpdateTracking call and the
    MarkAsShipped call after it."""
    return tracking_decisions(match_calls(api_calls, {"tracking": TRACKING}))


def tracking_decisions(updates: DataFrame) -> DataFrame:
    return updates.withColumn("r", _tracking_result(F.col("first"), F.get("later", F.lit(0)))).select(
        "order_id", "r.outcome", "r.stage", json_field("first.text", "$.carrier_code").alias("carrier_code"),
        json_field("first.text", "$.tracking_number").alias("tracking_number"), "r.decided_at")


def tracking_requests(queue: DataFrame, api_calls: DataFrame) -> DataFrame:
    """Tracking update request per queued shipment: carrier code and number as JSON."""
    parcel = api_calls.filter(F.col("service") == PARCEL).select(
        F.col("related_id").alias("order_id")).distinct().withColumn("_parcel", F.lit(True))
    j = queue.join(parcel, "order_id", "left")
    code = F.when(F.col("_parcel"), CARRIER_CODE_PARCEL).otherwise(CARRIER_CODE_POST)
    body = F.to_json(F.struct(code.alias("carrier_code"), F.col("tracking_pin").alias("tracking_number")),
                     {"ignoreNullFields": "false"})
    return j.withColumn("carrier_code", code).withColumn("request_json", body).drop("_parcel")


def tracking_update(queue: DataFrame, api_calls: DataFrame) -> DataFrame:
    """Tracking outcome per queued shipment from marketplace calls at or after the
    shipment was created."""
    req = tracking_requests(queue, api_calls)
    anchors = req.select(F.col("order_id").alias("related_id"), "shipment_id", "tracking_pin",
                         "request_json", F.col("created_at").alias("anchor_ts"))
    ups = follow_ups(anchors, api_calls, MARKETPLACE, "UpdateTracking", 1, anchor_key="shipment_id",
                     inclusive=True)
    update = F.when(F.col("f_id").isNotNull(), F.struct(F.col("f_ts").alias("timestamp"), F.col("f_ok").alias("is_success")))
    ups = ups.select("related_id", "shipment_id", "tracking_pin", "request_json", update.alias("update"),
                     F.col("f_ts").alias("anchor_ts"), F.col("f_id").alias("anchor_id"))
    marks = follow_ups(ups, api_calls, MARKETPLACE, "MarkAsShipped", 1, partition_by="shipment_id")
    mark = F.when(F.col("f_id").isNotNull(), F.struct(F.col("f_ts").alias("timestamp"), F.col("f_ok").alias("is_success")))
    result = F.when(F.col("update").isNotNull(), _tracking_result(F.col("update"), mark))
    return marks.withColumn("r", result).select("shipment_id", F.col("related_id").alias("order_id"), "tracking_pin", "request_json",
                                                "r.outcome", "r.stage", "r.decided_at")


def shipment_urls(label_url: Column) -> tuple[Column, Column]:
    """(shipment URL = label URL before its first '/label', refund URL = that + '/refund')."""
    shipment = F.when(label_url.isNotNull(), F.substring_index(label_url, "/label", 1))
    return shipment, F.concat(shipment, F.lit("/refund"))


def cancellation_targets(identifiers: DataFrame, shipments: DataFrame, kind: str) -> DataFrame:
    """Match identifiers to shipments by ``kind`` (shipment_id, order_id or tracking_pin).

    Unmatched identifiers are reported as ``not_found``; shipments already cancelled or
    with a refund requested are ``skip``; the rest are ``void``.
    """
    if kind not in ("shipment_id", "order_id", "tracking_pin"):
        raise ValueError(f"unknown identifier kind {kind!r}")
    ids = identifiers.select("identifier").dropna().distinct()
    key = F.col("identifier").try_cast("long") if kind == "shipment_id" else F.col("identifier")
    ids = ids.withColumn("_key", key)
    sh = shipments.select(F.col(kind).alias("_key"), "shipment_id", "order_id", "tracking_pin",
                          "status", "label_url")
    j = ids.join(sh, "_key", "left")
    j = top_per_key(j, ["identifier"], [F.col("shipment_id").asc_nulls_last()])
    action = F.when(F.col("shipment_id").isNull() & F.col("order_id").isNull(), "not_found") \
        .when(F.col("status").isin("cancelled", "refund_requested"), "skip").otherwise("void")
    shipment_url, refund_url = shipment_urls(F.col("label_url"))
    return j.select("identifier", "shipment_id", "order_id", "tracking_pin", action.alias("action"),
                    shipment_url.alias("shipment_url"), refund_url.alias("refund_url"))


def cancellation_decisions(voids: DataFrame) -> DataFrame:
    """What each order's first void call (``first``) and the refund request after it (``later``)
    decide: outcome, refund_ticket and error_code, and the shipment's new status and notes
    (null where it stays as it is)."""
    refund = F.get("later", F.lit(0))
    read = voids.select("order_id", F.col("first.status_code").alias("code"), F.coalesce("first.text", F.lit("")).alias("body"),
                        parse_reply(F.col("first.text")).alias("reply"),
                        F.when(refund["status_code"] == 200, parse_reply(refund["text"])["refund_ticket"]).alias("ticket"))
    error, ticket = F.col("reply.error_code"), F.col("ticket")
    sent = error == ALREADY_TRANSMITTED
    outcome = F.when(F.col("code") == 204, "cancelled") \
        .when(sent, F.when(ticket.isNotNull(), "refund_requested").otherwise("refund_failed")).otherwise("cancellation_failed")
    status = F.when(F.col("code").isNull(), "cancellation_failed").when(outcome != "refund_failed", outcome)
    failed = F.lit("Failed to void shipment. ")
    notes = F.when(F.col("code") == 204, "Shipment successfully voided.") \
        .when(F.col("code").isNull(), F.concat(F.lit("Network error during void: "), "body")) \
        .when(sent, F.concat(F.lit("Refund requested. Service Ticket ID: "), ticket)) \
        .when(error.isNull(), F.concat(failed, F.lit("Unparsable API response: "), "body")) \
        .otherwise(F.concat(failed, F.lit("CP Error: "), error, F.lit(" - "),
                            F.coalesce("reply.error_description", F.lit("No description provided."))))
    return read.select("order_id", outcome.alias("outcome"), F.when(outcome == "refund_requested", ticket).alias("refund_ticket"),
                       error.alias("error_code"), status.alias("status"), notes.alias("notes"))


def recorded_cancellations(api_calls: DataFrame) -> DataFrame:
    return cancellation_decisions(match_calls(api_calls, {"cancellation": CANCELLATION}))


def cancellation_outcomes(api_calls: DataFrame) -> DataFrame:
    """Cancelled, refund requested, refund failed or cancellation failed per order from
    its first VoidShipment reply and the RequestRefund call after it."""
    return recorded_cancellations(api_calls).drop("status", "notes")


def cancelled_shipments(shipments: DataFrame, decisions: DataFrame) -> DataFrame:
    """shipment_id, order_id and the new status and notes of the shipments that cancellations
    change: those with a label that are neither cancelled nor refunded yet."""
    open_ones = shipments.filter("label_url <> '' and coalesce(status, '') not in ('cancelled', 'refund_requested')")
    return open_ones.select("shipment_id", "order_id").join(
        decisions.filter("status is not null").select("order_id", "status", "notes"), "order_id")


def bulk_cancellation(identifiers: DataFrame, shipments: DataFrame, api_calls: DataFrame) -> DataFrame:
    """Cancellation outcome per identifier (an order id), with the shipment's new notes."""
    t = cancellation_targets(identifiers, shipments, "order_id")
    d = recorded_cancellations(api_calls).drop("status")
    j = t.join(d, "order_id", "left")
    outcome = F.when(F.col("action") == "not_found", "not_found") \
        .when(F.col("action") == "skip", "skipped") \
        .when(F.col("shipment_url").isNull(), "error") \
        .otherwise(F.col("outcome"))
    return j.select("identifier", "shipment_id", outcome.alias("outcome"),
                    F.when(outcome == "refund_requested", F.col("refund_ticket")).alias("refund_ticket"),
                    "shipment_url", "refund_url", F.when(outcome == F.col("outcome"), F.col("notes")).alias("notes"))


def parcel_success(reply: Column) -> Column:
    """Whether a parcel call gave a label."""
    return F.coalesce(F.col("is_success") & (reply["error"].isNull() | (reply["error"] == "")) & has_packages(reply), F.lit(False))


def label_artifacts(api_calls: DataFrame) -> DataFrame:
    """Parcel-carrier replies as a label table: pin, decoded label and file name for
    successes, the carrier's error for failures."""
    sel = api_calls.filter((F.col("service") == PARCEL) & (F.col("endpoint") == "ProcessShipment"))
    r = parse_parcel_reply("response_body")
    p = first_package(r)
    err = r["error"]
    success = parcel_success(r)
    pin = strip_ws(p["barcode"])
    oid = r["shipment"]["order_id"]
    return sel.select(
        "call_id", F.when(success, oid).otherwise(F.coalesce(oid, F.col("related_id"))).alias("order_id"),
        success.alias("success"),
        F.when(success, pin).alias("tracking_pin"),
        F.when(success, F.concat(oid, F.lit("_"), pin, F.lit(".pdf"))).alias("file_name"),
        F.when(success, decode_label(p["label"])).alias("label"),
        F.when(~success, err).alias("error"))


def parcel_labels(queue: DataFrame, order_docs: DataFrame, api_calls: DataFrame) -> DataFrame:
    """Parcel-carrier label requests for queued orders and the outcome of each order's
    latest ProcessShipment reply."""
    req = label_requests_flat(queue, order_docs).select(
        "order_id", F.col("name").alias("receiver"), "attention", "declared_value", "weight")
    calls = api_calls.filter((F.col("service") == PARCEL) & (F.col("endpoint") == "ProcessShipment"))
    latest = top_per_key(calls, ["related_id"], [F.col("timestamp").desc(), F.col("call_id").desc()])
    r = parse_parcel_reply("response_body")
    p = first_package(r)
    success = F.coalesce(F.col("is_success") & has_packages(r), F.lit(False))
    latest = latest.select(F.col("related_id").alias("order_id"), success.alias("ok"),
                           strip_ws(p["barcode"]).alias("pin"), decode_label(p["label"]).alias("lbl"),
                           r["error"].alias("err"), F.lit(True).alias("has_call"))
    j = req.join(latest, "order_id", "left")
    ok = F.coalesce(F.col("ok"), F.lit(False))
    outcome = F.when(F.col("has_call").isNull(), None).when(ok, "label_created").otherwise("failed")
    return j.select(
        "order_id", "receiver", "attention", "declared_value", "weight", outcome.alias("outcome"),
        F.when(ok, F.col("pin")).alias("tracking_pin"),
        F.when(ok, F.concat(F.col("order_id"), F.lit("_"), F.col("pin"), F.lit(".pdf"))).alias("file_name"),
        F.when(ok, F.col("lbl")).alias("label"),
        F.when(outcome == "failed", F.col("err")).alias("error"))


SHIPMENT_COLUMNS = ("shipment_id", "order_id", "tracking_pin", "label_pdf_path", "label_url",
                    "created_at", "status", "notes")


def update_shipments(shipments: DataFrame, changes: DataFrame) -> DataFrame:
    """Shipments with per-order changes applied: every shipment column present in
    ``changes`` (one row per order) takes the change's value where it is not null."""
    cols = [c for c in SHIPMENT_COLUMNS if c in changes.columns and c not in ("order_id", "shipment_id")]
    ch = changes.select("order_id", *[F.col(c).alias(f"_new_{c}") for c in cols])
    j = shipments.join(ch, "order_id", "left")
    return j.select(*[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in cols else F.col(c)
                      for c in shipments.columns])


def new_shipment_rows(decisions: DataFrame, base_id, label_dir: str) -> DataFrame:
    """Shipment rows created for labelled orders (``order_id, outcome, tracking_pin,
    label_href, first_attempt_at``): pin, label URL and file path only on success."""
    ok = F.col("outcome") == "label_created"
    return decisions.select(
        (base_id + F.monotonically_increasing_id()).alias("shipment_id"), "order_id",
        F.when(ok, F.col("tracking_pin")).alias("tracking_pin"),
        F.when(ok, F.concat(F.lit(label_dir.rstrip("/") + "/"), F.col("order_id"), F.lit(".pdf")))
        .alias("label_pdf_path"),
        F.when(ok, F.col("label_href")).alias("label_url"),
        F.col("first_attempt_at").alias("created_at"),
        F.lit(None).cast("string").alias("status"), F.lit(None).cast("string").alias("notes"))


def carrier_error_summary(api_calls: DataFrame) -> DataFrame:
    """Post-carrier error replies per endpoint, code and description: replies, distinct
    orders, first and last time seen."""
    sel = api_calls.filter((F.col("service") == POST) & F.col("response_body").isNotNull()
                           & (F.col("response_body") != ""))
    r = parse_reply("response_body")
    errs = sel.select("endpoint", "related_id", "timestamp", r["error_code"].alias("error_code"),
                      r["error_description"].alias("error_description")) \
        .filter(F.col("error_code").isNotNull())
    return errs.groupBy("endpoint", "error_code", "error_description").agg(
        F.count(F.lit(1)).alias("replies"), F.countDistinct("related_id").alias("orders"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
