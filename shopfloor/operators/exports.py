"""The marketplace's order CSV export: address checks, already-exported flags, SKU
remapping, the parcel carrier's import manifest, and label results written back.

Export cells are raw text; comparisons are exact unless stated.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.columns import MONEY, int_or_null, join_name, strip_ws
from shopfloor.functions.parcel_json import first_package, has_packages, parse_parcel_reply
from shopfloor.operators.common import top_per_key

AWAITING = "Awaiting shipment"
SHIPPED = "Shipped"
FAILED = "Failed"

# Billing/shipping fields compared for mismatches, with the label reported for each.
ADDRESS_CHECKS = (
    ("First Name", "billing_first_name", "shipping_first_name"),
    ("Last Name", "billing_last_name", "shipping_last_name"),
    ("Street 1", "billing_street_1", "shipping_street_1"),
)


@dataclasses.dataclass(frozen=True)
class Shipper:
    """Who ships the parcels, and where the carrier picks them up."""

    number: str = ""
    name: str = ""
    street_1: str = ""
    street_2: str = ""
    city: str = ""
    state: str = ""
    zip: str = ""
    country: str = "CA"
    phone: str = ""
    email: str = ""


# The columns of the parcel carrier's import file, in its order. ``{name}`` is a field of the
# manifest, ``{shipper.name}`` one of the shipper; all else stands as written.
IMPORT_LAYOUT = {
    "Delivery Address ID": "{reference}",
    "Delivery Address Attention": "{attention}",
    "Delivery Address Name": "{name}",
    "Delivery Address Line 1": "{street_1}",
    "Delivery Address Line 2": "{street_2}",
    "Delivery Address Line 3": "{street_3}",
    "Delivery Address City": "{city}",
    "Delivery Address Province": "{state}",
    "Delivery Address Postal Code": "{zip}",
    "Delivery Address Country": "CA",
    "Delivery Address Phone": "{phone}",
    "Delivery Address Phone Extension": "",
    "Delivery Address Residential": "",
    "Delivery Address Email": "{email}",
    "Send Email To Delivery Address": "1",
    "No Signature Required": "0",
    "Signature": "SR",
    "Service Type": "1",
    "Total Number Of Pieces": "{pieces}",
    "Total Weight": "2",
    "Shipper Num": "{shipper.number}",
    "Collect Shipper Num": "",
    "Shipping Date": "{ship_date}",
    "Pickup Address ID": "",
    "Pickup Address Name": "{shipper.name}",
    "Pickup Address Line 1": "{shipper.street_1}",
    "Pickup Address Line 2": "{shipper.street_2}",
    "Pickup Address Line 3": "",
    "Pickup Address City": "{shipper.city}",
    "Pickup Address Province": "{shipper.state}",
    "Pickup Address Postal Code": "{shipper.zip}",
    "Pickup Address Country": "{shipper.country}",
    "Pickup Address Attention": "",
    "Pickup Address Phone": "{shipper.phone}",
    "Pickup Address Phone Extension": "",
    "Pickup Address Residential": "0",
    "Pickup Address Email": "{shipper.email}",
    "Send Email To Pickup Address": "0",
    "Premium": "N",
    "Chain Of Signature": "0",
    "Dangerous Goods": "0",
    "Instruction": "",
    "Description": "",
    "Handling": "0",
    "Handling Type": "",
    "Weight Unit": "L",
    "Dimension Unit": "l",
    "Package Length": "14",
    "Package Width": "10",
    "Package Height": "2",
    "Extra Care": "0",
    "Total Declared Value": "{declared_value}",
    "Reference": "{reference}",
    "Alternative Reference": "",
    "Cost Centre": "",
    "Store Num": "",
    "COD Type": "N",
    "COD Amount 1": "0",
    "Post Dated Cheque 1": "",
    "COD Amount 2": "0",
    "Post Dated Cheque 2": "",
    "COD Amount 3": "0",
    "Post Dated Cheque 3": "",
    "Box Id": "",
}


def mismatch_list() -> Column:
    """Labels of the address fields whose billing and shipping values differ
    (exact; two nulls agree)."""
    return F.array_compact(F.array(*[
        F.when(~F.col(b).eqNullSafe(F.col(s)), F.lit(label)) for label, b, s in ADDRESS_CHECKS]))


def address_mismatches(export: DataFrame) -> DataFrame:
    """Export rows (repeats included) whose billing and shipping address differ."""
    return export.select("order_number", "offer_sku", mismatch_list().alias("mismatches")) \
        .filter(F.size("mismatches") > 0)


def already_exported(export: DataFrame, ledger_numbers: DataFrame) -> DataFrame:
    """Awaiting order numbers already in the import ledger, sorted ascending."""
    awaiting = export.filter(F.col("status") == AWAITING).select("order_number")
    return awaiting.intersect(ledger_numbers.select("order_number")).orderBy("order_number")


def remap_skus(export: DataFrame, listings: DataFrame) -> DataFrame:
    """Export rows with ``sku``: the listing's universal SKU when it has one, else the
    offer SKU. Joined by exact shop SKU."""
    m = listings.filter(F.col("universal_sku").isNotNull()).select(
        F.col("shop_sku").alias("offer_sku"), "universal_sku")
    m = top_per_key(m, ["offer_sku"], [F.col("universal_sku").desc()])
    return export.join(m, "offer_sku", "left").withColumn(
        "sku", F.coalesce(F.col("universal_sku"), F.col("offer_sku"))).drop("universal_sku")


def _clean(c: str) -> Column:
    return F.coalesce(strip_ws(c), F.lit(""))


def carrier_manifest(export: DataFrame, listings: DataFrame, as_of: dt.date,
                     ledger_numbers: DataFrame | None = None) -> DataFrame:
    """The parcel carrier's import manifest: one row per awaiting export row.

    ``as_of`` is the run date; the ship date is the next day. ``already`` flags
    references present in the import ledger; mismatches are flags only. ``street_3`` holds
    additional address information.
    """
    rows = remap_skus(export.filter(F.col("status") == AWAITING), listings)
    if ledger_numbers is not None:
        seen = ledger_numbers.select(F.col("order_number").alias("_ref")).distinct() \
            .withColumn("already", F.lit(True))
        rows = rows.join(seen, rows["order_number"] == seen["_ref"], "left").drop("_ref")
    else:
        rows = rows.withColumn("already", F.lit(False))
    ship_date = (as_of + dt.timedelta(days=1)).strftime("%Y%m%d")
    amount = F.col("total_order_amount").try_cast(MONEY)
    return rows.select(
        F.col("order_number").alias("reference"),
        F.concat(F.col("quantity"), F.lit("x "), F.col("sku")).alias("attention"),
        int_or_null("quantity").alias("pieces"),
        F.coalesce(amount, F.lit(0).cast(MONEY)).alias("declared_value"),
        F.lit(ship_date).alias("ship_date"),
        join_name(strip_ws("shipping_first_name"), strip_ws("shipping_last_name")).alias("name"),
        _clean("shipping_street_1").alias("street_1"), _clean("shipping_street_2").alias("street_2"),
        _clean("shipping_additional_info").alias("street_3"),
        _clean("shipping_city").alias("city"), _clean("shipping_state").alias("state"),
        _clean("shipping_zip").alias("zip"), _clean("shipping_phone").alias("phone"),
        _clean("shipping_email").alias("email"),
        mismatch_list().alias("mismatches"),
        F.coalesce(F.col("already"), F.lit(False)).alias("already"))


def import_file_rows(manifest: DataFrame, shipper: Shipper) -> DataFrame:
    """The manifest in the layout that the carrier imports, all columns as text. A field that
    the manifest lacks or holds as null is empty."""
    def cell(value: str) -> Column:
        field = value.strip("{}")
        if field == value:
            return F.lit(value)
        if field.startswith("shipper."):
            return F.lit(getattr(shipper, field.removeprefix("shipper.")))
        return F.coalesce(F.col(field).cast("string"), F.lit("")) if field in manifest.columns else F.lit("")

    return manifest.select(*[cell(value).alias(header) for header, value in IMPORT_LAYOUT.items()])


def apply_label_results(export: DataFrame, api_calls: DataFrame, changed: str | None = None) -> DataFrame:
    """Write parcel-carrier label results back onto the export.

    Only awaiting rows change, from the order's latest ProcessShipment reply: a reply
    with packages makes the row Shipped with the first package's barcode as tracking
    number; any other reply makes it Failed. Rows without a call are unchanged. With
    ``changed``, a column of that name tells which rows were written to.
    """
    calls = api_calls.filter((F.col("service") == "carrier_parcel")
                             & (F.col("endpoint") == "ProcessShipment"))
    latest = top_per_key(calls, ["related_id"], [F.col("timestamp").desc(), F.col("call_id").desc()])
    r = parse_parcel_reply("response_body")
    latest = latest.select(
        F.col("related_id").alias("_order"),
        F.coalesce(F.col("is_success") & has_packages(r), F.lit(False)).alias("_ok"),
        strip_ws(first_package(r)["barcode"]).alias("_pin"))
    j = export.join(latest, export["order_number"] == latest["_order"], "left")
    awaiting = F.col("status") == AWAITING
    has_call = F.col("_order").isNotNull()
    status = F.when(awaiting & has_call, F.when(F.col("_ok"), SHIPPED).otherwise(FAILED)) \
        .otherwise(F.col("status"))
    tracking = F.when(awaiting & has_call & F.col("_ok"), F.col("_pin")) \
        .otherwise(F.col("tracking_number"))
    return j.select(*[c for c in export.columns if c not in ("status", "tracking_number")],
                    status.alias("status"), tracking.alias("tracking_number"),
                    *([F.coalesce(awaiting & has_call, F.lit(False)).alias(changed)] if changed else []))
