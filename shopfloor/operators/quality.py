"""Data quality and run reporting: integrity violations and remote-call summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.catalogue import variant_rows


def _missing(c: Column) -> Column:
    return c.isNull() | (c == "")


def _rows(df: DataFrame, table: str, rule: str, key: Column) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     key.cast("string").alias("row_key"))


def integrity_violations(history: DataFrame, shipments: DataFrame, order_docs: DataFrame,
                         bom: DataFrame, listings: DataFrame, components: DataFrame,
                         catalogue: DataFrame) -> DataFrame:
    """Key, uniqueness, not-null, foreign-key and required-field violations, one row per
    violating row and rule."""
    orders = order_docs.select("order_id").distinct()
    fk_hist = _rows(history.join(orders, "order_id", "left_anti"), "status_history", "fk_order",
                    F.col("history_id"))
    fk_ship = _rows(shipments.join(orders, "order_id", "left_anti"), "shipments", "fk_order",
                    F.col("shipment_id"))
    dup_pins = shipments.filter(F.col("tracking_pin").isNotNull()).groupBy("tracking_pin") \
        .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("tracking_pin")
    uniq = _rows(shipments.join(dup_pins, "tracking_pin", "left_semi"), "shipments", "unique_pin",
                 F.col("shipment_id"))
    bom_key = F.concat_ws(":", F.col("variant_id").cast("string"), F.col("component_id").cast("string"))
    fk_var = _rows(bom.join(listings.select("variant_id").distinct(), "variant_id", "left_anti"),
                   "bom", "fk_variant", bom_key)
    fk_comp = _rows(bom.join(components.select("component_id"), "component_id", "left_anti"),
                    "bom", "fk_component", bom_key)
    bp = F.col("base_product")
    bad_product = catalogue.filter(_missing(bp["product_id"]) | _missing(bp["brand"])
                                   | _missing(bp["model"]))
    bad_variant = variant_rows(catalogue).filter(_missing(F.col("v.sku")))
    required = _rows(bad_product.select("entry_no").unionByName(bad_variant.select("entry_no")),
                     "catalogue", "required", F.col("entry_no"))
    not_null = _rows(components.filter(_missing(F.col("name")) | _missing(F.col("type"))),
                     "components", "not_null", F.col("component_id"))
    return fk_hist.unionByName(fk_ship).unionByName(uniq).unionByName(fk_var) \
        .unionByName(fk_comp).unionByName(required).unionByName(not_null).distinct()


def call_summary(api_calls: DataFrame) -> DataFrame:
    """Remote calls per service, endpoint and UTC day: made, succeeded, failed,
    network errors and distinct orders touched."""
    return api_calls.groupBy("service", "endpoint", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("is_success")).alias("succeeded"),
        F.count_if(~F.col("is_success")).alias("failed"),
        F.count_if(F.col("status_code").isNull()).alias("network_errors"),
        F.countDistinct("related_id").alias("orders"))


def workflow_summary(outcomes: DataFrame, success_value: str) -> DataFrame:
    """Orders found, succeeded and failed in one workflow run (``outcome`` column)."""
    return outcomes.agg(
        F.count(F.lit(1)).alias("found"),
        F.count_if(F.col("outcome") == success_value).alias("succeeded"),
        F.count_if(F.col("outcome").isNotNull() & (F.col("outcome") != success_value)).alias("failed"))
