"""Settlement ledger: per-order money measures, statements, typed intake and tax.

The ledger is the marketplace's export, all text. Amounts look like ``-$1,234.50``;
unparsable amounts add nothing but their rows are kept. Sums run on decimals
(never floats) and are cast back to decimal(18,2) once, at the end.

Plan shape: one scan, a partial aggregate per task, one shuffle on order id, a
final aggregate. Partial aggregation makes a hot order id harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.columns import (
    MONEY, int_or_null, parse_ledger_date, parse_ledger_timestamp, parse_money, strip_ws,
)
from shopfloor.operators.common import rank_within, top_per_key

# Ledger row types that feed the order measures, as exported by the marketplace.
ORDER_AMOUNT = "Order amount"
ORDER_AMOUNT_TAX = "Order amount tax"
COMMISSION = "Commission"
COMMISSION_TAX = "Commission tax"
COMMISSION_REFUND = "Commission refund"
COMMISSION_TAX_REFUND = "Commission tax refund"
ORDER_AMOUNT_REFUND = "Order amount refund"
ORDER_AMOUNT_TAX_REFUND = "Order amount tax refund"
SHIPPING_TAX = "Shipping tax"

# Tax codes reported by the tax summary, in column order.
TAX_CODES = ("GST", "HST", "QST", "EHF", "PST")

MEASURES = ("selling_price", "taxes", "commission", "commission_tax",
            "refunded_amount", "refunded_tax", "net_revenue")


def order_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows that belong to an order: the id as exported, not null, '' or '-'."""
    oid = F.col("order_id")
    return ledger.filter(oid.isNotNull() & (oid != "") & (oid != "-"))


def _sum_type(type_name: str, value: Column, absolute: bool = False) -> Column:
    v = F.abs(value) if absolute else value
    return F.sum(F.when(F.col("type") == type_name, v))


def with_amount(rows: DataFrame) -> DataFrame:
    """Order rows with the amount parsed once, as ``amt``, before any aggregate."""
    return rows.select("order_id", "type", parse_money("amount").alias("amt"),
                       *[c for c in ("description",) if c in rows.columns])


def measure_aggregates() -> list[Column]:
    """The six summed measures as aggregate expressions over ``type`` and ``amt``."""
    amount = F.col("amt")
    zero = F.lit(0).cast(MONEY)
    return [
        F.coalesce(_sum_type(ORDER_AMOUNT, amount), zero).alias("selling_price"),
        F.coalesce(_sum_type(ORDER_AMOUNT_TAX, amount), zero).alias("taxes"),
        (F.coalesce(_sum_type(COMMISSION, amount, True), zero)
         - F.coalesce(_sum_type(COMMISSION_REFUND, amount, True), zero)).alias("commission"),
        (F.coalesce(_sum_type(COMMISSION_TAX, amount, True), zero)
         - F.coalesce(_sum_type(COMMISSION_TAX_REFUND, amount, True), zero)).alias("commission_tax"),
        F.coalesce(_sum_type(ORDER_AMOUNT_REFUND, amount, True), zero).alias("refunded_amount"),
        F.coalesce(_sum_type(ORDER_AMOUNT_TAX_REFUND, amount, True), zero).alias("refunded_tax"),
    ]


def net_revenue(c=F.col) -> Column:
    """Revenue after commission, its tax and refunds, rounded half up to cents."""
    return F.round(c("selling_price") + c("taxes") - c("commission") - c("commission_tax")
                   - c("refunded_amount") - c("refunded_tax"), 2)


def _finish(agg: DataFrame, extra: list[str] = ()) -> DataFrame:
    cols = [F.col("order_id")]
    cols += [F.col(m).cast(MONEY).alias(m) for m in MEASURES[:-1]]
    cols += [net_revenue().cast(MONEY).alias("net_revenue")]
    cols += [F.col(e) for e in extra]
    return agg.select(*cols)


def order_financials(ledger: DataFrame) -> DataFrame:
    """Seven money measures per order id (selling price, taxes, commission and its tax,
    refunds, net revenue). Repeated ledger lines count each time."""
    agg = with_amount(order_rows(ledger)).groupBy("order_id").agg(*measure_aggregates())
    return _finish(agg)


def order_report(ledger: DataFrame) -> DataFrame:
    """The order measures plus ``row_count``, the number of the order's ledger rows."""
    agg = with_amount(order_rows(ledger)).groupBy("order_id").agg(
        *measure_aggregates(), F.count(F.lit(1)).alias("row_count"))
    return _finish(agg, ["row_count"])


def order_statement_rows(ledger: DataFrame) -> DataFrame:
    """Every ledger row of every order, with its 1-based position in export order.

    Rows of ignored types and unparsable amounts stay in the statement.
    """
    rows = order_rows(ledger).select("order_id", "row_no", "creation_date", "type", "description",
                                     "amount")
    return rank_within(rows, "order_id", "row_no", "seq").select(
        "order_id", "row_no", "seq", "creation_date", "type", "description", "amount",
        parse_money("amount").alias("amount_value"))


def order_statements(ledger: DataFrame) -> DataFrame:
    """One nested document per order: its rows in export order plus its analysis."""
    rows = order_rows(ledger).select(
        "order_id",
        F.struct("row_no", "creation_date", "billing_cycle_date", "order_ref", "document_id",
                 "quantity", "description", "type", "amount", "payment_status",
                 "balance").alias("row"))
    docs = rows.groupBy("order_id").agg(
        F.array_sort(F.collect_list("row"),
                     lambda a, b: F.when(a["row_no"] < b["row_no"], -1)
                     .when(a["row_no"] > b["row_no"], 1).otherwise(0)).alias("transactions"))
    analysis = order_report(ledger)
    return docs.join(analysis, "order_id").select(
        "order_id", "transactions",
        F.struct(*[F.col(m) for m in MEASURES], F.col("row_count")).alias("analysis"))


def ledger_intake(ledger: DataFrame) -> DataFrame:
    """Typed ledger: times, dates, money and quantities parsed; '-' and blanks are null."""
    oid = strip_ws("order_id")
    return ledger.select(
        "row_no",
        parse_ledger_timestamp("creation_date").alias("created_at"),
        parse_ledger_date("billing_cycle_date").alias("billing_cycle"),
        F.when((oid == "") | (oid == "-"), None).otherwise(oid).alias("order_id"),
        "document_id",
        int_or_null(F.when(F.col("quantity") != "-", F.col("quantity"))).alias("quantity"),
        "description", "type",
        parse_money("amount").alias("amount"),
        "payment_status",
        parse_money("balance").alias("balance"),
    )


def tax_code(description) -> Column:
    """Text inside the last parentheses of a description: 'Product tax (QST)' -> 'QST'."""
    d = F.col(description) if isinstance(description, str) else description
    # Anchored, so a description without parentheses fails in one linear pass.
    return F.regexp_extract(d, r"(?s)^.*\(([^)]*)\)", 1)


def tax_summary(ledger: DataFrame) -> DataFrame:
    """Product and shipping tax per order and code, with totals, before refunds."""
    amount = F.col("amt")
    code = F.col("code")
    zero = F.lit(0).cast(MONEY)
    aggs = []
    for kind, type_name in (("product", ORDER_AMOUNT_TAX), ("shipping", SHIPPING_TAX)):
        for c in TAX_CODES:
            hit = (F.col("type") == type_name) & (code == c)
            aggs.append(F.coalesce(F.sum(F.when(hit, amount)), zero).alias(f"{kind}_{c.lower()}"))
    is_tax = F.col("type").isin(ORDER_AMOUNT_TAX, SHIPPING_TAX)
    rows = order_rows(ledger).select(
        "order_id", "type", F.when(is_tax, parse_money("amount")).alias("amt"),
        F.when(is_tax, tax_code("description")).alias("code"))
    agg = rows.groupBy("order_id").agg(*aggs)
    money = [f"{k}_{c.lower()}" for k in ("product", "shipping") for c in TAX_CODES]
    total_p = sum((F.col(f"product_{c.lower()}") for c in TAX_CODES[1:]),
                  F.col(f"product_{TAX_CODES[0].lower()}"))
    total_s = sum((F.col(f"shipping_{c.lower()}") for c in TAX_CODES[1:]),
                  F.col(f"shipping_{TAX_CODES[0].lower()}"))
    return agg.select(
        "order_id", *[F.col(m).cast(MONEY).alias(m) for m in money],
        total_p.cast(MONEY).alias("total_order_taxes"),
        total_s.cast(MONEY).alias("total_shipping_taxes"))


# Marketplace ledger API transaction codes and the export row type each becomes.
API_TYPE_CODES = {
    "ORDER_AMOUNT": ORDER_AMOUNT,
    "ORDER_AMOUNT_TAX": ORDER_AMOUNT_TAX,
    "COMMISSION_FEE": COMMISSION,
    "COMMISSION_VAT": COMMISSION_TAX,
}


def normalize_api_ledger(docs: DataFrame) -> DataFrame:
    """Flatten ledger API transactions into the export's row shape.

    Input columns: ``id``, ``type`` (transaction code), ``amount`` (decimal),
    ``date_created`` (timestamp) and ``entities.order.id``. Known codes map to the
    export's row types; rows with other codes keep ``type`` null and their code in
    ``api_code`` so they can be reported. The output feeds ``order_financials``.
    """
    mapping = F.create_map(*[x for kv in API_TYPE_CODES.items() for x in map(F.lit, kv)])
    amount = F.col("amount").cast(MONEY)
    text = F.concat(F.when(amount < 0, "-").otherwise(""), F.lit("$"),
                    F.format_number(F.abs(amount), 2))
    return docs.select(
        F.col("id").alias("document_id"),
        F.col("entities.order.id").alias("order_id"),
        F.try_element_at(mapping, F.col("type")).alias("type"),
        F.col("type").alias("api_code"),
        F.when(amount.isNotNull(), text).alias("amount"),
        F.replace(F.replace(F.date_format("date_created", "MMM d, yyyy, h:mm a"),
                            F.lit("AM"), F.lit("a.m.")), F.lit("PM"), F.lit("p.m.")).alias("creation_date"),
    )


def _latest_transactions(ledger_docs: DataFrame) -> DataFrame:
    """Each API transaction as last fetched, with the export's row type (null: none)."""
    mapping = F.create_map(*[x for kv in API_TYPE_CODES.items() for x in map(F.lit, kv)])
    return top_per_key(ledger_docs, ["id"], [F.col("fetched_at").desc()]).select(
        F.col("entities.order.id").alias("order_id"), F.try_element_at(mapping, F.col("type")).alias("type"),
        F.col("type").alias("api_code"), F.col("amount").cast(MONEY).alias("amt"))


def reconcile_ledger(ledger: DataFrame, ledger_docs: DataFrame) -> DataFrame:
    """Amounts of the settlement export against the API's transactions, per order and type.

    Both sides are summed before they meet, so an order with very many rows stays small.
    """
    def summed(rows: DataFrame, side: str) -> DataFrame:
        return rows.groupBy("order_id", "type").agg(
            F.coalesce(F.sum("amt"), F.lit(0)).cast(MONEY).alias(f"{side}_amount"), F.count("*").alias(f"{side}_rows"))

    exported = with_amount(order_rows(ledger).filter(F.col("type").isin(*API_TYPE_CODES.values())))
    fetched = _latest_transactions(ledger_docs).filter("type is not null and order_id <> ''")
    both = summed(exported, "export").join(summed(fetched, "api"), ["order_id", "type"], "full_outer").fillna(0)
    difference = (F.col("export_amount") - F.col("api_amount")).cast(MONEY)
    status = F.when(F.col("api_rows") == 0, "only_export").when(F.col("export_rows") == 0, "only_api") \
        .when(difference == 0, "match").otherwise("differs")
    return both.select("order_id", "type", F.col("export_amount").cast(MONEY).alias("export_amount"),
                       F.col("api_amount").cast(MONEY).alias("api_amount"), "export_rows", "api_rows",
                       difference.alias("difference"), status.alias("status"))


def unmapped_transactions(ledger_docs: DataFrame) -> DataFrame:
    """API transaction codes without a row type in the export, with their transactions."""
    return _latest_transactions(ledger_docs).filter("type is null").groupBy("api_code").agg(F.count("*").alias("transactions"))


def payout_reconciliation(ledger: DataFrame) -> DataFrame:
    """Per billing cycle as exported: what all rows but payments add up to, what was paid out,
    the difference, the orders concerned and the rows whose amount can't be read."""
    rows = ledger.select("billing_cycle_date", "order_id", (F.col("type") == "Payment").alias("payment"), parse_money("amount").alias("amt"))
    zero = F.lit(0).cast(MONEY)
    sums = rows.groupBy("billing_cycle_date").agg(
        F.coalesce(F.sum(F.when(~F.col("payment"), F.col("amt"))), zero).alias("earned"),
        F.coalesce(-F.sum(F.when(F.col("payment"), F.col("amt"))), zero).alias("paid"),
        F.countDistinct(F.when(~F.col("order_id").isin("", "-"), F.col("order_id"))).alias("orders"),
        F.count_if(F.col("amt").isNull()).alias("unreadable_rows"))
    return sums.select("billing_cycle_date", F.col("earned").cast(MONEY).alias("earned"), F.col("paid").cast(MONEY).alias("paid"),
                       (F.col("earned") - F.col("paid")).cast(MONEY).alias("difference"), "orders", "unreadable_rows")
