"""Business rules on small rows built here (names and values are made up for the test)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopfloor.operators import accounting as acc

LEDGER = ("row_no long, creation_date string, billing_cycle_date string, order_id string, "
          "order_ref string, document_id string, quantity string, description string, type string, "
          "amount string, payment_status string, balance string")


def ledger(spark, rows):
    full = [(i + 1, "Aug 11, 2025, 8:17 p.m.", "Aug 27, 2025", oid, None, None, "1", d, t, a, "Paid", None)
            for i, (oid, t, d, a) in enumerate(rows)]
    return spark.createDataFrame(full, LEDGER)


def test_order_measures_golden(spark):
    rows = [("A-1", "Order amount", "x", "$749.99"), ("A-1", "Order amount tax", "Product tax (QST)", "$74.81"),
            ("A-1", "Order amount tax", "Product tax (GST)", "$37.50"), ("A-1", "Commission", "c", "-$60.00"),
            ("A-1", "Commission tax", "ct", "-$7.80"), ("A-1", "Shipping charge", "s", "$10.00"),
            ("A-1", "Order amount", "bad", "N/A"), (" A-1", "Order amount", "space id", "$1.00"),
            ("-", "Payment", "p", "$5.00"), ("", "Payment", "p", "$5.00"), (None, "Payment", "p", "$5")]
    got = {r["order_id"]: r for r in acc.order_financials(ledger(spark, rows)).collect()}
    assert set(got) == {"A-1", " A-1"}
    a = got["A-1"]
    assert (a["selling_price"], a["taxes"], a["commission"], a["commission_tax"]) == (
        Decimal("749.99"), Decimal("112.31"), Decimal("60.00"), Decimal("7.80"))
    assert a["net_revenue"] == Decimal("794.50")
    tax = {r["order_id"]: r for r in acc.tax_summary(ledger(spark, rows)).collect()}["A-1"]
    assert tax["product_qst"] == Decimal("74.81") and tax["total_order_taxes"] == Decimal("112.31")
    assert tax["total_shipping_taxes"] == Decimal("0.00")


def test_fully_refunded_order(spark):
    rows = [("B-1", "Order amount", "x", "$749.99"), ("B-1", "Order amount tax", "t", "$112.31"),
            ("B-1", "Commission", "c", "-$60.00"), ("B-1", "Commission tax", "ct", "-$7.80"),
            ("B-1", "Order amount refund", "r", "-$749.99"), ("B-1", "Order amount tax refund", "r", "-$112.31"),
            ("B-1", "Commission refund", "cr", "$60.00"), ("B-1", "Commission tax refund", "ctr", "$7.80")]
    r = acc.order_financials(ledger(spark, rows)).first()
    assert (r["commission"], r["refunded_amount"], r["refunded_tax"], r["net_revenue"]) == (
        Decimal("0.00"), Decimal("749.99"), Decimal("112.31"), Decimal("0.00"))


def test_ledger_intake_types(spark):
    df = spark.createDataFrame(
        [(1, "Aug 11, 2025, 12:05 a.m.", "Aug 27, 2025", " 9-A ", "-", "$1,234.50", "$", "x", "t", None)],
        "row_no long, creation_date string, billing_cycle_date string, order_id string, quantity string, "
        "amount string, balance string, description string, type string, document_id string"
    ).withColumn("payment_status", F.lit("Paid"))
    r = acc.ledger_intake(df).first()
    assert r["created_at"] == dt.datetime(2025, 8, 11, 0, 5)
    assert r["billing_cycle"] == dt.date(2025, 8, 27)
    assert (r["order_id"], r["quantity"], r["amount"], r["balance"]) == ("9-A", None, Decimal("1234.50"), None)


def _msgs(spark, rows):
    return spark.createDataFrame(
        [(m, t, st, sid, "b", ts, mt) for m, t, st, sid, ts, mt in rows],
        "message_id string, thread_id string, sender_type string, sender_id string, body string, "
        "sent_at timestamp, message_type string")


CATALOGUE = ("entry_no int, base_product struct<product_id:string,brand:string,model:string,series:string,"
             "description:string,base_image_url:string>, variants array<struct<sku:string,upc:string,"
             "attributes:map<string,string>,images:array<string>,barcodes:map<string,string>>>")


def _catalogue(spark):
    return spark.createDataFrame([
        (1, ("P1", "Brand", "M1", None, None, None),
         [("S1", "u1", {"ram": "8GB", "color": "black"}, [], None)]),
        (2, ("P2", "Brand", "M2", None, None, None),
         [("S1", "u2", {"ram": "4GB"}, [], None), ("S2", None, {"storage": "256GB"}, [], None)]),
    ], CATALOGUE)


def test_rank_within_buckets(spark):
    from shopfloor.operators.common import rank_within
    rows = [("hot", i * 3) for i in range(200)] + [("cold", 5), ("cold", 1)]
    df = spark.createDataFrame(rows, "k string, n long")
    got = {(r["k"], r["n"]): r["pos"] for r in rank_within(df, "k", "n", "pos", bucket_width=7).collect()}
    assert [got[("hot", i * 3)] for i in range(200)] == list(range(1, 201))
    assert (got[("cold", 1)], got[("cold", 5)]) == (1, 2)


def test_follow_ups_salted_equals_plain(spark, odd_dir):
    """Salting hot orders (a tiny row budget makes every order hot) changes nothing."""
    from shopfloor.operators.common import first_calls, follow_ups
    from shopfloor.sources.tables import Store
    calls = Store(spark, odd_dir).api_calls
    anchors = first_calls(calls, "marketplace", "AcceptOrder").select(
        "related_id", F.col("timestamp").alias("anchor_ts"), F.col("call_id").alias("anchor_id"))
    cols = ["related_id", "anchor_id", "f_id", "f_rank"]
    plain = follow_ups(anchors, calls, "marketplace", "GetOrder", 3).select(*cols).collect()
    salted = follow_ups(anchors, calls, "marketplace", "GetOrder", 3, hot_key_rows=1,
                        salt_buckets=5).select(*cols).collect()
    assert sorted(plain, key=repr) == sorted(salted, key=repr)
