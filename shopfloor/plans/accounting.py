"""Ledger queries and the ledger report job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.operators import accounting as acc
from shopfloor.sources.files import write_documents
from shopfloor.sources.tables import read_table


def order_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven money measures per order from the settlement ledger."""
    return acc.order_financials(read_table(spark, data_dir, "ledger"))


def order_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger row of every order in export order, with its position."""
    return acc.order_statement_rows(read_table(spark, data_dir, "ledger"))


def ledger_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger export typed: times, dates, money and quantities parsed."""
    return acc.ledger_intake(read_table(spark, data_dir, "ledger"))


def tax_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and shipping tax per order and tax code, before refunds."""
    return acc.tax_summary(read_table(spark, data_dir, "ledger"))


def ledger_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger report: the order measures and each order's row count."""
    return acc.order_report(read_table(spark, data_dir, "ledger"))


def write_ledger_report(ledger: DataFrame, out_path: str) -> DataFrame:
    """Write one JSON document per order (rows in export order plus the analysis),
    replacing the previous output, and return the per-order report."""
    write_documents(acc.order_statements(ledger), out_path)
    return acc.order_report(ledger)


def api_ledger_normalize(api_docs: DataFrame) -> DataFrame:
    """Ledger API transactions in the export's row shape (see ``normalize_api_ledger``)."""
    return acc.normalize_api_ledger(api_docs)


def ledger_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The settlement export against the API's transactions, per order and type."""
    return acc.reconcile_ledger(read_table(spark, data_dir, "ledger"), read_table(spark, data_dir, "ledger_docs"))


def payout_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the marketplace paid out per billing cycle against what the ledger adds up to."""
    return acc.payout_reconciliation(read_table(spark, data_dir, "ledger"))
