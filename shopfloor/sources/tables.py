"""The store's tables as Parquet folders: ``{root}/{name}.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STORE_TABLES = (
    "order_docs", "status_history", "shipments", "api_calls", "ledger", "threads",
    "scans", "order_export", "catalogue", "sku_listings", "bom", "components", "ledger_docs",
    "catalogue_changes", "technician_replies",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


class Store:
    """Lazy accessor for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
