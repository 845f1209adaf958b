"""Runnable queries and jobs over a store folder of Parquet tables.

Each query is a function ``(spark, data_dir, **params) -> DataFrame``. Jobs add a
``write_*``/``run_*`` companion that performs their writes. Some queries carry a
reference SQL file beside their module (``<query>.sql``), written for DuckDB over
the same tables registered as views; the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The reference SQL text stored beside the query's module."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
