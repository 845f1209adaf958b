"""Scalar column expressions. All are built-in Spark expressions (JVM side, codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_money(c) -> Column:
    """Ledger money text such as ``-$1,234.50`` as decimal(18,2); null when unparsable."""
    return F.regexp_replace(_col(c), r"[$,]", "").try_cast(MONEY)


def parse_ledger_timestamp(c) -> Column:
    """Ledger time such as ``Aug 11, 2025, 8:17 p.m.`` (UTC); null when unparsable."""
    text = F.regexp_replace(F.regexp_replace(_col(c), r"a\.m\.", "AM"), r"p\.m\.", "PM")
    return F.try_to_timestamp(text, F.lit("MMM d, yyyy, h:mm a"))


def parse_ledger_date(c) -> Column:
    """Ledger date such as ``Aug 27, 2025``; null when unparsable."""
    return F.try_to_date(_col(c), "MMM d, yyyy")


def parse_iso_timestamp(c) -> Column:
    """ISO-8601 text with a zone (``2025-01-07T05:01:08.003Z``), with or without fractions."""
    return _col(c).try_cast("timestamp")


def strip_ws(c) -> Column:
    """Remove surrounding white space of any kind (tabs and newlines too)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def blank(c) -> Column:
    """True when the text is null or only white space."""
    return _col(c).isNull() | (strip_ws(c) == "")


def join_name(first, last) -> Column:
    """First and last name joined by one space, null parts left out."""
    return F.concat_ws(" ", _col(first), _col(last))


def line_label(quantity, sku) -> Column:
    """``{quantity}x {sku}`` as printed on labels and manifests."""
    return F.concat(_col(quantity).cast("string"), F.lit("x "), _col(sku))


def json_field(c, path: str) -> Column:
    """A field of a JSON text; null for text that is not JSON."""
    return F.get_json_object(_col(c), path)


def int_or_null(c) -> Column:
    """Text read as an integer, null when it is not one."""
    return _col(c).try_cast("int")
