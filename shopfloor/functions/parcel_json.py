"""Typed reading of the parcel carrier's JSON replies and base64 labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.columns import strip_ws

_S = T.StringType()

PARCEL_REPLY_SCHEMA = T.StructType([T.StructField("return", T.StructType([
    T.StructField("error", _S),
    T.StructField("shipment", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("order_id", _S),
        T.StructField("packages", T.ArrayType(T.StructType([
            T.StructField("barcode", _S), T.StructField("label", _S)]))),
    ])),
]))])

# Canonical base64: the alphabet, padded to a multiple of four characters.
_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def parse_parcel_reply(body) -> Column:
    """``return`` of a reply; null (or a null ``return``) when the body is not JSON."""
    body = F.col(body) if isinstance(body, str) else body
    return F.from_json(body, PARCEL_REPLY_SCHEMA)["return"]


def first_package(reply: Column) -> Column:
    return F.try_element_at(reply["shipment"]["packages"], F.lit(1))


def has_packages(reply: Column) -> Column:
    return F.coalesce(F.size(reply["shipment"]["packages"]) > 0, F.lit(False))


def decode_label(text: Column) -> Column:
    """Label bytes from base64 text stripped of white space; null when not valid base64."""
    t = strip_ws(text)
    return F.when(t.rlike(_BASE64), F.try_to_binary(t, F.lit("base64")))
