"""Post-carrier label requests: the XML document round-trips to the row's columns."""


from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.plans import shipping
from tests.oracle import assert_same

S = T.StringType()
DEST = T.StructType([T.StructField("name", S), T.StructField("company", S), T.StructField(
    "address-details", T.StructType([T.StructField("city", S), T.StructField("prov-state", S),
                                     T.StructField("postal-zip-code", S)]))])
DOC = T.StructType([T.StructField("delivery-spec", T.StructType([
    T.StructField("service-code", S), T.StructField("destination", DEST),
    T.StructField("options", T.StructType([T.StructField("option", T.StructType([
        T.StructField("option-code", S)]))])),
    T.StructField("parcel-characteristics", T.StructType([
        T.StructField("weight", T.DoubleType()), T.StructField("dimensions", T.StructType([
            T.StructField("length", T.IntegerType()), T.StructField("width", T.IntegerType()),
            T.StructField("height", T.IntegerType())]))])),
    T.StructField("references", T.StructType([T.StructField("customer-ref-1", S)]))]))])

COLUMNS_SQL = """
WITH ls AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC, history_id DESC) AS rn
                   FROM status_history) WHERE rn = 1
), ld AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC) AS rn
                   FROM order_docs) WHERE rn = 1
)
SELECT ld.order_id,
       concat_ws(' ', customer.shipping_address.firstname, customer.shipping_address.lastname) AS name,
       CASE WHEN len(order_lines) > 0 THEN CAST(order_lines[1].quantity AS VARCHAR) || 'x ' || order_lines[1].offer_sku END AS company,
       customer.shipping_address.zip_code AS postal_code, customer.shipping_address.city AS city,
       customer.shipping_address.state AS province, 'DOM.EP' AS service_code, 'DC' AS option_code,
       CAST(1.8 AS DOUBLE) AS weight, 35 AS length, 25 AS width, 5 AS height, ld.order_id AS reference
FROM ld JOIN ls ON ls.order_id = ld.order_id
WHERE ls.status = 'accepted' AND ld.order_id NOT IN (SELECT order_id FROM shipments WHERE order_id IS NOT NULL)
"""


def test_label_request_columns(spark, small_dir, odd_dir):
    for root in (small_dir, odd_dir):
        assert_same(shipping.label_requests_xml(spark, root).drop("xml"), root, COLUMNS_SQL)


def test_label_request_xml_round_trip(spark, odd_dir):
    df = shipping.label_requests_xml(spark, odd_dir)
    x = F.from_xml("xml", DOC, {"ignoreSurroundingSpaces": "false"})["delivery-spec"]
    back = df.select(
        "order_id", x["destination"]["name"].alias("x_name"), x["destination"]["company"].alias("x_company"),
        x["destination"]["address-details"]["postal-zip-code"].alias("x_postal"),
        x["service-code"].alias("x_service"), x["options"]["option"]["option-code"].alias("x_option"),
        x["parcel-characteristics"]["weight"].alias("x_weight"),
        x["parcel-characteristics"]["dimensions"]["length"].alias("x_length"),
        x["references"]["customer-ref-1"].alias("x_ref"),
        "name", "company", "postal_code", "service_code", "option_code", "weight", "length", "reference")
    rows = back.collect()
    assert rows
    for r in rows:
        assert (r["x_name"] or "") == r["name"]
        assert r["x_company"] == r["company"]
        assert r["x_postal"] == r["postal_code"]
        assert (r["x_service"], r["x_option"], r["x_weight"], r["x_length"], r["x_ref"]) == (
            r["service_code"], r["option_code"], r["weight"], r["length"], r["reference"])
