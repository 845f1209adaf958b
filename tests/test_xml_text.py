"""XML text from columns: layout, escaping, nulls and empty values."""

from pyspark.sql import functions as F

from shopfloor.functions.xml_text import xml_text


def test_layout_and_escaping(spark):
    rows = spark.createDataFrame([("a & <b> \"c\" 'd'", 1), ("", None), (None, 2)], "t string, n int")
    text = xml_text({'doc xmlns="u"': {"fixed": "x < y", "t": F.col("t"), "in": {"n": F.col("n"), "empty": ""}}})
    assert [r["x"] for r in rows.select(text.alias("x")).collect()] == [
        '<doc xmlns="u"><fixed>x &lt; y</fixed><t>' + t + "</t><in><n>" + n + "</n><empty></empty></in></doc>"
        for t, n in (("a &amp; &lt;b&gt; \"c\" 'd'", "1"), ("", ""), ("", "2"))]
