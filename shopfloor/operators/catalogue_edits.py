"""Edits to the catalogue and its offers, applied as if one by one in the order of ``seq``.

An edit may depend on earlier ones: an addition on the product that another one created, an
update on a variant added before it, an offer on a SKU known by then. All of these ask when a
variant came to be. So additions are placed first; then every update and offer finds the
variant that its SKU stood for at its own turn, and the last value of each kind counts. No edit
waits for another, and edits to one product or SKU are spread over the cluster.

``seq`` is unique. Variants are rows of entry_no, variant_pos, product_id, sku, ``v`` (the
catalogue's own variant) and ``born`` (the seq of the addition, null if stored before).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.operators.catalogue import ATTRIBUTES, variant_rows
from shopfloor.operators.common import dense_index, rank_within, sort_by_field
from shopfloor.operators.logs import materialize
from shopfloor.session import work_folder

PRODUCT = ("brand", "model", "series", "description")
REJECTED = ("seq", "product_id", "sku", "reason")


class Edited(NamedTuple):
    """The catalogue after the edits: its variants, its products (entry_no, base_product), the
    offers (sku, price, stock) and the edits that were rejected, each with a reason."""
    variants: DataFrame
    products: DataFrame
    offers: DataFrame
    rejected: DataFrame


def _rejected(edits: DataFrame, reason: Column | str) -> DataFrame:
    known = [F.col(c) if c in edits.columns else F.lit(None).cast("string").alias(c) for c in REJECTED[:3]]
    return edits.select(*known, (F.lit(reason) if isinstance(reason, str) else reason).alias("reason")) \
        .filter("reason is not null")


def stored_variants(catalogue: DataFrame, seq_type: str = "long") -> DataFrame:
    """The catalogue's variants as they are before any edit."""
    return variant_rows(catalogue).select(
        "entry_no", "variant_pos", F.col("base_product.product_id").alias("product_id"), F.col("v.sku").alias("sku"),
        "v", F.lit(None).cast(seq_type).alias("born"))


def place_additions(catalogue: DataFrame, additions: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(added variants, new products, rejected additions).

    A variant joins the first product with its product_id, unless that one already has the
    SKU. If there is none, the first addition that names brand and model creates the product;
    later ones need neither. Attributes that are null are left out.
    """
    text = F.lit(None).cast("string")
    additions = additions.select("seq", "product_id", "sku", "upc", *ATTRIBUTES, *[
        F.col(c) if c in additions.columns else text.alias(c) for c in PRODUCT])
    known = catalogue.groupBy(F.col("base_product.product_id").alias("product_id")).agg(F.min("entry_no").alias("entry_no"))
    new = additions.filter("product_id is not null and sku is not null and brand <> '' and model <> ''") \
        .join(known, "product_id", "left_anti").groupBy("product_id") \
        .agg(F.min("seq").alias("created"), F.min_by(F.struct(*PRODUCT), "seq").alias("named"))
    top = catalogue.agg(F.max("entry_no")).first()[0] or 0
    new = dense_index(new, ["created", "product_id"], "entry_no", top + 1).withColumn("entry_no", F.col("entry_no").cast("int"))
    products = known.withColumn("created", F.lit(None).cast("long")).unionByName(new.select("product_id", "entry_no", "created"))

    held = stored_variants(catalogue).select("entry_no", "sku", F.lit(True).alias("held")).distinct()
    placed = additions.join(products, "product_id", "left").join(held, ["entry_no", "sku"], "left").withColumn(
        "reason", F.when(F.col("product_id").isNull(), "missing_product_id").when(F.col("sku").isNull(), "missing_sku")
        .when(F.col("entry_no").isNull() | (F.col("seq") < F.col("created")), "missing_brand_or_model")
        .when(F.col("held"), "sku_exists"))
    first = placed.filter("reason is null").groupBy("entry_no", "product_id", "sku").agg(
        F.min("seq").alias("born"), F.min_by(F.struct("upc", *ATTRIBUTES), "seq").alias("given"))
    counts = catalogue.select("entry_no", F.size("variants").alias("before"))
    given = F.map_filter(F.create_map(*[c for a in ATTRIBUTES for c in (F.lit(a), F.col(f"given.{a}"))]),
                         lambda _, value: value.isNotNull())
    variant = F.struct(F.col("sku"), F.col("given.upc").alias("upc"), given.alias("attributes"),
                       F.array().cast("array<string>").alias("images"), F.lit(None).cast("map<string,string>").alias("barcodes"))
    added = rank_within(first, "entry_no", "born", "place").join(counts, "entry_no", "left").select(
        "entry_no", (F.greatest(F.coalesce("before", F.lit(0)), F.lit(0)) + F.col("place")).alias("variant_pos"), "product_id", "sku",
        variant.cast(catalogue.schema["variants"].dataType.elementType).alias("v"), "born")
    added = materialize(added, work_folder(catalogue.sparkSession, "additions"))

    taken = added.select("entry_no", "sku", "born")
    late = F.when(F.col("seq") != F.col("born"), "sku_exists")
    rejected = _rejected(placed.join(taken, ["entry_no", "sku"], "left"), F.coalesce(F.col("reason"), late))
    base = F.struct("product_id", "named.*", text.alias("base_image_url")).cast(catalogue.schema["base_product"].dataType)
    return added, new.select("entry_no", base.alias("base_product")), rejected


def update_variants(variants: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(variants after the updates, rejected updates).

    An update goes to the first variant (entry_no, then variant_pos) with its SKU at that
    moment. Its non-null values replace attributes that the variant has; none are added.
    """
    by_birth = Window.partitionBy("sku").orderBy(F.col("born").asc_nulls_first())
    first = variants.filter("sku is not null").groupBy("sku", "born").agg(F.min(F.struct("entry_no", "variant_pos")).alias("place")) \
        .select("sku", F.col("born").alias("since"), F.min("place").over(by_birth).alias("place"),
                F.lead("born").over(by_birth).alias("until"))
    u, t = updates.alias("u"), first.alias("t")
    found = u.join(t, (F.col("u.sku") == F.col("t.sku")) & (F.col("since").isNull() | (F.col("seq") > F.col("since")))
                   & (F.col("until").isNull() | (F.col("seq") < F.col("until"))), "left").select("u.*", "place")
    last = found.filter("place is not null").groupBy("place.entry_no", "place.variant_pos").agg(
        *[F.max_by(a, F.when(F.col(a).isNotNull(), F.col("seq"))).alias(a) for a in ATTRIBUTES])
    values = F.create_map(*[c for a in ATTRIBUTES for c in (F.lit(a), F.col(a))])
    patched = F.transform_values("v.attributes", lambda name, old: F.coalesce(F.try_element_at("values", name), old))
    updated = variants.join(last.select("entry_no", "variant_pos", values.alias("values")), ["entry_no", "variant_pos"], "left") \
        .select("entry_no", "variant_pos", "product_id", "sku",
                F.when(F.col("values").isNull(), F.col("v")).otherwise(F.col("v").withField("attributes", patched)).alias("v"), "born")
    return updated, _rejected(found.filter("place is null"), "unknown_sku")


def current_offers(variants: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sku and its last ``offer``, a struct of price and stock; rejected changes). A change
    counts if a variant has its SKU at that moment."""
    known = variants.filter("sku is not null").groupBy("sku").agg(
        F.max(F.col("born").isNull()).alias("stored"), F.min("born").alias("born"))
    turn = changes.join(known, "sku", "left").withColumn(
        "valid", F.coalesce(F.col("stored") | (F.col("seq") > F.col("born")), F.lit(False)))
    last = turn.filter("valid").groupBy("sku").agg(F.max_by(F.struct("price", "stock"), "seq").alias("offer"))
    return last, _rejected(turn.filter("not valid"), "unknown_sku")


def apply_edits(catalogue: DataFrame, changes: DataFrame) -> Edited:
    """Apply ``changes``: seq, command ('add', 'update' or 'offer'), product_id, sku, upc, the
    product's and the variant's attributes, price and stock."""
    added, new_products, refused = place_additions(catalogue, changes.filter("command = 'add'"))
    before = stored_variants(catalogue).unionByName(added)
    variants, unmatched = update_variants(before, changes.filter("command = 'update'"))
    last, unknown = current_offers(before, changes.filter("command = 'offer'"))
    other = _rejected(changes.filter("command is null or command not in ('add', 'update', 'offer')"), "unknown_command")
    rejected = refused.unionByName(unmatched).unionByName(unknown).unionByName(other)
    return Edited(variants, catalogue.select("entry_no", "base_product").unionByName(new_products),
                  last.select("sku", "offer.*"), rejected)


def as_catalogue(products: DataFrame, variants: DataFrame) -> DataFrame:
    """Products with the list of their variants, as the catalogue is stored."""
    lists = variants.groupBy("entry_no").agg(F.transform(
        sort_by_field(F.collect_list(F.struct("variant_pos", "v")), "variant_pos"), lambda x: x["v"]).alias("variants"))
    none = F.array().cast(lists.schema["variants"].dataType)
    return products.join(lists, "entry_no", "left").select("entry_no", "base_product", F.coalesce("variants", none).alias("variants"))


def add_variants(catalogue: DataFrame, additions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(catalogue with the additions, rejected additions)."""
    added, products, rejected = place_additions(catalogue, additions)
    products = catalogue.select("entry_no", "base_product").unionByName(products)
    return as_catalogue(products, stored_variants(catalogue).unionByName(added)), rejected


def patch_variants(catalogue: DataFrame, patches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(catalogue with updated attributes, rejected patches)."""
    variants, rejected = update_variants(stored_variants(catalogue), patches)
    return as_catalogue(catalogue.select("entry_no", "base_product"), variants), rejected


def upsert_offers(offers: DataFrame, changes: DataFrame, catalogue: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(``offers`` with each SKU's last change in place of what was stored, rejected changes)."""
    last, rejected = current_offers(stored_variants(catalogue, changes.schema["seq"].dataType.simpleString()), changes)
    stored = offers.select("sku", F.struct("price", "stock").alias("stored"))
    return stored.join(last, "sku", "full_outer").select("sku", F.coalesce("offer", "stored").alias("o")).select("sku", "o.*"), rejected
