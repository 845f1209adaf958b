"""How the filters of a corpus interact: what each one removes, in every order of applying them.

Every document is reduced to the set of filters that it fails, and documents with the same
set to one row of counts. Each of these rows is then folded across all orders of the filters
and gives one weighted result per order and step; results at the same place are added up.
The texts are read once, and the folding works on a few dozen rows whatever the corpus size.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.common import bound, split_words, stored, table

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
DUPLICATE = "E"


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text alone, by letter: true where the text fails.

    A: under 100 words. B: under 80% distinct words. C: over 10% capital letters A-Z.
    D: holds a symbol of ``#$%&*|``.
    """
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": bound(split_words(text), lambda w: F.size(w) < 100),
        "B": bound(split_words(text), lambda w: F.size(F.array_distinct(w)) * 100 < F.size(w) * 80),
        "C": capitals * 100 > F.length(text) * 10,
        "D": text.rlike("[#$%&*|]"),
    }


def failure_bits(failures: Sequence[Column]) -> Column:
    """One number with bit i set where the i-th condition holds."""
    bits = F.lit(0)
    for i, fails in enumerate(failures):
        bits = bits + F.when(fails, 1 << i).otherwise(0)
    return bits


def failed_filters(docs: DataFrame) -> DataFrame:
    """doc_id, part (the language, empty if null) and ``failed``, the bits of the filters A to E.

    E: the text equals that of a document with a smaller doc_id anywhere in the table. A null
    text counts as empty. Rows without a doc_id neither fail E nor make others fail it; rows
    that repeat a doc_id don't make each other fail.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
        failure_bits(list(text_failures(text).values())).alias("bits")))
    first = rows.filter("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")) \
        .withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return rows.join(first, ["digest", "doc_id"], "left") \
        .select("doc_id", "part", (F.col("bits") + F.when(copy, 16).otherwise(0)).alias("failed"))


def filter_interactions(rows: DataFrame, filters: str) -> DataFrame:
    """What each filter does at each step of each order, per part.

    ``rows``: part, failed (bit i: the row fails the i-th filter of ``filters``), good and toxic
    (0 or 1). The result has one row per part, filter_order and step, zeros included:

    * kept, removed: rows left after the step, and rows that it takes out
    * redundant: rows failing this filter that an earlier step took out
    * unique_fails: rows failing this filter only
    * good_lost, toxic_lost: removed rows marked good and toxic
    * shapley: what this filter removes, summed over all orders
    """
    cells = rows.groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.sum(F.col("good").cast("long")).alias("good"),
        F.sum(F.col("toxic").cast("long")).alias("toxic"))
    places = list(permutations(range(len(filters))))
    orders = F.lit([[1 << i for i in order] for order in places])

    def step(order: Column, bit: Column, at: Column) -> Column:
        seen = F.aggregate(F.slice(order, F.lit(1), at), F.lit(0), lambda bits, b: bits.bitwiseOR(b))
        fails, gone = F.col("failed").bitwiseAND(bit) != 0, F.col("failed").bitwiseAND(seen) != 0
        weights = {"kept": (~fails & ~gone, "n"), "removed": (fails & ~gone, "n"), "redundant": (fails & gone, "n"),
                   "unique_fails": (F.col("failed") == bit, "n"), "good_lost": (fails & ~gone, "good"),
                   "toxic_lost": (fails & ~gone, "toxic")}
        return F.struct(*[F.when(holds, F.col(weight)).otherwise(0).alias(name) for name, (holds, weight) in weights.items()])

    folded = F.flatten(F.transform(orders, lambda order: F.transform(order, lambda bit, at: step(order, bit, at))))
    merged = cells.select("part", F.posexplode(folded).alias("place", "counts")) \
        .groupBy("part", "place").agg(*[F.sum(f"counts.{name}").alias(name) for name in COUNTS])
    order = F.element_at(F.lit(["".join(filters[i] for i in order) for order in places]),
                         (F.floor(F.col("place") / len(filters)) + 1).cast("int"))
    named = merged.select("part", order.alias("filter_order"), (F.col("place") % len(filters) + 1).alias("step"), *COUNTS)
    same_filter = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return named.withColumn("shapley", F.sum("removed").over(same_filter))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Interactions of the filters A to E over documents, with ``labels`` (doc_id, quality, toxic)
    telling good and toxic ones. Of several labels of a document the greatest counts."""
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = failed_filters(docs).join(marks, "doc_id", "left").select(
        "part", "failed", *[F.when(F.col(mark) == 1, 1).otherwise(0).alias(name)
                            for mark, name in (("quality", "good"), ("toxic", "toxic"))])
    return filter_interactions(rows, "ABCD" + DUPLICATE)


def document_filter_audit(spark, data_dir: str) -> DataFrame:
    """How five common filters interact on all documents, per language."""
    return audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
