"""Ranking helpers shared by the operators.

"Latest row per key" is written as ``row_number() <= k`` over a window. Catalyst
turns that filter into a partial ``WindowGroupLimit`` that runs before the shuffle,
so a hot key (one order holding a large share of the rows) sends at most ``k``
rows per map task to the exchange instead of all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.session import work_folder


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int = 1,
                rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of each key by ``order`` (which must end in a unique column)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def latest_documents(order_docs: DataFrame) -> DataFrame:
    """Each order's document with the greatest ``fetched_at``.

    Rows equal in (order_id, fetched_at) are identical copies, so any of them is
    the same document.
    """
    return top_per_key(order_docs, ["order_id"], [F.col("fetched_at").desc()])


def latest_status(history: DataFrame) -> DataFrame:
    """Current status per order: greatest timestamp, ties to the greatest history_id.

    Late rows (a larger id but an older time) count by their time. Status text is
    returned exactly as stored.
    """
    top = top_per_key(history, ["order_id"],
                      [F.col("timestamp").desc(), F.col("history_id").desc()])
    return top.select("order_id", "history_id", "status", "notes",
                      F.col("timestamp").alias("status_at"))


def first_calls(calls: DataFrame, service: str, endpoint: str) -> DataFrame:
    """The earliest call per order (timestamp, then call_id) to one endpoint."""
    sel = calls.filter((F.col("service") == service) & (F.col("endpoint") == endpoint)
                       & F.col("related_id").isNotNull())
    return top_per_key(sel, ["related_id"], [F.col("timestamp"), F.col("call_id")])


# Orders with more follow-up calls than this are salted across SALT_BUCKETS tasks.
HOT_KEY_ROWS = 100_000
SALT_BUCKETS = 64


def hot_orders(calls: DataFrame, min_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Orders with more than ``min_rows`` logged calls (``f_rel``, ``_hot``)."""
    return calls.groupBy(F.col("related_id").alias("f_rel")).agg(F.count(F.lit(1)).alias("_n")) \
        .filter(F.col("_n") > min_rows).select("f_rel", F.lit(True).alias("_hot"))


def follow_ups(anchors: DataFrame, calls: DataFrame, service: str, endpoint: str, k: int,
               anchor_key: str = "anchor_id", inclusive: bool = False,
               partition_by: str | None = None, hot_key_rows: int | None = HOT_KEY_ROWS,
               salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Each anchor row with its first ``k`` follow-up calls to an endpoint.

    ``anchors`` has ``related_id``, ``anchor_ts`` and a unique ``anchor_key``. The
    result keeps every anchor column and adds ``f_id``, ``f_ts``, ``f_ok``,
    ``f_status``, ``f_body``, ``f_payload`` and ``f_rank`` (1..k); an anchor without
    follow-ups keeps one row with nulls. Follow-ups come after the anchor in
    (timestamp, call_id) order, or at its timestamp or later when ``inclusive``.
    ``partition_by`` names the ranking's partition column when it is coarser than
    ``anchor_key`` but still one anchor per value (e.g. ``related_id``).

    Hot orders: orders with more than ``hot_key_rows`` logged calls (found by a
    partial aggregate over the whole log, the same subplan for every lookup of a
    query so its shuffle can be reused; there are at most total/hot_key_rows of them)
    have their calls spread over ``salt_buckets`` salts and their anchors repeated
    per salt, so the join of a stuck order's calls runs in many tasks. The partial window limit
    then keeps ``k`` rows per anchor per task before the shuffle. ``hot_key_rows=None``
    skips the detection (for inputs known to have no hot order).
    """
    sel = calls.filter((F.col("service") == service) & (F.col("endpoint") == endpoint)).select(
        F.col("related_id").alias("f_rel"), F.col("call_id").alias("f_id"),
        F.col("timestamp").alias("f_ts"), F.col("is_success").alias("f_ok"),
        F.col("status_code").alias("f_status"), F.col("response_body").alias("f_body"),
        F.col("request_payload").alias("f_payload"))
    if hot_key_rows is None:
        hot = sel.sparkSession.createDataFrame([], "f_rel string, _hot boolean")
    else:
        hot = hot_orders(calls, hot_key_rows)
    sel = sel.join(hot, "f_rel", "left").withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64("f_id"), F.lit(salt_buckets))).otherwise(0)) \
        .drop("_hot")
    part = partition_by or anchor_key
    keys = anchors.select(*{"related_id", "anchor_ts", anchor_key, part})
    keys = keys.join(hot.withColumnRenamed("f_rel", "related_id"), "related_id", "left").withColumn(
        "_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
                           .otherwise(F.array(F.lit(0))))).drop("_hot")
    cond = (F.col("related_id") == F.col("f_rel")) & (keys["_salt"] == sel["_salt"])
    if inclusive:
        cond = cond & (F.col("f_ts") >= F.col("anchor_ts"))
    else:
        cond = cond & ((F.col("f_ts") > F.col("anchor_ts")) | (
            (F.col("f_ts") == F.col("anchor_ts")) & (F.col("f_id") > F.col(anchor_key))))
    hits = sel.join(keys, cond, "inner").drop(sel["_salt"]).drop(keys["_salt"])
    w = Window.partitionBy(part).orderBy(F.col("f_ts"), F.col("f_id"))
    hits = hits.withColumn("f_rank", F.row_number().over(w)).filter(F.col("f_rank") <= k)
    hits = hits.select(F.col(part).alias("_part"), "f_id", "f_ts", "f_ok", "f_status", "f_body",
                       "f_payload", "f_rank")
    return anchors.join(hits, anchors[part] == hits["_part"], "left").drop("_part")


def sort_by_field(arr: Column, field: str) -> Column:
    """Sort an array of structs by one orderable field (the structs may hold maps)."""
    return F.array_sort(arr, lambda a, b: F.when(a[field] < b[field], -1)
                        .when(a[field] > b[field], 1).otherwise(0))


def dense_index(df: DataFrame, order: Sequence[str], name: str, start: int = 0) -> DataFrame:
    """Number rows ``start``, ``start`` + 1, ... in ``order`` without a single-task window.

    Rows are sorted into ranges and written with their place in their range; what the
    ranges before it hold is then added to each row's place.
    """
    path = work_folder(df.sparkSession, "numbered")
    df.repartitionByRange(*order).sortWithinPartitions(*order) \
        .withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_at", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_off"))
    at = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(offsets, "_part").withColumn(name, at + F.col("_off") + start).drop("_part", "_at", "_off")


def rank_within(df: DataFrame, key: str, order_col: str, name: str,
                bucket_width: int = 1 << 16) -> DataFrame:
    """1-based position of each row within its ``key`` by a unique numeric ``order_col``.

    Rows are cut into buckets of ``order_col`` values; a row's position is the number
    of the key's rows in earlier buckets plus its position inside its bucket. The
    per-bucket counts are a partial aggregation and the windows run over (key,
    bucket), so no task sees more than one bucket of a key however large the key is.
    """
    b = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)).cast("long"))
    counts = b.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(key, "_bucket").orderBy(order_col)
    return b.join(offsets, [key, "_bucket"]) \
        .withColumn(name, (F.col("_off") + F.row_number().over(inside)).cast("int")) \
        .drop("_bucket", "_off")
