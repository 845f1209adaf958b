"""Mixing sources to target weights in equal blocks of words.

Each source's documents are put in a seeded random order and read as one stream of words,
cut into equal blocks. The mix has as many blocks as the corpus; Sainte-Laguë's method
allots them one by one to the source with the highest quotient ``target / (2 k + 1)``, k
being the blocks it already has. That gives whole numbers of blocks per source, and since
a longer allotment only adds to a shorter one, also per output shard: a shard gets what
its share of the allotment adds. A source delivers its quota from the start of its stream,
and starts over when it has to repeat, so the seeded order selects the blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.common import WORD, stored, table

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BLOCK_WORDS = 32
SHARDS = 16
SEED = 17
# Parts that each source's stream is put in order by.
STREAM_PARTS = 1024


def share_out(total: float, weights: np.ndarray, most: np.ndarray) -> np.ndarray:
    """``total`` shared by weight, none above its ``most``; what is cut off is shared by
    weight among the others until nothing is left to cut."""
    shares, free = np.zeros(len(weights)), most > 0
    while free.any():
        left = total - most[~free].sum()
        shares = np.where(free, left * weights / weights[free].sum(), most)
        over = free & (shares > most)
        if not over.any():
            break
        free &= ~over
        shares = np.where(free, shares, most)
    return shares


def allot(claims: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Seats per claim after ``seats`` rounds of the highest quotient claim / (2 k + 1),
    none above its ``most``; ties go to the earlier claim."""
    def at(quotient: float) -> np.ndarray:
        return np.minimum(np.floor((claims / quotient + 1) / 2), most)

    seats = min(seats, int(most[claims > 0].sum()))
    if seats <= 0:
        return np.zeros(len(claims), np.int64)
    low, high = 1e-12, float(claims.max()) * 2
    for _ in range(200):  # the largest quotient that does not allot too few seats, from above
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (middle, high) if at(middle).sum() > seats else (low, middle)
    given = at(high).astype(np.int64)
    while given.sum() < seats:  # equal quotients at the limit
        next_quotient = np.where(given < most, claims / (2 * given + 1), -1)
        order = np.argsort(-next_quotient, kind="stable")[:seats - int(given.sum())]
        given[order[next_quotient[order] >= next_quotient.max() * (1 - 1e-12)]] += 1
    return given


def plan_sources(sizes: pd.DataFrame, weights: tuple = WEIGHTS, most: int = MOST_REPEATS,
                 block_words: int = BLOCK_WORDS, shards: int = SHARDS) -> pd.DataFrame:
    """Target and quota of every source; ``sizes`` has one row per source (source, source_size)."""
    rows = sizes.sort_values("source", key=lambda s: s.map(lambda x: (x is None, x or "")), ignore_index=True)
    size = rows["source_size"].to_numpy(np.float64)
    target = share_out(size.sum(), np.resize(np.array(weights, float), len(rows)), most * size)
    blocks = np.maximum(np.rint(size / block_words), 1)
    claims = np.divide(target * blocks, size, out=np.zeros(len(rows)), where=size > 0)
    total = int(round(claims.sum()))
    upto = np.array([allot(claims, total * (i + 1) // shards, most * blocks) for i in range(shards)])
    return rows.assign(target=target, blocks=blocks.astype(np.int64), quota=upto[-1],
                       shard_ends=list(upto.T.astype(np.int64)))


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_REPEATS,
                block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """What the mix takes of each document: doc_id, size (its words), source_size, target
    (words wanted of its source), taken (words the mix takes, repeats counted), source,
    shard (the output shard that its first words go to; null if none are taken).

    Sources are weighted in code point order, null last, with ``weights`` repeating. The
    targets add up to the size of the corpus; none exceeds ``most`` times its source. One
    row per input row; null texts have size 0. The table of sources, one row each, is
    planned in one task.
    """
    text = F.coalesce("text", F.lit(""))
    sized = stored(docs.select(F.col("doc_id").alias("doc_id"), F.col("source").cast("string").alias("source"),
                               F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
                               F.xxhash64(F.col("doc_id").cast("string"), F.lit(seed)).alias("draw"))
                   .withColumn("part", F.pmod("draw", F.lit(STREAM_PARTS))))
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("part_start", F.coalesce(F.sum("part_size").over(before), F.lit(0)))

    def plan(sizes: pd.DataFrame) -> pd.DataFrame:
        return plan_sources(sizes, weights, most, block_words, shards)

    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).groupBy().applyInPandas(
        plan, "source string, source_size long, target double, blocks long, quota long, shard_ends array<long>")
    placed = parts.join(sources, parts["source"].eqNullSafe(sources["source"])).drop(sources["source"]) \
        .withColumnsRenamed({"source": "of_source", "part": "of_part"})
    in_part = Window.partitionBy("source", "part").orderBy("draw", "doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = sized.withColumn("end_in_part", F.sum("size").over(in_part)) \
        .join(placed, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("part") == F.col("of_part")))
    start = F.col("part_start") + F.col("end_in_part") - F.col("size")
    # Words of the stream's start that are taken once more than the rest.
    edge = F.expr("cast((quota % blocks) * cast(source_size as decimal(38,0)) / blocks as long)")
    again = F.greatest(F.lit(0), F.least(start + F.col("size"), edge) - start)
    block = F.expr("cast(start * cast(blocks as decimal(38,0)) / greatest(source_size, 1) as long)")
    return rows.withColumn("start", start) \
        .withColumn("taken", F.expr("quota div blocks") * F.col("size") + again) \
        .withColumn("shard", F.when(F.col("taken") > 0, F.size(F.filter("shard_ends", lambda end: end <= block)))) \
        .select("doc_id", "size", "source_size", "target", "taken", "source", "shard")


def source_mix(spark, data_dir: str) -> DataFrame:
    """The mix of all documents."""
    return mix_sources(table(spark, data_dir, "documents"))


def take_mix(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``. A document that is taken
    several times comes as often; one at the end of its source's quota is cut behind its
    last taken word. Rows that repeat a doc_id are one document; so are rows without a
    doc_id that have the same source and text."""
    content = F.sha2(F.to_json(F.struct("source", "text")), 256)
    keyed = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col("doc_id").cast("string"), content).alias("doc_id"))
    mix = mix_sources(keyed.select("doc_id", "doc.source", "doc.text"), **settings) \
        .filter("taken > 0").groupBy("doc_id").agg(F.max("size").alias("size"), F.max("taken").alias("taken"))
    copies = keyed.join(mix, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    # Every word with the white space before it.
    words = F.regexp_extract_all("doc.text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    text = F.when(left >= F.col("size"), F.col("doc.text")).otherwise(F.array_join(F.slice(words, F.lit(1), left.cast("int")), ""))
    return copies.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")
