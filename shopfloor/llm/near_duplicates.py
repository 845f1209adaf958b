"""Near-duplicate documents by SimHash fingerprints and tables of pivot distances.

A fingerprint has 64 bits; a bit is set when it is set in more than half of the hashes of
the text's word shingles, so texts that share most shingles differ in few bits. Two
fingerprints are linked when at most ``max_bits`` bits differ, and documents whose
fingerprints hang together form one group.

Finding the links without comparing all pairs:

* Only distinct fingerprints are compared, so exact copies cost one row however many.
* Of four 16-bit blocks at least two agree when no more than two bits differ, so a pair
  meets under the value of two of its blocks.
* Each fingerprint carries its distances to a set of reference fingerprints (pivots). By
  the triangle inequality a pair whose distances to any pivot differ by more than
  ``max_bits`` cannot be a link and is discarded; the survivors' bits are compared.
* A block value that very many different fingerprints share would still mean many
  comparisons. Fingerprints under such values are linked through the fingerprints one bit
  away from them: two are within two bits exactly when they have such a neighbour (or
  each other) in common. That needs 65 rows per fingerprint, whatever the group's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.common import stored, table
from shopfloor.llm.components import connected_components

SEED = 42
PIVOTS = 8
CROWDED = 1000
SHINGLE_WORDS = 3
MAX_BITS = 2


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text: A-Z in lower case, words between ASCII white
    space, shingles hashed with XXH64. A text with fewer words is one shingle; a text
    without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    n = len(words) - shingle_words + 1
    if n < 2:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    return majority_bits(hashes)


def majority_bits(hashes: np.ndarray) -> int:
    """Bits set in more than half of the hashes."""
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and its fingerprint as a signed 64-bit number, one row per input row. A null
    text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text) \
        .mapInArrow(run, "doc_id long, fingerprint long")


def pivot(i: int) -> int:
    """The i-th reference fingerprint."""
    return int(np.uint64(xxhash.xxh64_intdigest(str(i).encode(), SEED)).view(np.int64))


def block_keys(column: str) -> F.Column:
    """One key per pair of 16-bit blocks: which pair, and the value of both."""
    def block(i: int):
        return F.shiftrightunsigned(F.col(column), 16 * i).bitwiseAND(F.lit(0xFFFF))
    return F.array(*[F.lit(n << 32) + block(i) * 65536 + block(j)
                     for n, (i, j) in enumerate(combinations(range(4), 2))])


def links(points: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links (u, v) that join all distinct ``fingerprint`` values at most ``max_bits`` apart.

    Every pair that near is linked, directly or, under a block value that more than
    ``crowded`` fingerprints share, through the smallest fingerprint near both.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    names = [f"d{i}" for i in range(PIVOTS)]
    pivots = [F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(pivot(i)))).cast("byte").alias(n)
              for i, n in enumerate(names)]
    keyed = stored(points.select("fingerprint", *pivots, F.explode(block_keys("fingerprint")).alias("key")))
    crowds = keyed.groupBy("key").count().filter(F.col("count") > crowded).select("key")
    a = keyed.join(crowds, "key", "left_anti")
    b = a.select("key", *[F.col(c).alias(f"{c}_b") for c in ["fingerprint", *names]])
    near = (F.col("fingerprint") > F.col("fingerprint_b"))
    for n in names:
        near = near & (F.abs(F.col(n).cast("int") - F.col(f"{n}_b").cast("int")) <= max_bits)
    near = near & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("fingerprint_b"))) <= max_bits)
    pairs = a.join(b, (a["key"] == b["key"]) & near).select(
        F.col("fingerprint").alias("u"), F.col("fingerprint_b").alias("v"))
    return pairs.unionByName(_links_in_crowds(keyed.join(crowds, "key", "left_semi"), max_bits))


def _links_in_crowds(keyed: DataFrame, max_bits: int) -> DataFrame:
    """Links of fingerprints that have a neighbour one bit away in common."""
    points = keyed.select("fingerprint").distinct()
    if max_bits == 2:
        flips = F.array(F.lit(0).cast("long"), *[F.lit(int(np.uint64(1 << i).view(np.int64))) for i in range(64)])
        around = points.select("fingerprint", F.explode(flips).alias("flip")) \
            .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("near"))
        least = around.groupBy("near").agg(F.min("fingerprint").alias("low"), F.count("*").alias("n")) \
            .filter("n > 1").drop("n")
        return around.join(least, "near").filter("fingerprint <> low").select(
            F.col("fingerprint").alias("u"), F.col("low").alias("v"))
    flips = [F.lit(int(np.uint64(1 << i).view(np.int64))) for i in range(64 * max_bits)]
    flipped = points.select("fingerprint", F.explode(F.array(F.lit(0).cast("long"), *flips)).alias("flip")) \
        .select(F.col("fingerprint").alias("u"), F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("fingerprint"))
    return flipped.join(points, "fingerprint").select("u", F.col("fingerprint").alias("v")).filter("u <> v")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group of every document: doc_id, fingerprint (16 hexadecimal digits), component_id
    (the smallest doc_id reachable over links, its own included).

    One row per input row. Texts without words share fingerprint 0. Rows without a doc_id
    link others but never name a group; a group of only such rows has a null component_id.
    """
    rows = stored(fingerprints(docs, shingle_words))
    points = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(links(points.select("fingerprint"), max_bits))
    moved = points.join(roots, points["fingerprint"] == roots["node"], "left") \
        .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    named = moved.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = moved.join(named, "root").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_groups(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(table(spark, data_dir, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id. Rows that
    repeat a doc_id are one document and stay or go together; so are rows without a doc_id."""
    kept = near_duplicates(docs).filter("doc_id <=> component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
