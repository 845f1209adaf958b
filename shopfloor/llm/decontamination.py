"""Benchmark items that leaked into documents, found through rare word seeds and scored by
local alignment.

An item counts as copied if at most a fifth of its words were changed, added or left out.

1. The benchmark's n-grams (seeds) are entered in a bitmap of fixed size, which every task
   gets. One pass over the documents keeps the passages that contain as many different seeds
   as any copy must.
2. Every item is searched by one seed more than words may change. These don't overlap, so a copy
   has one of them intact, and they are the rarest of the item's in the passages found.
3. Passages with the same seeds are joined to items once, however many documents repeat them. A
   pair is dropped where the item's missing seeds need more changes than a copy may have. So a
   phrase that many items and documents share doesn't bring them all together.
4. What is left is aligned word by word (Smith-Waterman). The share of the item's words that
   match is the similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.common import portions, stored, table

SEED_WORDS = 3
SHORTEST_ITEM = 3
LEAST_SIMILARITY = 0.8
BITMAP_BITS = 26
EDGES = ".,;:!?\"'()[]{}<>|*#%$&-_/\\"


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """The texts' words in a row, in lower case and without punctuation around them: hash,
    number of the text, and number in ``distinct``, the last value returned. Words of
    punctuation only are left out."""
    lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    words = lists.flatten().dictionary_encode()
    distinct = [w.strip(EDGES) for w in words.dictionary.to_pylist()]
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) if w else 0 for w in distinct), np.uint64, len(distinct))
    word = words.indices.to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    kept = hashes[word] != 0
    return hashes[word[kept]], owner[kept], word[kept], pa.array(distinct, pa.string())


def seeds_of(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``n`` words and where it begins; no run crosses two texts."""
    count = max(len(hashes) - n + 1, 0)
    seeds = np.zeros(count, np.uint64)
    for k in range(n):
        seeds = seeds * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + count]
    seeds ^= seeds >> np.uint64(31)
    seeds *= np.uint64(0xBF58476D1CE4E5B9)
    whole = np.nonzero(owner[:count] == owner[n - 1:n - 1 + count])[0]
    return seeds[whole], whole


def changes_allowed(words: int, least_similarity: float) -> int:
    return int(words * (1 - least_similarity) + 1e-9)


def seed_length(words: int, least_similarity: float, longest: int = SEED_WORDS) -> int:
    """Words per seed of an item: as many as let one more seed than changes fit side by side."""
    return min(longest, words // (changes_allowed(words, least_similarity) + 1))


def item_seeds(items: DataFrame, least_similarity: float, longest: int) -> DataFrame:
    """item_id, words (how many), length (of its seeds), allowed (changes) and seeds, in order.
    Items of fewer than SHORTEST_ITEM words are left out. Of rows with the same item_id and
    text, one counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, owner, _, _ = word_hashes(batch.column("text"))
            ends, rows = np.searchsorted(owner, np.arange(batch.num_rows + 1)), []
            for i, item in enumerate(batch.column("item_id").to_pylist()):
                n = int(ends[i + 1] - ends[i])
                if n >= SHORTEST_ITEM:
                    length = seed_length(n, least_similarity, longest)
                    seeds, _ = seeds_of(hashes[ends[i]:ends[i + 1]], owner[ends[i]:ends[i + 1]], length)
                    rows.append((item, batch.column("text")[i].as_py(), n, length, changes_allowed(n, least_similarity), seeds.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, ITEM_TYPES)],
                                             names=["item_id", "item", "words", "length", "allowed", "seeds"])

    return items.filter("item_id is not null and text is not null") \
        .select(F.col("item_id").cast("long").alias("item_id"), "text").distinct() \
        .mapInArrow(run, "item_id long, item string, words int, length int, allowed int, seeds array<long>")


ITEM_TYPES = (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.int64()))


def rarest_apart(counts: list[int], length: int, wanted: int) -> list[int]:
    """Of seeds in order, the places of ``wanted`` that don't overlap and whose counts add up to
    the least: dynamic programming over how many are chosen from the first ones."""
    best = [[(0, ())] + [(float("inf"), ())] * wanted]
    for at, count in enumerate(counts):
        apart, row = best[max(at - length + 1, 0)], best[-1][:]
        for chosen in range(1, wanted + 1):
            cost, places = apart[chosen - 1]
            row[chosen] = min(row[chosen], (cost + count, (*places, at)))
        best.append(row)
    return list(best[-1][wanted][1])


def search_seeds(items: DataFrame, passages: DataFrame) -> DataFrame:
    """item_id, item and seed for the seeds by which each item is searched."""
    counts = passages.select(F.explode("seeds").alias("seed")).groupBy("seed").count()
    counted = items.select("item_id", "item", "length", "allowed", F.posexplode("seeds").alias("at", "seed")).join(counts, "seed", "left") \
        .groupBy("item_id", "item", "length", "allowed").agg(
            F.sort_array(F.collect_list(F.struct("at", "seed", F.coalesce("count", F.lit(0)).alias("n")))).alias("seeds"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(r["item_id"], r["item"], r["seeds"][at]["seed"]) for r in batch.to_pylist()
                    for at in rarest_apart([s["n"] for s in r["seeds"]], r["length"], r["allowed"] + 1)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3,
                                                                           (pa.int64(), pa.string(), pa.int64()))],
                                             names=["item_id", "item", "seed"])

    return counted.mapInArrow(run, "item_id long, item string, seed long")


def changes_needed(wanted: Column, found: Column, length: Column) -> Column:
    """The fewest changed words that explain which of the ``wanted`` seeds are not among those
    ``found``: one change spoils at most ``length`` seeds in a row."""
    def after(gap: Column) -> Column:
        return F.ceil(gap / length).cast("int")

    return F.aggregate(wanted, F.struct(F.lit(0).alias("gap"), F.lit(0).alias("changes")), lambda so_far, seed: F.when(
        F.array_contains(found, seed), F.struct(F.lit(0).alias("gap"), (so_far["changes"] + after(so_far["gap"])).alias("changes")))
        .otherwise(F.struct((so_far["gap"] + 1).alias("gap"), so_far["changes"].alias("changes"))),
        lambda end: end["changes"] + after(end["gap"]))


def seed_bitmap(seeds: DataFrame) -> np.ndarray:
    """One bit per possible beginning of a seed's hash; never more than 2 ** BITMAP_BITS."""
    place = F.shiftrightunsigned("seed", 64 - BITMAP_BITS) + 1  # buckets count from 1
    parts = seeds.groupBy(F.bitmap_bucket_number(place).alias("bucket")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bitmap = np.zeros((1 << BITMAP_BITS) // 8, np.uint8)
    for part in parts:
        bits = np.frombuffer(part["bits"], np.uint8)
        bitmap[(part["bucket"] - 1) * len(bits):][:len(bits)] = bits
    return bitmap


def suspect_passages(docs: DataFrame, bitmap: np.ndarray, lengths: list[int], margin: int, fewest: int) -> DataFrame:
    """Passages that contain at least ``fewest`` different possible seeds: doc_id, passage (words,
    space-joined, with up to ``margin`` more on either side) and seeds."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def hits(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        seeds, begins = seeds_of(hashes, owner, n)
        place = seeds >> np.uint64(64 - BITMAP_BITS)
        hit = np.nonzero(shared.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)[0]
        return seeds[hit].view(np.int64), begins[hit]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in portions(batch)):
            hashes, owner, word, distinct = word_hashes(part.column("text"))
            seeds, begins = map(np.concatenate, zip(*[hits(hashes, owner, n) for n in lengths]))
            order = np.argsort(begins, kind="stable")
            seeds, begins, rows = seeds[order], begins[order], []
            apart = np.nonzero((np.diff(begins) > margin) | (np.diff(owner[begins]) > 0))[0] + 1
            edges = np.concatenate([[0], apart, [len(seeds)]])
            for start, end in zip(edges[:-1], edges[1:]):
                found = np.unique(seeds[start:end]) if end - start >= fewest else ()
                if len(found) >= max(fewest, 1):
                    of = owner[begins[start]]
                    first, last = np.searchsorted(owner, [of, of + 1])
                    first, last = max(first, begins[start] - margin), min(last, begins[end - 1] + max(lengths) + margin)
                    rows.append((of, " ".join(distinct.take(pa.array(word[first:last])).to_pylist()), found.tolist()))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array([r[0] for r in rows])), pa.array([r[1] for r in rows]),
                     pa.array([r[2] for r in rows], pa.list_(pa.int64()))], names=["doc_id", "passage", "seeds"])

    return docs.filter("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(run, "doc_id long, passage string, seeds array<long>")


def matched_words(item: list[str], passage: list[str]) -> int:
    """How many words match in the best local alignment of parts of the two (Smith-Waterman): 2
    for a word in common, -1 for a word changed, added or left out; among equals, the one with
    the most matches."""
    numbers: dict[str, int] = {}
    across = np.array([numbers.setdefault(w, len(numbers)) for w in passage], np.int64)
    # One number holds both: the score in units of ``point``, and the matches below that.
    point, best = len(item) + 1, 0
    steps = np.arange(len(across) + 1) * point
    row = np.zeros(len(across) + 1, np.int64)
    for word in item:
        below = np.maximum(row - point, 0)
        below[1:] = np.maximum(below[1:], row[:-1] + np.where(across == numbers.get(word, -1), 2 * point + 1, -point))
        row = np.maximum.accumulate(below + steps) - steps
        best = max(best, int(row.max()))
    return best % point


def find_leaks(docs: DataFrame, items: DataFrame, seed_words: int = SEED_WORDS,
               least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """Items found in documents: doc_id, item_id, similarity (the share of the item's words
    that match, 1 for a full copy), from ``least_similarity`` on.

    Found are all copies in which no more of the item's words than that leaves were changed,
    added or left out. A document and an item make one row, with their best passage. Null texts and
    ids take no part; neither do items with fewer than SHORTEST_ITEM words.
    """
    known = stored(item_seeds(items, least_similarity, seed_words))
    spare = F.size(F.array_distinct("seeds")) - F.col("length") * F.col("allowed")
    longest, fewest, lengths = known.agg(F.max("words"), F.min(spare), F.collect_set("length")).first()
    passages = stored(suspect_passages(docs.filter("doc_id is not null"), seed_bitmap(known.select(F.explode("seeds").alias("seed"))),
                                       sorted(lengths) or [seed_words], longest or 0, fewest or 1))
    kinds = passages.select(F.col("seeds").alias("found")).distinct()
    near = kinds.select("found", F.explode("found").alias("seed")).join(search_seeds(known, passages), "seed") \
        .select("found", "item_id", "item").distinct().join(known, ["item_id", "item"]) \
        .filter(changes_needed(F.col("seeds"), F.col("found"), F.col("length")) <= F.col("allowed"))
    pairs = near.select("found", "item_id", "item").join(passages, F.col("found") == F.col("seeds")) \
        .select("doc_id", "item_id", "item", "passage")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for item, passage in zip(batch.column("item").to_pylist(), batch.column("passage").to_pylist()):
                words, around = [w for w in (x.strip(EDGES) for x in item.lower().split()) if w], passage.split(" ")
                # No alignment matches more words than the passage has of the item's.
                most = sum(map(set(around).__contains__, words)) / max(len(words), 1)
                scores.append(matched_words(words, around) / len(words) if most >= least_similarity else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"),
                                              pa.array(scores, pa.float64())], names=["doc_id", "item_id", "similarity"])

    return pairs.mapInArrow(run, "doc_id long, item_id long, similarity double") \
        .filter(F.col("similarity") >= least_similarity) \
        .groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))


def benchmark_leaks(spark, data_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def drop_leaks(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """The documents in which no item was found, rows without a doc_id included."""
    leaks = find_leaks(docs, items, **settings).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
