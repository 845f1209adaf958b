"""Token ids of a corpus in compact binary files, and their reader.

Ids are replaced by their frequency rank over the whole corpus, so the most frequent ids
become the smallest numbers, and a rank takes one to four whole bytes. The byte counts
stand apart from the bytes, two bits per id in separate control bytes, so a reader finds
every id's place with table lookups and running sums instead of testing byte after byte.

A store is a folder with two Parquet datasets:

* ``ranks``: one row, ``ids``: the token id of each rank.
* ``blocks``: documents in ascending doc_id order, many to a block. ``shard`` and ``block``
  number the blocks in that order, ``shard_start`` is the number of ids in the shard before
  the block, ``doc_ids`` and ``lengths`` describe its documents, ``control`` and ``data``
  hold its ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import once_per_worker, portions, read_vocabulary, shared_folder, stored, table

END_ID = 2
REMEMBERED_WORDS = 600_000
HEADER = "shard int, block int, shard_start long, doc_ids array<long>, lengths array<int>"
BLOCKS = f"{HEADER}, control binary, data binary"


# Byte-aligned coding

def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes (length - 1 of four numbers each, lowest bits first) and data bytes
    (little-endian, leading zero bytes left out)."""
    ranks = np.ascontiguousarray(ranks, "<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = extra
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return control.tobytes(), data.tobytes()


# Byte counts of the four numbers behind each control byte.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``encode_ranks`` turned into ``control`` and ``data``."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    source = np.frombuffer(data + b"\0\0\0", np.uint8)
    ranks = source[starts].astype(np.uint32)
    for k in range(1, int(lengths.max(initial=1))):
        longer = np.nonzero(lengths > k)[0]
        ranks[longer] |= source[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks


# Tokenizing

class WordIds(dict):
    """Packed ids (four bytes each) of words, encoded by the tokenizers library in groups.

    The vocabulary drops white space and never joins across it, so a text's ids are its
    words' ids in a row. Most words of a batch occur many times and are looked up once.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.encode = Tokenizer.from_str(vocabulary).encode_batch_fast

    def learn(self, words: list[str]) -> None:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        new = [w for w in words if w not in self]
        for at in range(0, len(new), 20_000):
            part = new[at:at + 20_000]
            for word, e in zip(part, self.encode(part, add_special_tokens=False)):
                self[word] = np.array(e.ids, "<u4").tobytes()

    def ids_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, the end id behind each text, and their numbers."""
        lists = pc.ascii_split_whitespace(separated(texts))
        words = lists.flatten().dictionary_encode()
        unique = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn(unique)
        packed = list(map(self.__getitem__, unique))
        pool = np.frombuffer(b"".join(packed), "<u4")
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        word = words.indices.to_numpy(zero_copy_only=False)
        taken = sizes[word]
        ends = np.concatenate([[0], np.cumsum(taken)])
        # Where each word's ids lie in the pool, less where they go.
        shift = ((np.cumsum(sizes) - sizes)[word] - ends[:-1]).astype(np.int32)
        ids = pool[np.repeat(shift, taken) + np.arange(ends[-1], dtype=np.int32)]
        bounds = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])]
        return np.insert(ids, bounds[1:], END_ID), np.diff(bounds) + 1


def separated(texts: pa.Array) -> pa.Array:
    """The texts in lower case and with punctuation set off from the letters before it. The
    vocabulary does both itself, so the ids stay the same, but fewer words are distinct. The
    string of a special token, which is matched before that, is not touched."""
    texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
    return pc.replace_substring_regex(texts, r"([A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?*&%$#])", r"\1 \2")


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of whole texts in doc_id order, as packed blocks of some MB of text."""
    spark = docs.sparkSession
    memo = spark.sparkContext.broadcast({"vocabulary": read_vocabulary(vocabulary)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = once_per_worker(memo.value, lambda: WordIds(memo.value["vocabulary"]))
        shard, start = TaskContext.get().partitionId(), 0
        for block, part in enumerate(p for batch in batches for p in portions(batch)):
            ids, lengths = words.ids_of(part.column("text"))
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, "block": block, "shard_start": start, "doc_ids": part.column("doc_id").to_pylist(),
                  "lengths": lengths, "ids": ids.astype("<u4").tobytes()}], schema=pa.schema(
                [("shard", pa.int32()), ("block", pa.int32()), ("shard_start", pa.int64()),
                 ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("ids", pa.binary())]))
            start += len(ids)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id") \
        .sortWithinPartitions("doc_id").mapInArrow(run, f"{HEADER}, ids binary")


def frequency_ranks(encoded: DataFrame) -> np.ndarray:
    """Token ids of the whole corpus by falling frequency, ties by id. A task sends one
    count per id at most, so never more than the vocabulary's size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"))
                counts, found = sorted((counts, found), key=len, reverse=True)
                counts[:len(found)] += found
        seen = np.nonzero(counts)[0]
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["id", "n"])

    counts = encoded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return counts.toPandas().sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy(np.uint32)


# Writing

def write_tokens(docs: DataFrame, path: str, vocabulary: str) -> None:
    """Encode every text and write the store at ``path``, documents in doc_id order.

    A null text counts as empty and so has only the end id. Rows without a doc_id come
    first; repeated rows are written as often as they occur.
    """
    encoded = stored(encode_texts(docs, vocabulary))
    by_rank = frequency_ranks(encoded)
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    docs.sparkSession.createDataFrame([(by_rank.tolist(),)], "ids array<int>").coalesce(1) \
        .write.parquet(f"{path}/ranks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                control, data = encode_ranks(rank_of[np.frombuffer(batch.column("ids")[i].as_buffer(), "<u4")])
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(i, 1).columns[:-1], pa.array([control], pa.binary()), pa.array([data], pa.binary())],
                    names=[*batch.schema.names[:-1], "control", "data"])

    encoded.mapInArrow(run, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


# Reading

def read_blocks(spark: SparkSession, path: str) -> tuple[DataFrame, np.ndarray, dict[int, int]]:
    """The blocks, the id of each rank, and the number of ids before each shard."""
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    by_rank = np.array(spark.read.parquet(f"{path}/ranks").first()["ids"], np.uint32)
    sizes = blocks.select("shard", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n")) \
        .groupBy("shard").agg(F.sum("n").alias("n")).orderBy("shard").collect()
    starts, total = {}, 0
    for row in sizes:
        starts[row["shard"]] = total
        total += row["n"]
    return blocks, by_rank, starts


def decoded(batch: pa.RecordBatch, by_rank: np.ndarray) -> Iterator[tuple[dict, np.ndarray]]:
    """Each block of the batch with its token ids."""
    for i in range(batch.num_rows):
        block = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
        ranks = decode_ranks(block["control"], block["data"], sum(block["lengths"]))
        yield block, by_rank[ranks]


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """doc_id and the token ids of every document in the store."""
    blocks, by_rank, _ = read_blocks(spark, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids in decoded(batch, by_rank):
                offsets = np.concatenate([[0], np.cumsum(block["lengths"])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([pa.array(block["doc_ids"], pa.int64()), lists],
                                                 names=["doc_id", "ids"])

    return blocks.mapInArrow(run, "doc_id long, ids array<int>")


def summarize_tokens(spark: SparkSession, path: str) -> DataFrame:
    """What the store holds of each document: doc_id, start (ids of all documents before
    it), n_tokens (its end id included), ids_crc32 (checksum of its ids as little-endian
    unsigned 32-bit integers)."""
    blocks, by_rank, starts = read_blocks(spark, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids in decoded(batch, by_rank):
                lengths = np.array(block["lengths"], np.int64)
                ends = np.cumsum(lengths)
                packed = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(packed[4 * a:4 * b]) for a, b in zip(ends - lengths, ends)]
                first = starts[block["shard"]] + block["shard_start"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(first + ends - lengths),
                     pa.array(lengths), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize(docs: DataFrame, vocabulary: str = "word_bpe_49k.json", path: str | None = None) -> DataFrame:
    """Write the token store of ``docs`` (at ``path``, or in the shared folder) and return
    what it holds of each document."""
    spark = docs.sparkSession
    path = path or shared_folder(spark)
    write_tokens(docs, path, vocabulary)
    return summarize_tokens(spark, path)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token store of all documents, summarized per document."""
    return tokenize(table(spark, data_dir, "documents"))
