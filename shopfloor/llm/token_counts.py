"""Token counts of whole texts, without producing a single token id.

A byte-level byte-pair vocabulary splits a text into pieces (words with their leading
space, numbers, runs of punctuation, white space) and merges neighbouring symbols
inside each piece, lowest merge rank first. Every merge removes one symbol, so the
number of tokens of a piece is its number of bytes minus the merges that happen.
Merging walks a linked list of symbols with a heap of mergeable neighbours, which takes
n log n steps however long a piece is.

Spark spreads the documents; a Python worker remembers the counts of words it has met, up to a
fixed number of them.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.common import once_per_worker, read_vocabulary, table

SHIFT = 20
POSITION = (1 << SHIFT) - 1
REMEMBERED_WORDS = 400_000
# How the vocabulary's byte-level format cuts a text into pieces.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# No piece crosses from a word into the white space behind it, so texts are first cut into
# words with their leading space, and only words not met before are cut into pieces.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]"


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary: itself
    where Latin-1 prints it, else the next free letter from code point 256 on."""
    printed = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(printed)]
    return {b: chr(b) for b in printed} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordCounts(dict):
    """Tokens per word, computed when a word is first asked for."""

    def __init__(self, vocabulary: str, remembered: int = REMEMBERED_WORDS):
        super().__init__()
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        letters = byte_letters()
        self.byte_ids = [ids[letters[b]] for b in range(256)]
        self.ranks: dict[int, int] = {}
        self.made: list[int] = []
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks.setdefault(ids[left] << SHIFT | ids[right], rank)
            self.made.append(ids[left + right])
        self.special = [t["content"] for t in spec.get("added_tokens") or []]
        self.remembered = remembered
        self.known: dict[str, int] = {}
        self.pieces = regex.compile(PIECES).findall

    def __missing__(self, word: str) -> int:
        if len(self) >= self.remembered:
            self.clear()
            self.known.clear()
        count, known = 0, self.known
        for piece in self.pieces(word):
            if (n := known.get(piece)) is None:
                n = known[piece] = self.merged_length(piece.encode("utf-8", "replace"))
            count += n
        self[word] = count
        return count

    def merged_length(self, piece: bytes) -> int:
        """Symbols left once no two neighbours can be merged."""
        count = len(piece)
        if count < 2:
            return count
        ranks, made = self.ranks, self.made
        symbols = [self.byte_ids[b] for b in piece]
        heap = [ranks[pair] << SHIFT + 12 | i for i in range(count - 1)
                if (pair := symbols[i] << SHIFT | symbols[i + 1]) in ranks]
        if not heap:
            return count
        heapq.heapify(heap)
        end = count
        after = list(range(1, count + 1))
        before = list(range(-1, count - 1))
        push, pop = heapq.heappush, heapq.heappop
        mask = (1 << SHIFT + 12) - 1
        while heap:
            entry = pop(heap)
            i, rank = entry & mask, entry >> SHIFT + 12
            j = after[i]
            if symbols[i] < 0 or j >= end or ranks.get(symbols[i] << SHIFT | symbols[j]) != rank:
                continue  # one of the two has been merged away since
            symbols[i], symbols[j] = made[rank], -1
            count -= 1
            k = after[i] = after[j]
            if k < end:
                before[k] = i
                if (r := ranks.get(symbols[i] << SHIFT | symbols[k])) is not None:
                    push(heap, r << SHIFT + 12 | i)
            h = before[i]
            if h >= 0 and (r := ranks.get(symbols[h] << SHIFT | symbols[i])) is not None:
                push(heap, r << SHIFT + 12 | h)
        return count


def text_counter(vocabulary: str):
    """A function from a text to its number of tokens; a special token's string inside
    the text counts as that one token."""
    counts = WordCounts(vocabulary)
    words = re.compile(WORDS).findall
    special = regex.compile("|".join(map(regex.escape, sorted(counts.special, key=len, reverse=True)))) \
        if counts.special else None
    of = counts.__getitem__

    def count(text: str) -> int:
        if special is None or not any(s in text for s in counts.special):
            return sum(map(of, words(text)))
        parts = special.split(text)
        return len(parts) - 1 + sum(sum(map(of, words(part))) for part in parts)

    return count


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """Tokens of every text: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than
    ``limit`` tokens).

    ``vocabulary`` is the path of a byte-level byte-pair vocabulary (JSON). One row per
    input row, repeated ones included; a null text counts as empty: no bytes, no tokens.
    """
    memo = docs.sparkSession.sparkContext.broadcast({"vocabulary": read_vocabulary(vocabulary)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = once_per_worker(memo.value, lambda: text_counter(memo.value["vocabulary"]))
        for batch in batches:
            tokens = [count(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long") \
        .withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts(spark, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(table(spark, data_dir, "documents"), vocabulary or "byte_bpe_50k.json")
