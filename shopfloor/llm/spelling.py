"""Spelling variants: words one letter apart, each with the more frequent form it stands for.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
They are found without comparing all pairs:

* All pairs of neighbouring letters (grams) are ranked from rare to frequent. A word's
  prefix is its three rarest grams, with all places of those.
* Two grams of the prefix that don't overlap are the word's pivots: dynamic programming takes
  the rarest such pair. One edit can hit only one of them.
* So of two near words, the one whose prefix ends first has a pivot in the other's prefix, and
  one side of the word, from that pivot to the word's end or start, is the same in both.
* The edit is on the other side, in one of its halves, so the other half is the same too. Words
  are joined on the same side with that half, then compared letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.common import stored

MIN_LETTERS = 5
MIN_COUNT = 3
LARGER = 2
PREFIX_GRAMS = 3
WORDS_IN_MEMORY = 1 << 18
# Latin-1 letters stay, A-Z in lower case; everything else becomes a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))


def letter_runs(text: str) -> list[bytes]:
    """The text's runs of the letters A-Z, a-z and U+00C0 to U+00FF in order, as Latin-1, with
    A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n, its occurrences in all texts, for words of enough letters and occurrences.
    A null text has no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(w for w in letter_runs(text.as_py()) if len(w) >= min_letters)
                if len(counts) > WORDS_IN_MEMORY:
                    yield as_batch(counts)
                    counts.clear()
        yield as_batch(counts)

    def as_batch(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts], pa.string()),
                                           pa.array(counts.values(), pa.int64())], names=["word", "n"])

    return docs.filter("text is not null").select("text").mapInArrow(run, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def gram_ranks(words: DataFrame) -> dict[str, int]:
    """Every gram's rank from rare to frequent. There are no more than pairs of letters: some
    8,000 for the letters that ``word_counts`` keeps."""
    grams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))
    counts = words.filter(F.length("word") > 1).select(F.explode(grams).alias("gram")).groupBy("gram").count().collect()
    return {r["gram"]: rank for rank, r in enumerate(sorted(counts, key=lambda r: (r["count"], r["gram"])))}


def choose_pivots(places: Sequence[tuple[int, int]]) -> tuple[int, int]:
    """Of (place, rank) in order of place, the places of the two grams that don't overlap and
    whose ranks add up to the least."""
    best, pair = (float("inf"), -1), (float("inf"), -1, -1)
    waiting = []
    for place, rank in places:
        while waiting and waiting[0][1] <= place - 2:
            best = min(best, waiting.pop(0))
        pair = min(pair, (best[0] + rank, best[1], place))
        waiting.append((rank, place))
    return pair[1:]


def side_keys(mark: str, word: str, same: int, more: int) -> tuple[str, str]:
    """Keys for the first ``same`` letters and either half of the rest, as a word with ``more``
    letters halves it. The letter between the halves is left out, since the edit may be there."""
    rest = len(word) - same + more
    last = len(word) - max(rest - 1, 0) // 2
    return f"{mark}{same}<{word[:same + rest // 2]}", f"{mark}{same}>{word[:same]}{word[last:]}"


def signatures(word: str, ranks: dict[str, int]) -> tuple[int, list[str], list[str]]:
    """Where the word's prefix ends in the order of grams, the keys of its pivots and those of
    its prefix. A key holds the letters that must be the same."""
    grams = [ranks[word[i:i + 2]] for i in range(len(word) - 1)]
    last = sorted(grams)[PREFIX_GRAMS - 1]
    places = [(i, rank) for i, rank in enumerate(grams) if rank <= last]
    left, right = choose_pivots(places)
    size, back = len(word), word[::-1]
    # For near words of the same length, both halves are among those for one letter less or more.
    pivots = [key for more in (-1, 1)
              for key in (*side_keys("", word, left + 2, more), *side_keys("-", back, size - right, more))]
    prefix = [key for i, _ in places
              for key in (*side_keys("", word, i + 2, 0), *side_keys("-", back, size - i, 0))]
    return last, pivots, prefix


def near_words(words: DataFrame) -> DataFrame:
    """word, other and other_n for every two near words, in both directions. ``words``: distinct
    words of at least four letters, and n."""
    ranks = words.sparkSession.sparkContext.broadcast(gram_ranks(words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [signatures(w, ranks.value) for w in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *[pa.array(c, t) for c, t in zip(zip(*found), (pa.int32(), KEYS, KEYS))]],
                names=["word", "n", "last", "pivots", "prefix"])

    signed = stored(words.select("word", "n").mapInArrow(
        run, "word string, n long, last int, pivots array<string>, prefix array<string>"))
    a = signed.select("word", "n", "last", F.explode("pivots").alias("key")).withColumn("key", F.xxhash64("key"))
    b = signed.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("last").alias("other_last"),
                      F.explode("prefix").alias("key")).withColumn("key", F.xxhash64("key"))
    pairs = a.join(b, "key").filter("last <= other_last and levenshtein(word, other, 1) = 1")
    # Both directions from one join, and all rows of a word in one place for what follows.
    return pairs.selectExpr("stack(2, word, other, other_n, other, word, n) as (word, other, other_n)") \
        .repartition("word").distinct()


KEYS = pa.list_(pa.string())


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, form) -> (word, root): the form that is reached last. Every step doubles the way
    that all words have gone; forms must not lead back to their word."""
    ways = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(ways.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if further.filter("next is not null").isEmpty():
            return ways
        ways = further.drop("next")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Each of the distinct ``words`` (word, n) with its near words and the form it stands for.

    form is the near word with the greatest n (ties: the first in code-point order), if that is
    at least twice the word's n, else null. root follows forms to the last; it is the word
    itself without one. n_near counts the near words; form_n is the form's n.
    """
    best = F.min(F.struct((-F.col("other_n")).alias("minus_n"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    stands = -F.col("best.minus_n") >= F.col("n") * LARGER
    found = stored(words.select("word", "n").join(near, "word", "left").select(
        "word", F.when(stands, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(stands, -F.col("best.minus_n")).alias("form_n")))
    roots = last_forms(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"),
                                                    "n", "n_near", "form_n")


def document_spellings(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of all texts."""
    return spelling_variants(stored(word_counts(docs)))
