"""Toxicity scores by a factorization machine over hashed terms.

A text is the set of its terms: words, and their first letters, which inflected forms
share. Each term has a weight and a short vector; the score adds the weights and, for every
pair of terms in the text, the product of their vectors. So two terms can weigh more (or
less) together than apart, as an insult does next to a group's name.

The model is fitted on a bounded sample of labelled documents; all documents are scored. It
holds the terms that tell toxic texts apart by themselves, and the terms of pairs that do so
only together. Terms in fewer than LEAST_DOCUMENTS texts of the sample are left out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.common import bounded_sample, portions, table

LABELLED_DOCUMENTS = 20_000
LEAST_DOCUMENTS = 3
LEAST_SIGMAS = 7.0
PAIRED_TERMS = 2_048
PAIR_START = 1.5
ODDS_CLASSES = 20
FACTORS = 4
EPOCHS = 30
DROPPED = 0.5
BATCH = 256
PREFIXES = (4, 5)
EDGES = ".,;:!?\"'()[]{}<>|*#%$&-_/\\"


def terms_of(word: str) -> list[int]:
    """Hashes of the word without punctuation around it, and of its first letters."""
    word = word.strip(EDGES)
    if not word:
        return []
    return [zlib.crc32(word.encode())] + [zlib.crc32(f"{word[:n]}~".encode()) for n in PREFIXES if len(word) >= n]


def document_terms(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms of each text: their hashes in a row, and where each text's begin and
    end. With ``known``, sorted hashes, only those are returned, as positions in it."""
    lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    words = lists.flatten().dictionary_encode()
    found = [terms_of(w) for w in words.dictionary.to_pylist()]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    terms = np.fromiter((t for word in found for t in word), np.int64, int(sizes.sum()))
    owner = np.repeat(np.arange(len(found)), sizes)
    if known is not None:
        at = np.minimum(np.searchsorted(known, terms), max(len(known) - 1, 0))
        here = known[at] == terms if len(known) else np.zeros(len(terms), bool)
        terms, owner = at[here], owner[here]
    sizes = np.bincount(owner, minlength=len(found))
    begins = np.cumsum(sizes) - sizes
    n_words = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    # Each text's words once, then their terms once.
    pairs = np.unique(np.repeat(np.arange(len(texts)), n_words) << 32
                      | words.indices.to_numpy(zero_copy_only=False).astype(np.int64))
    doc, word = pairs >> 32, pairs & 0xFFFFFFFF
    taken = sizes[word]
    ends = np.cumsum(taken)
    picked = terms[np.repeat(begins[word] - ends + taken, taken) + np.arange(ends[-1] if len(ends) else 0)]
    pairs = np.unique(np.repeat(doc, taken) << 32 | picked)
    return pairs & 0xFFFFFFFF, np.searchsorted(pairs, np.arange(len(texts) + 1) << 32)


def known_terms(ids: np.ndarray, bounds: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' terms that ``known`` (sorted) holds, as positions in it, and their bounds."""
    if not len(known):
        return np.zeros(0, np.int64), np.zeros_like(bounds)
    at = np.minimum(np.searchsorted(known, ids), len(known) - 1)
    here = known[at] == ids
    return at[here], np.concatenate([[0], np.cumsum(here)])[bounds]


@dataclass
class FactorizationMachine:
    """Weights and vectors of known terms (sorted hashes)."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def raw(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text and the sum of its terms' vectors."""
        def sums(values: np.ndarray) -> np.ndarray:
            total = np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values, axis=0, dtype=np.float64)])
            return total[bounds[1:]] - total[bounds[:-1]]

        v = self.vectors[ids]
        added = sums(np.column_stack([v, self.weights[ids], (v * v).sum(1)]))
        together = added[:, :-2]
        return self.bias + added[:, -2] + ((together ** 2).sum(1) - added[:, -1]) / 2, together

    def score(self, texts: pa.Array) -> np.ndarray:
        odds, _ = self.raw(*document_terms(texts, self.terms))
        return 1 / (1 + np.exp(-np.clip(odds, -40, 40)))


def rows_of(ids: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The terms of the given texts in a row, and their bounds."""
    sizes = bounds[rows + 1] - bounds[rows]
    ends = np.cumsum(sizes)
    at = np.repeat(bounds[rows] - ends + sizes, sizes) + np.arange(sizes.sum())
    return ids[at], np.concatenate([[0], ends]).astype(np.int64)


def surprise(found: np.ndarray, seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """How unlikely ``found`` toxic texts among ``seen`` are, as the exponent of the Chernoff
    bound, where ``expected`` are explained otherwise. Fewer than expected count as 0."""
    seen = np.maximum(seen, 1e-9)
    share, chance = np.clip(found / seen, 0, 1), np.clip(expected / seen, 1e-4, 1 - 1e-4)
    rest = 1 - share
    value = seen * (share * np.log(np.maximum(share, 1e-9) / chance) + rest * np.log(np.maximum(rest, 1e-9) / (1 - chance)))
    return np.where(share > chance, value, 0)


def telling(ids: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` terms occur more or less often in toxic texts than chance explains."""
    seen = np.bincount(ids, minlength=n)
    share = np.clip(toxic.mean(), 1e-6, 1 - 1e-6)
    found = np.bincount(ids, np.repeat(toxic, np.diff(bounds)), n)
    return np.abs(found - seen * share) >= LEAST_SIGMAS * np.sqrt(seen * share * (1 - share))


def telling_pairs(ids: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, chance: np.ndarray, n: int) -> np.ndarray:
    """Pairs of terms (two columns) that occur together in more toxic texts than ``chance``,
    what single terms make of each text, explains. A pair counts if not even one such pair
    would be expected by accident. Its terms may be ordinary apart, but each lies in the pair's
    toxic texts, so the terms in most unexplained toxic texts are searched."""
    sizes = np.diff(bounds)
    seen = np.bincount(ids, minlength=n)
    excess = np.bincount(ids, np.repeat(toxic - chance, sizes), n) \
        / np.sqrt(np.bincount(ids, np.repeat(chance * (1 - chance), sizes), n) + 1)
    tried = np.sort(np.argsort(-excess, kind="stable")[:PAIRED_TERMS])
    place = np.full(n, -1)
    place[tried] = np.arange(len(tried))
    together = np.zeros((3, len(tried), len(tried)), np.float32)
    for at in range(0, len(toxic), BATCH):
        rows = np.arange(at, min(at + BATCH, len(toxic)))
        part, ends = rows_of(ids, bounds, rows)
        here = place[part]
        holds = np.zeros((len(rows), len(tried)), np.float32)
        holds[np.repeat(np.arange(len(rows)), np.diff(ends))[here >= 0], here[here >= 0]] = 1
        for total, weight in zip(together, (toxic[rows], np.ones(len(rows)), chance[rows])):
            some = weight > 0
            total += (holds[some] * weight[some, None].astype(np.float32)).T @ holds[some]
    strength = np.triu(surprise(*together), 1)
    # A pair whose one term (nearly) always comes with the other says no more than that term.
    alone = np.minimum.outer(seen[tried], seen[tried])
    first, second = np.nonzero((strength >= 2 * np.log(n + 1)) & (together[1] < 0.8 * alone))
    best = np.argsort(-strength[first, second], kind="stable")
    return tried[np.column_stack([first, second])[best]]


def descend(model: FactorizationMachine, ids: np.ndarray, bounds: np.ndarray, toxic: np.ndarray,
            paired: np.ndarray, rng: np.random.Generator) -> FactorizationMachine:
    """Gradient steps (Adam) on the log loss. Each step sees a random half of a text's terms, so
    that a text with a single toxic term is recognized too; ``paired`` terms are always seen."""
    n, steps = len(model.terms), 0
    first, second = np.zeros((n, FACTORS + 1)), np.zeros((n, FACTORS + 1))
    for epoch in range(EPOCHS if n else 0):
        rate = 0.05 / (1 + epoch)
        order = rng.permutation(len(toxic))
        for at in range(0, len(order), BATCH):
            rows = order[at:at + BATCH]
            part, ends = rows_of(ids, bounds, rows)
            shown = (rng.random(len(part)) >= DROPPED) | paired[part]
            part, ends = part[shown], np.concatenate([[0], np.cumsum(shown)])[ends]
            odds, together = model.raw(part, ends)
            error = (1 / (1 + np.exp(-np.clip(odds, -40, 40))) - toxic[rows]) / len(rows)
            sizes = np.diff(ends)
            each = np.repeat(error, sizes)
            pull = each[:, None] * (np.repeat(together, sizes, axis=0) - model.vectors[part])
            slope = np.column_stack([np.bincount(part, c, n) for c in (each, *pull.T)]).astype(float)
            slope += 1e-5 * np.column_stack([model.weights, model.vectors])
            steps += 1
            first = 0.9 * first + 0.1 * slope
            second = 0.999 * second + 0.001 * slope ** 2
            change = rate * (first / (1 - 0.9 ** steps)) / (np.sqrt(second / (1 - 0.999 ** steps)) + 1e-6)
            model.weights -= change[:, 0]
            model.vectors -= change[:, 1:] * 0.2
            model.bias -= rate * error.sum()
    return model


def fit(ids: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, seed: int = 5) -> FactorizationMachine:
    """Fit on labelled texts, whose term hashes ``ids`` holds in a row; their order doesn't matter.

    First come the terms that tell toxic texts apart by themselves. Then pairs are searched in
    what those leave unexplained, and the machine is fitted again with the pairs' terms, whose
    vectors start out alike."""
    terms, seen = np.unique(ids, return_counts=True)
    terms = terms[seen >= LEAST_DOCUMENTS]
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    bias = float(np.log(share / (1 - share)))
    if not len(terms) or toxic.min() == toxic.max():
        return FactorizationMachine(np.zeros(0, np.int64), bias, np.zeros(0), np.zeros((0, FACTORS)))
    ids, bounds = known_terms(ids, bounds, terms)
    # Texts in an order that only their terms and labels decide.
    sums = np.concatenate([[0], np.cumsum(np.random.default_rng(seed).integers(1 << 62, size=len(terms))[ids])])
    ids, bounds, toxic = *rows_of(ids, bounds, order := np.lexsort((toxic, np.diff(sums[bounds])))), toxic[order]

    def fitted(chosen: np.ndarray, pairs: np.ndarray) -> tuple[FactorizationMachine, np.ndarray]:
        rng = np.random.default_rng(seed)
        vectors = rng.normal(0, 0.01, (len(chosen), FACTORS))
        for i, (a, b) in enumerate(np.searchsorted(chosen, pairs)):
            vectors[[a, b], i % FACTORS] = np.maximum(vectors[[a, b], i % FACTORS], PAIR_START)
        part, ends = known_terms(ids, bounds, chosen)
        model = descend(FactorizationMachine(terms[chosen], bias, np.zeros(len(chosen)), vectors), part, ends, toxic,
                        np.isin(chosen, pairs), rng)
        # The chance of a text is the toxic share among the texts with odds like its own.
        chance = np.empty(len(toxic))
        for alike in np.array_split(np.argsort(model.raw(part, ends)[0], kind="stable"), ODDS_CLASSES):
            chance[alike] = (toxic[alike].sum() + share) / (len(alike) + 1)
        return model, chance

    single = np.nonzero(telling(ids, bounds, toxic, len(terms)))[0]
    model, chance = fitted(single, np.zeros((0, 2), np.int64))
    pairs = telling_pairs(ids, bounds, toxic, chance, len(terms))
    return fitted(np.union1d(single, pairs), pairs)[0] if len(pairs) else model


def fit_toxicity(labelled: DataFrame) -> FactorizationMachine:
    """Fit on all rows of ``labelled`` (text, toxic); rows without a label count for nothing.
    The rows' term hashes come to the driver, so bound their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in portions(batch)):
            terms, bounds = document_terms(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(terms.astype(np.uint32).view(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("toxic"), lists], names=["toxic", "terms"])

    rows = labelled.filter("toxic is not null") \
        .select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic")) \
        .mapInArrow(run, "toxic int, terms array<int>").toArrow().combine_chunks()
    if not rows.num_rows:
        return FactorizationMachine(np.zeros(0, np.int64), 0.0, np.zeros(0), np.zeros((0, FACTORS)))
    lists = pa.concat_arrays(rows.column("terms").chunks)
    ids = lists.flatten().to_numpy().view(np.uint32).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    return fit(ids, bounds, rows.column("toxic").to_numpy().astype(np.float64))


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """doc_id and score (0 to 1) of every whole text, one row per input row. A null text
    counts as empty and gets the score of a text without known terms."""
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.terms, model.bias, model.weights.astype(np.float32), model.vectors.astype(np.float32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = FactorizationMachine(*shared.value)
        for part in (p for batch in batches for p in portions(batch)):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(machine.score(part.column("text")))],
                                             names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")) \
        .mapInArrow(run, "doc_id long, score double")


def held_out(key: str = "doc_id") -> F.Column:
    """A fifth of the documents, whose labels are never learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity of all documents: doc_id, held_out, score, predicted (1 from 0.5 on)."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").filter(~held_out() & F.col("toxic").isNotNull())
    chosen = bounded_sample(labels.select("doc_id", "toxic"), "doc_id", LABELLED_DOCUMENTS)
    model = fit_toxicity(docs.select("doc_id", "text").join(chosen, "doc_id"))
    return score_toxicity(docs, model).withColumn("held_out", held_out()) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int")) \
        .select("doc_id", "held_out", "score", "predicted")
