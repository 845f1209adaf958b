"""Text quality by co-training: two classifiers that see different sides of a document.

One sees the text's characters and how much it repeats itself, the other only what is known
beside the text: source, declared language and length. Starting from labelled documents,
each round both are fitted, score all documents, and hand the other those without a label that
they are surest about. At last both are calibrated on labelled documents that neither learned
from, and their evidence is added up.

Labels are taken from a bounded sample; other labelled documents count as unlabelled.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.llm.common import bounded_sample, portions, table

LABELLED_DOCUMENTS = 8_000
ROUNDS = 3
FEW_LABELS = 8
HANDED_OVER = 400
SURE = 0.95
SOURCE_CLASSES = 64
LENGTH_CLASSES = 32
TEXT_COLUMNS = 258
METADATA_COLUMNS = 2 * SOURCE_CLASSES + LENGTH_CLASSES


def text_view(texts: pa.Array) -> np.ndarray:
    """Per text: share of each byte value (root), share of distinct words and lines."""
    n = len(texts)
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
    counts = np.bincount(np.repeat(np.arange(n) << 8, sizes) + codes, minlength=n << 8).reshape(n, 256)

    def distinct(lists: pa.ListArray) -> np.ndarray:
        items = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(n), items)
        numbers = lists.flatten().dictionary_encode().indices.to_numpy(zero_copy_only=False)
        different = np.bincount(np.unique(owner << 32 | numbers) >> 32, minlength=n)
        return different / np.maximum(items, 1) ** 0.8

    return np.column_stack([np.sqrt(counts / np.maximum(sizes, 1)[:, None]),
                            distinct(pc.ascii_split_whitespace(texts)), distinct(pc.split_pattern(texts, "\n"))])


def metadata_view(rows: pa.RecordBatch) -> np.ndarray:
    """Per document: its source and language (hashed) and the class of its length."""
    n = rows.num_rows
    view = np.zeros((n, METADATA_COLUMNS))
    for at, name in ((0, "source"), (SOURCE_CLASSES, "lang")):
        classes = [zlib.crc32((v or "").encode()) % SOURCE_CLASSES for v in rows.column(name).to_pylist()]
        view[np.arange(n), at + np.array(classes, np.int64)] = 1
    length = pc.utf8_length(rows.column("text")).to_numpy(zero_copy_only=False)
    view[np.arange(n), 2 * SOURCE_CLASSES + np.minimum(np.log2(length + 1) * 1.5, LENGTH_CLASSES - 1).astype(int)] = 1
    return view


@dataclass
class Logistic:
    """A linear classifier over standardized columns."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def odds(self, view: np.ndarray) -> np.ndarray:
        return (view - self.mean) / self.scale @ self.weights + self.bias


def fit_logistic(view: np.ndarray, good: np.ndarray, penalty: float = 1.0, steps: int = 12) -> Logistic:
    """Newton's method on the penalized log loss."""
    mean, scale = view.mean(0), view.std(0) + 1e-3
    x = np.column_stack([(view - mean) / scale, np.ones(len(view))])
    w = np.zeros(x.shape[1])
    ridge = np.append(np.full(x.shape[1] - 1, penalty), 1e-3)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (p - good) + ridge * w)
        w -= change
        if np.abs(change).max() < 1e-4:
            break
    return Logistic(mean, scale, w[:-1], float(w[-1]))


Views = tuple[np.ndarray, np.ndarray]


def co_train(views: Views, good: np.ndarray,
             surest: Callable[[list[Logistic], dict[int, int]], list[tuple[Views, np.ndarray]]],
             ) -> tuple[list[Logistic], list[Logistic], float]:
    """Fit both classifiers and their calibrations on labelled documents (``good`` is 1 or 0).
    ``surest(models, most)`` returns for each classifier the views of up to ``most`` good
    and bad unlabelled documents that it is surest about, with what it takes them for."""
    # A quarter of the labels is kept for the calibration; with few labels, all serve for both.
    aside = np.arange(len(good)) % 4 == 0 if len(good) >= FEW_LABELS else np.zeros(len(good), bool)
    share = float(np.clip(good.mean(), 0.01, 0.99))
    handed = [(tuple(v[:0] for v in views), good[:0])] * 2
    for step in range(1, ROUNDS + 2):
        # Each learns from the labels and from what the other one handed over.
        models = [fit_logistic(np.concatenate([views[i][~aside], handed[1 - i][0][i]]),
                               np.concatenate([good[~aside], handed[1 - i][1]])) for i in range(2)]
        if step <= ROUNDS:
            # As many of each kind as the labelled documents hold, and more from round to round.
            most = HANDED_OVER * step / ROUNDS
            handed = surest(models, {1: int(np.ceil(most * share)), 0: int(np.ceil(most * (1 - share)))})
    aside = aside if aside.any() else ~aside
    calibrations = [fit_logistic(m.odds(v[aside])[:, None], good[aside]) for m, v in zip(models, views)]
    return models, calibrations, float(np.log(share / (1 - share)))


def _viewed(docs: DataFrame, *more: str) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"), *more)


def _views_of(rows: DataFrame) -> tuple[Views, pd.DataFrame]:
    """Both views of all ``rows`` and their other columns, on the driver, in a fixed order."""
    others = [c for c in rows.columns if c not in ("text", "source", "lang")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in portions(batch)):
            both = np.column_stack([text_view(part.column("text")), metadata_view(part)]).astype("<f4")
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), pa.array([row.tobytes() for row in both], pa.binary())],
                                             names=[*others, "views"])

    found = rows.mapInArrow(run, T.StructType([*(rows.schema[c] for c in others), T.StructField("views", T.BinaryType())])) \
        .toPandas().sort_values(["doc_id", "views"], ignore_index=True)
    both = np.frombuffer(b"".join(found.pop("views")), "<f4").reshape(len(found), TEXT_COLUMNS + METADATA_COLUMNS).astype(float)
    return (both[:, :TEXT_COLUMNS], both[:, TEXT_COLUMNS:]), found


def surest_documents(docs: DataFrame, labelled: DataFrame, models: list[Logistic], most: dict[int, int]) -> DataFrame:
    """doc_id, teacher (0: text, 1: metadata) and kind (1: good, 0: bad) of the documents that
    each classifier is surest about, up to ``most`` of a kind, without the ``labelled`` ones."""
    shared = docs.sparkSession.sparkContext.broadcast([tuple(vars(m).values()) for m in models])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in portions(batch)):
            for teacher, (model, view) in enumerate(zip(shared.value, (text_view(part.column("text")), metadata_view(part)))):
                odds = Logistic(*model).odds(view)
                sure = np.abs(odds) >= np.log(SURE / (1 - SURE))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").filter(pa.array(sure)), pa.array(np.full(sure.sum(), teacher, np.int32)),
                     pa.array((odds[sure] > 0).astype(np.int32)), pa.array(np.abs(odds[sure]))],
                    names=["doc_id", "teacher", "kind", "odds"])

    # Documents with equal odds, of which the metadata make many, take turns by hash.
    order = Window.partitionBy("teacher", "kind").orderBy(F.desc("odds"), F.xxhash64("doc_id"), "doc_id")
    return _viewed(docs).mapInArrow(run, "doc_id long, teacher int, kind int, odds double") \
        .join(F.broadcast(labelled.select("doc_id")), "doc_id", "left_anti") \
        .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= max(most.values())) \
        .filter(F.col("place") <= F.when(F.col("kind") == 1, most[1]).otherwise(most[0])) \
        .select("doc_id", "teacher", "kind")


def fit_quality(labelled: DataFrame, docs: DataFrame):
    """Fit on ``labelled`` (documents with quality 1 or 0) and all of ``docs`` that are not among
    them. The views of the labelled documents come to the driver, so bound their number; of the
    others, a few hundred do in each round."""
    views, known = _views_of(_viewed(labelled.filter("quality is not null"), F.col("quality").cast("double").alias("quality")))
    if known.empty:
        return None

    def surest(models: list[Logistic], most: dict[int, int]) -> list[tuple[Views, np.ndarray]]:
        chosen = surest_documents(docs, labelled, models, most)
        found, rows = _views_of(_viewed(docs).join(F.broadcast(chosen), "doc_id"))
        by = [(rows["teacher"] == teacher).to_numpy() for teacher in range(2)]
        return [(tuple(v[mine] for v in found), rows["kind"].to_numpy(float)[mine]) for mine in by]

    return co_train(views, known["quality"].to_numpy(float), surest)


def score_quality(docs: DataFrame, model) -> DataFrame:
    """doc_id, text_score, metadata_score, score (0 to 1, higher: better), good (score of 0.5
    or more) of every document. A null text counts as empty. Without a model, which needs a
    label, every score is null."""
    kinds = "doc_id long, text_score double, metadata_score double, score double"
    shared = docs.sparkSession.sparkContext.broadcast(
        model and ([tuple(vars(m).values()) for m in model[0]], [tuple(vars(m).values()) for m in model[1]], model[2]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in portions(batch)):
            if shared.value is None:
                scores = [pa.nulls(part.num_rows, pa.float64())] * 3
            else:
                models, calibrations, prior = shared.value
                views = text_view(part.column("text")), metadata_view(part)
                odds = [Logistic(*c).odds(Logistic(*m).odds(v)[:, None]) for m, c, v in zip(models, calibrations, views)]
                scores = [pa.array(1 / (1 + np.exp(-np.clip(o, -30, 30)))) for o in (*odds, sum(odds) - prior)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *scores],
                                             names=["doc_id", "text_score", "metadata_score", "score"])

    return _viewed(docs).mapInArrow(run, kinds).withColumn("good", F.col("score") >= 0.5)


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality of all documents."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    known = labels.filter("quality is not null").select("doc_id", "quality")
    labelled = docs.join(bounded_sample(known, "doc_id", LABELLED_DOCUMENTS), "doc_id")
    return score_quality(docs, fit_quality(labelled, docs))
