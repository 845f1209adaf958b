"""The surest documents against a plain sort of all odds. All documents are made up."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shopfloor.llm import quality


def test_surest_documents_equal_a_sort_of_all(spark):
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice(["good", "fine", "xx", "qq", "\n"], 12)), f"s{i % 3}", None) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").repartition(4)
    batch = pa.RecordBatch.from_pydict(dict(zip(("doc_id", "text", "source", "lang"), map(list, zip(*rows)))),
                                       pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string()), ("lang", pa.string())]))
    views = quality.text_view(batch.column("text")), quality.metadata_view(batch)
    truth = np.array(["good good" in r[1] for r in rows], float)
    models = [quality.fit_logistic(v, truth, 0.01) for v in views]
    labelled = docs.filter("doc_id < 50").select("doc_id")
    got = quality.surest_documents(docs, labelled, models, {1: 7, 0: 20}).collect()
    odds = models[0].odds(views[0])[50:]
    for kind, most, best in ((1, 7, np.argsort(-odds)), (0, 20, np.argsort(odds))):
        sure = [50 + i for i in best[:most] if abs(odds[i]) >= np.log(quality.SURE / (1 - quality.SURE))]
        assert sure and sorted(r.doc_id for r in got if (r.teacher, r.kind) == (0, kind)) == sorted(sure)


def test_few_labels_and_odd_documents_get_scores(spark):
    docs = spark.createDataFrame([(i, None if i == 3 else f"text {i} " * (i % 5), None, "en") for i in range(40)],
                                 "doc_id long, text string, source string, lang string")
    labelled = docs.filter("doc_id < 10").withColumn("quality", (F.col("doc_id") % 2).cast("int"))
    scores = quality.score_quality(docs, quality.fit_quality(labelled, docs)).collect()
    assert len(scores) == 40 and all(0 <= r.score <= 1 for r in scores)
    assert quality.fit_quality(labelled.filter("doc_id < 0"), docs) is None
