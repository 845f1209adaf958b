"""From raw documents to a tokenized training mix.

Stages, in order:

1. ``languages``: documents whose language cannot be told are dropped.
2. ``near_duplicates``: one document of each near-duplicate group stays.
3. ``decontamination``: documents that contain a benchmark item are dropped.
4. ``source_mix``: sources are mixed to their target weights.
5. ``tokens``: the mix is written as token files; the result describes them by document.

Each stage is a function of (spark, docs, data_dir) and works on the documents that the one
before it kept. ``run`` stores every stage's result in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.llm.common import stored, table
from shopfloor.llm.decontamination import drop_leaks
from shopfloor.llm.language_id import drop_unidentified
from shopfloor.llm.near_duplicates import drop_near_duplicates
from shopfloor.llm.source_mix import take_mix
from shopfloor.llm.token_files import tokenize


def languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_unidentified(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_leaks(docs, table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return take_mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return tokenize(docs)


STAGES = [
    ("languages", languages),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
