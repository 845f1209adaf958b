"""Language of documents and web pages from several kinds of evidence.

For each language the evidence is multiplied (Bayes' rule):

* the likelihood of the text under byte-trigram frequencies learned from labelled texts,
* how often texts in that language declare the language that this one declares,
* how often their address has this suffix,
* the share of the language on this host, smoothed towards its domain's share, and that
  towards the whole corpus's.

The last three are counted by grouped aggregation over all rows, after a first reading of
their texts. Missing evidence says nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.common import portions, share_of, stored, table

CLASSES = 1 << 16
LABELLED_TEXTS = 10_000
# Texts to expect of each language that has them, however many languages there are.
LEAST_TEXTS = 100
MOST_LANGUAGES = 300
# A text's trigrams depend on each other: its evidence grows up to that of so many.
TELLING_TRIGRAMS = 100
SMOOTHING = 20
LEAST_PROBABILITY = 0.5


def trigram_classes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of the texts in lower case, in a row, and each one's bounds."""
    texts = pc.utf8_lower(pc.ascii_trim_whitespace(texts))
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    # Two spaces between texts, and around them, keep every trigram inside one text.
    joined = ("  " + "  ".join(texts.to_pylist()) + "  ").encode()
    codes = np.frombuffer(joined, np.uint8).astype(np.uint32)
    classes = (codes[:-2] * np.uint32(40503) ^ codes[1:-1] * np.uint32(641) ^ codes[2:] * np.uint32(7)) % CLASSES
    return classes, np.concatenate([[0], np.cumsum(sizes + 2)])


def text_model(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``labelled`` (text, language) and the log-frequency of every trigram
    class in each. A task sends one count per language and class at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for part in (p for batch in batches for p in portions(batch)):
            classes, bounds = trigram_classes(part.column("text"))
            for language, a, b in zip(part.column("language").to_pylist(), bounds, bounds[1:]):
                counts.setdefault(language, np.zeros(CLASSES, np.int64))
                counts[language] += np.bincount(classes[a:b], minlength=CLASSES)
        for language, found in counts.items():
            seen = np.nonzero(found)[0]
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(seen)), pa.array(seen), pa.array(found[seen])],
                                             names=["language", "class", "n"])

    rows = labelled.filter("text is not null and language is not null").select("text", "language") \
        .mapInArrow(run, "language string, class long, n long").groupBy("language", "class").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["language"].unique())
    model = np.full((len(languages), CLASSES), 0.5)
    for i, language in enumerate(languages):
        own = rows[rows["language"] == language]
        model[i, own["class"]] += own["n"]
    return languages, np.log(model / model.sum(1, keepdims=True)).astype(np.float32)


def text_evidence(rows: DataFrame, model: np.ndarray) -> DataFrame:
    """``rows`` with ``text`` replaced by ``likelihoods``, one logarithm per language."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    others = [c for c in rows.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in portions(batch)):
            classes, bounds = trigram_classes(part.column("text"))
            sizes = np.diff(bounds)
            sums = np.array([np.add.reduceat(row[classes], bounds[:-1], dtype=np.float64) for row in shared.value])
            # Texts without a word tell nothing.
            weight = np.where(sizes > 2, np.minimum(1, TELLING_TRIGRAMS / sizes), 0)
            likelihoods = pa.array((sums * weight).T.tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), likelihoods],
                                             names=[*others, "likelihoods"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.withColumn("text", F.coalesce("text", F.lit(""))).mapInArrow(run, f"{kinds}, likelihoods array<double>")


def _added(arrays: list[Column]) -> Column:
    return reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y), arrays)


def _best(scores: Column) -> Column:
    """Position (from 0) of the largest value, the first one among equals."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def identify_languages(rows: DataFrame, languages: list[str], model: np.ndarray,
                       smoothing: float = SMOOTHING) -> DataFrame:
    """Language of every row: id, language, probability, text_language (by text alone),
    accepted (probability of at least ``LEAST_PROBABILITY``).

    ``rows`` has id, text, declared, suffix, host and domain; all but id may be null. A row
    without any evidence gets the corpus's most frequent language and its share. Without languages to choose from every answer is null.
    """
    if not languages:
        return rows.selectExpr("id", "cast(null as string) language", "cast(null as double) probability",
                               "cast(null as string) text_language", "cast(null as boolean) accepted")
    n = len(languages)
    read = stored(text_evidence(rows, model).withColumn("first", _best(F.col("likelihoods"))))
    voters = read.filter(F.array_max("likelihoods") < 0)

    def counts(*by: str) -> DataFrame:
        per = [F.count(F.when(F.col("first") == i, 1)).cast("double") for i in range(n)]
        return voters.groupBy(*by).agg(F.array(*per).alias("counts"))

    whole = (counts().first() or [[0.0] * n])[0]
    share = [(c + 1) / (sum(whole) + n) for c in whole]
    shares = F.array(*map(F.lit, share))

    def given_language(column: str) -> DataFrame:
        """Per value of the column: log of how often each language comes with it."""
        kinds = counts(column).filter(F.col(column).isNotNull())
        return kinds.select(F.col(column).alias(f"{column}_value"), F.transform(
            F.arrays_zip("counts", F.array(*map(F.lit, whole)).alias("all")),
            lambda x: F.log((x["counts"] + 1) / (x["all"] + smoothing))).alias(f"{column}_evidence"))

    def shrunk(own: str, towards: Column) -> Column:
        total = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(own, towards, lambda c, p: (c + smoothing * p) / (total + smoothing))

    domains = counts("domain").select(F.col("domain").alias("of_domain"), shrunk("counts", shares).alias("domain_prior"))
    hosts = counts("host", "domain").filter(F.col("host").isNotNull())
    hosts = hosts.join(domains, hosts["domain"].eqNullSafe(domains["of_domain"]), "left") \
        .select(F.col("host").alias("of_host"), F.col("domain").alias("host_domain"),
                shrunk("counts", F.coalesce("domain_prior", shares)).alias("host_prior"))
    nothing = F.array_repeat(F.lit(0.0), n)
    declared, suffixes = given_language("declared"), given_language("suffix")
    joined = read.join(hosts, (read["host"] == hosts["of_host"]) & read["domain"].eqNullSafe(hosts["host_domain"]), "left") \
        .join(declared, F.col("declared") == F.col("declared_value"), "left") \
        .join(suffixes, F.col("suffix") == F.col("suffix_value"), "left")
    prior = F.transform(F.coalesce("host_prior", shares), lambda x: F.log(x))
    scores = joined.withColumn("scores", _added([
        F.col("likelihoods"), F.coalesce("declared_evidence", nothing), F.coalesce("suffix_evidence", nothing), prior]))
    names = F.array(*map(F.lit, languages))
    top = F.array_max("scores")
    odds = F.aggregate("scores", F.lit(0.0), lambda a, x: a + F.exp(x - top))
    return scores.select("id", F.get(names, _best(F.col("scores"))).alias("language"), (1 / odds).alias("probability"),
                         F.when(F.array_max("likelihoods") < 0, F.get(names, "first")).alias("text_language")) \
        .withColumn("accepted", F.col("probability") >= LEAST_PROBABILITY)


def even_quota(sizes: list[int], rows: int) -> float:
    """The most rows to take from each group so that all groups together give ``rows``."""
    for i, size in enumerate(sorted(sizes)):
        quota = rows / (len(sizes) - i)
        if size > quota:
            return quota
        rows -= size
    return float("inf")


def labelled_model(docs: DataFrame, texts: int = LABELLED_TEXTS) -> tuple[list[str], np.ndarray]:
    """The text model of a bounded sample of the documents that name their language. Each
    language is sampled by itself, so that a rare one is among the model's too. Names are
    compared in lower case; of more than MOST_LANGUAGES the most frequent count."""
    named = docs.filter("lang is not null and text is not null").select(
        F.coalesce(F.col("doc_id").cast("string"), "text").alias("key"), "text", F.lower("lang").alias("language"))
    sizes = named.groupBy("language").count().orderBy(F.desc("count"), "language").limit(MOST_LANGUAGES).collect()
    sizes = {r["language"]: r["count"] for r in sizes}
    named = named.filter(F.col("language").isin(list(sizes)))
    quota = max(even_quota(list(sizes.values()), texts), LEAST_TEXTS)
    shares = [F.lit(x) for language, size in sizes.items() if size > quota for x in (language, quota / size)]
    if shares:
        named = named.filter(share_of("key") < F.coalesce(F.create_map(*shares)[F.col("language")], F.lit(1.0)))
    return text_model(named)


def document_evidence(docs: DataFrame) -> DataFrame:
    """Documents as evidence: their source stands for the host; they have no address."""
    none = F.lit(None).cast("string")
    return docs.select(F.col("doc_id").cast("long").alias("id"), "text", F.lower("lang").alias("declared"),
                       none.alias("suffix"), F.col("source").alias("host"), none.alias("domain"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Web pages as evidence: visible text, the markup's lang attribute, and the address."""
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([A-Za-z]+)", 1))
    return pages.select(F.col("page_id").cast("long").alias("id"), text.alias("text"),
                        F.nullif(declared, F.lit("")).alias("declared"), F.nullif(host, F.lit("")).alias("host")) \
        .withColumn("suffix", F.substring_index("host", ".", -1)).withColumn("domain", F.substring_index("host", ".", -2)) \
        .select("id", "text", "declared", "suffix", "host", "domain")


def document_languages(spark, data_dir: str) -> DataFrame:
    """Languages of all documents."""
    docs = table(spark, data_dir, "documents")
    return identify_languages(document_evidence(docs), *labelled_model(docs)).withColumnRenamed("id", "doc_id")


def page_languages(spark, data_dir: str) -> DataFrame:
    """Languages of all web pages; the text model learns from the documents."""
    model = labelled_model(table(spark, data_dir, "documents"))
    return identify_languages(page_evidence(table(spark, data_dir, "pages")), *model).withColumnRenamed("id", "page_id")


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The documents whose language was identified. Rows that repeat a doc_id are one
    document; rows without a doc_id are kept."""
    found = identify_languages(document_evidence(docs), *labelled_model(docs))
    refused = found.filter("not accepted and id is not null").select(F.col("id").alias("refused_id")).distinct()
    return docs.join(refused, docs["doc_id"] == refused["refused_id"], "left_anti")
