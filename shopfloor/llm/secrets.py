"""Secrets in texts: known formats, and strings that look drawn at random.

Three formats are found by pattern: values assigned to a password-like name, access key
ids, and long hexadecimal strings. Other long strings are judged by two character Markov
models, one of random strings and one of ordinary identifiers: a string is reported when
its transitions are much likelier under the first. Both models are counted from labelled
samples by Spark. Ordinary ones are the names in Python's own library, dates, and the corpus's
recurring short words and numbers; no string of a text that is long enough to be a key is taken
for ordinary.
"""

from __future__ import annotations

import hashlib
import importlib
import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.common import bounded_sample, table

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")
# Characters of identifiers and encoded keys; shorter strings say too little.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
STRING = re.compile(r"(?<![\w+/=-])[A-Za-z0-9+/_=-]{16,}(?![\w+/=-])")
WORD = re.compile(r"(?<![\w+/=-])(?:[A-Za-z0-9+/_=-]{2,15}|[0-9]{16,23})(?![\w+/=-])")
# Different texts that a word must occur in to count as ordinary.
RECURRING = 5
SAMPLED_DOCUMENTS = 20_000
# Modules whose names are samples of ordinary identifiers.
NAMED_IN = ("argparse", "asyncio", "builtins", "calendar", "concurrent.futures", "decimal", "email.message", "errno", "http.client",
            "logging.handlers", "multiprocessing.pool", "os", "socket", "ssl", "subprocess", "tarfile", "threading", "unittest.mock",
            "urllib.request", "xml.dom.minidom", "xml.sax.handler", "zipfile")
LEAST_RATIO = 12.0
# Weight of what is expected beside the transitions seen.
PRIOR = 20


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the three formats, in order; positions in code points."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def other_strings(text: str, known: list[tuple[int, int, int]]) -> Iterator[re.Match]:
    """Long strings that overlap no known secret."""
    starts = [start for start, _, _ in known]
    reach = list(accumulate((end for _, _, end in known), max))
    for m in STRING.finditer(text):
        before = bisect_left(starts, m.end())
        if not before or reach[before - 1] <= m.start():
            yield m


def common_identifiers() -> list[str]:
    """Identifiers as programmers write them: names in Python's library in all styles, the same
    joined to paths, and dates with a word behind them."""
    names = set()
    for module in map(importlib.import_module, NAMED_IN):
        names |= {part for name, value in vars(module).items() for part in (name, *(dir(value) if isinstance(value, type) else ()))}
    names = sorted(name for name in names if name.strip("_") and name.isascii())
    paths = ["/".join(names[i::len(names) // 4][:4]).lower() for i in range(len(names) // 4)]
    dates = [f"{year}-{month:02}-{day:02}-{names[year + 31 * month + day].lower()}" for year in range(2000, 2030)
             for month in range(1, 13) for day in (1, 15, 28)]
    return names + paths + dates


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Samples for the two models: (string, secret). Values in a known format are secrets;
    numbers, and short words that recur in different texts, are not."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: Counter[tuple[str, bool]] = Counter()
            for text in batch.column("text").to_pylist():
                values = (ASSIGN.match(text, a)[2] if kind == 0 else text[a:b] for a, kind, b in known_secrets(text))
                texts.update({(v, True) for v in values} | {(w, False) for w in WORD.findall(text)})
            yield pa.RecordBatch.from_arrays(
                [pa.array([s for s, _ in texts], pa.string()), pa.array([k for _, k in texts], pa.bool_()),
                 pa.array(texts.values(), pa.int64())], names=["string", "secret", "texts"])

    found = docs.filter("text is not null").select("text").distinct() \
        .mapInArrow(run, "string string, secret boolean, texts long") \
        .groupBy("string", "secret").agg(F.sum("texts").alias("texts")) \
        .filter(F.col("secret") | (F.col("texts") >= RECURRING) | F.col("string").rlike("^[0-9]+$"))
    common = docs.sparkSession.createDataFrame([(name, False) for name in common_identifiers()], "string string, secret boolean")
    return found.select("string", "secret").unionByName(common)


def transition_ratios(samples: DataFrame) -> dict[str, float]:
    """Log-likelihood ratio of each pair of neighbouring characters, random string over
    ordinary identifier, from labelled samples (string, secret). Where samples are few,
    the next character is drawn evenly in a random string, and as often as it occurs at
    all in an identifier. The table has one entry per pair."""
    pairs = samples.distinct().select("secret", F.explode(F.expr(
        "transform(sequence(1, greatest(length(string) - 1, 1)), i -> substring(string, i, 2))")).alias("pair"))
    counts: dict[bool, dict[str, int]] = {True: defaultdict(int), False: defaultdict(int)}
    for row in pairs.filter(F.length("pair") == 2).groupBy("secret", "pair").count().collect():
        counts[bool(row["secret"])][row["pair"]] = row["count"]
    occurs = {b: sum(counts[False][a + b] for a in ALPHABET) + 1 for b in ALPHABET}
    expected = {True: dict.fromkeys(ALPHABET, 1 / len(ALPHABET)),
                False: {b: n / sum(occurs.values()) for b, n in occurs.items()}}

    def chances(secret: bool) -> dict[str, float]:
        seen, drawn = counts[secret], expected[secret]
        return {a + b: (seen[a + b] + PRIOR * drawn[b]) / (sum(seen[a + c] for c in ALPHABET) + PRIOR)
                for a in ALPHABET for b in ALPHABET}

    random, ordinary = chances(True), chances(False)
    return {pair: math.log(random[pair] / ordinary[pair]) for pair in random}


def random_ratio(string: str, ratios: dict[str, float]) -> float:
    """How much likelier the string is as a random one than as an identifier (logarithm).
    A word in capitals is judged as if written small."""
    if string.isalpha() and string.isupper():
        string = string.lower()
    return sum(map(ratios.__getitem__, map(str.__add__, string, string[1:])))


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, ratios: dict[str, float], least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Secrets of every whole text: doc_id, n_assign, n_access, n_hex, n_random, base_sha256
    (checksum of the spans in known formats), spans (all of them).

    A span is written ``kind:start:end`` in code points, the end exclusive, ordered by
    start and kind and joined by commas. One row per input row; a null text is empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sums, spans = [], [], []
            for text in batch.column("text").to_pylist():
                known = known_secrets(text)
                drawn = [(m.start(), 3, m.end()) for m in other_strings(text, known)
                         if random_ratio(m[0], ratios) > least_ratio]
                kinds = [k for _, k, _ in known]
                counts.append([kinds.count(0), kinds.count(1), kinds.count(2), len(drawn)])
                sums.append(hashlib.sha256(_written(known).encode()).hexdigest())
                spans.append(_written(sorted(known + drawn)))
            columns = [pa.array([c[k] for c in counts], pa.int64()) for k in range(4)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns, pa.array(sums, pa.string()), pa.array(spans, pa.string())],
                names=["doc_id", "n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_assign long, n_access long, n_hex long, n_random long, "
                                "base_sha256 string, spans string")


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Secrets of all documents; the models learn from the strings of a bounded sample."""
    docs = table(spark, data_dir, "documents")
    return find_secrets(docs, transition_ratios(labelled_strings(bounded_sample(docs, "doc_id", SAMPLED_DOCUMENTS))))
