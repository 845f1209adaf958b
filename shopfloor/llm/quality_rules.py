"""Quality rules as a ledger: every rule is evaluated once, policies are applied afterwards.

The ledger keeps, per document, the measurements and one bit per failed rule. A policy is a
version of the rule set, stored as bits too, so applying another policy or asking what a rule
costs reads only the small ledger, never the texts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.common import bound, split_words, stored, table

SHINGLE_WORDS = 3
# A document fails a rule where the condition holds over its measurements.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}
BASE = "base"
CURRENT = "2"
# Versions of the rule set: the rules that a document must not fail.
POLICIES = {
    BASE: ("few_words", "repeated_words"),
    "1": ("few_words", "repeated_words", "short_words", "long_words"),
    CURRENT: tuple(RULES),
}


def rule_bits(rules: Sequence[str]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def repeated_words(words: Column, size: int = SHINGLE_WORDS) -> Column:
    """How many of the words lie in a window of ``size`` words that occurs twice or more.

    Windows are sorted by a 64-bit hash, so that equal ones are neighbours. Their places, in
    order, then tell how many words each adds to those before it.
    """
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(0)))
    windows = F.transform(starts, lambda _, i: F.struct(
        F.xxhash64(*[F.get(words, i + k) for k in range(size)]).alias("window"), i.alias("at")))

    def places(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda w, i: F.coalesce(w["window"] == F.get(ordered, i + 1)["window"], F.lit(False))
                         | F.coalesce(w["window"] == F.get(ordered, i - 1)["window"], F.lit(False)))
        return F.sort_array(F.transform(twice, lambda w: w["at"]))

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda here, i: F.least(F.coalesce(F.get(at, i + 1) - here, F.lit(size)), F.lit(size)))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    return bound(F.sort_array(windows), lambda ordered: bound(places(ordered), covered))


def measurements(text: Column) -> dict[str, Column]:
    """What the rules look at. Lines count if they hold a word."""
    of_words = bound(split_words(text), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated")))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_lines = bound(lines, lambda ls: F.struct(F.size(ls).alias("n"), F.size(F.array_distinct(ls)).alias("distinct")))
    return {
        "words": of_words, "lines": of_lines,
        "word_chars": F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
    }


def rule_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements and ``failures``: bit i is set if the document fails the i-th rule.

    One row per input row. A null text counts as empty and fails ``few_words`` only.
    """
    raw = docs.select("doc_id", *[c.alias(name) for name, c in measurements(F.coalesce("text", F.lit(""))).items()])
    measured = raw.select(
        "doc_id", F.col("words.n").cast("long").alias("n_words"), "word_chars", "n_symbols",
        F.col("lines.n").cast("long").alias("n_lines"),
        (F.col("lines.n") - F.col("lines.distinct")).cast("long").alias("n_dup_lines"),
        F.col("words.repeated").cast("long").alias("n_repeat_words"))
    failures = sum((F.when(F.expr(rule), 1 << i).otherwise(0) for i, rule in enumerate(RULES.values())), F.lit(0))
    return stored(measured.withColumn("failures", failures))


def passes(policy: str) -> Column:
    """True for ledger rows that fail no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(rule_bits(POLICIES[policy]))) == 0


def rule_ablations(ledger: DataFrame, policies: Mapping[str, Sequence[str]] = POLICIES) -> DataFrame:
    """What each rule of each policy costs: policy, rule, kept (documents that pass the policy),
    failed (documents that fail the rule) and regained (those that pass once the rule is left out).

    Documents are first counted by their set of failed rules; the rest works on these counts.
    """
    sets = ledger.groupBy("failures").agg(F.count("*").alias("n"))
    cases = F.array(*[F.struct(F.lit(policy).alias("policy"), F.lit(rule).alias("rule"),
                               F.lit(rule_bits(rules)).alias("all"), F.lit(rule_bits([rule])).alias("bit"))
                      for policy, rules in policies.items() for rule in rules])
    failed = F.col("failures").bitwiseAND(F.col("case.all"))

    def total(holds: Column, name: str) -> Column:
        return F.sum(F.when(holds, F.col("n")).otherwise(0)).alias(name)

    return sets.select("failures", "n", F.explode(cases).alias("case")).groupBy("case.policy", "case.rule").agg(
        total(failed == 0, "kept"), total(failed.bitwiseAND(F.col("case.bit")) != 0, "failed"),
        total(failed == F.col("case.bit"), "regained"))


def document_rules(spark, data_dir: str) -> DataFrame:
    """Measurements of every document, and whether it passes the base and the current policy."""
    return rule_ledger(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), (passes(BASE) & passes(CURRENT)).alias("kept"), "n_lines", "failures")
