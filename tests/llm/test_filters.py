"""Filter audit and quality rules against plain Python over the same documents."""

import re
from collections import Counter
from itertools import permutations

import pytest

from shopfloor.llm import filter_audit, quality_rules
from shopfloor.llm.common import table

SCHEMA = "doc_id long, text string, lang string, failed int, digest string, words int, part string"
ODD = ["", None, "  \t\n ", "a b c", "a b c", "a b c a b c", "x y\nx y\n\n \nx y\r\n", " lead and trail ", "ÀÉ É\xa0é\x85z Z",
       "one two one two one two", "#$%&*|<>", "HELLO WORLD " * 60, "w " * 40_000, "a\x0bb\x0cc\x1cd", "日本 語 " * 30]


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


@pytest.fixture(scope="module")
def docs(spark, small_dir):
    rows = [(r["doc_id"], r["text"], r["lang"]) for r in table(spark, small_dir, "documents").collect()]
    rows += [(10_000 + i, text, "en" if i % 2 else None) for i, text in enumerate(ODD)] + [(None, "a b c", ""), (10_003, "a b c", "en")]
    return spark.createDataFrame([(*r, 7, "d", 1, "p") for r in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def failures(text: str) -> str:
    words, text = words_of(text or ""), text or ""
    found = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text))}
    return "".join(letter for letter, fails in found.items() if fails)


def test_filter_audit_equals_applying_every_order(spark, docs, none):
    rows = docs.collect()
    least = {}
    for r in rows:
        if r["doc_id"] is not None:
            least[r["text"] or ""] = min(r["doc_id"], least.get(r["text"] or "", r["doc_id"]))
    marks = {r["doc_id"]: (r["doc_id"] % 3 == 0, r["doc_id"] % 5 == 0) for r in rows if r["doc_id"] is not None}
    labels = spark.createDataFrame([(i, int(q), int(t) if i % 2 else None) for i, (q, t) in marks.items()],
                                   "doc_id long, quality int, toxic int")
    want, shapley = Counter(), Counter()
    cases = [(r["lang"] or "", failures(r["text"]) + ("E" if r["doc_id"] is not None and least[r["text"] or ""] < r["doc_id"] else ""),
              *(marks.get(r["doc_id"], (False, False))), (r["doc_id"] or 0) % 2) for r in rows]
    for order in map("".join, permutations("ABCDE")):
        for part, failed, good, toxic, labelled in cases:
            first = next((letter for letter in order if letter in failed), None)
            for step, letter in enumerate(order, 1):
                gone = first is not None and order.index(first) < step - 1
                key = (part, order, step)
                want[*key, "kept"] += first is None or order.index(first) >= step
                want[*key, "removed"] += letter == first
                want[*key, "redundant"] += gone and letter in failed
                want[*key, "unique_fails"] += failed == letter
                want[*key, "good_lost"] += letter == first and good
                want[*key, "toxic_lost"] += letter == first and toxic and labelled
                shapley[part, letter] += letter == first
    got = filter_audit.audit_filters(docs, labels).collect()
    assert len(got) == 600 * len({c[0] for c in cases})
    for r in got:
        key = (r["part"], r["filter_order"], r["step"])
        assert {name: r[name] for name in filter_audit.COUNTS} == {name: want[*key, name] for name in filter_audit.COUNTS}, key
        assert r["shapley"] == shapley[r["part"], r["filter_order"][r["step"] - 1]]
    assert filter_audit.audit_filters(none, labels.limit(0)).count() == 0


def measured(text: str) -> tuple:
    words, lines = words_of(text), [line for line in text.split("\n") if words_of(line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_rule_measurements(docs, none):
    texts = Counter((r["doc_id"], measured(r["text"] or "")) for r in docs.collect())
    ledger = quality_rules.rule_ledger(docs)
    got = ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert Counter((r[0], tuple(r)[1:]) for r in got) == texts
    assert quality_rules.rule_ledger(none).count() == 0


def test_policies_and_ablations(docs):
    ledger = quality_rules.rule_ledger(docs)
    rules, rows = list(quality_rules.RULES), [r["failures"] for r in ledger.collect()]
    for r in quality_rules.rule_ablations(ledger).collect():
        policy = quality_rules.POLICIES[r["policy"]]
        failed = [{rule for rule in policy if bits >> rules.index(rule) & 1} for bits in rows]
        assert r["kept"] == failed.count(set()) == ledger.filter(quality_rules.passes(r["policy"])).count()
        assert r["failed"] == sum(r["rule"] in f for f in failed) and r["regained"] == failed.count({r["rule"]})


def test_rules_keep_good_documents(spark, small_dir):
    ledger = quality_rules.rule_ledger(table(spark, small_dir, "documents"))
    good = ledger.join(table(spark, small_dir, "labels").filter("quality = 1"), "doc_id")
    assert good.filter(quality_rules.passes(quality_rules.BASE) & ~quality_rules.passes(quality_rules.CURRENT)).count() == 0
