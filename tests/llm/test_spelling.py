"""Spelling variants against a comparison of all pairs. The words are made up for the test."""

import random
from itertools import product

import pytest

from shopfloor.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[same + (len(a) == len(b)):] == b[same + 1:] and len(b) - len(a) < 2


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


@pytest.mark.parametrize("letters", ["ab", "abcdefgh", "aéèÿz", "abcdefghijklmnopqrstuvwxyz"])
def test_variants_equal_a_comparison_of_all_pairs(spark, letters):
    rng = random.Random(5)
    words = {"".join(rng.choices(letters, k=rng.randint(5, 9))) for _ in range(250)}
    for w in list(words):
        at = rng.randrange(len(w))
        words |= {w[:at] + w[at + 1:], w[:at] + rng.choice(letters) + w[at:], w[:at] + rng.choice(letters) + w[at + 1:]}
    counts = {w: int(3 * 2 ** rng.uniform(0, 9)) for w in words if len(w) >= 5}
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4))
    assert {tuple(r) for r in got.collect()} == expected(counts)


def test_words_with_a_rare_start_in_common_are_not_all_compared():
    rng = random.Random(3)
    words = ["qx" + "".join(rng.choices("abcdefgh", k=8)) for _ in range(200)]
    ranks = {gram: rank for rank, gram in enumerate(["qx", *map("".join, product("xabcdefgh", repeat=2))])}
    keys = [spelling.signatures(w, ranks)[1:] for w in words]
    met = sum(not set(pivots).isdisjoint(prefix) for pivots, _ in keys for _, prefix in keys)
    assert met < 2 * len(words)


def test_long_chains_of_forms_end_at_the_last(spark):
    chain = [f"{'a' * i}{'b' * (40 - i)}" for i in range(40)]
    forms = spark.createDataFrame(list(zip(chain, chain[1:])), "word string, form string")
    assert {r["root"] for r in spelling.last_forms(forms).collect()} == {chain[-1]}


def test_words_of_texts(spark):
    texts = [None, "", "Straße, STRASSE; straße!", "naïveté naïveté×naïveté 日本naïveté", "İstanbul istanbul Istanbul", "word word word"]
    rows = [(i, t, 1, "w") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long, word string")
    assert {tuple(r) for r in spelling.word_counts(docs, min_count=1).collect()} == {
        ("straße", 2), ("strasse", 1), ("naïveté", 2), ("naïveté×naïveté", 1), ("stanbul", 1), ("istanbul", 2)}
    assert spelling.document_spellings(docs.limit(0)).count() == 0
    assert spelling.document_spellings(docs).count() == 0
