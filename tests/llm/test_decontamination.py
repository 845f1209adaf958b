"""Leaked benchmark items against direct comparisons. Items and documents are made up here."""

import random

import pytest

from shopfloor.llm.decontamination import LEAST_SIMILARITY, drop_leaks, find_leaks, matched_words, rarest_apart


def local_alignment(item, passage):
    """The plain dynamic program: (score, matches) of the best local alignment."""
    best, above = (0, 0), [(0, 0)] * (len(passage) + 1)
    for word in item:
        row = [(0, 0)]
        for i, other in enumerate(passage):
            score, matches = above[i]
            diagonal = (score + 2, matches + 1) if word == other else (score - 1, matches)
            row.append(max((0, 0), diagonal, (above[i + 1][0] - 1, above[i + 1][1]), (row[i][0] - 1, row[i][1])))
        best, above = max(best, *row), row
    return best


def test_alignment_equals_the_plain_program():
    rng = random.Random(1)
    for _ in range(400):
        item, passage = ([rng.choice("abcdef") for _ in range(rng.randint(1, 12))] for _ in range(2))
        assert matched_words(item, passage) == local_alignment(item, passage)[1], (item, passage)


def test_rarest_seeds_do_not_overlap():
    assert rarest_apart([5, 1, 1, 1, 5, 0], 2, 2) == [1, 5] and rarest_apart([9, 0, 9, 9, 0, 9, 9], 3, 2) == [1, 4]
    assert rarest_apart([3, 1, 2], 1, 3) == [0, 1, 2]


def test_edited_copies_are_found(spark):
    """Copies of items of 3 to 40 words with up to a fifth of the words changed, added or left out,
    the worst places included."""
    rng = random.Random(2)
    items, docs = {}, []
    for i in range(120):
        words = items[i] = [f"w{rng.randrange(3000)}" for _ in range(rng.randint(3, 40))]
        for kind in ("changed", "mixed", "spread"):
            copy, allowed = list(words), int(len(words) * (1 - LEAST_SIMILARITY) + 1e-9)
            places = range(4, len(words), 5) if kind == "spread" else rng.sample(range(len(words)), allowed)
            for n, at in enumerate(sorted(places, reverse=True)[:allowed]):
                if kind != "mixed" or n % 3 == 0:
                    copy[at] = "edited"
                elif n % 3 == 1:
                    copy.insert(at, "added")
                else:
                    del copy[at]
            text = " ".join([f"x{rng.randrange(3000)}" for _ in range(30)] + copy + [f"x{rng.randrange(3000)}" for _ in range(30)])
            docs.append((len(docs), text, i))
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string, of long").repartition(4),
                       spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string"))
    pairs = {(r["doc_id"], r["item_id"]) for r in found.collect()}
    wanted = {(d, i) for d, _, i in docs}
    assert len(wanted & pairs) >= 0.97 * len(wanted) and pairs <= wanted


def test_a_shared_phrase_is_no_leak(spark):
    phrase = "which of the following statements is true about"
    docs = spark.createDataFrame([(i, f"d{i} {phrase} d{i + 1} d{i + 2} and more d{i + 3} text") for i in range(200)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"{phrase} " + " ".join(f"i{i}x{k}" for k in range(10))) for i in range(200)], "item_id long, text string")
    assert find_leaks(docs, items).count() == 0


@pytest.mark.parametrize("name", ["leak_id", "item_id", "seeds", "similarity"])
def test_columns_of_documents_stay(spark, name):
    item = "nine small boats left the quiet harbour before the sun came up"
    docs = spark.createDataFrame([(1, f"note {item} end", "x"), (2, "nothing here", "y"), (None, item, "z")], f"doc_id long, text string, {name} string")
    kept = drop_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {2, None}
