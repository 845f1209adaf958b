"""The toxicity model learns terms that matter only together. All texts are made up of invented words."""

import numpy as np
import pyarrow as pa

from shopfloor.llm import toxicity


def invented_texts(n: int, seed: int) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Texts of common words. A tenth hold ``zorbl``, a tenth ``quend``; 1% hold both, and only
    those are mostly toxic, besides texts with ``vrakk``."""
    rng = np.random.default_rng(seed)
    common = np.array([f"word{i}" for i in range(400)])
    first, second, bad, both = rng.random(n) < 0.1, rng.random(n) < 0.1, rng.random(n) < 0.05, rng.random(n) < 0.01
    second &= ~first
    first, second = first | both, second | both
    toxic = np.where(both | bad, rng.random(n) < 0.95, rng.random(n) < 0.02).astype(float)
    texts = [" ".join([*common[rng.integers(0, 400, 40)], *["zorbl"] * a, *["quend"] * b, *["vrakk"] * c])
             for a, b, c in zip(*(held.astype(int) for held in (first, second, bad)))]
    return texts, toxic, first, second


def test_pair_of_terms_that_are_ordinary_apart():
    texts, toxic, _, _ = invented_texts(5000, 1)
    model = toxicity.fit(*toxicity.document_terms(pa.array(texts)), toxic)
    scores = model.score(pa.array(["word1 zorbl word2 quend", "word1 zorbl word2", "word1 quend", "vrakk word3", "word1", ""]))
    assert (scores >= 0.5).tolist() == [True, False, False, True, False, False]
    texts, toxic, first, second = invented_texts(5000, 2)
    found = model.score(pa.array(texts)) >= 0.5
    assert found[first & second].mean() > 0.9
    assert found[(first ^ second) & (toxic == 0)].mean() < 0.05


def test_order_of_texts_does_not_matter():
    texts, toxic, _, _ = invented_texts(3000, 3)
    order = np.random.default_rng(4).permutation(len(texts))
    one = toxicity.fit(*toxicity.document_terms(pa.array(texts)), toxic)
    other = toxicity.fit(*toxicity.document_terms(pa.array([texts[i] for i in order])), toxic[order])
    assert np.array_equal(one.terms, other.terms)
    assert np.array_equal(one.weights, other.weights) and np.array_equal(one.vectors, other.vectors)


def test_few_or_one_sided_labels():
    for texts, labels in ((["a b", "c"], [0.0, 0.0]), (["a b", "c"], [1.0, 0.0]), (["", ""], [1.0, 0.0])):
        scores = toxicity.fit(*toxicity.document_terms(pa.array(texts)), np.array(labels)).score(pa.array(["a b c", ""]))
        assert np.isfinite(scores).all() and ((scores > 0) & (scores < 1)).all()
