"""Every operator on small tables with odd rows, and on empty ones."""

import random
import string

import pytest
from pyspark.sql import functions as F

from shopfloor.llm import decontamination, language_id, near_duplicates, quality, secrets
from shopfloor.llm import source_mix, token_counts, token_files, toxicity, vector_search
from shopfloor.llm.common import table

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, size long, score double, "
          "passage string, fingerprint string, component_id long")
LONG = " ".join(f"word{i % 977}" for i in range(30_000))
ITEM = "seven grey herons stood quietly beside the frozen canal at dawn today"
TEXTS = [None, "", "   ", LONG, LONG, LONG + " end", "one two", f"Before. Seven grey herons stood quietly, {ITEM[31:]} after",
         "the cat sat on the mat and looked at the other cat", "the cat sat on the mat and looked at the other cat",
         f"copy {ITEM.replace('frozen', 'icy')} changed", "x" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, None, 1, 0.1, "p", "f", 9)
            for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[8]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, none):
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert groups[4] == groups[5] == 3 and groups[1] == groups[2] == groups[0] == 0 and groups[9] == 8
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(groups.values())
    assert near_duplicates.near_duplicates(none).count() == 0


def test_crowded_block_values_give_the_same_groups(spark):
    """Fingerprints a few bits apart, linked directly and through common neighbours."""
    points = spark.createDataFrame([(b | (1 << i) | (1 << j),) for b in (0, 5 << 40) for i in range(9) for j in range(i, 20, 3)],
                                   "fingerprint long").distinct()

    def groups(crowded):
        found = near_duplicates.connected_components(near_duplicates.links(points, 2, crowded))
        return sorted(map(tuple, found.collect()))
    assert groups(2) == groups(10_000) != []


def test_leaks(spark, docs, none):
    items = spark.createDataFrame([(1, ITEM), (2, None), (None, ITEM), (3, "too short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(7, 1): 1.0, (10, 1): pytest.approx(11 / 12)}
    assert decontamination.drop_leaks(docs, items).filter("doc_id in (7, 10)").count() == 0
    assert decontamination.find_leaks(none, items).count() == 0
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_a_rare_copy_is_found_beside_a_widespread_edited_one(spark):
    """The edited copy makes the seeds that it shares with the item common. The texts are
    made up for the test."""
    item = "eleven brown otters swam slowly past the old mill before noon"
    edited = item.replace("past", "round")
    rows = [(i, f"note {i} {edited} end") for i in range(60)] + [(60, f"start {item} end")]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                       spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(r["doc_id"] for r in found.collect()) == list(range(61))


def test_source_mix(docs, none):
    rows = source_mix.mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= source_mix.BLOCK_WORDS
        assert own[0]["source_size"] == sum(r["size"] for r in own)
    assert sorted(map(repr, rows)) == sorted(map(repr, source_mix.mix_sources(docs.repartition(7)).collect()))
    taken = source_mix.take_mix(docs.dropDuplicates(["doc_id"]))
    assert taken.columns == docs.columns and taken.count() > 0
    assert source_mix.mix_sources(none).count() == source_mix.take_mix(none).count() == 0


def test_cut_documents_keep_their_lines(spark):
    """Also beside columns that the mix itself has."""
    text = "one two\n\n three\tfour five\n" * 400
    docs = spark.createDataFrame([(i, text, f"s{i}", i, "d") for i in range(3)], "doc_id long, text string, source string, taken long, doc string")
    rows = source_mix.take_mix(docs).collect()
    cut = [r["text"] for r in rows if r["text"] != text]
    assert cut and all(text.startswith(c) and "\n\n" in c for c in cut) and {r["taken"] for r in rows} == {0, 1, 2}


def test_spellings_of_a_language_name_are_one(spark):
    rows = [(i, "the cat and the dog", "EN" if i % 2 else "en") for i in range(10)]
    languages, _ = language_id.labelled_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert languages == ["en"]


def test_one_label_is_enough_for_scores(docs):
    one = docs.filter("doc_id = 6").withColumn("quality", F.lit(1))
    scores = quality.score_quality(docs, quality.fit_quality(one, docs))
    assert scores.filter("score between 0 and 1").count() == docs.count()


def test_the_mix_keeps_documents_without_an_id(spark):
    rows = [(i if i % 2 else None, f"text number {i} of one source", "a") for i in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(r["text"] for r in source_mix.take_mix(documents).collect()) == sorted(r[1] for r in rows)


def test_tokens(spark, docs, none):
    path = token_files.shared_folder(spark)
    rows = token_files.tokenize(docs, path=path).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == sorted(r["doc_id"] for r in docs.collect())
    assert all(b["start"] == a["start"] + a["n_tokens"] for a, b in zip(rows, rows[1:]))
    ids = {r["doc_id"]: r["ids"] for r in token_files.read_token_ids(spark, path).collect()}
    assert ids[0] == ids[1] == [token_files.END_ID] and len(ids[3]) == next(r["n_tokens"] for r in rows if r["doc_id"] == 3)
    assert token_files.tokenize(none).count() == 0
    counts = {r["doc_id"]: r for r in token_counts.count_tokens(docs, "byte_bpe_50k.json").collect()}
    assert counts[0]["n_tokens"] == counts[0]["n_bytes"] == 0 and counts[3]["over_limit"] and not counts[6]["over_limit"]
    assert token_counts.count_tokens(none, "byte_bpe_50k.json").count() == 0


def test_languages(spark, docs, none):
    labelled = spark.createDataFrame([("the cat and the dog of the house", "en"), ("der hund und die katze im haus", "de")],
                                     "text string, language string")
    languages, model = language_id.text_model(labelled)
    pages = spark.createDataFrame([
        (1, "http://a.example.de/x", "<html lang='de'><p>der hund und die katze</p>"), (2, None, None),
        (3, "http://a.example.de/y", "<html lang=\"de\"><script>the the the</script></html>")], "page_id long, url string, html string")
    found = {r["id"]: r for r in language_id.identify_languages(language_id.page_evidence(pages), languages, model).collect()}
    assert found[1]["language"] == found[3]["language"] == "de" and found[3]["text_language"] is None and len(found) == 3
    assert language_id.drop_unidentified(docs).columns == docs.columns
    assert language_id.drop_unidentified(none).count() == 0


def test_rare_languages_are_in_the_model_of_a_large_corpus(spark):
    rare = [f"r{i}" for i in range(10)]
    rows = [(i, f"common text {i}", "en") for i in range(3000)] + [(3000 + i, f"rare text {i}", name) for i, name in enumerate(rare)]
    languages, _ = language_id.labelled_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), texts=300)
    assert languages == ["en", *rare]


def test_secrets(spark, docs, none):
    """The strings are made up for the test."""
    samples = spark.createDataFrame([("theronthershanting", False), ("getCustomerName", False), ("9f86d081884c7d65", True)],
                                    "string string, secret boolean")
    ratios = secrets.transition_ratios(samples)
    texts = spark.createDataFrame([(1, "key Zk3Qp9LmX2vT8rWq and theronthershanting"), (2, None)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in secrets.find_secrets(texts, ratios, least_ratio=3).collect()}
    assert rows[1]["spans"] == "random:4:20" and rows[2]["spans"] == ""
    assert secrets.find_secrets(none, ratios).count() == 0
    assert secrets.transition_ratios(samples.limit(0))["ab"] == pytest.approx(0)


def test_many_keys_in_the_corpus_do_not_pass_for_ordinary(spark, small_dir):
    """The keys are made up for the test."""
    rng = random.Random(4)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=32)) for _ in range(1200)]
    texts = [r["text"] for r in table(spark, small_dir, "documents").filter("text is not null").collect()]
    corpus = spark.createDataFrame([(f"{texts[i % len(texts)]} session {key}",) for i, key in enumerate(keys[:1000])], "text string")
    ratios = secrets.transition_ratios(secrets.labelled_strings(corpus))
    assert all(secrets.random_ratio(key, ratios) > secrets.LEAST_RATIO for key in keys)


def test_classifiers(docs, none):
    labelled = docs.withColumn("toxic", F.when(F.col("doc_id") > 2, (F.col("doc_id") % 2).cast("int"))) \
        .withColumn("quality", F.col("toxic"))
    for rows in (labelled, labelled.limit(0)):
        scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(rows))
        assert scores.filter("score between 0 and 1").count() == docs.count()
        assert quality.score_quality(docs, quality.fit_quality(rows, docs)).count() == docs.count()
        assert toxicity.score_toxicity(none, toxicity.fit_toxicity(rows)).count() == 0


def test_vector_search(spark):
    rows = [(0, [0.5, 0.25]), (50, None), (100, [None, 1.0]), (150, [float("nan"), 1.0]), (1, [0.5, 0.25]), (2, [0.5, 0.25]),
            (3, []), (4, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = [tuple(r) for r in vector_search.nearest_vectors(vectors, tree_rows=2).orderBy("rank").collect()]
    assert found == [(0, 1, 4, 32768), (0, 2, 1, 20480), (0, 3, 2, 20480), (0, 4, 3, 0)]
    assert vector_search.nearest_vectors(vectors.limit(0)).count() == 0
