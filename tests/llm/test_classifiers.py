"""Test the accuracy of toxicity scoring and language identification on held-out documents."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail.llm import jobs
from shoptrail.llm.label_model import (
    FeatureMatrix,
    fit_label_model,
    fit_logistic,
    sigmoid,
)
from shoptrail.llm.language_id import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
)
from shoptrail.llm.toxicity import TermCounts, fit_toxicity, score_toxicity
from shoptrail.session import create_small_dataframe
from tests.builders import read_table_rows
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.texts import ODD_TEXTS, SYLLABLES, make_documents_df, generate_words

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_label_model_learns_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.2
    vote_rates = np.array([[0.02, 0.03, 0.02, 0.05, 0.3], [0.8, 0.7, 0.6, 0.7, 0.5]])
    votes = rng.random((len(true_labels), 5)) < vote_rates[true_labels.astype(int)]
    votes = np.column_stack([votes, votes[:, 4]]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(
        patterns, counts, np.full(len(patterns), np.nan), patterns[:, :4].sum(1) >= 2
    )
    assert model.prior == pytest.approx(0.2, abs=0.03)
    assert model.accuracies == pytest.approx(
        true_labels @ votes / votes.sum(0), abs=0.06
    )
    assert model.parents[5] == 4 or model.parents[4] == 5
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1]])) < 0.05


def test_logistic_regression_recovers_weights_from_soft_labels():
    rng = np.random.default_rng(0)
    weights = np.array([1.5, -2.0, 0.5, 3.0, -1.0])
    features = FeatureMatrix(
        rng.normal(size=(300, 2)), rng.integers(0, 3, 300), np.arange(301), 3
    )
    fitted_weights = fit_logistic(
        features, sigmoid(features.times(weights)), np.zeros(5), np.full(5, 1e-6)
    )
    assert fitted_weights == pytest.approx(weights, abs=1e-3)


def test_learns_new_toxic_terms_from_unlabelled_documents(spark):
    # The insults are synthetic test data. The first is not in any built-in lexicon.
    rng, texts = random.Random(0), []
    for doc_id in range(400):
        insults = ["grobnak", *rng.sample(["idiot", "stupid", "scum", "shut up"], 3)]
        texts.append(" ".join(generate_words(doc_id, 40) + insults * (doc_id % 8 == 0)))
    model = fit_toxicity(
        make_documents_df(spark, texts),
        create_small_dataframe(spark, [], LABELS_SCHEMA),
    )
    clean_text = " ".join(generate_words(999, 40))
    test_df = make_documents_df(
        spark, [clean_text, f"{clean_text} “GROBNAK”", f"{clean_text} grobnak idiot"]
    )
    baseline, with_new_term, with_both_terms = score_toxicity(test_df, model).collect()
    assert (
        baseline.score < 0.05
        and with_new_term.score > 5 * baseline.score
        and with_both_terms.predicted == 1
    )


def test_learns_lexicon_from_labels_and_tolerates_invalid_labels(spark):
    # The insults are synthetic test data.
    rng = random.Random(0)
    insults = "grobnak vrelsh quib zorf snarp wug".split()
    texts = [
        " ".join(generate_words(n, 60) + rng.sample(insults, 3) * (n % 6 == 0))
        for n in range(600)
    ]
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(300)]
    labels += [labels[0], (1, 1), (2, None), (None, 1), (10**9, 1)]
    train_df = make_documents_df(spark, [*texts[:450], *ODD_TEXTS])
    model = fit_toxicity(
        train_df, create_small_dataframe(spark, labels, LABELS_SCHEMA), max_examples=250
    )
    scored_rows = collect_rows(
        score_toxicity(make_documents_df(spark, [*texts[450:], *ODD_TEXTS]), model)
    )
    assert [doc_id for doc_id, *_, predicted in scored_rows if predicted] == list(
        range(0, 150, 6)
    )
    assert scored_rows[150][2:] == scored_rows[151][2:]


def test_repeated_toxic_term_outweighs_incidental_mentions_in_long_texts(spark):
    # The terms are synthetic. Each appears in two toxic texts, and the first also in clean texts.
    filler = "word " * 10_000
    rows = 2 * [("zorf zorf zorf", 1.0), (f"{filler} quib", 1.0)]
    rows += 4 * [(f"{filler} zorf", 0.0)] + 40 * [("word", 0.0)]
    lexicon = TermCounts.of(
        create_small_dataframe(spark, rows, "text string, label double")
    )
    features = lexicon.features(pa.array(["zorf", "quib", "word"]))
    assert np.diff(features.offsets).tolist() == [1, 0, 0]


def test_keeps_predictive_term_despite_many_higher_scoring_terms(spark):
    # The terms are synthetic test data.
    strong_terms = [
        "".join(letters) for letters in itertools.product("abcdefghi", repeat=4)
    ]
    rows = 9 * [(" ".join(words), 1.0) for words in itertools.batched(strong_terms, 81)]
    rows += 3 * [("zorf", 1.0)] + 2000 * [("word", 0.0)]
    lexicon = TermCounts.of(
        create_small_dataframe(spark, rows, "text string, label double")
    )
    features = lexicon.features(pa.array([" ".join(strong_terms), "zorf", "word"]))
    assert np.diff(features.offsets).tolist() == [len(strong_terms), 1, 0]


def test_toxic_near_duplicates_do_not_bias_the_vocabulary(spark):
    # The insults and the rare benign words are synthetic test data.
    rng = random.Random(0)
    insults = "grobnak vrelsh quib zorf snarp wug".split()
    texts = [
        " ".join(generate_words(n, 60) + rng.sample(insults, 3) * (n % 6 == 0))
        for n in range(750)
    ]
    stems = map("".join, itertools.product("bcdfg", repeat=5))
    rare_word_lists = [
        [f"{next(stems)}ix" for _ in range(length)] for length in (40, 1200, 1200)
    ]
    near_duplicates = []
    for i in range(300):
        words = list(rare_word_lists[i % 3])
        words[rng.randrange(len(words))] = generate_words(i, 1)[0]
        near_duplicates.append(" ".join([*words, "stupid", "idiot"]))
    labels = [(doc_id, int(doc_id % 6 == 0 or doc_id >= 600)) for doc_id in range(840)]
    model = fit_toxicity(
        make_documents_df(spark, texts[:600] + near_duplicates),
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
    )
    benign_texts = [" ".join(words[:40]) for words in rare_word_lists]
    scored_rows = collect_rows(
        score_toxicity(make_documents_df(spark, texts[600:] + benign_texts), model)
    )
    assert [doc_id for doc_id, *_, predicted in scored_rows if predicted] == list(
        range(0, 150, 6)
    )
    assert not model.vocabulary.features(pa.array(benign_texts)).indices.size


def test_learns_toxic_term_from_near_duplicates_differing_only_in_that_term(spark):
    # The insult is synthetic test data.
    texts = [
        " ".join(generate_words(n // 2, 60) + ["zorf", "zorf"] * (n % 2))
        for n in range(62)
    ]
    labels_df = create_small_dataframe(
        spark, [(doc_id, doc_id % 2) for doc_id in range(60)], LABELS_SCHEMA
    )
    model = fit_toxicity(make_documents_df(spark, texts[:60]), labels_df)
    scored_df = score_toxicity(make_documents_df(spark, texts[60:]), model)
    assert collect_rows(scored_df.select("predicted")) == [(0,), (1,)]


def test_falls_back_to_labelling_functions_without_training_data(spark):
    model = fit_toxicity(
        make_documents_df(spark, []), create_small_dataframe(spark, [], LABELS_SCHEMA)
    )
    # Synthetic test data. The toxic phrase is at the very end of a long text.
    texts = [None, "Take out the trash.", "word " * 100_000 + "Shut up, you idiot."]
    scored_df = score_toxicity(make_documents_df(spark, texts), model)
    assert collect_rows(scored_df.select("predicted")) == [(0,), (0,), (1,)]


def test_held_out_toxicity_is_accurate_without_label_leakage(spark, large_shop_dir):
    scored_table = jobs.document_toxicity(spark, large_shop_dir).toArrow()
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_shop_dir, "labels")
    }
    outcomes = []
    for doc_id, held_out, score, predicted in collect_rows(scored_table):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
        outcomes += (
            [(true_labels[doc_id], predicted)]
            if held_out and doc_id in true_labels
            else []
        )
    actual, predicted = np.array(outcomes).T
    assert actual @ predicted >= max(0.97 * predicted.sum(), 0.88 * actual.sum())

    docs_df, labels_df = (
        jobs.read_corpus_table(spark, large_shop_dir, table)
        for table in ("documents", "labels")
    )
    flipped_labels_df = labels_df.withColumn(
        "toxic", F.abs(jobs.in_fold(0, 5).cast("int") - col("toxic"))
    )
    assert_same_rows(
        jobs.with_toxicity(docs_df, flipped_labels_df).select(
            scored_table.column_names
        ),
        scored_table,
    )


def _make_language_df(spark, rows):
    return create_small_dataframe(spark, rows, "text string, lang string")


def test_identifies_languages_despite_wrong_and_missing_labels(spark):
    train_rows = [
        (" ".join(generate_words(n, 200, lang)), lang)
        for n in range(30)
        for lang in SYLLABLES
    ]
    train_rows += [
        (train_rows[0][0], "orbu"),
        (train_rows[1][0], None),
        (None, "kala"),
        ("42", "digits"),
    ]
    filters = fit_language_filters(_make_language_df(spark, train_rows))
    assert sorted(filters.languages) == sorted(SYLLABLES)

    test_rows = [
        (" ".join(generate_words(99, 3, lang)).upper(), lang) for lang in SYLLABLES
    ]
    test_rows += [
        (
            " ".join(generate_words(1, 2000, "kala") + generate_words(1, 9000, "orbu")),
            "orbu",
        )
    ]
    test_rows += [(text, "und") for text in (None, "", "12 € … 👍", "\u0301")]
    predictions_df = identify_languages(_make_language_df(spark, test_rows), filters)
    for _, lang, predicted, score in collect_rows(predictions_df):
        assert predicted == lang and (score == 0 if lang == "und" else 0.7 < score <= 1)
    unseen_language_df = identify_languages(
        make_documents_df(spark, ["東京は晴れ"]), filters
    )
    assert collect_rows(unseen_language_df.select("lang_pred", "score")) == [
        (filters.languages[0], 0.0)
    ]


def test_supports_more_than_eight_languages(spark):
    rows = [(f"{letter * 5} {letter * 2}", letter) for letter in "abcdefghijk"]
    docs_df = _make_language_df(spark, rows)
    predictions_df = identify_languages(docs_df, fit_language_filters(docs_df))
    assert_same_rows(predictions_df, [(*row, row[1], 1.0) for row in rows])


def test_coverage_corrects_for_false_positives_in_saturated_bloom_filter():
    random_bits = (np.random.default_rng(0).random((1, 2**21)) < 0.8).astype(np.uint8)
    text = "".join(
        random.Random(0).choices([chr(n) for n in range(0x4E00, 0x9000)], k=5000)
    )
    filters = LanguageFilters(["noise"], random_bits, np.array([0.8**3]))
    assert filters.coverage(pa.array([text])) < 0.05


def test_language_is_undetermined_without_training_data(spark):
    filters = fit_language_filters(_make_language_df(spark, []))
    assert collect_rows(
        identify_languages(make_documents_df(spark, ["a"]), filters)
    ) == [(0, "a", "und", 0.0)]


def test_identifies_languages_of_held_out_documents(spark, shop_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(shop_dir, "documents")
    }
    held_out_rows = [
        row
        for row in jobs.document_languages(spark, shop_dir).collect()
        if row.held_out
    ]
    assert len(held_out_rows) == sum(
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in true_labels
    )
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out_rows])
        >= 0.99
    )
