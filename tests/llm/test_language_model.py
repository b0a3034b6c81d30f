"""Test Pitman-Yor sampling against exact distributions and model scores against plain Python."""

import math
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from shoptrail.llm import jobs
from shoptrail.llm.arrays import mix64
from shoptrail.llm.bigrams import pack, unpack
from shoptrail.llm.language_model import fit_language_model, score_texts
from shoptrail.llm.seating import MAX_EXACT_CUSTOMERS, PitmanYor, sample_gamma
from tests.builders import read_table_rows
from tests.comparison import collect_rows
from tests.llm.texts import ODD_TEXTS, make_documents_df, generate_words

KEYS = mix64(np.arange(40_000, dtype=np.uint64))
PRIOR = PitmanYor(discount=0.6, strength=1.5)
FAST_SAMPLING_OPTIONS = {"burn_in": 0, "samples": 2}


def _tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


@pytest.mark.parametrize("shape", [0.3, 1.0, 25.0])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    samples = sample_gamma(
        np.full(10**6, shape), mix64(np.arange(10**6, dtype=np.uint64))
    )
    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.02)


def test_sampler_converges_to_chinese_restaurant_process_distribution():
    customers = 6
    base_probability = 0.3
    expected_weights = np.array([1.0, *[0.0] * 6])
    for seated_count in range(customers):
        table_counts = np.arange(len(expected_weights))
        new_table_weights = (
            expected_weights * PRIOR.parent_weight(table_counts) * base_probability
        )
        expected_weights = expected_weights * (
            seated_count - PRIOR.discount * table_counts
        ) + np.roll(new_table_weights, 1)
    table_counts = np.ones(len(KEYS), int)
    for sweep in range(12):
        rates = (
            PRIOR.draw_openness(table_counts, mix64(KEYS + 2 * sweep))
            * base_probability
        )
        table_counts = PRIOR.draw_tables(
            np.full(len(KEYS), customers), rates, mix64(KEYS + 2 * sweep + 1)
        )
    assert np.bincount(table_counts, minlength=7) / len(KEYS) == pytest.approx(
        expected_weights / expected_weights.sum(), abs=0.01
    )


@pytest.mark.parametrize("rate", [0.001, 3.0, 40.0, 2000.0, 1e9])
def test_approximate_table_counts_match_exact_sampling(rate):
    exact, approximate = (
        PRIOR.draw_tables(
            np.full(3000, MAX_EXACT_CUSTOMERS + n), np.full(3000, rate), KEYS[:3000]
        )
        for n in (0, 1)
    )
    assert (approximate.mean(), approximate.std()) == pytest.approx(
        (exact.mean(), exact.std()), abs=2
    )


def test_pack_and_unpack_round_trip():
    columns = [KEYS, np.zeros(5, int), np.zeros(0, int), np.array([1, 300, 2**40])]
    assert [column.tolist() for column in unpack(pack(*columns))] == [
        column.tolist() for column in columns
    ]


def test_scores_match_predictive_distribution_when_seating_is_deterministic(spark):
    # Every bigram and unigram occurs once, so each Chinese restaurant process table has one customer.
    model = fit_language_model(
        make_documents_df(spark, ["a b c"]),
        "text",
        PRIOR,
        PRIOR,
        **FAST_SAMPLING_OPTIONS,
    )
    vocabulary = _tokens("a b c")
    bigrams = set(pairwise([None, *_tokens("a b c")]))

    def compute_probability(context, word) -> float:
        unigram_probability = (0.4 * (word in vocabulary) + (1.5 + 0.6 * 4) / 5) / (
            1.5 + 4
        )
        bigram_probability = (
            0.4 * ((context, word) in bigrams) + (1.5 + 0.6) * unigram_probability
        ) / (1.5 + 1)
        return bigram_probability if context in vocabulary else unigram_probability

    texts = ["A b\tc", "c new a", "c new a", *ODD_TEXTS]
    scored_rows = score_texts(make_documents_df(spark, texts), model).collect()
    assert len(scored_rows) == len(texts)
    for row in scored_rows:
        tokens = _tokens(row.text)
        expected = sum(
            math.log10(compute_probability(*bigram))
            for bigram in pairwise([None, *tokens])
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(word in vocabulary for word in tokens),
        )
        assert row.score == pytest.approx(expected)
        assert row.perplexity == pytest.approx(10 ** (-expected / len(tokens)))


def test_scores_are_independent_of_sharding_replication_and_common_words(spark):
    texts = [
        " ".join([*generate_words(seed, 30), *["hot", "pair"] * 15])
        for seed in range(60)
    ]
    docs_df = make_documents_df(spark, texts).repartition(3)
    scores = []
    for shard_options in ({}, {"shard_bytes": 700, "common_words": 5}):
        model = fit_language_model(
            docs_df.filter("doc_id < 40"), **FAST_SAMPLING_OPTIONS, **shard_options
        )
        scored_df = score_texts(docs_df, model).select(
            "doc_id", "n_known", "base_score", "score"
        )
        scores.append(np.array(sorted(collect_rows(scored_df))))
    assert scores[0] == pytest.approx(scores[1])


def test_all_tokens_are_unknown_without_training_data(spark):
    model = fit_language_model(make_documents_df(spark, []), burn_in=0, samples=1)
    scored_df = score_texts(make_documents_df(spark, ["a b"]), model)
    assert collect_rows(scored_df) == [(0, "a b", 3, 0, 0, 0.0, 0.0, 1.0)]


def test_counts_are_exact_and_held_out_scores_beat_unigram_baseline(spark, shop_dir):
    tokens_by_doc = {
        row["doc_id"]: _tokens(row["text"])
        for row in read_table_rows(shop_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_counts = Counter(
        word
        for doc_id in tokens_by_doc.keys() - held_out_ids
        for word in tokens_by_doc[doc_id]
    )
    total_tokens = train_counts.total()
    rows = jobs.document_likelihoods(spark, shop_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(tokens_by_doc)
    for row in rows:
        frequencies = np.array(
            [train_counts[word] for word in tokens_by_doc[row.doc_id]]
        )
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(frequencies),
            np.count_nonzero(frequencies),
            total_tokens,
        )
        probabilities = (frequencies + 1) / (total_tokens + len(train_counts) + 1)
        assert row.base_score == pytest.approx(np.log10(probabilities).sum())
    assert (
        np.mean([row.base_score < row.score < 0 for row in rows if row.held_out])
        >= 0.95
    )
