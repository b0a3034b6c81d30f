"""Test the FM-index and benchmark passage search against brute-force implementations."""

import random
import re

import numpy as np
import pytest

from shoptrail.llm import jobs, jobs_sql
from shoptrail.llm.decontamination import find_benchmark_passages, remove_spans
from shoptrail.llm.fm_index import FmIndex, suffix_array
from shoptrail.session import create_small_dataframe
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.texts import ODD_TEXTS, make_documents_df, generate_words


def _make_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def _words(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def _brute_force_contamination(text: str | None, items: list, window: int) -> tuple:
    words = _words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, _words(item_text)) for item_id, item_text in items
    ):
        size = min(window, len(item_words))
        ngrams = [
            item_words[i : i + size] for i in range(len(item_words) - size + 1) if size
        ]
        for i in range(len(words)):
            if words[i : i + size] in ngrams:
                matched_positions.update(range(i, i + size))
                matched_item_ids.add(item_id)
    span_count = sum(i - 1 not in matched_positions for i in matched_positions)
    return (
        len(words),
        len(matched_positions),
        span_count,
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.mark.parametrize(
    ("length", "alphabet"), [(1, 1), (200, 1), (300, 2), (500, 70)]
)
def test_fm_index_locates_every_occurrence(length, alphabet):
    text = np.random.default_rng(length).integers(1, alphabet + 1, length)
    index = FmIndex(text, spacing=5)
    terminated_text = [*text.tolist(), 0]
    expected_suffix_array = sorted(range(length + 1), key=lambda i: terminated_text[i:])
    assert suffix_array(np.array(terminated_text)).tolist() == expected_suffix_array
    for pattern in (
        text[:1],
        text[-3:],
        text[:7],
        text,
        np.array([index.absent_symbol]),
    ):
        size = np.array([len(pattern)])
        [first_row], [count] = index.search(pattern, size, size)
        expected = [
            i
            for i in range(length)
            if terminated_text[i : i + len(pattern)] == pattern.tolist()
        ]
        assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected


def test_suffix_array_handles_text_too_long_for_packed_sorting():
    text = np.arange(2**21, -1, -1) // 2 + 1
    text[-1] = 0
    assert (suffix_array(text) == np.arange(len(text))[::-1]).all()


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 100, "block_bytes": 300}])
def test_search_matches_brute_force_regardless_of_shard_and_block_size(spark, limits):
    rng = random.Random(0)

    def make_random_text(word_count: int) -> str:
        return "".join(
            rng.choice("aBcé7") + rng.choice([" ", ", ", "_"])
            for _ in range(word_count)
        )

    items = [
        (item_id, make_random_text(rng.randrange(3, 9))) for item_id in range(5, 15)
    ]
    items += [items[0], (None, "ONE"), (1, None), (2, " - "), (3, "ab ab"), (3, "123")]
    texts = [
        *ODD_TEXTS,
        *(make_random_text(word_count) for word_count in range(60)),
        items[0][1],
        items[0][1],
    ]
    docs_df = make_documents_df(spark, texts)
    matches_df = find_benchmark_passages(
        docs_df, _make_benchmark_df(spark, items), window=4, **limits
    )
    assert_same_rows(
        matches_df.selectExpr("doc_id", "n_words", "n_hit", "size(spans)", "item_ids"),
        [
            (doc_id, *_brute_force_contamination(text, items, 4))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_spans_are_merged_and_removed_within_document_boundaries(spark):
    texts = ["Café 👍: A b, c d! Then a b c.", "x a b", "c y", None]
    benchmark_df = _make_benchmark_df(spark, [(1, "a b c d")])
    matches_df = find_benchmark_passages(
        make_documents_df(spark, texts), benchmark_df, window=3
    )
    assert collect_rows(matches_df.select("spans", remove_spans())) == [
        (((2, 6, 8, 16), (7, 10, 23, 28)), "Café 👍: ! Then ."),
        *(((), text) for text in texts[1:]),
    ]


def test_flags_contamination_at_five_percent_word_overlap(spark):
    passage = generate_words(0, 13, "orbu")
    texts = [" ".join(passage + generate_words(1, padding)) for padding in (247, 248)]
    docs_df = make_documents_df(spark, [*texts, " ".join(passage[:12]), ""])
    matches_df = find_benchmark_passages(
        docs_df, _make_benchmark_df(spark, [(1, " ".join(passage))])
    )
    expected = [(13, True), (13, False), (0, False), (0, False)]
    assert collect_rows(matches_df.select("n_hit", "contaminated")) == expected


def test_empty_benchmark_produces_no_matches(spark):
    matches_df = find_benchmark_passages(
        make_documents_df(spark, ODD_TEXTS), _make_benchmark_df(spark, [])
    )
    assert collect_rows(matches_df.select("n_hit", "spans", "item_ids")) == [
        (0, (), ())
    ] * len(ODD_TEXTS)


def test_benchmark_overlap_matches_sql(spark, shop_dir):
    result_df = jobs.benchmark_overlap(spark, shop_dir)
    assert_matches_sql(result_df, shop_dir, jobs_sql.BENCHMARK_OVERLAP_SQL)
