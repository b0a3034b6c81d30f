"""Tests for maximum inner product search, checked against a brute-force baseline."""

import math

import numpy as np
import pytest

from shoptrail.llm import jobs
from shoptrail.llm.neighbours import (
    CollisionIndex,
    CollisionSearchConfig,
    nearest_neighbours,
)
from shoptrail.session import create_small_dataframe
from tests.builders import read_table_rows
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.texts import with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def _compute_recall(result_df, vectors: np.ndarray, query_ids: range, k: int) -> float:
    rows, hits = sorted(collect_rows(result_df)), 0
    assert [row[:2] for row in rows] == [
        (query_id, i + 1) for query_id in query_ids for i in range(k)
    ]
    for query_id in query_ids:
        inner_products = vectors @ vectors[query_id]
        inner_products[query_id] = -math.inf
        neighbour_ids, scores = zip(*(row[2:] for row in rows if row[0] == query_id))
        assert scores == pytest.approx(
            sorted(inner_products[list(neighbour_ids)], reverse=True), rel=1e-12
        )
        hits += len(set(neighbour_ids) & set(np.argsort(-inner_products)[:k]))
    return hits / len(rows)


def test_recall_on_embeddings_table(spark, large_shop_dir):
    rows = sorted(
        read_table_rows(large_shop_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    result_df = jobs.embedding_neighbours(spark, large_shop_dir)
    assert _compute_recall(result_df, vectors, range(0, len(vectors), 20), 20) >= 0.97


def test_recall_across_shards_and_blocks_with_unequal_norms(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1200, 16)) * rng.lognormal(sigma=0.5, size=(1200, 1))
    df = create_small_dataframe(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    search_config = CollisionSearchConfig(shard_rows=300, block_rows=25)
    result_df = nearest_neighbours(
        df, df.filter("vec_id < 60"), k=5, search=search_config
    )
    assert _compute_recall(result_df, vectors, range(60), 5) >= 0.97


def test_index_prunes_most_candidates_before_scoring():
    vectors = np.random.default_rng(0).normal(size=(8000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = CollisionIndex(np.arange(8000), vectors, 10, CollisionSearchConfig())
    assert sum(len(ids) for ids, *_ in index.search(np.arange(40), vectors[:40])) == 400
    assert index.verified < 40 * 8000 / 8


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 1.0]),
        *[(4, [2.0, 1.0])] * 2,
        (5, [-1e200, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        *enumerate(invalid_vectors, 10),
        (None, [3.0, 3.0]),
        (20, [1.0, 2.0, 3.0]),
    ]
    df = with_conflicting_columns(create_small_dataframe(spark, rows, EMBEDDING_SCHEMA))
    result_df = nearest_neighbours(df, df.filter("vec_id = 0 or vec_id >= 10"))
    assert_same_rows(result_df, [(0, 1, 4, 2.0), (0, 2, 9, 2.0), (0, 3, 5, -1e200)])


def test_many_identical_vectors_return_lowest_ids(spark):
    df = create_small_dataframe(
        spark, [(vec_id, [0.6, 0.8]) for vec_id in range(3000)], EMBEDDING_SCHEMA
    )
    result_df = nearest_neighbours(df, df.filter("vec_id = 1"), k=3)
    assert sorted(collect_rows(result_df.select("rank", "vec_id"))) == [
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_empty_corpus_or_queries_return_no_rows(spark):
    single_row_df, empty_df = (
        create_small_dataframe(spark, rows, EMBEDDING_SCHEMA)
        for rows in ([(0, [1.0])], [])
    )
    assert (
        nearest_neighbours(single_row_df, empty_df).isEmpty()
        and nearest_neighbours(empty_df, single_row_df).isEmpty()
    )
