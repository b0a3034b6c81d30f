"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from shoptrail.llm import jobs, jobs_sql
from shoptrail.llm.batches import with_arrow_columns
from shoptrail.llm.components import find_connected_components
from shoptrail.llm.lsh_forest import SIGNATURE_SCHEMA, LshForest, shingle_sets
from shoptrail.llm.near_duplicates import near_duplicate_groups
from shoptrail.llm.workspace import Workspace
from shoptrail.session import create_small_dataframe
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.texts import ODD_TEXTS, make_documents_df, generate_words


def _brute_force_near_duplicates(texts: list, shingle_size: int) -> list[tuple]:
    doc_shingles = []
    for words in ((text or "").encode().lower().split() for text in texts):
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        doc_shingles.append({tuple(words[i : i + shingle_size]) for i in starts})
    groups = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        intersection_size = len(doc_shingles[a] & doc_shingles[b])
        if intersection_size and 9 * intersection_size >= 4 * (
            len(doc_shingles[a]) + len(doc_shingles[b])
        ):
            min_group, max_group = sorted((groups[a], groups[b]))
            groups = [min_group if group == max_group else group for group in groups]
    return [
        (doc_id, len(doc_shingles[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def _replace_random_words(words: list[str], edit_count: int, rng: random.Random) -> str:
    edit_positions = set(rng.sample(range(len(words)), edit_count))
    return " ".join(
        f"w{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    )


def _make_near_threshold_texts() -> list[str]:
    """Build texts near the similarity threshold: edited copies, shared passages, sliding windows."""
    rng = random.Random(0)
    shared_passage = generate_words(2, 80)
    chain_words = generate_words(3, 400)
    texts = [
        _replace_random_words(generate_words(1, 120), rng.randint(1, 4), rng)
        for _ in range(120)
    ]
    texts += [
        " ".join(shared_passage + generate_words(seed, rng.randint(6, 22)))
        for seed in range(100, 220)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    rng.shuffle(texts)
    return texts


@pytest.mark.usefixtures("as_if_large")
def test_finds_all_near_duplicates_in_dense_clusters(spark):
    texts = [
        *_make_near_threshold_texts(),
        *ODD_TEXTS,
        *ODD_TEXTS,
        "ONE",
        "a b c",
        "A\tb\n\nc ",
    ]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, texts), forest=LshForest(leaf_size=2)
    )
    assert_same_rows(groups_df, _brute_force_near_duplicates(texts, 5))


def test_threshold_is_inclusive_and_negative_null_and_duplicate_ids_are_handled(spark):
    rows = [
        *[(7, "a b c d e"), (-3, "a b c d"), (8, "a b c")],
        *[(None, "a b c d"), (20, "x y"), (20, "x y"), (20, "p q"), (21, "p q")],
    ]
    docs_df = create_small_dataframe(spark, rows, "doc_id int, text string")
    assert_same_rows(
        near_duplicate_groups(docs_df, shingle_words=1),
        [
            *[
                (7, 5, -3, False),
                (-3, 4, -3, True),
                (8, 3, 8, True),
                (None, 4, None, True),
            ],
            *[(20, 2, 20, True)] * 3,
            (21, 2, 20, False),
        ],
    )


def test_candidates_per_document_are_bounded_in_large_groups(spark):
    rng = random.Random(0)
    forest = LshForest()
    words = generate_words(0, 200)

    def compute_signatures(texts: pa.Array) -> list:
        return forest.signatures(*shingle_sets(texts, 5))

    docs_df = make_documents_df(
        spark, [_replace_random_words(words, 1, rng) for _ in range(2000)]
    ).toDF("doc", "text")
    pairs_df = forest.candidates(
        with_arrow_columns(docs_df, ["text"], compute_signatures, SIGNATURE_SCHEMA), 0.8
    )
    assert 2000 <= pairs_df.filter("doc != partner").count() <= 2000 * 2 * forest.trees


def test_connected_components_contracts_chains_and_stars_across_tasks(spark):
    chain = random.Random(0).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 130)),
        (500, 500),
    ]
    edges_df = create_small_dataframe(spark, edges, "a bigint, b bigint")
    components = dict(
        collect_rows(
            find_connected_components(edges_df, Workspace(spark), edges_per_task=20)
        )
    )
    assert components == dict.fromkeys(range(1, 24), 0) | dict.fromkeys(
        [*range(101, 130), 999], 100
    )


def test_duplicate_groups_match_sql(spark, shop_dir):
    assert_matches_sql(
        jobs.duplicate_groups(spark, shop_dir), shop_dir, jobs_sql.DUPLICATE_GROUPS_SQL
    )
