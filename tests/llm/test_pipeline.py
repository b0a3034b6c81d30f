"""Tests for the corpus pipeline stages, using documents with injected quality issues."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shoptrail.llm import jobs
from shoptrail.llm.workspace import Workspace
from shoptrail.session import get_checkpoint_dir, create_small_dataframe
from shoptrail.sources import files
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.texts import generate_words, with_conflicting_columns

CLEAN_DOC_IDS = range(60)
REJECTED_IDS_BY_STAGE = {
    "toxicity": {100, 101},
    "language_id": {110, 111, 112},
    "near_duplicates": {120, 121},
    "decontamination": {130},
    "byte_bpe": set(),
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    """Write clean documents in two languages (one very long) plus some for each filter to reject."""
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_words = generate_words(500, 30)
    languages = {doc_id: ("kala", "orbu")[doc_id % 2] for doc_id in CLEAN_DOC_IDS}
    words_by_id = {
        doc_id: generate_words(doc_id, 120 if doc_id else 30_000, language)
        for doc_id, language in languages.items()
    }
    # The toxic phrases are synthetic test data.
    words_by_id[100] = [*generate_words(100, 100), "you stupid idiot, worthless scum"]
    words_by_id[101] = [*generate_words(101, 100), "shut up, pathetic moron, trash"]
    words_by_id |= {
        111: [],
        112: ["12 + 30 = 42"],
        120: words_by_id[2],
        121: [*words_by_id[4][:-1], "kala"],
    }
    words_by_id[130] = generate_words(130, 100) + benchmark_words
    texts = {doc_id: " ".join(words) for doc_id, words in words_by_id.items()} | {
        110: None
    }
    tables = {
        "documents": {
            "doc_id": list(texts),
            "text": list(texts.values()),
            "lang": [languages.get(doc_id) for doc_id in texts],
        },
        "labels": {"doc_id": [100, 101, *range(30)], "toxic": [1, 1, None, *[0] * 29]},
        "benchmark": {"item_id": [1], "text": [" ".join(benchmark_words)]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_drops_targeted_documents_and_preserves_the_rest(
    spark, corpus_dir, name, stage
):
    docs_df = jobs.read_corpus_table(spark, corpus_dir, "documents")
    null_id_df = create_small_dataframe(
        spark, [(None, " ".join(generate_words(7000, 50)), None)], docs_df.schema
    )
    docs_df = with_conflicting_columns(
        docs_df.union(null_id_df).union(docs_df.filter("doc_id = 7"))
    )
    expected = [
        row
        for row in collect_rows(docs_df)
        if row[0] not in REJECTED_IDS_BY_STAGE[name]
    ]
    result_df = stage(spark, docs_df, corpus_dir)
    if name == "byte_bpe":
        checks_df = result_df.selectExpr(
            "doc_id", "n_tokens = size(token_ids)", "round_trips"
        )
        assert_same_rows(checks_df, [(row[0], True, True) for row in expected])
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert_same_rows(
            result_df, set(expected) if name == "near_duplicates" else expected
        )
    assert stage(spark, docs_df.limit(0), corpus_dir).isEmpty()


def test_language_filter_without_labels_drops_only_texts_without_letters(
    spark, corpus_dir
):
    docs_df = create_small_dataframe(
        spark, [("é", None), ("1", None), (None, None)], "text string, lang string"
    )
    assert collect_rows(
        corpus_pipeline.keep_known_languages(spark, docs_df, corpus_dir)
    ) == [("é", None)]


def test_full_pipeline_outputs_only_tokenized_clean_documents(spark, corpus_dir):
    result_df = corpus_pipeline.run(spark, corpus_dir)
    assert_same_rows(
        result_df.select("doc_id", "round_trips"),
        [(doc_id, True) for doc_id in CLEAN_DOC_IDS],
    )


def test_workspace_uses_checkpoint_dir_and_deletes_only_its_own_tables(spark):
    workspace = Workspace(spark)
    other_workspace = Workspace(spark)
    tables = [
        ws.store(spark.range(1, numPartitions=1))
        for ws in (workspace, workspace, other_workspace)
    ]
    paths = [
        Path(files.absolute_path(spark, table.inputFiles()[0])) for table in tables
    ]
    workspace.keep_only(tables[0])
    assert [path.exists() for path in paths] == [True, False, True]
    assert paths[0].is_relative_to(
        files.absolute_path(spark, get_checkpoint_dir(spark))
    )
