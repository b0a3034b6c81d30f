"""Tests for column-adding operators on duplicate rows, null ids, extra columns and empty input."""

from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from shoptrail.llm import jobs
from shoptrail.llm.byte_bpe import decode_tokens, encode_texts
from shoptrail.llm.decontamination import find_benchmark_passages
from shoptrail.llm.html_text import extract_main_text
from shoptrail.llm.language_id import fit_language_filters, identify_languages
from shoptrail.llm.language_model import fit_language_model, score_texts
from shoptrail.llm.token_counts import count_tokens
from shoptrail.llm.toxicity import fit_toxicity, score_toxicity
from shoptrail.llm.url_filter import judge_urls
from shoptrail.session import create_small_dataframe
from tests.comparison import collect_rows
from tests.llm.texts import make_documents_df, with_conflicting_columns


@pytest.fixture
def operator(request, spark, byte_bpe, piece_counter):
    """Return the requested operator as a callable that takes a DataFrame with a ``text`` column."""
    docs_df = make_documents_df(spark, ["a b"]).withColumns(
        {"lang": lit("kala"), "toxic": lit(0)}
    )
    builders = {
        "toxicity": lambda: partial(
            score_toxicity, model=fit_toxicity(docs_df, docs_df)
        ),
        "language": lambda: partial(
            identify_languages, filters=fit_language_filters(docs_df)
        ),
        "bpe": lambda: lambda df: decode_tokens(encode_texts(df, byte_bpe), byte_bpe),
        "passages": lambda: partial(
            find_benchmark_passages,
            benchmark=docs_df.withColumnRenamed("doc_id", "item_id"),
        ),
        "urls": lambda: partial(judge_urls, rules=jobs.URL_RULES, url="text"),
        "html": lambda: partial(extract_main_text, html="text"),
        "likelihood": lambda: partial(
            score_texts, model=fit_language_model(docs_df, burn_in=0, samples=1)
        ),
        "counts": lambda: partial(count_tokens, counter=piece_counter),
    }
    return builders[request.param]()


@pytest.mark.parametrize(
    "operator",
    ["toxicity", "language", "bpe", "passages", "urls", "html", "likelihood", "counts"],
    indirect=True,
)
def test_preserves_all_rows_and_passthrough_columns(spark, operator):
    # Synthetic rows, including a byte that is deliberately invalid UTF-8.
    rows = [(1, b"a b"), (1, b"a b"), (None, b"a b"), (2, None), (3, b"x://\xff/")]
    df = create_small_dataframe(spark, rows, "doc_id bigint, text binary")
    df = with_conflicting_columns(df.withColumn("text", col("text").cast("string")))
    result_df = operator(df)
    empty_result_df = operator(df.limit(0))
    assert empty_result_df.isEmpty() and empty_result_df.dtypes == result_df.dtypes
    column_names = [name.lower() for name in result_df.columns]
    assert len(set(column_names)) == len(column_names) and set(column_names) >= {
        name.lower() for name in df.columns
    }

    table = result_df.drop("text").toArrow().sort_by("doc_id")
    assert table["doc_id"].to_pylist() == [1, 1, 2, 3, None]
    first_row, duplicate_row, _, _, null_id_row = collect_rows(
        table.drop_columns("doc_id")
    )
    assert first_row == duplicate_row == null_id_row
    for name in (
        "_fields",
        "_key",
        "_shape",
        "_leaf",
        "doc",
        "key",
        "label",
        "a.b",
        "`c`",
    ):
        assert set(table[name].to_pylist()) == {"mine"}
