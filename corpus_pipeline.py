"""Pipeline that cleans raw documents and tokenizes them into a training corpus.

Each stage reads the previous stage's output and fits any model it needs on those documents. Its
result is materialized as Parquet in the shared directory before the next stage starts.

All stages process texts without truncation, treat duplicate rows consistently, and return empty
output for empty input. All but the last pass extra columns through unchanged, regardless of name.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from shoptrail.llm import jobs
from shoptrail.llm.batches import sanitize_text
from shoptrail.llm.byte_bpe import ByteBpe, encode_texts
from shoptrail.llm.decontamination import find_benchmark_passages
from shoptrail.llm.language_id import fit_language_filters, identify_languages
from shoptrail.llm.near_duplicates import drop_near_duplicates
from shoptrail.llm.workspace import Workspace
from shoptrail.session import session_builder

# Minimum fraction of a text's n-grams that must match a known language.
MIN_LANGUAGE_SCORE = 0.5


def _filter_preserving_schema(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``filter_fn`` and restore the input schema, discarding any columns it added."""
    input_cols = [name for name in ("doc_id", "text", "lang") if name in docs.columns]
    quoted_cols = {name: f"`{name.replace('`', '``')}`" for name in docs.columns}
    passthrough = struct(
        *(quoted_cols[name] for name in docs.columns if name not in input_cols)
    )
    filtered_df = filter_fn(docs.select(*input_cols, passthrough.alias("others")))
    return filtered_df.select(*input_cols, "others.*").select(*quoted_cols.values())


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null text is treated as empty."""
    labels = jobs.read_corpus_table(spark, sf_dir, "labels")
    is_clean = col("predicted") == 0
    return _filter_preserving_schema(
        docs, lambda df: jobs.with_toxicity(df, labels).filter(is_clean)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus.

    If there are no ``lang`` labels to train on, keep every document that contains a letter.
    """
    filters = fit_language_filters(docs)
    if not filters.languages:
        return docs.filter(sanitize_text("text").rlike(r"\p{L}"))
    is_known = col("score") >= MIN_LANGUAGE_SCORE
    return _filter_preserving_schema(
        docs, lambda df: identify_languages(df, filters).filter(is_known)
    )


def drop_duplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Documents with no words or no id are kept without clustering. Identical rows are kept once.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages cover at least 5% of the words."""
    benchmark = jobs.read_corpus_table(spark, sf_dir, "benchmark")
    return _filter_preserving_schema(
        docs,
        lambda df: find_benchmark_passages(df, benchmark).filter("not contaminated"),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents as ``token_ids`` with a round-trip check. Null text yields no tokens."""
    tokenizer = ByteBpe.from_file(jobs.resolve_tokenizer_path(jobs.BYTE_BPE_FILE))
    return encode_texts(docs.select("doc_id", "text"), tokenizer, verify=True).drop(
        "text"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_duplicate_documents),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table and return the final stage's output."""
    workspace = Workspace(spark)
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = workspace.store(stage(spark, docs, sf_dir))
        workspace.keep_only(docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line and write its result as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus", help="folder of the input tables")
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    with session_builder("corpus pipeline").getOrCreate() as spark:
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
