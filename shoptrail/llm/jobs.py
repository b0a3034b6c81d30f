"""Jobs that run the corpus operators on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Jobs that
train a model exclude one fold of the documents from training and flag it as ``held_out``, so that
it can be used for unbiased evaluation.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from shoptrail.llm.byte_bpe import ByteBpe, decode_tokens, encode_texts
from shoptrail.llm.decontamination import find_benchmark_passages
from shoptrail.llm.html_text import extract_main_text
from shoptrail.llm.language_id import fit_language_filters, identify_languages
from shoptrail.llm.language_model import fit_language_model, score_texts
from shoptrail.llm.near_duplicates import near_duplicate_groups
from shoptrail.llm.neighbours import nearest_neighbours
from shoptrail.llm.token_counts import PieceCounter, count_tokens, read_piece_scores
from shoptrail.llm.toxicity import fit_toxicity, score_toxicity
from shoptrail.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    judge_urls,
    label_by_keywords,
)

__all__ = [
    "document_toxicity",
    "document_languages",
    "token_digests",
    "benchmark_overlap",
    "duplicate_groups",
    "url_verdicts",
    "embedding_neighbours",
    "page_texts",
    "document_likelihoods",
    "document_token_counts",
]

BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_BPE_FILE = "piece_bpe_32k.model"

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, num_folds: int) -> Column:
    """Flag rows that the CRC-32 of ``doc_id`` assigns to ``fold``. Null IDs belong to no fold."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a toxicity model on four of five folds; add ``held_out``, ``score`` and ``predicted``."""
    is_held_out = in_fold(0, 5)
    model = fit_toxicity(docs.filter(~is_held_out), labels.filter(~is_held_out))
    return score_toxicity(docs, model).withColumn("held_out", is_held_out)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is toxic."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return with_toxicity(docs, labels).select(
        "doc_id", "held_out", "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and match score, training on three of four folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    predictions = identify_languages(
        docs, fit_language_filters(docs.filter(~is_held_out))
    )
    return predictions.select("doc_id", is_held_out, "lang_pred", "score")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning checksums for comparison with other tokenizers."""
    tokenizer = ByteBpe.from_file(resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    encoded = encode_texts(
        read_corpus_table(spark, data_dir, "documents"), tokenizer, packed=True
    )
    return decode_tokens(encoded, tokenizer).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarise the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with four-word shingle Jaccard >= 0.8."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, shingle_words=4, threshold=0.8)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its path template."""
    verdicts = judge_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES, label_by_keywords()
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of every 20th embedding, excluding itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 7)
    scored = score_texts(docs, fit_language_model(docs.filter(~is_held_out)))
    count_cols = "n_tokens", "n_known", "train_tokens"
    return scored.select(
        "doc_id", is_held_out, *count_cols, "base_score", "score", "perplexity"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those over a 4,096-token context window."""
    counter = PieceCounter(
        read_piece_scores(resolve_tokenizer_path(PIECE_BPE_FILE, tokenizer_dir))
    )
    token_counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), counter, limit=4096
    )
    return token_counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")
