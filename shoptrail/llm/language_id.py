"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and
are stored side by side, with one bit per language in each cell. ANDing an n-gram's cells therefore
gives a bitmask of the languages that contain it. Each text is assigned the language with the most
hits, after correcting for that filter's false positive rate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit

from shoptrail.llm import arrays
from shoptrail.llm.batches import flat_map_arrow, sanitize_text, with_arrow_columns
from shoptrail.llm.words import split_letter_words, pad_texts
from shoptrail.session import materialize, create_small_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_MAX_NGRAM_LENGTH = 4
_NUM_PROBES = 3
_CELL_BITS = 21
_SLICE_BYTES = 4 * 2**20


def _hash_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and per-word n-gram counts for each n-gram length.

    Words are padded with a space on each side to mark their boundaries, except for unigrams.
    """
    code_points, offsets = arrays.code_points(pad_texts(words, " ", " "))
    hashes = code_points.astype(np.uint64)
    is_within_word = np.ones(len(code_points), bool)
    yield arrays.mix64(hashes[code_points != ord(" ")]), np.diff(offsets) - 2
    for shift in range(1, _MAX_NGRAM_LENGTH):
        hashes = hashes * arrays.GOLDEN_RATIO_64 + np.roll(code_points, -shift)
        is_within_word[offsets[1:] - shift] = False
        yield arrays.mix64(hashes[is_within_word]), np.diff(offsets) - shift


def _bloom_indices(ngram_hashes: np.ndarray) -> list[np.ndarray]:
    """Derive each n-gram's Bloom filter indices from disjoint bit ranges of its hash."""
    signed_hashes = ngram_hashes.view(np.int64)
    return [
        signed_hashes >> probe * _CELL_BITS & 2**_CELL_BITS - 1
        for probe in range(_NUM_PROBES)
    ]


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    Language ``i`` uses bit ``i % 8`` of every cell in row ``i // 8`` of ``slices``.
    ``languages`` is sorted by training data size in descending order, then by name.
    """

    languages: list[str]
    slices: np.ndarray
    false_positive_rates: np.ndarray

    def coverage(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams contained in each language's filter."""
        words = split_letter_words(texts)
        vocabulary, word_ids = arrays.distinct(words.strings())
        masks, ngram_offsets = [], []
        for ngrams, counts in _hash_ngrams(vocabulary):
            probed_cells = [
                self.slices.take(indices, axis=1) for indices in _bloom_indices(ngrams)
            ]
            masks.append(np.bitwise_and.reduce(probed_cells))
            ngram_offsets.append(arrays.lengths_to_offsets(counts))

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return arrays.segment_sums(word_values[word_ids], words.offsets)

        def count_hits(lang_id: int) -> np.ndarray:
            row, bit = divmod(lang_id, 8)
            prefix_sums = (
                arrays.lengths_to_offsets(mask[row] >> bit & 1) for mask in masks
            )
            return sum_per_text(
                sum(
                    np.diff(sums[offsets])
                    for sums, offsets in zip(prefix_sums, ngram_offsets)
                )
            )

        totals = np.maximum(sum_per_text(sum(map(np.diff, ngram_offsets))), 1)
        hits = np.column_stack(
            [count_hits(lang_id) for lang_id in range(len(self.languages))]
        )
        fp_rates = self.false_positive_rates
        return np.clip((hits / totals[:, None] - fp_rates) / (1 - fp_rates), 0, 1)


def _count_ngrams(texts: pa.Array, languages: pa.Array) -> list:
    """Count n-gram occurrences per language in a batch."""
    lang_names, lang_ids = arrays.distinct(languages)
    parts = []
    for lang_id in range(len(lang_names)):
        vocabulary, word_ids = arrays.distinct(
            split_letter_words(texts.filter(lang_ids == lang_id)).strings()
        )
        word_counts = np.bincount(word_ids)
        for ngrams, ngrams_per_word in _hash_ngrams(vocabulary):
            ngrams, ngram_ids = arrays.distinct(ngrams.view(np.int64))
            counts = np.bincount(
                ngram_ids, np.repeat(word_counts, ngrams_per_word)
            ).astype(np.int64)
            parts.append([np.full(len(ngrams), lang_id), ngrams.to_numpy(), counts])
    lang_ids, ngrams, counts = np.concatenate(parts, axis=1)
    return [lang_names.take(lang_ids), ngrams, counts]


def _build_bloom_filter(members: pa.Table) -> pa.Table:
    bits = np.zeros(2**_CELL_BITS, bool)
    bits[np.concatenate(_bloom_indices(members["gram"].to_numpy()))] = True
    return pa.table(
        {"lang": members["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
    )


def fit_language_filters(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    min_rate: float = 2e-6,
    min_relative_rate: float = 0.2,
) -> LanguageFilters:
    """Build per-language Bloom filters from the n-grams of ``docs`` with a non-null ``lang``.

    An n-gram is added to a language's filter if its frequency in that language is at least
    ``min_rate``, which caps each filter at ``1 / min_rate`` entries for any corpus. The frequency
    must also be at least ``min_relative_rate`` times its maximum across languages, so that
    quotations and mislabelled documents do not pollute a filter with foreign n-grams. Rows are not
    deduplicated. If the input has no rows or no letters, the result contains no languages.
    """
    labelled_docs = docs.select(sanitize_text(text), col(lang).cast("string")).toDF(
        "text", "lang"
    )
    partial_counts = flat_map_arrow(
        labelled_docs.dropna(),
        _count_ngrams,
        "lang string, gram bigint, n bigint",
        _SLICE_BYTES,
    )
    ngram_counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals = ngram_counts.groupBy("lang").agg(F.sum("n").alias("total"))
    totals = totals.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"{lang} has more than {MAX_LANGUAGES} values")
    totals_df = create_small_dataframe(
        docs.sparkSession, totals, "lang string, total bigint"
    )
    rate = col("n") / col("total")
    members = (
        ngram_counts.join(broadcast(totals_df), "lang")
        .filter(rate >= min_rate)
        .withColumn("highest", F.max(rate).over(Window.partitionBy("gram")))
        .filter(rate >= min_relative_rate * col("highest"))
        .select("lang", "gram")
    )
    filters = members.groupBy("lang").applyInArrow(
        _build_bloom_filter, "lang string, bits binary"
    )
    languages = [row.lang for row in totals]
    slices = np.zeros((-(-len(languages) // 8), 2**_CELL_BITS), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for lang_name, packed_bits in filters.collect():
        lang_id = languages.index(lang_name)
        bits = np.unpackbits(np.frombuffer(packed_bits, np.uint8))
        slices[lang_id // 8] |= bits << lang_id % 8
        fill_ratios[lang_id] = bits.mean()
    return LanguageFilters(languages, slices, fill_ratios**_NUM_PROBES)


def identify_languages(
    docs: DataFrame, filters: LanguageFilters, text: str = "text"
) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its full-text n-gram coverage as ``score``.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if ``filters`` has
    no languages. Ties go to the language with more training data. Duplicate rows get identical
    results, and other columns do not affect the prediction. Does not trigger a shuffle.
    """
    if not filters.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})

    def predict_batch(texts: pa.Array) -> list:
        coverage = filters.coverage(texts)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pa.array(filters.languages).take(coverage.argmax(axis=1))
        scores = coverage.max(axis=1)
        return [
            pc.if_else(has_letter, predictions, UNDETERMINED),
            pc.if_else(has_letter, scores, 0.0),
        ]

    output_schema = "lang_pred string, score double"
    return with_arrow_columns(
        docs, [sanitize_text(text)], predict_batch, output_schema, _SLICE_BYTES
    )
