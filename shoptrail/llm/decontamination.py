"""Benchmark decontamination: find and remove benchmark passages in training texts.

Each task processes its texts one shard at a time, building a word-level FM-index and searching it
for the benchmark's phrases. Matches are located and merged into spans. Words are compared exactly,
not by hash, and the texts are never shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    col,
    concat,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    substr,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from shoptrail.llm import arrays
from shoptrail.llm.batches import sanitize_text, unique_column_name, with_arrow_columns
from shoptrail.llm.fm_index import FmIndex
from shoptrail.llm.words import NOT_ALPHANUMERIC, Words, split_words
from shoptrail.operators.joins import measure_size_bytes
from shoptrail.session import materialize

_SPAN_FIELDS = "first_word", "end_word", "start", "end"
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: int' for name in _SPAN_FIELDS)}>>"
_MATCH_SCHEMA = f"n_words bigint, spans {_SPANS_TYPE}, item_ids array<string>"
_END_OF_TEXT, _FIRST_WORD = 1, 2


@dataclass(frozen=True)
class _Phrases:
    """Phrase ``i`` is ``words[ends[i] - lengths[i]:ends[i]]``, from item ``item_ids[items[i]]``."""

    vocabulary: pa.Array
    words: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, benchmark: pa.Table, window: int) -> "_Phrases":
        item_ids, texts = (column.combine_chunks() for column in benchmark.columns)
        words = split_words(texts, NOT_ALPHANUMERIC)
        lengths = np.minimum(words.counts, window)
        phrase_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        ends = arrays.concat_ranges(words.offsets[:-1] + lengths, phrase_counts)
        item_idx = arrays.offsets_to_segment_ids(
            arrays.lengths_to_offsets(phrase_counts)
        )
        return cls(
            *arrays.distinct(words.strings()),
            ends,
            lengths[item_idx],
            item_idx,
            item_ids,
        )

    def find_in(self, texts: pa.Array) -> list:
        """Search one shard of texts for the phrases and return the ``_MATCH_SCHEMA`` columns."""
        words = split_words(texts, NOT_ALPHANUMERIC)
        vocabulary, codes = arrays.distinct(words.strings())
        index = FmIndex(np.insert(codes + _FIRST_WORD, words.offsets[1:], _END_OF_TEXT))
        symbols = pc.add(pc.index_in(self.vocabulary, vocabulary), _FIRST_WORD)
        symbols = symbols.fill_null(index.absent_symbol).to_numpy()
        rows, counts = index.search(symbols[self.words], self.ends, self.lengths)

        # Deduplicate matches so that a phrase shared by many items is located only once.
        matched = np.flatnonzero(counts)
        results = np.stack([rows, counts, self.lengths])[:, matched]
        (rows, counts, lengths), phrase_to_match = np.unique(
            results, axis=1, return_inverse=True
        )
        positions = index.locate(arrays.concat_ranges(rows, counts))
        match_ids = arrays.offsets_to_segment_ids(arrays.lengths_to_offsets(counts))
        text_ends = words.offsets[1:] + np.arange(len(texts))
        text_idx = np.searchsorted(text_ends, positions)
        first_words = positions - text_idx
        return [
            words.counts,
            _merge_word_ranges(
                words, first_words, first_words + lengths[match_ids], text_idx
            ),
            self._items_by_text(
                len(texts), text_idx, match_ids, self.items[matched], phrase_to_match
            ),
        ]

    def _items_by_text(
        self,
        n_texts: int,
        text_idx: np.ndarray,
        text_match_ids: np.ndarray,
        item_idx: np.ndarray,
        item_match_ids: np.ndarray,
    ) -> pa.Array:
        """Join texts to benchmark items on match id and return the item ids for each text."""
        text_match_ids, text_idx = np.unique(
            np.stack([text_match_ids, text_idx]), axis=1
        )
        item_match_ids, item_idx = np.unique(
            np.stack([item_match_ids, item_idx]), axis=1
        )
        item_idx, offsets = arrays.take_segments(
            item_idx, arrays.run_offsets(item_match_ids), text_match_ids
        )
        text_idx, item_idx = np.unique(
            np.stack([text_idx[arrays.offsets_to_segment_ids(offsets)], item_idx]),
            axis=1,
        )
        offsets = np.searchsorted(text_idx, np.arange(n_texts + 1))
        return pa.LargeListArray.from_arrays(offsets, self.item_ids.take(item_idx))


def _merge_word_ranges(
    words: Words, starts: np.ndarray, ends: np.ndarray, text_idx: np.ndarray
) -> pa.Array:
    """Merge each text's overlapping or adjacent word ranges into spans."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    text_idx = text_idx[order]
    is_new_span = arrays.run_starts(text_idx) | (starts > np.roll(ends, 1))
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    text_idx = text_idx[is_new_span]
    continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)
    byte_offsets = np.stack(
        [words.text_starts[text_idx], words.starts[starts], words.ends[ends - 1]]
    )
    char_base, char_start, char_end = byte_offsets - np.searchsorted(
        continuation_bytes, byte_offsets
    )
    word_base = words.offsets[text_idx]
    fields = [
        starts - word_base,
        ends - word_base,
        char_start - char_base,
        char_end - char_base,
    ]
    offsets = np.searchsorted(text_idx, np.arange(len(words.offsets)))
    return pa.LargeListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, _SPAN_FIELDS)
    )


def _merge_block_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans found in different benchmark blocks."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end_word", greatest(last.end_word, span.end_word))
        extended = extended.withField("end", greatest(last.end, span.end))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        should_merge = span.first_word <= last.end_word
        return when(should_merge, merged).otherwise(array_append(acc, span))

    return aggregate(sort_array(spans), array().cast(_SPANS_TYPE), merge_span)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = 13,
    words_per_hit: int = 20,
    shard_bytes: int = 2 * 2**20,
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Search each text in full for phrases from ``benchmark`` (item_id, text).

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. A
    phrase is an n-gram of ``window`` words from an item, or all words of a shorter item. Adds:

    - ``n_words`` and ``n_hit``: the total and matched word counts;
    - ``spans``: runs of matched words, as zero-based, half-open word and code point ranges;
    - ``item_ids``: the distinct ids of the matched items, as sorted strings;
    - ``contaminated``: whether at least one word, and at least one in ``words_per_hit``, matched.

    Null and empty texts have no words, in either input. An item with a null id still matches but is
    not listed, and duplicate items count once. Duplicate documents get identical results. An empty
    benchmark matches nothing. A benchmark larger than ``block_bytes`` takes multiple passes.
    """
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    items = materialize(items.distinct())
    n_blocks = max(math.ceil(measure_size_bytes(items) / block_bytes), 1)

    def search_block(df: DataFrame, block: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        )
        phrases = _Phrases.of(block_items.toArrow(), window)
        return with_arrow_columns(
            df, [sanitize_text(text)], phrases.find_in, _MATCH_SCHEMA, shard_bytes
        )

    matches_df = search_block(docs, 0)
    prev_col = unique_column_name(docs, "_earlier")
    for block in range(1, n_blocks):
        prev_df = materialize(matches_df).withColumn(
            prev_col, struct("spans", "item_ids")
        )
        merged_cols = {
            "spans": _merge_block_spans(concat("spans", col(prev_col).spans)),
            "item_ids": concat("item_ids", col(prev_col).item_ids),
        }
        matches_df = (
            search_block(prev_df, block).withColumns(merged_cols).drop(prev_col)
        )
    n_hit = aggregate(
        "spans", lit(0), lambda acc, span: acc + span.end_word - span.first_word
    )
    item_ids = sort_array(array_distinct(array_compact("item_ids")))
    is_contaminated = words_per_hit * col("n_hit") >= greatest("n_words", lit(1))
    result_df = matches_df.withColumns(
        {"item_ids": item_ids, "n_hit": n_hit.cast("bigint")}
    )
    return result_df.withColumn("contaminated", is_contaminated)


def remove_spans(text: str = "text", spans: str = "spans") -> Column:
    """Remove the spans found by ``find_benchmark_passages`` from the text, preserving nulls."""
    starts = array_prepend(col(spans).end, 0)
    ends = array_append(col(spans).start, length(text))
    segments = zip_with(
        starts, ends, lambda start, end: substr(text, start + 1, end - start)
    )
    return when(isnotnull(text), array_join(segments, ""))
