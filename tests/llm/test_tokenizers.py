"""Tests for byte-level BPE and token counts, checked against tiktoken and SentencePiece."""

import base64
import hashlib
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import jobs
from shoptrail.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_tokens,
    encode_texts,
    merge_by_heap,
)
from shoptrail.llm.perfect_hash import PerfectHash
from shoptrail.llm.token_counts import MAX_VECTORIZED_LENGTH, count_tokens
from shoptrail.session import create_small_dataframe
from tests.builders import read_table_rows
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.texts import ODD_TEXTS, make_documents_df

EDGE_CASE_TEXTS = st.text(
    st.sampled_from(list("aeinst' \n\t1.é▁語\xa0\u3000\x1f")), max_size=40
)
TEXT_BATCHES = st.lists(st.one_of(EDGE_CASE_TEXTS, st.text(max_size=20)), max_size=8)
HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def encode():
    """Return the reference tiktoken encode function, which treats special tokens as plain text."""
    lines = map(
        bytes.split,
        jobs.resolve_tokenizer_path(jobs.BYTE_BPE_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def pieces():
    """Return the reference SentencePiece encode function."""
    path = jobs.resolve_tokenizer_path(jobs.PIECE_BPE_FILE)
    return sentencepiece.SentencePieceProcessor(model_file=str(path)).encode


@pytest.mark.parametrize("size", [1, 2, 3, 5000])
def test_perfect_hash_is_minimal_and_detects_unknown_keys(size):
    keys = np.random.default_rng(size).permutation(2 * size).astype(np.uint64)
    table = PerfectHash(keys[:size])
    assert sorted(table.slots(keys[:size])) == list(range(size))
    assert table.find(keys).tolist() == [*range(size), *[-1] * size]


@HYPOTHESIS_SETTINGS
@given(texts=TEXT_BATCHES)
def test_encoding_matches_tiktoken_and_round_trips(byte_bpe, encode, texts):
    ids, offsets = byte_bpe.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets)[1:-1]] == list(
        map(encode, texts)
    )
    assert byte_bpe.decode(ids, offsets).to_pylist() == [
        text.encode() for text in texts
    ]


def test_unicode_character_classes_match_tiktoken(byte_bpe, encode):
    code_points = [*range(0x3100), *range(0x3100, sys.maxunicode, 23)]
    assigned_chars = [
        chr(n)
        for n in code_points
        if unicodedata.category(chr(n)) not in ("Cn", "Cs", "Co")
    ]
    text = "".join(f" {character}'s" for character in assigned_chars)
    assert byte_bpe.encode(pa.array([text]))[0].tolist() == encode(text)


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_texts_round_trip(spark, byte_bpe, encode, packed):
    encoded_df = encode_texts(
        make_documents_df(spark, ODD_TEXTS), byte_bpe, packed=packed
    )
    for _, text, ids, n_tokens, decoded in collect_rows(
        decode_tokens(encoded_df, byte_bpe)
    ):
        expected = encode(text or "")
        assert list(np.frombuffer(ids, "<u4") if packed else ids) == expected
        assert (n_tokens, decoded) == (len(expected), (text or "").encode())


def test_decode_returns_empty_bytes_for_null_ids_and_rejects_unknown_ids(
    spark, byte_bpe
):
    no_tokens_df = create_small_dataframe(
        spark, [(None,), ([],)], "token_ids array<int>"
    )
    assert (
        collect_rows(decode_tokens(no_tokens_df, byte_bpe).select("decoded"))
        == [(b"",)] * 2
    )
    for unknown_id in (-1, 10**6):
        with pytest.raises(ValueError, match="not in the vocabulary"):
            byte_bpe.decode(np.array([unknown_id]), np.array([0, 1]))


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert merge_by_heap("aaa", {"aa": 0}) == ["aa", "a"]
    assert merge_by_heap("abcd", {"ab": 1, "bc": 0, "cd": 2, "bcd": 3}) == ["a", "bcd"]


def test_document_token_digests_match_tiktoken(spark, shop_dir, encode):
    expected = []
    for row in read_table_rows(shop_dir, "documents"):
        ids = np.array(encode(row["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(jobs.token_digests(spark, shop_dir), expected)


@HYPOTHESIS_SETTINGS
@given(texts=TEXT_BATCHES)
def test_token_counts_match_sentencepiece(piece_counter, pieces, texts):
    counts = piece_counter.count(pa.array(texts, pa.string()))
    assert counts.tolist() == [len(pieces(text)) for text in texts]


def test_counts_repeated_characters_with_tied_ranks_at_any_length(
    piece_counter, pieces
):
    lengths = [*range(40), MAX_VECTORIZED_LENGTH - 1, MAX_VECTORIZED_LENGTH]
    texts = [character * length for character in (" ", "=", "語") for length in lengths]
    assert piece_counter.count(pa.array(texts)).tolist() == [
        len(pieces(text)) for text in texts
    ]


def test_edge_case_texts_are_counted_without_truncation(spark, piece_counter, pieces):
    counts_df = count_tokens(
        make_documents_df(spark, ODD_TEXTS), piece_counter, limit=1
    )
    for _, text, *counts in collect_rows(counts_df):
        n_tokens = len(pieces(text or ""))
        assert counts == [len((text or "").encode()), n_tokens, n_tokens > 1]


def test_document_token_counts_match_sentencepiece(spark, shop_dir, pieces):
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            count := len(pieces(row["text"])),
            count > 4096,
        )
        for row in read_table_rows(shop_dir, "documents")
    ]
    assert_same_rows(jobs.document_token_counts(spark, shop_dir), expected)
