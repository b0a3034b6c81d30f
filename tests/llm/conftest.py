"""Shared tokenizer fixtures."""

import pytest

from shoptrail.llm import jobs
from shoptrail.llm.byte_bpe import ByteBpe
from shoptrail.llm.token_counts import PieceCounter, read_piece_scores


@pytest.fixture(scope="session")
def byte_bpe():
    """Load the multilingual byte-level BPE tokenizer."""
    return ByteBpe.from_file(jobs.resolve_tokenizer_path(jobs.BYTE_BPE_FILE))


@pytest.fixture(scope="session")
def piece_counter():
    """Create a token counter for the SentencePiece model."""
    return PieceCounter(
        read_piece_scores(jobs.resolve_tokenizer_path(jobs.PIECE_BPE_FILE))
    )
