"""Vectorised word splitting for batches of texts, without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.arrays import to_binary_array, to_byte_buffers, hash_spans

# Sets of ASCII characters that separate words. All other characters are part of a word.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
NOT_ALPHABETIC = bytes(byte for byte in range(128) if not chr(byte).isalpha())


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as spans of one concatenated byte buffer.

    Text ``i`` begins at byte ``text_starts[i]`` and has the words ``offsets[i]:offsets[i + 1]``.
    """

    data: np.ndarray
    edges: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The start byte offset of each word."""
        return self.edges[0::2]

    @property
    def ends(self) -> np.ndarray:
        """The exclusive end byte offset of each word."""
        return self.edges[1::2]

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        words_and_separators = to_binary_array(
            self.data, np.append(self.edges, len(self.data))
        )
        return words_and_separators.take(np.arange(0, len(self.edges), 2))


def pad_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add ``prefix`` and ``suffix`` to each text, treating nulls as empty strings."""
    dtype = pa.large_string()
    prefix, suffix, separator = (
        pa.scalar(text, dtype) for text in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(
        prefix, texts.cast(dtype).fill_null(""), suffix, separator
    )


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Lowercase ASCII letters and split on ``separators``, which must include the space."""
    data, text_starts = to_byte_buffers(pc.ascii_lower(pad_texts(texts, "", " ")))
    lookup_table = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(data.tobytes().translate(lookup_table), bool)
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    return Words(data, edges, text_starts, np.searchsorted(edges, text_starts) // 2)


def split_letter_words(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of letters and combining marks in any script."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM]", " ")
    return split_words(pc.utf8_lower(cleaned), NOT_ALPHABETIC)


def split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that follows a visible ASCII character, keeping all bytes.

    Returns the parts as strings, and the offsets of each text's parts.
    """
    data, text_starts = to_byte_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] <= ord("~"))
    )
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.large_string()), np.searchsorted(
        boundaries, text_starts
    )
