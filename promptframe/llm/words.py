"""Vectorized word tokenization that avoids creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from promptframe.llm.ragged import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_row_indices,
)

SPACE = ord(" ")

# The two sets of word separators. Non-ASCII characters are always part of a word.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order, with ASCII letters lowercased."""

    original: np.ndarray
    """Concatenated UTF-8 bytes of all texts, with a space after each text."""
    folded: np.ndarray
    """``original`` lowercased, with every separator replaced by a space."""
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray
    """Index of each text's first word, followed by the total word count."""

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Split ``texts`` on runs of ``separators``. Null texts are treated as empty."""
        non_null_texts = texts.cast(pa.binary()).fill_null(b"")
        original, text_offsets = flatten_to_bytes(
            pc.binary_join_element_wise(non_null_texts, b"", b" ")
        )
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        folded = np.frombuffer(
            original.tobytes().translate(translation_table), np.uint8
        )
        boundaries = np.flatnonzero(np.diff(folded != SPACE, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            original,
            folded,
            starts,
            ends,
            text_offsets[:-1],
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return lengths_to_row_indices(self.counts)

    def strings(self, spaced: bool = False) -> pa.LargeBinaryArray:
        """Return the words as byte strings, each with a trailing space if ``spaced``."""
        boundaries = np.concatenate(
            [[0], np.stack([self.starts, self.ends + spaced], 1).ravel()]
        )
        return to_binary_array(self.folded, boundaries).take(
            np.arange(1, len(boundaries), 2)
        )

    def numbered(self) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Dictionary-encode the words and return their indices and the vocabulary."""
        encoded = self.strings().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def lookup_word_indices(
    vocabulary: pa.Array, words: pa.Array, default: int = -1
) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or ``default`` if it is not found."""
    return pc.index_in(words, vocabulary).fill_null(default).to_numpy()
