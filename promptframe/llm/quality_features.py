"""Feature extraction for text quality scoring. Features depend only on the text itself."""

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from promptframe.llm.ragged import lengths_to_row_indices, sorted_unique
from promptframe.llm.words import WHITE_SPACE, Words

WORD_BUCKETS = 1024
MAX_WORD_LENGTH = 24
# Word histograms are noisier than byte histograms. Scaling them down regularises them more strongly.
WORD_SCALE = 0.25
# Each word-count threshold adds an indicator feature, so a model can learn its own minimum length.
SHORT_TEXT_THRESHOLDS = np.array([1, 3, 5, 10, 20, 50, 100])
REPEAT_NGRAM_SIZES = (1, 2, 4, 8)
NGRAM_HASH_BITS = 48
N_FEATURES = (
    256
    + WORD_BUCKETS
    + MAX_WORD_LENGTH
    + len(SHORT_TEXT_THRESHOLDS)
    + len(REPEAT_NGRAM_SIZES)
)


def extract_quality_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, with values in [0, 1], computed from the full text.

    The features are histograms of bytes, hashed words and word lengths, short-text indicators and
    repeated n-gram fractions.
    """
    words = Words.split(texts, WHITE_SPACE)
    word_ids, vocabulary = words.numbered()
    distinct_words = vocabulary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh64_intdigest, distinct_words), np.uint64).view(
        np.int64
    )[word_ids]
    text_sizes = np.diff(words.text_starts, append=len(words.original))
    word_lengths = np.minimum(words.ends - words.starts, MAX_WORD_LENGTH) - 1
    return np.hstack(
        [
            _sqrt_histograms(words.original, text_sizes, 256),
            WORD_SCALE
            * _sqrt_histograms(hashes % WORD_BUCKETS, words.counts, WORD_BUCKETS),
            WORD_SCALE * _sqrt_histograms(word_lengths, words.counts, MAX_WORD_LENGTH),
            words.counts[:, None] < SHORT_TEXT_THRESHOLDS,
            _repeated_ngram_fractions(hashes, words.counts),
        ]
    )


def _sqrt_histograms(values: np.ndarray, counts: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the square root of each text's normalised histogram (unit L2 norm unless empty)."""
    histograms = np.bincount(
        lengths_to_row_indices(counts) * n_bins + values, minlength=len(counts) * n_bins
    )
    return np.sqrt(histograms.reshape(-1, n_bins) / np.maximum(counts, 1)[:, None])


def _repeated_ngram_fractions(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's n-grams that repeat an earlier one, per n-gram size."""
    text_ids = lengths_to_row_indices(counts)
    fractions = []
    remaining = np.cumsum(counts)[text_ids] - np.arange(len(text_ids))
    for ngram_size in REPEAT_NGRAM_SIZES:
        ngram_text_ids = (
            sorted_unique(
                text_ids << NGRAM_HASH_BITS | hashes & (1 << NGRAM_HASH_BITS) - 1
            )
            >> NGRAM_HASH_BITS
        )
        n_repeats = counts - np.diff(
            np.searchsorted(ngram_text_ids, np.arange(len(counts) + 1))
        )
        fractions.append(n_repeats / np.maximum(counts, 1))
        # Combine the hashes of two adjacent n-grams into the hash of an n-gram twice as long.
        hashes = hashes * (0x9E3779B1 + 2 * ngram_size) + np.roll(
            hashes, -ngram_size
        ) * (remaining > ngram_size)
    return np.stack(fractions, axis=1)
