"""Bag-of-words embedders that run locally, without a model service.

The hashing trick follows Weinberger et al., "Feature Hashing for Large Scale Multitask
Learning" (2009).
"""

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

DEFAULT_DIMENSION = 768

_WORD = re.compile(rb"[a-z0-9]+")


@dataclass(frozen=True)
class WordCountEmbedder:
    """Embeds word counts using MD5 feature hashing. Compare the vectors by cosine similarity."""

    dimension: int = DEFAULT_DIMENSION

    @property
    def name(self) -> str:
        return f"word-counts-{self.dimension}"

    async def embed(self, texts: list[str]) -> list[np.ndarray | None]:
        return [self.vector(text) for text in texts]

    def place(self, word: bytes) -> tuple[int, float]:
        """Return a word's feature index and its weight per occurrence."""
        digest = hashlib.md5(word, usedforsecurity=False).hexdigest()
        return int(digest[:15], 16) % self.dimension, 1.0

    def vector(self, text: str) -> np.ndarray | None:
        """Return the embedding of one text, or None if it contains no words."""
        # bytes.lower() only affects ASCII, so non-ASCII letters never become word characters.
        counts = Counter(_WORD.findall(text.encode().lower()))
        if not counts:
            return None
        vector = np.zeros(self.dimension, np.float32)
        for word, count in counts.items():
            index, weight = self.place(word)
            vector[index] += count * weight
        return vector


@dataclass(frozen=True, kw_only=True)
class WeightedWordEmbedder(WordCountEmbedder):
    """Embeds word counts using the feature index and weight learned for each hash bucket.

    A word unseen in training cannot match any description, so it gets the minimum weight.
    See :mod:`promptframe.plans.embedder_training` to fit, save and load this embedder.
    """

    buckets: int
    learned: Mapping[int, tuple[int, float]]

    @property
    def name(self) -> str:
        state = repr((self.buckets, sorted(self.learned.items()))).encode()
        return (
            f"weighted-words-{self.dimension}-{hashlib.sha256(state).hexdigest()[:12]}"
        )

    def place(self, word: bytes) -> tuple[int, float]:
        return self.learned.get(zlib.crc32(word) % self.buckets) or super().place(word)
