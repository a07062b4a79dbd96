"""The arithmetic of a hashed maximum-entropy language model, for use inside tasks.

A word is predicted as a chain of small softmax choices: its class, its class within that, and so
on down to the word (Goodman, "Classes for Fast Maximum Entropy Training", 2001). Each choice adds
up the weights of n-gram and skip features, which are hashed into one table of fixed size (Mikolov
et al., "Strategies for Training Large Scale Neural Network Language Models", 2011).
"""

import heapq
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from promptframe.llm.ragged import lengths_to_offsets, lengths_to_row_indices

CLASS_SIZE = 8
BATCH_TOKENS = 2048
# Contexts are hashed in runs short enough to stay in the processor's cache.
HASH_TOKENS = 8192
MAX_WEIGHT = 7.0
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A slot's step size is 1 / (PRIOR_STIFFNESS + STIFFNESS_PER_VISIT * visits).
PRIOR_PRECISION = 16.0
PRECISION_PER_VISIT = 0.375


@dataclass(frozen=True)
class WordClasses:
    """Nested frequency classes of ``CLASS_SIZE`` members, in which common words lie shallow."""

    log_shares: np.ndarray
    """For each class and member, the logarithm of the member's share of the class."""
    paths: np.ndarray
    """The choices that lead to each symbol, as ``class * CLASS_SIZE + member``."""
    offsets: np.ndarray

    @classmethod
    def by_frequency(cls, masses: np.ndarray) -> "WordClasses":
        """Join the rarest symbols or classes into a class, until one class holds them all."""
        classes = max(1, -(-(len(masses) - 1) // (CLASS_SIZE - 1)))
        leaves = classes * (CLASS_SIZE - 1) + 1
        padded = np.pad(masses, (0, leaves - len(masses))).tolist()
        queue = sorted(zip(padded, range(leaves), strict=True))
        joined = []
        for number in range(leaves, leaves + classes):
            members = [heapq.heappop(queue) for _ in range(CLASS_SIZE)]
            heapq.heappush(queue, (sum(mass for mass, _ in members), number))
            joined += members
        mass, member = np.array(joined).T
        choice = np.full(leaves + classes, -1, np.int32)
        choice[member.astype(np.int64)] = np.arange(len(member))
        steps = [choice[: len(masses)]]
        while steps[-1].max() >= 0:
            steps.append(
                np.where(steps[-1] >= 0, choice[leaves + steps[-1] // CLASS_SIZE], -1)
            )
        paths = np.stack(steps, axis=1)
        mass = mass.reshape(classes, CLASS_SIZE)
        shares = mass / mass.sum(1, keepdims=True)
        log_shares = np.log(shares, out=np.full(mass.shape, -np.inf), where=mass > 0)
        depths = (paths >= 0).sum(1)
        return cls(
            log_shares.astype(np.float32), paths[paths >= 0], lengths_to_offsets(depths)
        )


class SoftmaxDecisions(NamedTuple):
    """The softmax choices that spell out a batch of tokens."""

    token: np.ndarray
    slots: np.ndarray
    odds: np.ndarray
    totals: np.ndarray
    taken: np.ndarray


@dataclass(frozen=True)
class MaxEnt:
    """Hashed weights on top of the classes' shares. With all weights zero it is a unigram model."""

    classes: WordClasses
    features: tuple[tuple[int, ...], ...]
    """For each feature, how far back the words lie that it combines."""
    weights: np.ndarray
    visits: np.ndarray

    @classmethod
    def untrained(cls, masses: np.ndarray, features: tuple, hash_bits: int) -> "MaxEnt":
        weights = np.zeros((1 << hash_bits, CLASS_SIZE), np.float32)
        visits = np.zeros(1 << hash_bits, np.int64)
        return cls(WordClasses.by_frequency(masses), features, weights, visits)

    @property
    def n_symbols(self) -> int:
        return len(self.classes.offsets) - 1

    def working_copy(self) -> "MaxEnt":
        """Return a copy for one task to train, with counters narrow enough to stay in the cache."""
        visits = self.visits.clip(max=1 << 30).astype(np.int32)
        return replace(self, weights=self.weights.copy(), visits=visits)

    def log10_probabilities(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Score every token of some texts, whose ``lengths`` cut ``symbols`` apart."""
        tokens = self._in_context(symbols, lengths)
        scores = np.empty(len(symbols))
        for start in range(0, len(symbols), BATCH_TOKENS):
            run = slice(start, start + BATCH_TOKENS)
            batch = self._choices(tokens[run])
            logs = np.log10(batch.odds.take(batch.taken) / batch.totals)
            scores[run] = np.bincount(batch.token, logs)
        return scores

    def learn(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        """Take one step down the gradient of the log loss per batch of tokens, in place.

        The batches are interleaved, so that each mixes many texts.
        """
        tokens = self._in_context(symbols, lengths)
        batches = -(-len(symbols) // BATCH_TOKENS)
        # Seen as one complex number, two weights take a single scattered addition.
        pairs = self.weights.view(np.complex64).ravel()
        for start in range(batches):
            _, slots, odds, totals, taken = self._choices(tokens[start::batches].copy())
            odds.ravel()[taken] -= totals
            slopes = odds.view(np.complex64).T.copy()
            np.add.at(self.visits, slots.ravel(), self.visits.dtype.type(1))
            steps = (
                -1
                / totals
                / weight_precision(self.visits.take(slots).astype(np.float32))
            )
            for first_pairs, step in zip(slots * len(slopes), steps, strict=True):
                for pair, change in enumerate(slopes * step.astype(np.complex64)):
                    np.add.at(pairs[pair:], first_pairs, change)
        np.clip(self.weights, -MAX_WEIGHT, MAX_WEIGHT, out=self.weights)

    def _choices(self, tokens: np.ndarray) -> SoftmaxDecisions:
        columns = tokens.T.astype(np.int64, order="C")
        symbols, contexts = columns[0], columns[1:]
        first = self.classes.offsets.take(symbols)
        depths = self.classes.offsets.take(symbols + 1) - first
        token = lengths_to_row_indices(depths)
        places = (first - lengths_to_offsets(depths)[:-1]).take(token) + np.arange(
            len(token)
        )
        choices = self.classes.paths.take(places).astype(np.int64)
        within = choices // CLASS_SIZE
        member = choices - within * CLASS_SIZE
        slots = contexts.take(token, axis=1)
        slots += within
        slots &= len(self.visits) - 1
        logits = self.classes.log_shares.take(within, axis=0)
        for feature_slots in slots:
            logits += self.weights.take(feature_slots, axis=0)
        odds = np.exp(logits, out=logits)
        taken = np.arange(0, logits.size, CLASS_SIZE) + member
        return SoftmaxDecisions(
            token, slots, odds, odds @ np.ones(CLASS_SIZE, "f4"), taken
        )

    def _in_context(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a row per token: its symbol, and for each feature a hash of the earlier symbols.

        A token's numbers lie side by side, so that fetching them costs one miss of the cache.
        """
        reach = max(
            (distance for feature in self.features for distance in feature), default=0
        )
        # Zeros before each text stand for the words that it does not have.
        places = np.arange(len(symbols)) + reach * (lengths_to_row_indices(lengths) + 1)
        padded = np.zeros(len(symbols) + reach * len(lengths), np.uint64)
        padded[places] = symbols + 1
        tokens = np.empty((len(symbols), 1 + len(self.features)), np.int32)
        for start in range(0, len(symbols), HASH_TOKENS):
            run = slice(start, start + HASH_TOKENS)
            tokens[run, 0] = symbols[run]
            for column, distances in enumerate(self.features, 1):
                state = np.array([column << 32], np.uint64)
                for distance in distances:
                    state = (
                        state + padded.take(places[run] - distance)
                    ) * HASH_MULTIPLIER
                    state ^= state >> np.uint64(29)
                tokens[run, column] = state * HASH_MULTIPLIER >> np.uint64(34)
        return tokens


def weight_precision(visits: np.ndarray) -> np.ndarray:
    """Return how firmly a slot's weights are settled after so many visits."""
    return PRIOR_PRECISION + PRECISION_PER_VISIT * visits
