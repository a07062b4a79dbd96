"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001).

The score of a labelling is the sum of the feature weights of the items labelled 1, plus one
transition weight per adjacent pair, which depends on both labels and on the edge type between them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np

from promptframe.llm.optimize import minimize
from promptframe.llm.ragged import lengths_to_offsets, lengths_to_row_indices


class LabelledSequence(NamedTuple):
    """A labelled sequence. ``edges`` holds the type of each item's incoming edge."""

    features: Sequence[Sequence[str]]
    edges: Sequence[int]
    labels: Sequence[bool]


@dataclass(frozen=True)
class ChainModel:
    """Feature weights, and transition weights indexed by edge type, previous and current label."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    @classmethod
    def fit(
        cls, sequences: Sequence[LabelledSequence], edge_kinds: int, penalty: float
    ) -> "ChainModel":
        """Fit the model to non-empty sequences by penalised maximum likelihood."""
        objective = _NegativeLogLikelihood(sequences, edge_kinds)
        num_params = len(objective.names) + 4 * edge_kinds
        weights, transitions = objective.split(
            minimize(objective, num_params, penalty, 1e-3)
        )
        return cls(
            dict(zip(objective.names, weights.tolist(), strict=True)),
            transitions.tolist(),
        )

    def decode(
        self, features: Sequence[Sequence[str]], edges: Sequence[int]
    ) -> list[bool]:
        """Return the most likely labels using the Viterbi algorithm. Ties resolve to label 0."""
        score_0, score_1, backpointers = 0.0, 0.0, []
        for names, edge in zip(features, edges, strict=True):
            from_0, from_1 = (
                self.transitions[edge] if backpointers else ((0, 0), (0, 0))
            )
            path_scores = [
                (score_0 + from_0[label], score_1 + from_1[label]) for label in (0, 1)
            ]
            backpointers.append([via_1 > via_0 for via_0, via_1 in path_scores])
            score_0, score_1 = max(path_scores[0]), max(path_scores[1]) + sum(
                self.weights.get(n, 0.0) for n in names
            )
        labels, label = [], score_1 > score_0
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return labels[::-1]


class _NegativeLogLikelihood:
    """The mean negative log-likelihood and its gradient, by forward-backward over all sequences."""

    def __init__(self, sequences: Sequence[LabelledSequence], edge_kinds: int) -> None:
        features, edges, labels = (
            list(chain(*parts)) for parts in zip(*sequences, strict=True)
        )
        self.names = sorted(set(chain(*features)))
        feature_ids = {name: idx for idx, name in enumerate(self.names)}
        self.feature = np.array([feature_ids[name] for name in chain(*features)], int)
        self.item = lengths_to_row_indices(np.array([len(names) for names in features]))
        self.edges = np.array(edges)
        self.edge_kinds = edge_kinds
        self.labels = np.array(labels, int)
        lengths = np.array([len(sequence.labels) for sequence in sequences])
        offsets = lengths_to_offsets(lengths)
        self.chain = lengths_to_row_indices(lengths)
        self.last = offsets[1:] - 1
        # Item indices across all sequences, grouped by time step and starting at the second item.
        self.steps = [
            offsets[:-1][lengths > step] + step for step in range(1, lengths.max())
        ]
        self.later = np.setdiff1d(np.arange(len(labels)), offsets)

    def split(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights, transitions = np.split(parameters, [len(self.names)])
        return weights, transitions.reshape(self.edge_kinds, 2, 2)

    def __call__(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = self.split(parameters)
        emissions = np.outer(
            np.bincount(self.item, weights[self.feature], len(self.labels)), [0, 1]
        )
        potentials = transitions[self.edges] + emissions[:, None, :]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for items in self.steps:
            forward[items] = np.logaddexp.reduce(
                forward[items - 1, :, None] + potentials[items], axis=1
            )
        for items in reversed(self.steps):
            backward[items - 1] = np.logaddexp.reduce(
                potentials[items] + backward[items, None], axis=2
            )
        log_z = np.logaddexp.reduce(forward[self.last], axis=1)
        backward -= log_z[self.chain, None]
        non_initial, labels = self.later, self.labels
        observed = (
            self.edges[non_initial],
            labels[non_initial - 1],
            labels[non_initial],
        )
        loss = log_z.sum() - emissions[:, 1] @ labels - transitions[observed].sum()
        residuals = np.exp(forward[:, 1] + backward[:, 1]) - labels
        feature_grad = np.bincount(self.feature, residuals[self.item], len(weights))
        transition_grad = np.zeros_like(transitions)
        expected = np.exp(
            forward[non_initial - 1, :, None]
            + potentials[non_initial]
            + backward[non_initial, None]
        )
        np.add.at(transition_grad, self.edges[non_initial], expected)
        np.add.at(transition_grad, observed, -1)
        return loss / len(log_z), np.append(feature_grad, transition_grad) / len(log_z)
