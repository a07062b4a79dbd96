"""Vectorised byte-pair encoding, using speculative tokenisation and verification.

A token sequence is the encoding of its bytes if and only if every adjacent pair is compatible,
that is, encoding the pair's bytes yields the same two tokens. Greedy longest match proposes the
tokens, all adjacent pairs are verified, and only the words that fail fall back to pairwise merging.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from promptframe.llm.ragged import lengths_to_row_indices, run_start_mask

NEVER = np.iinfo(np.int32).max
GONE = -1
# Each merge round is linear in the word length, so longer words use a priority queue instead.
LONG_WORD = 2_000


class MergeRules:
    """The merge rules of a byte-level BPE vocabulary.

    ``vocab`` holds the bytes of each token by id, and ``merges`` the pairs in rank order.
    """

    def __init__(
        self, vocab: Sequence[bytes], merges: Sequence[tuple[bytes, bytes]]
    ) -> None:
        ids = {token_bytes: token for token, token_bytes in enumerate(vocab)}
        self.byte_tokens = np.array([ids[bytes([byte])] for byte in range(256)])
        triples = [(ids[left], ids[right], ids[left + right]) for left, right in merges]
        self.lefts, self.rights, self.results = (
            np.array(triples, np.int64).reshape(-1, 3).T
        )
        self.pairs = pd.Index(self.lefts << 32 | self.rights)
        ranks = np.arange(len(merges))
        self.born = np.full(len(vocab), -1)
        self.born[self.results] = ranks
        max_input_ranks = np.maximum(self.born[self.lefts], self.born[self.rights])
        if (self.born[self.results] != ranks).any() or (max_input_ranks >= ranks).any():
            raise ValueError(
                "Each token must come from one merge, of tokens that came earlier"
            )
        self._build_trie(vocab)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty words between ``offsets``. Returns tokens and per-word counts."""
        tokens, word = self.propose(data, offsets)
        pair_idx = np.flatnonzero(word[1:] == word[:-1])
        failed = np.zeros(len(offsets) - 1, bool)
        failed[
            word[pair_idx[~self.compatible(tokens[pair_idx], tokens[pair_idx + 1])]]
        ] = True
        byte_to_word = lengths_to_row_indices(np.diff(offsets))
        is_long = np.diff(offsets) > LONG_WORD
        verified = ~failed[word]
        fallback = (failed & ~is_long)[byte_to_word]
        parts = [
            (tokens[verified], word[verified]),
            self.merge(data[fallback], byte_to_word[fallback]),
        ]
        for word_idx in np.flatnonzero(failed & is_long):
            word_tokens = self._merge_long_word(
                data[offsets[word_idx] : offsets[word_idx + 1]]
            )
            parts.append((word_tokens, np.full(len(word_tokens), word_idx)))
        tokens, word = map(np.concatenate, zip(*parts, strict=True))
        return tokens[np.argsort(word, kind="stable")], np.bincount(
            word, minlength=len(failed)
        )

    def propose(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenise each word by greedy longest match. Returns the tokens and their word indices."""
        longest, lengths = self._longest_matches(data, offsets)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[offsets] = True
        # Pointer jumping doubles the stride, so even a million-byte word takes only twenty steps.
        starts = offsets
        jump = np.append(np.arange(len(data)) + lengths, len(data))
        while not is_start[reached := jump[starts]].all():
            is_start[reached] = True
            starts = np.flatnonzero(is_start)
            jump = jump[jump]
        return (
            longest[starts[:-1]],
            np.searchsorted(offsets, starts[:-1], side="right") - 1,
        )

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the token pairs whose shared boundary no merge would have crossed.

        The merges that produced both tokens are undone in reverse order. At each stage, the pair at
        the boundary must not rank before the merge that ended that stage. Ties merge leftmost first.
        """
        is_compatible, pair_idx = np.ones(len(left), bool), np.arange(len(left))
        rank_limit = np.full(len(left), NEVER)
        while len(pair_idx):
            crossed = self._ranks(left, right) < rank_limit
            is_compatible[pair_idx[crossed]] = False
            last_rank = np.maximum(self.born[left], self.born[right])
            active = ~crossed & (last_rank >= 0)
            pair_idx, left, right, last_rank = (
                values[active] for values in (pair_idx, left, right, last_rank)
            )
            undo_right = self.born[right] == last_rank
            left = np.where(undo_right, left, self.rights[last_rank])
            right = np.where(undo_right, self.lefts[last_rank], right)
            rank_limit = last_rank + undo_right
        return is_compatible

    def merge(
        self, data: np.ndarray, word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run exact BPE: each round merges all occurrences of each word's lowest-ranked pair.

        ``word`` holds the word index of each byte. Returns the tokens and their word indices. Words
        may appear in any order, but each one is contiguous.
        """
        tokens = self.byte_tokens[data]
        finished = [(tokens[:0], word[:0])]
        while len(tokens):
            is_start = run_start_mask(word)
            ranks = np.where(
                np.roll(is_start, -1), NEVER, self._ranks(tokens, np.roll(tokens, -1))
            )
            min_rank = np.minimum.reduceat(ranks, np.flatnonzero(is_start))[
                np.cumsum(is_start) - 1
            ]
            active = min_rank != NEVER
            finished.append((tokens[~active], word[~active]))
            merge_idx = np.flatnonzero((ranks == min_rank) & active)
            # Pairs overlap in a run of identical tokens, so only every other pair is merged.
            run_start = np.maximum.accumulate(
                merge_idx * run_start_mask(merge_idx - np.arange(len(merge_idx)))
            )
            merge_idx = merge_idx[(merge_idx - run_start) % 2 == 0]
            tokens[merge_idx], active[merge_idx + 1] = (
                self.results[ranks[merge_idx]],
                False,
            )
            tokens, word = tokens[active], word[active]
        tokens, word = map(np.concatenate, zip(*finished, strict=True))
        return tokens, word

    def _merge_long_word(self, data: np.ndarray) -> np.ndarray:
        """Run exact BPE on one word, using a min-heap of its pairs keyed by rank and position."""
        pair_ranks = dict(zip(self.pairs.tolist(), range(len(self.pairs)), strict=True))
        tokens = [*self.byte_tokens[data].tolist(), GONE]
        results = self.results.tolist()
        prev_pos = list(range(-1, len(data)))
        next_pos = list(range(1, len(tokens))) + [len(data)]

        def make_entry(pos: int) -> tuple[int, int]:
            return pair_ranks.get(tokens[pos] << 32 | tokens[next_pos[pos]], NEVER), pos

        heap = sorted(map(make_entry, range(len(data))))
        while (entry := heapq.heappop(heap))[0] != NEVER:
            rank, pos = entry
            if make_entry(pos) == entry:
                tokens[pos], tokens[next_pos[pos]] = results[rank], GONE
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                heapq.heappush(heap, make_entry(prev_pos[pos]))
                heapq.heappush(heap, make_entry(pos))
        return np.array([token for token in tokens if token != GONE])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, NEVER, ranks)

    def _build_trie(self, vocab: Sequence[bytes]) -> None:
        """Build a trie of the tokens that encode to themselves; all others are unreachable."""
        data = np.frombuffer(b"".join(vocab), np.uint8)
        byte_to_word = lengths_to_row_indices(
            np.array([len(token_bytes) for token_bytes in vocab])
        )
        tokens, word = self.merge(data, byte_to_word)
        edges: dict[int, int] = {}
        node_to_token: dict[int, int] = {}
        for token in tokens[tokens == word].tolist():
            node = 0
            for byte in vocab[token]:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            node_to_token[node] = token
        self.trie_edges = pd.Index(list(edges))
        self.trie_tokens = np.array(
            [node_to_token.get(node, -1) for node in range(len(edges) + 1)]
        )

    def _longest_matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the longest token starting at each byte, within its word, and its length."""
        longest = self.byte_tokens[data]
        lengths = np.ones(len(data), np.int64)
        start = np.arange(len(data))
        end = np.repeat(offsets[1:], np.diff(offsets))
        node, depth = np.zeros(len(data), np.int64), 0
        while len(start):
            node = self.trie_edges.get_indexer(node << 8 | data[start + depth]) + 1
            token, depth = self.trie_tokens[node], depth + 1
            matched = np.flatnonzero(token >= 0)
            longest[start[matched]], lengths[start[matched]] = token[matched], depth
            active = np.flatnonzero((node > 0) & (start + depth < end))
            start = start[active]
            end = end[active]
            node = node[active]
        return longest, lengths
