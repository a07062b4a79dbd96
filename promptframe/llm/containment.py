"""An exact set-containment join between many blocks and a bounded list of templates.

Uses the filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008). They are exact under any token ordering, and most selective with the rarest token first.
"""

from collections.abc import Sequence

import numpy as np

from promptframe.llm.ragged import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    sorted_unique,
)


class TemplateIndex:
    """An inverted index over template prefixes. Each template is a set of token ranks."""

    def __init__(
        self, templates: Sequence[np.ndarray], vocab_size: int, threshold: float
    ) -> None:
        token_sets = [sorted_unique(template) for template in templates]
        if not 0 < threshold <= 1 or not token_sets or not all(map(len, token_sets)):
            raise ValueError(
                "The join needs templates with words and a threshold in (0, 1]"
            )
        self.tokens = vocab_size
        self.members = np.concatenate(token_sets)
        self.sizes = np.array([len(token_set) for token_set in token_sets])
        self.starts = lengths_to_offsets(self.sizes)
        self.needed = np.ceil(np.round(threshold * self.sizes, 9)).astype(np.int64)
        # A block missing this many of a template's rarest tokens cannot meet the threshold.
        prefix_sizes = self.sizes - self.needed + 1
        prefix_idx = concat_ranges(self.starts[:-1], prefix_sizes)
        token_order = np.argsort(self.members[prefix_idx], kind="stable")
        self.posted_template = lengths_to_row_indices(prefix_sizes)[token_order]
        self.posted_rest = (
            self.starts[self.posted_template + 1] - prefix_idx[token_order]
        )
        self.postings = lengths_to_offsets(
            np.bincount(self.members[prefix_idx], minlength=vocab_size)
        )

    def join(self, block_ids: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return sorted ``(block, template, overlap)`` for all pairs that meet the threshold.

        The arguments hold each token's block id and rank, in any order and with duplicates allowed.
        """
        keys = sorted_unique(block_ids * self.tokens + ranks)
        block, template = self._candidates(*np.divmod(keys, self.tokens))
        sizes = self.sizes[template]
        pair_idx = lengths_to_row_indices(sizes)
        probe_keys = (
            block[pair_idx] * self.tokens
            + self.members[concat_ranges(self.starts[template], sizes)]
        )
        is_present = (
            keys.take(np.searchsorted(keys, probe_keys), mode="clip") == probe_keys
        )
        overlap = np.bincount(pair_idx[is_present], minlength=len(block))
        is_match = overlap >= self.needed[template]
        return block[is_match], template[is_match], overlap[is_match]

    def _candidates(
        self, block_ids: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        block_sizes = np.bincount(block_ids)
        # Prefix filter: only tokens in a template's prefix generate candidate pairs.
        hit_counts = self.postings[ranks + 1] - self.postings[ranks]
        token_idx = lengths_to_row_indices(hit_counts)
        posting_idx = concat_ranges(self.postings[ranks], hit_counts)
        block = block_ids[token_idx]
        template = self.posted_template[posting_idx]
        length_mask = block_sizes[block] >= self.needed[template]
        # Positional filter: both sets need enough tokens remaining, starting at the shared one.
        block_remaining = lengths_to_offsets(block_sizes)[block + 1] - token_idx
        position_mask = (
            np.minimum(block_remaining, self.posted_rest[posting_idx])
            >= self.needed[template]
        )
        pair_keys = (block * len(self.sizes) + template)[length_mask & position_mask]
        return np.divmod(sorted_unique(pair_keys), len(self.sizes))
