"""The search of one shard of texts for the word windows of a benchmark, for use inside tasks.

Consecutive windows of an item overlap, so a run of them has a few words in common: its seed. The
index is searched for the seeds first, and then for the windows of those seeds that occur. A window
cannot occur without its seed, so that misses nothing.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from promptframe.llm.chunks import records
from promptframe.llm.fm_index import FMIndex
from promptframe.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    sorted_unique,
)
from promptframe.llm.words import NOT_ALPHANUMERIC, Words, lookup_word_indices

SEED_WORDS = 5
# The symbol that follows each text in an index. Words are numbered after it.
TEXT_END_SYMBOL = 1

SPANS_SCHEMA = (
    "array<struct<first_word: long, end_word: long, start_byte: long, end_byte: long>>"
)
HITS_SCHEMA = f"n_words long, spans {SPANS_SCHEMA}, item_ids array<string>"
BLOCK_SCHEMA = "item_ids array<string>, lengths array<long>, vocabulary array<binary>, words array<int>"


def number_words(items: pa.Table) -> pa.Table:
    """Turn some ``(item_id, text)`` rows into one ``BLOCK`` row, in which words are numbers."""
    words = Words.split(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
    places, vocabulary = words.numbered()
    fields = {
        "item_ids": items["item_id"].combine_chunks(),
        "lengths": words.counts,
        "vocabulary": vocabulary.cast(pa.binary()),
        "words": places,
    }
    return pa.table(
        {k: pa.ListArray.from_arrays([0, len(v)], v) for k, v in fields.items()}
    )


@dataclass(frozen=True)
class Windows:
    """The windows of a block of items, in runs that share a seed."""

    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    item: np.ndarray
    """For each run, like the following: the item that it belongs to."""
    ends: np.ndarray
    """Where in ``words`` its first window ends, and with that its seed."""
    widths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, window_words: int) -> "Windows":
        """Lay out the windows of a row that :func:`number_words` made."""
        item_ids, lengths, vocabulary, words = (
            column[0].values for column in block.columns
        )
        lengths = lengths.to_numpy()
        stride = max(window_words - SEED_WORDS + 1, 1)
        widths = np.minimum(lengths, window_words)
        windows = np.where(widths > 0, lengths - widths + 1, 0)
        runs = -(-windows // stride)
        item = lengths_to_row_indices(runs)
        earlier = stride * concat_ranges(np.zeros_like(runs), runs)
        ends = (lengths_to_offsets(lengths)[:-1] + widths)[item] + earlier
        counts = np.minimum(windows[item] - earlier, stride)
        narrow = (
            values.astype(np.int32) for values in (item, ends, widths[item], counts)
        )
        return cls(
            item_ids, vocabulary.cast(pa.large_binary()), words.to_numpy(), *narrow
        )


class IndexedShard:
    """Some texts with their FM-index, and what has been found in them so far."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = Words.split(texts, NOT_ALPHANUMERIC)
        places, self.vocabulary = self.words.numbered()
        symbols = np.insert(
            places + TEXT_END_SYMBOL + 1, self.words.offsets[1:], TEXT_END_SYMBOL
        )
        self.index, self.text_starts = FMIndex(symbols), lengths_to_offsets(
            self.words.counts + 1
        )
        # For each position, the words of the longest window that starts there.
        self.longest = np.zeros(len(symbols), np.int32)
        self.items_of_text: defaultdict[int, set] = defaultdict(set)

    def search(self, windows: Windows) -> None:
        """Note all occurrences of one block's windows."""
        run, first_row, end_row = self._occurring(windows)
        # Equal windows of several items have the same rows, and are located once as one phrase.
        identity = first_row << 32 | windows.widths[run]
        _, distinct, phrase_of_window = np.unique(
            identity, return_index=True, return_inverse=True
        )
        occurrences = (end_row - first_row)[distinct]
        positions = self.index.locate(concat_ranges(first_row[distinct], occurrences))
        phrase = lengths_to_row_indices(occurrences)
        np.maximum.at(self.longest, positions, windows.widths[run[distinct]][phrase])
        items_of_phrase: list[set] = [set() for _ in distinct]
        item_ids = windows.item_ids.take(windows.item[run]).to_pylist()
        for number, item_id in zip(phrase_of_window.tolist(), item_ids, strict=True):
            items_of_phrase[number].add(item_id)
        self._pool(items_of_phrase, phrase, self._text_at(positions))

    def hits(self) -> pa.StructArray:
        """Return the ``HITS`` of each text."""
        counts = self.words.counts
        item_ids = [
            sorted(self.items_of_text[text] - {None}) for text in range(len(counts))
        ]
        return records(
            n_words=counts,
            spans=self._spans(),
            item_ids=pa.array(item_ids, pa.list_(pa.string())),
        )

    def _occurring(self, windows: Windows) -> tuple[np.ndarray, ...]:
        """Return the run, the first row and the end row of every window that occurs."""
        symbols = (
            lookup_word_indices(self.vocabulary, windows.vocabulary)
            + TEXT_END_SYMBOL
            + 1
        )[windows.words]
        absent = lengths_to_offsets(symbols == TEXT_END_SYMBOL)

        def found(ends: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
            known = np.flatnonzero(absent[ends] == absent[ends - lengths])
            first, end = self.index.search(symbols, ends[known], lengths[known])
            return known[first < end], first[first < end], end[first < end]

        seeded, _, _ = found(windows.ends, windows.widths - windows.counts + 1)
        counts = windows.counts[seeded]
        run = np.repeat(seeded, counts)
        window, *rows = found(
            concat_ranges(windows.ends[seeded], counts), windows.widths[run]
        )
        return run[window], *rows

    def _pool(self, items: list[set], phrase: np.ndarray, text: np.ndarray) -> None:
        """Give each text the items of its phrases, taking each different set of items once."""
        numbers: dict[frozenset, int] = {}
        set_numbers = np.array(
            [numbers.setdefault(frozenset(s), len(numbers)) for s in items], int
        )
        sets = list(numbers)
        texts = len(self.words.counts)
        for pair in sorted_unique(set_numbers[phrase] * texts + text).tolist():
            self.items_of_text[pair % texts] |= sets[pair // texts]

    def _spans(self) -> pa.Array:
        """Merge the occurrences that touch or overlap."""
        words = self.words
        starts = np.flatnonzero(self.longest)
        reach = np.maximum.accumulate(starts + self.longest[starts])
        opens = starts > np.append(-1, reach)[:-1]
        text = self._text_at(starts[opens])
        first = starts[opens] - text
        end = reach[np.roll(opens, -1)] - text
        spans = records(
            first_word=first - words.offsets[text],
            end_word=end - words.offsets[text],
            start_byte=words.starts[first] - words.text_starts[text],
            end_byte=words.ends[end - 1] - words.text_starts[text],
        )
        return to_list_array(spans, text, len(words.counts))

    def _text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.text_starts, positions, side="right") - 1
