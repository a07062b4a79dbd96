"""An FM-index over an integer sequence, with vectorized search for batches of patterns.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), and for the
level-wise layout of the wavelet tree Claude and Navarro, "The Wavelet Matrix" (2012).
"""

import numpy as np

from promptframe.llm.ragged import lengths_to_offsets, run_start_mask

SUFFIX_SAMPLE_INTERVAL = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be the only zero (sentinel).

    Each round sorts only the suffixes that are still tied. After the first few words, these are
    just the repeated substrings.
    """
    size = len(symbols)
    bits = max(size, int(symbols.max())).bit_length()
    rank = symbols.astype(np.int64)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    step = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = rank[suffixes] << bits | rank.take(suffixes + step, mode="clip")
        if 3 * bits < 64:
            # Packing the key and suffix into one integer and sorting is much faster than argsort.
            packed = np.sort(keys << bits | suffixes)
            keys = packed >> bits
            suffixes = packed & (1 << bits) - 1
        else:
            sort_order = np.argsort(keys)
            keys = keys[sort_order]
            suffixes = suffixes[sort_order]
        is_run_start = run_start_mask(keys)
        suffix_array[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(~(is_run_start & np.append(is_run_start[1:], True)))
        step = 2 * step
    return suffix_array


class BitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self.before = lengths_to_offsets(np.bitwise_count(self.words))
        self.zeros = len(bits) - self.before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self.before[word_idx] + np.bitwise_count(self.words[word_idx] & low_mask)

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next wavelet level, where 0-bit elements precede 1-bit elements."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletTree:
    """A sequence stored as one bit vector per symbol bit, most significant bit first."""

    def __init__(self, symbols: np.ndarray) -> None:
        max_symbol = int(symbols.max())
        self.levels: dict[int, BitVector] = {}
        for shift in reversed(range(max_symbol.bit_length())):
            bits = symbols & (1 << shift) != 0
            self.levels[1 << shift] = BitVector(bits)
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        run_starts = np.flatnonzero(run_start_mask(symbols))
        self.leaf_starts = np.zeros(max_symbol + 1, np.int64)
        self.leaf_starts[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for bit, level in self.levels.items():
            positions = level.descend(positions, symbols & bit != 0)
        return positions - self.leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros_like(positions)
        for bit, level in self.levels.items():
            bits = level.at(positions)
            symbols += bits * bit
            positions = level.descend(positions, bits)
        return symbols, positions - self.leaf_starts[symbols]


class FMIndex:
    """The Burrows-Wheeler transform of positive integer symbols, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray) -> None:
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        self.preceding = WaveletTree(terminated[suffix_array - 1])
        self.first_rows = lengths_to_offsets(np.bincount(terminated))
        is_sampled = suffix_array % SUFFIX_SAMPLE_INTERVAL == 0
        self.sampled = BitVector(is_sampled)
        self.samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open row range matching each pattern ``symbols[end - length : end]``.

        Uses backward search, stopping early for a pattern once its range is empty. Every pattern
        symbol must occur in the indexed sequence.
        """
        last_symbols = symbols[ends - 1]
        ranges = np.stack(
            [self.first_rows[last_symbols], self.first_rows[last_symbols + 1]]
        )
        active = np.arange(len(ends))
        for offset in range(1, int(lengths.max(initial=0))):
            active = active[
                (lengths[active] > offset) & (ranges[0, active] < ranges[1, active])
            ]
            symbol = symbols[ends[active] - 1 - offset]
            ranges[:, active] = self.first_rows[symbol] + self.preceding.rank(
                symbol, ranges[:, active]
            )
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's suffix start position by LF-mapping to the nearest sampled suffix."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self.sampled.at(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            if is_sampled.all():
                break
            symbols, ranks = self.preceding.symbol_and_rank(rows[~is_sampled])
            rows = self.first_rows[symbols] + ranks
            pending = pending[~is_sampled]
        return positions
