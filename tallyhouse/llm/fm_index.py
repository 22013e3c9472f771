"""An FM-index (Ferragina and Manzini, 2000) over one shard, with vectorized phrase search."""

import numpy as np

from tallyhouse.llm.ragged import lengths_to_offsets

_SUFFIX_SAMPLE_INTERVAL = 16


class _BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        word_idx = positions >> 6
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next level of a wavelet tree, where zeros precede ones."""
        ranks = self.rank(positions)
        return np.where(bits, self.n_zeros + ranks, positions - ranks)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of `symbols` by prefix doubling. The last symbol must be unique."""
    size = len(symbols)
    bit_width = max(int(symbols.max()).bit_length(), 1)
    prefix_len = 63 // bit_width
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_len):
        keys = keys << bit_width | np.roll(symbols, -shift)
    suffixes = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = tied = np.arange(size)
    while len(rows):
        order = np.argsort(keys)
        keys, tied = keys[order], tied[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffixes[rows], ranks[tied] = tied, np.maximum.accumulate(
            rows * is_boundary[:-1]
        )
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, tied = rows[still_tied], tied[still_tied]
        keys = ranks[tied] * size + ranks[(tied + prefix_len) % size]
        prefix_len = 2 * prefix_len
    return suffixes


class FMIndex:
    """The Burrows-Wheeler transform in a level-wise wavelet tree, with a sampled suffix array.

    Symbols must be non-negative integers, and the last one must be a unique sentinel.
    """

    def __init__(self, symbols: np.ndarray):
        suffixes = build_suffix_array(symbols)
        is_sampled = suffixes % _SUFFIX_SAMPLE_INTERVAL == 0
        self._sampled = _BitVector(is_sampled)
        self._samples = suffixes[is_sampled]
        self._first_rows = lengths_to_offsets(np.bincount(symbols))

        self._levels = {}
        bwt = symbols[suffixes - 1].astype(np.int32)
        for bit in reversed(range(int(symbols.max()).bit_length())):
            bits = bwt & 1 << bit != 0
            self._levels[bit] = _BitVector(bits)
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])
        # After the last level, equal symbols are contiguous and keep their relative BWT order.
        leaf_starts = np.flatnonzero(np.diff(bwt, prepend=-1))
        self._leaf_to_row = np.zeros_like(self._first_rows)
        self._leaf_to_row[bwt[leaf_starts]] = (
            self._first_rows[bwt[leaf_starts]] - leaf_starts
        )

    def _prepend(self, rows: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        for bit, level in self._levels.items():
            rows = level.descend(rows, symbols >> bit & 1)
        return rows + self._leaf_to_row[symbols]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count of each ``symbols[end - length:end]``.

        Uses backward search. Phrases must be non-empty and use -1 for symbols not in the index.
        """
        bounds = np.zeros((2, len(ends)), np.int64)
        unknown_cumsum = lengths_to_offsets(symbols < 0)
        active = np.flatnonzero(unknown_cumsum[ends] == unknown_cumsum[ends - lengths])
        last_symbols = symbols[ends[active] - 1]
        bounds[:, active] = (
            self._first_rows[last_symbols],
            self._first_rows[last_symbols + 1],
        )
        for step in range(2, lengths.max(initial=0) + 1):
            active = active[
                (lengths[active] >= step) & (bounds[0, active] < bounds[1, active])
            ]
            bounds[:, active] = self._prepend(
                bounds[:, active], symbols[ends[active] - step]
            )
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start of each row's suffix by LF-mapping back to a sampled position."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        for n_steps in range(_SUFFIX_SAMPLE_INTERVAL):
            sampled = self._sampled.at(rows)
            positions[pending[sampled]] = (
                self._samples[self._sampled.rank(rows[sampled])] + n_steps
            )
            rows, pending = rows[~sampled], pending[~sampled]
            symbols = np.zeros_like(rows)
            for level in self._levels.values():
                bits = level.at(rows)
                rows = level.descend(rows, bits)
                symbols = symbols << 1 | bits
            rows = rows + self._leaf_to_row[symbols]
        return positions
