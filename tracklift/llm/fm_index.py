"""An FM-index (Ferragina and Manzini, 2000) over the symbols of one shard. All query methods are vectorized."""

import numpy as np

# Sentinel that terminates the indexed sequence and sorts before all other symbols. Also used to pad phrases.
END = 0

# Suffix array sampling interval, which bounds the number of steps needed to locate an occurrence.
SAMPLE_STEP = 16


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        counts = np.bitwise_count(self.words)
        self.ones_before = np.cumsum(counts, dtype=np.int64) - counts
        self.zeros = len(bits) - int(counts.sum())

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        word_indices = positions >> 6
        words = self.words[word_indices]
        mask = np.uint64(1) << (positions & 63).astype(np.uint64)
        return words & mask != 0, self.ones_before[word_indices] + np.bitwise_count(
            words & (mask - np.uint64(1))
        )


class WaveletTree:
    """A wavelet matrix (Claude and Navarro, 2012) for symbol rank queries, with one bit vector per tree level.

    The tree branches on the least significant bit first, so its leaves are in symbol order. A traversal therefore
    yields the number of smaller symbols plus the symbol's rank, which is the LF mapping that an FM-index needs.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self.levels = []
        for level in range((alphabet_size - 1).bit_length()):
            bits = symbols & (1 << level) != 0
            self.levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the LF mapping of each position for ``symbols``, defaulting to the symbol stored at that position."""
        for level, bits in enumerate(self.levels):
            stored_bits, ranks = bits.read(positions)
            is_right_child = (
                stored_bits if symbols is None else symbols & (1 << level) != 0
            )
            positions = np.where(is_right_child, bits.zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """The Burrows-Wheeler transform and sampled suffix array of ``symbols``, which range from 1 to ``alphabet_size - 1``."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        symbols = np.append(symbols, END).astype(np.min_scalar_type(alphabet_size))
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % SAMPLE_STEP == 0
        self.size = len(symbols)
        self.transform = WaveletTree(symbols[suffix_array - 1], alphabet_size)
        self.sampled_rows = RankBitVector(is_sampled)
        self.samples = suffix_array.compress(is_sampled)

    def occurrences(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start of every match. ``phrases`` has one phrase per row, left-padded with END."""
        starts, ends = self.search(phrases)
        counts = ends - starts
        rows = np.repeat(ends - np.cumsum(counts), counts) + np.arange(counts.sum())
        return np.repeat(np.arange(len(phrases)), counts), self.locate(rows)

    def search(self, phrases: np.ndarray) -> np.ndarray:
        """Return the suffix array range that matches each phrase, using backward search."""
        ranges = np.repeat([[0], [self.size]], len(phrases), axis=1)
        active = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            active = active[
                (column[active] != END) & (ranges[0, active] < ranges[1, active])
            ]
            ranges[:, active] = self.transform.descend(
                ranges[:, active], column[active]
            )
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by stepping backward to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_STEP):
            is_sampled, sample_indices = self.sampled_rows.read(rows)
            positions[pending[is_sampled]] = (
                self.samples[sample_indices[is_sampled]] + steps
            )
            pending = pending[~is_sampled]
            rows = self.transform.descend(rows[~is_sampled])
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. END must appear exactly once, as the last symbol.

    Uses prefix doubling: each round doubles the prefix length and sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    position_bits = len(symbols).bit_length()
    symbol_bits = int(symbols.max() or 1).bit_length()
    prefix_length = max((63 - position_bits) // symbol_bits, 1)
    padded = np.append(symbols, np.zeros(prefix_length, symbols.dtype))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << symbol_bits | padded[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = tied = np.arange(size)
    while len(rows):
        keys, order = _sort_with_indices(keys)
        suffix_array[rows] = tied = tied[order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[tied] = np.maximum.accumulate(rows * is_group_start[:-1])
        still_tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        rows, tied = rows[still_tied], tied[still_tied]
        keys = rank[tied] << position_bits | rank[tied + prefix_length]
        prefix_length *= 2
    return suffix_array


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    If it fits, each index is packed into its key's low bits, which sorts several times faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & ((1 << index_bits) - 1)
