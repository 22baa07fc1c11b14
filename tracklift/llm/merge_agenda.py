"""BPE-dropout (Provilkov et al., 2020), vectorized over all words in a block.

A priority queue (``agenda``) holds a candidate merge for each adjacent pair of pieces whose concatenation is in the
vocabulary. The best-ranked candidate is popped, with ties broken by leftmost position, and applied unless its keyed
hash selects it for dropout. Each merge enqueues the pairs that the new piece forms with its neighbours. Dropped merges
are not retried.
"""

import heapq
from collections.abc import Mapping
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from tracklift.llm.blocks import mix64

# Sentinel for a position that has been merged into the piece on its left.
ABSORBED = -1

# Queue entries pack rank and position into one integer, so the minimum entry is the next merge.
POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1
NO_MERGE = 1 << 62

# Segments up to this length are vectorized, one merge each per iteration. Longer ones are rare and each use a heap.
LOCKSTEP_LENGTH = 48


class _LinkedPieces(NamedTuple):
    """Doubly linked list indexed by position: piece id, queue entry, merged id, next and previous links, dropout key."""

    pieces: np.ndarray
    agenda: np.ndarray
    products: np.ndarray
    following: np.ndarray
    preceding: np.ndarray
    keys: np.ndarray


class MergeTable:
    """Lookup table from piece pairs to merge rank and merged id. ``vocab`` maps each token to its id and score."""

    def __init__(self, vocab: Mapping[str, tuple[int, float]]):
        rank_by_score = {
            score: rank
            for rank, score in enumerate(
                sorted({score for _, score in vocab.values()})[::-1]
            )
        }
        # Include every character pair that is adjacent within a piece, even if the pair itself is not a piece.
        merges = {
            pair: (NO_MERGE, ABSORBED) for token in vocab for pair in pairwise(token)
        }
        for token, (piece_id, score) in vocab.items():
            for split in range(1, len(token)):
                merges[token[:split], token[split:]] = (
                    rank_by_score[score] << POSITION_BITS,
                    piece_id,
                )
        merges_by_key = {
            vocab[left][0] << 32 | vocab[right][0]: merge
            for (left, right), merge in merges.items()
            if left in vocab and right in vocab
        }
        self.pairs = pd.Index(list(merges_by_key), np.int64)
        self.ranks, self.products = np.array(
            [*merges_by_key.values(), (NO_MERGE, ABSORBED)]
        ).T.copy()

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index into ``ranks`` and ``products``, or -1 (the no-merge entry) for unknown pairs."""
        return self.pairs.get_indexer(left << 32 | right)

    def merge(
        self, char_ids: np.ndarray, keys: np.ndarray, dropout: float
    ) -> np.ndarray:
        """Apply the merges and return the id of the piece starting at each position, or ABSORBED.

        ``char_ids`` holds one piece id per character; the first and last must not be mergeable. ``keys`` holds one
        unsigned integer per position, which is hashed with the merged piece id to decide whether to drop a merge.
        """
        pieces = char_ids.astype(np.int64)
        positions = np.arange(len(char_ids))
        pair_idx = np.append(self.find(pieces[:-1], pieces[1:]), -1)
        state = _LinkedPieces(
            pieces,
            self.ranks[pair_idx] | positions,
            self.products[pair_idx],
            positions + 1,
            positions - 1,
            keys,
        )
        threshold = round(dropout * 2**53)

        # No piece spans a pair missing from the table, so the segments between such pairs are independent.
        ends = np.flatnonzero(pair_idx < 0) + 1
        starts = np.append(0, ends[:-1])
        is_long = ends - starts > LOCKSTEP_LENGTH
        for start, end in zip(starts[is_long], ends[is_long]):
            self._merge_with_heap(state, slice(start, end), threshold)
        self._merge_in_lockstep(state, starts, threshold)
        return pieces

    def _merge_in_lockstep(
        self, state: _LinkedPieces, starts: np.ndarray, threshold: int
    ) -> None:
        pieces, queue, merged_ids, next_pos, prev_pos, keys = state
        while len(starts):
            best = np.minimum.reduceat(queue, starts)
            active = np.flatnonzero(best < NO_MERGE)
            starts = starts[active]
            left = best[active] & POSITION_MASK
            queue[left] = NO_MERGE
            left = left.compress(
                _survives_dropout(
                    keys[left], merged_ids[left].astype(np.uint64), threshold
                )
            )
            right = next_pos[left]
            pieces[left], pieces[right], queue[right] = (
                merged_ids[left],
                ABSORBED,
                NO_MERGE,
            )
            next_pos[left] = successor = next_pos[right]
            prev_pos[successor] = left
            for first, second in ((prev_pos[left], left), (left, successor)):
                pair_idx = self.find(pieces[first], pieces[second])
                queue[first], merged_ids[first] = (
                    self.ranks[pair_idx] | first,
                    self.products[pair_idx],
                )

    def _merge_with_heap(
        self, state: _LinkedPieces, segment: slice, threshold: int
    ) -> None:
        """Merge a single segment in O(n log n) time, with the same result as ``_merge_in_lockstep``."""
        # Memory views yield Python ints, which are several times faster than NumPy scalars for per-element work.
        pieces, queue, merged_ids, next_pos, prev_pos, keys = map(memoryview, state)
        heap = np.sort(state.agenda[segment]).tolist()
        merges = self._merges
        while (best := heapq.heappop(heap)) < NO_MERGE:
            left = best & POSITION_MASK
            if queue[left] != best:
                continue
            queue[left] = NO_MERGE
            if _survives_dropout(keys[left], merged_ids[left], threshold):
                right = next_pos[left]
                pieces[left], pieces[right], queue[right] = (
                    merged_ids[left],
                    ABSORBED,
                    NO_MERGE,
                )
                next_pos[left] = successor = next_pos[right]
                prev_pos[successor] = left
                for first, second in ((prev_pos[left], left), (left, successor)):
                    rank, merged_ids[first] = merges.get(
                        pieces[first] << 32 | pieces[second], (NO_MERGE, ABSORBED)
                    )
                    queue[first] = rank | first
                    if rank < NO_MERGE:
                        heapq.heappush(heap, rank | first)

    @cached_property
    def _merges(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.products.tolist()))
        )


def _survives_dropout(
    keys: np.ndarray | int, merged_ids: np.ndarray | int, threshold: int
) -> np.ndarray | bool:
    return mix64(keys ^ (merged_ids << POSITION_BITS)) >> 11 >= threshold
