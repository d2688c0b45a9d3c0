"""Suffix array and bounded longest common prefix (LCP) array construction for one text shard.

The LCP array is computed by breadth-first backward search on the Burrows-Wheeler transform (BWT)
(Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on the
Burrows-Wheeler transform", 2013). LCP values are found in increasing order, so the search can stop
early at the minimum repeat length. The text is treated as cyclic and needs no sentinel.
"""

import numpy as np

from shelfwork.llm.arrays import changes


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of a non-empty text, sorted by at least ``depth`` leading bytes.

    Each pass packs as many ranks from the previous pass as fit into one 64-bit sort key.
    """
    ranks = text.astype(np.uint64)
    rank_bits = 8
    prefix_length = 1
    while True:
        keys = ranks.copy()
        for i in range(1, 64 // rank_bits):
            keys <<= np.uint64(rank_bits)
            keys |= np.roll(ranks, -i * prefix_length)
        suffix_array = np.argsort(keys)
        prefix_length *= 64 // rank_bits
        if prefix_length >= depth:
            return suffix_array
        ranks[suffix_array] = np.cumsum(changes(keys[suffix_array]))
        rank_bits = int(ranks[suffix_array[-1]]).bit_length()


def compute_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Return the LCP length in bytes of each suffix and its predecessor, capped at ``max_lcp``.

    An interval is the range of suffixes that share a given prefix. If the first interval to end at
    a boundary belongs to a prefix of ``n + 1`` bytes, the suffixes on either side of that boundary
    have an LCP of exactly ``n``. Only those intervals are extended, so there is at most one per
    suffix.
    """
    bwt = _WaveletMatrix(text[suffix_array - 1])
    lcp = np.full(len(text) + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[[0, -1]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([len(text)], np.int32)
    for length in range(max_lcp):
        starts, ends = bwt.extend_backwards(starts, ends)
        is_unvisited = lcp.take(ends) == max_lcp
        starts = starts.compress(is_unvisited)
        ends = ends.compress(is_unvisited)
        if not len(ends):
            break
        lcp[ends] = length
    return lcp[:-1]


class _WaveletMatrix:
    """Wavelet matrix over the BWT. Each level stably sorts by one bit and stores its zero ranks."""

    def __init__(self, bwt: np.ndarray) -> None:
        self.zeros_before = np.zeros((8, len(bwt) + 1), np.int32)
        for bit, zero_ranks in enumerate(self.zeros_before):
            is_zero = bwt & (1 << bit) == 0
            np.cumsum(is_zero, out=zero_ranks[1:])
            bwt = np.concatenate([bwt.compress(is_zero), bwt.compress(~is_zero)])

    def extend_backwards(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one backward search step, returning the intervals of all one-byte left extensions."""
        for zero_ranks in self.zeros_before:
            start_ranks = zero_ranks.take(starts)
            end_ranks = zero_ranks.take(ends)
            starts = np.concatenate(
                [start_ranks, starts - start_ranks + zero_ranks[-1]]
            )
            ends = np.concatenate([end_ranks, ends - end_ranks + zero_ranks[-1]])
            non_empty = np.flatnonzero(starts < ends)
            starts = starts.take(non_empty)
            ends = ends.take(non_empty)
        return starts, ends
