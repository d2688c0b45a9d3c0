"""SimHash fingerprints of sliding windows, and exact search within a Hamming radius."""

from itertools import combinations
from math import comb

import numpy as np

from shelfwork.llm.arrays import concat_ranges

_NUM_BLOCKS = 4
_BLOCK_BITS = 16


class WindowFingerprints:
    """SimHash fingerprints of word windows: each bit is a majority vote over the word hashes."""

    def __init__(self, word_hashes: np.ndarray, max_window_size: int) -> None:
        self._counter = np.min_scalar_type(max_window_size)
        bits = np.unpackbits(
            np.append(np.uint64(0), word_hashes).view(np.uint8)
        ).reshape(-1, 64)
        # Each 64-bit prefix sum packs several counters. Carries cancel when sums are subtracted.
        self._sums = np.cumsum(
            bits.astype(self._counter, copy=False).view(np.uint64), axis=0
        )

    def of_size(self, size: int) -> np.ndarray:
        """Return the fingerprint of the window of ``size`` words at each start position."""
        bit_counts = (self._sums[size:] - self._sums[:-size]).view(self._counter)
        return np.packbits(bit_counts > size // 2).view(np.uint64)


class HammingIndex:
    """Finds all indexed fingerprints within Hamming distance ``radius`` of a query.

    Fingerprints are split into four blocks, and the radius is divided among them so that any
    matching pair is within the per-block radius for at least one block. Each block has a lookup
    table that indexes a fingerprint under every key within that radius (Norouzi, Punjani and Fleet,
    "Fast search in Hamming space with multi-index hashing", 2012).
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for keys, block_radius in zip(_block_keys(fingerprints), _block_radii(radius)):
            flip_masks = _bit_flip_masks(block_radius)
            neighbour_keys = (keys[:, None] ^ flip_masks).ravel()
            entries = (
                np.argsort(neighbour_keys, kind="stable") // len(flip_masks)
            ).astype(np.int32)
            counts = np.bincount(neighbour_keys, minlength=1 << _BLOCK_BITS).astype(
                np.int32
            )
            offsets = np.cumsum(counts, dtype=np.int32) - counts
            self._tables.append((counts > 0, offsets, counts, entries))

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all matching pairs. Pairs may repeat."""
        matches = []
        for keys, (is_occupied, offsets, counts, entries) in zip(
            _block_keys(queries), self._tables
        ):
            query_idx = np.flatnonzero(is_occupied.take(keys))
            keys = keys.take(query_idx)
            bucket_sizes = counts.take(keys)
            query_idx = np.repeat(query_idx, bucket_sizes)
            stored_idx = entries.take(concat_ranges(offsets.take(keys), bucket_sizes))
            distances = np.bitwise_count(
                queries.take(query_idx) ^ self._fingerprints.take(stored_idx)
            )
            within_radius = np.flatnonzero(distances <= self._radius)
            matches.append((query_idx[within_radius], stored_idx[within_radius]))
        query_idx, stored_idx = zip(*matches)
        return np.concatenate(query_idx), np.concatenate(stored_idx)


def entries_per_fingerprint(radius: int) -> int:
    """Return the number of keys under which each fingerprint is indexed."""
    return sum(
        comb(_BLOCK_BITS, num_flips)
        for block_radius in _block_radii(radius)
        for num_flips in range(block_radius + 1)
    )


def _block_radii(radius: int) -> list[int]:
    return [
        (radius - block) // _NUM_BLOCKS for block in range(min(_NUM_BLOCKS, radius + 1))
    ]


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T)


def _bit_flip_masks(max_flips: int) -> np.ndarray:
    bits = [1 << position for position in range(_BLOCK_BITS)]
    masks = [
        sum(flipped_bits)
        for num_flips in range(max_flips + 1)
        for flipped_bits in combinations(bits, num_flips)
    ]
    return np.array(masks, np.uint16)
