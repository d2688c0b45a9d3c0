"""Numpy building blocks for working on many texts at once inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Work on this much text at a time keeps temporary arrays within the processor's caches.
SLICE_BYTES = 1 << 18

# The multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# At index n, a mask for the first n bytes of a little-endian 64-bit word.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different lengths: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths) -> RaggedArray:
        """Cut values into consecutive rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """The bytes of a string or binary array without nulls. They are not copied."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """The row in which each of these positions of ``values`` lies."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def stretches(self, starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """A row for each of these stretches of ``values``."""
        return RaggedArray.of_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def take(self, rows: np.ndarray) -> RaggedArray:
        """The given rows, in the given order."""
        starts = self.offsets[rows]
        return self.stretches(starts, self.offsets[1:][rows] - starts)

    def to_binary(self) -> pa.Array:
        """Each row as one binary value."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def to_longs(self) -> pa.Array:
        """Each row of 64-bit hashes as a list of signed numbers."""
        return pa.ListArray.from_arrays(self.offsets, self.values.view(np.int64))


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Divide texts into consecutive slices of about ``max_bytes``. No text is cut."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    return (
        slice(*bounds)
        for bounds in pairwise([*find_run_starts(ends // max_bytes), len(texts)])
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of all the ranges, one range after another."""
    shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shifts + np.arange(len(shifts))


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each position is the first, or differs from the one before in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(changes(*columns))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, in ascending order."""
    ordered = np.sort(values)
    return ordered[changes(ordered)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to 64-bit values that look random."""
    mixed = values.astype(np.uint64)
    for multiplier in _SPLITMIX_MULTIPLIERS:
        mixed ^= mixed >> np.uint64(31)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For every position, the 64-bit word that starts there. Zeros follow the data's end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def is_space(data: np.ndarray) -> np.ndarray:
    """Whether each byte is a blank or a control character from tab to carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_words(texts: RaggedArray, in_word: np.ndarray) -> RaggedArray:
    """A 64-bit hash for each word of each text. A word is a run of the bytes ``in_word``."""
    joined = np.zeros(len(in_word) + 1, bool)
    joined[1:-1] = in_word[:-1] & in_word[1:]
    joined[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~joined[:-1])
    lengths = np.flatnonzero(in_word & ~joined[1:]) + 1 - starts

    limbs = sliding_uint64(texts.values)
    hashes = mix64(limbs[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long = np.flatnonzero(lengths > 8)
    counts = (lengths[long] - 1) // 8
    word = np.repeat(long, counts)
    place = 8 * concat_ranges(np.ones_like(counts), counts)
    later = (
        limbs[starts[word] + place]
        & LOW_BYTE_MASKS[np.minimum(lengths[word] - place, 8)]
    )
    np.add.at(hashes, word, mix64(later + place.astype(np.uint64) * GOLDEN_RATIO_64))
    return RaggedArray(
        hashes + lengths.astype(np.uint64), np.searchsorted(starts, texts.offsets)
    )


def hash_ngrams(items: RaggedArray, size: int) -> RaggedArray:
    """A hash for every ``size`` consecutive items of a row. A shorter, non-empty row has one."""
    lengths = items.lengths
    missing = np.where(lengths > 0, np.maximum(size - lengths, 0), 0)
    values = np.insert(
        items.values.astype(np.uint64), np.repeat(items.offsets[1:], missing), 0
    )
    ends = np.cumsum(lengths + missing)[lengths > 0]

    hashes = values.copy()
    inside = np.ones(len(values), bool)
    for ahead in range(1, size):
        hashes *= GOLDEN_RATIO_64
        hashes[:-ahead] += values[ahead:]
        inside[ends - ahead] = False
    return RaggedArray.of_lengths(
        mix64(hashes[inside]), np.maximum(lengths + missing - size + 1, 0)
    )
