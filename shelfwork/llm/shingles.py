"""Word shingle sets and an exact Jaccard similarity test for near duplicates."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwork.llm.arrays import (
    RaggedArray,
    distinct,
    is_space,
    hash_ngrams,
    iter_text_slices,
    hash_words,
)
from shelfwork.llm.columns import apply_text_udf

_COLUMNS_PER_MATMUL = 2_048


@dataclass(frozen=True)
class ShingleConfig:
    """Texts are near duplicates if their shingle sets reach ``min_percent`` Jaccard similarity.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``words`` words has one shingle, or none if it has no words. Shingles are 64-bit hashes.
    """

    words: int = 5
    min_percent: int = 75

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return the sorted, distinct shingles of each text."""
        shingle_sets = []
        for text_slice in iter_text_slices(texts):
            text_bytes = RaggedArray.of_bytes(pc.ascii_lower(texts[text_slice]))
            words = hash_words(text_bytes, ~is_space(text_bytes.values))
            shingle_sets.extend(map(distinct, hash_ngrams(words, self.words)))
        values = np.concatenate([np.zeros(0, np.uint64), *shingle_sets])
        return RaggedArray.of_lengths(
            values, [len(shingles) for shingles in shingle_sets]
        )

    def of_text(self) -> Column:
        """Return the shingle set of the ``text`` column."""
        return apply_text_udf(lambda texts: self.sets(texts).to_longs(), "array<long>")

    def is_enough(self, overlap, left_size, right_size):
        """Return whether sets with this overlap and these sizes meet the Jaccard threshold."""
        return (overlap > 0) & (
            100 * overlap >= self.min_percent * (left_size + right_size - overlap)
        )

    def links(self, left_col: str, right_col: str) -> Column:
        """Return whether the texts in two non-null columns are near duplicates."""

        def verify_pairs(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            is_match = []
            for text_slice in iter_text_slices(left_texts):
                for left, right in zip(
                    self.sets(left_texts[text_slice]),
                    self.sets(right_texts[text_slice]),
                ):
                    overlap = len(np.intersect1d(left, right, assume_unique=True))
                    is_match.append(self.is_enough(overlap, len(left), len(right)))
            return pa.array(is_match, pa.bool_())

        return F.arrow_udf(verify_pairs, "boolean")(left_col, right_col)

    def link_matrix(self, left_texts: pa.Array, right_texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix of the near-duplicate pairs between two blocks of texts."""
        sides = self.sets(left_texts), self.sets(right_texts)
        common_shingles = pa.array(
            np.intersect1d(*(distinct(side.values) for side in sides), True)
        )
        coordinates = []
        for side in sides:
            columns = pc.index_in(side.values, common_shingles).fill_null(-1).to_numpy()
            positions = np.flatnonzero(columns >= 0)
            coordinates.append(
                (
                    side.rows_at(positions),
                    *np.divmod(columns[positions], _COLUMNS_PER_MATMUL),
                )
            )

        overlaps = np.zeros((len(left_texts), len(right_texts)), np.int64)
        for chunk in range(-(-len(common_shingles) // _COLUMNS_PER_MATMUL)):
            left, right = (
                np.zeros((len(side), _COLUMNS_PER_MATMUL), "f4") for side in sides
            )
            for matrix, (rows, chunks, columns) in zip((left, right), coordinates):
                matrix[rows[chunks == chunk], columns[chunks == chunk]] = 1
            overlaps += (left @ right.T).astype(np.int64)
        return self.is_enough(overlaps, sides[0].lengths[:, None], sides[1].lengths)
