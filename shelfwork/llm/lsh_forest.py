"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each *tree* sorts all documents by its own sequence of MinHash values. A *region* is an LSH bucket:
the documents in one tree that share the first ``min_depth`` values. The next values, the *tail*,
are the sort key within a region. Neighbours with a longer common prefix tend to be more similar.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.llm.arrays import GOLDEN_RATIO_64, RaggedArray, mix64
from shelfwork.operators.frames import materialize_as_parquet, union_all
from shelfwork.operators.ranking import top_n_per_group
from shelfwork.operators.skew import salted_join

PATHS_SCHEMA = "array<struct<region: long, tail: int>>"

# Number of MinHash values packed into a tail, and the number of bits per value.
_TAIL_DEPTH = 4
_TAIL_BITS = 7


@dataclass(frozen=True)
class LshForestConfig:
    """LSH forest parameters.

    Two sets with Jaccard similarity ``s`` share no region with probability
    ``(1 - s ** min_depth) ** trees``. With the defaults, that is at most 5e-6 for ``s >= 0.75``.
    """

    trees: int = 32
    min_depth: int = 4
    neighbours: int = 2
    leaf_rows: int = 16
    rows_per_sort: int = 256

    def paths(self, shingle_sets: RaggedArray) -> pa.Array:
        """Compute each set's region and tail in every tree. Empty sets get an empty list."""
        non_empty = shingle_sets.lengths > 0
        starts = shingle_sets.offsets[:-1][non_empty]
        shingles = shingle_sets.values.astype(np.uint32)
        num_hashes = self.trees * self.min_depth
        multipliers = mix64(np.arange(1, num_hashes + 1)).astype(np.uint32) | 1
        signatures = np.stack(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in multipliers
            ],
            1,
        )
        tree_offsets = np.arange(self.trees) * self.min_depth
        regions = mix64(tree_offsets + 1)
        tails = np.uint64(0)
        for depth in range(self.min_depth + _TAIL_DEPTH):
            values = mix64(signatures[:, (tree_offsets + depth) % num_hashes])
            if depth < self.min_depth:
                regions = regions * GOLDEN_RATIO_64 + values
            else:
                tails = tails << np.uint64(_TAIL_BITS) | values >> np.uint64(
                    64 - _TAIL_BITS
                )
        entries = pa.StructArray.from_arrays(
            [regions.ravel().view(np.int64), tails.ravel().astype(np.int32)],
            ["region", "tail"],
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(non_empty)) * self.trees, entries
        )


def get_region_members(sketches: DataFrame) -> DataFrame:
    """Return ``region``, ``doc_id``, ``tail`` and region ``size`` for multi-row regions."""
    entries = sketches.select("doc_id", F.inline("paths"))
    region_sizes = (
        entries.groupBy("region").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return materialize_as_parquet(
        salted_join(entries, region_sizes, "region", by="doc_id")
    )


def generate_candidate_pairs(members: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Return the top few candidate pairs for each document, as ``node`` and ``other``."""
    pairs = union_all(
        [
            _find_longest_prefix_neighbours(members, forest),
            _pair_with_region_centres(members),
        ]
    )
    return materialize_as_parquet(
        pairs.filter(F.col("doc_id") != F.col("other"))
        .select(F.greatest("doc_id", "other"), F.least("doc_id", "other"))
        .toDF("node", "other")
        .distinct()
    )


def _find_longest_prefix_neighbours(
    members: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Return each document's sort-order predecessors with the longest common prefixes.

    A region is partitioned on one more tail value for each doubling in size beyond ``leaf_rows``.
    Near-duplicates stay together at any depth, so large regions are also salted before sorting.
    """
    size = F.col("size")
    depth = F.least(F.ceil(F.log2(F.ceil(size / forest.leaf_rows))), F.lit(_TAIL_DEPTH))
    salt = F.pmod(F.xxhash64("region", "doc_id"), F.ceil(size / forest.rows_per_sort))
    leaf_window = Window.partitionBy("region", _tail_prefix(F.col("tail"), depth), salt)
    ordered_window = leaf_window.orderBy("tail", "doc_id")
    tail_xor = F.col("tail").bitwiseXOR(F.lag("tail").over(ordered_window))
    common_prefix_length = sum(
        (_tail_prefix(F.col("differences"), F.lit(prefix_length)) == 0).cast("int")
        for prefix_length in range(1, _TAIL_DEPTH + 1)
    )
    adjacent_pairs = (
        members.select("doc_id", F.lag("doc_id").over(ordered_window), tail_xor)
        .toDF("doc_id", "other", "differences")
        .filter(F.col("other") != F.col("doc_id"))
        .repartition("doc_id")
        .groupBy("doc_id", "other")
        .agg(F.max(common_prefix_length).alias("common"), F.count("*").alias("trees"))
    )
    order_by = [F.desc("common"), F.desc("trees"), "other"]
    nearest = top_n_per_group(adjacent_pairs, ["doc_id"], order_by, forest.neighbours)
    return nearest.select("doc_id", "other")


def _tail_prefix(tail: Column, depth: Column) -> Column:
    return F.call_function(
        "shiftright", tail, ((_TAIL_DEPTH - depth) * _TAIL_BITS).cast("int")
    )


def _pair_with_region_centres(members: DataFrame) -> DataFrame:
    """Pair each document with the member of its regions that has the largest total region size.

    Edited copies are more similar to their original than to each other, and the original is the
    document that falls in the large region of every tree.
    """
    total_region_size = F.sum("size").over(Window.partitionBy("doc_id"))
    centres = (
        members.withColumn("company", total_region_size)
        .groupBy("region")
        .agg(F.max(F.struct("company", "doc_id")).alias("centre"))
    )
    return (
        salted_join(members, centres, "region", by="doc_id")
        .groupBy("doc_id")
        .agg(F.max("centre")["doc_id"].alias("other"))
    )
