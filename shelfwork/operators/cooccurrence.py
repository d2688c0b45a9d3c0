"""Label co-occurrence counts computed by matrix multiplication."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of subject-by-label matrix cells that a task keeps in memory at once.
_CELLS_PER_BLOCK = 4_000_000
LABELS_PER_TILE = 1_000


def cooccurrence_counts(
    df: DataFrame, subject: str, label: str, labels_per_tile: int = LABELS_PER_TILE
) -> DataFrame:
    """Count, for each pair of string labels, the distinct subjects that have both.

    Returns ``label_a``, ``label_b`` and ``subjects``, with ``label_a <= label_b``. A label paired
    with itself gives that label's subject count. Each task multiplies the indicator matrix of its
    subjects by its transpose, which avoids exploding a subject into one row per label pair. For a
    subject with more than ``labels_per_tile`` labels, the product is split into tiles that are
    distributed across tasks.
    """
    label_sets_df = df.groupBy(subject).agg(
        F.sort_array(F.collect_set(label)).alias("labels")
    )
    num_labels = F.size("labels")
    tile_size = F.lit(labels_per_tile)
    tiles_df = (
        label_sets_df.filter(num_labels > tile_size)
        .withColumn("row", F.explode(F.sequence(F.lit(1), num_labels, tile_size)))
        .withColumn("column", F.explode(F.sequence("row", num_labels, tile_size)))
        .select(
            subject,
            *[
                F.slice("labels", axis, tile_size).alias(axis)
                for axis in ("row", "column")
            ],
        )
        .repartition(subject, "row", "column")
        .drop(subject)
    )
    return (
        tiles_df.union(
            label_sets_df.filter(num_labels <= tile_size).select("labels", "labels")
        )
        .mapInArrow(
            _count_block_cooccurrences, "label_a string, label_b string, subjects long"
        )
        .groupBy("label_a", "label_b")
        .agg(F.sum("subjects").alias("subjects"))
    )


def _count_block_cooccurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _count_tile_cooccurrences(batch)


def _count_tile_cooccurrences(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    labels = (
        pa.concat_arrays([label_lists.flatten() for label_lists in tiles.columns])
        .unique()
        .sort()
    )
    if len(tiles) > 1 and max(len(tiles), len(labels)) * len(labels) > _CELLS_PER_BLOCK:
        yield from _count_tile_cooccurrences(tiles[: len(tiles) // 2])
        yield from _count_tile_cooccurrences(tiles[len(tiles) // 2 :])
        return
    left, right = np.zeros((2, len(tiles), len(labels)), dtype=np.float32)
    for indicator_matrix, label_lists in zip((left, right), tiles.columns, strict=True):
        tile_indices = np.repeat(
            np.arange(len(tiles)), label_lists.value_lengths().to_numpy()
        )
        indicator_matrix[
            tile_indices, pc.index_in(label_lists.flatten(), labels).to_numpy()
        ] = 1
    pair_counts = np.triu(left.T @ right).astype(np.int64)
    row_indices, col_indices = np.nonzero(pair_counts)
    yield pa.record_batch(
        [
            labels.take(row_indices),
            labels.take(col_indices),
            pair_counts[row_indices, col_indices],
        ],
        names=["label_a", "label_b", "subjects"],
    )
