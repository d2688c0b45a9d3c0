"""Exact top-k inner-product search using a vector-approximation file (VA-file).

Each vector is quantized to a grid cell using a few bits per dimension (Weber, Schek and Blott,
1998). Scanning the cells gives a lower and an upper bound for every score. Candidates are then
scored exactly in descending order of upper bound (equivalent to the lower bound on distance),
until no remaining candidate can change a query's k-th result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.arrays import concat_ranges
from shelfwork.operators.frames import (
    create_literal_df,
    materialize_as_parquet,
    union_all,
)
from shelfwork.operators.ranking import top_n_per_group
from shelfwork.operators.skew import salted_join

_BLOCK_SCHEMA = "block long, vec_ids binary, cells binary, lows binary, highs binary"
_RESULT_SCHEMA = "query_id long, vec_id long, score long, rank long"
_QUERIES_PER_MATMUL = 64

# Inner products cannot overflow a long if both squared norms are within this limit.
_MAX_SQUARED_NORM = 2.0**62
# Allows for floating-point error in the bounds, which are computed as doubles.
_ROUNDING_MARGIN = 1e-11


def to_fixed_point(embedding: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any component is null or non-finite."""
    components = embedding.cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite, F.transform(components, lambda x: F.floor(x * scale)))


def find_top_k_inner_products(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 5,
    cell_bits: int = 6,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``vectors_df`` is keyed by ``vec_id`` and ``queries_df`` by ``query_id``; both have an integer
    array column ``vector``. A query never matches its own id, and ties go to the smaller
    ``vec_id``. Each task compares a block of about ``block_rows`` quantized vectors with a batch
    of about as many queries.

    Rows are dropped if the id, the vector or any component is null, or if the norm is so large
    that scores could overflow. Duplicate ids keep their lexicographically greatest vector. Vectors
    with fewer dimensions are zero-padded. Other columns are ignored.
    """
    if k < 1 or not 1 <= cell_bits <= 8:
        raise ValueError("k must be positive, and cell_bits from 1 to 8")
    # Among identical vectors only the k + 1 smallest ids can rank, as one may be the query itself.
    vectors_df = top_n_per_group(
        _clean_vectors(vectors_df, "vec_id"), ["vector"], ["vec_id"], k + 1
    )
    vectors_df = materialize_as_parquet(vectors_df.drop("rank"))
    queries_df = materialize_as_parquet(
        _clean_vectors(queries_df, "query_id").withColumnRenamed("vector", "query")
    )

    candidates_df = materialize_as_parquet(
        _scan_candidates(vectors_df, queries_df, k, cell_bits, block_rows)
    )
    top_k_df = create_literal_df(vectors_df.sparkSession, [], _RESULT_SCHEMA)
    fetch_size = 4 * k
    while not candidates_df.isEmpty():
        to_score_df = materialize_as_parquet(
            top_n_per_group(
                candidates_df, ["query_id"], [F.desc("at_most"), "vec_id"], fetch_size
            )
        )
        scored_df = union_all(
            [
                top_k_df.drop("rank"),
                _compute_exact_scores(to_score_df, vectors_df, queries_df),
            ]
        )
        top_k_df = materialize_as_parquet(
            top_n_per_group(scored_df, ["query_id"], [F.desc("score"), "vec_id"], k)
        )
        candidates_df = materialize_as_parquet(
            _prune_candidates(candidates_df, top_k_df, k).join(
                to_score_df, ["query_id", "vec_id"], "left_anti"
            )
        )
        fetch_size *= 8
    return top_k_df.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def _clean_vectors(df: DataFrame, key: str) -> DataFrame:
    vector = F.col("vector").cast("array<long>")
    squared_norm = F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return (
        df.filter(F.col(key).isNotNull() & (squared_norm <= _MAX_SQUARED_NORM))
        .groupBy(F.col(key).cast("long").alias(key))
        .agg(F.max(vector).alias("vector"))
    )


def _scan_candidates(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    cell_bits: int,
    block_rows: int,
) -> DataFrame:
    """Return the query-vector pairs that survive pruning, with score upper bound ``at_most``."""
    num_blocks, num_batches = (
        df.count() // block_rows + 1 for df in (vectors_df, queries_df)
    )

    def hash_bucket(key: str, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(key), num_buckets)

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_buckets - 1)))

    quantized_df = materialize_as_parquet(
        vectors_df.withColumn("block", hash_bucket("vec_id", num_blocks))
        .groupBy("block")
        .applyInArrow(
            lambda block: _quantize_block(block, 1 << cell_bits), _BLOCK_SCHEMA
        )
    )
    query_batches_df = queries_df.withColumns(
        {
            "batch": hash_bucket("query_id", num_batches),
            "block": explode_buckets(num_blocks),
        }
    )
    return (
        quantized_df.withColumn("batch", explode_buckets(num_batches))
        .groupBy("block", "batch")
        .cogroup(query_batches_df.groupBy("block", "batch"))
        .applyInArrow(
            lambda block, batch: _compute_score_bounds(block, batch, k, 1 << cell_bits),
            "query_id long, vec_id long, at_most long",
        )
    )


def _quantize_block(block: pa.Table, num_bins: int) -> pa.Table:
    """Quantize each dimension into equal-frequency bins and return the cells and bin bounds."""
    block = block.sort_by("vec_id")
    matrix = _to_matrix(block["vector"].combine_chunks())
    cells = np.empty(matrix.shape, np.uint8)
    lows, highs = np.zeros((2, matrix.shape[1], num_bins))
    for dimension, values in enumerate(matrix.T):
        sorted_values = np.sort(values)
        bin_edges = sorted_values[len(sorted_values) * np.arange(num_bins) // num_bins]
        cells[:, dimension] = np.searchsorted(bin_edges, values, "right") - 1
        lows[dimension] = bin_edges
        highs[dimension] = sorted_values[
            np.append(np.searchsorted(sorted_values, bin_edges[1:]), 0) - 1
        ]
    binary_columns = [
        [array.tobytes()] for array in (block["vec_id"].to_numpy(), cells, lows, highs)
    ]
    return pa.table(
        [block["block"][:1], *binary_columns],
        ["block", "vec_ids", "cells", "lows", "highs"],
    )


def _compute_score_bounds(
    blocks: pa.Table, queries: pa.Table, k: int, num_bins: int
) -> pa.Table:
    """Compute score bounds from quantized vectors and keep the pairs that could reach the top k."""
    candidates = [np.zeros((3, 0), np.int64)]
    for block in blocks.to_pylist():
        vec_ids = np.frombuffer(block["vec_ids"], np.int64)
        cells = np.frombuffer(block["cells"], np.uint8).reshape(len(vec_ids), -1)
        bin_indices = cells + num_bins * np.arange(cells.shape[1])
        lows, highs = (
            np.frombuffer(block[field])[bin_indices] for field in ("lows", "highs")
        )
        centres = (lows + highs) / 2
        radii = (highs - lows) / 2 + _ROUNDING_MARGIN * np.maximum(
            np.abs(lows), np.abs(highs)
        )
        for batch in queries.to_batches(_QUERIES_PER_MATMUL):
            query_ids = batch["query_id"].to_numpy()
            query_matrix = _to_matrix(batch["query"], cells.shape[1])
            estimates = query_matrix @ centres.T
            max_errors = np.abs(query_matrix) @ radii.T
            is_not_self = query_ids[:, None] != vec_ids
            lower_bounds = np.where(
                is_not_self, np.ceil(estimates - max_errors), -np.inf
            )
            upper_bounds = np.floor(estimates + max_errors)
            query_idx, vec_idx = np.nonzero(
                is_not_self & _can_reach_top_k(lower_bounds, upper_bounds, k)
            )
            clipped_bounds = (
                upper_bounds[query_idx, vec_idx]
                .clip(max=_MAX_SQUARED_NORM)
                .astype(np.int64)
            )
            candidates.append(
                np.stack([query_ids[query_idx], vec_ids[vec_idx], clipped_bounds])
            )
    return pa.table(list(np.hstack(candidates)), ["query_id", "vec_id", "at_most"])


def _can_reach_top_k(
    lower_bounds: np.ndarray, upper_bounds: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of vectors that could beat the k-th largest lower bound or win a tie by id."""
    kth = max(lower_bounds.shape[1] - k, 0)
    threshold = np.partition(lower_bounds, kth, axis=1)[:, kth, None]
    meets_threshold = lower_bounds >= threshold
    num_ranked_ahead = np.cumsum(meets_threshold, axis=1) - meets_threshold
    return (upper_bounds > threshold) | (
        (upper_bounds == threshold) & (num_ranked_ahead < k)
    )


def _to_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to a common width."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(initial=1), width or 0)))
    row_indices = np.repeat(np.arange(len(vectors)), lengths)
    matrix[row_indices, concat_ranges(np.zeros_like(lengths), lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix[:, :width]


def _compute_exact_scores(
    pairs_df: DataFrame, vectors_df: DataFrame, queries_df: DataFrame
) -> DataFrame:
    products = F.zip_with("query", "vector", lambda x, y: F.coalesce(x * y, F.lit(0)))
    score = F.aggregate(products, F.lit(0).cast("long"), lambda acc, x: acc + x)
    joined_df = salted_join(pairs_df, vectors_df, "vec_id", by="query_id").join(
        queries_df, "query_id"
    )
    return joined_df.select("query_id", "vec_id", score.alias("score"))


def _prune_candidates(
    candidates_df: DataFrame, top_k_df: DataFrame, k: int
) -> DataFrame:
    """Keep the candidates that could still displace their query's k-th result."""
    kth_result_df = top_k_df.filter(F.col("rank") == k).select(
        "query_id", "score", F.col("vec_id").alias("last")
    )
    upper_bound = F.col("at_most")
    kth_score = F.col("score")
    can_outrank = (upper_bound > kth_score) | (
        (upper_bound == kth_score) & (F.col("vec_id") < F.col("last"))
    )
    remaining_df = candidates_df.join(kth_result_df, "query_id", "left").filter(
        kth_score.isNull() | can_outrank
    )
    return remaining_df.select(*candidates_df.columns)
