from math import floor, inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwork.llm.queries import nearest_embeddings
from shelfwork.llm.tables import read_table
from shelfwork.llm.vector_search import to_fixed_point, find_top_k_inner_products
from shelfwork.operators.frames import create_literal_df
from tests.comparing import collect_sorted


def brute_force_search(rows: list[tuple], query_stride: int) -> list[tuple]:
    vectors = {vec_id: [floor(256 * x) for x in vector] for vec_id, vector in rows}
    expected = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % query_stride == 0):
        scores = {
            n: sum(x * y for x, y in zip(vectors[query_id], vectors[n]))
            for n in vectors
        }
        top_k_ids = sorted(scores.keys() - {query_id}, key=lambda n: (-scores[n], n))[
            :5
        ]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_k_ids, start=1)
        ]
    return expected


def search(spark, rows, query_stride: int, **options) -> list[tuple]:
    vectors_df = create_literal_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).withColumns(
        {
            "vector": to_fixed_point(F.col("embedding")),
            "score": F.lit("other"),
            "block": F.lit(1),
        }
    )
    queries_df = vectors_df.filter(F.col("vec_id") % query_stride == 0).withColumn(
        "query_id", F.col("vec_id")
    )
    return collect_sorted(find_top_k_inner_products(vectors_df, queries_df, **options))


@pytest.mark.parametrize("cell_bits", [1, 6])
def test_multiple_blocks_with_ties_and_duplicates(spark, large_scale_paths, cell_bits):
    matrix = np.random.default_rng(1).integers(-3, 4, (300, 6)) / 256
    matrix[::3], matrix[4] = matrix[0], 0
    rows = list(enumerate(matrix.tolist(), start=-100))
    assert search(
        spark, rows, 4, cell_bits=cell_bits, block_rows=60
    ) == brute_force_search(rows, 4)


def test_edge_case_rows(spark):
    valid_rows = [(1, [-0.001, 2.5]), (2, [1.0]), (3, []), (4, [4e6, -4e6, 3.0])]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [nan]),
        (8, [-inf]),
        (9, [1e30]),
        (None, [1.0]),
    ]
    assert search(
        spark, [*valid_rows, *invalid_rows, (2, [1.0]), (2, [0.5])], 1
    ) == brute_force_search(valid_rows, 1)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (3, [1.0])]])
def test_no_queries_or_no_candidates(spark, rows):
    assert search(spark, rows, 2) == []


def test_sample_embeddings(spark, sample):
    rows = collect_sorted(
        read_table(spark, sample, "embeddings"), "vec_id", "embedding"
    )
    assert collect_sorted(nearest_embeddings(spark, sample)) == brute_force_search(
        rows, 50
    )
