import hashlib
import os
import re
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwork.llm.burrows_wheeler import compute_lcp_array, build_suffix_array
from shelfwork.llm.queries import repeated_passages
from shelfwork.llm.repeats import remove_repeats
from shelfwork.llm.tables import read_table
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_documents_df,
    mutate_text,
    sort_rows,
    generate_text,
)


def brute_force_remove_repeats(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return the expected (doc_id, removed spans, kept bytes) by indexing every byte window."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in sort_rows(rows)]
    first_doc_by_window, expected = {}, []
    for doc_id, data in encoded_docs:
        keep_mask = bytearray(b"\1" * len(data))
        for start in range(len(data) - window_size + 1 if doc_id is not None else 0):
            if (
                first_doc_by_window.setdefault(
                    data[start : start + window_size], doc_id
                )
                < doc_id
            ):
                keep_mask[start : start + window_size] = bytes(window_size)
        removed_spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        expected.append((doc_id, removed_spans, bytes(compress(data, keep_mask))))
    return sort_rows(expected)


def collect_cleaned_rows(spark, rows, *args) -> list[tuple]:
    result_df = remove_repeats(make_documents_df(spark, rows), *args)
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "removed",
        "kept",
    ]
    return sort_rows(
        (row.doc_id, [tuple(span) for span in row.removed], bytes(row.kept))
        for row in result_df.collect()
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=120),
    st.integers(1, 60),
)
def test_lcp_array_matches_common_prefixes_of_adjacent_rotations(values, limit):
    text = np.array(values, np.uint8)
    suffix_array = build_suffix_array(text, limit)
    rotations = [
        (bytes(values) * (limit + 1))[start : start + limit] for start in suffix_array
    ]
    assert rotations == sorted(rotations)
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(rotations, rotations[1:])
    ]
    assert compute_lcp_array(text, suffix_array, limit).tolist() == [0, *prefix_lengths]


def test_edge_case_rows(spark):
    passage = generate_text(1, 60)
    rows = [
        (-5, "x" * 49 + "|" + "y" * 50),
        (1, f"{generate_text(2, 30)} {passage}"),
        (2, "x" * 49 + "-" + "y" * 50),
        (3, None),
        (4, ""),
        (5, f"{passage} {generate_text(3, 9)} {passage}"),
        *[(6, passage)] * 2,
        *[(7, generate_text(4, 40)), (7, generate_text(4, 41))],
        (None, passage),
        (8, generate_text(5, 30) * 3),
        *[(9, "é" + "z" * 60), (10, "ũ" + "z" * 60)],
        *[(11, "p" * 30), (12, "q" * 30), (13, "p" * 30 + "q" * 30)],
        *[
            (14, generate_text(6, 50_000)),
            (2**62, mutate_text(generate_text(6, 50_000), 1, 40)),
        ],
    ]
    assert collect_cleaned_rows(spark, rows) == brute_force_remove_repeats(rows, 50)


@pytest.mark.parametrize("size", [7, 50])
def test_frequent_passage_is_deduplicated_over_multiple_passes(
    spark, large_scale_paths, size
):
    passage = generate_text(1, 25)
    rows = [
        (
            n,
            f"{generate_text(n % 9, 4)} {mutate_text(passage, n % 7, 1)} {generate_text(n, 9)}",
        )
        for n in range(90)
    ]
    assert collect_cleaned_rows(spark, rows, size, 8) == brute_force_remove_repeats(
        rows, size
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "short")], [(1, generate_text(1, 50)), (2, generate_text(2, 50))]]
)
def test_text_without_repeats_is_unchanged(spark, rows):
    assert collect_cleaned_rows(spark, rows) == [
        (doc_id, [], text.encode()) for doc_id, text in rows
    ]


def test_sample_documents(spark, small_sample):
    rows = collect_sorted(
        read_table(spark, small_sample, "documents"), "doc_id", "text"
    )
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    assert collect_sorted(repeated_passages(spark, small_sample)) == [
        (
            n,
            sizes[n],
            sizes[n] - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for n, removed_spans, kept_bytes in brute_force_remove_repeats(rows, 50)
    ]
