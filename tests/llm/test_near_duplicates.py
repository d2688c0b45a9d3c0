from itertools import combinations

import pyarrow as pa

from shelfwork.llm.lsh_forest import LshForestConfig
from shelfwork.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from shelfwork.llm.queries import near_duplicates
from shelfwork.llm.shingles import ShingleConfig
from shelfwork.llm.tables import read_table
from tests.comparing import collect_sorted
from tests.llm.corpus import make_documents_df, mutate_text, sort_rows, generate_text


def shingle_set(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    """Compute the expected near-duplicate groups using all-pairs Jaccard similarity."""
    doc_shingles = [(doc_id, shingle_set(text)) for doc_id, text in rows]
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [s for s in doc_shingles if s[0] is not None and s[1]], 2
    ):
        intersection_size = len(left & right)
        if 100 * intersection_size >= 75 * (len(left) + len(right) - intersection_size):
            low, high = sorted([group_ids[left_id], group_ids[right_id]])
            group_ids = {
                doc_id: low if label == high else label
                for doc_id, label in group_ids.items()
            }
    return sort_rows(
        (n, len(shingles), group_ids[n], group_ids[n] == n)
        for n, shingles in doc_shingles
    )


def test_edge_case_rows_and_threshold_boundary(spark):
    rows = [
        *[(1, None), (2, ""), (3, " \t\n"), (4, "")],
        *[(5, "Two Words"), (6, "two\x0bwords "), (7, "two words more")],
        *[(8, "É"), (9, "é"), (10, "a\xa0b"), (11, "a b")],
        *[
            (12, generate_text(1, 104)),
            (13, generate_text(1, 79)),
            (14, generate_text(2, 104)),
            (15, generate_text(2, 78)),
        ],
        *[(16, generate_text(3, 30))] * 2,
        *[
            (17, generate_text(4, 30)),
            (17, generate_text(3, 31)),
            (-1, generate_text(4, 30)),
        ],
        (None, generate_text(1, 104)),
        *[
            (20, generate_text(5, 60_000)),
            (2**62, mutate_text(generate_text(5, 60_000), 1, 900)),
        ],
        *[(40 - step, generate_text(6, int(50 * 1.2**step))) for step in range(9)],
    ]
    assert collect_sorted(
        find_near_duplicate_groups(make_documents_df(spark, rows))
    ) == brute_force_duplicate_groups(rows)


def test_skewed_lsh_buckets_match_brute_force(spark, large_scale_paths):
    original = generate_text(1, 120)
    boilerplate = generate_text(2, 90)
    texts = [mutate_text(original, n, 2 + n % 4) for n in range(150)]
    texts += [f"{boilerplate} {generate_text(n + 10, 8 + n % 30)}" for n in range(120)]
    rows = list(enumerate(texts + [generate_text(3, 20)] * 140))
    forest_config = LshForestConfig(neighbours=1, leaf_rows=2, rows_per_sort=8)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), forest=forest_config, block_bytes=60_000
    )
    assert collect_sorted(groups_df) == brute_force_duplicate_groups(rows)


def test_lsh_collision_rate_at_threshold_matches_theory():
    texts = pa.array(
        [generate_text(seed, count) for seed in range(400) for count in (104, 79)]
    )
    paths = LshForestConfig().paths(ShingleConfig().sets(texts)).to_pylist()
    buckets = [{step["region"] for step in path} for path in paths]
    collision_counts = [
        len(left & right) for left, right in zip(buckets[::2], buckets[1::2])
    ]
    assert min(collision_counts) > 0
    assert abs(sum(collision_counts) / len(collision_counts) - 32 * 0.75**4) < 0.5


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 80)
    rows = [
        (2, mutate_text(text, 1, 1)),
        (1, text),
        (1, text),
        (None, text),
        (3, None),
        (4, None),
    ]
    documents_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (1, text),
        (3, None),
        (4, None),
        (None, text),
    ]


def test_empty_input(spark):
    assert (
        collect_sorted(find_near_duplicate_groups(make_documents_df(spark, []))) == []
    )


def test_sample_documents(spark, sample):
    rows = collect_sorted(read_table(spark, sample, "documents"), "doc_id", "text")
    assert collect_sorted(
        near_duplicates(spark, sample)
    ) == brute_force_duplicate_groups(rows)
