import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement, pairwise

import pytest
from pyspark.sql import functions as F

from shelfwork.operators.components import connected_groups
from shelfwork.operators.cooccurrence import cooccurrence_counts
from shelfwork.operators.frames import broadcast_if_small, create_literal_df
from shelfwork.operators.ranking import nulls_last, top_n_per_group, with_row_number
from shelfwork.operators.skew import (
    hot_keys,
    two_sided_salted_join,
    salted_join,
    sort_and_replicate,
)
from shelfwork.session import session_settings
from tests.comparing import plan_of, collect_sorted

pytestmark = pytest.mark.usefixtures("large_scale_paths")


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 3,000 rows: half have key 7 and a fifth have a null key."""
    keys = [7] * 1500 + [None] * 600 + [number % 300 for number in range(900)]
    return create_literal_df(spark, enumerate(keys), "id long, key long")


def largest_partition_share(df) -> float:
    partition_sizes = Counter(collect_sorted(df.select(F.spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_detects_hot_keys(lopsided):
    assert hot_keys(lopsided, "key") == [7, None]


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, lopsided, how):
    rows = [(7, "a"), (7, "b"), (8, "c"), (999, "d"), (None, "e")]
    lookup_df = create_literal_df(spark, rows, "key long, name string")
    joined_df = salted_join(lopsided, lookup_df, "key", how, by="id")
    assert collect_sorted(joined_df) == collect_sorted(
        lopsided.join(lookup_df, "key", how)
    )


def test_two_sided_salted_join_matches_plain_join(spark, lopsided):
    right_df = create_literal_df(
        spark, enumerate([7] * 5 + [8] * 20 + [9, None]), "n long, key long"
    )
    joined_df = two_sided_salted_join(
        lopsided, right_df, "key", by=("id", "n"), like=(lopsided, right_df)
    )
    assert collect_sorted(joined_df) == collect_sorted(lopsided.join(right_df, "key"))


def test_salted_join_distributes_hot_key_across_partitions(spark, lopsided):
    lookup_df = create_literal_df(spark, [(7, "a")], "key long, name string")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert largest_partition_share(lopsided.join(lookup_df, "key", "left")) > 0.5
        assert (
            largest_partition_share(
                salted_join(lopsided, lookup_df, "key", "left", by="id")
            )
            < 0.15
        )


def test_row_numbers_are_exact_across_partitions(lopsided):
    numbered_df = with_row_number(lopsided, ["key"], [F.desc("id")], group_size="size")
    ids_by_key = defaultdict(list)
    for row_id, key in reversed(collect_sorted(lopsided)):
        ids_by_key[key].append(row_id)
    expected = [
        (row_id, position, len(ids))
        for ids in ids_by_key.values()
        for position, row_id in enumerate(ids, start=1)
    ]
    assert collect_sorted(numbered_df, "id", "position", "size") == sorted(expected)


def test_cumulative_share_over_all_rows(spark):
    amounts = [number % 17 + 1 for number in range(200)]
    df = create_literal_df(spark, enumerate(amounts), "id long, amount long")
    shares = collect_sorted(
        with_row_number(df, [], ["id"], share_of="amount"), "id", "cumulative_share"
    )
    expected = [total / sum(amounts) for total in accumulate(amounts)]
    assert [share for _, share in shares] == pytest.approx(expected)


@pytest.mark.parametrize("length", [3, 1200])
def test_top_n_per_group_with_small_and_large_n(lopsided, length):
    top_df = top_n_per_group(lopsided, ["key"], nulls_last("id"), length)
    assert collect_sorted(top_df.filter("key = 7"), "id", "rank") == [
        (n, n + 1) for n in range(length)
    ]
    assert top_df.filter("key IS NULL").count() == min(length, 600)


def test_replicated_rows_are_sorted_numbered_and_distributed(spark):
    df = create_literal_df(
        spark, [("b", 45_001), ("a", 1), ("c", 2)], "name string, copies long"
    )
    replicated_df = sort_and_replicate(df, F.col("copies"), ["name"])
    expected = [("a", 1), *[("b", n) for n in range(1, 45_002)], ("c", 1), ("c", 2)]
    assert [
        tuple(row) for row in replicated_df.select("name", "copy").collect()
    ] == expected
    assert largest_partition_share(replicated_df) < 0.5


def brute_force_groups(memberships) -> list[tuple]:
    nodes_by_value = defaultdict(set)
    for node, value in memberships:
        if value is not None:
            nodes_by_value[value].add(node)
    groups = []
    for nodes in nodes_by_value.values():
        overlapping = [group for group in groups if group & nodes]
        groups = [group for group in groups if not group & nodes] + [
            nodes.union(*overlapping)
        ]
    return sorted(
        (n, min(group), len(group)) for group in groups if len(group) > 1 for n in group
    )


def test_connected_groups_with_chains_hub_and_small_chunks(spark):
    rng = random.Random(3)
    shuffled = rng.sample(range(1000, 1200), 200)
    memberships = [
        *[
            (node, f"sorted{a}")
            for a, b in pairwise(range(-100, 100))
            for node in (a, b)
        ],
        *[(node, f"shuffled{a}") for a, b in pairwise(shuffled) for node in (a, b)],
        *[(node, "hub") for node in range(2000, 2400)] * 2,
        *[(rng.randrange(3000, 3200), str(rng.randrange(200))) for _ in range(250)],
        *[
            (-(2**63), "extremes"),
            (2**63 - 1, "extremes"),
            (1, None),
            (2000, None),
            (9, "alone"),
        ],
    ]
    df = create_literal_df(spark, memberships, "id long, value string")
    groups_df = connected_groups(df, "id", "value", arcs_per_chunk=100)
    assert collect_sorted(groups_df) == brute_force_groups(memberships)


@pytest.mark.parametrize("labels_per_tile", [3, 1_000])
def test_cooccurrence_with_labels_spanning_multiple_blocks(spark, labels_per_tile):
    rng = random.Random(5)
    rows = [
        (rng.randrange(9000), f"l{int(rng.random() ** 3 * 9000)}")
        for _ in range(30_000)
    ]
    labels_by_subject = defaultdict(set)
    for subject, label in rows:
        labels_by_subject[subject].add(label)
    expected = Counter(
        pair
        for labels in labels_by_subject.values()
        for pair in combinations_with_replacement(sorted(labels), 2)
    )
    df = create_literal_df(spark, [*rows, (-1, None)], "subject long, label string")
    counts_df = cooccurrence_counts(df, "subject", "label", labels_per_tile)
    assert {
        (a, b): subject_count for a, b, subject_count in collect_sorted(counts_df)
    } == expected


@pytest.mark.parametrize(("limit", "is_broadcast"), [("100k", True), ("1k", False)])
def test_broadcast_depends_on_measured_size(spark, lopsided, limit, is_broadcast):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        right_df = broadcast_if_small(lopsided)
    assert (
        "Broadcast" in plan_of(spark.range(10).join(right_df, "id"))
    ) == is_broadcast
