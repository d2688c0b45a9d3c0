import numpy as np
import pytest

from shelfwork.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    mark_contamination,
)
from shelfwork.llm.queries import benchmark_contamination
from shelfwork.llm.simhash import HammingIndex, WindowFingerprints
from shelfwork.llm.tables import read_table
from shelfwork.operators.frames import create_literal_df
from tests.comparing import plan_of, collect_sorted
from tests.llm.corpus import make_documents_df, mutate_text, sort_rows, generate_text


def make_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def collect_benchmark_matches(spark, rows, items, config=MatchConfig()) -> list[tuple]:
    marked_df = mark_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), config
    )
    return collect_sorted(marked_df, "doc_id", "benchmark_matches.item_id")


@pytest.mark.parametrize("size", [1, 15, 301])
def test_simhash_is_bitwise_majority_of_window(size):
    word_hashes = np.random.default_rng(1).integers(0, 2**64, 700, np.uint64)
    expected = [
        sum(
            int((window >> np.uint64(bit) & 1).sum() > size // 2) << bit
            for bit in range(64)
        )
        for window in np.lib.stride_tricks.sliding_window_view(word_hashes, size)
    ]
    assert WindowFingerprints(word_hashes, size).of_size(size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 2, 7, 9, 12])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    probes = np.tile(fingerprints, 20) ^ np.packbits(
        rng.random((4000, 64)) < radius / 64
    ).view("u8")
    within_radius = np.bitwise_count(probes[:, None] ^ fingerprints) <= radius
    assert set(zip(*HammingIndex(fingerprints, radius).search(probes))) == set(
        zip(*np.nonzero(within_radius))
    )


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(max_index_entries=5_000)]
)
def test_edge_case_rows(spark, matching):
    item = generate_text(1, 40)
    filler = generate_text(2, 70)
    items = [
        (1, item),
        (1, item),
        (2, "Lonely pair"),
        (3, None),
        (4, "?!"),
        (None, generate_text(3, 400)),
    ]
    cases = [
        (1, f"{filler} {item} {filler} {item}", [1]),
        (2, "“" + item.title().replace("Ss", "ß").replace(" ", "!! |\n") + "”", [1]),
        (3, f"{filler} {generate_text(1, 32)}", [1]),
        (4, f"{generate_text(1, 20)} {filler}", []),
        (5, " ".join(reversed(item.split())), []),
        *[(6, None, []), (7, "", []), (8, "lonely", []), (9, "pair", [])],
        *[(10, "a LONELY pair.", [2])] * 2,
        (10, filler, []),
        (None, item, [1]),
        (11, f"{generate_text(4, 16_370)} {item} {generate_text(5, 40_000)}", [1]),
        (12, generate_text(3, 400), [None]),
    ]
    actual = collect_benchmark_matches(
        spark, [case[:2] for case in cases], items, matching
    )
    assert actual == sort_rows(case[::2] for case in cases)


def test_detects_edited_benchmark_items(spark):
    items = [(n, generate_text(n, 26 + n % 30)) for n in range(200)]
    rows = [
        (n, f"{generate_text(n + 500, 30)} {mutate_text(text, n, 1)} end")
        for n, text in items
    ]
    matches = collect_benchmark_matches(spark, rows, items)
    assert all(item_ids in ([n], []) for n, item_ids in matches)
    assert sum(item_ids == [n] for n, item_ids in matches) >= 0.97 * len(items)


def test_empty_tables(spark):
    assert collect_benchmark_matches(spark, [], [(1, generate_text(1, 20))]) == []
    assert collect_benchmark_matches(spark, [(1, generate_text(1, 20))], []) == [
        (1, [])
    ]


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    documents_df = make_documents_df(
        spark, [(1, generate_text(1, 50)), (2, generate_text(2, 50)), (3, None)]
    )
    clean_df = drop_contaminated(
        documents_df, make_benchmark_df(spark, [(1, generate_text(1, 20))])
    )
    assert collect_sorted(clean_df) == collect_sorted(documents_df.filter("doc_id > 1"))


@pytest.mark.usefixtures("large_scale_paths")
def test_plan_has_single_udf_evaluation_and_no_shuffle(spark, small_sample):
    documents_df, benchmark_df = (
        read_table(spark, small_sample, name) for name in ("documents", "benchmark")
    )
    clean_df = drop_contaminated(documents_df, benchmark_df)
    for plan in map(plan_of, (clean_df, benchmark_contamination(spark, small_sample))):
        assert "Exchange" not in plan and plan.count("ArrowEvalPython (") == 1


def test_sample_documents(spark, sample):
    items = [
        text
        for (text,) in collect_sorted(read_table(spark, sample, "benchmark"), "text")
    ]
    rows = collect_sorted(read_table(spark, sample, "documents"), "doc_id", "text")
    verbatim_ids = {
        (doc_id,) for doc_id, text in rows if any(item in text for item in items)
    }
    flagged_ids = set(
        collect_sorted(
            benchmark_contamination(spark, sample).filter("contaminated"), "doc_id"
        )
    )
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )
