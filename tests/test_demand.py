import random
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest

from shelfwork.clock import SAMPLE_CLOCK
from shelfwork.demand import jobs, queues
from shelfwork.demand.trending import (
    TrendingRules,
    compute_daily_trending,
    compute_sliding_counts,
    trending,
)
from shelfwork.operators.frames import create_literal_df
from shelfwork.session import session_settings
from tests.building import utc
from tests.comparing import plan_of, collect_sorted

RECENT = utc("2024-01-24T00:00:00")
TOO_OLD = utc("2024-01-23T23:59:59")

# Item 10 is linked to both bibs 1 and 2. Record 20 is a volume.
CATALOGUE = {
    "record_metadata": [
        (1, "b", 101),
        (2, "b", 102),
        (3, "b", 100),
        (10, "i", 1),
        (20, "j", 1),
    ],
    "bib_record_property": [(1, "A", "One, two"), (2, None, "Two"), (3, "", "Three")],
    "bib_record_item_record_link": [(2, 10), (1, 10), (1, 10)],
}


def build_tables_with_holds(*holds: tuple) -> dict:
    return CATALOGUE | {
        "hold_request": [
            (hold_id, *hold) for hold_id, hold in enumerate(holds, start=1)
        ]
    }


def test_trending_rolls_up_item_holds_and_breaks_ties_by_bib_number(make_tables):
    tables = make_tables(
        **build_tables_with_holds(
            *[(1, RECENT), (10, RECENT), (3, RECENT), (3, utc("2030-01-01"))],
            *[(2, RECENT), (2, TOO_OLD), (2, None), (20, RECENT), (20, RECENT)],
        )
    )
    assert [tuple(row) for row in trending(tables, SAMPLE_CLOCK).collect()] == [
        (1, "b100a", "Three", "", 2),
        (2, "b101a", "One, two", "A", 2),
    ]
    assert trending(tables, SAMPLE_CLOCK, TrendingRules(days=8)).count() == 3
    assert (
        trending(tables, SAMPLE_CLOCK, TrendingRules(min_holds=1, length=1)).count()
        == 1
    )


@pytest.mark.parametrize(
    ("holds_of", "described", "winner"),
    [
        (lambda bib: 40 - bib, range(30), "b99a"),
        (lambda bib: 40 - bib, range(20, 30), "b79a"),
        (lambda bib: 2, range(30), "b70a"),
        (lambda bib: 2 * (bib < 3), range(30), "b97a"),
    ],
    ids=[
        "clear leader",
        "leaders undescribed",
        "tie beyond the shortlist",
        "few titles",
    ],
)
def test_candidate_pruning_does_not_change_ranking(
    spark, make_tables, holds_of, described, winner
):
    requested_bibs = [bib for bib in range(30) for _ in range(holds_of(bib))]
    tables = make_tables(
        record_metadata=[(bib, "b", 99 - bib) for bib in range(30)],
        bib_record_property=[(bib,) for bib in described],
        hold_request=[
            (hold_id, bib, RECENT) for hold_id, bib in enumerate(requested_bibs)
        ],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200"}):
        ranking_df = trending(tables, SAMPLE_CLOCK, TrendingRules(length=1))
        assert collect_sorted(ranking_df, "bib_number") == [(winner,)]


def test_export_trending_writes_expected_csv(make_run):
    run = make_run(**build_tables_with_holds((1, RECENT), (1, RECENT)))
    ranking_df = trending(run.tables, run.clock)
    (path,) = jobs.export_trending(run, ranking_df, "staff@example.org").files.paths()
    assert Path(path).read_bytes() == (
        b'rank,bib_number,title,author,holds_on_title\r\n1,b101a,"One, two",A,2\r\n'
    )


def test_single_date_backfill_preserves_other_dates_and_computes_prior_week_rank(
    make_run,
):
    before_df = jobs.backfill_history(
        make_run(**build_tables_with_holds(*[(1, TOO_OLD)] * 2))
    )
    run = make_run(**build_tables_with_holds(*[(2, TOO_OLD)] * 2, *[(2, RECENT)] * 3))
    after_df = jobs.backfill_history(run, since=date(2024, 1, 30))
    assert collect_sorted(after_df) == [
        *collect_sorted(before_df),
        (date(2024, 1, 30), 1, 2, 3, 1),
    ]


@pytest.mark.parametrize("days", [1, 3, 7])
def test_sliding_counts_are_exact_without_hash_aggregate(spark, days):
    randint = random.Random(days).randint
    counts = [
        (randint(1, 5), date(2024, 1, randint(1, 31)), randint(1, 9)) for _ in range(40)
    ]
    counts += counts[:5]
    expected = Counter()
    for bib, day, holds in counts:
        expected.update(
            {(day + timedelta(offset), bib): holds for offset in range(days)}
        )
    daily_counts_df = create_literal_df(
        spark, counts, "bib_record_id long, day date, holds_on_title long"
    )
    windows_df = compute_sliding_counts(daily_counts_df, days)
    assert collect_sorted(windows_df) == sorted(
        (*window, holds) for window, holds in expected.items()
    )
    assert "HashAggregate" not in plan_of(windows_df)


@pytest.mark.usefixtures("large_scale_paths")
@pytest.mark.parametrize("holds_each", [5, 10])
def test_daily_trending_scales_partitions_with_hold_count_without_changing_results(
    make_tables, holds_each
):
    tables = make_tables(
        **build_tables_with_holds(
            *[(1, TOO_OLD), (10, RECENT), (3, RECENT)] * holds_each
        )
    )
    date_window = SAMPLE_CLOCK.window(last_day=SAMPLE_CLOCK.run_date)
    rankings_df = compute_daily_trending(tables, date_window, holds_per_task=3)
    # Expect three repartitions: one per side of the title join, and one for the sliding windows.
    assert plan_of(rankings_df).count(f", {holds_each}), REPARTITION_BY_NUM") == 3
    assert collect_sorted(rankings_df) == collect_sorted(
        compute_daily_trending(tables, date_window)
    )
    assert collect_sorted(rankings_df)[-2:] == [
        (date(2024, 1, 30), 1, 1, holds_each, 1),
        (date(2024, 1, 30), 2, 3, holds_each, None),
    ]


def test_queue_sorts_null_dates_last_and_flags_duplicate_holds(make_tables):
    tables = make_tables(
        **build_tables_with_holds(
            (1, None, 7), (10, RECENT, 7), (1, RECENT, 8), (2, None, 7)
        )
    )
    assert collect_sorted(queues.compute_queue_positions(tables)) == [
        (1, 1, 7, 3, 3, True),
        (2, 1, 7, 1, 3, False),
        (3, 1, 8, 2, 3, False),
        (4, 2, 7, 1, 1, False),
    ]


def test_purchase_alert_requires_ratio_strictly_above_threshold(make_tables):
    rows_by_table = build_tables_with_holds(*[(1,)] * 3, *[(2,)] * 4, (3,))
    tables = make_tables(**rows_by_table, item_record=[(10, "a", "", None, "-")])
    assert collect_sorted(
        queues.find_purchase_candidates(tables), "bib_record_id", "holds_per_copy"
    ) == [
        (2, 4.0),
        (3, None),
    ]
