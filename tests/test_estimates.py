"""Check that approximate aggregates stay within their stated error bounds of the exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from shelfwork.clock import SAMPLE_CLOCK
from shelfwork.demand import queries
from shelfwork.plans.sql import HOLDS_SQL, TITLED_HOLDS_SQL
from tests.building import utc, write_tables
from tests.comparing import collect_sorted, run_sql, to_tuples


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory) -> str:
    """Write two days of holds with far more distinct titles and patrons than the sketches can track exactly."""
    rng = random.Random(4)
    title_ids = [
        *range(60_000),
        *[title_id for title_id in range(100) for _ in range(40 + 2 * title_id)],
    ]
    rng.shuffle(title_ids)
    start = utc("2024-01-28")
    holds = [
        (
            hold_id,
            title_id,
            start + timedelta(days=2 * rng.random()),
            rng.randrange(50_000),
            "blm",
        )
        for hold_id, title_id in enumerate(title_ids)
    ]
    metadata = [(title_id, "b") for title_id in range(60_000)]
    output_dir = tmp_path_factory.mktemp("crowded")
    return write_tables(output_dir, hold_request=holds, record_metadata=metadata)


@pytest.fixture(params=["messy", "crowded"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_dated_holds(columns: str, holds_sql: str, data_dir: str) -> list[tuple]:
    return to_tuples(
        run_sql(f"SELECT {columns} FROM ({holds_sql}) WHERE placed NOTNULL", data_dir)
    )


def test_approx_trending_titles_finds_heavy_hitters_within_error_bound(spark, data_dir):
    holds = query_dated_holds("bib_record_id, placed_date", TITLED_HOLDS_SQL, data_dir)
    exact_counts = Counter(
        title_id for title_id, day in holds if day >= date(2024, 1, 24)
    )
    total = exact_counts.total()
    approx_rows = collect_sorted(queries.approx_trending_titles(spark, data_dir))
    assert {row[0] for row in approx_rows} >= {
        title_id for title_id, n in exact_counts.items() if n > total / 500
    }
    for title_id, estimate, total_holds in approx_rows:
        assert total_holds == total
        assert (
            exact_counts[title_id]
            >= total / 1000
            >= abs(estimate - exact_counts[title_id])
        )


def test_approx_weekly_requesters_within_error_bound(spark, data_dir):
    columns = "pickup_location_code, placed_date, patron_record_id"
    patrons_by_window = defaultdict(list)
    for location, day, patron in query_dated_holds(columns, HOLDS_SQL, data_dir):
        for offset in range(min(7, (SAMPLE_CLOCK.run_date - day).days + 1)):
            patrons_by_window[location, day + timedelta(days=offset)].append(patron)
    approx_rows = collect_sorted(queries.approx_weekly_requesters(spark, data_dir))
    assert len(approx_rows) == len(patrons_by_window)
    for location, last_day, hold_count, estimate in approx_rows:
        patrons = patrons_by_window[location, last_day]
        assert hold_count == len(patrons)
        assert estimate == pytest.approx(len(set(patrons)), rel=0.05, abs=2)


def test_approx_hold_age_percentiles_within_rank_error_bound(spark, data_dir):
    now = SAMPLE_CLOCK.run_time.replace(tzinfo=None)
    ages_by_group = defaultdict(list)
    for location, placed_at in query_dated_holds(
        "pickup_location_code, placed", HOLDS_SQL, data_dir
    ):
        if placed_at <= now:
            for group in ((False, location), (True, None)):
                ages_by_group[group].append((now - placed_at) // timedelta(seconds=1))
    approx_rows = collect_sorted(queries.approx_hold_age_percentiles(spark, data_dir))
    assert len(approx_rows) == len(ages_by_group)
    for is_total, location, count, *estimates in approx_rows:
        ages = sorted(ages_by_group[is_total, location])
        tolerance = 0.005 * count + 1
        assert count == len(ages)
        for quantile, age in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(ages, age) + 1
            max_rank = bisect_right(ages, age)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
