from datetime import date, datetime

import pytest

from shelfwork import Clock
from shelfwork.demand.trending import TrendingRules
from shelfwork.expiry.patrons import ExpiryRules
from shelfwork.new_items.report import NewItemRules
from shelfwork.operators.frames import create_literal_df
from tests.building import utc
from tests.comparing import collect_sorted


@pytest.mark.parametrize(
    ("run_time", "first_day"),
    [
        ("2024-01-27T23:59:59", date(2024, 1, 11)),
        ("2024-01-28T00:00:00", date(2024, 1, 18)),
        ("2024-02-03T12:00:00", date(2024, 1, 18)),
    ],
)
def test_new_items_window_advances_on_sunday(run_time, first_day):
    window = NewItemRules().window(Clock.at(run_time))
    assert (window.first_day, window.last_day) == (first_day, None)


def test_windows_use_local_date():
    clock = Clock.at("2024-01-30T12:00:00Z", "Pacific/Auckland")
    assert clock.run_id == "2024-01-30T12:00:00Z"
    assert TrendingRules().window(clock).first_day == date(2024, 1, 25)
    assert ExpiryRules().window(clock) == clock.window(
        date(2024, 3, 1), date(2024, 3, 1)
    )


def test_naive_timestamp_is_parsed_as_local_time():
    assert (
        Clock.at("2024-07-01T08:00", "America/New_York").run_id
        == "2024-07-01T12:00:00Z"
    )


def test_dst_start_day_has_23_hours(spark):
    day = date(2024, 3, 10)
    window = Clock.at("2024-03-10", "America/New_York").window(day, day)
    timestamps = [
        "2024-03-10T04:59:59",
        "2024-03-10T05:00",
        "2024-03-11T03:59:59",
        "2024-03-11T04:00",
    ]
    df = create_literal_df(
        spark, enumerate([*map(utc, timestamps), None]), "n int, at timestamp"
    )
    assert collect_sorted(df.filter(window.covers("at")), "n") == [(1,), (2,)]


def test_clock_rejects_missing_or_unknown_time_zone():
    with pytest.raises(ValueError, match="time zone or an offset"):
        Clock(datetime(2024, 1, 30))
    with pytest.raises(ValueError, match="unknown time zone"):
        Clock.at("2024-01-30", "Nowhere/Land")
