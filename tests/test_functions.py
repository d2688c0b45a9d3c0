import html
import re
from datetime import date, datetime
from urllib.parse import quote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwork.functions import dates, identifiers, text, transit
from shelfwork.operators.frames import create_literal_df
from tests.building import EDGE_CASE_TEXTS, utc
from tests.comparing import to_tuples


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = create_literal_df(spark, zip(values), f"value {data_type}")
    return [
        result for (result,) in to_tuples(df.select(function(F.col("value"))).toArrow())
    ]


def assert_maps_to_expected(spark, function, cases: dict, data_type="string") -> None:
    assert (
        dict(
            zip(
                cases,
                apply_column_function(spark, function, cases, data_type),
                strict=True,
            )
        )
        == cases
    )


def test_exported_isbn_matches_only_at_start_of_string(spark):
    cases = {
        "9780306406157 (pbk.)": "9780306406157",
        "080442957X": "080442957X",
        "080442957x": None,
        "978-0-306-40615-7": None,
        " 0306406152": None,
        "note\n0306406152": None,
        "12345678901": "12345678901",
        "97803064061579": "9780306406157",
        "123456789|q": "123456789|",
        None: None,
    }
    assert_maps_to_expected(spark, identifiers.exported_isbn, cases)


def test_isbn_validation_status(spark):
    cases = {
        "ISBN 978-0-306-40615-7": "valid",
        "0-8044-2957-x (pbk.)": "valid",
        "9780306406158": "bad_check",
        "0306406153": "bad_check",
        "9770306406157": "bad_form",
        "978030640615X": "bad_form",
        "unknown": "missing",
        None: "missing",
    }
    assert_maps_to_expected(
        spark,
        lambda c: identifiers.isbn_validation_status(
            identifiers.extract_isbn_candidate(c)
        ),
        cases,
    )


def test_isbn13_conversion_recomputes_check_digit(spark):
    cases = {"0306406152": "9780306406157", "080442957X": "9780804429573"}
    assert_maps_to_expected(spark, identifiers.as_isbn13, cases)


def test_isbn_list_stops_at_first_empty_entry(spark):
    cases = {"": [], "1|2": ["1", "2"], "1||2": ["1"], "1|": ["1"], None: None}
    assert_maps_to_expected(spark, identifiers.listed_isbns, cases)


def test_parse_note_timestamp(spark):
    cases = {
        "Mon Jan 29 2024 03:05PM": datetime(2024, 1, 29, 15, 5),
        "  fri JAN 9  2024 3:05pm ": datetime(2024, 1, 9, 15, 5),
        "Mon Jan 29 2024 12:05AM": datetime(2024, 1, 29, 0, 5),
        "Mon Jan 29 2024 12:00PM": datetime(2024, 1, 29, 12, 0),
        "Thu Feb 29 2024 01:00AM": datetime(2024, 2, 29, 1, 0),
        "Wed Feb 29 2023 01:00AM": None,
        "Mon Jan 29 2024 00:05AM": None,
        "Mon Jan 29 2024 03:05 PM": None,
        "Mon Jan 29 24 03:05PM": None,
        "Jan 29 2024 03:05PM": None,
        "": None,
    }
    suffix = F.lit(": IN TRANSIT from a to b")
    assert_maps_to_expected(
        spark,
        lambda ts: transit.parse_note_timestamp(F.concat(ts, suffix), "UTC"),
        cases,
    )


def test_parse_note_timestamp_uses_local_time_zone(spark):
    cases = {"Mon Jan 29 2024 03:05PM: IN TRANSIT": datetime(2024, 1, 29, 20, 5)}
    assert_maps_to_expected(
        spark,
        lambda note: transit.parse_note_timestamp(note, "America/New_York"),
        cases,
    )


def test_extracts_note_origin_and_destination(spark):
    cases = {
        "x: IN TRANSIT from desk 2 to main": ["desk 2", "main"],
        "x: IN TRANSIT from photo to main": ["photo", ""],
        "x: IN TRANSIT from a to b to be mended": ["a", "b "],
        "x: IN TRANSIT": ["", ""],
    }
    extractors = (transit.note_origin, transit.note_destination)
    assert_maps_to_expected(
        spark, lambda note: F.array(*[extract(note) for extract in extractors]), cases
    )


@pytest.mark.parametrize(
    ("zone", "day", "written"),
    [
        ("UTC", date(2024, 1, 29), "2024-01-29 23:05:09+00"),
        ("America/New_York", date(2024, 1, 29), "2024-01-29 18:05:09-05"),
        ("Asia/Kolkata", date(2024, 1, 30), "2024-01-30 04:35:09+05:30"),
    ],
)
def test_local_time_ignores_session_time_zone(
    spark, large_scale_paths, zone, day, written
):
    instant = utc("2024-01-29T23:05:09.999999")
    assert_maps_to_expected(
        spark, lambda ts: dates.to_local_date(ts, zone), {instant: day}, "timestamp"
    )
    cases = {instant: written, None: None}
    assert_maps_to_expected(
        spark, lambda ts: dates.format_local_timestamp(ts, zone), cases, "timestamp"
    )


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.text(), max_size=30))
def test_escaping_matches_stdlib(spark, texts):
    texts = [*texts, *filter(None, EDGE_CASE_TEXTS), "*~+ %7E"]
    assert apply_column_function(spark, text.percent_encode, texts) == [
        quote(value, safe="") for value in texts
    ]
    assert apply_column_function(spark, text.escape_html, texts) == [
        html.escape(value) for value in texts
    ]


def test_file_names_are_sanitized_and_unique(spark):
    codes = [
        *EDGE_CASE_TEXTS,
        "adfic",
        "ADFIC",
        "adfic ",
        "adfic\n",
        "../x",
        "no-code",
        "x" * 500,
    ]
    names = apply_column_function(spark, text.file_safe, codes)
    assert len(set(names)) == len(codes)
    assert all(re.fullmatch("[a-z0-9-]{1,50}", name) for name in names)
    assert "adfic" in names


def test_template_values_are_not_expanded_as_placeholders(spark):
    cases = {"{a} %s": "{a} %s is 100% {a}", None: " is 100% {a}"}
    assert_maps_to_expected(
        spark,
        lambda value: text.render_template("{a} is 100% {{a}}", {"a": value}),
        cases,
    )
    with pytest.raises(ValueError, match="unknown slot"):
        text.render_template("{b}", {"a": F.lit("")})


def test_recipient_line_preserves_order(spark):
    cases = {" b@example.org\ta@example.org\n": "b@example.org, a@example.org", " ": ""}
    assert_maps_to_expected(spark, text.recipient_line, cases)
