"""Test that each predefined query returns the same rows as its reference SQL."""

import pkgutil
from importlib import import_module

import pytest

import shelfwork
from shelfwork.ready_made import discover_queries
from tests.comparing import assert_matches_sql

# Reference SQL is named after its query, unless several queries compute the same result.
SQL_ALIASES = {
    "control_numbers": "control_fields",
    "correction_preview": "checkin_correction_run",
    "distinct_links": "links",
    "isbn_subfields": "isbn_fields",
    "isbn_texts": "isbn_lists",
    "logged_errors": "checkin_errors",
    "queued_notices": "expiry_notice_outbox",
    "stream_checkin_corrections": "checkin_cases",
    "stream_hold_ingest": "hold_outcomes",
    "stream_hold_window_counts": "hold_window_counts",
    "stream_loan_transit_match": "loan_matches",
    "stream_new_items_upsert": "new_items_report",
    "stream_trending_titles": "trending_titles",
    "trending_preview": "trending_titles",
}
# These cannot be expressed in SQL and are covered by their own packages' tests instead.
QUERIES_WITHOUT_SQL = {
    "approx_hold_age_percentiles",
    "approx_trending_titles",
    "approx_weekly_requesters",
    "hold_demand_forecast",
    "material_code_prediction",
    "outbox_dispatch",
    "report_outbox",
    "scheduled_report_deliveries",
    "title_recommendations",
}

SQL_STATEMENTS = {
    name: statement
    for module in pkgutil.walk_packages(shelfwork.__path__, "shelfwork.")
    if module.name.endswith(".sql")
    for name, statement in vars(import_module(module.name)).items()
}
QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() - QUERIES_WITHOUT_SQL)
LOOKUP_QUERIES = [
    name for name in QUERIES_WITH_SQL if QUERIES[name].__module__.endswith(".lookups")
]
MAIN_REPORTS = [
    "new_items_report",
    "trending_titles",
    "expiry_notice_outbox",
    "checkin_errors",
    "holdings_marc_export",
    "series_gaps",
]


def check(spark, name: str, data_dir: str) -> None:
    sql = SQL_STATEMENTS[f"{SQL_ALIASES.get(name, name).upper()}_SQL"]
    assert_matches_sql(QUERIES[name](spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("name", MAIN_REPORTS + LOOKUP_QUERIES)
def test_matches_sql_on_sample_tables(spark, sample, name):
    check(spark, name, sample)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_messy_tables_with_hot_keys(
    spark, messy, large_scale_paths, name
):
    check(spark, name, messy)
