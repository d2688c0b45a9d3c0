"""Test the physical plans of the main queries when no table is small enough to broadcast."""

import re

import pytest

from shelfwork import Tables
from shelfwork.checkins.errors import failed_checkins
from shelfwork.checkins.queries import checkin_errors
from shelfwork.clock import SAMPLE_CLOCK
from shelfwork.demand.trending import trending, rank_titles_by_pickup_location
from shelfwork.expiry.patrons import contact_list
from shelfwork.holdings.extract import build_profile_extract, with_marc_record
from shelfwork.holdings.profiles import PROFILES
from shelfwork.new_items.queries import new_items_by_location
from shelfwork.new_items.report import report_rows, sorted_report
from tests.comparing import plan_of

pytestmark = pytest.mark.usefixtures("large_scale_paths")


def marc_extract(tables, _):
    return with_marc_record(build_profile_extract(tables, PROFILES))


@pytest.mark.parametrize(
    ("report", "pushed_filter", "unread_column"),
    [
        (sorted_report, "GreaterThanOrEqual(record_creation_date_gmt", "placed_gmt"),
        (trending, "GreaterThanOrEqual(placed_gmt", "patron_record_id"),
        (contact_list, "LessThan(expiration_date_gmt", "barcode"),
        (failed_checkins, "StringContains(field_content,IN TRANSIT)", "location_code"),
        (marc_extract, "StringStartsWith(location_code,blm)", "best_title"),
    ],
)
def test_main_reports_use_pushdown_pruning_and_equi_joins_without_python_udfs(
    spark, small_sample, report, pushed_filter, unread_column
):
    plan = plan_of(report(Tables(spark, small_sample), SAMPLE_CLOCK))
    assert pushed_filter in plan
    assert not any(unread_column in line for line in re.findall("ReadSchema: .*", plan))
    assert not re.search("Broadcast|Cartesian|Python|Arrow|SinglePartition", plan)


def test_location_filter_is_pushed_down_to_item_scan(spark, small_sample):
    assert "In(location_code, [adfic,jfic])" in plan_of(
        new_items_by_location(spark, small_sample)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_sample):
    tables = Tables(spark, small_sample)
    assert "TakeOrderedAndProject" in plan_of(trending(tables, SAMPLE_CLOCK))
    assert "50, Partial" in plan_of(
        rank_titles_by_pickup_location(tables, SAMPLE_CLOCK)
    )


def test_holds_are_scanned_and_shuffled_once_for_copies_and_titles(spark, small_sample):
    report_df = report_rows(Tables(spark, small_sample), SAMPLE_CLOCK)
    assert report_df.collect()
    executed_plan = (
        report_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    )
    assert len(re.findall(r"FileScan parquet \[record_id#\d+L\]", executed_plan)) == 1


def test_checkin_errors_reads_materialised_notes(spark, sample):
    errors_df = checkin_errors(spark, sample)
    assert any("item_record" in path for path in errors_df.inputFiles())
    assert not any("varfield" in path for path in errors_df.inputFiles())
    assert (
        errors_df.collect()
        == failed_checkins(Tables(spark, sample), SAMPLE_CLOCK).collect()
        != []
    )
