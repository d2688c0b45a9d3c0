"""Entry points for running new-items queries against a directory of source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfwork.clock import SAMPLE_CLOCK, Clock
from shelfwork.delivery.outbox import STAFF_ADDRESSES, queue_deliveries
from shelfwork.new_items import jobs, totals
from shelfwork.new_items.jobs import LOCATIONS
from shelfwork.new_items.report import (
    REPORT_ORDER,
    NewItemRules,
    build_location_report,
    report_rows,
    sorted_report,
)
from shelfwork.operators.ranking import nulls_last
from shelfwork.run import Run
from shelfwork.sinks.files import FileSet, FileLayout
from shelfwork.sources.tables import Tables


def new_items_report(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    rules: NewItemRules = NewItemRules(),
) -> DataFrame:
    """Return titles with new copies, including barcodes, series and item, order and hold counts."""
    return sorted_report(Tables(spark, data_dir), clock, rules)


def new_items_by_location(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    locations: Sequence[str] = LOCATIONS,
) -> DataFrame:
    """Build the new-items report for the given locations in a single pass."""
    report_df = build_location_report(Tables(spark, data_dir), clock, locations)
    return report_df.orderBy(*nulls_last(*REPORT_ORDER))


def new_items_workbook(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the report as a workbook, queue it for staff, and read its rows back."""
    run = Run.over(spark, data_dir, clock, out_dir)
    mailing = jobs.export_full_report(
        run, report_rows(run.tables, clock), jobs.WORKBOOK_LAYOUT, STAFF_ADDRESSES
    )
    queue_deliveries(run, mailing)
    return mailing.files.read().drop("key")


def new_items_location_workbooks(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
    locations: Sequence[str] = LOCATIONS,
) -> DataFrame:
    """Write and queue a workbook per location, and read their rows back."""
    run = Run.over(spark, data_dir, clock, out_dir)
    return _mail_locations(run, jobs.WORKBOOK_LAYOUT, locations).read().drop("key")


def new_items_location_csv(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
    locations: Sequence[str] = LOCATIONS,
) -> DataFrame:
    """Write and queue a headerless CSV per location, and read their rows back."""
    run = Run.over(spark, data_dir, clock, out_dir)
    return (
        _mail_locations(run, jobs.HEADERLESS_CSV_LAYOUT, locations).read().drop("key")
    )


def new_items_location_csv_header(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
    locations: Sequence[str] = LOCATIONS,
) -> DataFrame:
    """Write and queue a CSV with a header per location, and read the records back as raw text."""
    run = Run.over(spark, data_dir, clock, out_dir)
    files = _mail_locations(run, jobs.LABELLED_CSV_LAYOUT, locations)
    return files.read(jobs.LABELLED_CSV_LAYOUT.read_text).withColumnRenamed(
        "key", "location_code"
    )


def new_items_every_location_export(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a sorted CSV for every location in the network, and return a summary of each output."""
    run = Run.over(spark, data_dir, clock, out_dir)
    return jobs.export_all_locations(run, report_rows(run.tables, clock))


def new_items_location_totals(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Return per-location and network-wide report totals, without double counting."""
    return totals.compute_location_totals(Tables(spark, data_dir), clock)


def new_items_left_out(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Return new copies excluded from the report, with the missing catalogue data as the reason."""
    return totals.find_excluded_copies(Tables(spark, data_dir), clock)


def new_items_weekly_backfill(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill the history table of weekly counts per location."""
    return jobs.backfill_history(Run.over(spark, data_dir, clock, out_dir))


def _mail_locations(run: Run, layout: FileLayout, locations: Sequence[str]) -> FileSet:
    recipients_by_location = dict.fromkeys(locations, STAFF_ADDRESSES)
    report_df = build_location_report(run.tables, run.clock, locations)
    mailing = jobs.export_locations(run, report_df, layout, recipients_by_location)
    queue_deliveries(run, mailing)
    return mailing.files
