"""Jobs that store and export the new-items report and prepare it for email delivery."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.delivery.outbox import (
    NEW_ITEMS,
    FULL_REPORT_KEY,
    Mailing,
    Subscription,
    make_report_file_namer,
)
from shelfwork.new_items.report import (
    REPORT_SCHEMA,
    REPORT_ORDER,
    SHELF_ORDER,
    NewItemRules,
    sorted_report,
)
from shelfwork.new_items.totals import compute_weekly_counts
from shelfwork.operators.ranking import nulls_last, with_row_number
from shelfwork.run import Run
from shelfwork.sinks.csv_files import CsvLayout
from shelfwork.sinks.files import FileSet, FileLayout
from shelfwork.sinks.tables import DayPartitionedTable, Table
from shelfwork.sinks.workbooks import WorkbookLayout

REPORT = NEW_ITEMS
# Locations whose staff receive a separate report: adult and children's fiction.
LOCATIONS = ("adfic", "jfic")

# The subject, labels, column widths and page header match the format staff are used to.
EMAIL_SUBJECT = "Weekly New Report"
CSV_LABELS = (
    "Bib Record Num",
    "location_code",
    "Call#",
    "Author",
    "Title",
    "Barcode",
    "Series Info",
    "Item Count",
    "Order Count",
    "Hold Count",
)
SHEET_LABELS = (
    "Bib Record#",
    "Location",
    "Call#",
    "Author",
    "Title",
    "Barcode",
    "Series",
    "Item Count",
    "Order Count",
    "Hold Count",
)
SHEET_WIDTHS = (10.29, 6.29, 12.71, 16.57, 24.71, 11.14, 18.47, 4.5, 4.5, 4.5)
PAGE_HEADER = "Weekly New List"

WORKBOOK_LAYOUT = WorkbookLayout(REPORT_SCHEMA, SHEET_LABELS, SHEET_WIDTHS, PAGE_HEADER)
HEADERLESS_CSV_LAYOUT = CsvLayout(REPORT_SCHEMA)
LABELLED_CSV_LAYOUT = CsvLayout(REPORT_SCHEMA, CSV_LABELS)


def get_report_table(run: Run) -> Table:
    """Return the report table for the run date."""
    return Table(run.dated_output(REPORT, "report"))


def get_report_files(run: Run, scope: str, layout: FileLayout) -> FileSet:
    """Return the run date's file set for ``scope``: ``whole``, ``locations`` or ``every_location``."""
    return FileSet(run.dated_output(REPORT, f"{scope}_{layout.name}"), layout)


def get_history_table(run: Run) -> DayPartitionedTable:
    """Return the table of weekly counts per location, partitioned by ``report_sunday``."""
    return DayPartitionedTable(run.output(REPORT, "history"), "report_sunday")


def store_report(run: Run, rules: NewItemRules = NewItemRules()) -> DataFrame:
    """Overwrite the run date's report table unless it can be reused, and return its rows."""
    table = get_report_table(run)
    if run.can_reuse(table):
        return table.read()
    return table.replace(sorted_report(run.tables, run.clock, rules), run.clock.run_id)


def export_full_report(
    run: Run, report_df: DataFrame, layout: FileLayout, recipients: str
) -> Mailing:
    """Export all locations as a single output and return a mailing to queue for ``recipients``."""
    files = get_report_files(run, "whole", layout)
    if not run.can_reuse(files, [FULL_REPORT_KEY]):
        files.write(
            with_row_number(report_df, [], nulls_last(*REPORT_ORDER)),
            F.lit(FULL_REPORT_KEY),
            make_report_file_namer(run, REPORT),
            only_keys=[FULL_REPORT_KEY],
            label=run.clock.run_id,
        )
    return Mailing(files, EMAIL_SUBJECT, [Subscription(REPORT, recipients)])


def export_locations(
    run: Run,
    report_df: DataFrame,
    layout: FileLayout,
    recipients_by_location: Mapping[str, str],
) -> Mailing:
    """Export one output per location in ``recipients_by_location``, keeping other locations' files."""
    files = get_report_files(run, "locations", layout)
    if not run.can_reuse(files, recipients_by_location):
        files.write(
            _with_shelf_position(
                report_df.filter(F.col("location_code").isin(*recipients_by_location))
            ),
            F.col("location_code"),
            make_report_file_namer(run, REPORT),
            only_keys=list(recipients_by_location),
            label=run.clock.run_id,
        )
    subscriptions = [
        Subscription(REPORT, recipients_by_location[location], location)
        for location in recipients_by_location
    ]
    return Mailing(files, EMAIL_SUBJECT, subscriptions)


def export_all_locations(
    run: Run, report_df: DataFrame, layout: FileLayout = LABELLED_CSV_LAYOUT
) -> DataFrame:
    """Overwrite the output of every location with rows and return a per-location manifest summary."""
    files = get_report_files(run, "every_location", layout)
    files.write(
        _with_shelf_position(report_df),
        F.col("location_code"),
        make_report_file_namer(run, REPORT),
        totals=[
            F.sum("item_count").alias("item_count"),
            F.min_by("bib_record_num", "position").alias("first_bib"),
            F.max_by("bib_record_num", "position").alias("last_bib"),
        ],
        label=run.clock.run_id,
    )
    return (
        files.manifest()
        .groupBy(F.col("key").alias("location_code"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("item_count").alias("item_count"),
            F.min_by("first_bib", "piece").alias("first_bib"),
            F.max_by("last_bib", "piece").alias("last_bib"),
        )
    )


def backfill_history(
    run: Run, since: date | None = None, rules: NewItemRules = NewItemRules()
) -> DataFrame:
    """Overwrite weeks from ``since`` (default: all) to the run date and return the full history."""
    backfill_window = run.clock.window(since, run.clock.latest_sunday)
    history_table = get_history_table(run)
    history_table.replace_days(
        compute_weekly_counts(run.tables, backfill_window, rules),
        backfill_window,
        run.clock.run_id,
    )
    return history_table.read()


def _with_shelf_position(report_df: DataFrame) -> DataFrame:
    return with_row_number(report_df, ["location_code"], nulls_last(*SHELF_ORDER))
