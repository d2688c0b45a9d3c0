"""CSV and workbook exports for staff. Each query writes its files and reads them back."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.checkins.audits import find_uncorrected_checkins
from shelfwork.clock import SAMPLE_CLOCK, Clock
from shelfwork.delivery.outbox import FULL_REPORT_KEY, make_report_file_namer
from shelfwork.demand.trending import rank_titles_by_pickup_location
from shelfwork.expiry.patrons import contact_list, find_unreachable_patrons
from shelfwork.functions.codes import extract_library_code
from shelfwork.operators.frames import materialize
from shelfwork.operators.ranking import nulls_last, with_row_number
from shelfwork.run import Run
from shelfwork.sinks.csv_files import CsvLayout
from shelfwork.sinks.files import FileSet, FileLayout
from shelfwork.sinks.workbooks import WorkbookLayout

_TRENDING_WORKBOOK_LAYOUT = WorkbookLayout(
    "rank BIGINT, title STRING, author STRING, holds_on_title BIGINT",
    labels=("Rank", "Title", "Author", "Holds"),
    widths=(6, 50, 30, 8),
    page_header="Trending at this library",
)


def expiring_contacts_csv(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the day's expiring patrons, sorted by name, as a headerless CSV for a mail merge."""
    run = Run.over(spark, data_dir, clock, out_dir)
    contacts = contact_list(run.tables, clock)
    export_df = with_row_number(
        contacts, [], nulls_last("last_name", "first_name", "patron_id")
    )
    return _export_single_file(
        run, "expiring_contacts", export_df, CsvLayout(contacts.schema.toDDL())
    )


def unreachable_patrons_csv(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the expiring patrons who must be notified in person as a CSV with a header."""
    run = Run.over(spark, data_dir, clock, out_dir)
    patrons = find_unreachable_patrons(run.tables, clock)
    layout = CsvLayout(patrons.schema.toDDL(), patrons.columns)
    return _export_single_file(
        run, "unreachable_patrons", with_row_number(patrons, [], ["patron_id"]), layout
    )


def manual_checkin_lists(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the failed check-ins that need manual correction as one CSV per library."""
    run = Run.over(spark, data_dir, clock, out_dir)
    items = find_uncorrected_checkins(run.tables, clock)
    items_with_library = items.withColumn(
        "library", extract_library_code("location_code")
    )
    export_df = with_row_number(items_with_library, ["library"], ["item_id"])
    layout = CsvLayout(items.schema.toDDL(), items.columns)
    return _export_by_key(run, "manual_checkins", export_df, layout, "library")


def trending_workbooks(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the trending titles as one workbook per pickup location."""
    run = Run.over(spark, data_dir, clock, out_dir)
    ranked_titles = materialize(rank_titles_by_pickup_location(run.tables, clock))
    export_df = ranked_titles.withColumn("position", F.col("rank"))
    return _export_by_key(
        run,
        "local_trending",
        export_df,
        _TRENDING_WORKBOOK_LAYOUT,
        "pickup_location_code",
    )


def _export_single_file(
    run: Run, name: str, df: DataFrame, layout: FileLayout
) -> DataFrame:
    return _write_and_read(
        run, name, df, layout, F.lit(FULL_REPORT_KEY), [FULL_REPORT_KEY]
    ).drop("key")


def _export_by_key(
    run: Run, name: str, df: DataFrame, layout: FileLayout, key: str
) -> DataFrame:
    return _write_and_read(run, name, df, layout, F.col(key), None).withColumnRenamed(
        "key", key
    )


def _write_and_read(
    run: Run,
    name: str,
    df: DataFrame,
    layout: FileLayout,
    key: Column,
    keys: Sequence[str] | None,
) -> DataFrame:
    files = FileSet(run.dated_output("handouts", name), layout)
    files.write(
        df,
        key,
        make_report_file_namer(run, name),
        only_keys=keys,
        label=run.clock.run_id,
    )
    return files.read()
