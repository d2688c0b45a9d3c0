"""Predefined queries that load the source tables or run SQL files against them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfwork.clock import SAMPLE_CLOCK, Clock
from shelfwork.new_items.report import NewItemRules
from shelfwork.operators.frames import union_all
from shelfwork.run import Run
from shelfwork.sources.snapshot import profile_columns, stage_snapshot
from shelfwork.sources.sql_reports import run_sql_report
from shelfwork.sources.tables import Tables

# Two ordinary codes, and two that would cause a syntax error or SQL injection if not parameterized.
REPORT_LOCATIONS = ("adfic", "jfic", "d'l/2", "x' OR '1'='1")


def source_snapshot_load(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the day's snapshot, overwrite it with a second load, and return row and null counts."""
    run = Run.over(spark, data_dir, clock, out_dir)
    stage_snapshot(run)
    return profile_columns(stage_snapshot(run))


def sql_file_report(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    locations: Sequence[str] = REPORT_LOCATIONS,
) -> DataFrame:
    """Return the recently added items at each location, using a SQL file report."""
    tables = Tables(spark, data_dir)
    date_params = {"first_day": NewItemRules().window(clock).first_day}
    return union_all(
        run_sql_report(
            tables, "items_added_at_location", date_params | {"location": location}
        )
        for location in locations
    )


def statuses_at_location(
    spark: SparkSession, data_dir: str, location: str = "adfic"
) -> DataFrame:
    """Count items and loans per status at ``location``, passed to a SQL file as a bind parameter."""
    return run_sql_report(
        Tables(spark, data_dir), "statuses_at_location", {"location": location}
    )


def weekly_hold_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily hold counts per pickup location week over week, using a SQL file report."""
    return run_sql_report(Tables(spark, data_dir), "weekly_hold_change", {})
