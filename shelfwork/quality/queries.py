"""Predefined data quality queries over a directory of source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfwork.clock import SAMPLE_CLOCK, Clock
from shelfwork.quality.references import check_references
from shelfwork.quality.windows import compute_window_sizes
from shelfwork.run import Run
from shelfwork.sources.tables import Tables

TIME_ZONES = ("UTC", "America/New_York", "Pacific/Auckland")


def dangling_references(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
) -> DataFrame:
    """Count the values in each foreign key column that have no match in the referenced table."""
    return check_references(Run.over(spark, data_dir, clock, out_dir))


def local_day_windows(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    zones: Sequence[str] = TIME_ZONES,
) -> DataFrame:
    """Return the date range and row count of each job's window in each time zone."""
    return compute_window_sizes(Tables(spark, data_dir), clock, zones)
