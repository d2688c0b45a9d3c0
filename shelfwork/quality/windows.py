"""Date ranges and row counts for each job's date window, by time zone."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.clock import Clock, DayWindow
from shelfwork.demand.trending import TrendingRules
from shelfwork.expiry.patrons import ExpiryRules
from shelfwork.new_items.report import NewItemRules
from shelfwork.operators.frames import union_all
from shelfwork.sources.tables import Tables

# (job name, source table, timestamp column to filter on, function returning the date window)
_JOB_WINDOWS = (
    ("new_items", "item_record", "record_creation_date_gmt", NewItemRules().window),
    ("trending", "hold_request", "placed_gmt", TrendingRules().window),
    ("expiry", "patron_record", "expiration_date_gmt", ExpiryRules().window),
)


def compute_window_sizes(
    tables: Tables, clock: Clock, zones: Sequence[str]
) -> DataFrame:
    """Return the date range and row count of each job's window per zone, at the same instant."""
    clocks = [replace(clock, zone=zone) for zone in zones]
    return union_all(
        _compute_job_window_sizes(job, tables[table], timestamp_col, get_window, clocks)
        for job, table, timestamp_col, get_window in _JOB_WINDOWS
    )


def _compute_job_window_sizes(
    job: str,
    df: DataFrame,
    timestamp_col: str,
    get_window: Callable[[Clock], DayWindow],
    clocks: Sequence[Clock],
) -> DataFrame:
    zone_structs = [
        F.struct(
            F.lit(clock.zone).alias("time_zone"),
            F.lit(job).alias("job"),
            F.lit(clock.run_date).alias("run_date"),
            F.lit(window.first_day).alias("first_day"),
            F.lit(window.last_day).cast("date").alias("last_day"),
            F.count_if(window.covers(timestamp_col)).alias("row_count"),
        )
        for clock, window in zip(clocks, map(get_window, clocks), strict=True)
    ]
    return df.agg(F.array(*zone_structs).alias("zones")).select(F.inline("zones"))
