"""Approximate demand metrics from daily sketches whose size is independent of hold volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.clock import Clock, DayWindow
from shelfwork.functions.dates import (
    to_local_date,
    seconds_between,
    sliding_window_end_dates,
)
from shelfwork.operators.frames import with_total_row
from shelfwork.plans.holds import get_holds_in_window, get_holds_with_titles
from shelfwork.sources.tables import Tables

# With these sizes, a daily sketch overcounts a title by at most 1/4,600 of the day's holds, and a
# title that is not retained has at most 1/2,000 of them. Both bounds hold when summed over days.
_MAX_TRACKED_TITLES = 12_000
_MAX_RETAINED_TITLES = 4_000
# Midpoint between the "always reported" (1/500) and "never reported" (1/1,000) shares of all holds.
_HEAVY_HITTER_THRESHOLD = 0.0015

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_PATRON_SKETCH_BITS = 14
# The rank error of a percentile is at most 1/2,000 of the row count.
_PERCENTILE_ACCURACY = 2_000
_PERCENTILES = (50, 90, 99)


def title_summaries(tables: Tables, date_range: DayWindow) -> DataFrame:
    """Aggregate holds on titles by ``day`` into a total and top-k title counts (``frequent``)."""
    top_titles = F.expr(
        f"approx_top_k(bib_record_id, {_MAX_RETAINED_TITLES}, {_MAX_TRACKED_TITLES})"
    )
    return (
        get_holds_with_titles(tables, date_range)
        .groupBy(to_local_date("placed_gmt", date_range.zone).alias("day"))
        .agg(F.count("*").alias("holds"), top_titles.alias("frequent"))
    )


def estimate_heavy_hitters(summaries_df: DataFrame) -> DataFrame:
    """Merge ``title_summaries`` to find the most requested titles.

    The result includes every title with over 1/500 of all holds and none with under 1/1,000.
    """
    total_holds = summaries_df.agg(F.sum("holds")).scalar()
    return (
        summaries_df.select(F.inline("frequent"))
        .groupBy(F.col("item").alias("bib_record_id"))
        .agg(F.sum("count").alias("estimated_holds"))
        .withColumn("total_holds", total_holds)
        .filter(
            F.col("estimated_holds") >= F.col("total_holds") * _HEAVY_HITTER_THRESHOLD
        )
    )


def requester_summaries(tables: Tables, date_range: DayWindow) -> DataFrame:
    """Aggregate holds by pickup location and ``day`` into a count and a ``patrons`` HLL sketch."""
    return (
        get_holds_in_window(tables, date_range)
        .groupBy(
            "pickup_location_code",
            to_local_date("placed_gmt", date_range.zone).alias("day"),
        )
        .agg(
            F.count("*").alias("holds"),
            F.hll_sketch_agg("patron_record_id", _PATRON_SKETCH_BITS).alias("patrons"),
        )
    )


def estimate_rolling_requesters(
    summaries_df: DataFrame, end_dates: DayWindow, window_days: int = 7
) -> DataFrame:
    """Merge ``requester_summaries`` into hold and distinct patron counts per rolling window."""
    return (
        summaries_df.withColumn(
            "last_day", F.explode(sliding_window_end_dates("day", window_days))
        )
        .filter(end_dates.covers_day(F.col("last_day")))
        .groupBy("pickup_location_code", "last_day")
        .agg(
            F.sum("holds").alias("hold_count"),
            F.hll_sketch_estimate(F.hll_union_agg("patrons")).alias(
                "estimated_patrons"
            ),
        )
    )


def estimate_hold_age_percentiles(tables: Tables, clock: Clock) -> DataFrame:
    """Estimate p50, p90 and p99 hold ages in seconds, per pickup location and network-wide."""
    ages_df = (
        tables["hold_request"]
        .filter(F.col("placed_gmt") <= clock.run_time)
        .withColumn("age", seconds_between("placed_gmt", F.lit(clock.run_time)))
    )
    quantiles = [percentile / 100 for percentile in _PERCENTILES]
    estimates = F.percentile_approx("age", quantiles, _PERCENTILE_ACCURACY)
    agg_exprs = [
        F.count("*").alias("hold_count"),
        *[
            F.get(estimates, index).alias(f"p{percentile}_seconds")
            for index, percentile in enumerate(_PERCENTILES)
        ],
    ]
    return with_total_row(
        ages_df.groupBy("pickup_location_code").agg(*agg_exprs), ages_df.agg(*agg_exprs)
    )
