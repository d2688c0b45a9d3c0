"""Entry points for demand queries over a directory of source tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfwork.clock import SAMPLE_CLOCK, Clock
from shelfwork.delivery.outbox import STAFF_ADDRESSES, queue_deliveries
from shelfwork.demand import estimates, jobs, pull_lists, queues, trending
from shelfwork.demand.trending import TrendingRules
from shelfwork.operators.frames import materialize
from shelfwork.run import Run
from shelfwork.sources.tables import Tables

# Train models as of a week ago, so that the holds placed since then serve as a holdout set.
WEEK_AGO_CLOCK = SAMPLE_CLOCK.shifted(timedelta(weeks=-1))


def trending_titles(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
    rules: TrendingRules = TrendingRules(),
) -> DataFrame:
    """Rank the week's most requested titles, write them as CSV and queue the file for staff."""
    run = Run.over(spark, data_dir, clock, out_dir)
    ranking_df = materialize(trending.trending(run.tables, clock, rules))
    queue_deliveries(run, jobs.export_trending(run, ranking_df, STAFF_ADDRESSES))
    return ranking_df


def trending_by_pickup_location(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Rank the week's most requested titles within each pickup location."""
    return trending.rank_titles_by_pickup_location(Tables(spark, data_dir), clock)


def trending_daily_backfill(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill the trending ranking for every past day, including ranks from a week earlier."""
    return jobs.backfill_history(Run.over(spark, data_dir, clock, out_dir))


def trending_works(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Rank trending titles after merging duplicate catalogue records of the same work."""
    return trending.rank_merged_works(Tables(spark, data_dir), clock)


def hold_queue_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hold's position in its title's queue, with duplicate requests flagged."""
    return queues.compute_queue_positions(Tables(spark, data_dir))


def item_hold_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the holds that each copy could fill."""
    return queues.compute_demand_per_copy(Tables(spark, data_dir))


def title_demand_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all requested titles by hold count, with the cumulative share of total demand."""
    return queues.rank_titles_by_demand(Tables(spark, data_dir))


def purchase_alert(spark: SparkSession, data_dir: str, ratio: float = 3) -> DataFrame:
    """Return the titles whose holds exceed ``ratio`` times their usable copies plus open orders."""
    return queues.find_purchase_candidates(Tables(spark, data_dir), ratio)


def approx_trending_titles(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
) -> DataFrame:
    """Estimate the week's most requested titles from stored daily summaries."""
    date_range = TrendingRules().window(clock)
    summary_table = jobs.store_title_summaries(
        Run.over(spark, data_dir, clock, out_dir), date_range
    )
    return estimates.estimate_heavy_hitters(summary_table.read(date_range))


def approx_weekly_requesters(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
) -> DataFrame:
    """Estimate distinct requesters per library and rolling week from stored daily summaries."""
    date_range = clock.window(last_day=clock.run_date)
    summary_table = jobs.store_requester_summaries(
        Run.over(spark, data_dir, clock, out_dir), date_range
    )
    return estimates.estimate_rolling_requesters(
        summary_table.read(date_range), date_range
    )


def approx_hold_age_percentiles(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Estimate the p50, p90 and p99 ages of open holds, per library and overall."""
    return estimates.estimate_hold_age_percentiles(Tables(spark, data_dir), clock)


def hold_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = WEEK_AGO_CLOCK,
    out_dir: str | None = None,
) -> DataFrame:
    """Forecast each title's holds for the week starting on the run date, alongside the actuals."""
    return jobs.store_forecast(Run.over(spark, data_dir, clock, out_dir))


def title_recommendations(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = WEEK_AGO_CLOCK,
    out_dir: str | None = None,
) -> DataFrame:
    """Recommend ten titles per patron, training on the holds placed before the run date."""
    return jobs.store_recommendations(Run.over(spark, data_dir, clock, out_dir))


def hold_pull_list(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
) -> DataFrame:
    """Allocate available copies to pending holds and write a pull list for each location."""
    files = pull_lists.export_pull_lists(Run.over(spark, data_dir, clock, out_dir))
    return files.latest().read("matches")
