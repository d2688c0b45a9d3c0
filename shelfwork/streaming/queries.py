"""Predefined streaming queries. Each replays full tables through a job, with one restart."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.clock import SAMPLE_CLOCK, Clock
from shelfwork.operators.frames import union_all
from shelfwork.run import Run
from shelfwork.streaming import checkins, holds, new_items
from shelfwork.streaming.replay import ReplayFeed, replay_with_restart


def stream_hold_ingest(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Count ingested holds by validation outcome and date placed."""
    run = Run.over(spark, data_dir, clock)
    replay_with_restart(
        partial(holds.ingest_holds, run), ReplayFeed(run, "hold_request")
    )
    loaded_df = (
        holds.loaded_holds_table(run).read().withColumn("outcome", F.lit("loaded"))
    )
    return (
        union_all([loaded_df, holds.quarantined_holds_table(run).read()])
        .groupBy("outcome", "placed_date")
        .agg(
            F.count("*").alias("row_count"), F.count_distinct("id").alias("hold_count")
        )
    )


def stream_trending_titles(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Return the trending list published after the final micro-batch of holds."""
    run = Run.over(spark, data_dir, clock)
    feed = ReplayFeed(run, "hold_request")
    replay_with_restart(
        partial(holds.follow_trending, run, buckets=feed.state_partitions), feed
    )
    return holds.trending_table(run).read()


def stream_hold_window_counts(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK, min_holds: int = 2
) -> DataFrame:
    """Return the stored hold counts per title over seven-day windows that slide by one day."""
    run = Run.over(spark, data_dir, clock)
    feed = ReplayFeed(run, "hold_request")
    replay_with_restart(
        partial(holds.count_hold_windows, run, buckets=feed.buckets_per_day), feed
    )
    return (
        holds.window_counts_table(run)
        .read()
        .filter(F.col("holds_on_title") >= min_holds)
    )


def stream_new_items_upsert(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Return the stored new-items report after the final micro-batch of items."""
    run = Run.over(spark, data_dir, clock)
    feed = ReplayFeed(run, "item_record")
    replay_with_restart(
        partial(new_items.follow_new_items, run, buckets=feed.state_partitions), feed
    )
    return new_items.live_report_table(run).read()


def stream_checkin_corrections(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    next_run_after: timedelta = timedelta(minutes=4),
) -> DataFrame:
    """Return released and pending check-in cases after a full replay and a later, empty run."""
    run = Run.over(spark, data_dir, clock)
    notes_feed = ReplayFeed(run, "varfield")
    replay_with_restart(partial(checkins.follow_transit_notes, run), notes_feed)
    checkins.follow_transit_notes(
        run.at(clock.shifted(next_run_after)), notes_feed.deliver(0)
    )
    return union_all(
        [
            checkins.released_cases_table(run).read(),
            checkins.pending_cases_table(run).read(),
        ]
    )


def stream_loan_transit_match(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Return the stored matches from the stream-stream join of loans and transit notes."""
    run = Run.over(spark, data_dir, clock)
    loans_feed = ReplayFeed(run, "checkout")
    notes_feed = ReplayFeed(run, "varfield")
    job = partial(
        checkins.match_loans, run, state_partitions=notes_feed.state_partitions
    )
    replay_with_restart(job, loans_feed, notes_feed)
    return checkins.loan_matches(run)
