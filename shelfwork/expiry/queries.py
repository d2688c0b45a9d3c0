"""Predefined card-expiry queries over a directory of source tables."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfwork.clock import SAMPLE_CLOCK, Clock
from shelfwork.expiry import patrons
from shelfwork.expiry.notices import (
    MESSAGE_COLUMNS,
    NoticeTemplate,
    get_due_notices,
    queue_notices,
)
from shelfwork.expiry.patrons import ExpiryRules
from shelfwork.run import Run
from shelfwork.sources.tables import Tables


def expiring_patrons(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    rules: ExpiryRules = ExpiryRules(),
) -> DataFrame:
    """Return contacts for eligible patrons whose card expires in exactly 30 days (by default)."""
    return patrons.contact_list(Tables(spark, data_dir), clock, rules)


def queued_notices(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
    template: NoticeTemplate = NoticeTemplate(),
) -> DataFrame:
    """Queue and return the run date's renewal notices, with text and HTML bodies."""
    run = Run.over(spark, data_dir, clock, out_dir)
    queue_notices(run, template=template)
    return get_due_notices(run).select(*MESSAGE_COLUMNS)


def expiry_notice_outbox(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
    template: NoticeTemplate = NoticeTemplate(),
) -> DataFrame:
    """Run the idempotent daily job twice and return the outbox, with one notice per patron."""
    run = Run.over(spark, data_dir, clock, out_dir)
    queue_notices(run, template=template)
    return queue_notices(run, template=template).select(*MESSAGE_COLUMNS)


def expiry_notice_backfill(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
    days_back: int = 10,
    prior_run_offsets: Sequence[int] = (8, 5),
) -> DataFrame:
    """Run the daily job for some past dates, backfill ``days_back`` days and return the outbox."""
    run = Run.over(spark, data_dir, clock, out_dir)
    for days_ago in prior_run_offsets:
        queue_notices(run.at(clock.shifted(timedelta(days=-days_ago))))
    outbox = queue_notices(run, since=clock.day(-days_back), written_by="backfill")
    return outbox.select(
        "patron_id", "run_date", "recipient", "body_text", "written_by"
    )


def expiring_patrons_left_out(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Return expiring patrons who cannot be notified, with the reason and loan and hold counts."""
    return patrons.find_unreachable_patrons(Tables(spark, data_dir), clock)


def expiry_calendar(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Count the reminders due per upcoming run date and patron type."""
    return patrons.build_notice_calendar(Tables(spark, data_dir), clock)


def recipient_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deduplicated recipient list for each patron with an email field."""
    return patrons.build_recipient_lists(Tables(spark, data_dir))
