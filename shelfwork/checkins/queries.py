"""Built-in check-in queries over a directory of source tables."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfwork.checkins import audits, errors, jobs, streaks
from shelfwork.checkins.errors import SETTLE_SECONDS
from shelfwork.clock import SAMPLE_CLOCK, Clock
from shelfwork.run import Run
from shelfwork.sources.tables import Tables


def checkin_errors(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
    settle_seconds: float = SETTLE_SECONDS,
) -> DataFrame:
    """Return items both on loan and in transit, oldest first. Quarantine unparseable notes."""
    run = jobs.with_cached_transit_notes(Run.over(spark, data_dir, clock, out_dir))
    jobs.set_aside_unreadable(run)
    return errors.failed_checkins(run.tables, clock, settle_seconds)


def transit_notes_parsed(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
) -> DataFrame:
    """Parse every transit note into an event. Flag and quarantine unparseable notes."""
    run = jobs.with_cached_transit_notes(Run.over(spark, data_dir, clock, out_dir))
    jobs.set_aside_unreadable(run)
    return errors.get_transit_notes(run.tables, clock).withColumnRenamed(
        "item_id", "record_id"
    )


def checkin_correction_run(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
) -> DataFrame:
    """Log the failed check-ins, then queue one correction request for each."""
    return jobs.correct_checkins(Run.over(spark, data_dir, clock, out_dir))


def logged_errors(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
) -> DataFrame:
    """Append the run's failed check-ins to the audit log, without requesting corrections."""
    return jobs.log_errors(Run.over(spark, data_dir, clock, out_dir))


def checkin_audit_log(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
    days_ago: Sequence[int] = (1, 0, 0),
) -> DataFrame:
    """Log a series of runs and return the audit log. Logging is idempotent per run time."""
    run = Run.over(spark, data_dir, clock, out_dir)
    for days in days_ago:
        jobs.log_errors(run.at(clock.shifted(timedelta(days=-days))))
    return jobs.audit_log(run).read()


def checkin_errors_left_out(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Return items both on loan and in transit that need manual correction, with the reason."""
    return audits.find_uncorrected_checkins(Tables(spark, data_dir), clock)


def checkin_errors_by_desk(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Compute the check-in failure rate for each staff login."""
    return audits.compute_failure_rates_by_login(Tables(spark, data_dir), clock)


def transit_route_ages(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    stuck_days: float = 7,
) -> DataFrame:
    """Compute the item count and time in transit for each route."""
    return audits.compute_route_ages(Tables(spark, data_dir), clock, stuck_days)


def shared_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items with duplicate barcodes, where a correction could check in the wrong copy."""
    return audits.find_duplicate_barcodes(Tables(spark, data_dir))


def checkin_corrections_repeated(
    spark: SparkSession, data_dir: str, min_runs: int = 2
) -> DataFrame:
    """Return barcodes logged in consecutive runs, which indicates a failed correction."""
    return streaks.find_failure_streaks(Tables(spark, data_dir), min_runs)
