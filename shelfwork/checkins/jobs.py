"""Correction job that logs failed check-ins and queues a retry request for each.

Appends are idempotent per run time, so an interrupted run can safely be restarted.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.checkins import errors
from shelfwork.checkins.errors import SETTLE_SECONDS
from shelfwork.run import Run
from shelfwork.session import run_concurrently
from shelfwork.sinks.tables import Table

ALERT_SUBJECT = "correct checkin errors script error"


def audit_log(run: Run) -> Table:
    """Return the table of failed check-ins detected by each run."""
    return Table(run.output("checkins", "audit_log"))


def request_outbox(run: Run) -> Table:
    """Return the outbox table of check-in requests queued by each run."""
    return Table(run.output("checkins", "requests"))


def unreadable_notes(run: Run) -> Table:
    """Return the quarantine table for each run's notes with unparseable timestamps."""
    return Table(run.output("checkins", "unreadable_notes"))


def without_barcode(run: Run) -> Table:
    """Return the table of each run's failures that lack the barcode needed for a request."""
    return Table(run.output("checkins", "without_barcode"))


def with_cached_transit_notes(run: Run) -> Run:
    """Override the run's ``varfield`` table, for steps that read only transit notes from it."""
    return run.reading(varfield=errors.load_transit_note_fields(run.tables))


def log_errors(run: Run, settle_seconds: float = SETTLE_SECONDS) -> DataFrame:
    """Idempotently append the run's failed check-ins to the audit log and return its logged rows."""
    failures = errors.failed_checkins(run.tables, run.clock, settle_seconds)
    return _append_once(run, audit_log(run), failures)


def set_aside_unreadable(run: Run) -> DataFrame:
    """Quarantine notes with unparseable timestamps for staff review and return them."""
    invalid_notes = errors.get_transit_notes(run.tables, run.clock).filter(
        ~F.col("readable")
    )
    return _append_once(
        run, unreadable_notes(run), invalid_notes.select("item_id", "message")
    )


def correct_checkins(run: Run, settle_seconds: float = SETTLE_SECONDS) -> DataFrame:
    """Run the full correction job and return the queued requests.

    Requests are built from the persisted audit log, so they stay consistent with it even if the
    source tables change before a restart.
    """
    run = with_cached_transit_notes(run)
    logged_errors = log_errors(run, settle_seconds)
    requests, *_ = run_concurrently(
        run.spark,
        partial(
            _append_once,
            run,
            request_outbox(run),
            errors.build_correction_requests(logged_errors),
        ),
        partial(
            _append_once,
            run,
            without_barcode(run),
            logged_errors.filter(~errors.has_barcode()),
        ),
        partial(set_aside_unreadable, run),
    )
    return requests


def _append_once(run: Run, table: Table, rows: DataFrame) -> DataFrame:
    run_id = run.clock.run_id
    return table.append_once(
        rows.select(F.lit(run_id).alias("run_id"), "*"), run_id
    ).drop("run_id")
