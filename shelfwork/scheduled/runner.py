"""Run multiple jobs for one run time, keeping a run log so that interrupted runs can resume."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.checkins import jobs as checkins
from shelfwork.delivery.outbox import (
    Mailing,
    Subscription,
    alert_on_failure,
    queue_deliveries,
)
from shelfwork.delivery.subscriptions import export_subscribed_report
from shelfwork.demand import jobs as demand
from shelfwork.demand.trending import trending
from shelfwork.expiry import notices
from shelfwork.holdings import jobs as holdings
from shelfwork.new_items import jobs as new_items
from shelfwork.new_items.report import build_location_report, report_rows
from shelfwork.operators.frames import create_literal_df, materialize
from shelfwork.run import Run
from shelfwork.scheduled.settings import Settings
from shelfwork.sinks.files import FileLayout
from shelfwork.sinks.tables import Table
from shelfwork.sinks.versions import VersionedFolder

log = logging.getLogger(__name__)

_RUN_LOG_SCHEMA = "run_id string, job string, run_date date, status string, row_count long, times_published long"

# A job's published output and the rows stored in it for this run.
JobResult = tuple[VersionedFolder, DataFrame]


@dataclass(frozen=True)
class Job:
    """A job definition: its callable, its source tables and an optional alert subject."""

    work: Callable[[Run, Settings], JobResult]
    tables: tuple[str, ...]
    alert_subject: str | None = None


def _get_mailing_result(run: Run, mailing: Mailing) -> JobResult:
    queue_deliveries(run, mailing)
    return mailing.files, mailing.files.read()


def _store_new_items(run: Run, settings: Settings) -> JobResult:
    report_df = new_items.store_report(run, settings.new_items)
    if mailings := export_subscribed_report(
        run, new_items.REPORT, report_df, settings.subscriptions
    ):
        queue_deliveries(run, *mailings)
    return new_items.get_report_table(run), report_df


def _send_workbook_report(run: Run, settings: Settings) -> JobResult:
    report_df = report_rows(run.tables, run.clock, settings.new_items)
    mailing = new_items.export_full_report(
        run, report_df, new_items.WORKBOOK_LAYOUT, settings.staff_addresses
    )
    return _get_mailing_result(run, mailing)


def _send_location_reports(
    layout: FileLayout, run: Run, settings: Settings
) -> JobResult:
    report_df = build_location_report(
        run.tables, run.clock, settings.locations, settings.new_items
    )
    addresses = dict.fromkeys(settings.locations, settings.staff_addresses)
    return _get_mailing_result(
        run, new_items.export_locations(run, report_df, layout, addresses)
    )


def _send_trending_report(run: Run, settings: Settings) -> JobResult:
    ranking_df = materialize(trending(run.tables, run.clock, settings.trending))
    trending_subscriptions = [
        sub for sub in settings.subscriptions if sub.report == demand.REPORT
    ]
    subscriptions = trending_subscriptions or [
        Subscription(demand.REPORT, settings.staff_addresses)
    ]
    return _get_mailing_result(
        run, *export_subscribed_report(run, demand.REPORT, ranking_df, subscriptions)
    )


def _queue_notices(run: Run, settings: Settings) -> JobResult:
    notices.queue_notices(run, settings.expiry, settings.notice)
    return notices.notice_outbox(run), notices.get_due_notices(run)


def _correct_checkins(run: Run, settings: Settings) -> JobResult:
    requests_df = checkins.correct_checkins(run, settings.settle_seconds)
    return checkins.request_outbox(run), requests_df


def _export_holdings(run: Run, settings: Settings) -> JobResult:
    files = holdings.export_marc(run, settings.libraries)
    return files, files.read()


_TITLE_TABLES = ("bib_record_property", "bib_record_item_record_link")
_TRENDING_TABLES = (*_TITLE_TABLES, "record_metadata", "hold_request")
_NEW_ITEM_TABLES = (*_TRENDING_TABLES, "item_record", "phrase_entry", "order_record")
_CHECKIN_TABLES = (
    "item_record",
    "checkout",
    "varfield",
    "statistic_group",
    "hold_request",
)
_HOLDINGS_TABLES = (
    *_TITLE_TABLES,
    "item_record",
    "order_record",
    "varfield",
    "subfield",
)

MAIN_JOBS = {
    "new_items_report": Job(_store_new_items, _NEW_ITEM_TABLES),
    "trending_titles": Job(_send_trending_report, _TRENDING_TABLES),
    "expiry_notice_outbox": Job(_queue_notices, ("patron_record", "varfield")),
    "checkin_correction_run": Job(
        _correct_checkins, _CHECKIN_TABLES, checkins.ALERT_SUBJECT
    ),
    "holdings_marc_export": Job(_export_holdings, _HOLDINGS_TABLES),
}
JOBS = MAIN_JOBS | {
    name: Job(job_fn, _NEW_ITEM_TABLES)
    for name, job_fn in (
        ("new_items_workbook", _send_workbook_report),
        (
            "new_items_location_workbooks",
            partial(_send_location_reports, new_items.WORKBOOK_LAYOUT),
        ),
        (
            "new_items_location_csv",
            partial(_send_location_reports, new_items.HEADERLESS_CSV_LAYOUT),
        ),
        (
            "new_items_location_csv_header",
            partial(_send_location_reports, new_items.LABELLED_CSV_LAYOUT),
        ),
    )
}


def run_log_table(run: Run) -> Table:
    """Return the run log table, with one ``done`` or ``failed`` row per job attempt."""
    return Table(run.output("runs"))


def run_jobs(
    run: Run,
    job_names: Sequence[str] = tuple(MAIN_JOBS),
    settings: Settings = Settings(),
) -> DataFrame:
    """Run the named jobs, skipping any completed for this run time, and return their log rows.

    Job names, library profiles and input schemas are validated before any job starts. The first
    failure is logged, queued as an alert and re-raised. A resumed job keeps the outputs it had
    already published, regardless of where it stopped.
    """
    if not job_names or set(job_names) - JOBS.keys():
        raise ValueError(
            f"cannot run the jobs {list(job_names)}; known are {list(JOBS)}"
        )
    run_log = run_log_table(run)
    pending = [
        name
        for name in dict.fromkeys(job_names)
        if not run_log.versions(_get_completion_label(run, name))
    ]
    with alert_on_failure(run, "source tables are unusable", settings.alert_addresses):
        run.tables.check(
            sorted({table for name in pending for table in JOBS[name].tables})
        )
    with alert_on_failure(run, "settings are unusable", settings.alert_addresses):
        for library in settings.libraries:
            library.check(run.spark)
    for name in pending:
        subject = JOBS[name].alert_subject or f"{name} failed"
        with alert_on_failure(run, subject, settings.alert_addresses):
            _run_job(replace(run, resumes=True), name, settings)
    return (
        run_log.read()
        .filter((F.col("run_id") == run.clock.run_id) & (F.col("status") == "done"))
        .filter(F.col("job").isin(*job_names))
        .drop("run_id")
    )


def _run_job(run: Run, job_name: str, settings: Settings) -> None:
    def build_log_entry(
        status: str, row_count: int | None, times_published: int | None
    ) -> DataFrame:
        row = (
            run.clock.run_id,
            job_name,
            run.clock.run_date,
            status,
            row_count,
            times_published,
        )
        return create_literal_df(run.spark, [row], _RUN_LOG_SCHEMA)

    log.info("starting %s for %s", job_name, run.clock.run_id)
    try:
        output, stored_df = JOBS[job_name].work(run, settings)
        log_entry_df = build_log_entry(
            "done", stored_df.count(), len(output.versions(run.clock.run_id))
        )
    except Exception:
        run_log_table(run).append(build_log_entry("failed", None, None))
        raise
    run_log_table(run).append(log_entry_df, _get_completion_label(run, job_name))


def _get_completion_label(run: Run, job_name: str) -> str:
    return f"{run.clock.run_id}_{job_name}"
