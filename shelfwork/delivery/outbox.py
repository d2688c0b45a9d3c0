"""Outbox tables that queue report deliveries and failure alerts for dispatch."""

import traceback
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.text import file_safe, recipient_line
from shelfwork.operators.frames import create_literal_df, union_all
from shelfwork.run import Run
from shelfwork.sinks.files import FileSet
from shelfwork.sinks.tables import Table

STAFF_ADDRESSES = "staff@example.org"
NEW_ITEMS, TRENDING = "new_items", "trending"
# File key for a report that is not split by location.
FULL_REPORT_KEY = "all"
DELIVERY_KEY = ("subscription", "report", "location_code", "file_format", "run_date")


@dataclass(frozen=True)
class Subscription:
    """A subscription to a report, optionally limited to one ``location``.

    ``addresses`` is whitespace-separated. ``subject`` and ``body`` fall back to the report's
    defaults. Multiple subscriptions to the same report and location each need a distinct ``name``.
    """

    report: str
    addresses: str
    location: str | None = None
    name: str | None = None
    subject: str | None = None
    body: str | None = None

    def __post_init__(self) -> None:
        if self.report not in (NEW_ITEMS, TRENDING):
            raise ValueError(f"there is no report {self.report!r}")
        if self.report == TRENDING and self.location is not None:
            raise ValueError(
                f"there is no report {self.report!r} for {self.location!r}"
            )
        if not self.addresses.strip():
            raise ValueError(f"a subscription to {self.report!r} has no recipients")


@dataclass(frozen=True)
class Mailing:
    """Published report files with their default subject and subscriptions."""

    files: FileSet
    subject: str
    subscriptions: Sequence[Subscription]


def delivery_outbox(run: Run) -> Table:
    """Return the delivery outbox table, with one row per subscription, format and run date."""
    return Table(run.output("deliveries"))


def alert_outbox(run: Run) -> Table:
    """Return the alert outbox table, with one row per failed job attempt."""
    return Table(run.output("alerts"))


def make_report_file_namer(run: Run, report: str) -> Callable[[Column], Column]:
    """Return a function that maps a key to a file name such as ``new_items_adfic_2024-01-30``."""
    return lambda key: F.concat_ws(
        "_", F.lit(report), file_safe(key), F.lit(run.clock.run_date)
    )


def queue_deliveries(run: Run, *mailings: Mailing) -> DataFrame:
    """Upsert one delivery per subscription of each mailing, and return the outbox.

    A rerun updates the existing deliveries to reference its files instead of adding duplicates.
    """
    deliveries = union_all(_build_deliveries(run, mailing) for mailing in mailings)
    return delivery_outbox(run).upsert(deliveries, DELIVERY_KEY, run.clock.run_id)


@contextmanager
def alert_on_failure(run: Run, subject: str, addresses: str) -> Iterator[None]:
    """Queue an alert with the traceback of any exception raised in the block, then re-raise."""
    try:
        yield
    except Exception as error:
        try:
            _queue_alert(run, subject, addresses, error)
        except Exception as alert_error:
            error.add_note(f"The alert could not be stored either: {alert_error}")
        raise


def _build_deliveries(run: Run, mailing: Mailing) -> DataFrame:
    default_body = f"This is an automated message. The report for {run.clock.run_date} is attached."
    subscribers = create_literal_df(
        run.spark,
        map(astuple, mailing.subscriptions),
        "report string, addresses string, location_code string, subscription string, "
        "subject string, body string",
    ).withColumn("key", F.coalesce("location_code", F.lit(FULL_REPORT_KEY)))
    outputs = (
        mailing.files.manifest()
        .groupBy("key", "output")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sort_array(F.collect_list("path")).alias("files"),
        )
    )
    return outputs.join(subscribers, "key").select(
        "subscription",
        "report",
        "location_code",
        F.col("key").alias("report_key"),
        F.lit(mailing.files.layout.name).alias("file_format"),
        F.lit(run.clock.run_date).alias("run_date"),
        recipient_line("addresses").alias("recipients"),
        F.coalesce("subject", F.lit(mailing.subject)).alias("subject"),
        F.coalesce("body", F.lit(default_body)).alias("body"),
        F.col("output").alias("attachment"),
        "row_count",
        "files",
    )


def _queue_alert(run: Run, subject: str, addresses: str, error: Exception) -> None:
    stack_trace = "".join(traceback.format_exception(error))
    raw_alert = create_literal_df(
        run.spark,
        [(uuid.uuid4().hex, run.clock.run_id, addresses, subject, stack_trace)],
        "alert_id string, run_id string, recipients string, subject string, body string",
    )
    alert = raw_alert.withColumn("recipients", recipient_line("recipients"))
    alert_outbox(run).append(alert, run.clock.run_id)
