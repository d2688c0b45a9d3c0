"""Recovery drills: inject a failure into a run, restart it and return the stored results.

Drills use the real source tables and a new directory on shared storage, so they verify that
restarts work on a given cluster before it is relied on. All output stays in that directory.
"""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from importlib.resources import as_file, files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.checkins.jobs import audit_log, request_outbox
from shelfwork.clock import SAMPLE_CLOCK, Clock
from shelfwork.delivery.dispatch import dispatch
from shelfwork.delivery.messages import CHANNELS, MAIL_CHANNELS
from shelfwork.delivery.outbox import STAFF_ADDRESSES, alert_outbox, delivery_outbox
from shelfwork.delivery.transports import PickupFolder
from shelfwork.operators.frames import join_null_safe
from shelfwork.run import Run
from shelfwork.scheduled.runner import MAIN_JOBS, run_jobs, run_log_table
from shelfwork.scheduled.settings import Settings
from shelfwork.sinks.paths import StoragePath


class SimulatedOutageError(OSError):
    """Raised by a drill to simulate a storage outage."""


@dataclass(frozen=True)
class RunWithOutage(Run):
    """A run that fails when it accesses the ``unavailable`` output path."""

    unavailable: StoragePath

    def output(self, *path_parts: str) -> StoragePath:
        """Return an output path, or raise ``SimulatedOutageError`` if it is unavailable."""
        path = super().output(*path_parts)
        if path == self.unavailable:
            raise SimulatedOutageError(f"drill: {path.uri} is unavailable")
        return path


def simulate_outage_and_restart(
    run: Run,
    job_names: Sequence[str],
    unavailable_path: StoragePath,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run jobs while one output is unavailable, then rerun them without the outage."""
    with suppress(SimulatedOutageError):
        run_jobs(
            RunWithOutage(run.tables, run.clock, run.out_dir, unavailable_path),
            job_names,
            settings,
        )
        raise ValueError(f"none of the jobs writes to {unavailable_path.uri}")
    return run_jobs(run, job_names, settings)


def all_reports_run(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Run the five main jobs with a failure in the second job, resume, and return the run log."""
    run = Run.over(spark, data_dir, clock)
    return simulate_outage_and_restart(run, list(MAIN_JOBS), delivery_outbox(run).root)


def scheduled_report_deliveries(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Run the weekly reports twice for the sample subscriptions and return the deliveries."""
    run = Run.over(spark, data_dir, clock)
    with as_file(files(__package__) / "sample_subscriptions.toml") as path:
        settings = Settings.from_file(path)
    for _ in range(2):
        run_jobs(run, ["new_items_report", "trending_titles"], settings)
    message_cols = ["recipients", "subject", "body", "attachment", "row_count"]
    return (
        delivery_outbox(run)
        .read()
        .select("subscription", "report", "location_code", *message_cols)
    )


def checkin_correction_restart(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    alert_addresses: str = STAFF_ADDRESSES,
) -> DataFrame:
    """Count audit log rows, requests and alerts after restarting a check-in correction run.

    The failure is injected after the audit log is written and before the requests are queued.
    """
    run = Run.over(spark, data_dir, clock)
    settings = Settings(alert_addresses=alert_addresses)
    simulate_outage_and_restart(
        run, ["checkin_correction_run"], request_outbox(run).root, settings
    )

    join_keys = ["barcode", "username", "checkin_stat_group_code"]
    log_counts_df = (
        audit_log(run).read().groupBy(*join_keys).agg(F.count("*").alias("logged_rows"))
    )
    request_counts_df = (
        request_outbox(run)
        .read()
        .withColumn("checkin_stat_group_code", F.col("statgroup").cast("long"))
        .groupBy(*join_keys)
        .agg(F.count("*").alias("requests"))
    )
    return (
        join_null_safe(log_counts_df, request_counts_df, join_keys, "left")
        .fillna({"requests": 0})
        .withColumn("alerts", alert_outbox(run).read().agg(F.count("*")).scalar())
    )


def outbox_dispatch(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
) -> DataFrame:
    """Dispatch all messages to a pickup folder and return the outcome of each.

    The mail channels fail on the first dispatch and are retried on the second.
    """
    run = Run.over(spark, data_dir, clock, out_dir)
    job_overrides = {"new_items_report": "new_items_location_csv_header"}
    run_jobs(run, [job_overrides.get(name, name) for name in MAIN_JOBS])
    transports = dict.fromkeys(CHANNELS, PickupFolder(run.output("pickup").uri))
    # A directory cannot be created under a file, so this path simulates an unavailable mount.
    failing_transport = PickupFolder(
        (run_log_table(run).latest().marker / "pickup").uri
    )
    dispatch(run, transports | dict.fromkeys(MAIL_CHANNELS, failing_transport))
    return dispatch(run, transports)
