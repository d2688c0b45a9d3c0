"""Map the jobs' outboxes to channels with a common message format.

Each channel returns the ``Message`` fields for everything it has ever queued, or None if nothing
has been queued. Files are referenced by ``path``, so they are only read at send time. If a message
must not be sent, the optional ``withheld`` column holds the status that explains why.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.checkins.jobs import request_outbox
from shelfwork.clock import Clock
from shelfwork.delivery.outbox import DELIVERY_KEY, alert_outbox, delivery_outbox
from shelfwork.expiry.notices import notice_outbox
from shelfwork.functions.text import file_safe
from shelfwork.holdings.jobs import list_marc_exports
from shelfwork.operators.frames import union_all
from shelfwork.run import Run


def _message_id(prefix: str, *parts: Column | str) -> Column:
    return F.concat_ws("-", F.lit(prefix), *parts).alias("message_id")


def _build_notice_messages(run: Run) -> DataFrame | None:
    outbox = notice_outbox(run)
    if not outbox.exists():
        return None
    return outbox.read().select(
        _message_id("notice", "patron_id", "expiry_date"),
        F.col("recipient").alias("address"),
        "subject",
        "body_text",
        "body_html",
    )


def _build_report_messages(run: Run) -> DataFrame | None:
    """Build one email per file of each report delivery, since a report may span several files."""
    outbox = delivery_outbox(run)
    if not outbox.exists():
        return None
    delivery_hash = F.substring(F.sha2(F.to_json(F.struct(*DELIVERY_KEY)), 256), 1, 16)
    report_files = outbox.read().withColumn("path", F.explode("files"))
    return report_files.select(
        _message_id("report", delivery_hash, F.substring_index("path", "/", -1)),
        F.col("recipients").alias("address"),
        "subject",
        F.col("body").alias("body_text"),
        "path",
    )


def _build_alert_messages(run: Run) -> DataFrame | None:
    outbox = alert_outbox(run)
    if not outbox.exists():
        return None
    return outbox.read().select(
        _message_id("alert", "alert_id"),
        F.col("recipients").alias("address"),
        "subject",
        F.col("body").alias("body_text"),
    )


def _build_checkin_messages(run: Run) -> DataFrame | None:
    """Build check-in requests, withholding any not from both the latest and the current run.

    A stale request could end a loan created since it was queued, and a later run has already
    requeued any corrections that are still needed.
    """
    outbox = request_outbox(run)
    if not outbox.exists():
        return None
    run_ids = [version.label for version in outbox.versions()]
    latest_run_id = max(run_ids, key=lambda run_id: Clock.at(run_id).run_time)
    run_id = F.col("run_id")
    withheld = F.when(run_id != latest_run_id, "expired").when(
        run_id != run.clock.run_id, "held"
    )
    return outbox.read().select(
        _message_id("checkin", F.sha1(F.concat("run_id", "path"))),
        F.col("path").alias("address"),
        "method",
        withheld.alias("withheld"),
    )


def _holdings(run: Run) -> DataFrame | None:
    """Build holdings messages, expiring all but each library's latest export, whatever its age."""
    exports = list_marc_exports(run)
    if not exports:
        return None
    files = union_all(
        exports[day].manifest().withColumn("day", F.lit(day)) for day in exports
    )
    latest_day = F.max("day").over(Window.partitionBy("key"))
    return files.select(
        _message_id("holdings", "file_name"),
        file_safe(F.col("key")).alias("address"),
        "path",
        F.when(F.col("day") < latest_day, "expired").alias("withheld"),
    )


CHANNELS: dict[str, Callable[[Run], DataFrame | None]] = {
    "notices": _build_notice_messages,
    "reports": _build_report_messages,
    "alerts": _build_alert_messages,
    "checkins": _build_checkin_messages,
    "holdings": _holdings,
}
MAIL_CHANNELS = ("notices", "reports", "alerts")
