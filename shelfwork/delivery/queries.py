"""Built-in delivery queries over a directory of source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfwork.clock import SAMPLE_CLOCK, Clock
from shelfwork.delivery.outbox import (
    NEW_ITEMS,
    STAFF_ADDRESSES,
    TRENDING,
    FULL_REPORT_KEY,
    Subscription,
)
from shelfwork.delivery.subscriptions import fulfil_subscriptions
from shelfwork.run import Run

SUBSCRIPTIONS = tuple(
    Subscription(
        report,
        f"{STAFF_ADDRESSES}\t{location or FULL_REPORT_KEY}@example.org\n",
        location,
    )
    for report, location in (
        (NEW_ITEMS, None),
        (NEW_ITEMS, "adfic"),
        (NEW_ITEMS, "jfic"),
        (TRENDING, None),
    )
)


def report_outbox(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
    subscriptions: Sequence[Subscription] = SUBSCRIPTIONS,
) -> DataFrame:
    """Write each subscribed report and return its attachments with recipients, subject and body."""
    outbox = fulfil_subscriptions(
        Run.over(spark, data_dir, clock, out_dir), subscriptions
    )
    return outbox.select(
        "report",
        "report_key",
        "recipients",
        "subject",
        "body",
        "attachment",
        "row_count",
    )
