"""Export and queue the weekly reports that staff have subscribed to."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from shelfwork.delivery.outbox import (
    NEW_ITEMS,
    TRENDING,
    Mailing,
    Subscription,
    queue_deliveries,
)
from shelfwork.demand import jobs as demand_jobs
from shelfwork.demand.trending import TrendingRules, trending
from shelfwork.new_items import jobs as new_item_jobs
from shelfwork.new_items.report import NewItemRules, report_rows
from shelfwork.operators.frames import materialize
from shelfwork.run import Run
from shelfwork.session import run_concurrently


def validate_subscriptions(subscriptions: Sequence[Subscription]) -> None:
    """Raise ``ValueError`` on a duplicate key: the name, or the report and location if unnamed."""
    keys = [sub.name or (sub.report, sub.location) for sub in subscriptions]
    if len(set(keys)) < len(keys):
        raise ValueError(
            "two subscriptions have the same name, or the same report and no name"
        )


def fulfil_subscriptions(
    run: Run,
    subscriptions: Sequence[Subscription],
    new_item_rules: NewItemRules = NewItemRules(),
    trending_rules: TrendingRules = TrendingRules(),
) -> DataFrame:
    """Compute and write each subscribed report once, queue the deliveries and return the outbox."""
    if not subscriptions:
        raise ValueError("there are no subscriptions")
    validate_subscriptions(subscriptions)
    report_builders = {
        NEW_ITEMS: partial(report_rows, run.tables, run.clock, new_item_rules),
        TRENDING: partial(trending, run.tables, run.clock, trending_rules),
    }

    def export(report: str) -> list[Mailing]:
        return export_subscribed_report(
            run, report, materialize(report_builders[report]()), subscriptions
        )

    subscribed_reports = {sub.report for sub in subscriptions}
    results = run_concurrently(
        run.spark, *[partial(export, report) for report in subscribed_reports]
    )
    return queue_deliveries(
        run, *[mailing for mailings in results for mailing in mailings]
    )


def export_subscribed_report(
    run: Run, report: str, report_df: DataFrame, subscriptions: Sequence[Subscription]
) -> list[Mailing]:
    """Write the files for one report's subscriptions and return their mailings.

    The full new-items report is written as a workbook, and everything else as CSV.
    """
    full_subs = [
        sub for sub in subscriptions if sub.report == report and sub.location is None
    ]
    location_subs = [
        sub
        for sub in subscriptions
        if sub.report == report and sub.location is not None
    ]

    def export_full() -> Mailing:
        addresses = full_subs[0].addresses
        if report == TRENDING:
            mailing = demand_jobs.export_trending(run, report_df, addresses)
        else:
            mailing = new_item_jobs.export_full_report(
                run, report_df, new_item_jobs.WORKBOOK_LAYOUT, addresses
            )
        return replace(mailing, subscriptions=full_subs)

    def export_locations() -> Mailing:
        addresses = {sub.location: sub.addresses for sub in location_subs}
        mailing = new_item_jobs.export_locations(
            run, report_df, new_item_jobs.LABELLED_CSV_LAYOUT, addresses
        )
        return replace(mailing, subscriptions=location_subs)

    exports = ((export_full, full_subs), (export_locations, location_subs))
    return run_concurrently(run.spark, *[export for export, subs in exports if subs])
