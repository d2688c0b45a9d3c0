"""Run backfills and streaming jobs by name, with parameters from the settings."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from shelfwork.demand import jobs as demand_jobs
from shelfwork.expiry.notices import queue_notices
from shelfwork.new_items import jobs as new_item_jobs
from shelfwork.run import Run
from shelfwork.scheduled.settings import Settings
from shelfwork.streaming import checkins, holds, new_items, notices

BACKFILLS = ("new_items", "trending", "notices")
STREAMS = (
    "holds",
    "trending",
    "hold_windows",
    "new_items",
    "notices",
    "checkins",
    "loan_matches",
)


def run_backfill(
    run: Run, name: str, start_date: date, settings: Settings = Settings()
) -> None:
    """Backfill a history table or missing notices for all run dates from ``start_date`` onward."""
    if start_date > run.clock.run_date:
        raise ValueError(f"{start_date} is after the run date, {run.clock.run_date}")
    match name:
        case "new_items":
            new_item_jobs.backfill_history(run, start_date, settings.new_items)
        case "trending":
            demand_jobs.backfill_history(run, start_date, settings.trending)
        case "notices":
            queue_notices(
                run,
                settings.expiry,
                settings.notice,
                since=start_date,
                written_by="backfill",
            )
        case _:
            raise ValueError(f"unknown backfill {name!r}; known are {BACKFILLS}")


def run_stream(
    run: Run,
    name: str,
    read_stream: Callable[[str], DataFrame],
    settings: Settings = Settings(),
) -> None:
    """Run a streaming job on the available data. ``read_stream`` returns a table's stream."""
    match name:
        case "holds":
            holds.ingest_holds(run, read_stream("hold_request"))
        case "trending":
            holds.follow_trending(run, read_stream("hold_request"), settings.trending)
        case "hold_windows":
            holds.count_hold_windows(
                run, read_stream("hold_request"), settings.trending.days
            )
        case "new_items":
            new_items.follow_new_items(
                run, read_stream("item_record"), settings.new_items
            )
        case "notices":
            patrons_df = read_stream("patron_record")
            notices.stream_expiry_notices(
                run, patrons_df, settings.expiry, settings.notice
            )
        case "checkins":
            checkins.follow_transit_notes(
                run, read_stream("varfield"), settings.settle_seconds
            )
        case "loan_matches":
            checkins.match_loans(run, read_stream("checkout"), read_stream("varfield"))
        case _:
            raise ValueError(f"unknown stream {name!r}; known are {STREAMS}")
