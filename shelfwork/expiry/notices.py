"""Render renewal notices and queue them idempotently."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.expiry.patrons import ExpiryRules, get_expiring_cards
from shelfwork.functions.dates import format_display_date
from shelfwork.functions.text import validate_placeholders, escape_html, render_template
from shelfwork.operators.frames import materialize
from shelfwork.run import Run
from shelfwork.session import run_concurrently
from shelfwork.sinks.tables import Table

MESSAGE_COLUMNS = ("patron_id", "recipient", "subject", "body_text", "body_html")
# Deduplication key: a patron gets one reminder per expiry date.
NOTICE_KEY = ("patron_id", "expiry_date")


@dataclass(frozen=True)
class NoticeTemplate:
    """Subject and body templates, with ``{first}``, ``{last}`` and ``{date}`` placeholders."""

    subject: str = "It's time to renew your library card"
    text: str = "Dear {first} {last}, your library card will expire on {date}."
    html: str = (
        "<p>Dear {first} {last},<br>your library card will expire on {date}.</p>"
    )

    def __post_init__(self) -> None:
        for template in (self.subject, self.text, self.html):
            validate_placeholders(template, ("first", "last", "date"))


def notice_outbox(run: Run) -> Table:
    """Return the table of all queued notices, partitioned by the run date they were due."""
    return Table(run.output("expiry", "outbox"), partition_by=["run_date"])


def unreachable_patrons_table(run: Run) -> Table:
    """Return the table of patrons who were due a notice but could not be contacted."""
    return Table(run.output("expiry", "set_aside"))


def render_notices(
    cards: DataFrame, template: NoticeTemplate = NoticeTemplate()
) -> DataFrame:
    """Render a text and HTML notice for each ``get_expiring_cards`` row with null ``obstacle``."""
    values = {
        "first": F.col("first_name"),
        "last": F.col("last_name"),
        "date": format_display_date("expiry_date"),
    }
    escaped_values = {
        placeholder: escape_html(value) for placeholder, value in values.items()
    }
    return cards.filter(F.col("obstacle").isNull()).select(
        *NOTICE_KEY,
        "run_date",
        F.col("email").alias("recipient"),
        render_template(template.subject, values).alias("subject"),
        render_template(template.text, values).alias("body_text"),
        render_template(template.html, escaped_values).alias("body_html"),
    )


def queue_notices(
    run: Run,
    rules: ExpiryRules = ExpiryRules(),
    template: NoticeTemplate = NoticeTemplate(),
    *,
    since: date | None = None,
    written_by: str = "daily",
) -> DataFrame:
    """Queue the run date's notices, skipping any already queued, and return the outbox.

    Later runs do not pick up a missed day's patrons; pass ``since`` to backfill from that run date.
    """
    expiry_window = rules.window(run.clock, since)
    cards = materialize(get_expiring_cards(run.tables, expiry_window, rules))
    notices = render_notices(cards, template).withColumn(
        "written_by", F.lit(written_by)
    )
    unreachable_patrons = cards.filter(F.col("obstacle").isNotNull())
    append_missing = partial(
        Table.append_missing,
        keys=NOTICE_KEY,
        label=(
            run.clock.run_id
            if written_by == "daily"
            else f"{run.clock.run_id}_{written_by}"
        ),
        among=expiry_window.covers_day(F.col("expiry_date")),
    )
    outputs = (
        (unreachable_patrons_table(run), unreachable_patrons),
        (notice_outbox(run), notices),
    )
    write_steps = [
        partial(append_missing, table, df)
        for table, df in outputs
        if not run.can_reuse(table)
    ]
    run_concurrently(run.spark, *write_steps)
    return notice_outbox(run).read()


def get_due_notices(run: Run) -> DataFrame:
    """Return the queued notices for the run date."""
    return notice_outbox(run).read().filter(F.col("run_date") == run.clock.run_date)
