"""Intermediate steps of the expiry job, for debugging why a patron was or was not notified."""

from pyspark.sql import DataFrame, SparkSession

from shelfwork.clock import SAMPLE_CLOCK, Clock
from shelfwork.expiry import notices, patrons
from shelfwork.expiry.patrons import ExpiryRules
from shelfwork.functions.dates import format_display_date
from shelfwork.functions.text import recipient_line
from shelfwork.operators.skew import salted_join
from shelfwork.sources.tables import Tables

_RULES = ExpiryRules()


def eligible_patrons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patrons whose type is eligible for reminders."""
    return patrons.get_eligible_patrons(Tables(spark, data_dir), _RULES).select(
        "patron_id", "ptype_code"
    )


def cards_due(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Return eligible cards due a reminder on the run date, including unreachable patrons."""
    due_cards = patrons.get_eligible_cards(
        Tables(spark, data_dir), _RULES.window(clock), _RULES
    )
    return due_cards.select("patron_id", "expiry_date")


def reminder_dates(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Return the expiry date and reminder date of each eligible card."""
    return _load_all_cards(spark, data_dir, clock).select(
        "patron_id", "expiry_date", "run_date"
    )


def expiry_texts(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Return each eligible card's expiry date, formatted as it appears in a notice."""
    expiration_text = format_display_date("expiry_date").alias("expiration_text")
    return _load_all_cards(spark, data_dir, clock).select("patron_id", expiration_text)


def notice_names(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Return the lexicographic minimum first name, last name and email per eligible cardholder."""
    cards = patrons.get_expiring_cards(Tables(spark, data_dir), clock.window(), _RULES)
    return cards.select("patron_id", "first_name", "last_name", "email")


def patron_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw email fields of eligible patrons."""
    emails = patrons.email_fields(Tables(spark, data_dir))
    return salted_join(emails, eligible_patrons(spark, data_dir), "patron_id", by=None)


def email_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each email field with a ``To`` header built from its whitespace-separated tokens."""
    emails = patrons.email_fields(Tables(spark, data_dir))
    return emails.withColumn("recipients", recipient_line("email"))


def coming_notices(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Render all notices due on or after the run date, without queueing them."""
    expiry_window = clock.window(clock.day(_RULES.days_ahead))
    cards = patrons.get_expiring_cards(Tables(spark, data_dir), expiry_window, _RULES)
    return notices.render_notices(cards).select(
        "patron_id", "run_date", "body_text", "body_html"
    )


def _load_all_cards(spark: SparkSession, data_dir: str, clock: Clock) -> DataFrame:
    return patrons.get_eligible_cards(Tables(spark, data_dir), clock.window(), _RULES)
