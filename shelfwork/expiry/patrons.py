"""Find patrons with expiring cards and look up their contact details."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.clock import Clock, DayWindow
from shelfwork.functions.dates import format_display_date, to_local_date
from shelfwork.functions.text import is_blank, join_distinct
from shelfwork.plans import records
from shelfwork.sources.tables import Tables

# Patron types eligible for reminders.
PATRON_TYPES = (
    1,
    2,
    3,
    4,
    5,
    6,
    7,
    8,
    10,
    11,
    12,
    110,
    301,
    302,
    303,
    304,
    305,
    306,
    307,
    308,
    310,
    311,
    312,
)


@dataclass(frozen=True)
class ExpiryRules:
    """Reminder settings: notify ``patron_types`` exactly ``days_ahead`` days before card expiry."""

    days_ahead: int = 30
    patron_types: tuple[int, ...] = PATRON_TYPES

    def __post_init__(self) -> None:
        if self.days_ahead < 0:
            raise ValueError("days_ahead cannot be negative")

    def is_eligible(self) -> Column:
        """Return a predicate that matches the patron types eligible for reminders."""
        return F.col("ptype_code").isin(*self.patron_types)

    def window(self, clock: Clock, since: date | None = None) -> DayWindow:
        """Return the expiry date window for the run date, or for all runs from ``since`` to it."""
        lead_time = timedelta(days=self.days_ahead)
        return clock.window(
            (since or clock.run_date) + lead_time, clock.run_date + lead_time
        )


def email_fields(tables: Tables) -> DataFrame:
    """Return the raw ``email`` fields, zero or more per ``patron_id``."""
    return records.get_text_fields(tables, records.EMAIL_FIELD, "patron_id", "email")


def get_eligible_patrons(tables: Tables, rules: ExpiryRules) -> DataFrame:
    """Return the patrons whose type is eligible for reminders, keyed by ``patron_id``."""
    return (
        tables["patron_record"]
        .filter(rules.is_eligible())
        .withColumnRenamed("id", "patron_id")
    )


def get_eligible_cards(
    tables: Tables, expiry_window: DayWindow, rules: ExpiryRules
) -> DataFrame:
    """Return eligible cards that expire within the window, with each reminder's ``run_date``.

    First and last name are each the lexicographic minimum on record, so they may come from
    different ``fullnames`` entries.
    """
    expiry_date = to_local_date("expiration_date_gmt", expiry_window.zone)
    return (
        get_eligible_patrons(tables, rules)
        .filter(expiry_window.covers("expiration_date_gmt"))
        .select(
            "patron_id",
            "ptype_code",
            expiry_date.alias("expiry_date"),
            F.date_sub(expiry_date, rules.days_ahead).alias("run_date"),
            (F.array_size("fullnames") > 0).eqNullSafe(True).alias("has_name"),
            F.array_min("fullnames.first_name").alias("first_name"),
            F.array_min("fullnames.last_name").alias("last_name"),
        )
    )


def get_expiring_cards(
    tables: Tables, expiry_window: DayWindow, rules: ExpiryRules
) -> DataFrame:
    """Extend ``get_eligible_cards`` with the minimum ``email`` and a skip reason (``obstacle``)."""
    emails = (
        email_fields(tables)
        .groupBy("patron_id")
        .agg(F.min("email").alias("email"), F.count("*").alias("email_fields"))
    )
    skip_reason = (
        F.when(~F.col("has_name"), "no_name")
        .when(F.col("email_fields").isNull(), "no_email_field")
        .when(is_blank("email"), "blank_email")
    )
    return (
        get_eligible_cards(tables, expiry_window, rules)
        .join(emails, "patron_id", "left")
        .withColumn("obstacle", skip_reason)
        .drop("has_name", "email_fields")
    )


def contact_list(
    tables: Tables, clock: Clock, rules: ExpiryRules = ExpiryRules()
) -> DataFrame:
    """Return patrons due on the run date who have a name and an email field, even a blank one."""
    skip_reason = F.col("obstacle")
    return (
        get_expiring_cards(tables, rules.window(clock), rules)
        .filter(skip_reason.isNull() | (skip_reason == "blank_email"))
        .withColumn("expiration_text", format_display_date("expiry_date"))
        .select("first_name", "last_name", "email", "expiration_text", "patron_id")
    )


def find_unreachable_patrons(
    tables: Tables, clock: Clock, rules: ExpiryRules = ExpiryRules()
) -> DataFrame:
    """Return patrons due on the run date who cannot be notified, with loan and hold counts."""

    def count_per_patron(table_name: str, count_col: str) -> DataFrame:
        return (
            tables[table_name]
            .groupBy("patron_record_id")
            .count()
            .toDF("patron_id", count_col)
        )

    return (
        get_expiring_cards(tables, rules.window(clock), rules)
        .filter(F.col("obstacle").isNotNull())
        .select("patron_id", "ptype_code", F.col("obstacle").alias("reason"))
        .join(count_per_patron("checkout", "loan_count"), "patron_id", "left")
        .join(count_per_patron("hold_request", "hold_count"), "patron_id", "left")
        .fillna(0, ["loan_count", "hold_count"])
    )


def build_notice_calendar(
    tables: Tables, clock: Clock, rules: ExpiryRules = ExpiryRules()
) -> DataFrame:
    """Count total and reachable patrons due a reminder, per upcoming run date and patron type."""
    return (
        get_expiring_cards(tables, clock.window(clock.day(rules.days_ahead)), rules)
        .groupBy(F.col("run_date").alias("notice_date"), "ptype_code")
        .agg(
            F.count("*").alias("patrons"),
            F.count_if(F.col("obstacle").isNull()).alias("reachable"),
        )
    )


def build_recipient_lists(tables: Tables) -> DataFrame:
    """Build a deduplicated recipient list per patron from multi-value or malformed email fields."""
    token = F.col("piece")
    is_address = token.rlike(r"\A[^@]+@[^@]+\z")
    tokens = F.array_remove(F.split("email", r"[,\s]+"), "")
    patrons = tables["patron_record"].select(F.col("id").alias("patron_id"))
    return (
        email_fields(tables)
        .select("patron_id", F.explode_outer(tokens).alias("piece"))
        .distinct()
        .groupBy("patron_id")
        .agg(
            join_distinct(F.when(is_address, token), ", ").alias("recipients"),
            F.count_if(is_address).alias("address_count"),
            F.count_if(~is_address).alias("other_count"),
        )
        .join(patrons, "patron_id")
    )
