"""Individual steps of the correction job, for debugging why an item was or was not corrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.checkins import errors
from shelfwork.clock import SAMPLE_CLOCK, Clock
from shelfwork.functions.dates import format_local_timestamp, micros_between
from shelfwork.plans import records
from shelfwork.plans.holds import count_holds_per_record
from shelfwork.sources.tables import Tables

_NOTE_COLUMNS = ("item_id", "message")
_SECONDS_PER_DAY = 86_400


def note_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages identified as transit notes."""
    return errors.get_transit_messages(Tables(spark, data_dir))


def note_routes(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Return the origin and destination parsed from each note."""
    notes = errors.get_transit_notes(Tables(spark, data_dir), clock)
    return notes.select(*_NOTE_COLUMNS, "origin_loc", "destination_loc")


def note_times(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Return the timestamp parsed from each note, or null if it is missing or unparseable."""
    return errors.get_transit_notes(Tables(spark, data_dir), clock).select(
        *_NOTE_COLUMNS, "checkin_ts"
    )


def notes_by_time(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Return all notes sorted by ascending timestamp, with nulls last."""
    return note_times(spark, data_dir, clock).orderBy(
        F.asc_nulls_last("checkin_ts"), *_NOTE_COLUMNS
    )


def settled_notes(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Return notes older than the grace period."""
    return note_times(spark, data_dir, clock).filter(errors.is_settled(clock))


def note_senders(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Return notes whose origin is a known login, with that login's service point."""
    tables = Tables(spark, data_dir)
    notes = errors.join_staff_logins(tables, errors.get_transit_notes(tables, clock))
    return notes.select(*_NOTE_COLUMNS, "username", "checkin_stat_group_code")


def login_parameters(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    overdue_days: str = "3",
) -> DataFrame:
    """Return each login's ``statgroup`` parameter and the age of its oldest note in whole days."""
    max_age_days = (F.max("age_seconds") / _SECONDS_PER_DAY).cast("int")
    tables = Tables(spark, data_dir)
    return (
        errors.join_staff_logins(tables, errors.get_transit_notes(tables, clock))
        .groupBy("username", errors.statgroup())
        .agg(max_age_days.alias("oldest_note_days"))
        # The threshold is a user-supplied string, so cast it for a numeric comparison.
        .withColumn(
            "is_overdue", F.col("oldest_note_days") >= F.lit(overdue_days).cast("int")
        )
    )


def transit_hold_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each in-transit item has an item-level hold."""
    tables = Tables(spark, data_dir)
    return (
        errors.in_transit(tables)
        .join(count_holds_per_record(tables, "item_id", "holds"), "item_id", "left")
        .select("item_id", F.col("holds").isNotNull().alias("fulfilling_hold"))
    )


def suspect_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans of in-transit items that were checked out at a known service point."""
    candidates = errors.get_candidate_items(Tables(spark, data_dir))
    return candidates.select(
        "item_id", "barcode", "checkout_gmt", "checkout_stat_group_name"
    )


def loan_time_texts(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Return each loan's checkout time in the audit log format."""
    checkout_time = format_local_timestamp("checkout_gmt", clock.zone).alias(
        "checkout_time"
    )
    return records.loans(Tables(spark, data_dir)).select("item_id", checkout_time)


def loan_ages(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Return the age of each open loan in fractional seconds."""
    age_seconds = micros_between("checkout_gmt", F.lit(clock.run_time)) / 1e6
    return records.loans(Tables(spark, data_dir)).select(
        "item_id", age_seconds.alias("age_seconds")
    )


def correction_preview(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Dry-run the correction job, returning its requests without logging or queueing anything."""
    return errors.build_correction_requests(
        errors.failed_checkins(Tables(spark, data_dir), clock)
    )


def repeat_checkin_paths(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Return retry request paths for in-transit items, whether or not their check-in failed."""
    tables = Tables(spark, data_dir)
    notes = errors.join_staff_logins(
        tables, errors.join_transit_notes(tables, errors.in_transit(tables), clock)
    )
    return errors.build_correction_requests(notes).select("barcode", "path")
