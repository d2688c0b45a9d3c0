"""Detect failed check-ins and build the requests that correct them."""

from datetime import UTC, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.clock import Clock
from shelfwork.functions.codes import IN_TRANSIT_STATUS
from shelfwork.functions.dates import format_local_timestamp, seconds_between
from shelfwork.functions.text import render_template, null_to_empty, percent_encode
from shelfwork.functions.transit import (
    TRANSIT_MARKER,
    note_destination,
    note_origin,
    parse_note_timestamp,
)
from shelfwork.operators.frames import (
    is_estimated_broadcastable,
    materialize_as_parquet,
)
from shelfwork.operators.skew import salted_join, sort_and_replicate
from shelfwork.plans import records
from shelfwork.plans.holds import count_holds_per_record
from shelfwork.plans.narrowing import prune_tables_if_broadcastable
from shelfwork.sources.tables import Tables

# Grace period: a more recent note may belong to a check-in that is still in progress.
SETTLE_SECONDS = 120

# Circulation system API request that retries an item's check-in.
REQUEST_METHOD = "DELETE"
REQUEST_PATH = "items/checkouts/{barcode}?username={username}&statgroup={statgroup}"


def get_transit_messages(tables: Tables) -> DataFrame:
    """Return the ``item_id`` and ``message`` of each transit note. May contain duplicates."""
    messages = records.get_text_fields(
        tables, records.MESSAGE_FIELD, "item_id", "message"
    )
    return messages.filter(F.col("message").contains(TRANSIT_MARKER))


def load_transit_note_fields(tables: Tables) -> DataFrame:
    """Return a replacement for ``varfield`` for jobs that read the transit notes more than once.

    Notes are a small fraction of the rows, so a large table is filtered to them and materialized.
    """
    fields = tables["varfield"]
    if is_estimated_broadcastable(fields):
        return fields
    is_message = F.col("varfield_type_code") == records.MESSAGE_FIELD
    return materialize_as_parquet(
        fields.filter(is_message & F.col("field_content").contains(TRANSIT_MARKER))
    )


def parse_notes(messages: DataFrame, clock: Clock) -> DataFrame:
    """Add each note's timestamp, origin, destination and age; ``readable`` flags a parsed time."""
    return messages.withColumns(
        {
            "checkin_ts": parse_note_timestamp("message", clock.zone),
            "origin_loc": note_origin("message"),
            "destination_loc": note_destination("message"),
        }
    ).withColumns(
        {
            "readable": F.col("checkin_ts").isNotNull(),
            "age_seconds": seconds_between("checkin_ts", F.lit(clock.run_time)),
        }
    )


def get_transit_notes(tables: Tables, clock: Clock) -> DataFrame:
    """Return all transit notes, parsed into columns."""
    return parse_notes(get_transit_messages(tables), clock)


def join_transit_notes(tables: Tables, items: DataFrame, clock: Clock) -> DataFrame:
    """Join ``items`` to their deduplicated notes, with the occurrence count in ``entered``."""
    messages = get_transit_messages(tables)
    message_counts = messages.groupBy("item_id", "message").agg(
        F.count("*").alias("entered")
    )
    return parse_notes(
        salted_join(message_counts, items, "item_id", by="message", like=messages),
        clock,
    )


def is_settled(clock: Clock, settle_seconds: float = SETTLE_SECONDS) -> Column:
    """Return whether a note is strictly older than the grace period, or null if unparseable."""
    return F.col("checkin_ts") < clock.run_time.astimezone(UTC) - timedelta(
        seconds=settle_seconds
    )


def get_staff_logins(tables: Tables) -> DataFrame:
    """Return each ``username`` with its ``checkin_stat_group_code`` and ``origin_loc`` join key."""
    logins = tables["statistic_group"].select(
        F.explode("logins").alias("username"),
        F.col("code").alias("checkin_stat_group_code"),
    )
    return logins.withColumn("origin_loc", F.col("username"))


def join_staff_logins(tables: Tables, notes: DataFrame) -> DataFrame:
    """Inner join notes to all staff logins that exactly match their origin."""
    return salted_join(notes, get_staff_logins(tables), "origin_loc", by=None)


def with_username(tables: Tables, notes: DataFrame) -> DataFrame:
    """Add ``username`` where a note's origin is a staff login, preserving the row count."""
    distinct_logins = (
        get_staff_logins(tables).select("origin_loc", "username").distinct()
    )
    return salted_join(notes, distinct_logins, "origin_loc", "left", by=None)


def in_transit(tables: Tables) -> DataFrame:
    """Return items with the in-transit status."""
    return records.items(tables).filter(F.col("item_status_code") == IN_TRANSIT_STATUS)


def get_loaned_in_transit_items(tables: Tables) -> DataFrame:
    """Return items that are both in transit and on loan, with their checkout service point.

    ``checkout_stat_group_code`` is null if that service point is unknown.
    """
    join_key = "checkout_statistic_group_code_num"
    stat_groups = tables["statistic_group"].select("code", "code", "name")
    return salted_join(
        in_transit(tables).join(records.loans(tables), "item_id"),
        stat_groups.toDF(
            join_key, "checkout_stat_group_code", "checkout_stat_group_name"
        ),
        join_key,
        "left",
        by="item_id",
        like=in_transit(tables),
    )


def get_candidate_items(tables: Tables) -> DataFrame:
    """Return items for which a settled note from a known login indicates a failed check-in."""
    return get_loaned_in_transit_items(tables).filter(
        F.col("checkout_stat_group_code").isNotNull()
    )


def failed_checkins(
    tables: Tables, clock: Clock, settle_seconds: float = SETTLE_SECONDS
) -> DataFrame:
    """Return one row per failed check-in note and per hold on its item, oldest check-in first."""
    in_transit_ids = in_transit(tables).select("item_id")
    tables = prune_tables_if_broadcastable(
        tables, in_transit_ids, "hold_request", "checkout", "varfield"
    )
    items = get_candidate_items(tables).join(
        count_holds_per_record(tables, "item_id", "holds"), "item_id", "left"
    )
    settled_notes = join_transit_notes(tables, items, clock).filter(
        is_settled(clock, settle_seconds)
    )
    failures = join_staff_logins(tables, settled_notes)
    repeat_count = F.col("entered") * F.coalesce("holds", F.lit(1))
    return sort_and_replicate(
        failures, repeat_count, ["checkin_ts", "item_id", "message"]
    ).select(
        "barcode",
        "username",
        "checkin_stat_group_code",
        format_local_timestamp("checkin_ts", clock.zone).alias("checkin_time"),
        "checkout_stat_group_name",
        "checkout_stat_group_code",
        format_local_timestamp("checkout_gmt", clock.zone).alias("checkout_time"),
        "message",
        "origin_loc",
        "destination_loc",
        F.col("holds").isNotNull().alias("fulfilling_hold"),
    )


def has_barcode() -> Column:
    """Return whether an item has the non-empty barcode that a request requires. Never null."""
    return null_to_empty("barcode") != ""


def statgroup() -> Column:
    """Return the check-in service point code as a string request parameter."""
    return F.col("checkin_stat_group_code").cast("string").alias("statgroup")


def build_correction_requests(failures: DataFrame) -> DataFrame:
    """Build one request per distinct barcode, login and service point in ``failed_checkins``."""
    param_names = ("barcode", "username", "statgroup")
    path = render_template(
        REQUEST_PATH, {name: percent_encode(name) for name in param_names}
    )
    return (
        failures.filter(has_barcode())
        .select("barcode", "username", statgroup())
        .distinct()
        .withColumns({"method": F.lit(REQUEST_METHOD), "path": path})
    )
