"""Audit reports on check-in failure rates, failures needing manual review, and transit times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.checkins import errors
from shelfwork.checkins.errors import SETTLE_SECONDS
from shelfwork.clock import Clock
from shelfwork.functions.dates import SECONDS_PER_DAY
from shelfwork.operators.ranking import with_row_number
from shelfwork.operators.skew import salted_join
from shelfwork.plans import records
from shelfwork.plans.holds import count_holds_per_record
from shelfwork.sources.tables import Tables


def find_uncorrected_checkins(
    tables: Tables, clock: Clock, settle_seconds: float = SETTLE_SECONDS
) -> DataFrame:
    """Return loaned, in-transit items that the correction job skips, with the skip reason."""
    is_settled = errors.is_settled(clock, settle_seconds)
    note_counts = (
        errors.with_username(tables, errors.get_transit_notes(tables, clock))
        .groupBy("item_id")
        .agg(
            F.count_if("readable").alias("readable"),
            F.count_if(is_settled).alias("settled"),
            F.count_if(is_settled & F.col("username").isNotNull()).alias("usable"),
        )
    )
    skip_reason = (
        F.when(F.col("readable").isNull(), "no_note")
        .when(F.col("readable") == 0, "unreadable_time")
        .when(F.col("settled") == 0, "too_recent")
        .when(F.col("usable") == 0, "unknown_login")
        .when(F.col("checkout_stat_group_code").isNull(), "unknown_group")
    )
    return (
        errors.get_loaned_in_transit_items(tables)
        .join(note_counts, "item_id", "left")
        .select("item_id", "barcode", "location_code", skip_reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def compute_failure_rates_by_login(
    tables: Tables, clock: Clock, settle_seconds: float = SETTLE_SECONDS
) -> DataFrame:
    """Compute the number of items sent into transit and the failure rate per staff login."""
    failed_items = errors.get_candidate_items(tables).select(
        "item_id", F.lit(True).alias("failed")
    )
    items = (
        errors.in_transit(tables)
        .join(failed_items, "item_id", "left")
        .join(count_holds_per_record(tables, "item_id", "holds"), "item_id", "left")
    )
    login_cols = ("username", "checkin_stat_group_code")
    return (
        errors.join_staff_logins(
            tables, errors.join_transit_notes(tables, items, clock)
        )
        .filter(errors.is_settled(clock, settle_seconds))
        .groupBy(*login_cols, "item_id", "failed", "holds")
        .agg(F.min("checkin_ts").alias("checkin_ts"))
        .groupBy(*login_cols)
        .agg(
            F.count("*").alias("items_sent"),
            F.count("failed").alias("failed_items"),
            F.count_if(F.col("failed") & F.col("holds").isNotNull()).alias(
                "failed_with_hold"
            ),
            (F.count("failed") / F.count("*")).alias("failure_rate"),
            F.min(F.when(F.col("failed"), F.col("checkin_ts"))).alias("oldest_failure"),
        )
    )


def compute_route_ages(
    tables: Tables, clock: Clock, stuck_days: float = 7
) -> DataFrame:
    """Compute in-transit item counts and exact median age per route, using each item's latest note.

    The median is derived from row numbers to avoid collecting a skewed route's ages in one task.
    """
    route_cols = ["origin_loc", "destination_loc"]
    latest_notes = (
        errors.get_transit_notes(tables, clock)
        .filter(F.col("checkin_ts") <= clock.run_time)
        .groupBy("item_id")
        .agg(F.min(F.struct("age_seconds", *route_cols)).alias("latest"))
        .join(errors.in_transit(tables), "item_id")
        .select("item_id", "latest.*")
    )
    age = F.col("age_seconds")
    is_median_row = F.abs(2 * F.col("position") - F.col("on_route") - 1) <= 1
    return (
        with_row_number(
            latest_notes, route_cols, ["age_seconds", "item_id"], group_size="on_route"
        )
        .groupBy(*route_cols)
        .agg(
            F.count("*").alias("item_count"),
            F.avg(F.when(is_median_row, age)).alias("median_age_seconds"),
            F.max(age).alias("max_age_seconds"),
            F.count_if(age > stuck_days * SECONDS_PER_DAY).alias("stuck_items"),
        )
    )


def find_duplicate_barcodes(tables: Tables) -> DataFrame:
    """Return items that share a barcode with another item, ignoring spaces."""
    barcoded_items = (
        records.items(tables)
        .select(
            "item_id",
            "barcode",
            F.replace("barcode", F.lit(" ")).alias("clean_barcode"),
        )
        .filter(F.col("clean_barcode") != "")
    )
    duplicate_counts = (
        records.with_loan_flag(tables, barcoded_items)
        .groupBy("clean_barcode")
        .agg(
            F.count("*").alias("sharing_items"),
            F.count_if("is_on_loan").alias("sharing_on_loan"),
        )
        .filter(F.col("sharing_items") > 1)
    )
    return salted_join(
        barcoded_items, duplicate_counts, "clean_barcode", by="item_id"
    ).select(*barcoded_items.columns, "sharing_items", "sharing_on_loan")
