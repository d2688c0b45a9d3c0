"""New-items report with one row per title, location and call number.

Holds, orders and series are aggregated to one row per record before joining to avoid join
fan-out.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.clock import Clock, DayWindow
from shelfwork.functions.codes import UNUSABLE_STATUSES, has_status_not_in
from shelfwork.functions.text import join_distinct, join_sorted
from shelfwork.operators.ranking import nulls_last
from shelfwork.plans import records
from shelfwork.plans.holds import count_holds_per_record
from shelfwork.plans.narrowing import prune_to_records
from shelfwork.sources.tables import Tables

GRAIN = ("bib_record_num", "location_code", "call_number", "author", "title")
SHELF_ORDER = ("call_number", "author", "title", "bib_record_num")
REPORT_ORDER = ("location_code", *SHELF_ORDER)
REPORT_SCHEMA = (
    "bib_record_num STRING, location_code STRING, call_number STRING, author STRING, title STRING, "
    "barcodes STRING, series_info STRING, item_count BIGINT, order_count BIGINT, hold_count BIGINT"
)

_MEMBER_FACT_COLUMNS = (
    "is_item",
    "is_bib",
    "barcode",
    "is_usable",
    "series",
    "order_count",
    "hold_count",
)


@dataclass(frozen=True)
class NewItemRules:
    """Rules that determine which copies are new and which count as usable.

    A copy with an excluded status is still listed with its barcode, but is not counted in
    ``item_count``.
    """

    lookback_days: int = 10
    excluded_statuses: tuple[str, ...] = UNUSABLE_STATUSES

    def __post_init__(self) -> None:
        if self.lookback_days < 0:
            raise ValueError("lookback_days cannot be negative")

    def window(self, clock: Clock) -> DayWindow:
        """Return the report window, which starts ``lookback_days`` before the latest Sunday.

        Anchoring to Sunday keeps the window the same throughout the week.
        """
        return clock.window(clock.latest_sunday - timedelta(days=self.lookback_days))


def sorted_report(
    tables: Tables, clock: Clock, rules: NewItemRules = NewItemRules()
) -> DataFrame:
    """Return the report sorted by location, call number, author and title, with nulls last."""
    return report_rows(tables, clock, rules).orderBy(*nulls_last(*REPORT_ORDER))


def report_rows(
    tables: Tables, clock: Clock, rules: NewItemRules = NewItemRules()
) -> DataFrame:
    """Return the unsorted report. Filters on ``location_code`` are pushed down to the item scan."""
    return aggregate_report_rows(build_report_members(tables, clock, rules))


def build_location_report(
    tables: Tables,
    clock: Clock,
    locations: Collection[str],
    rules: NewItemRules = NewItemRules(),
) -> DataFrame:
    """Build the report for the given locations, aggregating only their new copies and titles."""
    is_in_locations = F.col("location_code").isin(*locations)
    is_new = rules.window(clock).covers("record_creation_date_gmt")
    copies_df = tables["item_record"].filter(is_in_locations & is_new)
    pruned_tables = prune_to_records(tables, copies_df.select("id")).with_tables(
        item_record=copies_df
    )
    return report_rows(pruned_tables, clock, rules)


def build_report_members(
    tables: Tables, clock: Clock, rules: NewItemRules
) -> DataFrame:
    """Return the distinct items and bibs of each report row, with the values they contribute."""
    return members(entries(tables, clock, rules), *GRAIN)


def aggregate_report_rows(members_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``build_report_members`` into report rows."""
    distinct_series = F.array_distinct(F.flatten(F.collect_set("series")))
    return members_df.groupBy(*GRAIN).agg(
        join_distinct("barcode", " ").alias("barcodes"),
        join_sorted(distinct_series, records.SERIES_SEPARATOR).alias("series_info"),
        *member_count_aggregates(),
    )


def member_count_aggregates() -> list[Column]:
    """Return aggregates that count usable copies, open orders and holds over distinct members."""
    return [
        F.count_if("is_usable").alias("item_count"),
        F.coalesce(F.sum("order_count"), F.lit(0)).alias("order_count"),
        F.coalesce(F.sum("hold_count"), F.lit(0)).alias("hold_count"),
    ]


def entries(tables: Tables, clock: Clock, rules: NewItemRules) -> DataFrame:
    """Return one row per new copy, call number and title, with their holds, orders and series."""
    copies_df = new_copies(tables, rules.window(clock), rules).join(
        count_holds_per_record(tables, "item_id", "item_holds"), "item_id", "left"
    )
    bibs_df = (
        get_catalogued_titles(tables)
        .join(
            count_holds_per_record(tables, "bib_record_id", "bib_holds"),
            "bib_record_id",
            "left",
        )
        .join(records.count_open_orders(tables), "bib_record_id", "left")
        .join(records.collect_series_names(tables), "bib_record_id", "left")
    )
    return join_call_numbers_and_bibs(tables, copies_df, bibs_df)


def members(entries_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the distinct items and bibs in each group of ``entries``, keyed by ``record_id``.

    An item can appear in a group through several bibs, and a bib through several items.
    Deduplicating both record types lets plain sums produce distinct counts.
    """
    is_item = F.col("is_item")
    is_bib = ~F.col("is_item")
    exploded_df = entries_df.withColumn(
        "is_item", F.explode(F.lit([True, False]))
    ).withColumns(
        {
            "is_bib": is_bib,
            "record_id": F.when(is_item, F.col("item_id")).otherwise(
                F.col("bib_record_id")
            ),
            "hold_count": F.when(is_item, F.col("item_holds")).otherwise(
                F.col("bib_holds")
            ),
            "barcode": F.when(is_item, F.col("barcode")),
            "is_usable": F.when(is_item, F.col("is_usable")),
            "series": F.when(is_bib, F.col("series")),
            "order_count": F.when(is_bib, F.col("order_count")),
        }
    )
    return deduplicate_members(exploded_df, *group_cols)


def deduplicate_members(df: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate members to one row per group and record."""
    return df.groupBy(*group_cols, "record_id").agg(
        *[F.max(name).alias(name) for name in _MEMBER_FACT_COLUMNS]
    )


def new_copies(
    tables: Tables, creation_window: DayWindow, rules: NewItemRules
) -> DataFrame:
    """Return the copies created within the window, with an ``is_usable`` flag."""
    return (
        records.items(tables)
        .filter(creation_window.covers("record_creation_date_gmt"))
        .withColumn("is_usable", has_status_not_in(rules.excluded_statuses))
    )


def get_catalogued_titles(tables: Tables) -> DataFrame:
    """Return the titles eligible for the report: bib records that have descriptive properties."""
    return (
        records.get_record_labels(tables)
        .filter(F.col("kind") == records.BIB_RECORD_TYPE)
        .join(records.titles(tables), "bib_record_id")
        .select(
            "bib_record_id",
            F.col("bib_number").alias("bib_record_num"),
            "author",
            "title",
        )
    )


def join_call_numbers_and_bibs(
    tables: Tables, copies_df: DataFrame, bibs_df: DataFrame
) -> DataFrame:
    """Join copies to their item-level call numbers and their bibs, dropping unmatched copies."""
    item_bibs_df = records.join_to_titles(
        tables, records.join_links_to_items(tables, copies_df), bibs_df
    )
    call_numbers_df = records.get_call_number_entries(tables).toDF(
        "item_id", "index_entry"
    )
    joined_df = records.join_item_fields(
        tables, item_bibs_df, call_numbers_df, "index_entry"
    )
    return joined_df.withColumn("call_number", records.call_number())
