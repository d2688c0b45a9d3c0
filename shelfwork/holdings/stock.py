"""Per-library inventory reports: weekly summary metrics and gaps in series holdings."""

from zoneinfo import available_timezones

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.clock import Clock
from shelfwork.demand.trending import TrendingRules
from shelfwork.functions.codes import (
    REMOVED_STATUSES,
    OPEN_ORDER_STATUS,
    UNFILLED_ORDER_STATUSES,
    has_status_not_in,
)
from shelfwork.new_items.report import NewItemRules
from shelfwork.operators.frames import (
    create_literal_df,
    materialize,
    materialize_as_parquet,
    union_all,
)
from shelfwork.operators.skew import salted_join
from shelfwork.plans import libraries, records
from shelfwork.sources.tables import Tables

_LIBRARY, _TITLE = "library_id", "bib_record_id"
_SERIES_PART_KEY = ["series", "series_number"]
_SERIES_NUMBER_PATTERN = r"(?s)\A(.+) ([0-9]{1,4})\z"


def build_weekly_summary(tables: Tables, clock: Clock) -> DataFrame:
    """Aggregate inventory, loan, new copy, open order and new hold counts per library.

    New holds on records the library owns are also counted separately. Copies and holds count as
    new if they fall within the weekly report windows, evaluated in the library's time zone.
    """
    profiles = _with_window_starts(tables["library_profile"], clock)
    tables = tables.with_tables(library_profile=profiles)
    is_new = (F.col("record_creation_date_gmt") >= F.col("copies_since")).alias(
        "is_new"
    )
    copies = materialize(libraries.copies(tables).select(_LIBRARY, "item_id", is_new))
    titles = materialize(
        records.join_links_to_items(tables, copies).select(_LIBRARY, _TITLE).distinct()
    )
    sole_owner = F.when(F.count("*") == 1, F.min(_LIBRARY)).alias(_LIBRARY)
    open_orders = libraries.orders(tables).filter(
        F.col("order_status_code") == OPEN_ORDER_STATUS
    )

    def select_metrics(df: DataFrame, **metrics) -> DataFrame:
        return df.select(
            _LIBRARY, *[F.lit(metrics[n]).cast("long").alias(n) for n in metrics]
        )

    loaned_copies = copies.join(records.loans(tables), "item_id", "left_semi")
    holds = _count_recent_holds(
        tables, copies.select(_LIBRARY, "item_id").union(titles)
    )
    metrics_df = union_all(
        [
            select_metrics(copies, copies=1, on_loan=0, new_copies=F.col("is_new")),
            select_metrics(loaned_copies, on_loan=1),
            select_metrics(titles, titles=1),
            select_metrics(titles.groupBy(_TITLE).agg(sole_owner), sole_titles=1),
            select_metrics(open_orders, open_orders=1),
            select_metrics(
                holds, new_holds=F.col("count"), new_holds_owned=F.col("owned_count")
            ),
        ]
    )
    metric_cols = metrics_df.columns[1:]
    totals = metrics_df.groupBy(_LIBRARY).agg(
        *[F.sum(name).alias(name) for name in metric_cols]
    )
    library_codes = libraries.profiles(tables).select(_LIBRARY, "library_code")
    return library_codes.join(totals, _LIBRARY, "left").fillna(0, metric_cols)


def series_gaps(tables: Tables) -> DataFrame:
    """Return the catalogued series parts that each library is missing between parts it owns."""
    name, number = (
        F.regexp_extract("series", _SERIES_NUMBER_PATTERN, group) for group in (1, 2)
    )
    numbered_entries = (
        records.get_series_entries(tables)
        .filter(F.col("series").rlike(_SERIES_NUMBER_PATTERN))
        .select(
            _TITLE, name.alias("series"), number.try_cast("long").alias("series_number")
        )
    )
    title_ids = records.titles(tables).select(_TITLE)
    series_titles = materialize(
        salted_join(numbered_entries, title_ids, _TITLE, by=None, distinct=True)
    )

    def get_series_parts(titles: DataFrame) -> DataFrame:
        library_titles = titles.select(_LIBRARY, _TITLE).distinct()
        return (
            salted_join(series_titles, library_titles, _TITLE, by=None)
            .select(_LIBRARY, *_SERIES_PART_KEY)
            .distinct()
        )

    owned_copies = libraries.copies(tables).filter(has_status_not_in(REMOVED_STATUSES))
    owned_parts = materialize(
        get_series_parts(records.join_links_to_items(tables, owned_copies))
    )
    is_unfilled = F.col("order_status_code").isin(*UNFILLED_ORDER_STATUSES)
    ordered_parts = get_series_parts(libraries.orders(tables).filter(is_unfilled))
    all_parts = (
        union_all([series_titles, owned_parts])
        .groupBy(*_SERIES_PART_KEY)
        .agg(F.min(_TITLE).alias(_TITLE), F.count(_LIBRARY).alias("owning_libraries"))
    )
    owned_ranges = (
        owned_parts.groupBy(_LIBRARY, "series")
        .agg(
            F.min("series_number").alias("first"), F.max("series_number").alias("last")
        )
        .filter(F.col("last") - F.col("first") > 1)
    )
    return (
        salted_join(
            all_parts, owned_ranges, "series", by="series_number", like=series_titles
        )
        .filter(F.col("series_number").between(F.col("first"), F.col("last")))
        .join(owned_parts, [_LIBRARY, *_SERIES_PART_KEY], "left_anti")
        .join(
            ordered_parts.withColumn("on_order", F.lit(True)),
            [_LIBRARY, *_SERIES_PART_KEY],
            "left",
        )
        .fillna({"on_order": False})
        .select(_LIBRARY, *_SERIES_PART_KEY, _TITLE, "owning_libraries", "on_order")
    )


def _with_window_starts(profiles: DataFrame, clock: Clock) -> DataFrame:
    """Add ``copies_since`` and ``holds_since`` columns. Unknown time zones fall back to UTC."""
    valid_zones = available_timezones() - {"localtime"}
    window_starts = []
    for (zone,) in profiles.select("time_zone").distinct().collect():
        local_clock = Clock(clock.run_time, zone if zone in valid_zones else "UTC")
        windows = NewItemRules().window(local_clock), TrendingRules().window(
            local_clock
        )
        window_starts.append((zone, *(window.start for window in windows)))
    schema = "zone string, copies_since timestamp, holds_since timestamp"
    starts_by_zone = create_literal_df(profiles.sparkSession, window_starts, schema)
    return materialize_as_parquet(
        profiles.join(starts_by_zone, F.col("time_zone").eqNullSafe(F.col("zone")))
    )


def _count_recent_holds(tables: Tables, owned_records: DataFrame) -> DataFrame:
    """Count new holds per library and record. ``owned_count`` is ``count`` if owned, else null."""
    join_key = "pickup_location_code"
    pickup_locations = libraries.profiles(tables).withColumnRenamed(
        "library_code", join_key
    )
    placed_at = F.col("placed_gmt")
    recent_holds = tables["hold_request"].filter(
        placed_at >= pickup_locations.agg(F.min("holds_since")).scalar()
    )
    owned_flags = (
        owned_records.toDF(_LIBRARY, "record_id")
        .distinct()
        .withColumn("owned", F.lit(1))
    )
    return (
        salted_join(recent_holds, pickup_locations, join_key, by="id")
        .filter(placed_at >= F.col("holds_since"))
        .groupBy(_LIBRARY, "record_id")
        .count()
        .join(owned_flags, [_LIBRARY, "record_id"], "left")
        .withColumn("owned_count", F.col("count") * F.col("owned"))
    )
