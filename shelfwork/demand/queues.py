"""Queue and demand metrics for all open holds, at the hold, copy and title level."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.functions.codes import UNUSABLE_STATUSES, has_status_not_in
from shelfwork.operators.frames import materialize
from shelfwork.operators.ranking import nulls_last, with_row_number
from shelfwork.operators.skew import hot_keys, salted_join
from shelfwork.plans import records
from shelfwork.plans.holds import count_holds_per_title, get_holds_with_titles
from shelfwork.sources.tables import Tables

_HOLD_COLUMNS = ("hold_id", "bib_record_id", "patron_record_id")
_QUEUE_ORDER = ("placed_gmt", "hold_id")


def compute_queue_positions(tables: Tables) -> DataFrame:
    """Compute each hold's position in its title's queue and flag a patron's duplicate requests.

    Queues that fit in one task need a single shuffle. The few skewed ones are split across tasks.
    """
    holds_df = materialize(
        get_holds_with_titles(tables).select(*_HOLD_COLUMNS, "placed_gmt")
    )
    hot_titles = hot_keys(holds_df, "bib_record_id")
    is_skewed = F.col("bib_record_id").isin(*hot_titles)
    small_queues_df = _rank_small_queues(holds_df.filter(~is_skewed))
    return (
        small_queues_df.unionByName(_rank_skewed_queues(holds_df.filter(is_skewed)))
        if hot_titles
        else small_queues_df
    )


def compute_demand_per_copy(tables: Tables) -> DataFrame:
    """Count the holds on each copy or any of its titles, and find the oldest one.

    Expanding each copy to the record IDs it can fill turns an OR join condition into an equi-join.
    """
    record_demand_df = (
        tables["hold_request"]
        .groupBy("record_id")
        .agg(F.count("*").alias("holds"), F.min(_queue_sort_key()).alias("oldest"))
    )
    title_links_df = records.links(tables).withColumnRenamed(
        "bib_record_id", "record_id"
    )
    non_self_links_df = title_links_df.filter(F.col("record_id") != F.col("item_id"))
    title_demand_df = salted_join(
        non_self_links_df, record_demand_df, "record_id", by="item_id", distinct=True
    )
    item_demand_df = record_demand_df.withColumns(
        {"item_id": F.col("record_id"), "own": F.col("holds")}
    )
    demand_df = (
        item_demand_df.unionByName(title_demand_df, allowMissingColumns=True)
        .groupBy("item_id")
        .agg(
            F.sum("holds").alias("hold_count"),
            F.sum("own").alias("item_holds"),
            F.min("oldest").alias("oldest"),
        )
    )
    return (
        records.items(tables)
        .join(demand_df, "item_id", "left")
        .select(
            "item_id",
            "location_code",
            "hold_count",
            "item_holds",
            F.col("oldest.id").alias("oldest_hold_id"),
            F.col("oldest.placed_gmt").alias("oldest_placed_gmt"),
        )
        .fillna(0, ["hold_count", "item_holds"])
    )


def rank_titles_by_demand(tables: Tables) -> DataFrame:
    """Rank all requested titles by hold count, with the cumulative share of total demand."""
    title_counts_df = (
        get_holds_with_titles(tables)
        .groupBy("bib_record_id")
        .agg(
            F.count("*").alias("holds_on_title"),
            F.count_if("is_item").alias("item_level_holds"),
            F.count_distinct("patron_record_id").alias("patrons"),
        )
    )
    order_by = [F.desc("holds_on_title"), "bib_record_id"]
    return with_row_number(
        title_counts_df, [], order_by, name="rank", share_of="holds_on_title"
    ).select(
        "bib_record_id",
        "rank",
        "holds_on_title",
        "item_level_holds",
        "patrons",
        "cumulative_share",
    )


def find_purchase_candidates(
    tables: Tables,
    ratio: float = 3,
    excluded_statuses: Sequence[str] = UNUSABLE_STATUSES,
) -> DataFrame:
    """Return the titles whose holds exceed ``ratio`` times their usable copies plus open orders."""
    usable_items_df = (
        records.items(tables)
        .filter(has_status_not_in(excluded_statuses))
        .select("item_id")
    )
    copy_counts_df = (
        records.join_links_to_items(tables, usable_items_df)
        .groupBy("bib_record_id")
        .agg(F.count("*").alias("item_count"))
    )
    hold_count = F.col("hold_count")
    supply = F.col("item_count") + F.col("order_count")
    return (
        count_holds_per_title(tables)
        .withColumnRenamed("holds_on_title", "hold_count")
        .join(records.titles(tables), "bib_record_id")
        .join(copy_counts_df, "bib_record_id", "left")
        .join(records.count_open_orders(tables), "bib_record_id", "left")
        .select("bib_record_id", "title", "hold_count", "item_count", "order_count")
        .fillna(0, ["item_count", "order_count"])
        .filter(hold_count > supply * ratio)
        .withColumn("holds_per_copy", F.try_divide(hold_count, supply))
    )


def _rank_small_queues(holds_df: DataFrame) -> DataFrame:
    title_window = Window.partitionBy("bib_record_id")
    position = (
        F.row_number()
        .over(title_window.orderBy(*nulls_last(*_QUEUE_ORDER)))
        .cast("long")
    )
    patron_first_position = F.min("position").over(
        Window.partitionBy("bib_record_id", "patron_record_id")
    )
    return holds_df.select(
        *_HOLD_COLUMNS,
        position.alias("position"),
        F.count("*").over(title_window).alias("queue_length")
    ).withColumn("is_repeat", F.col("position") > patron_first_position)


def _rank_skewed_queues(holds_df: DataFrame) -> DataFrame:
    ranked_df = with_row_number(
        holds_df,
        ["bib_record_id"],
        nulls_last(*_QUEUE_ORDER),
        group_size="queue_length",
    ).drop("placed_gmt")
    first_requests_df = (
        ranked_df.groupBy("bib_record_id", "patron_record_id")
        .agg(F.min_by("hold_id", "position").alias("hold_id"))
        .select("hold_id", F.lit(False).alias("is_repeat"))
    )
    return ranked_df.join(first_requests_df, "hold_id", "left").fillna(
        {"is_repeat": True}
    )


def _queue_sort_key() -> Column:
    """Return a sort key that orders holds oldest first, with null timestamps last."""
    return F.struct(
        F.col("placed_gmt").isNull().alias("is_undated"), "placed_gmt", "id"
    )
