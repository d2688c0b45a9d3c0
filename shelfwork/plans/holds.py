"""Query plans for counting holds and mapping them to titles.

Holds are heavily skewed: one bestseller can account for a third of them. They are therefore
pre-aggregated per record before any join. Queries that need individual holds use a salted join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.clock import DayWindow
from shelfwork.operators.frames import (
    repartition_by_key,
    fits_broadcast,
    materialize_as_parquet,
)
from shelfwork.operators.skew import salted_join
from shelfwork.plans.narrowing import (
    should_prune,
    filter_links_by_item_ids,
    filter_by_record_ids,
)
from shelfwork.plans.records import (
    BIB_RECORD_TYPE,
    ITEM_RECORD_TYPE,
    LINK_TABLE,
    get_first_bib_per_item,
)
from shelfwork.sources.tables import Tables


def get_holds_in_window(tables: Tables, window: DayWindow | None = None) -> DataFrame:
    """Return the holds placed within ``window``.

    Without a window, returns all holds, including those with a null timestamp.
    """
    holds_df = tables["hold_request"]
    return holds_df if window is None else holds_df.filter(window.covers("placed_gmt"))


def count_holds_per_record(tables: Tables, key: str, count_col: str) -> DataFrame:
    """Count the holds placed directly on each record, as columns ``key`` and ``count_col``."""
    return tables["hold_request"].groupBy("record_id").count().toDF(key, count_col)


def map_records_to_titles(tables: Tables) -> DataFrame:
    """Map each ``record_id`` to the ``bib_record_id`` its holds apply to, with an ``is_item`` flag.

    A bib maps to itself and an item to its first title. All other records are dropped.
    """
    record_type = F.col("record_type_code")
    bib_id = F.when(record_type == BIB_RECORD_TYPE, F.col("id")).otherwise(
        F.col("bib_record_id")
    )
    return (
        tables["record_metadata"]
        .filter(record_type.isin(BIB_RECORD_TYPE, ITEM_RECORD_TYPE))
        .join(get_first_bib_per_item(tables), F.col("id") == F.col("item_id"), "left")
        .select(
            F.col("id").alias("record_id"),
            bib_id.alias("bib_record_id"),
            (record_type == ITEM_RECORD_TYPE).alias("is_item"),
        )
        .filter(F.col("bib_record_id").isNotNull())
    )


def get_holds_with_titles(tables: Tables, window: DayWindow | None = None) -> DataFrame:
    """Return holds keyed by ``hold_id``, inner joined to the output of ``map_records_to_titles``."""
    holds_df = get_holds_in_window(tables, window).withColumnRenamed("id", "hold_id")
    return salted_join(
        holds_df, map_records_to_titles(tables), "record_id", by="hold_id"
    )


def count_holds_per_title(
    tables: Tables, window: DayWindow | None = None, *, tasks: int = 1, **by: Column
) -> DataFrame:
    """Compute ``holds_on_title`` per ``bib_record_id`` and any low-cardinality ``by`` columns.

    If there are nearly as many groups as holds, increase ``tasks`` to give the aggregation enough
    partitions.
    """
    return _aggregate_per_title(
        tables, _count_per_record(tables, window, by), *by, tasks=tasks
    )


def count_recent_holds_per_title(
    tables: Tables, window: DayWindow, **by: Column
) -> DataFrame:
    """Compute ``count_holds_per_title`` for a short window in which most records have no holds.

    If the ids of records with holds are small enough to broadcast, record types and first titles
    are looked up only for those records.
    """
    record_counts_df = _count_per_record(tables, window, by)
    if should_prune(tables[LINK_TABLE]):
        record_counts_df = materialize_as_parquet(record_counts_df)
        if fits_broadcast(ids_df := record_counts_df.select("record_id")):
            tables = filter_by_record_ids(
                filter_links_by_item_ids(tables, ids_df), ids_df, ["record_metadata"]
            )
    return _aggregate_per_title(tables, record_counts_df, *by)


def _count_per_record(
    tables: Tables, window: DayWindow | None, by: dict[str, Column]
) -> DataFrame:
    return (
        get_holds_in_window(tables, window)
        .withColumns(by)
        .groupBy("record_id", *by)
        .count()
    )


def _aggregate_per_title(
    tables: Tables, record_counts_df: DataFrame, *by: str, tasks: int = 1
) -> DataFrame:
    titles_df = map_records_to_titles(tables)
    if tasks > 1:
        # Repartition both sides, or Spark would reshuffle one to match the other's partitioning.
        record_counts_df, titles_df = (
            repartition_by_key(df, "record_id", tasks)
            for df in (record_counts_df, titles_df)
        )
    return (
        record_counts_df.join(titles_df, "record_id")
        .groupBy("bib_record_id", *by)
        .agg(F.sum("count").alias("holds_on_title"))
    )
