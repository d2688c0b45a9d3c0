"""Prune the source tables to a small set of records, such as one batch of a feed.

The jobs' query plans aggregate and shuffle entire tables. With the inputs filtered to the rows
related to a few records, the same plans still scan those tables but shuffle very little data.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.frames import (
    fits_broadcast,
    is_estimated_broadcastable,
    materialize,
)
from shelfwork.plans.records import LINK_TABLE
from shelfwork.session import get_broadcast_threshold
from shelfwork.sources.tables import Tables

# The column that holds the record id in each table.
_RECORD_ID_COLUMNS = {
    "record_metadata": "id",
    "bib_record_property": "bib_record_id",
    "item_record": "id",
    "order_record": "bib_record_id",
    "hold_request": "record_id",
    "checkout": "item_record_id",
    "phrase_entry": "record_id",
    "varfield": "record_id",
    "subfield": "record_id",
}


def prune_to_records(tables: Tables, record_ids_df: DataFrame) -> Tables:
    """Filter the tables to the given records and the titles linked to any copies among them.

    Returns the tables unchanged if they are already small or the ids are too large to broadcast.
    """
    ids_df = _get_broadcastable_ids(record_ids_df, tables[LINK_TABLE])
    if ids_df is None:
        return tables
    links_df = materialize(filter_links_by_item_ids(tables, ids_df)[LINK_TABLE])
    all_ids_df = _get_broadcastable_ids(
        ids_df.union(links_df.select("bib_record_id")), tables[LINK_TABLE]
    )
    if all_ids_df is None:
        return tables
    return filter_by_record_ids(tables, all_ids_df).with_tables(
        **{LINK_TABLE: links_df}
    )


def prune_tables_if_broadcastable(
    tables: Tables, record_ids_df: DataFrame, largest_table: str, *other_tables: str
) -> Tables:
    """Filter the named tables to the given records if their ids are small enough to broadcast."""
    ids_df = _get_broadcastable_ids(record_ids_df, tables[largest_table])
    return (
        tables
        if ids_df is None
        else filter_by_record_ids(tables, ids_df, [largest_table, *other_tables])
    )


def should_prune(table_df: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and the table is too large to broadcast."""
    return get_broadcast_threshold(
        table_df.sparkSession
    ) >= 0 and not is_estimated_broadcastable(table_df)


def filter_by_record_ids(
    tables: Tables, ids_df: DataFrame, table_names: Iterable[str] = ()
) -> Tables:
    """Filter the named tables (by default, all but the link table) to the given record ids.

    The ids must be small enough to broadcast.
    """
    return tables.with_tables(
        **{
            name: _semi_join_ids(tables[name], _RECORD_ID_COLUMNS[name], ids_df)
            for name in table_names or _RECORD_ID_COLUMNS
        }
    )


def filter_links_by_item_ids(tables: Tables, ids_df: DataFrame) -> Tables:
    """Filter the link table to the given item ids, which must be small enough to broadcast."""
    return tables.with_tables(
        **{LINK_TABLE: _semi_join_ids(tables[LINK_TABLE], "item_record_id", ids_df)}
    )


def _get_broadcastable_ids(
    record_ids_df: DataFrame, table_df: DataFrame
) -> DataFrame | None:
    """Return the distinct ids, materialized, if they can be broadcast and the table cannot.

    The size of the ids is measured rather than estimated. Returns ``None`` otherwise.
    """
    if not should_prune(table_df):
        return None
    ids_df = materialize(record_ids_df.distinct())
    return ids_df if fits_broadcast(ids_df) else None


def _semi_join_ids(df: DataFrame, id_col: str, ids_df: DataFrame) -> DataFrame:
    broadcast_ids_df = F.broadcast(ids_df.toDF("_wanted"))
    return df.join(broadcast_ids_df, F.col(id_col) == F.col("_wanted"), "left_semi")
