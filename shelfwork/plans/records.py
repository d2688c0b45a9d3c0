"""Shared query plans for bib records, items, orders and their repeatable fields."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.codes import OPEN_ORDER_STATUS
from shelfwork.functions.identifiers import (
    LIST_SEPARATOR,
    exported_isbn,
    extract_first_digits,
    format_record_label,
)
from shelfwork.functions.text import join_distinct, null_to_empty
from shelfwork.operators.skew import two_sided_salted_join, salted_join
from shelfwork.sources.tables import Tables

# Record type codes.
BIB_RECORD_TYPE = "b"
ITEM_RECORD_TYPE = "i"

# Search index tags.
CALL_NUMBER_INDEX = "c"
TITLE_INDEX = "t"

# Varfield (free-text field) type codes.
MESSAGE_FIELD = "m"
SERIES_FIELD = "s"
VOLUME_FIELD = "v"
EMAIL_FIELD = "z"

# MARC tags and the ISBN subfield code.
CONTROL_NUMBER_TAG = "001"
ISBN_TAG = "020"
ISBN_SUBFIELD = "a"

SERIES_SEPARATOR = " | "

LINK_TABLE = "bib_record_item_record_link"


def items(tables: Tables) -> DataFrame:
    """Return all item records, keyed by ``item_id``."""
    return tables["item_record"].withColumnRenamed("id", "item_id")


def loans(tables: Tables) -> DataFrame:
    """Return all open loans, keyed by ``item_id``."""
    return tables["checkout"].withColumnRenamed("item_record_id", "item_id")


def with_loan_flag(tables: Tables, items_df: DataFrame) -> DataFrame:
    """Add an ``is_on_loan`` column to a DataFrame that is unique by ``item_id``."""
    on_loan_df = loans(tables).select("item_id", F.lit(True).alias("is_on_loan"))
    return items_df.join(on_loan_df, "item_id", "left").fillna({"is_on_loan": False})


def titles(tables: Tables) -> DataFrame:
    """Return bib properties: ``bib_record_id``, ``author``, ``title`` and ``material_code``."""
    return tables["bib_record_property"].withColumnsRenamed(
        {"best_author": "author", "best_title": "title"}
    )


def get_record_labels(tables: Tables) -> DataFrame:
    """Return each record's type (``kind``) and staff-facing ``bib_number``."""
    return tables["record_metadata"].select(
        F.col("id").alias("bib_record_id"),
        F.col("record_type_code").alias("kind"),
        format_record_label("record_type_code", F.col("record_num")).alias(
            "bib_number"
        ),
    )


def links(tables: Tables) -> DataFrame:
    """Return the ``item_id`` to ``bib_record_id`` links, which may contain duplicates."""
    return tables[LINK_TABLE].withColumnRenamed("item_record_id", "item_id")


def join_links_to_items(
    tables: Tables, items_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the deduplicated bib-item links to ``items_df`` on ``item_id``."""
    hot_item_keys = partial(tables.hot_keys, LINK_TABLE, "item_record_id")
    return salted_join(
        links(tables),
        items_df,
        "item_id",
        how,
        by="bib_record_id",
        like=hot_item_keys,
        distinct=True,
    )


def join_to_titles(
    tables: Tables, items_df: DataFrame, bibs_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join linked items to ``bibs_df`` (one row per bib), salting bibs with many items."""
    hot_bib_keys = partial(tables.hot_keys, LINK_TABLE, "bib_record_id")
    return salted_join(
        items_df, bibs_df, "bib_record_id", how, by="item_id", like=hot_bib_keys
    )


def join_item_fields(
    tables: Tables, items_df: DataFrame, fields_df: DataFrame, content_col: str
) -> DataFrame:
    """Join linked items to their repeatable fields. Both sides may be skewed on ``item_id``.

    Exact duplicates in ``fields_df`` may be deduplicated.
    """
    hot_item_keys = partial(tables.hot_keys, LINK_TABLE, "item_record_id")
    return two_sided_salted_join(
        items_df,
        fields_df,
        "item_id",
        by=("bib_record_id", content_col),
        like=(hot_item_keys, fields_df),
    )


def join_subfields(
    tables: Tables, values_df: DataFrame, bibs_df: DataFrame, value_col: str
) -> DataFrame:
    """Join distinct subfield values to ``bibs_df``, salting bibs with many subfields."""
    hot_bib_keys = partial(tables.hot_keys, "subfield", "record_id")
    return salted_join(
        values_df,
        bibs_df,
        "bib_record_id",
        by=value_col,
        like=hot_bib_keys,
        distinct=True,
    )


def get_first_bib_per_item(tables: Tables) -> DataFrame:
    """Return one bib per linked item, taking the lowest id for titles bound together."""
    return (
        links(tables)
        .groupBy("item_id")
        .agg(F.min("bib_record_id").alias("bib_record_id"))
    )


def get_call_number_entries(tables: Tables) -> DataFrame:
    """Return call number ``index_entry`` rows, zero or more per item or bib ``record_id``."""
    return (
        tables["phrase_entry"]
        .filter(F.col("index_tag") == CALL_NUMBER_INDEX)
        .select("record_id", "index_entry")
    )


def call_number() -> Column:
    """Return ``index_entry`` in upper case, as printed on a spine label."""
    return F.upper("index_entry")


def get_series_entries(tables: Tables) -> DataFrame:
    """Return the ``series`` entries, zero or more per bib."""
    is_series = (F.col("index_tag") == TITLE_INDEX) & (
        F.col("varfield_type_code") == SERIES_FIELD
    )
    entries_df = (
        tables["phrase_entry"].filter(is_series).select("record_id", "index_entry")
    )
    return entries_df.toDF("bib_record_id", "series")


def collect_series_names(tables: Tables) -> DataFrame:
    """Collect the distinct ``series`` names into an array for each bib with a series entry."""
    series_names = F.collect_set("series").alias("series")
    return get_series_entries(tables).groupBy("bib_record_id").agg(series_names)


def count_open_orders(tables: Tables) -> DataFrame:
    """Return the ``order_count`` of open orders for each bib that has any."""
    return (
        tables["order_record"]
        .filter(F.col("order_status_code") == OPEN_ORDER_STATUS)
        .groupBy("bib_record_id")
        .agg(F.count("*").alias("order_count"))
    )


def get_text_fields(
    tables: Tables, field_type: str, id_col: str, content_col: str
) -> DataFrame:
    """Return the varfields of one type, with columns aliased to ``id_col`` and ``content_col``."""
    return (
        tables["varfield"]
        .filter(F.col("varfield_type_code") == field_type)
        .select(
            F.col("record_id").alias(id_col), F.col("field_content").alias(content_col)
        )
    )


def volume_labels(tables: Tables) -> DataFrame:
    """Return the non-null ``volume`` labels of items in a set. Empty strings are kept."""
    return get_text_fields(tables, VOLUME_FIELD, "item_id", "volume").filter(
        F.col("volume").isNotNull()
    )


def isbn_fields(tables: Tables) -> DataFrame:
    """Return each ISBN subfield's ``content`` and its leading ``isbn``, if any."""
    return (
        tables["subfield"]
        .filter((F.col("marc_tag") == ISBN_TAG) & (F.col("tag") == ISBN_SUBFIELD))
        .select(
            F.col("record_id").alias("bib_record_id"),
            "content",
            exported_isbn("content").alias("isbn"),
        )
    )


def isbn_lists(tables: Tables) -> DataFrame:
    """Aggregate ``isbns`` and ``isbn_count`` for each bib with an ISBN subfield, valid or not."""
    return (
        isbn_fields(tables)
        .groupBy("bib_record_id")
        .agg(
            null_to_empty(join_distinct("isbn", LIST_SEPARATOR)).alias("isbns"),
            F.size(F.collect_set("isbn")).cast("long").alias("isbn_count"),
        )
    )


def get_control_number_fields(tables: Tables) -> DataFrame:
    """Return each 001 field's ``content``, and its ``control_number`` if it contains digits."""
    return (
        tables["subfield"]
        .filter(F.col("marc_tag") == CONTROL_NUMBER_TAG)
        .select(
            F.col("record_id").alias("bib_record_id"),
            "content",
            extract_first_digits("content").alias("control_number"),
        )
    )
