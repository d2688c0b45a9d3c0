"""Resolve call numbers and rank items in shelf order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.ranking import nulls_last, with_row_number
from shelfwork.plans import records
from shelfwork.sources.tables import Tables


def resolve_call_numbers(tables: Tables) -> DataFrame:
    """Return each item with its title and call number, falling back to the title's call number."""
    min_call_numbers = (
        records.get_call_number_entries(tables)
        .groupBy("record_id")
        .agg(F.min(records.call_number()))
    )
    bibs = records.titles(tables).join(
        min_call_numbers.toDF("bib_record_id", "bib_call"), "bib_record_id", "full"
    )
    item_bibs = records.join_to_titles(
        tables, records.get_first_bib_per_item(tables), bibs
    )
    call_source = (
        F.when(F.col("item_call").isNotNull(), "item")
        .when(F.col("bib_call").isNotNull(), "bib")
        .otherwise("none")
    )
    return (
        records.items(tables)
        .join(min_call_numbers.toDF("item_id", "item_call"), "item_id", "left")
        .join(item_bibs, "item_id", "left")
        .select(
            "item_id",
            "location_code",
            F.coalesce("item_call", "bib_call").alias("call_number"),
            call_source.alias("call_source"),
            "author",
            "title",
            "barcode",
        )
    )


def build_shelf_list(tables: Tables) -> DataFrame:
    """Return ``resolve_call_numbers`` with each item's shelf ``position`` within its location."""
    items = resolve_call_numbers(tables)
    sort_keys = nulls_last("call_number", "author", "title", "item_id")
    detail_cols = items.drop("item_id", "location_code").columns
    return with_row_number(items, ["location_code"], sort_keys).select(
        "item_id", "location_code", "position", *detail_cols
    )
