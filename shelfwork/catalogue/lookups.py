"""Basic lookups and counts for titles, items and orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.catalogue.shelves import resolve_call_numbers
from shelfwork.operators.ranking import nulls_last
from shelfwork.operators.skew import salted_join
from shelfwork.plans import records
from shelfwork.sources.tables import Tables


def all_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all item records using the declared schema."""
    return Tables(spark, data_dir)["item_record"]


def all_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all titles with the column names used in reports."""
    return records.titles(Tables(spark, data_dir))


def titles_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all titles sorted by author and title, with nulls last."""
    return all_titles(spark, data_dir).orderBy(
        *nulls_last("author", "title", "bib_record_id")
    )


def distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated title-item links."""
    return records.links(Tables(spark, data_dir)).distinct()


def first_title_per_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest ``bib_record_id`` for each linked item."""
    return records.get_first_bib_per_item(Tables(spark, data_dir))


def copies_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each item to its linked titles."""
    tables = Tables(spark, data_dir)
    linked_items = records.join_links_to_items(tables, records.items(tables))
    return records.join_to_titles(tables, linked_items, records.titles(tables)).select(
        "item_id", "barcode", "bib_record_id", "title"
    )


def link_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title-item link with its staff-facing bib and item record numbers."""
    tables = Tables(spark, data_dir)
    labels = records.get_record_labels(tables).drop("kind")
    linked_items = records.join_links_to_items(
        tables, labels.toDF("item_id", "item_number")
    )
    return records.join_to_titles(tables, linked_items, labels).select(
        "bib_record_id", "bib_number", "item_id", "item_number"
    )


def titles_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join titles to their orders, keeping titles that have no orders."""
    tables = Tables(spark, data_dir)
    orders = tables["order_record"].withColumnRenamed("id", "order_id")
    titles = records.titles(tables)
    return salted_join(orders, titles, "bib_record_id", "right", by="order_id").select(
        "bib_record_id", "title", "order_id", "order_status_code"
    )


def copy_call_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's call number, falling back to its title's call number."""
    return resolve_call_numbers(Tables(spark, data_dir)).select(
        "item_id", "call_number", "call_source"
    )


def copies_per_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items by location and status."""
    return (
        records.items(Tables(spark, data_dir))
        .groupBy("location_code", "item_status_code")
        .agg(F.count("*").alias("copies"))
    )


def collection_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct titles, linked items and barcodes per location."""
    tables = Tables(spark, data_dir)
    return (
        records.join_links_to_items(tables, records.items(tables))
        .groupBy("location_code")
        .agg(
            F.count_distinct("bib_record_id").alias("titles"),
            F.count_distinct("item_id").alias("copies"),
            F.count_distinct("barcode").alias("barcodes"),
        )
    )
