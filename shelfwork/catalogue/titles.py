"""Tables with one row per title or per catalogued identifier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.codes import IN_TRANSIT_STATUS
from shelfwork.functions.identifiers import (
    LIST_SEPARATOR,
    as_isbn13,
    exported_isbn,
    extract_isbn_candidate,
    isbn_validation_status,
)
from shelfwork.functions.text import join_distinct, join_sorted
from shelfwork.plans import records
from shelfwork.plans.holds import count_holds_per_record
from shelfwork.sources.tables import Tables


def get_title_identifiers(tables: Tables) -> DataFrame:
    """Return each title's ISBNs and control numbers.

    ``isbns`` is null if the title has no ISBN subfields, and empty if none of them is usable.
    """
    control_numbers = (
        records.get_control_number_fields(tables)
        .groupBy("bib_record_id")
        .agg(join_distinct("control_number", LIST_SEPARATOR).alias("control_numbers"))
    )
    return (
        records.titles(tables)
        .select("bib_record_id")
        .join(records.isbn_lists(tables), "bib_record_id", "left")
        .join(control_numbers, "bib_record_id", "left")
        .fillna({"isbn_count": 0})
    )


def validate_isbns(tables: Tables) -> DataFrame:
    """Validate each catalogued ISBN and flag whether its holdings export value is correct."""
    candidate = F.col("candidate")
    is_valid = F.col("verdict") == "valid"
    return (
        records.isbn_fields(tables)
        .select(F.col("bib_record_id").alias("record_id"), "content")
        .distinct()
        .withColumns(
            {
                "exported": exported_isbn("content"),
                "candidate": extract_isbn_candidate("content"),
            }
        )
        .withColumn("verdict", isbn_validation_status(candidate))
        .withColumns(
            {
                "isbn13": F.when(is_valid, as_isbn13(candidate)),
                "export_ok": is_valid & F.col("exported").eqNullSafe(candidate),
            }
        )
        .drop("candidate")
    )


def get_volume_status(tables: Tables) -> DataFrame:
    """Count volume-labelled items for each title that has items, and flag single-volume titles."""
    links = records.links(tables).distinct()
    volume_counts = (
        records.join_item_fields(tables, links, records.volume_labels(tables), "volume")
        .groupBy("bib_record_id")
        .agg(
            F.count_distinct("item_id").alias("volume_items"),
            F.count_distinct("volume").alias("volume_labels"),
        )
    )
    return (
        links.groupBy("bib_record_id")
        .agg(F.count("*").alias("item_count"))
        .join(volume_counts, "bib_record_id", "left")
        .fillna(0, ["volume_items", "volume_labels"])
        .withColumn("single_volume", F.col("volume_items") == 0)
    )


def build_title_summary(tables: Tables) -> DataFrame:
    """Build one denormalized row per title with its series, items, loans, open orders and holds."""
    items = records.with_loan_flag(tables, records.items(tables)).join(
        count_holds_per_record(tables, "item_id", "item_holds"), "item_id", "left"
    )
    is_not_self_link = F.col("item_id") != F.col("bib_record_id")
    item_stats = (
        records.join_links_to_items(tables, items)
        .groupBy("bib_record_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_if("is_on_loan").alias("on_loan"),
            F.count_if(F.col("item_status_code") == IN_TRANSIT_STATUS).alias(
                "in_transit"
            ),
            F.count_distinct("location_code").alias("location_count"),
            F.max("record_creation_date_gmt").alias("newest_copy"),
            F.sum(F.when(is_not_self_link, F.col("item_holds"))).alias("item_holds"),
        )
    )
    summary = records.titles(tables)
    for attributes_df in (
        records.get_record_labels(tables),
        records.collect_series_names(tables),
        item_stats,
        records.count_open_orders(tables),
        count_holds_per_record(tables, "bib_record_id", "bib_holds"),
    ):
        summary = summary.join(attributes_df, "bib_record_id", "left")
    item_count_cols = ["copies", "on_loan", "in_transit", "location_count"]
    return summary.fillna(
        0, [*item_count_cols, "order_count", "item_holds", "bib_holds"]
    ).select(
        "bib_record_id",
        "bib_number",
        "title",
        join_sorted(F.col("series"), records.SERIES_SEPARATOR).alias("series_info"),
        *item_count_cols,
        "newest_copy",
        "order_count",
        (F.col("bib_holds") + F.col("item_holds")).alias("hold_count"),
    )
