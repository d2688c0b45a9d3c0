"""Intermediate steps of the holdings extract, for tracing how a title is exported to suppliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.clock import SAMPLE_CLOCK, Clock
from shelfwork.functions.codes import OPEN_ORDER_STATUS, UNFILLED_ORDER_STATUSES
from shelfwork.functions.identifiers import strip_non_digits, listed_isbns
from shelfwork.holdings.extract import get_profile_copies_and_orders, get_owned_copies
from shelfwork.holdings.jobs import file_stem
from shelfwork.holdings.profiles import (
    OPEN_PROFILE,
    PROFILES,
    STRICT_PROFILE,
    LibraryProfile,
)
from shelfwork.plans import records
from shelfwork.sinks.marc import MarcLayout
from shelfwork.sources.tables import Tables


def copies_of_library(
    spark: SparkSession, data_dir: str, profile: LibraryProfile = OPEN_PROFILE
) -> DataFrame:
    """Return the copies that match a library's location pattern and status filter."""
    copies_df = records.items(Tables(spark, data_dir)).filter(profile.has_item())
    return copies_df.select("item_id", "location_code", "item_status_code")


def open_orders_of_library(
    spark: SparkSession, data_dir: str, profile: LibraryProfile = STRICT_PROFILE
) -> DataFrame:
    """Return a library's open orders, meaning those with no payment yet."""
    matches_unit = F.col("accounting_unit_code_num") == profile.accounting_unit
    is_open = F.col("order_status_code") == OPEN_ORDER_STATUS
    orders_df = Tables(spark, data_dir)["order_record"].filter(matches_unit & is_open)
    return orders_df.select(F.col("id").alias("order_id"), "bib_record_id")


def orders_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all orders, and unfilled orders linked to a title, per accounting unit."""
    is_unfilled = F.col("order_status_code").isin(*UNFILLED_ORDER_STATUSES)
    return (
        Tables(spark, data_dir)["order_record"]
        .groupBy("accounting_unit_code_num")
        .agg(
            F.count("*").alias("orders"),
            F.count(F.when(is_unfilled, F.col("bib_record_id"))).alias(
                "unfilled_with_title"
            ),
        )
    )


def owned_or_ordered_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each library's owned or ordered titles before any export filters are applied."""
    tables = Tables(spark, data_dir)
    copies_df, ordered_df = get_profile_copies_and_orders(tables, PROFILES)
    owned_df = records.join_links_to_items(tables, copies_df).select(
        "library", "bib_record_id"
    )
    return owned_df.unionByName(ordered_df).distinct()


def single_volume_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles that have copies, none of which belongs to a multi-volume set."""
    tables = Tables(spark, data_dir)
    volumes_df = records.volume_labels(tables).select("item_id").distinct()
    multi_volume_df = (
        records.join_links_to_items(tables, volumes_df)
        .select("bib_record_id")
        .distinct()
    )
    linked_titles_df = records.links(tables).select("bib_record_id").distinct()
    return linked_titles_df.join(multi_volume_df, "bib_record_id", "left_anti")


def ordered_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles that have an open order."""
    tables = Tables(spark, data_dir)
    order_counts_df = records.count_open_orders(tables)
    return records.titles(tables).join(order_counts_df, "bib_record_id", "left_semi")


def isbn_subfields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ISBN subfield with its extracted ISBN, if any."""
    return records.isbn_fields(Tables(spark, data_dir))


def isbn_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ISBN list of each title with an ISBN subfield; empty if none yields an ISBN."""
    return records.isbn_lists(Tables(spark, data_dir))


def encoded_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ISBNs to be encoded in each title's MARC record, with zero-based positions."""
    exploded_isbns = F.posexplode(listed_isbns("isbns")).alias("place", "isbn")
    return isbn_texts(spark, data_dir).select("bib_record_id", exploded_isbns)


def control_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every control field with its extracted control number, if any."""
    return records.get_control_number_fields(Tables(spark, data_dir))


def control_field_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all digits of each control field and whether its extracted number is truncated."""
    is_truncated = (F.col("digits") != F.col("control_number")).eqNullSafe(True)
    return (
        control_numbers(spark, data_dir)
        .withColumn("digits", strip_non_digits("content"))
        .select(
            "bib_record_id", "content", "digits", is_truncated.alias("is_cut_short")
        )
    )


def holdings_file_names(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Return the run date's MARC file name for each library that owns a copy."""
    file_name = F.concat(
        file_stem(F.col("library"), clock.run_date), F.lit(MarcLayout.extension)
    )
    libraries_df = (
        get_owned_copies(Tables(spark, data_dir)).select("library").distinct()
    )
    return libraries_df.withColumn("file_name", file_name)
