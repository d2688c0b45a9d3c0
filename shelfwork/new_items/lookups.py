"""Intermediate steps of the new-items report, for debugging why a copy is listed or counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.clock import SAMPLE_CLOCK, Clock
from shelfwork.functions.codes import UNUSABLE_STATUSES, has_status_not_in
from shelfwork.functions.dates import days_since_sunday, to_local_date
from shelfwork.functions.text import join_sorted
from shelfwork.new_items import report
from shelfwork.new_items.report import NewItemRules
from shelfwork.operators.skew import salted_join
from shelfwork.plans import records
from shelfwork.plans.holds import count_holds_per_record
from shelfwork.sources.tables import Tables


def copies_in_window(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Return copies created in this week's report window, whether or not the report lists them."""
    rules = NewItemRules()
    copies_df = report.new_copies(Tables(spark, data_dir), rules.window(clock), rules)
    return copies_df.select("item_id", "location_code", "record_creation_date_gmt")


def usable_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return copies whose status is not in ``UNUSABLE_STATUSES``."""
    copies_df = records.items(Tables(spark, data_dir)).filter(
        has_status_not_in(UNUSABLE_STATUSES)
    )
    return copies_df.select("item_id", "location_code", "item_status_code")


def copies_per_weekday(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Count catalogued copies by location and day of the week (Sunday = 0)."""
    weekday = days_since_sunday(to_local_date("record_creation_date_gmt", clock.zone))
    return (
        records.items(Tables(spark, data_dir))
        .groupBy("location_code", weekday.alias("weekday"))
        .agg(F.count("*").alias("copies"))
    )


def printed_call_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call-number entry with the formatted ``call_number`` used in reports."""
    entries_df = records.get_call_number_entries(Tables(spark, data_dir))
    return entries_df.withColumn("call_number", records.call_number())


def series_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted, concatenated series names of each title that has a series entry."""
    series_info = join_sorted(F.col("series"), records.SERIES_SEPARATOR).alias(
        "series_info"
    )
    return records.collect_series_names(Tables(spark, data_dir)).select(
        "bib_record_id", series_info
    )


def titles_with_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per title and series entry, with a null series for titles that have none."""
    tables = Tables(spark, data_dir)
    series_df = records.get_series_entries(tables)
    titles_df = records.titles(tables)
    return salted_join(series_df, titles_df, "bib_record_id", "right", by=None).select(
        "bib_record_id", "title", "series"
    )


def titles_with_usable_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every title with its linked copies. The status is null unless the copy is usable."""
    tables = Tables(spark, data_dir)
    copies_df = records.join_links_to_items(
        tables, usable_copies(spark, data_dir), "left"
    )
    return records.join_to_titles(
        tables, copies_df, records.titles(tables), "right"
    ).select("bib_record_id", "item_id", "item_status_code")


def holds_per_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each title-copy link, count the holds placed on either the title or the copy."""
    tables = Tables(spark, data_dir)
    record_id = F.explode(F.array_distinct(F.array("bib_record_id", "item_id")))
    join_keys_df = records.links(tables).select(
        "*", record_id.alias("record_id"), F.hash("*").alias("link")
    )
    hold_counts_df = count_holds_per_record(tables, "record_id", "holds")
    return (
        salted_join(
            join_keys_df.distinct(),
            hold_counts_df,
            "record_id",
            "left",
            by="link",
            like=join_keys_df,
        )
        .groupBy("bib_record_id", "item_id")
        .agg(F.coalesce(F.sum("holds"), F.lit(0)).alias("hold_count"))
    )
