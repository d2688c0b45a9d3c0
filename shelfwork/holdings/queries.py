"""Predefined holdings queries over a directory of source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.clock import SAMPLE_CLOCK, Clock
from shelfwork.holdings import audits, jobs, stock
from shelfwork.holdings.extract import build_profile_extract, with_marc_record
from shelfwork.holdings.profiles import (
    OPEN_PROFILE,
    PROFILES,
    STRICT_PROFILE,
    get_profiles_by_code,
)
from shelfwork.run import Run
from shelfwork.sources.tables import Tables

LIBRARIES = tuple(profile.code for profile in PROFILES)


def holdings_extract_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the extract for a library that reports only current copies and unfilled orders."""
    return build_profile_extract(Tables(spark, data_dir), [STRICT_PROFILE]).drop(
        "library"
    )


def holdings_extract_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the extract for a library that reports copies and orders regardless of status."""
    return build_profile_extract(Tables(spark, data_dir), [OPEN_PROFILE]).drop(
        "library"
    )


def marc_records(
    spark: SparkSession, data_dir: str, libraries: Sequence[str] = LIBRARIES
) -> DataFrame:
    """Return each extract row's MARC record as hex (null if oversize) without writing files."""
    extract_df = build_profile_extract(
        Tables(spark, data_dir), get_profiles_by_code(libraries)
    )
    return with_marc_record(extract_df).select(
        "library", "record_id", F.hex("marc").alias("marc_hex")
    )


def holdings_marc_export(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
    libraries: Sequence[str] = LIBRARIES,
) -> DataFrame:
    """Write each library's dated MARC file and return the exported records as hex."""
    files = jobs.export_marc(
        Run.over(spark, data_dir, clock, out_dir), get_profiles_by_code(libraries)
    )
    return (
        jobs.read_exported_records(files)
        .withColumn("marc_hex", F.hex("marc"))
        .drop("marc")
    )


def marc_manifest(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
) -> DataFrame:
    """Write each library's dated MARC file and return its record and byte counts."""
    manifest_df = jobs.export_marc(Run.over(spark, data_dir, clock, out_dir)).manifest()
    return manifest_df.groupBy(F.col("key").alias("library")).agg(
        F.sum("row_count").alias("record_count"),
        F.sum("byte_count").alias("byte_count"),
    )


def holdings_all_libraries(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
) -> DataFrame:
    """Write an extract of owned titles for every library in the network."""
    return jobs.export_all_libraries(Run.over(spark, data_dir, clock, out_dir))


def holdings_left_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return owned or ordered titles excluded from supplier extracts, with the reason for each."""
    return audits.find_excluded_titles(Tables(spark, data_dir))


def holdings_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise overlap (Jaccard similarity) between library collections."""
    return audits.overlap(Tables(spark, data_dir))


def orders_already_owned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unfilled orders for books that the ordering library already owns."""
    return audits.find_duplicate_orders(Tables(spark, data_dir))


def library_weekly_summary(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Summarize each library's stock, loans, new copies, open orders and new holds for the week.

    Dates are evaluated in each library's own time zone.
    """
    return stock.build_weekly_summary(Tables(spark, data_dir), clock)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numbers missing from each library's series and whether they are ordered or owned."""
    return stock.series_gaps(Tables(spark, data_dir))
