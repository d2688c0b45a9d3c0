"""Diagnostic queries that expose the intermediate steps of the trending pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.clock import SAMPLE_CLOCK, Clock
from shelfwork.demand.trending import TrendingRules, build_trending_entries, trending
from shelfwork.functions.dates import to_local_date
from shelfwork.operators.skew import salted_join
from shelfwork.plans import holds, records
from shelfwork.sources.tables import Tables

_RULES = TrendingRules()


def recent_holds(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Return the holds placed within the trending window."""
    recent_df = holds.get_holds_in_window(Tables(spark, data_dir), _RULES.window(clock))
    return recent_df.select(F.col("id").alias("hold_id"), "record_id", "placed_gmt")


def hold_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each hold to a title based on its record type, or to null if there is no match."""
    tables = Tables(spark, data_dir)
    joined_df = salted_join(
        tables["hold_request"],
        holds.map_records_to_titles(tables),
        "record_id",
        "left",
        by="id",
    )
    return joined_df.select(F.col("id").alias("hold_id"), "record_id", "bib_record_id")


def recent_holds_per_title(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Count holds per title within the trending window."""
    return holds.count_holds_per_title(Tables(spark, data_dir), _RULES.window(clock))


def titles_with_enough_holds(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Return the titles that meet the minimum hold count for ranking in the trending window."""
    counts_df = recent_holds_per_title(spark, data_dir, clock)
    return counts_df.filter(F.col("holds_on_title") >= _RULES.min_holds)


def trending_entries(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Return all distinct candidate entries for the trending ranking."""
    counts_df = recent_holds_per_title(spark, data_dir, clock)
    return build_trending_entries(Tables(spark, data_dir), counts_df, _RULES)


def trending_preview(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Return the trending ranking without writing files or queueing deliveries."""
    return trending(Tables(spark, data_dir), clock)


def most_held_records(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Return the records with the most open holds, regardless of hold age or record type."""
    counts_df = holds.count_holds_per_record(
        Tables(spark, data_dir), "record_id", "holds"
    )
    return counts_df.orderBy(F.desc("holds"), "record_id").limit(limit)


def holds_per_day(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Count holds by pickup location and the local date they were placed."""
    return (
        holds.get_holds_in_window(Tables(spark, data_dir))
        .groupBy(
            "pickup_location_code",
            to_local_date("placed_gmt", clock.zone).alias("placed_date"),
        )
        .agg(F.count("*").alias("holds"))
    )


def dated_holds_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all holds and timestamped holds per pickup location. Only the latter can trend."""
    return (
        holds.get_holds_in_window(Tables(spark, data_dir))
        .groupBy("pickup_location_code")
        .agg(F.count("*").alias("holds"), F.count("placed_gmt").alias("dated_holds"))
    )


def holds_ahead_of_clock(
    spark: SparkSession, data_dir: str, clock: Clock = SAMPLE_CLOCK
) -> DataFrame:
    """Return the holds dated after the run time. They are still counted, but suggest clock skew."""
    return (
        holds.get_holds_in_window(Tables(spark, data_dir))
        .withColumn("run_time", F.lit(clock.run_time))
        .filter(F.col("placed_gmt") > F.col("run_time"))
        .select(F.col("id").alias("hold_id"), "placed_gmt", "run_time")
    )


def record_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staff-facing record number for every record, regardless of type."""
    return records.get_record_labels(Tables(spark, data_dir)).toDF(
        "record_id", "kind", "label"
    )
