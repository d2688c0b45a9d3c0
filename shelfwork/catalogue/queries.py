"""Catalogue query entry points that read from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfwork.catalogue import duplicates, materials, shelves, titles
from shelfwork.clock import SAMPLE_CLOCK, Clock
from shelfwork.run import Run
from shelfwork.sinks.predictions import publish_predictions
from shelfwork.sinks.tables import Table
from shelfwork.sources.tables import Tables


def title_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's ISBNs and control numbers."""
    return titles.get_title_identifiers(Tables(spark, data_dir))


def isbn_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each catalogued ISBN and compare it with the value in the holdings export."""
    return titles.validate_isbns(Tables(spark, data_dir))


def title_volume_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each title that has items as single-volume or multi-volume."""
    return titles.get_volume_status(Tables(spark, data_dir))


def title_summary_table(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
) -> DataFrame:
    """Overwrite the summary table with one denormalized row per title, for ad hoc reports."""
    run = Run.over(spark, data_dir, clock, out_dir)
    table = Table(run.output("catalogue", "title_summary"))
    return table.replace(titles.build_title_summary(run.tables), clock.run_id)


def shelf_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all items with their shelf position within each location."""
    return shelves.build_shelf_list(Tables(spark, data_dir))


def duplicate_title_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster catalogue records that describe the same book."""
    return duplicates.cluster_duplicate_titles(Tables(spark, data_dir))


def bound_with_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of titles that share physical items and must therefore be moved together."""
    return duplicates.find_bound_with_groups(Tables(spark, data_dir))


def material_code_prediction(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = SAMPLE_CLOCK,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict each title's material code and publish the results with their test set accuracy."""
    run = Run.over(spark, data_dir, clock, out_dir)
    output_dir = run.dated_output("catalogue", "material_codes")
    predictions = materials.predict_materials(run.tables)
    return publish_predictions(
        output_dir, predictions, materials.accuracy, clock.run_id
    )
