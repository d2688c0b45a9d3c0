"""Referential integrity checks for dangling foreign keys, which drop rows from the reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.frames import create_literal_df, materialize, union_all
from shelfwork.run import Run
from shelfwork.sinks.tables import Table
from shelfwork.sources.schemas import SCHEMAS
from shelfwork.sources.tables import Tables

# Maps each table to the foreign key columns that reference its primary key.
FOREIGN_KEYS = {
    "bib_record_property": (
        "bib_record_item_record_link.bib_record_id",
        "order_record.bib_record_id",
        "subfield.record_id",
    ),
    "item_record": (
        "bib_record_item_record_link.item_record_id",
        "checkout.item_record_id",
    ),
    "patron_record": ("hold_request.patron_record_id", "checkout.patron_record_id"),
    "record_metadata": (
        "hold_request.record_id",
        "phrase_entry.record_id",
        "varfield.record_id",
        "bib_record_property.bib_record_id",
        "item_record.id",
    ),
    "statistic_group": ("item_record.checkout_statistic_group_code_num",),
}


def findings_table(run: Run) -> Table:
    """Return the run date's table of dangling values, with their source columns and row counts."""
    return Table(run.dated_output("quality", "dangling_values"))


def check_references(run: Run) -> DataFrame:
    """Write the dangling values and return counts per foreign key, even those with no findings."""
    counts_df = materialize(
        union_all(_count_dangling_values(run.tables, target) for target in FOREIGN_KEYS)
    )
    value = F.col("value")
    row_count = F.col("row_count")
    findings_df = counts_df.filter(value.isNotNull()).select(
        "source_column", "value", "row_count"
    )
    findings_table(run).replace(findings_df, run.clock.run_id)

    summary_df = counts_df.groupBy("source_column").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(F.col("is_null"), row_count)).alias("null_rows"),
        F.sum(F.when(value.isNotNull(), row_count)).alias("dangling_rows"),
        F.count(value).alias("dangling_ids"),
    )
    references = [
        (source, target)
        for target, sources in FOREIGN_KEYS.items()
        for source in sources
    ]
    return (
        create_literal_df(
            run.spark, references, "source_column string, target_table string"
        )
        .join(summary_df, "source_column", "left")
        .fillna(0)
    )


def _count_dangling_values(tables: Tables, target_table: str) -> DataFrame:
    """Count rows per source column and dangling ``value``, grouping matched values into one row."""

    def count_by_value(source_column: str) -> DataFrame:
        table, column = source_column.split(".")
        counts_df = tables[table].groupBy(F.col(column).alias("value")).count()
        return counts_df.withColumn("source_column", F.lit(source_column))

    keys_df = tables[target_table].select(F.col(SCHEMAS[target_table].key).alias("key"))
    value = F.col("value")
    return (
        union_all(map(count_by_value, FOREIGN_KEYS[target_table]))
        .join(keys_df, value == F.col("key"), "left")
        .groupBy(
            "source_column",
            value.isNull().alias("is_null"),
            F.when(F.col("key").isNull(), value).alias("value"),
        )
        .agg(F.sum("count").alias("row_count"))
    )
