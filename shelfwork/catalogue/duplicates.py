"""Cluster duplicate and bound-with catalogue records using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.identifiers import is_placeholder
from shelfwork.operators.components import connected_groups
from shelfwork.operators.frames import union_all
from shelfwork.operators.skew import salted_join
from shelfwork.plans import records
from shelfwork.sources.tables import Tables


def cluster_duplicate_titles(tables: Tables) -> DataFrame:
    """Assign each title to a cluster of records connected by shared ISBNs or control numbers."""
    title_ids = records.titles(tables).select("bib_record_id")
    identifiers = union_all(
        fields.filter(~is_placeholder(identifier_col)).select(
            "bib_record_id",
            F.concat(F.lit(f"{tag}:"), identifier_col).alias("identifier"),
        )
        for fields, identifier_col, tag in (
            (records.isbn_fields(tables), "isbn", records.ISBN_TAG),
            (
                records.get_control_number_fields(tables),
                "control_number",
                records.CONTROL_NUMBER_TAG,
            ),
        )
    )
    title_identifiers = records.join_subfields(
        tables, identifiers, title_ids, "identifier"
    )
    components = connected_groups(title_identifiers, "bib_record_id", "identifier")
    return title_ids.join(components, "bib_record_id", "left").select(
        "bib_record_id",
        F.coalesce("group_id", "bib_record_id").alias("cluster_id"),
        F.coalesce("group_size", F.lit(1)).alias("cluster_size"),
    )


def find_bound_with_groups(tables: Tables) -> DataFrame:
    """Return titles that share physical items with other titles, with counts for each group."""
    components = connected_groups(records.links(tables), "bib_record_id", "item_id")
    items = (
        records.links(tables)
        .groupBy("item_id")
        .agg(
            F.min("bib_record_id").alias("bib_record_id"),
            (F.min("bib_record_id") < F.max("bib_record_id")).alias("is_shared"),
        )
    )
    # All of an item's titles are in the same component, so joining on the lowest id is sufficient.
    group_stats = (
        records.join_to_titles(tables, items, components)
        .groupBy("group_id")
        .agg(
            F.count("*").alias("group_items"),
            F.count_if("is_shared").alias("shared_items"),
        )
    )
    return salted_join(components, group_stats, "group_id", by="bib_record_id").select(
        "bib_record_id",
        "group_id",
        F.col("group_size").alias("group_titles"),
        "group_items",
        "shared_items",
    )
