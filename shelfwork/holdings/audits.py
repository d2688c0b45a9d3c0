"""Holdings audits: excluded titles, collection overlap and duplicate orders."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.codes import REMOVED_STATUSES, UNFILLED_ORDER_STATUSES
from shelfwork.functions.identifiers import is_placeholder
from shelfwork.holdings.extract import get_owned_copies, get_profile_holdings
from shelfwork.holdings.profiles import (
    PROFILES,
    LibraryProfile,
    assign_libraries,
    is_material_exported,
)
from shelfwork.operators.cooccurrence import cooccurrence_counts
from shelfwork.operators.frames import materialize, union_all
from shelfwork.operators.skew import salted_join
from shelfwork.plans import records
from shelfwork.sources.tables import Tables

_LIBRARY_TITLE_KEY = ["bib_record_id", "library"]


def find_excluded_titles(
    tables: Tables, profiles: Sequence[LibraryProfile] = PROFILES
) -> DataFrame:
    """Return owned or ordered titles excluded from an extract, with the first rule each fails."""
    bib_records_df = records.titles(tables).withColumn("is_described", F.lit(True))
    isbn_counts_df = (
        records.isbn_fields(tables)
        .groupBy("bib_record_id")
        .agg(F.count("*").alias("isbn_fields"))
    )
    reason = (
        F.when(F.col("is_described").isNull(), "no_bib")
        .when(~is_material_exported(profiles), "material")
        .when(F.col("volume_copies").isNull(), "no_items")
        .when(F.col("volume_copies") > 0, "multi_volume")
        .when(F.col("isbn_fields").isNull(), "no_isbn_field")
    )
    return (
        get_profile_holdings(tables, profiles)
        .join(bib_records_df, "bib_record_id", "left")
        .join(isbn_counts_df, "bib_record_id", "left")
        .select(
            "library", F.col("bib_record_id").alias("record_id"), reason.alias("reason")
        )
        .filter(F.col("reason").isNotNull())
    )


def overlap(tables: Tables) -> DataFrame:
    """Compute the Jaccard similarity of owned titles for each library pair that shares a title."""
    owned_df = records.join_links_to_items(tables, get_owned_copies(tables))
    pair_counts_df = materialize(
        cooccurrence_counts(owned_df, "bib_record_id", "library")
    ).toDF("library_a", "library_b", "shared_titles")
    is_self_pair = F.col("library_a") == F.col("library_b")
    title_counts_df = pair_counts_df.filter(is_self_pair).select(
        "library_a", "shared_titles"
    )
    union_size = F.col("titles_a") + F.col("titles_b") - F.col("shared_titles")
    return (
        pair_counts_df.filter(~is_self_pair)
        .join(title_counts_df.toDF("library_a", "titles_a"), "library_a")
        .join(title_counts_df.toDF("library_b", "titles_b"), "library_b")
        .select("library_a", "library_b", "titles_a", "titles_b", "shared_titles")
        .withColumn("overlap", F.col("shared_titles") / union_size)
    )


def find_duplicate_orders(
    tables: Tables, profiles: Sequence[LibraryProfile] = PROFILES
) -> DataFrame:
    """Return unfilled orders for titles the library already owns, matched by record ID or ISBN."""
    strict_profiles = [
        replace(
            profile,
            excluded_item_statuses=REMOVED_STATUSES,
            order_statuses=UNFILLED_ORDER_STATUSES,
        )
        for profile in profiles
    ]
    copies_df = assign_libraries(
        records.items(tables), strict_profiles, LibraryProfile.has_item
    )
    orders_df = assign_libraries(
        tables["order_record"], strict_profiles, LibraryProfile.has_order
    )
    owned_df = records.join_links_to_items(tables, copies_df).withColumn(
        "same_record", F.col("bib_record_id")
    )
    titles_df = materialize(
        union_all([owned_df, orders_df.withColumn("is_wanted", F.lit(True))])
        .groupBy(*_LIBRARY_TITLE_KEY)
        .agg(
            F.min("same_record").alias("same_record"),
            F.bool_or("is_wanted").alias("is_wanted"),
        )
    )
    matches_df = (
        titles_df.filter("is_wanted")
        .join(
            _match_owned_titles_by_isbn(tables, titles_df), _LIBRARY_TITLE_KEY, "left"
        )
        .withColumn("owned_bib_id", F.coalesce("same_record", "same_isbn"))
        .filter(F.col("owned_bib_id").isNotNull())
    )
    match_kind = F.when(F.col("same_record").isNotNull(), "same_record").otherwise(
        "same_isbn"
    )
    return salted_join(orders_df, matches_df, _LIBRARY_TITLE_KEY, by="id").select(
        F.col("id").alias("order_id"),
        "library",
        "bib_record_id",
        match_kind.alias("match_kind"),
        "owned_bib_id",
    )


def _match_owned_titles_by_isbn(tables: Tables, titles_df: DataFrame) -> DataFrame:
    """For each library's ordered titles, find its lowest owned record ID that shares an ISBN.

    The match is returned as ``same_isbn``. Owned titles are first aggregated to the minimum ID
    per ISBN and library, which avoids a many-to-many join between titles.
    """
    isbns_df = records.isbn_fields(tables).filter(~is_placeholder("isbn"))
    title_isbns_df = materialize(
        records.join_subfields(tables, isbns_df.drop("content"), titles_df, "isbn")
    )
    min_owned_ids_df = title_isbns_df.groupBy("isbn", "library").agg(
        F.min("same_record").alias("owner")
    )
    return (
        salted_join(
            title_isbns_df.filter("is_wanted"),
            min_owned_ids_df,
            ["isbn", "library"],
            by="bib_record_id",
        )
        .groupBy(*_LIBRARY_TITLE_KEY)
        .agg(F.min("owner").alias("same_isbn"))
    )
