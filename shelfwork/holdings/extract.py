"""Holdings extracts: the control numbers and ISBNs of single-volume print titles.

All requested libraries are processed in a single pass over the source tables.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.codes import (
    REMOVED_STATUSES,
    has_status_not_in,
    extract_library_code,
)
from shelfwork.functions.identifiers import (
    LIST_SEPARATOR,
    strip_non_digits,
    listed_isbns,
)
from shelfwork.functions.text import null_to_empty
from shelfwork.holdings.profiles import (
    PRINT_MATERIALS,
    LibraryProfile,
    assign_libraries,
    is_material_exported,
)
from shelfwork.operators.frames import materialize, union_all
from shelfwork.operators.skew import salted_join
from shelfwork.plans import libraries, records
from shelfwork.plans.narrowing import prune_tables_if_broadcastable, should_prune
from shelfwork.sinks import marc
from shelfwork.sources.tables import Tables


def build_profile_extract(
    tables: Tables, profiles: Sequence[LibraryProfile]
) -> DataFrame:
    """Build the extract of owned and ordered titles for the given profiles.

    The columns are ``library``, ``record_id``, ``control_number`` and ``isbns``. Each title yields
    one row per control field, or a single row with an empty control number if it has none.
    """
    return _build_extract(
        tables, get_profile_holdings(tables, profiles), is_material_exported(profiles)
    )


def build_network_extract(
    tables: Tables, materials: Sequence[str] = PRINT_MATERIALS
) -> DataFrame:
    """Build the extract of owned titles for every library in the network, ignoring orders.

    The schema matches ``build_profile_extract``.
    """
    holdings_df = _aggregate_title_holdings(tables, get_owned_copies(tables))
    return _build_extract(tables, holdings_df, F.col("material_code").isin(*materials))


def build_registered_extract(
    tables: Tables, materials: Sequence[str] = PRINT_MATERIALS
) -> DataFrame:
    """Build the extract using the rules in the ``library_profile`` table.

    The columns match ``build_profile_extract``, with that table's IDs as ``library``.
    """
    excluded_statuses = F.col("excluded_item_statuses")
    allowed_statuses = F.col("order_statuses")
    is_item_included = ~F.array_contains(
        F.array_compact(excluded_statuses), F.col("item_status_code")
    )
    is_order_included = F.array_contains(allowed_statuses, F.col("order_status_code"))
    copies_df = libraries.copies(tables).filter(
        excluded_statuses.isNull() | is_item_included
    )
    orders_df = libraries.orders(tables).filter(
        allowed_statuses.isNull() | is_order_included
    )
    library = F.col("library_id").alias("library")
    holdings_df = _aggregate_title_holdings(
        tables,
        copies_df.select("item_id", library),
        orders_df.select("bib_record_id", library),
    )
    return _build_extract(tables, holdings_df, F.col("material_code").isin(*materials))


def get_profile_holdings(
    tables: Tables, profiles: Sequence[LibraryProfile]
) -> DataFrame:
    """Return the titles each ``library`` owns or has ordered, with their ``volume_copies``.

    ``volume_copies`` counts a title's links to items that are volumes of a multi-volume set,
    across all libraries. It is null if the title has no item links.
    """
    return _aggregate_title_holdings(
        tables, *get_profile_copies_and_orders(tables, profiles)
    )


def get_profile_copies_and_orders(
    tables: Tables, profiles: Sequence[LibraryProfile]
) -> tuple[DataFrame, DataFrame]:
    """Return each ``library``'s copies (``item_id``) and ordered titles (``bib_record_id``)."""
    copies_df = assign_libraries(
        records.items(tables), profiles, LibraryProfile.has_item
    )
    orders_df = assign_libraries(
        tables["order_record"], profiles, LibraryProfile.has_order
    )
    ordered_titles_df = orders_df.filter(F.col("bib_record_id").isNotNull()).select(
        "bib_record_id", "library"
    )
    return copies_df.select("item_id", "library"), ordered_titles_df


def get_owned_copies(tables: Tables) -> DataFrame:
    """Return the ``item_id`` and ``library`` of every copy that a library still owns."""
    return (
        records.items(tables)
        .filter(has_status_not_in(REMOVED_STATUSES))
        .select("item_id", extract_library_code("location_code").alias("library"))
        .filter(F.col("library").isNotNull())
    )


def with_marc_record(extract_df: DataFrame) -> DataFrame:
    """Add a ``marc`` column that encodes the control number followed by one field per ISBN.

    The value is null if the record would exceed the MARC size limit.
    """
    control_field = marc.control_field(
        records.CONTROL_NUMBER_TAG, strip_non_digits("control_number")
    )
    isbn_fields = F.transform(
        listed_isbns("isbns"),
        lambda isbn: marc.data_field(records.ISBN_TAG, records.ISBN_SUBFIELD, isbn),
    )
    # Skip splitting an ISBN list that alone exceeds the maximum record size.
    prefixed_isbns = F.concat(F.lit(LIST_SEPARATOR), "isbns")
    isbn_list_bytes = F.octet_length(
        F.substring_index(prefixed_isbns, LIST_SEPARATOR * 2, 1)
    )
    fields = F.when(
        isbn_list_bytes <= marc.MAX_RECORD_BYTES,
        F.concat(F.array(control_field), isbn_fields),
    )
    return marc.with_marc(extract_df, fields)


def _aggregate_title_holdings(
    tables: Tables, copies_df: DataFrame, *extra_holdings_dfs: DataFrame
) -> DataFrame:
    """Aggregate item holdings to title level, scanning the links once for holdings and volumes."""
    volumes_df = records.volume_labels(tables).select(
        "item_id", F.lit(1).alias("is_volume")
    )
    linked_df = records.join_links_to_items(
        tables, union_all([copies_df, volumes_df.distinct()]), "left"
    )
    return (
        union_all([linked_df.fillna({"is_volume": 0}), *extra_holdings_dfs])
        .groupBy("bib_record_id")
        .agg(
            F.collect_set("library").alias("libraries"),
            F.sum("is_volume").alias("volume_copies"),
        )
        .select(
            "bib_record_id", F.explode("libraries").alias("library"), "volume_copies"
        )
    )


def _build_extract(
    tables: Tables, holdings_df: DataFrame, is_exported_material: Column
) -> DataFrame:
    """Join ISBNs and control numbers to the holdings that are eligible for export.

    If the eligible titles are small enough to broadcast, ``subfield`` is pruned to them first.
    """
    eligible_df = (
        holdings_df.filter(F.col("volume_copies") == 0)
        .join(records.titles(tables), "bib_record_id")
        .filter(is_exported_material)
        .select("bib_record_id", "library")
    )
    get_hot_keys = partial(tables.hot_keys, "subfield", "record_id")
    if should_prune(tables["subfield"]):
        eligible_df = materialize(eligible_df)
        tables = prune_tables_if_broadcastable(
            tables, eligible_df.select("bib_record_id"), "subfield"
        )
    with_isbns_df = eligible_df.join(records.isbn_lists(tables), "bib_record_id")
    control_numbers_df = records.get_control_number_fields(tables).drop("content")
    joined_df = salted_join(
        control_numbers_df,
        with_isbns_df,
        "bib_record_id",
        "right",
        by=None,
        like=get_hot_keys,
    )
    return joined_df.select(
        "library",
        F.col("bib_record_id").alias("record_id"),
        null_to_empty("control_number").alias("control_number"),
        "isbns",
    )
