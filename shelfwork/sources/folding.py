"""Denormalize database tables into the source tables that the jobs read.

Library systems store item barcodes, order-to-title links, patron names and service point logins
in separate tables. Each ``denormalize_*`` function joins one of them onto its parent table. Pass
the results to ``Tables.with_tables`` and stage that as a snapshot.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwork.sources.schemas import SCHEMAS


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Select and cast columns to match a source table's schema, including its column order."""
    schema = StructType.fromDDL(SCHEMAS[table].ddl)
    return df.select(*[F.col(field.name).cast(field.dataType) for field in schema])


def denormalize_items(items_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """``item_record``, with ``barcode`` and ``record_creation_date_gmt`` from rows by ``id``."""
    lookup_df = details_df.select("id", "barcode", "record_creation_date_gmt")
    return conform_to_schema("item_record", items_df.join(lookup_df, "id", "left"))


def denormalize_orders(orders_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Build ``order_record`` by joining the ``bib_record_id`` linked to each ``order_record_id``."""
    bib_ids_df = links_df.select(
        F.col("order_record_id").alias("id"), "bib_record_id"
    ).distinct()
    return conform_to_schema("order_record", orders_df.join(bib_ids_df, "id", "left"))


def denormalize_patrons(patrons_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Build ``patron_record`` with an array of distinct names per ``patron_record_id``."""
    fullnames_df = names_df.groupBy(F.col("patron_record_id").alias("id")).agg(
        F.sort_array(F.collect_set(F.struct("first_name", "last_name"))).alias(
            "fullnames"
        )
    )
    return conform_to_schema(
        "patron_record", patrons_df.join(fullnames_df, "id", "left")
    )


def denormalize_service_points(groups_df: DataFrame, logins_df: DataFrame) -> DataFrame:
    """Build ``statistic_group`` with an array of login names per ``statistic_group_code_num``."""
    login_names_df = logins_df.groupBy(
        F.col("statistic_group_code_num").alias("code")
    ).agg(F.sort_array(F.collect_set("name")).alias("logins"))
    return conform_to_schema(
        "statistic_group", groups_df.join(login_names_df, "code", "left")
    )
