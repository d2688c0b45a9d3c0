"""Helpers for creating, materializing and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwork.session import (
    get_broadcast_threshold,
    new_scratch_folder,
    session_settings,
    get_shared_folder,
    get_shuffle_partitions,
)

_BYTES_PER_FIELD = 8
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a new Parquet table on shared storage and read it back.

    Unlike a checkpoint, the table has a known size and supports column pruning. Upstream
    shuffle files are released as soon as the write completes.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark)
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def is_estimated_broadcastable(df: DataFrame) -> bool:
    """Check the optimizer's size estimate against the broadcast threshold without running a job."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= get_broadcast_threshold(df.sparkSession)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame's measured size is within the session's broadcast threshold.

    Expects a materialized DataFrame with no nested columns.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    row_bytes = F.octet_length(F.concat_ws("", *string_cols)) + _BYTES_PER_FIELD * len(
        df.columns
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= get_broadcast_threshold(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if its measured size fits the threshold."""
    df = materialize(df)
    return F.broadcast(df) if fits_broadcast(df) else df


def repartition_by_key(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Repartition by ``key``, using ``num_partitions`` only if it exceeds Spark's default."""
    spark = df.sparkSession
    default_partitions = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return (
        df.repartition(num_partitions, key)
        if num_partitions > default_partitions
        else df.repartition(key)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows, with a size that is known to the optimizer."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_total_row(groups_df: DataFrame, total_df: DataFrame) -> DataFrame:
    """Union per-group rows with a grand total row, flagged by a leading ``is_total`` column."""
    return union_all(
        df.select(F.lit(is_total).alias("is_total"), "*")
        for df, is_total in ((groups_df, False), (total_df, True))
    )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality. Supports inner, left, semi and anti joins."""
    key_aliases = {key: f"_right_{key}" for key in on}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
