"""Exact ranking and row numbering without shuffling an entire group into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.operators.frames import broadcast_if_small, join_null_safe, materialize


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last, the ordering used by all reports."""
    return [F.asc_nulls_last(column) for column in columns]


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``rank``. Only those rows move to a single partition."""
    rank = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(n).withColumn("rank", rank)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``rank``.

    For small ``n``, Spark's window group limit optimization trims each group to ``n`` rows per
    task before the shuffle. Above its threshold, rows are ranked with ``with_row_number``.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n > int(threshold):
        ranked_df = with_row_number(df, group_cols, order_by, name="rank")
    else:
        group_window = Window.partitionBy(*group_cols).orderBy(*order_by)
        ranked_df = df.withColumn("rank", F.row_number().over(group_window))
    return ranked_df.filter(F.col("rank") <= n).withColumn(
        "rank", F.col("rank").cast("long")
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    name: str = "position",
    group_size: str | None = None,
    share_of: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, scaling to groups of any size.

    Range partitioning splits the sorted data evenly, so a large group spans many partitions.
    A *segment* is one group's rows within one partition. A row's number is its position in its
    segment plus the row counts of the group's earlier segments, so only those counts need to be
    brought together. The partitioned data is materialized first, because recomputing it could
    produce different partition boundaries.

    ``group_size`` names an optional column for the group's row count. ``share_of`` adds
    ``cumulative_share``, the running total of that column as a fraction of the group's total.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    segment_keys = ["_slice", *group_cols]
    group_window = Window.partitionBy(*group_cols)
    running_window = group_window.orderBy("_slice")
    offsets_df = (
        partitioned_df.groupBy(*segment_keys)
        .agg(
            F.max("_row").alias("_last_row"),
            F.count("*").alias("_rows"),
            F.sum(share_of or F.lit(0)).alias("_amount"),
        )
        .select(
            *segment_keys,
            (F.sum("_rows").over(running_window) - F.col("_last_row")).alias(
                "_row_offset"
            ),
            F.sum("_rows").over(group_window).alias("_group_rows"),
            (F.sum("_amount").over(running_window) - F.col("_amount")).alias(
                "_amount_before"
            ),
            F.sum("_amount").over(group_window).alias("_group_amount"),
        )
    )
    new_cols = [(F.col("_row") + F.col("_row_offset")).alias(name)]
    if group_size:
        new_cols.append(F.col("_group_rows").alias(group_size))
    if share_of:
        segment_running_sum = F.sum(share_of).over(
            Window.partitionBy(*segment_keys).orderBy("_row")
        )
        cumulative_share = F.try_divide(
            F.col("_amount_before") + segment_running_sum, "_group_amount"
        )
        new_cols.append(cumulative_share.alias("cumulative_share"))
    joined_df = join_null_safe(
        partitioned_df, broadcast_if_small(offsets_df), segment_keys
    )
    return joined_df.select(*df.columns, *new_cols)
