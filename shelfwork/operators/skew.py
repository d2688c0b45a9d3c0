"""Salted joins and row replication for skewed data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.frames import is_estimated_broadcastable, union_all
from shelfwork.session import get_shuffle_partitions

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_MAX_SALTS = 4_096
_COPIES_PER_BLOCK = 10_000

# A DataFrame to scan for hot keys, or a callable that returns them.
HotKeySource = DataFrame | Callable[[], list]


def hot_keys(rows: DataFrame, key: str) -> list:
    """Return the values of ``key`` that would each fill at least half a shuffle partition.

    Uses a fixed-size sketch in a single pass over the column. The scan is skipped if the column
    is small enough to broadcast, since a single task could process all of it.
    """
    keys_df = rows.select(F.col(key).alias("key"))
    if is_estimated_broadcastable(keys_df):
        return []
    max_keys = min(2 * get_shuffle_partitions(rows.sparkSession), _MAX_HOT_KEYS)
    top_keys, total_rows = keys_df.agg(
        F.expr(f"approx_top_k(key, {max_keys})"), F.count("*")
    ).first()
    return [value for value, count in top_keys if count * max_keys >= total_rows]


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    by: str | None,
    like: HotKeySource | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Compute ``skewed_df.join(lookup_df, on, how)``, salting the hot keys of ``skewed_df``.

    Rows whose first join key is hot get a salt derived from column ``by``, and only the matching
    rows of ``lookup_df`` are replicated once per salt. The salt is deterministic, so a retried
    task sends each row to the same partition. Salting is skipped if Spark will broadcast the lookup.

    If the input can contain exact duplicates, no column can distribute them. With ``by=None``,
    duplicates are counted, joined in separately salted blocks, and then expanded again.

    Pass a table scan as ``like`` to detect hot keys from it when ``skewed_df`` is expensive to
    compute. The detected keys affect only partition balance, never the result.

    ``distinct`` deduplicates ``skewed_df``: within the join's own shuffle if there are no hot
    keys, and before the join otherwise.
    """
    if how not in ("inner", "left", "right", "left_semi", "left_anti"):
        raise ValueError(f"cannot spread a {how} join")
    join_keys = [on] if isinstance(on, str) else list(on)
    is_broadcast = how != "right" and is_estimated_broadcastable(lookup_df)
    hot_values = (
        []
        if is_broadcast
        else _resolve_hot_keys(skewed_df if like is None else like, join_keys[0])
    )
    if distinct:
        skewed_df = (
            skewed_df
            if is_broadcast or hot_values
            else skewed_df.repartition(*join_keys)
        ).distinct()
    if not hot_values:
        return skewed_df.join(lookup_df, join_keys, how)
    blocks_df = skewed_df if by else _group_duplicates_into_blocks(skewed_df)
    salted_df, replicated_df = _salt(
        blocks_df, lookup_df, join_keys[0], hot_values, by or "_block", "_salt"
    )
    joined_df = salted_df.join(
        replicated_df, [*join_keys, "_salt"], "inner" if how == "right" else how
    )
    if not by:
        joined_df = joined_df.withColumn(
            "_copies", F.explode(F.sequence(F.lit(1), "_copies"))
        )
    joined_df = joined_df.drop("_salt", "_block", "_copies")
    if how != "right":
        return joined_df
    return union_all(
        [
            joined_df,
            lookup_df.join(
                skewed_df.select(*join_keys).distinct(), join_keys, "left_anti"
            ),
        ]
    )


def two_sided_salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: str,
    *,
    by: tuple[str, str],
    like: tuple[HotKeySource, HotKeySource],
) -> DataFrame:
    """Perform an inner ``salted_join`` where either side may be skewed, with one salt per side.

    Use only where duplicate rows do not matter, because ``right_df`` may be deduplicated.
    """
    salt_cols = []
    if hot_values := _resolve_hot_keys(like[0], on):
        salt_cols.append("_left_salt")
        left_df, right_df = _salt(
            left_df, right_df, on, hot_values, by[0], salt_cols[-1]
        )
    if hot_values := _resolve_hot_keys(like[1], on):
        salt_cols.append("_right_salt")
        right_df, left_df = _salt(
            right_df.distinct(), left_df, on, hot_values, by[1], salt_cols[-1]
        )
    return left_df.join(right_df, [on, *salt_cols]).drop(*salt_cols)


def sort_and_replicate(
    rows: DataFrame,
    num_copies: Column,
    order_by: Sequence[Column | str],
    counter: str = "copy",
) -> DataFrame:
    """Sort rows and replicate each ``num_copies`` times (at least once).

    Copies are numbered from 1 in column ``counter``. They are sorted as numbered blocks, so a row
    with millions of copies is expanded across many tasks and never builds a single large array.
    """
    block_starts = F.sequence(F.lit(1), F.col("_copies"), F.lit(_COPIES_PER_BLOCK))
    block_end = F.least(F.col("_start") + (_COPIES_PER_BLOCK - 1), F.col("_copies"))
    return (
        rows.withColumn("_copies", num_copies)
        .withColumn("_start", F.explode(block_starts))
        .orderBy(*order_by, "_start")
        .withColumn(counter, F.explode(F.sequence("_start", block_end)))
        .drop("_copies", "_start")
    )


def _resolve_hot_keys(source: HotKeySource, key: str) -> list:
    return hot_keys(source, key) if isinstance(source, DataFrame) else source()


def _group_duplicates_into_blocks(rows: DataFrame) -> DataFrame:
    """Collapse duplicate rows into blocks, each with a ``_copies`` count and a ``_block`` hash."""
    row_count = F.col("_total")
    block_size = F.col("_size")
    block_start = F.col("_start")
    return (
        rows.groupBy(*rows.columns)
        .agg(F.count("*").alias("_total"))
        .withColumn(
            "_size", F.least(F.ceil(row_count / _MAX_SALTS), F.lit(_COPIES_PER_BLOCK))
        )
        .withColumn(
            "_start", F.explode(F.sequence(F.lit(0), row_count - 1, block_size))
        )
        .select(
            *rows.columns,
            F.least(block_size, row_count - block_start).alias("_copies"),
            F.xxhash64(*rows.columns, block_start).alias("_block"),
        )
    )


def _salt(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    hot_values: list,
    by: str,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot-key rows of ``skewed_df`` and replicate those of ``lookup_df`` once per salt."""
    num_salts = min(4 * get_shuffle_partitions(skewed_df.sparkSession), _MAX_SALTS)
    key = F.col(on)
    is_hot = key.isin(*[value for value in hot_values if value is not None])
    salt = F.when(is_hot | key.isNull(), F.pmod(F.hash(by), num_salts)).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return skewed_df.withColumn(salt_col, salt), lookup_df.withColumn(
        salt_col, exploded_salts
    )
