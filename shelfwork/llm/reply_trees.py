"""Select the highest-scoring conversation branches from reply trees.

Paths are resolved by binary lifting: each self-join doubles the distance covered, so a tree of
depth ``d`` needs about ``log2(d)`` joins. These shuffle only ids and scores. Texts are joined to
the selected paths at the end.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.columns import text_or_empty
from shelfwork.operators.frames import materialize_as_parquet, union_all
from shelfwork.operators.ranking import nulls_last, top_n_per_group, with_row_number
from shelfwork.operators.skew import salted_join


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert turns (conv_id, turn, role, text) to messages that each reply to the previous one.

    All rows are retained, including duplicates. Ties on ``turn`` are broken by role and text, and
    null turns sort last. Null roles and texts become empty strings, and rows with a null
    ``conv_id`` form a single conversation.
    """
    normalized_df = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    position = F.col("position")
    return with_row_number(
        normalized_df, ["conv_id"], nulls_last("turn", "role", "text")
    ).select(
        "conv_id",
        F.concat_ws("/", "conv_id", position).alias("message_id"),
        F.when(position > 1, F.concat_ws("/", "conv_id", position - 1)).alias(
            "parent_id"
        ),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def select_best_branches(messages: DataFrame, num_branches: int = 1) -> DataFrame:
    """Return the turns of the top ``num_branches`` root-to-leaf paths of each conversation.

    ``messages`` has ``conv_id``, a ``message_id`` that is unique across the table, ``parent_id``,
    ``role``, ``text`` and ``score``. Paths are ranked by mean score and then length, both
    descending, then by leaf id. Returns ``conv_id``, ``branch`` (the rank), ``branch_score``,
    ``turn`` (zero-based), ``role`` and ``text``.

    A message whose parent is null or missing is a root, and a null score is treated as 0. Messages
    are deduplicated by id. Those with a null id, and those in or below a cycle, are excluded.
    """
    score = F.coalesce(F.nanvl(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    fields = F.struct("conv_id", "parent_id", score.alias("score"), "role", "text")
    nodes = materialize_as_parquet(
        messages.filter(F.col("message_id").isNotNull())
        .groupBy("message_id")
        .agg(F.max(fields).alias("fields"))
        .select("message_id", "fields.*")
    )
    levels = _build_binary_lifting_levels(nodes)
    parents = nodes.select(F.col("parent_id").alias("message_id")).distinct()
    leaves = (
        union_all(levels)
        .filter(F.col("above").isNull())
        .join(parents, "message_id", "left_anti")
        .withColumn("branch_score", F.col("score") / F.col("length"))
    )
    sort_keys = [F.desc("branch_score"), F.desc("length"), "message_id"]
    top_leaves = top_n_per_group(leaves, ["conv_id"], sort_keys, num_branches).select(
        F.struct("conv_id", F.col("rank").alias("branch"), "branch_score").alias(
            "path"
        ),
        "message_id",
        (F.col("length") - 1).alias("turn"),
    )
    turns = _with_ancestors(top_leaves, levels).join(nodes, "message_id")
    return turns.select("path.*", "turn", "role", "text")


def _build_binary_lifting_levels(nodes: DataFrame) -> list[DataFrame]:
    """Build one DataFrame per level with each upward path's ``length``, ``score`` and ``above``.

    At level ``n``, ``above`` is the ancestor ``2 ** n`` steps away. It is null once the path has
    reached its root, and the path is then omitted from later levels.
    """
    id_cols = ["message_id", "conv_id"]
    level = nodes.select(
        *id_cols, F.col("parent_id").alias("above"), F.lit(1).alias("length"), "score"
    )
    levels, resolved_dfs = [level], []
    while True:
        num_paths, num_unresolved = level.agg(F.count("*"), F.count("above")).first()
        # In a tree, each iteration resolves at least one path. If none did, only cycles remain.
        if not num_unresolved or (resolved_dfs and num_unresolved == num_paths):
            return levels
        ancestors_df = union_all([*resolved_dfs, level]).select(
            F.col("message_id").alias("above"),
            F.struct("above", "length", "score").alias("upper"),
        )
        resolved_dfs.append(level.filter(F.col("above").isNull()))
        unresolved_df = level.filter(F.col("above").isNotNull())
        sums = [
            (F.col(name) + F.zeroifnull(f"upper.{name}")).alias(name)
            for name in ("length", "score")
        ]
        joined_df = salted_join(
            unresolved_df, ancestors_df, "above", "left", by="message_id"
        )
        level = materialize_as_parquet(joined_df.select(*id_cols, "upper.above", *sums))
        levels.append(level)


def _with_ancestors(turns: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Expand each path's last turn into all of its turns.

    Every distance is a unique sum of power-of-two jumps, so each ancestor is emitted once.
    """
    for level_idx, level in reversed(list(enumerate(levels[:-1]))):
        jumps = level.filter(F.col("above").isNotNull()).select("message_id", "above")
        ancestor = F.struct(
            F.col("above").alias("message_id"),
            (F.col("turn") - 2**level_idx).alias("turn"),
        )
        turns = (
            turns.join(jumps, "message_id", "left")
            .select("path", F.inline(F.array(F.struct("message_id", "turn"), ancestor)))
            .filter(F.col("turn") >= 0)
        )
    return turns
