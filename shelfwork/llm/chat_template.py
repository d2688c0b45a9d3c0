"""Render conversations as ChatML training text with a loss mask, and parse that text back.

Each turn consists of ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. Text
is escaped by inserting one backslash wherever ``<`` is followed by zero or more backslashes and a
``|``. This prevents special token injection and is reversed by removing that backslash. Roles are
URL-encoded.
"""

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwork.llm.columns import to_record_batches, iter_rows, text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 2_048

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"<\\(\\*+\|)")
_DIGEST_ARROW_TYPES = {
    "conv_id": pa.int64(),
    "n_turns": pa.int64(),
    "turns_sha256": pa.string(),
    "loss_chars": pa.int64(),
    "loss_sha256": pa.string(),
    "formatted_chars": pa.int64(),
    "branch": pa.int64(),
}


def render_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format the turns of each ``conv_id`` and ``branch`` as one conversation.

    Returns ``conv_id``, ``branch``, ``part``, the ``formatted`` text and ``loss_spans``, the
    end-exclusive code point offsets of the ``trained_role`` messages in that text. Conversations
    longer than ``turns_per_part`` turns are split into multiple parts to bound row size. Null roles
    and texts are treated as empty strings.
    """
    header = F.concat(
        F.lit(TURN_START), F.url_encode(text_or_empty("role")), F.lit("\n")
    )
    body = F.regexp_replace(text_or_empty(), r"<(\\*+\|)", r"<\\$1")
    group_keys = ["conv_id", "branch", "part"]
    turn_window = Window.partitionBy(*group_keys).orderBy("turn")
    body_end = F.sum(F.length("piece")).over(turn_window) - len(TURN_END)
    span = F.struct((F.col("end") - F.col("body_chars")).alias("start"), "end")
    rendered_turns = F.array_sort(F.collect_list(F.struct("turn", "piece")))["piece"]
    return (
        turns.select(
            "conv_id",
            "branch",
            F.floor(F.col("turn") / turns_per_part).alias("part"),
            "turn",
            F.concat(header, body, F.lit(TURN_END)).alias("piece"),
            F.length(body).alias("body_chars"),
            (F.col("role") == trained_role).alias("is_trained"),
        )
        .withColumn("end", body_end)
        .groupBy(*group_keys)
        .agg(
            F.array_join(rendered_turns, "").alias("formatted"),
            F.array_sort(F.collect_list(F.when(F.col("is_trained"), span))).alias(
                "loss_spans"
            ),
        )
    )


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into the role and unescaped text of each turn."""
    return [
        (unquote_plus(role), unescape(body))
        for role, body in _TURN_PATTERN.findall(formatted)
    ]


def unescape(body: str) -> str:
    """Restore the original text from an escaped turn body."""
    return _ESCAPE_PATTERN.sub(r"<\1", body)


def summarize_rendered(rendered: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation, using only the rendered output.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the unescaped text selected by the loss mask. Parts are hashed incrementally.
    """
    return (
        rendered.select("conv_id", "branch", "part", "formatted", "loss_spans")
        .repartition("conv_id", "branch")
        .sortWithinPartitions("conv_id", "branch", "part")
        .mapInArrow(
            lambda batches: to_record_batches(
                _compute_digests(iter_rows(batches)), _DIGEST_ARROW_TYPES
            ),
            from_arrow_schema(pa.schema(_DIGEST_ARROW_TYPES)),
        )
    )


def _compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for (conv_id, branch), parts in groupby(rows, key=lambda row: row[:2]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for *_, formatted, spans in parts:
            formatted_chars += len(formatted)
            for role, text in parse(formatted):
                n_turns += 1
                turns_hash.update(f"{role}\n{text}\n".encode())
            for span in spans:
                text = unescape(formatted[span["start"] : span["end"]])
                loss_chars += len(text)
                loss_hash.update(text.encode())
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, branch
