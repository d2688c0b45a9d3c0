"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.operators.frames import create_literal_df

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = (
    "key list row score size start end kind value rank batch content text_key column_0 component_id"
).split()

_SYLLABLES = "ka lo mi ne su ta vor ein qué ßa ri on ul pe dra çi".split()


def words(seed: int, count: int) -> list[str]:
    """Generate ``count`` pronounceable synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    """Generate a deterministic text of ``count`` space-separated synthetic words."""
    return " ".join(words(seed, count))


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    tokens = text.split(" ")
    for index in random.Random(seed).sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{seed}x{index}"
    return " ".join(tokens)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition documents DataFrame, adding ``CONFLICTING_COLUMN_NAMES`` as columns."""
    documents_df = create_literal_df(
        spark, rows, "doc_id long, text string"
    ).repartition(3)
    return documents_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("other"))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, matching the order of ``collect_sorted``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
