"""Column expressions, joins and Arrow conversion helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.arrays import iter_text_slices

_ROWS_PER_BATCH = 500


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def text_key() -> Column:
    """Hash the ``text`` column to distinguish rows that share a ``doc_id``."""
    return F.xxhash64("text").alias("text_key")


def count_bytes(df: DataFrame, column: str) -> int:
    """Return the total size in bytes of a string or binary column."""
    return df.agg(F.sum(F.octet_length(column))).first()[0] or 0


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply a vectorized function to the ``text`` column as an Arrow UDF, in small slices."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[text_slice]) for text_slice in iter_text_slices(texts)]
        )

    return F.arrow_udf(apply_in_slices, return_type)(text_or_empty())


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow record batches as tuples, converting them in small chunks."""
    for batch in batches:
        for offset in range(0, batch.num_rows, _ROWS_PER_BATCH):
            chunk = batch.slice(offset, _ROWS_PER_BATCH)
            yield from zip(*(column.to_pylist() for column in chunk.columns))


def to_record_batches(
    rows: Iterable[tuple], column_types: dict[str, pa.DataType]
) -> Iterator[pa.RecordBatch]:
    """Convert tuples to a stream of small Arrow record batches."""
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk)], schema=pa.schema(column_types)
        )


def with_findings(
    documents: DataFrame, findings: DataFrame, findings_col: str
) -> DataFrame:
    """Left-join the array column ``findings_col`` onto documents by ``doc_id`` and ``text_key``.

    Unmatched documents get an empty array. An existing column of that name is replaced, and all
    other columns are preserved regardless of their names.
    """
    other_cols = [
        column for column in documents.columns if column.lower() != findings_col.lower()
    ]
    temp_aliases = [f"column_{i}" for i in range(len(other_cols))]
    keyed_documents = documents.select(
        F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_key()).alias("key"),
        *[
            documents[_quote_identifier(column)].alias(alias)
            for column, alias in zip(other_cols, temp_aliases)
        ],
    )
    keyed_findings = findings.select(
        F.struct("doc_id", "text_key").alias("key"), F.col(findings_col).alias("list")
    )
    joined = keyed_documents.join(keyed_findings, "key", "left")
    return joined.select(*temp_aliases, F.coalesce("list", F.array())).toDF(
        *other_cols, findings_col
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
