"""Spreadsheet-compatible CSV: UTF-8, CRLF line endings and minimal quoting.

Spark's CSV writer rewrites line breaks inside values, so records are built with column expressions.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwork.functions.text import null_to_empty
from shelfwork.sinks.files import FileLayout, with_file_lines

# Matches one record: everything up to the next unquoted CRLF.
_RECORD_PATTERN = r'((?:[^"\r]++|"[^"]*+")*+)\r\n'


@dataclass(frozen=True)
class CsvLayout(FileLayout):
    """CSV layout with a DDL schema (``columns``) and an optional per-file header (``labels``)."""

    columns: str
    labels: Sequence[str] | None = None
    rows_per_file: int = 250_000

    extension: ClassVar[str] = ".csv"
    terminator: ClassVar[str] = "\r\n"

    @property
    def name(self) -> str:
        """The identifier that distinguishes this layout's outputs from those of other layouts."""
        return "bare_csv" if self.labels is None else "csv"

    def encode(self, line_number: Column) -> Column:
        """Encode a row as a CSV record, prepending the header to the first record of each file."""
        fields = [
            _format_csv_field(name) for name in StructType.fromDDL(self.columns).names
        ]
        header = F.when(line_number == 1, self._header()).otherwise("")
        return F.concat(header, F.concat_ws(",", *fields))

    def empty_file(self) -> bytes:
        """Return the contents of a file with no rows: just the header, if any."""
        return self._header().encode()

    def read(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read CSV files using the declared schema. Empty fields are read as null."""
        df = spark.read.csv(
            list(paths),
            schema=self.columns,
            header=self.labels is not None,
            multiLine=True,
            escape='"',
            lineSep=self.terminator,
            mode="FAILFAST",
        )
        return with_file_lines(df)

    def read_text(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read the raw ``csv_record`` text with ``_file`` and ``_line``. A header is line 0."""
        records = F.regexp_extract_all("value", F.lit(_RECORD_PATTERN))
        line_offset = 1 if self.labels is None else 0
        return (
            spark.read.text(list(paths), wholetext=True)
            .select(
                F.col("_metadata.file_name").alias("_file"),
                F.posexplode(records).alias("_line", "csv_record"),
            )
            .withColumn("_line", F.col("_line") + line_offset)
        )

    def _header(self) -> str:
        if self.labels is None:
            return ""
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=self.terminator).writerow(self.labels)
        return buffer.getvalue()


def _format_csv_field(col_name: str) -> Column:
    text = null_to_empty(F.col(f"`{col_name}`").cast("string"))
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)
