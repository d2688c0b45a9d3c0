"""XLSX workbooks with a single printable sheet.

Row XML is generated in parallel by Spark expressions. The task that writes a file only has to
compress it, streaming the ZIP archive in chunks.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import IO, ClassVar
from xml.etree import ElementTree
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from shelfwork.functions.text import escape_html
from shelfwork.session import register_pickle_by_value
from shelfwork.sinks.files import FileLayout

register_pickle_by_value(__name__)

# XLSX format limits.
MAX_SHEET_ROWS = 1_048_576
MAX_CELL_CHARACTERS = 32_767

_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_MAIN_NAMESPACE = f"{_OOXML_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SHEET_PART = "xl/worksheets/sheet1.xml"
_TOP_WRAP_ALIGNMENT_XML = (
    'applyAlignment="1"><alignment vertical="top" wrapText="1"/></xf>'
)
_BODY_STYLE, _LABEL_STYLE = 1, 2

# OOXML package parts that are identical in every workbook.
_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types">'
        '<Default Extension="rels" '
        'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/{_SHEET_PART}" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>'
        f'<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/></Types>'
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NAMESPACE}/officeDocument" Target="xl/workbook.xml"/>'
        "</Relationships>"
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><bookViews><workbookView/></bookViews>'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{_RELATIONSHIPS_NAMESPACE}/styles" Target="styles.xml"/></Relationships>'
    ),
    "xl/styles.xml": (
        f'<styleSheet xmlns="{_MAIN_NAMESPACE}">'
        '<fonts count="2"><font><sz val="11"/><name val="Calibri"/></font>'
        '<font><b/><sz val="11"/><name val="Calibri"/></font></fonts>'
        '<fills count="2"><fill><patternFill patternType="none"/></fill>'
        '<fill><patternFill patternType="gray125"/></fill></fills>'
        '<borders count="1"><border><left/><right/><top/><bottom/><diagonal/></border></borders>'
        '<cellStyleXfs count="1"><xf fontId="0"/></cellStyleXfs>'
        '<cellXfs count="3"><xf fontId="0" xfId="0"/>'
        f'<xf fontId="0" xfId="0" {_TOP_WRAP_ALIGNMENT_XML}'
        f'<xf fontId="1" xfId="0" applyFont="1" {_TOP_WRAP_ALIGNMENT_XML}</cellXfs>'
        '<cellStyles count="1"><cellStyle name="Normal" xfId="0" builtinId="0"/></cellStyles>'
        "</styleSheet>"
    ),
}

# Characters that XML drops or forbids. They are escaped as _xHHHH_ in cell text.
_ILLEGAL_XML_CHARS = r"[\x00-\x08\x0B-\x1F\x{FFFE}\x{FFFF}]"
_ESCAPE_SEQUENCE_PATTERN = re.compile("_x([0-9A-Fa-f]{4})_")
_ROW_END = b"</row>"
_ROWS_PER_WRITE = 200
_BYTES_PER_CHUNK = 1 << 20

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class WorkbookLayout(FileLayout):
    """A landscape sheet with gridlines, a centred page header, a bold header row and wrapped cells.

    ``columns`` is a DDL schema string. Numeric columns are written as number cells. All others
    are written as text cells, which are never evaluated as formulas and are truncated to the
    format's limit. A sheet whose XML exceeds ``plain_zip_bytes`` is stored as ZIP64, which older
    programs cannot open.
    """

    columns: str
    labels: Sequence[str]
    widths: Sequence[float]
    page_header: str
    rows_per_file: int = MAX_SHEET_ROWS - 1
    plain_zip_bytes: int = 2_000_000_000
    piece_bytes: int = _BYTES_PER_CHUNK

    name: ClassVar[str] = "xlsx"
    extension: ClassVar[str] = ".xlsx"
    # The archive is split at NUL bytes and ends in one. The text writer restores them as lineSep.
    terminator: ClassVar[str] = "\x00"

    def __post_init__(self) -> None:
        if not 0 < self.rows_per_file < MAX_SHEET_ROWS:
            raise ValueError(
                f"a sheet holds 1 to {MAX_SHEET_ROWS - 1} rows below its labels"
            )

    def encode(self, line_number: Column) -> Column:
        """Return an expression that serializes a row as worksheet XML."""
        row_number = (line_number + 1).cast("string")
        cells = [
            _build_cell_xml(field, F.concat(F.lit(_column_letters(index)), row_number))
            for index, field in enumerate(StructType.fromDDL(self.columns))
        ]
        return F.concat(
            F.lit('<row r="'), row_number, F.lit('">'), *cells, F.lit(_ROW_END.decode())
        )

    def pack(self, encoded_df: DataFrame) -> DataFrame:
        """Zip each file's rows into a workbook, emitted in chunks of about ``piece_bytes``."""
        sheet_bytes = F.sum(F.octet_length("value")).over(Window.partitionBy("_file"))
        zip_files = partial(_zip_files, self._frame(), self.piece_bytes)
        return (
            encoded_df.select(
                "_file", (sheet_bytes > self.plain_zip_bytes).alias("is_huge"), "value"
            )
            .mapInArrow(zip_files, "_file string, value binary")
            .withColumn("value", F.col("value").cast("string"))
            .withColumn("_piece", F.monotonically_increasing_id())
            .sortWithinPartitions("_file", "_piece")
            .drop("_piece")
        )

    def empty_file(self) -> bytes:
        """Return a workbook that contains only the header row."""
        chunks = _zip_workbook([], self._frame(), False, self.piece_bytes)
        return b"".join(chunk + self.terminator.encode() for chunk in chunks)

    def read(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read the data rows, skipping the header row. Blank cells are returned as null."""
        fields = StructType.fromDDL(self.columns).fields
        data_columns = [
            F.get("cells", index).cast(field.dataType).alias(field.name)
            for index, field in enumerate(fields)
        ]
        return (
            spark.read.format("binaryFile")
            .load(list(paths))
            .select("_metadata.file_name", "content")
            .mapInArrow(_unzip_files, "_file string, chunk long, xml binary")
            .repartition("_file", "chunk")
            .mapInArrow(_parse_chunks, "_file string, _line long, cells array<string>")
            .filter(F.col("_line") > 0)
            .select("_file", "_line", *data_columns)
        )

    def _frame(self) -> tuple[str, str]:
        """Return the worksheet XML prefix and suffix that enclose the data rows."""
        widths_xml = "".join(
            f'<col min="{column_number}" max="{column_number}" width="{width}" customWidth="1"/>'
            for column_number, width in enumerate(self.widths, start=1)
        )
        labels_xml = "".join(
            f'<c r="{_column_letters(index)}1" s="{_LABEL_STYLE}" t="inlineStr">'
            f"<is><t>{escape(label)}</t></is></c>"
            for index, label in enumerate(self.labels)
        )
        centred_header = escape("&C" + self.page_header.replace("&", "&&"))
        return (
            f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NAMESPACE}">'
            '<sheetViews><sheetView showGridLines="1" workbookViewId="0"/></sheetViews>'
            f'<cols>{widths_xml}</cols><sheetData><row r="1">{labels_xml}</row>',
            '</sheetData><printOptions gridLines="1"/><pageSetup orientation="landscape"/>'
            f"<headerFooter><oddHeader>{centred_header}</oddHeader></headerFooter></worksheet>",
        )


def _column_letters(index: int) -> str:
    """Convert a 0-based column index to Excel column letters (A, ..., Z, AA, ...)."""
    quotient, remainder = divmod(index, 26)
    return (_column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def _build_cell_xml(field: StructField, cell_ref: Column) -> Column:
    text = F.col(f"`{field.name}`").cast("string")
    if isinstance(field.dataType, NumericType):
        value_xml = F.concat(F.lit("><v>"), text, F.lit("</v></c>"))
    else:
        value_xml = F.concat(
            F.lit(' t="inlineStr"><is><t xml:space="preserve">'),
            _escape_cell(F.substring(text, 1, MAX_CELL_CHARACTERS)),
            F.lit("</t></is></c>"),
        )
    content = F.when(text != "", value_xml).otherwise("/>")
    return F.concat(F.lit('<c r="'), cell_ref, F.lit(f'" s="{_BODY_STYLE}"'), content)


def _escape_cell(text: Column) -> Column:
    # Escape any underscore that could be misread as the start of an _xHHHH_ sequence.
    escaped = escape_html(F.regexp_replace(text, "_(?=x[0-9A-Fa-f]{4})", "_x005F_"))
    segments = F.transform(
        F.split(escaped, f"(?={_ILLEGAL_XML_CHARS})|(?<={_ILLEGAL_XML_CHARS})"),
        lambda segment: F.when(
            segment.rlike(_ILLEGAL_XML_CHARS),
            F.format_string("_x%04X_", F.ascii(segment)),
        ).otherwise(segment),
    )
    return F.when(
        text.rlike(f"[&<>_{_ILLEGAL_XML_CHARS}]"), F.array_join(segments, "")
    ).otherwise(text)


def _zip_files(frame: tuple[str, str], piece_bytes: int, batches: Batches) -> Batches:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for (file, use_zip64), file_rows in groupby(rows, key=itemgetter(0, 1)):
        for chunk in _zip_workbook(
            map(itemgetter(2), file_rows), frame, use_zip64, piece_bytes
        ):
            yield pa.record_batch([[file], [chunk]], names=["_file", "value"])


class _ZipOutputBuffer(io.RawIOBase):
    """A buffer for ZIP output. It is not seekable, so written bytes are never modified."""

    def __init__(self) -> None:
        self.waiting = bytearray()

    def write(self, data: bytes) -> int:
        """Append ``data`` to the buffer."""
        self.waiting += data
        return len(data)

    def take_piece(self) -> bytes:
        """Remove and return the bytes before the last NUL byte, discarding that NUL."""
        chunk, _, self.waiting = self.waiting.rpartition(b"\0")
        return bytes(chunk)


def _zip_workbook(
    rows: Iterable[str], frame: tuple[str, str], use_zip64: bool, piece_bytes: int
) -> Iterator[bytes]:
    prefix, suffix = frame
    buffer = _ZipOutputBuffer()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=3) as archive:
        for name, xml in _STATIC_PARTS.items():
            with archive.open(name, "w") as part:
                part.write((_XML_DECLARATION + xml).encode())
        with archive.open(_SHEET_PART, "w", force_zip64=use_zip64) as sheet:
            for fragments in batched(chain([prefix], rows, [suffix]), _ROWS_PER_WRITE):
                sheet.write("".join(fragments).encode())
                if len(buffer.waiting) >= piece_bytes and 0 in buffer.waiting:
                    yield buffer.take_piece()
    yield buffer.take_piece()


def _unzip_files(batches: Batches) -> Batches:
    """Split each workbook's sheet XML into chunks of complete rows for parallel parsing."""
    for batch in batches:
        for file, content in zip(*batch.to_pydict().values(), strict=True):
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for chunk_index, xml in enumerate(
                    _iter_row_chunks(archive.open(_SHEET_PART))
                ):
                    yield pa.record_batch(
                        {"_file": [file], "chunk": [chunk_index], "xml": [xml]}
                    )


def _iter_row_chunks(sheet: IO[bytes]) -> Iterator[bytes]:
    remainder = b""
    while data := sheet.read(_BYTES_PER_CHUNK):
        rows_xml, end_tag, remainder = (remainder + data).rpartition(_ROW_END)
        if end_tag:
            yield rows_xml[rows_xml.index(b"<row ") :] + end_tag


def _parse_chunks(batches: Batches) -> Batches:
    schema = pa.schema(
        {"_file": pa.string(), "_line": pa.int64(), "cells": pa.list_(pa.string())}
    )
    for batch in batches:
        for file, xml in zip(batch["_file"].to_pylist(), batch["xml"], strict=True):
            rows = ElementTree.fromstring(b"<rows>" + xml.as_py() + b"</rows>")
            line_numbers = [int(row.get("r")) - 1 for row in rows]
            cells = [[_parse_cell_text(cell) for cell in row] for row in rows]
            yield pa.record_batch(
                [[file] * len(rows), line_numbers, cells], schema=schema
            )


def _parse_cell_text(cell: ElementTree.Element) -> str | None:
    return (
        _ESCAPE_SEQUENCE_PATTERN.sub(
            lambda match: chr(int(match[1], 16)), "".join(cell.itertext())
        )
        or None
    )
