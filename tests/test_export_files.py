import csv
import io
import random
import zipfile
from dataclasses import replace
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from shelfwork.functions.text import file_safe
from shelfwork.new_items.jobs import WORKBOOK_LAYOUT
from shelfwork.operators.frames import create_literal_df
from shelfwork.sinks.csv_files import CsvLayout
from shelfwork.sinks.files import FileSet
from shelfwork.sinks.paths import StoragePath
from shelfwork.sinks.workbooks import WorkbookLayout
from tests.building import EDGE_CASE_TEXTS
from tests.comparing import collect_sorted

COLUMNS = "first STRING, number BIGINT, last STRING"
LABELS = ("First, <one>", "Number", "Last")
CSV_LAYOUT = CsvLayout(COLUMNS, LABELS)
SHEET = WorkbookLayout(COLUMNS, LABELS, (1, 2, 3), "R&D")


@pytest.fixture
def export(spark, tmp_path):
    def write(layout, texts_by_key: dict, only_keys=None) -> FileSet:
        rows = [
            (key, position, text, position, text)
            for key, texts in texts_by_key.items()
            for position, text in enumerate(texts, start=1)
        ]
        df = create_literal_df(
            spark, reversed(rows), f"code STRING, position BIGINT, {COLUMNS}"
        )
        files = FileSet(StoragePath(spark, str(tmp_path / "files")), layout)
        files.write(df, F.col("code"), file_safe, only_keys=only_keys)
        return files

    return write


def read_workbook_part(workbook: bytes, part_name: str) -> ElementTree.Element:
    with zipfile.ZipFile(io.BytesIO(workbook)) as archive:
        assert archive.testzip() is None
        return ElementTree.fromstring(archive.read(part_name))


def test_csv_bytes_match_stdlib_writer(export):
    expected = io.StringIO()
    rows = [
        (text, number, text) for number, text in enumerate(EDGE_CASE_TEXTS, start=1)
    ]
    csv.writer(expected).writerows([LABELS, *rows])
    (path,) = export(CSV_LAYOUT, {"a": EDGE_CASE_TEXTS}).paths()
    assert Path(path).name == "a.csv"
    assert Path(path).read_bytes() == expected.getvalue().encode()


@pytest.mark.parametrize(
    "layout", [CSV_LAYOUT, CsvLayout(COLUMNS), SHEET], ids=lambda layout: layout.name
)
def test_rows_round_trip_across_part_files(export, layout):
    texts_by_key = {"long": EDGE_CASE_TEXTS, None: ["x"]}
    files = export(replace(layout, rows_per_file=8), texts_by_key)
    assert collect_sorted(files.read()) == [
        (key, position, text or None, position, text or None)
        for key in texts_by_key
        for position, text in enumerate(texts_by_key[key], start=1)
    ]
    part_files = collect_sorted(
        files.manifest().filter("key = 'long'"), "path", "row_count", "byte_count"
    )
    assert [row_count for _, row_count, _ in part_files] == [8, 8, 3]
    assert all(Path(path).stat().st_size == size for path, _, size in part_files)
    assert part_files[2][0].endswith(
        f"/long{layout.extension}/long_00003{layout.extension}"
    )


def test_header_is_written_to_every_part_file_but_read_once(export):
    layout = replace(CSV_LAYOUT, rows_per_file=1)
    files = export(layout, {"a": ["x\r\ny", "z"]})
    header = '"First, <one>",Number,Last'
    assert all(Path(path).read_text().startswith(header) for path in files.paths())
    assert collect_sorted(files.read(layout.read_text), "position", "csv_record") == [
        (0, header),
        (1, '"x\r\ny",1,"x\r\ny"'),
        (2, "z,2,z"),
    ]


def test_long_csv_fields_round_trip_without_truncation(export):
    text = 'a "b",\r\n' * 100_000
    files = export(CSV_LAYOUT, {"a": [text]})
    assert collect_sorted(files.read(), "first", "last") == [(text, text)]
    assert collect_sorted(files.read(CSV_LAYOUT.read_text), "position") == [(0,), (1,)]


def test_multi_chunk_sheet_preserves_row_order(export):
    texts = [f"{number} </row><row " * 200 for number in range(400)]
    result_df = export(SHEET, {"a": texts}).read()
    assert collect_sorted(result_df, "position", "last") == list(
        enumerate(texts, start=1)
    )


def test_rerun_overwrites_requested_keys_or_all_by_default(export):
    export(CSV_LAYOUT, {"a": ["old"], "b": ["old"], "c": ["old"]})
    files = export(CSV_LAYOUT, {"a": ["new"]}, only_keys=["a", "b"])
    assert collect_sorted(files.read(), "key", "first") == [("a", "new"), ("c", "old")]
    assert collect_sorted(files.manifest(), "key", "row_count") == [
        ("a", 1),
        ("b", 0),
        ("c", 1),
    ]
    assert files.superseded() == []
    assert collect_sorted(export(CSV_LAYOUT, {"d": ["new"]}).manifest(), "key") == [
        ("d",)
    ]
    assert files.superseded() == files.versions()[:2]


def test_unsafe_keys_do_not_collide_or_escape_output_directory(export):
    keys = [None, "", " ", "adfic", "ADFIC", "adfic ", "d'l/2", "../../up", "漢"]
    files = export(CSV_LAYOUT, dict.fromkeys(keys, ["x"]))
    output_dir = Path(files.latest().folder.uri)
    assert sorted(map(Path, files.paths())) == sorted(output_dir.glob("*.csv"))
    assert {key for (key,) in collect_sorted(files.read(), "key")} == set(keys)


def test_cells_are_numbers_or_length_limited_inline_strings(export):
    (path,) = export(SHEET, {"a": ["=1+1", "007", "", "&" * 40_000]}).paths()
    sheet = read_workbook_part(Path(path).read_bytes(), "xl/worksheets/sheet1.xml")
    cells = {cell.get("r"): cell for cell in sheet.iterfind(".//{*}c")}
    cell_contents = {
        ref: (cell.get("t"), "".join(cell.itertext())) for ref, cell in cells.items()
    }
    assert cell_contents["A1"] == ("inlineStr", "First, <one>")
    assert cell_contents["A2"] == ("inlineStr", "=1+1")
    assert cell_contents["A3"] == ("inlineStr", "007")
    assert cell_contents["B3"] == (None, "2")
    assert cell_contents["A4"] == (None, "")
    assert cell_contents["A5"] == ("inlineStr", "&" * 32_767)
    assert sheet.find(".//{*}f") is None
    assert sheet.findtext(".//{*}oddHeader") == "&CR&&D"


def test_new_items_workbook_layout():
    workbook = WORKBOOK_LAYOUT.empty_file()
    sheet = read_workbook_part(workbook, "xl/worksheets/sheet1.xml")
    styles = read_workbook_part(workbook, "xl/styles.xml")
    widths = [float(column.get("width")) for column in sheet.iterfind(".//{*}col")]
    assert widths == [10.29, 6.29, 12.71, 16.57, 24.71, 11.14, 18.47, 4.5, 4.5, 4.5]
    assert sheet.find("{*}pageSetup").get("orientation") == "landscape"
    assert sheet.find("{*}printOptions").get("gridLines") == "1"
    assert sheet.findtext(".//{*}oddHeader") == "&CWeekly New List"

    (header_row,) = sheet.find("{*}sheetData")
    assert [cell.findtext(".//{*}t") for cell in header_row][:3] == [
        "Bib Record#",
        "Location",
        "Call#",
    ]
    header_style = styles.find("{*}cellXfs")[int(header_row[0].get("s"))]
    assert (
        styles.find("{*}fonts")[int(header_style.get("fontId"))].find("{*}b")
        is not None
    )
    assert header_style.find("{*}alignment").attrib == {
        "vertical": "top",
        "wrapText": "1",
    }


def test_workbook_package_contains_all_referenced_parts():
    workbook = SHEET.empty_file()
    targets = [
        part.get("PartName", "")
        for part in read_workbook_part(workbook, "[Content_Types].xml")
    ]
    targets += [
        rel.get("Target") for rel in read_workbook_part(workbook, "_rels/.rels")
    ]
    targets += [
        f"xl/{rel.get('Target')}"
        for rel in read_workbook_part(workbook, "xl/_rels/workbook.xml.rels")
    ]
    for target in filter(None, targets):
        assert (
            "schemas.openxmlformats.org"
            in read_workbook_part(workbook, target.lstrip("/")).tag
        )


@pytest.mark.parametrize(
    ("plain_zip_bytes", "zip_version"), [(10**9, 20), (10_000, 45)]
)
def test_large_sheet_is_streamed_in_chunks(spark, export, plain_zip_bytes, zip_version):
    texts = [random.Random(seed).randbytes(20).hex() for seed in range(3_000)]
    layout = replace(SHEET, plain_zip_bytes=plain_zip_bytes, piece_bytes=2_000)
    files = export(layout, {"a": texts})
    assert collect_sorted(files.read(), "position", "first") == list(
        enumerate(texts, start=1)
    )
    with zipfile.ZipFile(*files.paths()) as archive:
        assert archive.testzip() is None
        assert archive.infolist()[-1].extract_version == zip_version
    df = create_literal_df(
        spark, [("a", text) for text in texts], "_file string, value string"
    )
    assert layout.pack(df).count() > 1
