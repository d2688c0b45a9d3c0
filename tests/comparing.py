"""Test helpers for inspecting results and query plans, and comparing DataFrames to reference SQL."""

from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwork.sources.schemas import ALL_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each source table registered as a view."""
    with duckdb.connect() as connection:
        for table in ALL_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str) -> None:
    """Assert equal column names, types and rows, counting duplicates and ignoring row order."""
    actual = frame.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = Counter(to_tuples(actual))
    expected_rows = Counter(to_tuples(expected))
    missing = expected_rows - actual_rows
    unexpected = actual_rows - expected_rows
    assert not missing and not unexpected, (
        f"{missing.total()} rows missing, such as {list(missing)[:3]}; "
        f"{unexpected.total()} unexpected, such as {list(unexpected)[:3]}"
    )


def to_tuples(table: pa.Table) -> list[tuple]:
    """Return the rows in order, with naive UTC timestamps and floats rounded to ten decimals."""
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return list(zip(*columns, strict=True))


def collect_sorted(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) of a small DataFrame as sorted tuples, nulls last."""
    rows = to_tuples((frame.select(*columns) if columns else frame).toArrow())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def plan_of(frame: DataFrame) -> str:
    """Return the formatted physical plan, including the details of each scan."""
    with redirect_stdout(StringIO()) as output:
        frame.explain("formatted")
    return output.getvalue()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return (value - value.utcoffset()).replace(tzinfo=None)
    return round(value, 10) if isinstance(value, float) else value
