"""Read the source tables as DataFrames and validate their schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwork.operators.skew import hot_keys
from shelfwork.session import run_concurrently
from shelfwork.sources.schemas import ALL_SCHEMAS, SCHEMAS


class SourceError(ValueError):
    """Raised when source data is missing or violates its declared schema or constraints."""


@dataclass(frozen=True)
class Tables:
    """Access to a folder with one ``<table>.parquet`` file or folder per source table.

    ``tables["item_record"]`` reads a table with its declared schema. Files are listed only once,
    so every step of a job sees the same files. A table can be overridden by any DataFrame with
    the same columns, such as one read from a database or catalog.
    """

    spark: SparkSession
    data_dir: str
    swapped: Mapping[str, DataFrame] = field(default_factory=dict)
    _opened: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _hot: dict[tuple[str, str], list] = field(
        default_factory=dict, init=False, repr=False
    )

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.swapped:
            return self.swapped[name]
        path = self._path(name)
        if path not in self._opened:
            self._opened[path] = self.spark.read.schema(ALL_SCHEMAS[name].ddl).parquet(
                path
            )
        return self._opened[path]

    def with_tables(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables overridden by the given DataFrames."""
        if unknown_tables := sorted(overrides.keys() - ALL_SCHEMAS.keys()):
            raise SourceError(f"unknown tables: {', '.join(unknown_tables)}")
        return replace(self, swapped={**self.swapped, **overrides})

    def hot_keys(self, name: str, column: str) -> list:
        """Return the hot (skewed) keys of a table's column, cached for reuse across joins."""
        if (name, column) not in self._hot:
            self._hot[name, column] = hot_keys(self[name], column)
        return self._hot[name, column]

    def check(self, names: Iterable[str] = tuple(SCHEMAS)) -> None:
        """Raise ``SourceError`` listing every missing table, missing column and type mismatch.

        Without this check, reading with a declared schema would fill a missing column with nulls.
        """
        errors_per_table = run_concurrently(
            self.spark, *[partial(self._problems, name) for name in names]
        )
        if errors := [
            error for table_errors in errors_per_table for error in table_errors
        ]:
            raise SourceError("; ".join(errors))

    def _problems(self, name: str) -> list[str]:
        df = self.swapped.get(name)
        if df is None:
            try:
                df = self.spark.read.parquet(self._path(name))
            except AnalysisException:
                return [f"table {name} is missing from {self.data_dir}"]
        actual_types = dict(df.dtypes)
        errors = []
        for column in StructType.fromDDL(ALL_SCHEMAS[name].ddl):
            expected_type = column.dataType.simpleString()
            actual_type = actual_types.get(column.name)
            if actual_type is None:
                errors.append(f"column {name}.{column.name} is missing")
            elif actual_type != expected_type:
                errors.append(
                    f"column {name}.{column.name} is {actual_type}, not {expected_type}"
                )
        return errors

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"
