"""File export sink: one ordered output per key, written by executors and listed in a manifest."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfwork.operators.frames import create_literal_df, union_all
from shelfwork.session import run_concurrently, get_shuffle_partitions
from shelfwork.sinks.paths import StoragePath
from shelfwork.sinks.versions import Version, VersionedFolder

_MANIFEST = "manifest"
_STAGING = "_staging"

Reader = Callable[[SparkSession, Sequence[str]], DataFrame]


class FileLayout(ABC):
    """Base class for file formats. A file is a sequence of values, each ending in ``terminator``."""

    name: str
    extension: str
    terminator: str
    rows_per_file: int

    @abstractmethod
    def encode(self, line_number: Column) -> Column:
        """Return an expression that serializes the row at ``line_number`` of its file."""

    def pack(self, encoded_df: DataFrame) -> DataFrame:
        """Post-process the ``_file`` and ``value`` rows, given in file order. No-op by default."""
        return encoded_df

    @abstractmethod
    def empty_file(self) -> bytes:
        """Return the content of a file with no data rows."""

    @abstractmethod
    def read(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read the files, adding each row's ``_file`` name and 1-based ``_line`` number."""


@dataclass(frozen=True)
class FileSet(VersionedFolder):
    """A versioned set of related outputs, such as one report per location.

    An output is normally a single file. If it exceeds the layout's ``rows_per_file``, it becomes
    a folder of the same name with numbered part files, so no task ever writes more than one
    file's worth of rows for a key.
    """

    layout: FileLayout

    def write(
        self,
        df: DataFrame,
        key: Column,
        file_name_fn: Callable[[Column], Column],
        *,
        only_keys: Sequence[str] | None = None,
        totals: Sequence[Column] = (),
        beside: Mapping[str, DataFrame] | None = None,
        label: str = "",
    ) -> None:
        """Publish ``df``, whose ``position`` column numbers the rows of each ``key`` from 1.

        ``file_name_fn`` maps a key to its file name without the extension. If ``only_keys`` is
        given, it must include every key in ``df``, and exactly those outputs are overwritten,
        with empty files for keys that have no rows. Otherwise the whole set is overwritten.
        ``totals`` are additional aggregates for the manifest. ``beside`` holds sidecar tables,
        which must also contain ``key`` and are overwritten the same way in the same commit.
        """

        def union_unchanged_rows(
            new_df: DataFrame, name: str, key_col: Column
        ) -> DataFrame:
            if previous is None:
                return new_df
            is_replaced = key_col.isin(*only_keys).eqNullSafe(True)
            return union_all([new_df, previous.read(name).filter(~is_replaced)])

        row_index = F.col("position") - 1
        rows_per_file = F.lit(self.layout.rows_per_file)
        assigned_df = df.withColumns(
            {
                "_key": key,
                "_piece": F.call_function("div", row_index, rows_per_file) + 1,
                "_line": row_index % rows_per_file + 1,
            }
        )
        with self.publish(label) as version:
            previous = (
                self.latest() if only_keys is not None and self.exists() else None
            )
            beside = {
                name: union_unchanged_rows(table_df, name, key)
                for name, table_df in (beside or {}).items()
            }
            plan_df = self._plan_files(
                assigned_df, file_name_fn, only_keys, totals, version
            )
            _, files, *_ = run_concurrently(
                df.sparkSession,
                partial(self._stage, assigned_df, version),
                plan_df.collect,
                *[
                    partial(version.write, table_df, name)
                    for name, table_df in beside.items()
                ],
            )
            written_df = self._move_into_place(files, plan_df, version)
            manifest_df = union_unchanged_rows(written_df, _MANIFEST, F.col("key"))
            if previous:
                version.notes["parts"] |= previous.notes["parts"]
            version.notes["parts"] |= {repr(file.key): version.name for file in files}
            version.write(manifest_df.hint("rebalance"), _MANIFEST)

    def manifest(self) -> DataFrame:
        """Return the manifest, with one row per published file.

        Columns include ``key``, ``output``, ``path``, ``row_count`` and ``byte_count``.
        ``output`` is the file or folder that contains all of the key's rows.
        """
        root_prefix = F.lit(f"{self.root.uri}/")
        absolute_paths = {
            column: F.concat(root_prefix, column) for column in ("output", "path")
        }
        return self.latest().read(_MANIFEST).withColumns(absolute_paths)

    def paths(self) -> list[str]:
        """Return the paths of the published files."""
        return [file.path for file in self.manifest().select("path").collect()]

    def read(self, reader: Reader | None = None) -> DataFrame:
        """Read the published files, returning ``key``, ``position`` and the data columns.

        A custom ``reader`` may emit header rows. These appear once per key, at position 0.
        """
        files_df = self.manifest().select(
            F.col("file_name").alias("_file"), "key", "rows_before"
        )
        lines_df = (reader or self.layout.read)(self.root.spark, self.paths())
        line_number = F.col("_line")
        rows_before = F.col("rows_before")
        data_columns = lines_df.drop("_file", "_line").columns
        return (
            lines_df.join(files_df, "_file")
            .filter((line_number > 0) | (rows_before == 0))
            .select("key", (rows_before + line_number).alias("position"), *data_columns)
        )

    def _stage(self, assigned_df: DataFrame, version: Version) -> None:
        """Stage the files with Spark's built-in writer, which commits only one attempt per task."""
        staging_name = _build_staging_name("_key", "_piece").alias("_file")
        sorted_df = (
            assigned_df.select(
                staging_name, "_line", self.layout.encode(F.col("_line")).alias("value")
            )
            .repartition(get_shuffle_partitions(assigned_df.sparkSession), "_file")
            .sortWithinPartitions("_file", "_line")
            .drop("_line")
        )
        writer = self.layout.pack(sorted_df).write.option("maxRecordsPerFile", 0)
        writer.partitionBy("_file").text(
            (version.folder / _STAGING).uri,
            compression="none",
            lineSep=self.layout.terminator,
        )

    def _plan_files(
        self,
        assigned_df: DataFrame,
        file_name_fn: Callable[[Column], Column],
        only_keys: Sequence[str] | None,
        totals: Sequence[Column],
        version: Version,
    ) -> DataFrame:
        """Return one row per file to publish, with paths relative to the root."""
        files_df = assigned_df.groupBy(
            F.col("_key").alias("key"), F.col("_piece").alias("piece")
        ).agg(F.count("*").alias("row_count"), *totals)
        if only_keys is not None:
            keys_df = create_literal_df(
                assigned_df.sparkSession, zip(set(only_keys)), "key string"
            )
            files_df = keys_df.join(files_df, "key", "left").fillna(
                {"piece": 1, "row_count": 0}
            )
        base_name = file_name_fn(F.col("key"))
        extension = self.layout.extension
        output_name = F.concat(base_name, F.lit(extension))
        part_name = F.format_string(f"%s_%05d{extension}", base_name, "piece")
        part_name_if_split = F.when(
            F.count("*").over(Window.partitionBy("key")) > 1, part_name
        )
        version_folder = F.lit(f"version={version.name}")
        return files_df.withColumns(
            {
                "staged": _build_staging_name("key", "piece"),
                "rows_before": (F.col("piece") - 1) * self.layout.rows_per_file,
                "file_name": F.coalesce(part_name_if_split, output_name),
                "output": F.concat_ws("/", version_folder, output_name),
                "path": F.concat_ws(
                    "/", version_folder, output_name, part_name_if_split
                ),
            }
        )

    def _move_into_place(
        self, files: list[Row], plan_df: DataFrame, version: Version
    ) -> DataFrame:
        """Move staged files to their final paths and return ``files`` with ``byte_count`` added."""

        def finalize_file(file: Row) -> tuple:
            target = self.root / file.path
            if file.row_count:
                _get_single_file(
                    version.folder / _STAGING / f"_file={file.staged}"
                ).move_to(target)
            else:
                target.write_bytes(self.layout.empty_file())
            return (*file, target.size())

        spark = plan_df.sparkSession
        files_with_size = run_concurrently(
            spark, *[partial(finalize_file, file) for file in files]
        )
        schema = StructType([*plan_df.schema, StructField("byte_count", LongType())])
        return create_literal_df(spark, files_with_size, schema).drop("staged")


def _build_staging_name(key: str, part_column: str) -> Column:
    return F.concat_ws("_", F.sha2(key, 256), part_column)


def _get_single_file(folder: StoragePath) -> StoragePath:
    (name,) = folder.names()
    return folder / name


def with_file_lines(scan_df: DataFrame) -> DataFrame:
    """Add the ``_file`` name and ``_line`` number to a file scan. Files must be of bounded size."""
    file_window = Window.partitionBy("_file").orderBy("_block", "_row")
    return (
        scan_df.withColumns(
            {
                "_file": F.col("_metadata.file_name"),
                "_block": F.col("_metadata.file_block_start"),
                "_row": F.monotonically_increasing_id(),
            }
        )
        .withColumn("_line", F.row_number().over(file_window))
        .drop("_block", "_row")
    )
