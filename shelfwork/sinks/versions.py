"""Atomic publishing of versioned outputs.

Every write goes to a new ``version=...`` folder, which readers ignore until its commit marker
appears in ``_published``. A job that fails midway therefore leaves no visible changes, and
replacing an output never requires deleting or overwriting files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfwork.session import run_concurrently
from shelfwork.sinks.paths import StoragePath

_COMMIT_MARKER_DIR = "_published"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job publishes to the same output during an exclusive write."""


@dataclass(frozen=True)
class Version:
    """A single write, which either replaces all earlier versions or appends to them."""

    root: StoragePath
    name: str
    replaces: bool
    label: str

    @classmethod
    def from_marker(cls, root: StoragePath, marker_name: str) -> Version:
        """Parse a version from the file name of its commit marker."""
        name, mode, label = marker_name.removesuffix(".json").split(".", 2)
        return cls(root, name, mode == "replace", unquote(label))

    @property
    def number(self) -> int:
        """The version's sequence number."""
        return int(self.name.partition("-")[0])

    @property
    def folder(self) -> StoragePath:
        """The folder that contains the version's data files."""
        return self.root / f"version={self.name}"

    @property
    def marker(self) -> StoragePath:
        """The path of the commit marker that makes the version visible to readers."""
        mode = "replace" if self.replaces else "append"
        return (
            self.root
            / _COMMIT_MARKER_DIR
            / f"{self.name}.{mode}.{quote(self.label, safe='')}.json"
        )

    @cached_property
    def notes(self) -> dict:
        """The metadata stored in the commit marker.

        ``tables`` records each table's schema and partitioning, so that even empty tables can be
        read. For outputs that are overwritten by partition, ``parts`` maps each partition to the
        version that contains it.
        """
        marker = self.marker
        return json.loads(marker.read_bytes()) if marker.exists() else _empty_metadata()

    def write(
        self, df: DataFrame, table: str = "", partition_by: Sequence[str] = ()
    ) -> None:
        """Write ``df`` to this version as Parquet, in the subfolder ``table`` if given."""
        table_metadata = {
            "schema": df.schema.jsonValue(),
            "partition_by": list(partition_by),
        }
        self.notes["tables"][table] = table_metadata
        df.write.partitionBy(*partition_by).parquet((self.folder / table).uri)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write several named tables concurrently."""
        writes = [partial(self.write, df, name) for name, df in tables.items()]
        run_concurrently(self.root.spark, *writes)

    def read(self, table: str = "") -> DataFrame:
        """Read a table written to this version."""
        return self.read_folders([self.folder / table], table)

    def read_folders(
        self, folders: Sequence[StoragePath], table: str = ""
    ) -> DataFrame:
        """Read folders from this or earlier versions in one scan, using this version's schema."""
        table_metadata = self.notes["tables"][table]
        schema = StructType.fromJson(table_metadata["schema"])
        reader = self.root.spark.read.schema(schema)
        if table_metadata["partition_by"] and not table:
            reader = reader.option("basePath", self.root.uri)
        return reader.parquet(*[folder.uri for folder in folders]).select(*schema.names)


@dataclass(frozen=True)
class VersionedFolder:
    """An output stored as a sequence of versions."""

    root: StoragePath

    def versions(self, label: str | None = None) -> list[Version]:
        """List the published versions, oldest first, optionally filtered by ``label``."""
        marker_names = (self.root / _COMMIT_MARKER_DIR).names()
        versions = [
            Version.from_marker(self.root, marker_name) for marker_name in marker_names
        ]
        return [version for version in versions if label in (None, version.label)]

    def exists(self) -> bool:
        """Whether anything has been published."""
        return bool(self.versions())

    def is_current(self, label: str, partitions: Iterable[str] = ()) -> bool:
        """Return whether ``label`` was published and all ``partitions`` were last written under it."""
        versions = self.versions()
        matching_names = {
            version.name for version in versions if version.label == label
        }
        version_by_partition = versions[-1].notes["parts"] if matching_names else {}
        return bool(matching_names) and all(
            version_by_partition.get(partition) in matching_names
            for partition in partitions
        )

    def latest(self) -> Version:
        """Return the latest published version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self.root.uri}")
        return versions[-1]

    def latest_notes(self) -> dict:
        """Return the latest version's metadata, or empty metadata if nothing is published."""
        versions = self.versions()
        return versions[-1].notes if versions else _empty_metadata()

    def live(self) -> list[Version]:
        """List the latest overwrite and all subsequent appends."""
        versions = self.versions()
        start = max(
            (index for index, version in enumerate(versions) if version.replaces),
            default=0,
        )
        return versions[start:]

    def superseded(self) -> list[Version]:
        """List the published versions that the current output no longer references."""
        live_versions = self.live()
        referenced_names = {version.name for version in live_versions}
        if live_versions:
            referenced_names.update(live_versions[-1].notes["parts"].values())
        return [
            version
            for version in self.versions()
            if version.name not in referenced_names
        ]

    @contextmanager
    def publish(
        self, label: str = "", *, replaces: bool = True, exclusive: bool = True
    ) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error.

        An ``exclusive`` write raises ``ConcurrentWriteError`` if another version was published
        while it was in progress. This optimistic check catches overlapping runs of a job, but it
        is not a lock. A read-modify-write must read inside the block, or it could lose an update
        committed just before.
        """
        prior_versions = self.versions()
        number = prior_versions[-1].number + 1 if prior_versions else 1
        version = Version(
            self.root, f"{number:08d}-{uuid.uuid4().hex[:12]}", replaces, label
        )
        # Initialize the cached property now so that all writer threads share the same dict.
        metadata = version.notes
        yield version
        staged_marker = version.folder / "_marker.json"
        staged_marker.write_bytes(json.dumps(metadata).encode())
        if exclusive and self.versions() != prior_versions:
            raise ConcurrentWriteError(
                f"{self.root.uri} changed while it was being written"
            )
        staged_marker.move_to(version.marker)


def find_superseded_folders(folder: StoragePath) -> Iterator[StoragePath]:
    """Recursively yield the superseded version folders under ``folder``. They can be deleted."""
    names = folder.names()
    if _COMMIT_MARKER_DIR in names:
        folders = (version.folder for version in VersionedFolder(folder).superseded())
        yield from filter(StoragePath.exists, folders)
    else:
        for child in filter(StoragePath.is_folder, (folder / name for name in names)):
            yield from find_superseded_folders(child)


def _empty_metadata() -> dict:
    return {"tables": {}, "parts": {}}
