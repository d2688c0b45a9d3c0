"""Versioned Parquet tables that support overwrite, append and upsert."""

from __future__ import annotations

from collections.abc import Container, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.clock import DayWindow
from shelfwork.operators.frames import join_null_safe
from shelfwork.session import get_shuffle_partitions
from shelfwork.sinks.versions import Version, VersionedFolder

_BUCKET = "bucket"


@dataclass(frozen=True)
class Table(VersionedFolder):
    """A Parquet table with atomic writes."""

    partition_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read the latest overwrite and all subsequent appends."""
        live_versions = self.live() or [self.latest()]
        return live_versions[-1].read_folders(
            [version.folder for version in live_versions]
        )

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        with self.publish(label) as version:
            self._write(version, df)
        return version.read()

    def append(
        self, df: DataFrame, label: str = "", *, exclusive: bool = False
    ) -> DataFrame:
        """Append ``df`` and return its rows as stored. Concurrent appends are allowed by default."""
        with self.publish(label, replaces=False, exclusive=exclusive) as version:
            self._write(version, df)
        return version.read()

    def append_once(self, df: DataFrame, label: str) -> DataFrame:
        """Append ``df`` with ``label`` as an idempotency key. Return the rows stored under it."""
        if existing_versions := self.versions(label):
            return existing_versions[-1].read()
        return self.append(df, label, exclusive=True)

    def append_missing(
        self,
        df: DataFrame,
        keys: Sequence[str],
        label: str = "",
        among: Column | None = None,
    ) -> DataFrame:
        """Append and return the rows whose keys are not yet in the table.

        ``among`` is an optional filter that limits which existing rows are checked.
        """
        with self.publish(label, replaces=False) as version:
            if self.exists():
                existing_df = (
                    self.read() if among is None else self.read().filter(among)
                )
                df = join_null_safe(df, existing_df.select(*keys), keys, "left_anti")
            self._write(version, df)
        return version.read()

    def upsert(self, df: DataFrame, keys: Sequence[str], label: str = "") -> DataFrame:
        """Insert ``df``, replacing existing rows with the same keys, and return the full table."""
        with self.publish(label) as version:
            if self.exists():
                unchanged_df = join_null_safe(
                    self.read(), df.select(*keys), keys, "left_anti"
                )
                df = df.unionByName(unchanged_df)
            self._write(version, df)
        return version.read()

    def _write(self, version: Version, df: DataFrame) -> None:
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        version.write(df, partition_by=self.partition_by)


@dataclass(frozen=True)
class DayPartitionedTable(VersionedFolder):
    """A history table partitioned by day, whose partitions can be overwritten independently.

    Each day is written by one task, unless ``large_days`` is set to split days by size.
    """

    day_column: str
    large_days: bool = False

    def read(self, days: Container[date] | None = None) -> DataFrame:
        """Read all partitions, or only those in ``days``."""
        latest = self.latest()
        return latest.read_folders(
            [
                self.root / f"version={version_name}" / f"{self.day_column}={day}"
                for day, version_name in latest.notes["parts"].items()
                if days is None or date.fromisoformat(day) in days
            ]
        )

    def replace_days(
        self, df: DataFrame, days: DayWindow | None = None, label: str = ""
    ) -> None:
        """Overwrite the day partitions present in ``df`` and clear any others within ``days``."""
        if self.large_days:
            df = df.hint("rebalance", self.day_column)
        else:
            df = df.repartition(
                get_shuffle_partitions(self.root.spark), self.day_column
            )
        with self.publish(label) as version:
            retained_partitions = {
                day: version_name
                for day, version_name in self.latest_notes()["parts"].items()
                if days is None or date.fromisoformat(day) not in days
            }
            _write_partitions(version, df, self.day_column, retained_partitions)


@dataclass(frozen=True)
class BucketedTable(VersionedFolder):
    """A hash-bucketed table in which an update reads and rewrites only the affected buckets.

    Rows are hashed by ``key`` into ``buckets`` buckets, separately for each value of the
    ``within`` columns. The bucket count is fixed by the first write and defaults to the number
    of shuffle partitions.
    """

    key: Sequence[str]
    buckets: int | None = None
    within: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read all buckets."""
        latest = self.latest()
        return self._read(latest, latest.notes["parts"])

    def near(self, df: DataFrame) -> DataFrame:
        """Read all stored rows in the buckets that the rows of ``df`` hash to."""
        latest = self.latest()
        affected_buckets = (
            df.select(self._bucket(latest.notes["buckets"])).distinct().collect()
        )
        return self._read(latest, (bucket for (bucket,) in affected_buckets))

    def with_neighbours(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with any stored rows in the same buckets."""
        return df.unionByName(self.near(df)) if self.exists() else df

    def replace_buckets(self, df: DataFrame, label: str = "") -> None:
        """Overwrite each bucket that has rows in ``df``, leaving the others unchanged."""
        num_partitions = get_shuffle_partitions(self.root.spark)
        with self.publish(label) as version:
            previous_metadata = self.latest_notes()
            num_buckets = version.notes["buckets"] = self._bucket_count(
                previous_metadata
            )
            bucketed_df = df.withColumn(_BUCKET, self._bucket(num_buckets)).repartition(
                num_partitions, _BUCKET
            )
            _write_partitions(version, bucketed_df, _BUCKET, previous_metadata["parts"])

    def bucket_count(self) -> int:
        """Return the table's bucket count, or the count that its first write will use."""
        return self._bucket_count(self.latest_notes())

    def _bucket_count(self, metadata: Mapping) -> int:
        return (
            metadata.get("buckets")
            or self.buckets
            or get_shuffle_partitions(self.root.spark)
        )

    def _bucket(self, num_buckets: int) -> Column:
        return F.concat_ws(
            "_", *self.within, F.pmod(F.xxhash64(*self.key), num_buckets)
        )

    def _read(self, latest: Version, buckets: Iterable[str]) -> DataFrame:
        version_by_bucket = latest.notes["parts"]
        folders = [
            self.root / f"version={version_by_bucket[bucket]}" / f"{_BUCKET}={bucket}"
            for bucket in buckets
            if bucket in version_by_bucket
        ]
        return latest.read_folders(folders).drop(_BUCKET)


def _write_partitions(
    version: Version, df: DataFrame, column: str, retained_partitions: Mapping[str, str]
) -> None:
    """Write ``df`` partitioned by ``column``, carrying over retained partitions not in ``df``."""
    version.write(df, partition_by=[column])
    prefix = f"{column}="
    written_folders = [
        name for name in version.folder.names() if name.startswith(prefix)
    ]
    version.notes["parts"] = {
        **retained_partitions,
        **{name[len(prefix) :]: version.name for name in written_folders},
    }
