"""The run context passed to every job: source tables, run time and output location."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from shelfwork.clock import Clock
from shelfwork.session import new_scratch_folder
from shelfwork.sinks.paths import StoragePath
from shelfwork.sinks.versions import VersionedFolder
from shelfwork.sources.tables import Tables


@dataclass(frozen=True)
class Run:
    """Run context holding the source tables, the clock and the root output directory.

    Rerunning a job overwrites its outputs, unless ``resumes`` is set to resume an earlier attempt.
    """

    tables: Tables
    clock: Clock
    out_dir: str
    resumes: bool = field(default=False, kw_only=True)

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        data_dir: str,
        clock: Clock,
        out_dir: str | None = None,
    ) -> Run:
        """Create a run over ``data_dir``. ``out_dir`` defaults to a new path on shared storage."""
        return cls(Tables(spark, data_dir), clock, out_dir or new_scratch_folder(spark))

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the source tables."""
        return self.tables.spark

    def output(self, *path_parts: str) -> StoragePath:
        """Return the path of an output directory under ``out_dir``."""
        return StoragePath(
            self.spark, "/".join([self.out_dir.rstrip("/"), *path_parts])
        )

    def dated_output(self, job: str, name: str) -> StoragePath:
        """Return the path of a job's output directory for the run date."""
        return self.output(job, self.clock.run_date.isoformat(), name)

    def can_reuse(self, output: VersionedFolder, keys: Iterable[str] = ()) -> bool:
        """Return whether the resumed attempt has published ``output`` with files for ``keys``."""
        return self.resumes and output.is_current(self.clock.run_id, map(repr, keys))

    def at(self, clock: Clock) -> Run:
        """Return a copy of this run with a different clock."""
        return replace(self, clock=clock)

    def reading(self, **table_overrides: DataFrame) -> Run:
        """Return a copy of this run with some source tables overridden, e.g. by a micro-batch."""
        return replace(self, tables=self.tables.with_tables(**table_overrides))
