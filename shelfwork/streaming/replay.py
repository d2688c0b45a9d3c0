"""Replay stored tables through a streaming job to bootstrap its state or test restart recovery."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.run import Run
from shelfwork.session import new_scratch_folder, get_shuffle_partitions
from shelfwork.sinks.paths import StoragePath
from shelfwork.streaming.feeds import read_feed

NUM_REPLAY_BATCHES = 3


class ReplayFeed:
    """A streaming source that replays all rows of a table, unchanged, in out-of-order batches."""

    def __init__(self, run: Run, table: str) -> None:
        scratch_dir = StoragePath(run.spark, new_scratch_folder(run.spark))
        self.folder = scratch_dir / "arrived"
        self._table = table
        self._waiting = _write_replay_batches(
            run.tables[table], scratch_dir / "waiting"
        )
        self._files_each = max(len(batch_dir.names()) for batch_dir in self._waiting)

    @property
    def state_partitions(self) -> int:
        """The larger of default parallelism and estimated file count, capped at shuffle partitions."""
        spark = self.folder.spark
        target_partitions = max(
            spark.sparkContext.defaultParallelism, self._files_each * NUM_REPLAY_BATCHES
        )
        return min(target_partitions, get_shuffle_partitions(spark))

    @property
    def buckets_per_day(self) -> int:
        """The number of buckets per date partition for a history table built from this feed."""
        return self._files_each

    def deliver(self, num_batches: int) -> DataFrame:
        """Deliver up to ``num_batches`` more batches and return the stream (about one per trigger)."""
        for _ in range(min(num_batches, len(self._waiting))):
            self._waiting.pop().move_to(
                self.folder / f"instalment-{len(self._waiting)}"
            )
        return read_feed(
            self.folder.spark, self._table, self.folder.uri, self._files_each
        )


def replay_with_restart(job: Callable[..., object], *feeds: ReplayFeed) -> None:
    """Run ``job(*streams)`` on all but the last batch, then restart it to process the last one."""
    for num_batches in (NUM_REPLAY_BATCHES - 1, 1):
        job(*[feed.deliver(num_batches) for feed in feeds])


def _write_replay_batches(df: DataFrame, folder: StoragePath) -> list[StoragePath]:
    """Hash-partition rows into one subfolder per batch. An empty table yields one empty batch."""
    batch_index = F.pmod(F.hash(*df.columns), NUM_REPLAY_BATCHES)
    df.withColumn("part", batch_index).write.partitionBy("part").parquet(folder.uri)
    if batch_dirs := [
        folder / name for name in folder.names() if name.startswith("part=")
    ]:
        return batch_dirs
    df.write.parquet((folder / "empty").uri)
    return [folder / "empty"]
