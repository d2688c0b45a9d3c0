"""Helpers for reading streaming sources and running queries with the ``availableNow`` trigger.

Each streaming job accepts streaming DataFrames from any source, processes the available data and
stops. Its checkpoint is stored next to its output, so the next run resumes where it left off.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfwork.run import Run
from shelfwork.session import session_settings
from shelfwork.sinks.paths import StoragePath
from shelfwork.sources.schemas import SCHEMAS

# The default state store keeps all state on the heap, which a stream with no watermark can exhaust.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession,
    table: str,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from a folder, using the source table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table].ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder, recursiveFileLookup=True)


def get_stream_output_path(run: Run, job_name: str, output_name: str) -> StoragePath:
    """Return the path of a streaming job's named output."""
    return run.output("streams", job_name, output_name)


def run_available_now(
    run: Run,
    job_name: str,
    writer: DataStreamWriter,
    state_partitions: int | None = None,
) -> None:
    """Run a streaming query until it has processed all available data.

    Spark pins a query's state configuration from the session settings on its first start. While
    the query starts, ``state_partitions`` overrides the shuffle partition count, and the state
    store defaults to RocksDB unless the session configures another provider.
    """
    settings = {
        key: run.spark.conf.get(key, value)
        for key, value in _ROCKSDB_STATE_STORE_CONF.items()
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    checkpoint_location = get_stream_output_path(run, job_name, "progress").uri
    with session_settings(run.spark, settings):
        query = (
            writer.option("checkpointLocation", checkpoint_location)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def foreach_batch_writer(
    stream_df: DataFrame, on_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Return a writer that calls ``on_batch`` with each micro-batch and its label.

    Delivery is at-least-once: the last batch may be reprocessed after a restart.
    """
    return stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: on_batch(batch_df, f"batch-{batch_id}")
    )
