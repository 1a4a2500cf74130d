"""Shared streaming infrastructure: per-job output folders, checkpointing and idempotent batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablewarden.session import is_local, temporary_settings
from tablewarden.sources.daily_table import DailyTable
from tablewarden.sources.files import Folder
from tablewarden.sources.keyed_table import KeyedTable

_STATE_STORE = "spark.sql.streaming.stateStore"
_DEFAULT_STREAM_SETTINGS = {
    # Keep state off-heap in RocksDB and checkpoint only its changelog.
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output under ``path`` and resumes from there on restart."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer, leaving the trigger and checkpoint location unset."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored output. Safe to read while the stream is running."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with temporary_settings(self.spark, _get_stream_settings(self.spark)):
            writer = self.writer(*streams).option(
                "checkpointLocation", self.folder / "_checkpoint"
            )
            return writer.trigger(**trigger).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()


def build_upsert_writer(
    changes: DataFrame, table: KeyedTable | DailyTable
) -> DataStreamWriter:
    return build_batch_writer(changes, table.upsert, table)


def build_batch_writer(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table: KeyedTable | DailyTable,
) -> DataStreamWriter:
    """Pass each micro-batch to ``process_batch``, which must tag writes with the batch id to make replays idempotent.

    Only the last batch committed to ``table`` can be replayed. An older id means a lost checkpoint and raises an error.
    """

    def validate_and_process(batch: DataFrame, batch_id: int) -> None:
        if batch_id < (last_batch_id := table.next_commit() - 1):
            raise RuntimeError(
                f"{table.folder.path} is at batch {last_batch_id}, but the stream's checkpoint at batch {batch_id}"
            )
        process_batch(batch, batch_id)

    return df.writeStream.foreachBatch(validate_and_process)


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the settings to apply on top of the session configuration when starting a stream."""
    settings = {
        name: value
        for name, value in _DEFAULT_STREAM_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    if is_local(spark):
        # Each partition opens its own state stores, so in local mode more than one per core only adds overhead.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings
