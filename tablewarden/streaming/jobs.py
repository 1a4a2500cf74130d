"""Streaming jobs over a directory of tables that continuously receive new files.

Each call processes the files that are new since the last call with the same ``output``, and returns the
stored result. To run a stream continuously instead, call ``start`` on its job class.
"""

from pyspark.sql import DataFrame, SparkSession

from tablewarden.extract.control import get_watermark
from tablewarden.metrics.scrapes import LOCK_WAIT_THRESHOLD
from tablewarden.plans.checkpoints import new_work_folder
from tablewarden.sources.tables import FILES_PER_BATCH, read_table, stream_table
from tablewarden.streaming.base import StreamJob
from tablewarden.streaming.events import (
    DigestSummary,
    ProfileArchive,
    ThreadState,
    describe_archive,
)
from tablewarden.streaming.extract import IncrementalExtract
from tablewarden.streaming.lock_waits import LockWaitAlarm, LockWaitGauge
from tablewarden.streaming.statement_waits import StatementLockWaits

CONTRACT_ITEMS_SCHEMA = """
    id bigint, contract_id bigint, product_id bigint, quantity int, unit_price decimal(14,2),
    discount_rate double, is_trial boolean, starts_on date, ends_on string, memo string,
    created_at timestamp_ntz, updated_at timestamp_ntz
"""


def stream_incremental_extract(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally export new contract items, committing progress only after each write."""
    table = "contract_items"
    watermark = get_watermark(read_table(spark, data_dir, "extract_control"), table)
    job = IncrementalExtract(
        spark, _path(spark, output), table, CONTRACT_ITEMS_SCHEMA, "id", watermark
    )
    return job.catch_up(
        stream_table(spark, data_dir, table, CONTRACT_ITEMS_SCHEMA, files_per_batch)
    )


def stream_lock_wait_gauge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the lock-wait gauge from incoming scrapes, in ten-minute windows including zero counts."""
    job = LockWaitGauge(spark, _path(spark, output))
    return _catch_up(job, data_dir, files_per_batch, "lock_waits", "global_status")


def stream_lock_wait_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    threshold: int = LOCK_WAIT_THRESHOLD,
) -> DataFrame:
    """Record one row each time a server's lock-wait alert fires or clears."""
    job = LockWaitAlarm(spark, _path(spark, output), threshold)
    return _catch_up(job, data_dir, files_per_batch, "lock_waits", "global_status")


def stream_digest_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the statement digest summary from the event stream."""
    return _catch_up(
        DigestSummary(spark, _path(spark, output)),
        data_dir,
        files_per_batch,
        "perf_events",
    )


def stream_thread_state(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a table of each thread's current statement from the event stream."""
    return _catch_up(
        ThreadState(spark, _path(spark, output)),
        data_dir,
        files_per_batch,
        "perf_events",
    )


def stream_profile_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    profile: str = "baseline",
) -> DataFrame:
    """Archive a collection profile's events, deduplicated and partitioned by day, and summarise the archive."""
    job = ProfileArchive(spark, _path(spark, output), profile)
    return describe_archive(_catch_up(job, data_dir, files_per_batch, "perf_events"))


def stream_statement_lock_waits(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Match each long lock wait in the event stream to the statement it blocked."""
    return _catch_up(
        StatementLockWaits(spark, _path(spark, output)),
        data_dir,
        files_per_batch,
        "perf_events",
    )


def _path(spark: SparkSession, output: str | None) -> str:
    return output or new_work_folder(spark, "stream")


def _catch_up(
    job: StreamJob, data_dir: str, files_per_batch: int, *tables: str
) -> DataFrame:
    streams = (
        stream_table(job.spark, data_dir, table, files_per_batch=files_per_batch)
        for table in tables
    )
    return job.catch_up(*streams)
