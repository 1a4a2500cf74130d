"""Workload reports over a directory of fleet tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablewarden.sources.tables import read_table, read_tables
from tablewarden.workload import digests, history, nesting, sessions, volume
from tablewarden.workload.classes import cluster_workloads
from tablewarden.workload.latency_model import predict_latencies

# Default release timestamp used to split events into "before" and "after" periods.
RELEASE_TIME = datetime(2026, 1, 1)


def incident_runbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five incident checks for every captured session: statement, wait, locks, history, baseline load."""
    return sessions.build_runbook(
        *read_tables(
            spark, data_dir, "thread_snapshots", "perf_events", "metadata_locks"
        )
    )


def running_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the current statement of every captured session, longest-running session first."""
    return sessions.get_current_statements(
        *read_tables(spark, data_dir, "thread_snapshots", "perf_events")
    )


def current_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the latest synchronisation or metadata-lock wait of every thread."""
    return history.get_latest_waits(_read_events(spark, data_dir))


def recent_thread_history(
    spark: SparkSession, data_dir: str, depth: int = 10
) -> DataFrame:
    """List the most recent statements and waits of every thread."""
    return history.get_thread_history(_read_events(spark, data_dir), depth)


def recent_server_history(
    spark: SparkSession, data_dir: str, depth: int = 1000
) -> DataFrame:
    """List each server's most recent statements across all its threads."""
    return history.get_server_history(_read_events(spark, data_dir), depth)


def digest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each server's statement digest summary from the raw event log."""
    return digests.summary(_read_events(spark, data_dir))


def top_digests(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Find each server's top statement digests by total execution time."""
    return digests.get_top_digests(digest_summary(spark, data_dir), top)


def digest_regression(
    spark: SparkSession, data_dir: str, release: datetime = RELEASE_TIME
) -> DataFrame:
    """Find the statement digests whose median latency has at least doubled since a release."""
    return digests.find_latency_regressions(_read_events(spark, data_dir), release)


def digest_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency of every statement digest across the fleet."""
    return digests.estimate_latency_percentiles(_read_events(spark, data_dir))


def distinct_statement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct SQL text and digest counts per server and day, with subtotals and a grand total."""
    return digests.estimate_distinct_counts(_read_events(spark, data_dir))


def frequent_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent SQL texts across the fleet, as candidates for caching or removal."""
    return digests.find_frequent_texts(_read_events(spark, data_dir))


def digest_time_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each statement digest's execution time by stage and wait."""
    return nesting.compute_time_breakdown(_read_events(spark, data_dir))


def event_nesting_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up nested procedure calls, stages and waits to their root event."""
    return nesting.rollup_to_roots(_read_events(spark, data_dir))


def collection_profile_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the event volume retained by each of the baseline, incident and rollback collection profiles."""
    return volume.compute_profile_volume(_read_events(spark, data_dir))


def account_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each server's daily statement load to database accounts."""
    return volume.compute_load_by_account(
        *read_tables(spark, data_dir, "perf_events", "thread_snapshots")
    )


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's hourly peak statement concurrency, which scrapes alone cannot capture."""
    return volume.compute_hourly_peak_concurrency(_read_events(spark, data_dir))


def statement_latency_model(
    spark: SparkSession, data_dir: str, train_before: datetime = RELEASE_TIME
) -> DataFrame:
    """Train a latency model on earlier statements and compare predicted with actual latency for later ones."""
    return predict_latencies(_read_events(spark, data_dir), train_before)


def digest_workload_clusters(
    spark: SparkSession, data_dir: str, classes: int = 5
) -> DataFrame:
    """Cluster statement digests into workload classes by frequency, latency and rows examined."""
    return cluster_workloads(_read_events(spark, data_dir), classes)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "perf_events")
