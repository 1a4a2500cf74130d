"""Lock analysis jobs over a directory of fleet tables."""

from pyspark.sql import DataFrame, SparkSession

from tablewarden.locks import causes, chains, contention, metadata
from tablewarden.metrics.scrapes import LOCK_WAIT_THRESHOLD
from tablewarden.sources.tables import read_table, read_tables


def metadata_lock_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every metadata lock with the session and account that owns it."""
    return metadata.join_lock_owners(
        *read_tables(spark, data_dir, "metadata_locks", "thread_snapshots")
    )


def metadata_lock_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each session waiting for a metadata lock with the lock holders and their latest statements."""
    return metadata.join_waiters_to_holders(
        *read_tables(
            spark, data_dir, "metadata_locks", "thread_snapshots", "perf_events"
        )
    )


def lock_root_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root blockers of lock-wait chains and count the transactions each one blocks."""
    return chains.find_root_blockers(read_table(spark, data_dir, "lock_waits"))


def root_blocker_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the session, account and latest statement of each root blocker in a lock-wait chain."""
    tables = read_tables(
        spark,
        data_dir,
        "lock_waits",
        "open_transactions",
        "thread_snapshots",
        "perf_events",
    )
    return chains.find_root_blocker_sessions(*tables)


def deadlock_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of deadlocked transactions at each scrape."""
    return chains.find_deadlocks(read_table(spark, data_dir, "lock_waits"))


def contended_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List contended tables with their row-lock waits, pending metadata locks, wait time and size."""
    tables = read_tables(
        spark, data_dir, "lock_waits", "metadata_locks", "perf_events", "table_catalog"
    )
    return contention.table_contention(*tables)


def surge_top_digests(
    spark: SparkSession,
    data_dir: str,
    threshold: int = LOCK_WAIT_THRESHOLD,
    top: int = 3,
) -> DataFrame:
    """List the statement digests with the highest total execution time just before each lock-wait surge."""
    lock_waits, events = read_tables(spark, data_dir, "lock_waits", "perf_events")
    return contention.digests_before_surges(lock_waits, events, threshold, top=top)


def incident_cause_ranking(
    spark: SparkSession,
    data_dir: str,
    threshold: int = LOCK_WAIT_THRESHOLD,
    top: int = 10,
) -> DataFrame:
    """Rank the likely causes of each lock incident from lock chains, sessions, waits, statements and baseline load."""
    table_names = (
        "lock_waits",
        "global_status",
        "metadata_locks",
        "thread_snapshots",
        "perf_events",
    )
    return causes.rank_causes(
        causes.Telemetry(*read_tables(spark, data_dir, *table_names)),
        threshold,
        top=top,
    )
