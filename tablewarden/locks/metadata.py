"""Metadata locks and the sessions that hold or wait for them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tablewarden.functions.numbers import div
from tablewarden.operators.combine import join_lookup
from tablewarden.operators.ranking import with_rank
from tablewarden.plans.checkpoints import materialize
from tablewarden.plans.sizing import prefilter
from tablewarden.workload.events import STATEMENT_PREFIX, THREAD_KEY, has_event_prefix
from tablewarden.workload.sessions import CAPTURE_KEY, SESSION_KEY, as_of_capture

LOCKED_TABLE_KEYS = [*CAPTURE_KEY, "object_schema", "object_name"]

# Approximate number of waiters per salt bucket when joining a table's waiters to its holders.
_WAITERS_PER_CHUNK = 256


def join_lock_owners(locks: DataFrame, threads: DataFrame) -> DataFrame:
    """Join each lock to its owner's session and account, ranked by object and status. Unmatched locks are kept."""
    ranked_locks = with_rank(
        locks,
        CAPTURE_KEY,
        ["object_schema", "object_name", "lock_status"],
        "report_rank",
    )
    return (
        ranked_locks.withColumnRenamed("owner_thread_id", "thread_id")
        .join(threads, SESSION_KEY, "left")
        .select(
            *LOCKED_TABLE_KEYS,
            "lock_type",
            "lock_status",
            "processlist_id",
            "processlist_user",
            "report_rank",
        )
    )


def get_lock_threads(locks: DataFrame, status: str) -> DataFrame:
    """Return the distinct, non-null table and ``thread_id`` pairs for locks with the given status."""
    matching_locks = locks.filter(col("lock_status") == status).withColumnRenamed(
        "owner_thread_id", "thread_id"
    )
    return matching_locks.select(*LOCKED_TABLE_KEYS, "thread_id").dropna().distinct()


def count_lock_threads(locks: DataFrame, status: str, output_col: str) -> DataFrame:
    """Count the threads per table that have a lock with the given status, omitting tables with none."""
    return (
        get_lock_threads(locks, status)
        .groupBy(*LOCKED_TABLE_KEYS)
        .agg(count("*").alias(output_col))
    )


def find_blocking_holders(
    locks: DataFrame, threads: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the lock holders of tables that have ``waiters``, with their session columns and ``holder_digest``."""
    holders = join_lookup(
        get_lock_threads(locks, "GRANTED"),
        count_lock_threads(locks, "PENDING", "waiters"),
        LOCKED_TABLE_KEYS,
    )
    holders = materialize(holders.join(threads, SESSION_KEY, "left"))
    statements = prefilter(
        events.filter(has_event_prefix(STATEMENT_PREFIX)), holders, THREAD_KEY
    )
    latest_statements = as_of_capture(holders).greatest(
        statements, holder_digest=struct("event_id", "digest_text")
    )
    return latest_statements.withColumn(
        "holder_digest", col("holder_digest.digest_text")
    )


def join_waiters_to_holders(
    locks: DataFrame, threads: DataFrame, events: DataFrame
) -> DataFrame:
    """Pair each waiting thread with every other thread holding a lock on the table and that holder's latest digest.

    The many-to-many join is intentional, since the report lists every pair. Holders are enriched before the
    fan-out, and the join key is salted to spread tables with many waiters across several tasks.
    """
    max_salt = div(col("waiters"), _WAITERS_PER_CHUNK)
    waiters = (
        join_lookup(
            get_lock_threads(locks, "PENDING"),
            count_lock_threads(locks, "PENDING", "waiters"),
            LOCKED_TABLE_KEYS,
        )
        .withColumn("part", pmod(xxhash64("thread_id"), max_salt + 1))
        .withColumnRenamed("thread_id", "waiter_thread_id")
    )
    return (
        find_blocking_holders(locks, threads, events)
        .withColumn("part", explode(sequence(lit(0), max_salt)))
        .join(waiters.hint("merge"), [*LOCKED_TABLE_KEYS, "part"])
        .filter(col("waiter_thread_id") != col("thread_id"))
        .select(
            *LOCKED_TABLE_KEYS,
            "waiter_thread_id",
            col("thread_id").alias("holder_thread_id"),
            col("processlist_user").alias("holder_user"),
            "holder_digest",
        )
    )
