"""Analyze the transaction wait-for graph at each scrape. Waits from different scrapes are never combined."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tablewarden.metrics.scrapes import SCRAPE_KEYS
from tablewarden.operators.asof import AsOfLookup
from tablewarden.operators.combine import join_lookup, union_all
from tablewarden.operators.graphs import find_cycle_members, compute_sink_reachability
from tablewarden.operators.ranking import greatest_per_key
from tablewarden.plans.checkpoints import materialize
from tablewarden.plans.sizing import prefilter
from tablewarden.workload.events import (
    STATEMENT_PREFIX,
    THREAD_KEY,
    has_event_prefix,
    sql_preview,
)


def find_root_blockers(lock_waits: DataFrame) -> DataFrame:
    """Find transactions that block others but are not blocked themselves, with waiter counts and maximum chain depth."""
    root_blockers = compute_sink_reachability(
        _build_wait_for_edges(lock_waits), SCRAPE_KEYS
    )
    return root_blockers.toDF(
        *SCRAPE_KEYS, "root_trx_id", "direct_waiters", "total_waiters", "max_depth"
    )


def find_root_blocker_sessions(
    lock_waits: DataFrame,
    transactions: DataFrame,
    threads: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Enrich each root blocker with its thread, latest known session and last statement started as of the scrape.

    Unmatched fields are null.
    """
    root_keys = [*SCRAPE_KEYS, "root_trx_id"]
    detail_columns = ["thread_id", "trx_started", "rows_locked"]
    open_transactions = transactions.select(
        *SCRAPE_KEYS, col("trx_id").alias("root_trx_id"), *detail_columns
    ).distinct()
    roots = materialize(
        find_root_blockers(lock_waits)
        .select(*root_keys, "total_waiters")
        .join(open_transactions, root_keys, "left")
    )
    roots_with_thread = roots.dropna(subset="thread_id")

    sessions = threads.select(
        *THREAD_KEY,
        "snapshot_ts",
        "processlist_id",
        col("processlist_user").alias("account")
    )
    latest_sessions = greatest_per_key(
        sessions.dropna(subset="account"), THREAD_KEY, ["snapshot_ts"]
    ).drop("snapshot_ts")
    statement = struct(
        col("event_id").alias("statement_id"), "digest_text", sql_preview()
    )
    enriched_roots = (
        AsOfLookup(
            roots_with_thread,
            THREAD_KEY,
            probe_time="scrape_ts",
            event_time="started_at",
        )
        .greatest(
            prefilter(
                events.filter(has_event_prefix(STATEMENT_PREFIX)),
                roots_with_thread,
                THREAD_KEY,
            ),
            statement=statement,
        )
        .transform(join_lookup, latest_sessions, THREAD_KEY, "left")
        .select(*roots.columns, "processlist_id", "account", "statement.*")
    )
    return union_all([enriched_roots, roots.filter(col("thread_id").isNull())])


def find_deadlocks(lock_waits: DataFrame) -> DataFrame:
    """Find transactions in wait-for cycles, identifying each group by its smallest transaction id."""
    return find_cycle_members(_build_wait_for_edges(lock_waits), SCRAPE_KEYS).toDF(
        *SCRAPE_KEYS, "trx_id", "group_id", "group_size"
    )


def _build_wait_for_edges(lock_waits: DataFrame) -> DataFrame:
    return lock_waits.withColumnsRenamed(
        {"requesting_trx_id": "source", "blocking_trx_id": "target"}
    )
