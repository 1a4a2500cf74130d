"""Report each session's activity as of its snapshot time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, struct, when

from tablewarden.operators.asof import AsOfLookup, TopN
from tablewarden.operators.combine import join_lookup
from tablewarden.operators.ranking import with_rank
from tablewarden.plans.checkpoints import materialize
from tablewarden.workload.events import (
    CONTENTION_WAIT_PREFIXES,
    STATEMENT_PREFIX,
    THREAD_KEY,
    has_event_prefix,
    sql_preview,
    statements,
    total_picos,
    wait_sec,
)

CAPTURE_KEY = ["instance", "snapshot_ts"]
SESSION_KEY = [*CAPTURE_KEY, "thread_id"]


def as_of_capture(sessions: DataFrame) -> AsOfLookup:
    """Build an as-of lookup over the events each thread had started by its snapshot time."""
    return AsOfLookup(
        sessions, THREAD_KEY, probe_time="snapshot_ts", event_time="started_at"
    )


def get_current_statements(threads: DataFrame, events: DataFrame) -> DataFrame:
    """Return the current statement of each session that has one, ranking the longest-running session first."""
    statement = struct("event_id", "timer_wait", sql_preview())
    current_statements = (
        as_of_capture(
            threads.select(
                *SESSION_KEY, "processlist_id", "processlist_user", "processlist_time"
            )
        )
        .greatest(
            events.filter(has_event_prefix(STATEMENT_PREFIX)), statement=statement
        )
        .filter(col("statement").isNotNull())
        .select("*", wait_sec(col("statement.timer_wait")), "statement.sql_text")
        .drop("statement")
    )
    return with_rank(
        materialize(current_statements),
        CAPTURE_KEY,
        ["processlist_time"],
        "report_rank",
        descending=True,
    )


def build_runbook(
    threads: DataFrame,
    events: DataFrame,
    metadata_locks: DataFrame,
    history_depth: int = 10,
) -> DataFrame:
    """Return five incident checks for each captured session, with columns in triage order.

    1. The current statement.
    2. The current synchronisation or metadata-lock wait.
    3. Counts of granted and pending metadata locks.
    4. Recent statements, latest first.
    5. The baseline load of the current statement's digest on that server.
    """
    sessions = (
        as_of_capture(threads.select(*SESSION_KEY, "processlist_user"))
        .greatest(
            events.filter(
                has_event_prefix(STATEMENT_PREFIX, *CONTENTION_WAIT_PREFIXES)
            ),
            statement=when(
                has_event_prefix(STATEMENT_PREFIX), struct("event_id", "digest_text")
            ),
            wait=when(
                has_event_prefix(*CONTENTION_WAIT_PREFIXES),
                struct("event_id", "event_name"),
            ),
            recent_statement_ids=TopN(
                when(has_event_prefix(STATEMENT_PREFIX), col("event_id")), history_depth
            ),
        )
        .withColumn("digest_text", col("statement.digest_text"))
    )
    lock_counts = metadata_locks.groupBy(
        *CAPTURE_KEY, col("owner_thread_id").alias("thread_id")
    ).agg(
        count_if(col("lock_status") == "GRANTED").alias("granted_locks"),
        count_if(col("lock_status") == "PENDING").alias("pending_locks"),
    )
    baseline_load = (
        statements(events, "digest_text", "timer_wait")
        .groupBy("instance", "digest_text")
        .agg(
            count("*").alias("digest_count"),
            total_picos("timer_wait").alias("digest_timer_wait"),
        )
    )
    return (
        sessions.join(lock_counts, SESSION_KEY, "left")
        .transform(join_lookup, baseline_load, ["instance", "digest_text"], "left")
        .fillna(0, ["granted_locks", "pending_locks"])
        .select(
            *SESSION_KEY,
            "processlist_user",
            col("statement.event_id").alias("statement_id"),
            "digest_text",
            col("wait.event_name").alias("wait_name"),
            "granted_locks",
            "pending_locks",
            "recent_statement_ids",
            "digest_count",
            "digest_timer_wait",
        )
    )
