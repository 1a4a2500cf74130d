"""Current and recent events per thread and per server."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, substring_index

from tablewarden.functions.clock import MINUTE, period_start
from tablewarden.operators.ranking import greatest_per_key, top_n
from tablewarden.plans.sizing import broadcast_if_small
from tablewarden.workload.events import (
    CONTENTION_WAIT_PREFIXES,
    EVENT_KEY,
    STATEMENT_PREFIX,
    THREAD_KEY,
    WAIT_PREFIX,
    deduplicate_events,
    has_event_prefix,
    statements,
    wait_sec,
)


def get_latest_waits(events: DataFrame) -> DataFrame:
    """Return the latest synchronisation or metadata-lock wait for each thread."""
    output_cols = [
        *EVENT_KEY,
        "event_name",
        "started_at",
        "object_schema",
        "object_name",
    ]
    waits = events.filter(has_event_prefix(*CONTENTION_WAIT_PREFIXES)).select(
        *output_cols, "timer_wait"
    )
    return greatest_per_key(waits, THREAD_KEY, ["event_id"]).select(
        *output_cols, wait_sec(col("timer_wait"))
    )


def get_thread_history(events: DataFrame, depth: int = 10) -> DataFrame:
    """Return the last ``depth`` statements and last ``depth`` waits per thread; ``recency`` 1 is the latest."""
    detail_cols = ["event_name", "started_at", "timer_wait", "sql_text"]
    deduplicated = deduplicate_events(
        events.filter(has_event_prefix(STATEMENT_PREFIX, WAIT_PREFIX)), *detail_cols
    )
    events_with_kind = deduplicated.withColumn(
        "kind", substring_index("event_name", "/", 1)
    )
    return top_n(
        events_with_kind, [*THREAD_KEY, "kind"], [desc("event_id")], depth, "recency"
    ).select(*EVENT_KEY, "kind", "recency", *detail_cols)


def get_server_history(events: DataFrame, depth: int = 1000) -> DataFrame:
    """Return the last ``depth`` statements per server, across all threads; ``recency`` 1 is the latest.

    A server's last ``depth`` active minutes contain at least that many statements, so older rows are
    filtered out before any text is shuffled.
    """
    started_at = col("started_at")
    cutoff = col("since")
    active_minutes = events.filter(has_event_prefix(STATEMENT_PREFIX)).select(
        "instance", period_start(started_at, MINUTE).alias("since")
    )
    latest_minutes = top_n(
        active_minutes.distinct(), ["instance"], [desc("since")], depth, "recency"
    )
    cutoffs = broadcast_if_small(
        latest_minutes.filter(col("recency") == depth).drop("recency")
    )
    recent_events = events.join(cutoffs, "instance", "left").filter(
        cutoff.isNull() | (started_at >= cutoff)
    )

    detail_cols = ["started_at", "timer_wait", "digest_text", "sql_text"]
    latest_first = [desc("started_at"), desc("thread_id"), desc("event_id")]
    history = top_n(
        statements(recent_events, *detail_cols),
        ["instance"],
        latest_first,
        depth,
        "recency",
    )
    return history.select(*EVENT_KEY, "recency", *detail_cols)
