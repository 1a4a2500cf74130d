"""Lock contention by table, and the top statement digests preceding lock-wait surges."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, count, desc, lit

from tablewarden.functions.numbers import sum_or_zero
from tablewarden.metrics.scrapes import LOCK_WAIT_THRESHOLD, SCRAPE_KEYS
from tablewarden.operators.combine import join_lookback, union_all
from tablewarden.operators.ranking import top_n
from tablewarden.storage.catalog import TABLE_KEYS, get_latest_snapshot, total_bytes
from tablewarden.workload.events import (
    LOCK_WAIT_PREFIX,
    deduplicate_events,
    has_event_prefix,
    picos,
    picos_to_seconds,
    get_timed_statements,
    total_picos,
)

OBJECT_KEYS = ["instance", "object_schema", "object_name"]


def table_contention(
    lock_waits: DataFrame,
    metadata_locks: DataFrame,
    events: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Return row-lock waits, pending metadata locks, lock wait time and size for each contended table."""
    pending_locks = metadata_locks.filter(col("lock_status") == "PENDING")
    lock_events = deduplicate_events(
        events.filter(has_event_prefix(LOCK_WAIT_PREFIX)),
        "object_schema",
        "object_name",
        picos().alias("picos"),
    )
    signals = {
        "row_lock_waits": lock_waits,
        "pending_locks": pending_locks,
        "lock_events": lock_events,
    }
    table_sizes = (
        get_latest_snapshot(catalog)
        .select(*TABLE_KEYS, total_bytes().cast("long"))
        .toDF(*OBJECT_KEYS, "total_bytes")
    )
    return (
        union_all(df.withColumn(name, lit(1)) for name, df in signals.items())
        .dropna(subset=OBJECT_KEYS)
        .groupBy(*OBJECT_KEYS)
        .agg(
            *(sum_or_zero(name).alias(name) for name in signals),
            picos_to_seconds(total_picos("picos")).alias("lock_seconds"),
        )
        .join(table_sizes, OBJECT_KEYS, "left")
    )


def digests_before_surges(
    lock_waits: DataFrame,
    events: DataFrame,
    threshold: int = LOCK_WAIT_THRESHOLD,
    lookback: timedelta = timedelta(minutes=10),
    top: int = 3,
) -> DataFrame:
    """Return the top digests by total execution time for each scrape with at least ``threshold`` lock waits.

    Only statements that started within ``lookback`` before the scrape are included.
    """
    surges = (
        lock_waits.groupBy(*SCRAPE_KEYS)
        .agg(count("*").alias("lock_wait_count"))
        .filter(col("lock_wait_count") >= threshold)
    )
    statements = get_timed_statements(
        events.dropna(subset="digest_text"), "digest_text", "started_at"
    )
    digest_load = (
        join_lookback(
            statements, surges, ["instance"], "started_at", "scrape_ts", lookback
        )
        .groupBy(*SCRAPE_KEYS, "lock_wait_count", "digest_text")
        .agg(count("*").alias("statement_count"), total_picos("picos").alias("picos"))
    )
    return top_n(
        digest_load, SCRAPE_KEYS, [desc("picos"), asc("digest_text")], top, "load_rank"
    ).select(
        *SCRAPE_KEYS,
        "load_rank",
        "lock_wait_count",
        "digest_text",
        "statement_count",
        picos_to_seconds(col("picos")).alias("total_sec"),
    )
