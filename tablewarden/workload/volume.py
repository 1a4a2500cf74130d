"""Per-server workload metrics: volume by collection profile, load by account and peak concurrency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    stack,
    struct,
)

from tablewarden.functions.clock import HOUR, MICROSECOND, period_start
from tablewarden.functions.numbers import div, sum_or_zero
from tablewarden.operators.running import RunningAggregate, with_running
from tablewarden.plans.checkpoints import materialize
from tablewarden.workload.events import (
    PICOS_PER_MICROSECOND,
    PROFILES,
    THREAD_KEY,
    deduplicate_events,
    event_date,
    in_profile,
    picos,
    picos_to_seconds,
    statements,
    get_timed_statements,
    total_picos,
)

_SERVER_DAY_KEY = ["instance", "event_date"]


def compute_profile_volume(events: DataFrame) -> DataFrame:
    """Count kept events, dropped events and threads with kept events per server, day and collection profile."""
    profile_flags = [in_profile(profile).alias(profile) for profile in PROFILES]
    per_thread = (
        deduplicate_events(events, event_date(), *profile_flags)
        .groupBy(*_SERVER_DAY_KEY, "thread_id")
        .agg(
            count("*").alias("events"),
            *(count_if(profile).alias(profile) for profile in PROFILES)
        )
    )
    profile_metrics = [
        struct(
            lit(profile).alias("profile"),
            F.sum(profile).alias("kept_events"),
            (F.sum("events") - F.sum(profile)).alias("dropped_events"),
            count_if(col(profile) > 0).alias("kept_threads"),
        )
        for profile in PROFILES
    ]
    return (
        per_thread.groupBy(*_SERVER_DAY_KEY)
        .agg(array(*profile_metrics).alias("lines"))
        .select(*_SERVER_DAY_KEY, inline("lines"))
    )


def compute_load_by_account(events: DataFrame, threads: DataFrame) -> DataFrame:
    """Aggregate each server's daily load by account, using each thread's latest captured user (null if none)."""
    accounts = (
        threads.dropna(subset="processlist_user")
        .groupBy(*THREAD_KEY)
        .agg(max_by("processlist_user", "snapshot_ts").alias("account"))
    )
    per_thread = (
        statements(
            _filter_top_level(events),
            event_date(),
            picos().alias("picos"),
            "rows_examined",
        )
        .groupBy(*THREAD_KEY, "event_date")
        .agg(
            count("*").alias("statements"),
            total_picos("picos").alias("picos"),
            F.sum("rows_examined").alias("rows"),
        )
    )
    return (
        per_thread.join(accounts, THREAD_KEY, "left")
        .groupBy(*_SERVER_DAY_KEY, "account")
        .agg(
            F.sum("statements").alias("statement_count"),
            count("*").alias("session_count"),
            picos_to_seconds(F.sum("picos")).alias("total_sec"),
            sum_or_zero("rows").alias("rows_examined"),
        )
    )


def compute_hourly_peak_concurrency(events: DataFrame) -> DataFrame:
    """Compute the peak statement concurrency per server and hour, and when it was first reached.

    Uses a sweep line: each statement contributes +1 at its start and -1 at its end. The running sum of these
    deltas is the concurrency, which avoids comparing statements pairwise.
    """
    duration = lit(MICROSECOND) * greatest(
        div(col("picos"), PICOS_PER_MICROSECOND), lit(1)
    )
    endpoints = stack(
        lit(2), "started_at", lit(True), col("started_at") + duration, lit(False)
    )
    endpoint_counts = (
        get_timed_statements(_filter_top_level(events), "started_at")
        .select("instance", endpoints.alias("moment", "is_start"))
        .groupBy("instance", "moment")
        .agg(
            count_if("is_start").alias("starts"),
            count_if(~col("is_start")).alias("ends"),
        )
    )
    timestamp = col("moment")
    concurrency = {"running": RunningAggregate(F.sum, col("starts") - col("ends"))}
    return (
        with_running(
            materialize(endpoint_counts), ["instance"], [timestamp], concurrency
        )
        .filter(col("starts") > 0)
        .groupBy("instance", period_start(timestamp, HOUR).alias("hour_start"))
        .agg(
            F.sum("starts").alias("started_count"),
            F.max("running").alias("peak_running"),
            min_by(timestamp, struct(-col("running"), timestamp)).alias("peak_at"),
        )
    )


def _filter_top_level(events: DataFrame) -> DataFrame:
    """Filter out nested events, whose duration is already included in their parent's."""
    return events.filter(col("nesting_event_id").isNull())
