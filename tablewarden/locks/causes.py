"""Rank the likely root causes of each lock incident.

An incident is a run of consecutive high lock-wait scrapes. Each evidence source produces candidate causes and
assigns each a ``share``: the fraction of that source's incident total that the candidate explains. A candidate's score
is its share times the weight of its cause kind. Scores prioritize investigation; they are not probabilities.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    expm1,
    format_string,
    greatest,
    lit,
    log1p,
    map_from_arrays,
    struct,
    when,
    zeroifnull,
)

from tablewarden.functions.clock import period_number
from tablewarden.locks.chains import find_deadlocks, find_root_blockers
from tablewarden.locks.metadata import (
    LOCKED_TABLE_KEYS,
    find_blocking_holders,
    get_lock_threads,
    count_lock_threads,
)
from tablewarden.metrics.lock_waits import summarize_episodes, find_high_scrapes
from tablewarden.metrics.scrapes import LOCK_WAIT_THRESHOLD, SCRAPE_KEYS, gauge
from tablewarden.operators.combine import join_lookup, join_null_safe, union_all
from tablewarden.operators.forest import find_roots
from tablewarden.operators.ranking import top_n
from tablewarden.plans.checkpoints import materialize
from tablewarden.plans.parallel import run_parallel
from tablewarden.workload import events as log
from tablewarden.workload.digests import DIGEST_KEY
from tablewarden.workload.sessions import CAPTURE_KEY

INCIDENT_COLUMNS = ["instance", "first_ts", "last_ts", "peak_count"]

# Weights reflect how directly each cause kind identifies something that can be terminated or fixed.
CAUSE_WEIGHTS = {
    "blocking_transaction": 1.0,
    "idle_lock_holder": 1.0,
    "queued_schema_change": 0.9,
    "deadlock": 0.8,
    "active_lock_holder": 0.7,
    "slow_statement_pattern": 0.6,
    "contended_table": 0.4,
}
# Minimum slowdown over baseline, and minimum self time in seconds, for a statement pattern to be a candidate.
_MIN_SLOWDOWN, _MIN_SECONDS = 2, 1.0


@dataclass(frozen=True)
class Telemetry:
    lock_waits: DataFrame
    status: DataFrame
    metadata_locks: DataFrame
    threads: DataFrame
    events: DataFrame


class Incidents:
    """A fleet's high lock-wait scrapes, each labelled with its incident."""

    def __init__(self, telemetry: Telemetry, threshold: int, lookback: timedelta):
        high_scrapes = materialize(
            find_high_scrapes(gauge(telemetry.lock_waits, telemetry.status), threshold)
        )
        labelled_scrapes = join_null_safe(
            high_scrapes, summarize_episodes(high_scrapes), ["instance", "recovered_ts"]
        )
        self.scrapes = materialize(
            labelled_scrapes.select(*INCIDENT_COLUMNS, "scrape_ts")
        )
        self.lookback = lookback

    def during(self, df: DataFrame, time_column: str) -> DataFrame:
        """Join each distinct row to every incident that has a scrape at most ``lookback`` after it."""
        event_time = col(time_column)
        matched_df = (
            df.withColumn("_period", period_number(event_time, self.lookback))
            .join(self._spans(), ["instance", "_period"])
            .filter((event_time <= col("_until")) | (event_time > col("_after")))
        )
        return materialize(matched_df.drop("_period", "_until", "_after").distinct())

    def _spans(self) -> DataFrame:
        """Return each incident's coverage per ``lookback``-sized period: times up to ``_until`` or after ``_after``.

        A scrape's lookback window covers the start of its own period and the end of the previous one. Windows
        therefore merge into one row per period, so a row joins to an incident once regardless of scrape frequency.
        """
        scrape_ts = col("scrape_ts")
        period = period_number(scrape_ts, self.lookback)
        current_periods = self.scrapes.withColumns(
            {"_period": period, "_until": scrape_ts}
        )
        previous_periods = self.scrapes.withColumns(
            {"_period": period - 1, "_after": scrape_ts - lit(self.lookback)}
        )
        grouped = union_all([current_periods, previous_periods]).groupBy(
            *INCIDENT_COLUMNS, "_period"
        )
        return grouped.agg(
            F.max("_until").alias("_until"), F.min("_after").alias("_after")
        )


def rank_causes(
    telemetry: Telemetry,
    threshold: int = LOCK_WAIT_THRESHOLD,
    lookback: timedelta = timedelta(minutes=10),
    top: int = 10,
) -> DataFrame:
    """Return the ``top`` candidate causes per incident, each with a score and a one-sentence evidence summary."""
    incidents = Incidents(telemetry, threshold, lookback)
    sources = {
        "row locks": _find_row_lock_candidates,
        "sessions": _find_session_candidates,
        "statements": _find_pattern_candidates,
    }
    candidates_by_source = run_parallel(
        incidents.scrapes.sparkSession,
        sources,
        lambda name: materialize(sources[name](telemetry, incidents)),
    )

    weight = map_from_arrays(
        lit(list(CAUSE_WEIGHTS)), lit(list(CAUSE_WEIGHTS.values()))
    )[col("cause_kind")]
    scored = union_all(candidates_by_source.values()).withColumn(
        "score", F.round(weight * col("share"), 6)
    )
    ranked = top_n(
        scored,
        INCIDENT_COLUMNS,
        [desc("score"), asc("cause_kind"), asc("suspect")],
        top,
        "cause_rank",
    )
    return ranked.select(
        *INCIDENT_COLUMNS, "cause_rank", "cause_kind", "suspect", "score", "evidence"
    )


def _find_row_lock_candidates(telemetry: Telemetry, incidents: Incidents) -> DataFrame:
    """Find root blockers, deadlocks and contended tables, with their share of the waiting transactions."""
    waits = materialize(telemetry.lock_waits.join(incidents.scrapes, SCRAPE_KEYS))
    waiter_count = count_distinct("scrape_ts", "requesting_trx_id")
    root_blockers = _build_observations(
        find_root_blockers(waits).join(incidents.scrapes, SCRAPE_KEYS),
        kind=lit("blocking_transaction"),
        suspect=format_string("transaction %d", "root_trx_id"),
        part=col("total_waiters"),
        evidence=format_string(
            "held up %d transactions, in chains up to %d deep",
            "total_waiters",
            "max_depth",
        ),
    )
    deadlocks = _build_observations(
        find_deadlocks(waits)
        .filter(col("trx_id") == col("group_id"))
        .join(incidents.scrapes, SCRAPE_KEYS),
        kind=lit("deadlock"),
        suspect=format_string("transaction %d", "group_id"),
        part=col("group_size"),
        evidence=format_string(
            "one of %d transactions that waited for one another", "group_size"
        ),
    )
    contended_tables = _build_observations(
        waits.groupBy(*INCIDENT_COLUMNS, _table_name().alias("table")).agg(
            waiter_count.alias("waiters")
        ),
        kind=lit("contended_table"),
        suspect=col("table"),
        part=col("waiters"),
        evidence=format_string("%d row-lock waits were seen on it", "waiters"),
    )
    return _aggregate_candidates(
        union_all([root_blockers, deadlocks, contended_tables]),
        waits.groupBy(*INCIDENT_COLUMNS).agg(waiter_count.alias("whole")),
    )


def _find_session_candidates(telemetry: Telemetry, incidents: Incidents) -> DataFrame:
    """Find metadata lock holders and queued schema changes, with their share of the sessions waiting for tables."""
    captures = incidents.during(
        telemetry.metadata_locks.select(*CAPTURE_KEY), "snapshot_ts"
    )
    locks = telemetry.metadata_locks.join(captures, CAPTURE_KEY, "semi")
    wait_queues = materialize(
        count_lock_threads(locks, "PENDING", "waiters").join(captures, CAPTURE_KEY)
    )
    thread_label = format_string("thread %d", "thread_id")

    account, last_digest = (
        coalesce(name, lit("unknown")) for name in ("processlist_user", "holder_digest")
    )
    holders = _build_observations(
        find_blocking_holders(locks, telemetry.threads, telemetry.events)
        .transform(
            join_lookup,
            count_lock_threads(locks, "GRANTED", "holders"),
            LOCKED_TABLE_KEYS,
        )
        .join(captures, CAPTURE_KEY),
        # An idle lock holder has left a transaction open and will not release the lock on its own.
        kind=when(col("processlist_command") == "Sleep", "idle_lock_holder").otherwise(
            "active_lock_holder"
        ),
        suspect=thread_label,
        part=col("waiters") / col("holders"),
        evidence=format_string(
            "account %s held %s while %d waited; it last ran: %s",
            account,
            _table_name(),
            "waiters",
            last_digest,
        ),
    )
    # Every later request for a table queues behind a pending exclusive lock.
    other_waiters = col("waiters") - 1
    exclusive_requests = get_lock_threads(
        locks.filter(col("lock_type") == "EXCLUSIVE"), "PENDING"
    )
    schema_changes = _build_observations(
        exclusive_requests.join(
            wait_queues.filter(other_waiters > 0), LOCKED_TABLE_KEYS
        ),
        kind=lit("queued_schema_change"),
        suspect=thread_label,
        part=other_waiters,
        evidence=format_string(
            "asked for an exclusive lock on %s with %d more in the queue",
            _table_name(),
            other_waiters,
        ),
    )
    waiter_totals = wait_queues.groupBy(*INCIDENT_COLUMNS).agg(
        F.sum("waiters").alias("whole")
    )
    return _aggregate_candidates(union_all([holders, schema_changes]), waiter_totals)


def _find_pattern_candidates(telemetry: Telemetry, incidents: Incidents) -> DataFrame:
    """Find patterns far slower than their server's baseline, with the excess as a share of total statement time.

    Contention wait time is subtracted first because it is a symptom, not a cause. So is time in nested statements,
    which are scored separately. Both are subtracted from the nearest timed ancestor statement, skipping any stages.
    """
    is_timed = (
        log.has_event_prefix(
            log.STATEMENT_PREFIX, log.LOCK_WAIT_PREFIX, *log.CONTENTION_WAIT_PREFIXES
        )
        & log.picos().isNotNull()
    )
    duration_sec = when(is_timed, log.picos_to_seconds(log.picos())).alias("sec")
    parent = col("nesting_event_id").alias("parent")
    relevant_events = telemetry.events.filter(
        is_timed | log.has_event_prefix(log.STATEMENT_PREFIX, log.STAGE_PREFIX)
    )
    events = incidents.during(
        relevant_events.select(
            *log.EVENT_KEY,
            parent,
            "event_name",
            "started_at",
            "digest_text",
            duration_sec
        ),
        "started_at",
    )
    statements = events.filter(log.has_event_prefix(log.STATEMENT_PREFIX)).dropna(
        subset="sec"
    )
    nested_events = events.dropna(subset="parent")
    thread_keys = [*INCIDENT_COLUMNS, "thread_id"]
    untimed_edges = nested_events.filter(col("sec").isNull()).select(
        *thread_keys, col("event_id").alias("node"), "parent"
    )
    wait_times = (
        nested_events.dropna(subset="sec")
        .join(
            find_roots(untimed_edges, thread_keys).withColumnRenamed("node", "parent"),
            [*thread_keys, "parent"],
            "left",
        )
        .groupBy(*thread_keys, coalesce("top", "parent").alias("event_id"))
        .agg(F.sum("sec").alias("waited_sec"))
    )
    # Use the geometric mean as the baseline because it is robust to outliers from incident stalls.
    baselines = (
        log.get_timed_statements(telemetry.events, "digest_text")
        .groupBy(*DIGEST_KEY)
        .agg(log.picos_to_seconds(expm1(avg(log1p("picos")))).alias("usual_sec"))
    )
    actual_sec = col("worked_sec")
    expected_sec = col("usual_sec") * col("runs")
    self_time_sec = greatest(col("sec") - zeroifnull("waited_sec"), lit(0.0))
    slow_patterns = _build_observations(
        statements.join(
            wait_times, [*INCIDENT_COLUMNS, "thread_id", "event_id"], "left"
        )
        .groupBy(*INCIDENT_COLUMNS, "digest_text")
        .agg(count("*").alias("runs"), F.sum(self_time_sec).alias("worked_sec"))
        .transform(join_lookup, baselines, DIGEST_KEY)
        .filter(
            (actual_sec >= expected_sec * _MIN_SLOWDOWN) & (actual_sec >= _MIN_SECONDS)
        ),
        kind=lit("slow_statement_pattern"),
        suspect=col("digest_text"),
        part=actual_sec - expected_sec,
        evidence=format_string(
            "worked for %.3f s where %.3f s is usual (runs: %d)",
            actual_sec,
            expected_sec,
            "runs",
        ),
    )
    return _aggregate_candidates(
        slow_patterns,
        statements.groupBy(*INCIDENT_COLUMNS).agg(F.sum("sec").alias("whole")),
    )


def _build_observations(
    df: DataFrame, kind: Column, suspect: Column, part: Column, evidence: Column
) -> DataFrame:
    """Build one row per observation of a candidate cause, with ``part`` as its contribution to the incident."""
    columns = {
        "cause_kind": kind,
        "suspect": suspect,
        "part": part.cast("double"),
        "evidence": evidence,
    }
    return df.select(
        *INCIDENT_COLUMNS, *(column.alias(name) for name, column in columns.items())
    )


def _aggregate_candidates(observations: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute each candidate's share of the incident total (``whole``), keeping its largest observation's evidence."""
    candidates = observations.groupBy(*INCIDENT_COLUMNS, "cause_kind", "suspect").agg(
        F.sum("part").alias("part"),
        F.max(struct("part", "evidence"))["evidence"].alias("evidence"),
    )
    shares = join_lookup(candidates, totals, INCIDENT_COLUMNS).withColumn(
        "share", col("part") / col("whole")
    )
    return shares.drop("part", "whole")


def _table_name() -> Column:
    return coalesce(
        concat("object_schema", lit("."), "object_name"), lit("an unknown table")
    )
