"""Shared event log constants and helpers: event types, timer conversions and deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring, to_date

from tablewarden.functions.columns import any_of
from tablewarden.functions.numbers import rounded_ratio, sum_or_zero

# Thread and event ids are scoped to a single server.
THREAD_KEY = ["instance", "thread_id"]
EVENT_KEY = [*THREAD_KEY, "event_id"]

# Event name prefixes.
STATEMENT_PREFIX = "statement/"
STAGE_PREFIX = "stage/"
WAIT_PREFIX = "wait/"
LOCK_WAIT_PREFIX = "wait/lock/"
CONTENTION_WAIT_PREFIXES = ("wait/synch/", "wait/lock/metadata")

# Event prefixes included in each collection profile. Stages are too expensive to record outside an incident.
PROFILES = {
    "baseline": (STATEMENT_PREFIX, *CONTENTION_WAIT_PREFIXES),
    "incident": (STATEMENT_PREFIX, *CONTENTION_WAIT_PREFIXES, STAGE_PREFIX),
    "rollback": (STATEMENT_PREFIX, *CONTENTION_WAIT_PREFIXES),
}

PICOS_PER_SECOND = 10**12
PICOS_PER_MICROSECOND = 10**6

# Maximum length of SQL and digest text in human-readable reports.
SQL_PREVIEW_CHARS = 500
DIGEST_PREVIEW_CHARS = 200


def has_event_prefix(*prefixes: str) -> Column:
    return any_of(map(col("event_name").startswith, prefixes))


def in_profile(profile: str) -> Column:
    if profile not in PROFILES:
        raise ValueError(
            f"unknown collection profile {profile!r}; choose from {list(PROFILES)}"
        )
    return has_event_prefix(*PROFILES[profile])


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the event key and ``columns``, and drop duplicates.

    Rows with the same key are duplicates, so only the columns a job needs have to be shuffled.
    """
    return events.select(*EVENT_KEY, *columns).distinct()


def statements(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated statement events, including nested statements."""
    return deduplicate_events(
        events.filter(has_event_prefix(STATEMENT_PREFIX)), *columns
    )


def get_timed_statements(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated statements that have a valid timer, with their duration as ``picos``."""
    return statements(
        events.filter(picos().isNotNull()), picos().alias("picos"), *columns
    )


def event_date() -> Column:
    return to_date("started_at").alias("event_date")


def picos() -> Column:
    """Return the event duration as a bigint, or null if it is untimed or its timer wrapped to 2^63 or more."""
    return col("timer_wait").try_cast("long")


def total_picos(duration: Column | str) -> Column:
    """Sum durations as exact decimals, defaulting to 0. A bigint of picoseconds would overflow after 107 days."""
    return sum_or_zero(
        (col(duration) if isinstance(duration, str) else duration).cast("decimal(28,0)")
    )


def picos_to_seconds(duration: Column) -> Column:
    return duration.cast("double") / PICOS_PER_SECOND


def wait_sec(timer: Column) -> Column:
    """Convert a timer to seconds, rounded to the microsecond for display."""
    return rounded_ratio(timer, PICOS_PER_SECOND, 20, 6).alias("wait_sec")


def sql_preview() -> Column:
    return substring("sql_text", 1, SQL_PREVIEW_CHARS).alias("sql_text")
