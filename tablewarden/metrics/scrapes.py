"""Scrapes and their readings, the basis of every time series in this package."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, lit, when

from tablewarden.functions.clock import DAY, period_number
from tablewarden.functions.text import equals_ignoring_case, parse_count
from tablewarden.operators.running import RunningAggregate, with_previous, with_running

SCRAPE_KEYS = ["instance", "scrape_ts"]

# Minimum number of lock waits for a scrape to be classified as high.
LOCK_WAIT_THRESHOLD = 10


def scrapes(lock_waits: DataFrame, status: DataFrame) -> DataFrame:
    """Return the distinct scrapes found in either table."""
    return lock_waits.select(*SCRAPE_KEYS).union(status.select(*SCRAPE_KEYS)).distinct()


def gauge(lock_waits: DataFrame, status: DataFrame) -> DataFrame:
    """Compute ``lock_wait_count`` per scrape, using status rows to zero-fill scrapes with no waits."""
    waits = lock_waits.select(*SCRAPE_KEYS, lit(1).alias("waits"))
    heartbeats = status.select(*SCRAPE_KEYS, lit(0).alias("waits"))
    return (
        waits.union(heartbeats)
        .groupBy(*SCRAPE_KEYS)
        .agg(F.sum("waits").alias("lock_wait_count"))
    )


def readings(status: DataFrame, *variables: str) -> DataFrame:
    """Return one row per scrape and ``variable``, with a null ``reading`` for non-numeric values.

    Variable names are matched case-insensitively and returned in the caller's casing.
    """
    raw_name = col("variable_name")
    canonical_name = coalesce(
        *(
            when(equals_ignoring_case(raw_name, variable), variable)
            for variable in variables
        )
    )
    return (
        status.filter(equals_ignoring_case(raw_name, *variables))
        .groupBy(*SCRAPE_KEYS, canonical_name.alias("variable"))
        .agg(F.max(parse_count(col("variable_value"))).alias("reading"))
    )


def with_previous_scrape(
    series: DataFrame, *columns: str, keys: Sequence[str] = ("instance",)
) -> DataFrame:
    """Add a ``previous`` struct with the preceding scrape's timestamp and ``columns``.

    Each server's series is partitioned by day for parallel processing.
    """
    return with_previous(
        series, keys, "scrape_ts", columns, segment=period_number(col("scrape_ts"), DAY)
    )


def with_running_over_scrapes(
    series: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    backwards: bool = False,
) -> DataFrame:
    """Add running aggregates over each server's preceding scrapes, or its following scrapes if ``backwards``."""
    day = period_number(col("scrape_ts"), DAY)
    order, segment = (desc("scrape_ts"), -day) if backwards else (asc("scrape_ts"), day)
    return with_running(series, ["instance"], [order], aggregates, segment)
