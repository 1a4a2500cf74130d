"""Alerts, incidents and daily rollups from the lock-wait gauge."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    to_date,
    when,
    zeroifnull,
)

from tablewarden.metrics.scrapes import (
    LOCK_WAIT_THRESHOLD,
    SCRAPE_KEYS,
    with_running_over_scrapes,
    with_previous_scrape,
)
from tablewarden.operators.quantiles import with_quantile
from tablewarden.operators.running import RunningAggregate


def detect_surges(
    gauge: DataFrame, threshold: int = LOCK_WAIT_THRESHOLD, min_rise: int = 5
) -> DataFrame:
    """Return scrapes with at least ``threshold`` lock waits, up by at least ``min_rise`` from the previous scrape."""
    wait_count = col("lock_wait_count")
    previous_count = zeroifnull("previous.lock_wait_count")
    return (
        with_previous_scrape(gauge, "lock_wait_count")
        .select(
            *SCRAPE_KEYS,
            col("previous.scrape_ts").alias("previous_ts"),
            wait_count,
            previous_count.alias("previous_count"),
            (wait_count - previous_count).alias("rise"),
        )
        .filter((wait_count >= threshold) & (col("rise") >= min_rise))
    )


def detect_alert_transitions(
    gauge: DataFrame, threshold: int = LOCK_WAIT_THRESHOLD
) -> DataFrame:
    """Return scrapes where a server's ``alert_state`` changes to ``firing`` or ``resolved``."""
    is_high = col("lock_wait_count") >= threshold
    was_high = coalesce(col("previous.lock_wait_count") >= threshold, lit(False))
    return (
        with_previous_scrape(gauge, "lock_wait_count")
        .filter(is_high != was_high)
        .withColumn("alert_state", when(is_high, "firing").otherwise("resolved"))
        .drop("previous")
    )


def find_high_scrapes(
    gauge: DataFrame, threshold: int = LOCK_WAIT_THRESHOLD
) -> DataFrame:
    """Return scrapes at or above ``threshold``, adding ``recovered_ts``, the time of the next scrape below it.

    All scrapes in an incident share the same ``recovered_ts``.
    """
    is_high = col("lock_wait_count") >= threshold
    recovery_agg = {
        "recovered_ts": RunningAggregate(F.min, when(~is_high, col("scrape_ts")))
    }
    return with_running_over_scrapes(gauge, recovery_agg, backwards=True).filter(
        is_high
    )


def summarize_episodes(high_scrapes: DataFrame) -> DataFrame:
    """Summarize the start, peak and recovery of each run of consecutive scrapes from ``find_high_scrapes``."""
    return (
        high_scrapes.groupBy("instance", "recovered_ts")
        .agg(
            F.min("scrape_ts").alias("first_ts"),
            F.max("scrape_ts").alias("last_ts"),
            count("*").alias("scrape_count"),
            F.max("lock_wait_count").alias("peak_count"),
            min_by("scrape_ts", struct(-col("lock_wait_count"), "scrape_ts")).alias(
                "peak_ts"
            ),
        )
        .select(
            "instance",
            "first_ts",
            "last_ts",
            "scrape_count",
            "peak_count",
            "peak_ts",
            "recovered_ts",
        )
    )


def daily_rollup(gauge: DataFrame) -> DataFrame:
    """Compute daily lock-wait statistics per server, plus fleet-wide rows with a null ``instance``.

    Statistics are computed from a histogram of the counts. Producing k distinct counts requires at least
    k(k-1)/2 lock waits, so even the fleet-wide histogram stays small.
    """
    wait_count = col("lock_wait_count")
    weight = col("scrapes")
    group_keys = ["scrape_date", "instance"]
    histogram = (
        gauge.withColumn("instance", explode(array("instance", lit(None))))
        .withColumn("scrape_date", to_date("scrape_ts"))
        .groupBy(*group_keys, wait_count)
        .agg(count("*").alias("scrapes"))
    )
    return (
        with_quantile(histogram, group_keys, wait_count, "scrapes", Fraction(95, 100))
        .groupBy(*group_keys)
        .agg(
            F.sum(weight).alias("scrape_count"),
            F.sum(when(wait_count > 0, weight).otherwise(0)).alias("waiting_scrapes"),
            (F.sum(wait_count * weight) / F.sum(weight)).alias("avg_count"),
            F.max(wait_count).alias("max_count"),
            F.max("lower").alias("p95_count"),
        )
    )
