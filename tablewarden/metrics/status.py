"""Time series from server status variables, and scrape gap detection."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    hour,
    lit,
    to_date,
    try_divide,
    when,
)

from tablewarden.functions.clock import timestamp_literal, micros_between
from tablewarden.functions.numbers import div, sum_or_zero
from tablewarden.metrics.scrapes import SCRAPE_KEYS, readings, with_previous_scrape
from tablewarden.operators.combine import join_lookup
from tablewarden.operators.quantiles import MEDIAN, with_quantile
from tablewarden.operators.ranking import greatest_per_key

SLOW_QUERIES = "Slow_queries"
QUESTIONS = "Questions"
THREADS_RUNNING = "Threads_running"

_HOURS_PER_BLOCK = 6


def status_metric(
    status: DataFrame, variable: str, metric_name: str, metric_type: str = "gauge"
) -> DataFrame:
    """Return a status variable's raw readings as a metric series, in a column named after the variable."""
    return readings(status, variable).select(
        *SCRAPE_KEYS,
        lit(metric_name).alias("metric_name"),
        lit(metric_type).alias("metric_type"),
        col("reading").alias(variable.lower()),
    )


def daily_slow_queries(status: DataFrame) -> DataFrame:
    """Count slow and total queries per server and day, handling counter resets caused by server restarts."""
    reading = col("reading")
    previous = col("previous.reading")
    increase = when(reading < previous, reading).otherwise(reading - previous)

    def when_variable(variable: str, value: Column) -> Column:
        return when(col("variable") == variable, value)

    counters = readings(status, SLOW_QUERIES, QUESTIONS).dropna(subset="reading")
    return (
        with_previous_scrape(counters, "reading", keys=["instance", "variable"])
        .groupBy("instance", to_date("scrape_ts").alias("scrape_date"))
        .agg(
            sum_or_zero(when_variable(SLOW_QUERIES, increase)).alias("slow_queries"),
            sum_or_zero(when_variable(QUESTIONS, increase)).alias("questions"),
            count_if(when_variable(QUESTIONS, reading < previous)).alias("restarts"),
        )
        .withColumn("slow_share", try_divide("slow_queries", "questions"))
    )


def gaps(scrapes: DataFrame) -> DataFrame:
    """Find gaps between consecutive scrapes that exceed 1.5 times the server's most frequent interval."""
    gap_seconds = col("gap_seconds")
    expected_seconds = col("usual_seconds")
    intervals = (
        with_previous_scrape(scrapes)
        .select(
            "instance",
            col("previous.scrape_ts").alias("gap_start"),
            col("scrape_ts").alias("gap_end"),
        )
        .dropna(subset="gap_start")
        .withColumn(
            "gap_seconds",
            div(micros_between(col("gap_start"), col("gap_end")) + 999_999, 1_000_000),
        )
    )
    frequencies = intervals.groupBy(
        "instance", gap_seconds.alias("usual_seconds")
    ).count()
    expected_intervals = greatest_per_key(
        frequencies, ["instance"], ["count", -expected_seconds]
    ).drop("count")
    return (
        join_lookup(intervals, expected_intervals, ["instance"])
        .filter(gap_seconds * 2 > expected_seconds * 3)
        .withColumn(
            "missed_scrapes",
            div(gap_seconds * 2 + expected_seconds, expected_seconds * 2) - 1,
        )
    )


def detect_thread_anomalies(
    status: DataFrame, train_before: datetime, min_score: float = 5
) -> DataFrame:
    """Score running thread counts from ``train_before`` onward against each server's earlier time-of-day baseline.

    The ``baseline`` is the median and the ``spread`` is the median absolute deviation, so both are robust to
    past incidents. They are computed from a histogram with one row per distinct thread count.
    """
    thread_count = col("threads_running")
    group_keys = ["instance", "block"]
    thread_readings = (
        readings(status, THREADS_RUNNING)
        .dropna(subset="reading")
        .withColumnRenamed("reading", "threads_running")
        .withColumn("block", div(hour("scrape_ts"), _HOURS_PER_BLOCK))
    )
    is_training = col("scrape_ts") < timestamp_literal(train_before)
    histogram = (
        thread_readings.filter(is_training).groupBy(*group_keys, thread_count).count()
    )

    # A median of integers can end in .5, so double both medians to keep them integral.
    doubled_median = col("lower") + col("upper")
    histogram_with_baseline = with_quantile(
        histogram, group_keys, thread_count, "count", MEDIAN
    ).withColumn("doubled_baseline", doubled_median)
    baselines = (
        with_quantile(
            histogram_with_baseline,
            group_keys,
            F.abs(thread_count * 2 - col("doubled_baseline")),
            "count",
            MEDIAN,
        )
        .groupBy(*group_keys)
        .agg(
            (F.max("doubled_baseline") / 2).alias("baseline"),
            greatest(F.max(doubled_median) / 4, lit(1.0)).alias("spread"),
        )
    )
    score = (thread_count - col("baseline")) / col("spread")
    return (
        join_lookup(thread_readings.filter(~is_training), baselines, group_keys, "left")
        .select(*SCRAPE_KEYS, thread_count, "baseline", "spread", score.alias("score"))
        .withColumn("is_anomaly", coalesce(col("score") >= min_score, lit(False)))
    )
