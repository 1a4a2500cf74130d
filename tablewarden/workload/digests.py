"""Load and latency by statement digest (``digest_text``), and counts of raw SQL texts."""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    substring,
    when,
    xxhash64,
)

from tablewarden.functions.clock import timestamp_literal
from tablewarden.functions.columns import fingerprint
from tablewarden.functions.numbers import (
    distinct_sketch,
    floor_ratio,
    rounded_ratio,
    sum_or_zero,
)
from tablewarden.operators.quantiles import MEDIAN, exact_quantile
from tablewarden.operators.ranking import top_n
from tablewarden.plans.sizing import broadcast_if_small
from tablewarden.workload.events import (
    PICOS_PER_SECOND,
    DIGEST_PREVIEW_CHARS,
    STATEMENT_PREFIX,
    event_date,
    has_event_prefix,
    picos_to_seconds,
    statements,
    get_timed_statements,
    total_picos,
)

DIGEST_KEY = ["instance", "digest_text"]

# Reported latency quantiles. The sketch's relative rank error is at most 1/accuracy.
LATENCY_QUANTILES = {"p50_sec": 0.5, "p95_sec": 0.95, "p99_sec": 0.99}
_LATENCY_ACCURACY = 2000


def summary(events: DataFrame) -> DataFrame:
    """Aggregate statements by server and digest. Overflowed timers are summed as is, matching the server."""
    return (
        statements(events, "digest_text", "timer_wait", "rows_examined", "started_at")
        .groupBy(*DIGEST_KEY)
        .agg(
            F.count("*").alias("count_star"),
            total_picos("timer_wait").alias("sum_timer_wait"),
            average_timer(total_picos("timer_wait"), F.count("*")),
            sum_or_zero("rows_examined").alias("sum_rows_examined"),
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
        )
    )


def average_timer(total: Column, count: Column) -> Column:
    return floor_ratio(total, count).cast("decimal(20,0)").alias("avg_timer_wait")


def get_top_digests(digest_summary: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` digests per server by total execution time."""
    total_time = col("sum_timer_wait")
    top_digests = top_n(
        digest_summary,
        ["instance"],
        [total_time.desc(), col("digest_text").asc_nulls_last()],
        n,
        "load_rank",
    )
    return top_digests.select(
        "instance",
        "load_rank",
        substring("digest_text", 1, DIGEST_PREVIEW_CHARS).alias("digest_text"),
        "count_star",
        rounded_ratio(total_time, PICOS_PER_SECOND, 30, 3).alias("total_sec"),
        # Fractional picoseconds cannot affect rounding to microseconds, so the floored average is safe to use.
        rounded_ratio(col("avg_timer_wait"), PICOS_PER_SECOND, 20, 6).alias("avg_sec"),
        "sum_rows_examined",
    )


def find_latency_regressions(
    events: DataFrame,
    release: datetime,
    min_slowdown: float = 2,
    min_statements: int = 5,
) -> DataFrame:
    """Return digests whose exact fleet-wide median latency grew by a factor of at least ``min_slowdown`` after a release."""
    is_after = (col("started_at") >= timestamp_literal(release)).alias("is_after")
    timings = get_timed_statements(
        events.dropna(subset="digest_text"), "digest_text", is_after
    )
    medians = exact_quantile(timings, ["digest_text", "is_after"], "picos", MEDIAN)

    def pivot_by_period(value: Column, name: str) -> list[Column]:
        periods = {"before": ~col("is_after"), "after": col("is_after")}
        return [
            F.max(when(in_period, value)).alias(f"{name}_{period}")
            for period, in_period in periods.items()
        ]

    median_before = col("median_before")
    median_after = col("median_after")
    return (
        medians.groupBy("digest_text")
        .agg(
            *pivot_by_period(col("count"), "count"),
            *pivot_by_period(col("lower").cast("decimal(20,0)"), "median"),
        )
        .filter(
            (col("count_before") >= min_statements)
            & (col("count_after") >= min_statements)
        )
        .filter((median_before > 0) & (median_after >= median_before * min_slowdown))
        .withColumn(
            "slowdown", median_after.cast("double") / median_before.cast("double")
        )
    )


def estimate_latency_percentiles(events: DataFrame) -> DataFrame:
    """Estimate the median and tail latency of each digest across the fleet."""
    quantiles = percentile_approx(
        picos_to_seconds(col("picos")),
        list(LATENCY_QUANTILES.values()),
        _LATENCY_ACCURACY,
    )
    return (
        get_timed_statements(events, "digest_text")
        .groupBy("digest_text")
        .agg(F.count("*").alias("statement_count"), quantiles.alias("quantiles"))
        .withColumns(
            {
                name: col("quantiles")[index]
                for index, name in enumerate(LATENCY_QUANTILES)
            }
        )
        .drop("quantiles")
    )


def estimate_distinct_counts(events: DataFrame) -> DataFrame:
    """Estimate distinct SQL texts and digests by server and day. A null key marks a total over that dimension.

    Texts are hashed before the shuffle, and totals are computed by merging the daily HyperLogLog sketches.
    """
    text_cols = {
        "distinct_texts": col("sql_text"),
        "distinct_digests": col("digest_text"),
    }
    hashes = [
        when(text.isNotNull(), xxhash64(text)).alias(name)
        for name, text in text_cols.items()
    ]
    daily_sketches = (
        statements(events, event_date(), *hashes)
        .groupBy("instance", "event_date")
        .agg(
            F.count("*").alias("statement_count"),
            *(distinct_sketch(col(name)).alias(name) for name in text_cols),
        )
    )
    return daily_sketches.cube("instance", "event_date").agg(
        F.sum("statement_count").alias("statement_count"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in text_cols),
    )


def find_frequent_texts(
    events: DataFrame, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return the SQL texts that account for at least ``min_share`` of statements with non-null text.

    Counts fingerprints instead of full texts. At most ``1 / min_share`` of them can meet the threshold,
    and a second scan fetches the text for only those.
    """
    texts = events.filter(
        has_event_prefix(STATEMENT_PREFIX) & col("sql_text").isNotNull()
    )
    texts = texts.withColumn("text_id", fingerprint(col("sql_text")))
    counts = (
        statements(texts, "text_id")
        .groupBy("text_id")
        .agg(F.count("*").alias("estimated_count"))
    )
    frequent_ids = counts.withColumn(
        "total_statements", counts.agg(F.sum("estimated_count")).scalar()
    ).filter(
        col("estimated_count") * min_share.denominator
        >= col("total_statements") * min_share.numerator
    )
    frequent_texts = texts.join(broadcast_if_small(frequent_ids), "text_id")
    return frequent_texts.select(
        "sql_text", "estimated_count", "total_statements"
    ).distinct()
