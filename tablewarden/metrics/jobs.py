"""Metric jobs over a directory of fleet tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablewarden.metrics import collection, lock_waits, scrapes, status
from tablewarden.metrics.scrapes import LOCK_WAIT_THRESHOLD
from tablewarden.metrics.surge_model import forecast_surges
from tablewarden.plans.checkpoints import new_work_folder
from tablewarden.sources.files import publish_parquet, publish_text
from tablewarden.sources.tables import read_table, read_tables

# Default training cutoff: models are fitted on scrapes before this time.
TRAIN_BEFORE = datetime(2026, 1, 1)


def metric_collection(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    definitions: str | None = None,
) -> DataFrame:
    """Evaluate the SQL metrics defined in a TOML file over every scrape and write a long-format metric table."""
    tables = collection.build_scrape_tables(*_read_scrape_sources(spark, data_dir))
    metric_values = collection.collect_metrics(
        spark, collection.load_metrics(definitions), tables
    )
    return publish_parquet(metric_values, output or new_work_folder(spark, "metrics"))


def metric_exposition(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    definitions: str | None = None,
) -> DataFrame:
    """Write the defined metrics for every scrape in the Prometheus text format and return the lines."""
    metric_values = metric_collection(spark, data_dir, definitions=definitions)
    lines = collection.exposition(metric_values, collection.load_metrics(definitions))
    return publish_text(lines, output or new_work_folder(spark, "exposition"))


def lock_wait_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count row-lock waits per server and scrape, including zero counts."""
    return scrapes.gauge(*_read_scrape_sources(spark, data_dir))


def lock_wait_alerts(
    spark: SparkSession,
    data_dir: str,
    threshold: int = LOCK_WAIT_THRESHOLD,
    min_rise: int = 5,
) -> DataFrame:
    """Raise an alert at each scrape where lock waits surge."""
    return lock_waits.detect_surges(
        lock_wait_gauge(spark, data_dir), threshold, min_rise
    )


def lock_wait_episodes(
    spark: SparkSession, data_dir: str, threshold: int = LOCK_WAIT_THRESHOLD
) -> DataFrame:
    """Group consecutive high lock-wait scrapes into incidents, with start, peak and recovery."""
    return lock_waits.summarize_episodes(
        lock_waits.find_high_scrapes(lock_wait_gauge(spark, data_dir), threshold)
    )


def lock_wait_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the lock-wait gauge into daily per-server and fleet-wide statistics for long-range dashboards."""
    return lock_waits.daily_rollup(lock_wait_gauge(spark, data_dir))


def slow_query_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each server's slow-query status variable into a metric series."""
    return status.status_metric(
        _read_global_status(spark, data_dir),
        status.SLOW_QUERIES,
        "mysql_slow_queries_total",
    )


def slow_query_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count slow queries and their share of all queries per server and day, accounting for server restarts."""
    return status.daily_slow_queries(_read_global_status(spark, data_dir))


def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monitoring gaps per server, so that missing data is not mistaken for zero lock waits."""
    return status.gaps(scrapes.scrapes(*_read_scrape_sources(spark, data_dir)))


def metric_anomalies(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Fit a time-of-day baseline of running threads per server and flag later scrapes far above it."""
    return status.detect_thread_anomalies(
        _read_global_status(spark, data_dir), train_before
    )


def lock_surge_forecast(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Train a model to predict the onset of a lock-wait surge one scrape ahead."""
    return forecast_surges(*_read_scrape_sources(spark, data_dir), train_before)


def _read_scrape_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "lock_waits", "global_status")


def _read_global_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "global_status")
