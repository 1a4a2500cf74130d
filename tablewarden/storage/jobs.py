"""Storage reporting jobs that read fleet tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewarden.functions.numbers import INTEGER_DECIMAL_TYPE
from tablewarden.sources.files import output_folder
from tablewarden.sources.tables import read_table, read_tables
from tablewarden.storage import clustering, history, planning, reports
from tablewarden.storage.audit import run_audit


def fragmentation_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each current base table as rebuild, review, monitor, hold or keep, and save the audit."""
    return run_audit(
        _read_catalog(spark, data_dir), output_folder(spark, output, "audit")
    ).tables


def fragmentation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each base table's size and free space per server and snapshot, most fragmented first."""
    return reports.rank_by_fragmentation(_read_catalog(spark, data_dir))


def optimize_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rebuild candidates with their OPTIMIZE TABLE statements."""
    return reports.generate_rebuild_statements(_read_catalog(spark, data_dir))


def log_like_tables(
    spark: SparkSession, data_dir: str, ignore_case: bool = False
) -> DataFrame:
    """Report log, session and history tables separately, since they are expected to accumulate free space."""
    return reports.find_log_like_tables(_read_catalog(spark, data_dir), ignore_case)


def fragmentation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize table count, size and free space per tier and overall, for each server and snapshot."""
    return reports.summarize_tiers(_read_catalog(spark, data_dir))


def fragmentation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track changes in each table's size, free space and tier between consecutive measurements."""
    return history.compute_size_trend(_read_catalog(spark, data_dir))


def monitor_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of monitor-tier tables at their one-month recheck."""
    return history.find_rechecks(_read_catalog(spark, data_dir))


def table_growth_forecast(
    spark: SparkSession, data_dir: str, days_ahead: int = 30
) -> DataFrame:
    """Forecast each table's size and free space from its linear growth trend."""
    return history.forecast_growth(_read_catalog(spark, data_dir), days_ahead)


def reclaim_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each server's tables by reclaimable space, to prioritize rebuilds when disk space is low."""
    return planning.rank_by_reclaimable_space(_read_catalog(spark, data_dir))


def optimize_quiet_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the least disruptive hour of day to rebuild each candidate table."""
    return planning.find_quiet_hours(
        *read_tables(spark, data_dir, "table_catalog", "perf_events")
    )


def cluster_event_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    columns: str = "instance,started_at",
    files: int = 32,
    order: str = clustering.RANGE,
) -> DataFrame:
    """Cluster the event log for lookups by server, or by server and day, and report file skipping metrics."""
    source = f"{data_dir}/perf_events.parquet"
    target = output_folder(spark, output, "cluster") / "perf_events.parquet"
    events = clustering.cluster(
        spark, source, target, clustering.Clustering(columns.split(","), order), files
    )
    timer = col("timer_wait").cast(INTEGER_DECIMAL_TYPE)
    return clustering.describe_lookups(
        events, "instance", "started_at", "event_date", timer_sum=timer
    )


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "table_catalog")
