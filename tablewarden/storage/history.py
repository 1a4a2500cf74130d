"""Size trends and growth forecasts for base tables across catalog snapshots."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    regr_slope,
    struct,
)

from tablewarden.functions.clock import (
    DAY,
    MICROSECOND,
    timestamp_literal,
    micros_between,
)
from tablewarden.operators.combine import union_all
from tablewarden.operators.running import RunningAggregate, with_previous, with_running
from tablewarden.storage.catalog import (
    MIB,
    MONITOR,
    TABLE_KEYS,
    filter_base_tables,
    tier,
    total_bytes,
)

_MEASUREMENT_KEY = ["instance", "snapshot_ts", "table_schema", "table_name"]


def recheck_due() -> Column:
    """Return when a monitor-tier table is due for a recheck: one calendar month after the snapshot."""
    return col("snapshot_ts") + expr("INTERVAL 1 MONTH")


def compute_size_trend(catalog: DataFrame) -> DataFrame:
    """Return each measurement's tier and the change in bytes since the table's previous measurement, however old."""
    measurements = with_previous(
        _select_measurements(catalog),
        TABLE_KEYS,
        "snapshot_ts",
        ["tier", "total", "data_free"],
    )
    return measurements.select(
        *_MEASUREMENT_KEY,
        "tier",
        col("previous.snapshot_ts").alias("previous_ts"),
        col("previous.tier").alias("previous_tier"),
        (col("total") - col("previous.total")).cast("long").alias("total_change"),
        (col("data_free") - col("previous.data_free")).alias("free_change"),
    )


def find_rechecks(catalog: DataFrame) -> DataFrame:
    """Match each monitor-tier measurement to the table's first measurement at or after its recheck due time."""
    measurements = _select_measurements(catalog)
    monitored = measurements.filter(col("tier") == MONITOR.name).withColumn(
        "time", recheck_due()
    )
    candidates = measurements.select(
        *TABLE_KEYS,
        col("snapshot_ts").alias("time"),
        struct("snapshot_ts", "tier", "data_free").alias("answer"),
    )
    # Forward as-of join: in descending time order, the running min is the first measurement at or after the due time.
    newest_first = [desc("time"), col("snapshot_ts").asc_nulls_first()]
    running_min = {"recheck": RunningAggregate(F.min, col("answer"))}
    timeline = with_running(
        union_all([monitored, candidates]), TABLE_KEYS, newest_first, running_min
    )
    return timeline.filter(col("snapshot_ts").isNotNull()).select(
        *_MEASUREMENT_KEY,
        col("recheck.snapshot_ts").alias("recheck_ts"),
        col("recheck.tier").alias("recheck_tier"),
        (col("recheck.data_free") - col("data_free")).alias("free_change"),
    )


def forecast_growth(
    catalog: DataFrame, days_ahead: float = 30, min_measurements: int = 3
) -> DataFrame:
    """Forecast each table's size and free space by linear regression, ``days_ahead`` days past its last measurement."""
    measurements = filter_base_tables(catalog).dropna(
        subset=["data_length", "index_length", "data_free"]
    )
    day = micros_between(
        timestamp_literal(datetime(2000, 1, 1)), col("snapshot_ts")
    ) / (DAY / MICROSECOND)

    def forecast(size_bytes: Column) -> Column:
        size_mb = size_bytes.cast("double") / MIB
        days_from_mean = F.max("day") + days_ahead - avg("day")
        return greatest(
            avg(size_mb) + regr_slope(size_mb, "day") * days_from_mean, lit(0.0)
        )

    return (
        measurements.withColumn("day", day)
        .groupBy(*TABLE_KEYS)
        .agg(
            count("*").alias("measurement_count"),
            F.max("snapshot_ts").alias("last_ts"),
            forecast(total_bytes()).alias("forecast_total_mb"),
            forecast(col("data_free")).alias("forecast_free_mb"),
        )
        .filter(col("measurement_count") >= min_measurements)
    )


def _select_measurements(catalog: DataFrame) -> DataFrame:
    return filter_base_tables(catalog).select(
        *_MEASUREMENT_KEY,
        tier().alias("tier"),
        total_bytes().alias("total"),
        "data_free",
    )
