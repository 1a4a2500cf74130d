"""Size metrics and maintenance tiers for the tables in a catalog snapshot."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, when

from tablewarden.functions.columns import any_of
from tablewarden.functions.numbers import rounded_ratio
from tablewarden.plans.sizing import broadcast_if_small

TABLE_KEYS = ["instance", "table_schema", "table_name"]
SNAPSHOT_KEYS = ["instance", "snapshot_ts"]

MIB = 2**20


class Tier(NamedTuple):
    """Thresholds for a maintenance tier. All three must be met, as a high free ratio alone reclaims little space."""

    name: str
    total_mib: int
    free_mib: int
    free_percent: int

    def is_met(self) -> Column:
        total, free = total_bytes(), col("data_free")
        return (
            (free >= self.free_mib * MIB)
            & (total >= max(self.total_mib * MIB, 1))
            & (free.cast("decimal(19,0)") * 100 >= total * self.free_percent)
        )


# Maintenance tiers, most urgent first. A table that matches none needs no maintenance.
OPTIMIZE_NOW = Tier("optimize_now", total_mib=1024, free_mib=128, free_percent=10)
REVIEW = Tier("review", total_mib=256, free_mib=32, free_percent=10)
MONITOR = Tier("monitor", total_mib=40, free_mib=4, free_percent=10)
HOLD = Tier("hold", total_mib=0, free_mib=4, free_percent=20)
TIERS = (OPTIMIZE_NOW, REVIEW, MONITOR, HOLD)
KEEP = "keep"

# Name patterns for tables that are expected to accumulate free space.
LOG_LIKE_WORDS = ("log", "session", "history")
LOG_LIKE_SUFFIX = "_h"


def filter_base_tables(catalog: DataFrame) -> DataFrame:
    return catalog.filter(col("table_type") == "BASE TABLE")


def get_latest_snapshot(catalog: DataFrame) -> DataFrame:
    """Return the rows of each server's most recent snapshot."""
    latest = catalog.groupBy("instance").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    return catalog.join(broadcast_if_small(latest), SNAPSHOT_KEYS, "semi")


def total_bytes() -> Column:
    """Return data size plus index size, as a decimal to avoid overflow."""
    return col("data_length").cast("decimal(19,0)") + col("index_length")


def to_mebibytes(size_bytes: Column) -> Column:
    return rounded_ratio(size_bytes, MIB, 24, 2)


def size_measures() -> list[Column]:
    """Return ``total_mb``, ``free_mb`` and ``free_pct``. The percentage is null for empty tables and may exceed 100."""
    free = col("data_free").cast("decimal(19,0)")
    return [
        to_mebibytes(total_bytes()).alias("total_mb"),
        to_mebibytes(free).alias("free_mb"),
        rounded_ratio(free * 100, total_bytes(), 24, 2).alias("free_pct"),
    ]


def tier() -> Column:
    """Return the first tier that a table matches, based on exact byte counts."""
    return coalesce(
        *(when(candidate.is_met(), candidate.name) for candidate in TIERS), lit(KEEP)
    )


def is_log_like(ignore_case: bool = False) -> Column:
    name = lower("table_name") if ignore_case else col("table_name")
    return any_of(map(name.contains, LOG_LIKE_WORDS)) | name.endswith(LOG_LIKE_SUFFIX)


def find_rebuild_candidates(catalog: DataFrame) -> DataFrame:
    """Return the InnoDB base tables in the review tier or above."""
    return filter_base_tables(catalog).filter(
        (col("engine") == "InnoDB") & REVIEW.is_met()
    )
