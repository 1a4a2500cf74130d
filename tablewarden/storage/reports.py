"""Fragmentation reports for every server and snapshot in a table catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    format_string,
    inline,
    lit,
    struct,
    when,
)

from tablewarden.functions.numbers import sum_or_zero
from tablewarden.operators.ranking import with_rank
from tablewarden.storage.catalog import (
    KEEP,
    SNAPSHOT_KEYS,
    TIERS,
    filter_base_tables,
    is_log_like,
    to_mebibytes,
    size_measures,
    tier,
    total_bytes,
    find_rebuild_candidates,
)

_SCHEMA_SNAPSHOT_KEY = [*SNAPSHOT_KEYS, "table_schema"]


def rank_by_fragmentation(catalog: DataFrame) -> DataFrame:
    """Return each base table's size and free space, ranked within its schema with the most fragmented first."""
    return _rank_within_schema(
        filter_base_tables(catalog), ["free_mb", "free_pct"], col("engine")
    )


def generate_rebuild_statements(catalog: DataFrame) -> DataFrame:
    """Return the rebuild candidates with their ``OPTIMIZE TABLE`` statements."""
    statement = format_string("OPTIMIZE TABLE `%s`.`%s`;", "table_schema", "table_name")
    return _rank_within_schema(
        find_rebuild_candidates(catalog),
        ["free_mb", "total_mb"],
        statement.alias("optimize_sql"),
    )


def find_log_like_tables(catalog: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Return the size and free space of log, session and history tables and views."""
    return _rank_within_schema(
        catalog.filter(is_log_like(ignore_case)), ["free_mb", "free_pct"]
    )


def summarize_tiers(catalog: DataFrame) -> DataFrame:
    """Aggregate base table count, size and free space per tier, including empty tiers and an ``all`` total."""

    def aggregate_tier(name: str, in_tier: Column) -> Column:
        return struct(
            lit(name).alias("tier"),
            count_if(in_tier).alias("table_count"),
            sum_or_zero(when(in_tier, col("total"))).alias("total"),
            sum_or_zero(when(in_tier, col("free"))).alias("free"),
        )

    tier_names = [*(candidate.name for candidate in TIERS), KEEP]
    summaries = [
        *(aggregate_tier(name, col("tier") == name) for name in tier_names),
        aggregate_tier("all", lit(True)),
    ]
    return (
        filter_base_tables(catalog)
        .withColumns(
            {
                "tier": tier(),
                "total": total_bytes(),
                "free": col("data_free").cast("decimal(19,0)"),
            }
        )
        .groupBy(*SNAPSHOT_KEYS)
        .agg(array(*summaries).alias("lines"))
        .select(*SNAPSHOT_KEYS, inline("lines"))
        .withColumns(
            {
                "total_mb": to_mebibytes(col("total")),
                "free_mb": to_mebibytes(col("free")),
            }
        )
        .drop("total", "free")
    )


def _rank_within_schema(
    tables: DataFrame, by: list[str], *extra_cols: Column
) -> DataFrame:
    table_sizes = tables.select(
        *_SCHEMA_SNAPSHOT_KEY, "table_name", *size_measures(), *extra_cols
    )
    return with_rank(
        table_sizes, _SCHEMA_SNAPSHOT_KEY, by, "report_rank", descending=True
    )
