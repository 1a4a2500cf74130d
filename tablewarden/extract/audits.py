"""Audits that find rows the extract strategies miss or export twice."""

from datetime import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    greatest,
    lit,
    make_date,
    substring,
    when,
)

from tablewarden.functions.clock import DAY, period_start, time_since_midnight
from tablewarden.functions.columns import named, row_fingerprint
from tablewarden.operators.cleanse import cleanse
from tablewarden.operators.running import RunningAggregate, with_running
from tablewarden.sources.tables import small_table

_FIRST_YEAR, _LAST_YEAR = 1000, 9998


def find_missed_incremental_ids(
    df: DataFrame, key: str, created_column: str, run_time: time
) -> DataFrame:
    """Return ids that a daily incremental extract skips because the watermark passed them before they were inserted.

    ``first_run`` is the first run that could read the row, and ``mark_before`` is the watermark at the
    start of that run.
    """
    first_run = _next_run_time(named(created_column), run_time).alias("first_run")
    return (
        df.select(named(key), named(created_column), first_run)
        .join(
            _get_watermarks_before_runs(df, key, created_column, run_time), "first_run"
        )
        .filter(named(key) <= col("mark_before"))
        .select(named(key), named(created_column), "first_run", "mark_before")
        .distinct()
    )


def find_ids_changed_after_export(
    df: DataFrame, key: str, created_column: str, updated_column: str, run_time: time
) -> DataFrame:
    """Return ids exported by their first eligible run and updated at or after it. Later runs never re-extract them."""
    return (
        df.groupBy(named(key))
        .agg(
            _next_run_time(F.min(named(created_column)), run_time).alias("first_run"),
            F.max(named(updated_column)).alias("last_change"),
        )
        .join(
            _get_watermarks_before_runs(df, key, created_column, run_time), "first_run"
        )
        .filter(
            (named(key) > col("mark_before")) & (col("last_change") >= col("first_run"))
        )
        .select(named(key), "first_run", "last_change")
    )


def find_rows_missing_from_year_snapshots(
    df: DataFrame, key: str, issued_column: str, created_column: str, run_time: time
) -> DataFrame:
    """Return rows whose date string maps to no snapshot year, or that were created after that year's final snapshot."""
    year = col("snapshot_year")
    last_run = make_date(year + 1, lit(1), lit(1)).cast("timestamp_ntz") + lit(
        time_since_midnight(run_time)
    )
    reason = when(year.isNull(), "no_year").when(
        named(created_column) > last_run, "year_closed"
    )
    return (
        df.select(
            named(key),
            named(issued_column),
            named(created_column),
            snapshot_year(named(issued_column)).alias("snapshot_year"),
        )
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .distinct()
    )


def snapshot_year(date_str: Column) -> Column:
    """Return the year Y where ``'<Y>0101' <= date_str < '<Y+1>0101'`` in code point order, or null if there is none."""

    def is_on_or_after_year_start(year: Column) -> Column:
        return (year <= _LAST_YEAR + 1) & (
            concat(year.cast("string"), lit("0101")) <= date_str
        )

    year_prefix = substring(date_str, 1, 4).try_cast("int")
    # A string that does not start with four digits can still sort into a year's range; find it by binary search.
    fallback_year = aggregate(
        lit([2**bit for bit in reversed(range(_LAST_YEAR.bit_length()))]),
        lit(_FIRST_YEAR - 1),
        lambda year, step: when(
            is_on_or_after_year_start(year + step), year + step
        ).otherwise(year),
    )
    year = when(
        date_str.rlike(r"\A[0-9]{4}"),
        year_prefix - (~is_on_or_after_year_start(year_prefix)).cast("int"),
    ).otherwise(fallback_year)
    return when(
        (date_str >= f"{_FIRST_YEAR}0101") & (date_str < f"{_LAST_YEAR + 1}0101"), year
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys, classified as ``exact_copies``, ``spelling_only`` or ``conflict``."""
    # Group by row fingerprints to avoid shuffling long text values.
    fingerprint = array(*row_fingerprint(df))
    grouped_versions = cleanse(df.withColumn("_raw", fingerprint)).groupBy(
        named(key), "_raw", fingerprint.alias("_clean")
    )
    duplicate_kind = (
        when(col("raw_versions") == 1, "exact_copies")
        .when(col("clean_versions") == 1, "spelling_only")
        .otherwise("conflict")
    )
    return (
        grouped_versions.count()
        .groupBy(named(key))
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("raw_versions"),
            count_distinct("_clean").alias("clean_versions"),
        )
        .filter(col("row_count") > 1)
        .withColumn("kind", duplicate_kind)
    )


def find_id_gaps(df: DataFrame, key: str, watermark: int) -> DataFrame:
    """Return the ranges of unused ids from 1 to ``watermark``. A row committed later into a gap is never exported."""
    used_ids_df = df.select(named(key).cast("long").alias("id")).filter(
        col("id").between(1, watermark)
    )
    # Add id 0 as a sentinel so that a gap starting at 1 is detected.
    ids_df = used_ids_df.unionByName(
        small_table(df.sparkSession, [(0,)], "id bigint")
    ).distinct()
    aggregates = {"next_id": RunningAggregate(F.min, col("id"), inclusive=False)}
    return (
        with_running(ids_df, [], [desc("id")], aggregates)
        .withColumn("gap_last", coalesce(col("next_id") - 1, lit(watermark)))
        .filter(col("gap_last") > col("id"))
        .select(
            (col("id") + 1).alias("gap_first"),
            "gap_last",
            (col("gap_last") - col("id")).alias("missing_count"),
        )
    )


def _get_watermarks_before_runs(
    df: DataFrame, key: str, created_column: str, run_time: time
) -> DataFrame:
    """Return the starting watermark (``mark_before``) for each ``first_run``.

    The result has at most one row per calendar day, so it is small enough to broadcast.
    """
    first_run = _next_run_time(named(created_column), run_time).alias("first_run")
    runs_df = (
        df.filter(named(created_column).isNotNull())
        .groupBy(first_run)
        .agg(F.max(named(key)).alias("largest"))
    )
    aggregates = {"earlier": RunningAggregate(F.max, col("largest"), inclusive=False)}
    watermarks_df = with_running(
        runs_df, [], ["first_run"], aggregates, segment=F.year("first_run")
    )
    return broadcast(
        watermarks_df.select(
            "first_run", greatest("earlier", lit(0)).alias("mark_before")
        )
    )


def _next_run_time(timestamp: Column, run_time: time) -> Column:
    """Return the time of the first daily run strictly after ``timestamp``."""
    offset = time_since_midnight(run_time)
    return period_start(timestamp - lit(offset), DAY) + lit(DAY + offset)
