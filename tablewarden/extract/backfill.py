"""Backfill daily exports for many past dates with a single scan of the source.

The source keeps no history, so a backfilled export reflects the current state of its rows.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from tablewarden.extract.control import ControlTable
from tablewarden.extract.publish import get_daily_export_path, publish_by_column
from tablewarden.extract.settings import ExtractSettings
from tablewarden.extract.strategies import (
    CreatedLastDay,
    FullSnapshot,
    IdIncrement,
    YearSnapshot,
)
from tablewarden.functions.clock import DAY, timestamp_literal, time_since_midnight
from tablewarden.functions.columns import (
    any_of,
    nested_literal,
    count_below,
    named,
    row_hash,
)
from tablewarden.operators.cleanse import cleanse, distinct_rows
from tablewarden.operators.ranking import greatest_per_key
from tablewarden.sources.datasets import read_exports
from tablewarden.sources.files import Folder
from tablewarden.sources.tables import small_table

# Maps each logical date to the id bounds of its export: (exclusive lower, inclusive upper).
IdRanges = Mapping[date, tuple[int, int]]

_DAY_COLUMN = "export_day"


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return the dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def backfill(
    df: DataFrame,
    table: str,
    settings: ExtractSettings,
    days: Sequence[date],
    output: Folder,
    control: ControlTable | None = None,
) -> None:
    """Overwrite the exports of ``table`` for ``days``, leaving other days and all watermarks unchanged.

    For creation-time extracts, each day covers the rows from its run time up to the next day's. For id-based
    extracts, it covers the range recorded in ``control``, so only committed days can be backfilled.
    """
    if not days:
        raise ValueError("no days to rebuild")
    strategy = settings.tables[table]
    days = sorted(set(days))
    match strategy:
        case FullSnapshot():
            predicate, export_days = lit(True), lit(days)
        case YearSnapshot():
            by_year = groupby(days, lambda day: day.year)
            predicate, export_days = _first_match(
                [(strategy.in_year(year), list(group)) for year, group in by_year]
            )
        case CreatedLastDay():
            predicate, export_days = _assign_days_by_created_time(
                named(strategy.column), days, settings.run_time
            )
        case IdIncrement():
            predicate, export_days = _assign_days_by_id_range(
                strategy.key(df), _get_committed_id_ranges(table, days, control)
            )
    _rebuild_daily_exports(
        df.filter(predicate), export_days, table, settings, days, output
    )


def backfill_id_ranges(
    df: DataFrame,
    table: str,
    settings: ExtractSettings,
    ranges: IdRanges,
    output: Folder,
) -> None:
    """Overwrite the id-based export for each day in ``ranges``. A row in several ranges is published for each day."""
    predicate, export_days = _assign_days_by_id_range(
        settings.tables[table].key(df), ranges
    )
    _rebuild_daily_exports(
        df.filter(predicate), export_days, table, settings, list(ranges), output
    )


def get_logged_id_ranges(commits_df: DataFrame, table: str) -> IdRanges:
    """Return the table's latest id range per logical date from the commit log. A null ``from_id`` defaults to 0."""
    latest_df = greatest_per_key(
        commits_df.filter(col("table_name") == table), ["logical_date"], ["commit_no"]
    )
    return {
        row.logical_date: (row.from_id or 0, row.last_id) for row in latest_df.collect()
    }


def _rebuild_daily_exports(
    df: DataFrame,
    export_days: Column,
    table: str,
    settings: ExtractSettings,
    days: Sequence[date],
    output: Folder,
) -> None:
    """Deduplicate, cleanse and publish rows, exploding them by export day only after the shuffles."""
    strategy = settings.tables[table]
    deduped_df = distinct_rows(df, settings.collation)
    sort_cols = [named(strategy.order_by)] if strategy.order_by else []
    if sort_cols:
        deduped_df = deduped_df.repartitionByRange(*sort_cols, row_hash(df))
    exploded_df = deduped_df.withColumn(
        _DAY_COLUMN, explode(export_days)
    ).sortWithinPartitions(_DAY_COLUMN, *sort_cols)
    publish_days(cleanse(exploded_df), table, _DAY_COLUMN, output, also_empty=days)


def publish_days(
    df: DataFrame,
    table: str,
    day_column: str,
    output: Folder,
    also_empty: Sequence[date] = (),
) -> None:
    """Publish each day's rows to its export path. Days in ``also_empty`` with no rows get a header-only export."""
    publish_by_column(
        df,
        day_column,
        lambda day: get_daily_export_path(date.fromisoformat(day), table),
        output,
        map(str, also_empty),
    )


def describe_days(
    output: Folder,
    table: str,
    schema: StructType,
    days: Sequence[date],
    *metrics: Column,
) -> DataFrame:
    """Return ``logical_date``, ``path``, ``row_count`` and ``metrics`` per export. Metrics are null for empty days."""
    day_paths = [(day, get_daily_export_path(day, table)) for day in days]
    published_df = read_exports(output, [path for _, path in day_paths], schema)
    path = substring_index(output.relative_path(col("_metadata.file_path")), "/", 4)
    metrics_df = published_df.groupBy(path.alias("path")).agg(
        count("*").alias("row_count"), *metrics
    )
    summary_df = small_table(
        output.spark, day_paths, "logical_date date, path string"
    ).join(metrics_df, "path", "left")
    return summary_df.fillna(0, "row_count").select("logical_date", *metrics_df.columns)


def _first_match(cases: Sequence[tuple[Column, list[date]]]) -> tuple[Column, Column]:
    """Return a predicate matching any of the conditions, and the days for the first matching condition."""
    return any_of(cond for cond, _ in cases), coalesce(
        *(when(cond, lit(days)) for cond, days in cases)
    )


def _assign_days_by_created_time(
    created_at: Column, days: Sequence[date], run_time: time
) -> tuple[Column, Column]:
    start = datetime.combine(days[0], run_time)
    end = datetime.combine(days[-1], run_time) + DAY
    day = (created_at - lit(time_since_midnight(run_time))).cast("date")
    return (created_at >= timestamp_literal(start)) & (
        created_at < timestamp_literal(end)
    ) & day.isin(days), array(day)


def _get_committed_id_ranges(
    table: str, days: Sequence[date], control: ControlTable | None
) -> IdRanges:
    predicate = (
        (col("table_name") == table)
        & col("logical_date").isin(days)
        & col("last_id").isNotNull()
    )
    exports = control.exports().filter(predicate).collect() if control else []
    if missing_days := set(days) - {export.logical_date for export in exports}:
        raise ValueError(
            f"{table} has no committed id range for {', '.join(sorted(map(str, missing_days)))}"
        )
    return {export.logical_date: (export.from_id, export.last_id) for export in exports}


def _assign_days_by_id_range(key: Column, ranges: IdRanges) -> tuple[Column, Column]:
    """Return a min/max filter on ``key`` and the days whose ranges contain it, using binary search on the bounds."""
    boundaries = sorted({bound for bounds in ranges.values() for bound in bounds}) or [
        0
    ]
    days_by_bucket = [
        [day.isoformat() for day, (low, high) in ranges.items() if low < bound <= high]
        for bound in boundaries
    ]
    bucket_index = count_below(
        nested_literal(boundaries, "array<long>"), len(boundaries), key
    )
    return (key > boundaries[0]) & (key <= boundaries[-1]), get(
        nested_literal(days_by_bucket, "array<array<date>>"), bucket_index
    )
