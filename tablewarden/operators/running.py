"""Running aggregates that avoid processing all of a key's rows in one task.

A window partitioned by key sorts all of that key's rows in a single task. This module splits the rows
into consecutive segments instead. Each segment is scanned independently, starting from a seed row that
holds the aggregate of all preceding segments.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from tablewarden.functions.columns import order_numeric_keys_first
from tablewarden.plans.checkpoints import materialize
from tablewarden.plans.sizing import split_by_hot_keys


class RunningAggregate(NamedTuple):
    """``F.sum``, ``F.max`` or ``F.min`` of a value over preceding rows and, if ``inclusive``, the current row."""

    aggregate: Callable[[Column], Column]
    value: Column
    inclusive: bool = True

    def over(self, window: WindowSpec) -> Column:
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.inclusive else -1
        )
        return self.aggregate(self.value).over(frame)


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    segment: Column | None = None,
) -> DataFrame:
    """Add running aggregates within ``keys``, sorted by ``order_by``, which must have no ties.

    ``segment`` must be non-decreasing in that order and split each key into segments of bounded size,
    such as the day of a time series. If it is omitted, hot keys (or the whole table, when there are no keys)
    are range-partitioned on sampled boundaries.
    """
    if segment is not None:
        return _scan_segments(
            df.withColumn("_segment", segment), keys, order_by, aggregates
        )
    if not keys:
        return _scan_ranges(df, keys, order_by, aggregates)
    small_df, hot_df = split_by_hot_keys(df, keys)
    window = Window.partitionBy(*order_numeric_keys_first(df, keys)).orderBy(*order_by)
    result = small_df.withColumns(
        {name: agg.over(window) for name, agg in aggregates.items()}
    )
    return (
        result
        if hot_df is None
        else result.unionByName(_scan_ranges(hot_df, keys, order_by, aggregates))
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str] = (),
    segment: Column | None = None,
) -> DataFrame:
    """Add ``previous``, a struct of ``time_col`` and ``columns`` from the key's preceding row, if there is one."""
    preceding = RunningAggregate(F.max, struct(time_col, *columns), inclusive=False)
    return with_running(df, keys, [time_col], {"previous": preceding}, segment)


def _scan_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Sampled range boundaries are nondeterministic, so materialize the partitioning before it is read twice.
    ranges = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_segment", spark_partition_id()
        )
    )
    return _scan_segments(ranges, keys, order_by, aggregates)


def _scan_segments(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    values = df.withColumns({name: agg.value for name, agg in aggregates.items()})
    column_aggs = {
        name: agg._replace(value=col(name)) for name, agg in aggregates.items()
    }

    across_segments = Window.partitionBy(*keys).orderBy("_segment")
    seed_rows = (
        values.groupBy(*keys, "_segment")
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in column_aggs.items())
        )
        .withColumns(
            {
                name: agg._replace(inclusive=False).over(across_segments)
                for name, agg in column_aggs.items()
            }
        )
    )

    within_segment = Window.partitionBy("_segment", *keys).orderBy("_is_row", *order_by)
    return (
        values.withColumn("_is_row", lit(True))
        .unionByName(
            seed_rows.withColumn("_is_row", lit(False)), allowMissingColumns=True
        )
        .withColumns(
            {name: agg.over(within_segment) for name, agg in column_aggs.items()}
        )
        .filter("_is_row")
        .drop("_segment", "_is_row")
    )
