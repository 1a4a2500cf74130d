"""Skew-tolerant top-N selection, ranking and row numbering."""

from collections import Counter
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    rank,
    shiftright,
    struct,
)

from tablewarden.functions.columns import named, order_numeric_keys_first, row_hash
from tablewarden.operators.combine import join_null_safe
from tablewarden.operators.running import RunningAggregate, with_running
from tablewarden.plans.checkpoints import materialize
from tablewarden.plans.sizing import split_by_hot_keys
from tablewarden.sources.tables import small_table

_LONG_LIST = 100
_SALT_BUCKETS = 64
# monotonically_increasing_id stores the row index within a partition in its low 33 bits.
_ROW_BITS = 33


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``by`` per key, with nulls lowest. Pre-aggregates before the shuffle."""
    payload = struct(*(named(name) for name in rows.columns if name not in keys))
    grouped = rows.groupBy(*map(named, order_numeric_keys_first(rows, keys)))
    max_rows = grouped.agg(max_by(payload, struct(*by)).alias("_winner"))
    return max_rows.select(*map(named, keys), "_winner.*").select(
        *map(named, rows.columns)
    )


def top_n(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order_by`` and numbered from 1 in ``rank_col``.

    Spark applies the limit before the shuffle, so each task contributes at most ``n`` rows for a hot key.
    For large ``n``, the keys are salted and each salt bucket is limited first.
    """

    def limit_per_group(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    keys = order_numeric_keys_first(rows, keys)
    if n > _LONG_LIST:
        rows = limit_per_group(rows, *keys, pmod(row_hash(rows), _SALT_BUCKETS))
    return limit_per_group(rows, *keys)


def with_rank(
    rows: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    rank_col: str,
    descending: bool = False,
) -> DataFrame:
    """Rank rows from 1 within ``keys``. Nulls sort lowest; ties share the minimum rank and leave gaps.

    Hot keys are aggregated to their distinct sort values, and ranks are derived from the running row count.
    """
    order_by = [desc(column) if descending else asc(column) for column in by]
    small_df, hot_df = split_by_hot_keys(rows, keys)
    window = Window.partitionBy(*order_numeric_keys_first(rows, keys)).orderBy(
        *order_by
    )
    ranked = small_df.withColumn(rank_col, rank().over(window).cast("long"))
    if hot_df is None:
        return ranked
    tie_counts = materialize(
        hot_df.groupBy(*keys, *by).agg(F.count("*").alias("_ties"))
    )
    running_counts = with_running(
        tie_counts, keys, order_by, {"_so_far": RunningAggregate(F.sum, col("_ties"))}
    )
    ranks = running_counts.select(
        *keys, *by, (col("_so_far") - col("_ties") + 1).alias(rank_col)
    )
    return ranked.unionByName(join_null_safe(hot_df, ranks, [*keys, *by]))


def number_rows(
    rows: DataFrame, section: str | None = None
) -> tuple[DataFrame, Counter[Any]]:
    """Checkpoint rows in their current order and add a consecutive, zero-based ``position``.

    Numbering restarts for each value of ``section``, whose rows must be contiguous. The rows are not
    shuffled: they are numbered within each partition, then shifted by one offset per partition and
    section to account for preceding rows. Also returns the row count of each section.
    """
    indexed = materialize(
        rows.withColumn("_row", monotonically_increasing_id())
    ).withColumns(
        {
            "_partition": shiftright("_row", _ROW_BITS),
            "_section": col(section) if section else lit(0),
        }
    )
    id_ranges = (
        indexed.groupBy("_partition", "_section")
        .agg(F.min("_row"), F.count("*"))
        .collect()
    )

    section_sizes, offsets = Counter(), []
    for partition, key, first_row_id, count in sorted(
        id_ranges, key=lambda id_range: id_range[2]
    ):
        offsets.append((partition, key, section_sizes[key] - first_row_id))
        section_sizes[key] += count

    schema = indexed.select("_partition", "_section").schema.add("_shift", "long")
    numbered = (
        indexed.join(
            broadcast(small_table(rows.sparkSession, offsets, schema)),
            ["_partition", "_section"],
        )
        .withColumn("position", col("_row") + col("_shift"))
        .drop("_row", "_partition", "_section", "_shift")
    )
    return numbered, section_sizes
