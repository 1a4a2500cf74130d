"""Size checks for choosing between a cheap plan for small data and a plan that scales."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tablewarden.operators.combine import join_null_safe


class SizeLimit(NamedTuple):
    """A size limit that can be overridden by the session setting ``name``."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Per-task limits on the rows to sort for one key and the edges to search for one graph.
MAX_GROUP_ROWS = SizeLimit("spark.tablewarden.maxGroupRows", 100_000)
MAX_GRAPH_EDGES = SizeLimit("spark.tablewarden.maxGraphEdges", 500_000)
# Maximum row count for broadcasting a narrow table.
MAX_BROADCAST_ROWS = SizeLimit("spark.tablewarden.maxBroadcastRows", 200_000)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], limit: SizeLimit = MAX_GROUP_ROWS
) -> DataFrame | None:
    """Return the keys whose row count exceeds ``limit``, or None. Costs one pre-aggregated pass over the keys."""
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    hot_keys, count = _measure_join_side(
        group_sizes.filter(col("_size") > limit.of(df.sparkSession))
    )
    return hot_keys if count else None


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str], limit: SizeLimit = MAX_GROUP_ROWS
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows of groups that fit in one task and rows of hot keys (None if there are none)."""
    hot_keys = find_hot_keys(df, keys, limit)
    if hot_keys is None:
        return df, None
    return join_null_safe(df, hot_keys, keys, "anti"), join_null_safe(
        df, hot_keys, keys, "semi"
    )


def fits_broadcast(df: DataFrame) -> bool:
    limit = MAX_BROADCAST_ROWS.of(df.sparkSession)
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is within the row limit; otherwise the join shuffles.

    Adaptive query execution only learns one side's size after it has started shuffling the other side too.
    Checking the size first avoids shuffling the large table.
    """
    return _measure_join_side(df)[0]


def prefilter(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter ``df`` to the keys in ``lookup_df`` as it is read, using a broadcast semi join.

    Returns ``df`` unchanged if there are too many keys to broadcast.
    """
    lookup_keys, count = _measure_join_side(lookup_df.select(*keys).distinct())
    return (
        df.join(lookup_keys, list(keys), "semi")
        if count <= MAX_BROADCAST_ROWS.of(df.sparkSession)
        else df
    )


def _measure_join_side(df: DataFrame) -> tuple[DataFrame, int]:
    """Return ``df``, with a broadcast hint if it fits, and its row count capped at the broadcast limit plus one."""
    spark = df.sparkSession
    limit = MAX_BROADCAST_ROWS.of(spark)
    arrow_table = df.limit(limit + 1).toArrow()
    if len(arrow_table) <= limit:
        df = broadcast(spark.createDataFrame(arrow_table, df.schema))
    return df, len(arrow_table)
