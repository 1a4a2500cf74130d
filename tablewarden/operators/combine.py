"""Union and join helpers that the DataFrame API does not provide."""

from collections.abc import Iterable, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, explode, lit

from tablewarden.functions.clock import period_number
from tablewarden.functions.columns import named


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    is_small: bool = False,
) -> DataFrame:
    """Join ``rows`` to an aggregated ``lookup`` that has one row per key.

    A direct join would reuse the aggregation's partitioning, leaving a hot key in a single task. The extra
    shuffle lets adaptive query execution see the lookup's actual size and either broadcast it or split the
    skewed partition. Set ``is_small`` to broadcast a lookup that is already known to be small enough.
    """
    return rows.join(
        broadcast(lookup) if is_small else lookup.hint("rebalance"), list(keys), how
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    conditions = [
        named(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_lookback(
    events: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    event_time: str,
    probe_time: str,
    lookback: timedelta,
) -> DataFrame:
    """Range join probes to events on ``keys`` where ``probe_time - lookback < event_time <= probe_time``.

    A time bucket of length ``lookback`` is added to the join key, so each event is compared only with probes
    from two buckets and hot keys are distributed across tasks.
    """
    event_ts = col(event_time)
    probe_ts = col(probe_time)
    probe_bucket = period_number(probe_ts, lookback)
    return (
        events.withColumn("_period", period_number(event_ts, lookback))
        .join(
            probes.withColumn(
                "_period", explode(array(probe_bucket - 1, probe_bucket))
            ),
            [*keys, "_period"],
        )
        .filter((event_ts > probe_ts - lit(lookback)) & (event_ts <= probe_ts))
        .drop("_period")
    )
