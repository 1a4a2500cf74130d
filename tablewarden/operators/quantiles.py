"""Exact integer quantiles, without sorting or holding all of a group's values in one task."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    try_add,
    try_subtract,
    when,
)

from tablewarden.operators.combine import join_null_safe

MEDIAN = Fraction(1, 2)

_SKETCH_ACCURACY = 10_000
_RANK_MARGIN = 5 / _SKETCH_ACCURACY
# The sketch stores doubles; this bounds the rounding error of converting a bigint to a double.
_VALUE_MARGIN = 1024


def with_quantile(
    histogram: DataFrame,
    keys: Sequence[str],
    value: Column,
    weight_col: str,
    quantile: Fraction,
) -> DataFrame:
    """Add the group's quantile bounds to each row of a histogram that has few rows per group.

    ``lower`` is the smallest value whose cumulative weight fraction is at least ``quantile``, and ``upper``
    is the smallest whose fraction exceeds it. For the median, they are the two middle values.
    """
    window = Window.partitionBy(*keys)
    cum_weight = F.sum(weight_col).over(window.orderBy(value)) * quantile.denominator
    target_weight = F.sum(weight_col).over(window) * quantile.numerator
    surplus = col("_surplus")
    bounds = {
        "lower": F.min(when(surplus >= 0, value)).over(window),
        "upper": F.min(when(surplus > 0, value)).over(window),
    }
    return (
        histogram.withColumn("_surplus", cum_weight - target_weight)
        .withColumns(bounds)
        .drop("_surplus")
    )


def exact_quantile(
    df: DataFrame, keys: Sequence[str], value_col: str, quantile: Fraction
) -> DataFrame:
    """Return each group's non-null ``count`` and its ``lower`` and ``upper`` bounds (see ``with_quantile``).

    An approximate percentile sketch bounds the quantile. Clamping values to that range preserves the ranks
    inside it and leaves a histogram of about a thousandth of the group for the exact computation.
    """
    values = df.select(*keys, col(value_col).cast("long").alias("_value")).filter(
        col("_value").isNotNull()
    )
    percentiles = [max(0.0, quantile - _RANK_MARGIN), min(1.0, quantile + _RANK_MARGIN)]
    bounds = values.groupBy(*keys).agg(
        percentile_approx("_value", percentiles, _SKETCH_ACCURACY).alias("_ends")
    )
    low = try_subtract(col("_ends")[0], lit(_VALUE_MARGIN))
    high = try_add(col("_ends")[1], lit(_VALUE_MARGIN))
    histogram = (
        join_null_safe(values, bounds, keys)
        .groupBy(*keys, least(greatest("_value", low), high).alias("_value"))
        .agg(count("*").alias("_weight"))
    )
    return (
        with_quantile(histogram, keys, col("_value"), "_weight", quantile)
        .groupBy(*keys, "lower", "upper")
        .agg(F.sum("_weight").alias("count"))
    )
