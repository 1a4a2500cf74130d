"""Deterministic fold assignment and size-limited sampling for training classifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, create_map, desc, lit, pmod, xxhash64

_HASH_RANGE = 1 << 40
# Oversample in the approximate pre-filter so that the exact limit rarely returns too few rows.
_OVERSAMPLING_FACTOR = 1.25


def in_fold(identifier: Column, fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo ``num_folds``, is ``fold``. A null id is in no fold."""
    return (crc32(identifier.cast("string")) % num_folds).eqNullSafe(fold)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows by row hash, so the result is independent of partitioning.

    Rows are counted first and then filtered during the scan, so only about ``limit`` rows are shuffled.
    """
    return (
        _downsample(df, lit(limit / max(df.count(), 1))).orderBy(_draw(df)).limit(limit)
    )


def stratified_sample(df: DataFrame, stratum_column: str, limit: int) -> DataFrame:
    """Sample like ``bounded_sample``, splitting ``limit`` evenly across the values of ``stratum_column``.

    The column must not contain nulls. If there are more than ``limit`` strata, the largest get one row each.
    """
    stratum_counts = (
        df.groupBy(stratum_column)
        .count()
        .orderBy(desc("count"), stratum_column)
        .limit(limit)
        .collect()
    )
    if not stratum_counts:
        return df
    rows_per_stratum = limit // len(stratum_counts)
    fractions = create_map(
        *(
            lit(item)
            for stratum, count in stratum_counts
            for item in (stratum, rows_per_stratum / count)
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy(stratum_column).orderBy(_draw(df))
    )
    sampled_df = _downsample(df, fractions[col(stratum_column)])
    return (
        sampled_df.withColumn("_place", row_number)
        .filter(col("_place") <= rows_per_stratum)
        .drop("_place")
    )


def _downsample(df: DataFrame, fraction: Column) -> DataFrame:
    return df.filter(
        _draw(df) < fraction * _OVERSAMPLING_FACTOR * _HASH_RANGE
    ).distinct()


def _draw(df: DataFrame) -> Column:
    return pmod(xxhash64(*df.columns), lit(_HASH_RANGE))
