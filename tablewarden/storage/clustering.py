"""Clustering of Parquet tables so that lookups can skip most files using min/max statistics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    getbit,
    lit,
    pmod,
    row_number,
    shiftleft,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tablewarden.functions.columns import count_below, named
from tablewarden.functions.numbers import div, sum_or_zero
from tablewarden.plans.checkpoints import materialize
from tablewarden.session import temporary_settings
from tablewarden.sources.files import publish_parquet

RANGE, Z_ORDER = "range", "zorder"

# Z-ordering splits each column into 2 ** 10 quantile buckets, with boundaries taken from a bounded sample.
_CELL_BITS, _SAMPLE_ROWS = 10, 50_000
WRITE_SETTINGS = {
    # Spark's default timestamp encoding (INT96) has no min/max statistics.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.files.maxRecordsPerFile": "0",
}


@dataclass(frozen=True)
class Clustering:
    """The lookup ``columns`` to cluster a table by, and the sort ``order`` to use.

    ``range`` sorts by the columns lexicographically, which is best for lookups that filter on the leading columns.
    ``zorder`` interleaves the rank bits of up to six columns, so that a filter on any one of them can skip files.
    """

    columns: Sequence[str]
    order: str = RANGE

    def __post_init__(self) -> None:
        if self.order not in (RANGE, Z_ORDER) or (
            self.order == Z_ORDER and len(self.columns) * _CELL_BITS > 63
        ):
            raise ValueError(
                f"the order is {RANGE!r}, or {Z_ORDER!r} of up to six columns"
            )

    def arrange(
        self, df: DataFrame, num_partitions: int, partition_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Range-partition a Parquet table evenly by ``partition_cols``, then by the clustering keys.

        Rows are also sorted within partitions to enable row group skipping. Ties are broken by a hash of each row's
        source position, so even a heavily skewed key is spread over as many partitions as it needs.
        """
        keys = list(map(named, self.columns))
        salted = df.withColumn(
            "_place", xxhash64("_metadata.file_path", "_metadata.row_index")
        )
        if self.order == Z_ORDER:
            salted = _with_z_value(salted, keys)
            keys = [col("_z"), *keys]
        keys = [*map(named, partition_cols), *keys]
        clustered = salted.repartitionByRange(
            num_partitions, *keys, "_place"
        ).sortWithinPartitions(*keys)
        return clustered.select(*map(named, df.columns))


def cluster(
    spark: SparkSession,
    source: str,
    target: str,
    clustering: Clustering,
    num_files: int,
) -> DataFrame:
    """Rewrite ``source`` to ``target`` as at most ``num_files`` files with similar row counts, and return the result.

    Preserves the schema and all rows, including duplicates. Requires one shuffle and does not modify the source. The
    target is unpartitioned; to preserve partition folders, pass the clustering to ``compaction.compact``.
    """
    clustered = clustering.arrange(
        spark.read.parquet(source, mergeSchema=True), num_files
    )
    with temporary_settings(spark, WRITE_SETTINGS):
        return publish_parquet(clustered, target)


def get_file_bounds(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each file's row count and min/max structs (``least``, ``greatest``), numbering files from 1 by name."""
    aggs = {"least": F.min, "greatest": F.max}
    bounds = (
        struct(*(agg(named(name)).alias(name) for name in columns)).alias(bound)
        for bound, agg in aggs.items()
    )
    files = df.groupBy(col("_metadata.file_name").alias("file")).agg(
        count("*").alias("row_count"), *bounds
    )
    return files.select(row_number().over(Window.orderBy("file")).alias("file_no"), "*")


def describe_lookups(
    df: DataFrame, key: str, time_col: str, day_col: str, **sums: Column
) -> DataFrame:
    """Report file skipping for lookups of each ``key``, per day of ``time_col`` and across all days (a null day).

    Returns each lookup's ``row_count`` and ``sums``, the ``file_nos`` that contain its rows with their ``file_rows``,
    and the number of ``candidate_files`` that min/max bounds cannot prune. The bounds take one small row per file.
    """
    bounds = materialize(get_file_bounds(df, [key, time_col]))
    row_date = named(time_col).cast("date")
    metrics = {"row_count": lit(1), **sums}
    by_day = df.groupBy(
        named(key), row_date.alias(day_col), col("_metadata.file_name").alias("file")
    )
    rollup_days = array_distinct(array(named(day_col), lit(None)))
    totals = [sum_or_zero(name).alias(name) for name in metrics]
    lookups = (
        by_day.agg(*(F.sum(metric).alias(name) for name, metric in metrics.items()))
        .join(bounds.select("file", "file_no"), "file")
        .withColumn(day_col, explode(rollup_days))
        .groupBy(key, day_col, "file_no")
        .agg(*totals)
        .groupBy(key, day_col)
        .agg(
            *totals,
            sort_array(collect_list(struct("file_no", "row_count"))).alias("holders"),
        )
        .withColumn(
            "bounds", bounds.agg(collect_list(struct("least", "greatest"))).scalar()
        )
    )

    def is_candidate_file(file_bounds: Column) -> Column:
        lower = file_bounds["least"]
        upper = file_bounds["greatest"]
        day_matches = named(day_col).isNull() | named(day_col).between(
            lower[time_col].cast("date"), upper[time_col].cast("date")
        )
        return named(key).between(lower[key], upper[key]) & day_matches

    return lookups.select(
        key,
        day_col,
        *metrics,
        col("holders.file_no").alias("file_nos"),
        col("holders.row_count").alias("file_rows"),
        size(F.filter("bounds", is_candidate_file)).alias("candidate_files"),
    )


def _with_z_value(salted: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Add the Z-order value ``_z``. Quantile buckets give all columns equal weight regardless of type or skew."""
    names = [f"_cell_{index}" for index in range(len(keys))]
    sample = salted.filter(pmod("_place", lit(salted.count() // _SAMPLE_ROWS + 1)) == 0)
    sorted_samples = materialize(
        sample.agg(
            *(
                sort_array(collect_list(key)).alias(name)
                for key, name in zip(keys, names)
            )
        )
    )
    bits = (
        shiftleft(getbit(name, lit(bit)).cast("long"), bit * len(names) + shift)
        for shift, name in enumerate(reversed(names))
        for bit in range(_CELL_BITS)
    )
    return (
        salted.withColumns(
            {name: sorted_samples.select(name).scalar() for name in names}
        )
        .withColumns(
            {name: _quantile_bucket(col(name), key) for name, key in zip(names, keys)}
        )
        .withColumn("_z", sum(bits))
        .drop(*names)
    )


def _quantile_bucket(sample: Column, value: Column) -> Column:
    rank = count_below(sample, 2 * _SAMPLE_ROWS, value)
    return div(shiftleft(rank, _CELL_BITS), size(sample) + 1)
