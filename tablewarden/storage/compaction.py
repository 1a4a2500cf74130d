"""Small-file compaction for Parquet tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, regexp_replace, xxhash64

from tablewarden.functions.columns import named
from tablewarden.functions.numbers import sum_or_zero
from tablewarden.plans.sizing import broadcast_if_small
from tablewarden.session import temporary_settings
from tablewarden.sources.files import Folder, list_data_files, publishing
from tablewarden.sources.tables import small_table
from tablewarden.storage.catalog import MIB
from tablewarden.storage.clustering import WRITE_SETTINGS, Clustering


@dataclass(frozen=True)
class CompactionPolicy:
    """Target file size and compaction thresholds. As with table rebuilds, both absolute and relative minimums apply."""

    file_bytes: int = 128 * MIB
    min_files_saved: int = 32
    min_percent_saved: int = 10

    def wanted_files(self, table_bytes: int) -> int:
        return max(1, ceil(table_bytes / self.file_bytes))

    def is_worthwhile(self, num_files: int, *partition_bytes: int) -> bool:
        files_saved = num_files - sum(map(self.wanted_files, partition_bytes))
        return (
            files_saved >= self.min_files_saved
            and 100 * files_saved >= self.min_percent_saved * num_files
        )


class CompactionResult(NamedTuple):
    # Path for subsequent reads: the target if the table was rewritten, otherwise the source.
    path: str
    rewritten: bool
    files_before: int
    bytes_before: int
    files_after: int


def compact(
    spark: SparkSession,
    source: str,
    target: str,
    policy: CompactionPolicy = CompactionPolicy(),
    clustering: Clustering | None = None,
) -> CompactionResult:
    """Compact ``source`` into ``target`` if the policy's thresholds are met, preserving the schema and rows.

    The source is never modified, and the target is published only once complete. The target has the merged schema of
    all files and the same partitions, each compacted independently. With ``clustering``, the rows of each partition
    are also clustered, which can add one file per partition.
    """
    partitions = _get_folder_stats(spark, source)
    num_files = sum(row.files for row in partitions)
    sizes = [row.bytes for row in partitions]
    if not policy.is_worthwhile(num_files, *sizes):
        return CompactionResult(source, False, num_files, sum(sizes), num_files)
    # Read partition values as strings so that the output folder names match the source.
    with temporary_settings(
        spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}
    ):
        df = spark.read.parquet(source, mergeSchema=True)
    partition_cols = [
        unquote(segment.partition("=")[0])
        for segment in partitions[0].folder.split("/")
        if "=" in segment
    ]
    target_file_counts = {
        row.folder: policy.wanted_files(row.bytes) for row in partitions
    }
    if not partition_cols and list(target_file_counts) != [""]:
        raise ValueError(
            f"{source} has folders that are not partitions, whose rows a reader would skip"
        )
    if clustering:
        df = clustering.arrange(df, sum(target_file_counts.values()), partition_cols)
        settings = WRITE_SETTINGS
    else:
        df = _repartition_by_folder(df, Folder(spark, source), target_file_counts)
        settings = {}
    with temporary_settings(spark, settings), publishing(spark, target) as staging_path:
        df.write.partitionBy(*partition_cols).parquet(staging_path)
    return CompactionResult(
        target,
        True,
        num_files,
        sum(sizes),
        sum(row.files for row in _get_folder_stats(spark, target)),
    )


def describe(result: CompactionResult, df: DataFrame) -> DataFrame:
    """Return one row with the compaction metrics and control totals for the resulting table ``df``."""
    metrics = ("files_before", "bytes_before", "files_after")
    return (
        df.groupBy(*map(named, df.columns))
        .agg(count("*").alias("_copies"))
        .agg(
            lit(result.rewritten).alias("rewritten"),
            *(lit(getattr(result, name)).cast("long").alias(name) for name in metrics),
            sum_or_zero("_copies").alias("row_count"),
            count("*").alias("distinct_rows"),
        )
    )


def _repartition_by_folder(
    df: DataFrame, source: Folder, target_file_counts: Mapping[str, int]
) -> DataFrame:
    """Repartition so that each folder's rows span no more Spark partitions than its target file count."""
    spark = df.sparkSession
    num_partitions = sum(target_file_counts.values())
    if len(target_file_counts) == 1:
        # Coalesce to avoid a shuffle, unless so few partitions would leave cores idle during the read.
        return (
            df.coalesce(num_partitions)
            if num_partitions >= spark.sparkContext.defaultParallelism
            else df.repartition(num_partitions)
        )
    file_path = col("_metadata.file_path")
    counts = small_table(
        spark, target_file_counts.items(), "_folder string, _files int"
    )
    split_hash = xxhash64(file_path, "_metadata.file_block_start")
    helper_cols = {
        "_folder": _parent_folder(source.relative_path(file_path)),
        "_split": split_hash,
    }
    salted = df.withColumns(helper_cols).join(
        broadcast_if_small(counts), "_folder", "left"
    )
    return salted.repartition(num_partitions, "_folder", pmod("_split", "_files")).drop(
        *helper_cols, "_files"
    )


def _get_folder_stats(spark: SparkSession, path: str) -> list[Row]:
    """Return the file count (``files``) and total size (``bytes``) of each ``folder`` in a table."""
    folders = list_data_files(Folder(spark, path)).groupBy(
        _parent_folder(col("path")).alias("folder")
    )
    return folders.agg(
        count("*").alias("files"), F.sum("bytes").alias("bytes")
    ).collect()


def _parent_folder(path: Column) -> Column:
    return regexp_replace(path, r"/?[^/]+\z", "")
