from collections import Counter, defaultdict
from pathlib import Path
from statistics import mean

import pyarrow.parquet as pq
import pytest

from tablewarden.sources.tables import read_table
from tablewarden.storage.clustering import RANGE, Z_ORDER, Clustering, cluster
from tablewarden.storage.compaction import CompactionPolicy, compact
from tablewarden.storage.jobs import cluster_event_log
from tests.support import assert_same_rows, collect_rows


def open_data_files(directory):
    return [
        pq.ParquetFile(path)
        for path in sorted(Path(directory).glob("part-*"))
        if pq.read_metadata(path).num_rows
    ]


def read_footer_bounds(file, column):
    """Return a column's min/max statistics for the first row group from the Parquet footer."""
    statistics = (
        file.metadata.row_group(0)
        .column(file.schema_arrow.names.index(column))
        .statistics
    )
    return statistics.min, statistics.max


def mean_candidate_files(directory, column, values):
    bounds = [read_footer_bounds(file, column) for file in open_data_files(directory)]
    return mean(sum(low <= value <= high for low, high in bounds) for value in values)


def test_report_matches_file_contents_and_footer_statistics(spark, data_dir, output):
    report = collect_rows(cluster_event_log(spark, data_dir, output.path))
    table_dir = output / "perf_events.parquet"
    assert_same_rows(
        spark.read.parquet(table_dir), read_table(spark, data_dir, "perf_events")
    )

    file_row_counts = defaultdict(Counter)
    timer_totals = Counter()
    files = open_data_files(table_dir)
    for file_number, file in enumerate(files, 1):
        for instance, started_at, timer_wait in collect_rows(
            file.read(["instance", "started_at", "timer_wait"])
        ):
            for lookup_key in ((instance, started_at.date()), (instance, None)):
                file_row_counts[lookup_key][file_number] += 1
                timer_totals[lookup_key] += int(timer_wait or 0)
    bounds = [
        (*read_footer_bounds(file, "instance"), *read_footer_bounds(file, "started_at"))
        for file in files
    ]

    def count_candidate_files(instance, day):
        return sum(
            low <= instance <= high
            and (not day or min_ts.date() <= day <= max_ts.date())
            for low, high, min_ts, max_ts in bounds
        )

    assert {row[:2]: row[2:] for row in report} == {
        lookup_key: (
            counts.total(),
            timer_totals[lookup_key],
            list(counts),
            list(counts.values()),
            count_candidate_files(*lookup_key),
        )
        for lookup_key, counts in file_row_counts.items()
    }


@pytest.mark.parametrize("order", [RANGE, Z_ORDER])
def test_clustering_sample_data_balances_files_and_enables_data_skipping(
    spark, sample_dir, output, order
):
    report = cluster_event_log(spark, sample_dir, output.path, order=order).collect()
    row_counts = [
        file.metadata.num_rows
        for file in open_data_files(output / "perf_events.parquet")
    ]
    assert len(row_counts) <= 32 and max(row_counts) <= sum(row_counts) / 16
    assert mean(row.candidate_files for row in report if not row.event_date) <= 14
    assert mean(row.candidate_files for row in report if row.event_date) <= 6


def test_only_z_order_enables_data_skipping_on_second_column(spark, tmp_path):
    columns = (
        "format_string('host-%02d', id % 100) AS host",
        "pow(1.3, id DIV 100) AS load",
    )
    spark.range(10_000).selectExpr(*columns).write.parquet(str(tmp_path / "source"))
    for order in (RANGE, Z_ORDER):
        cluster(
            spark,
            str(tmp_path / "source"),
            str(tmp_path / order),
            Clustering(["host", "load"], order),
            64,
        )
    hosts = [f"host-{i:02d}" for i in range(100)]
    loads = [1.3 ** (i + 0.5) for i in range(99)]
    assert mean_candidate_files(tmp_path / RANGE, "host", hosts) < 2
    assert mean_candidate_files(tmp_path / RANGE, "load", loads) > 60
    assert (
        max(
            mean_candidate_files(tmp_path / Z_ORDER, *lookups)
            for lookups in (("host", hosts), ("load", loads))
        )
        < 20
    )


@pytest.mark.parametrize("order", [RANGE, Z_ORDER])
def test_skewed_keys_are_split_across_files_and_timestamps_have_statistics(
    spark, tmp_path, order
):
    columns = (
        "nullif(if(id % 2 = 0, 5, id), 7) AS `a.b`",
        "timestamp_seconds(if(id % 2 = 0, 0, id)) AS seen",
    )
    source_df = spark.range(4000).selectExpr(*columns)
    source_df.write.parquet(str(tmp_path / "source"))
    clustered_df = cluster(
        spark,
        str(tmp_path / "source"),
        str(tmp_path / "target"),
        Clustering(source_df.columns, order),
        8,
    )
    assert_same_rows(clustered_df, source_df)
    assert all(
        file.metadata.num_rows < 1000 and read_footer_bounds(file, "seen")
        for file in open_data_files(tmp_path / "target")
    )


def test_compaction_clusters_rows_within_each_partition(spark, tmp_path):
    source = str(tmp_path / "source")
    target = str(tmp_path / "target")
    source_df = spark.range(0, 30_000, 1, 20).selectExpr(
        "id * 7919 % 1000 AS key", "int(id % 3) AS day"
    )
    source_df.write.partitionBy("day").parquet(source)
    result = compact(
        spark, source, target, CompactionPolicy(file_bytes=10_000), Clustering(["key"])
    )
    assert result.rewritten and 12 <= result.files_after <= result.files_before - 32
    assert_same_rows(spark.read.parquet(target), source_df)
    assert mean_candidate_files(f"{source}/day=1", "key", range(1000)) > 19
    assert mean_candidate_files(f"{target}/day=1", "key", range(1000)) < 1.1
