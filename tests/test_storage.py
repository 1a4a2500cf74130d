from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, nullif

from tablewarden.sources.schemas import FLEET_SCHEMAS
from tablewarden.storage import history, reports
from tablewarden.storage.audit import run_audit
from tablewarden.storage.catalog import MIB, tier
from tablewarden.storage.compaction import CompactionPolicy, compact
from tests.support import assert_same_rows, collect_rows, read_visible_files

SNAPSHOT = datetime(2026, 1, 31)


def make_measurement(name, total_mib, free_mib, snapshot=SNAPSHOT):
    return (
        "db",
        snapshot,
        "app",
        name,
        "BASE TABLE",
        "InnoDB",
        0,
        round(total_mib * MIB),
        0,
        round(free_mib * MIB),
    )


@pytest.fixture
def catalog(table):
    return lambda *rows: table(rows, FLEET_SCHEMAS["table_catalog"])


def test_tier_classification_at_thresholds(catalog):
    cases = {
        (1024, 128): "optimize_now",
        (256, 32): "review",
        (40, 4): "monitor",
        (20, 4): "hold",
        (39, 4): "keep",
    }
    cases[0, 4] = "keep"
    catalog_df = catalog(*(make_measurement("t", *sizes) for sizes in cases))
    assert [name for (name,) in collect_rows(catalog_df.select(tier()))] == list(
        cases.values()
    )


def test_rebuild_excludes_table_one_byte_below_threshold(catalog):
    catalog_df = catalog(
        make_measurement("enough", 320, 32),
        make_measurement("short", 320, 32 - 1 / MIB),
    )
    result_df = reports.generate_rebuild_statements(catalog_df).select(
        "free_pct", "optimize_sql"
    )
    assert collect_rows(result_df) == [
        (Decimal("10.00"), "OPTIMIZE TABLE `app`.`enough`;")
    ]


def test_finds_log_like_tables_by_name(catalog):
    catalog_df = catalog(
        *(
            make_measurement(name, 1, 1)
            for name in ("user_h", "catalog", "auth", "seat_LOG")
        )
    )
    assert_same_rows(
        reports.find_log_like_tables(catalog_df).select("table_name"),
        [("user_h",), ("catalog",)],
    )
    assert reports.find_log_like_tables(catalog_df, ignore_case=True).count() == 3


def test_audit_writes_four_datasets_for_latest_snapshot(catalog, output):
    stale_row = make_measurement("dropped", 2048, 512, SNAPSHOT - timedelta(days=7))
    audit = run_audit(
        catalog(
            make_measurement("big", 2048, 512),
            make_measurement("watched", 50, 5),
            stale_row,
        ),
        output,
    )
    assert output.names() == [
        "optimize_statements",
        "recheck_list",
        "summary",
        "tables",
    ]
    assert_same_rows(
        audit.tables.select("table_name", "tier"),
        [("big", "optimize_now"), ("watched", "monitor")],
    )
    assert collect_rows(audit.summary.filter("tier = 'all'")) == [
        ("db", SNAPSHOT, "all", 2, 2098, 517)
    ]
    assert collect_rows(audit.optimize_statements.select("table_name")) == [("big",)]
    assert collect_rows(audit.recheck_list.select("table_name", "recheck_due")) == [
        ("watched", datetime(2026, 2, 28))
    ]


def test_forecast_extrapolates_linearly_and_clamps_at_zero(catalog):
    points = [
        make_measurement("t", 100 + 2 * day, 20 - day, SNAPSHOT + timedelta(days=day))
        for day in (0, 1.5, 10)
    ]
    forecast_df = history.forecast_growth(
        catalog(*points, make_measurement("too_new", 1, 1))
    )
    assert_same_rows(
        forecast_df.select("table_name", "forecast_total_mb", "forecast_free_mb"),
        [("t", 180.0, 0.0)],
    )


@pytest.mark.parametrize(
    ("files", "table_mib", "expected"),
    [(33, 1, True), (32, 1, False), (1000, 900 * 128, True), (1000, 901 * 128, False)],
)
def test_compaction_requires_absolute_and_relative_file_count_reduction(
    files, table_mib, expected
):
    assert CompactionPolicy().is_worthwhile(files, table_mib * MIB) == expected


def test_compaction_preserves_schema_rows_and_source_table(spark, tmp_path):
    source, first_target, second_target = (
        str(tmp_path / name) for name in ("source", "first", "second")
    )
    spark.range(0, 200, 1, 40).select(
        nullif(col("id") % 7, lit(0)).alias("value")
    ).write.parquet(source)
    source_files = read_visible_files(source)

    result = compact(spark, source, first_target)
    assert result == (first_target, True, 40, sum(map(len, source_files.values())), 1)
    assert spark.read.parquet(first_target).schema == spark.read.parquet(source).schema
    assert_same_rows(spark.read.parquet(first_target), spark.read.parquet(source))
    assert read_visible_files(source) == source_files

    assert compact(spark, first_target, second_target)[:3] == (first_target, False, 1)
    assert not (tmp_path / "second").exists()


def test_large_table_compaction_does_not_exceed_target_file_count(spark, tmp_path):
    source = str(tmp_path / "source")
    max_files = spark.sparkContext.defaultParallelism
    spark.range(0, 5000, 1, max_files + 40).write.parquet(source)
    policy = CompactionPolicy(
        file_bytes=sum(map(len, read_visible_files(source).values())) // max_files + 1
    )
    result = compact(spark, source, str(tmp_path / "target"), policy)
    assert result.rewritten and result.files_after <= max_files
    assert_same_rows(spark.read.parquet(result.path), spark.range(5000))


def test_compaction_merges_schemas_across_files(spark, tmp_path):
    source = str(tmp_path / "source")
    spark.range(0, 20, 1, 20).write.parquet(source)
    spark.range(0, 40, 1, 40).filter("id >= 20").withColumn(
        "added", lit("new")
    ).write.mode("append").parquet(source)
    result = compact(spark, source, str(tmp_path / "target"))
    assert result.rewritten
    assert_same_rows(
        spark.read.parquet(result.path),
        [(n, "new" if n >= 20 else None) for n in range(40)],
    )


def test_compaction_preserves_partition_layout_and_omits_partition_columns_from_files(
    spark, tmp_path
):
    source = str(tmp_path / "source")
    target = str(tmp_path / "target")
    df = spark.range(0, 120, 1, 20).selectExpr(
        "id", "'007' AS shop", "array('a/b c', 'é', NULL)[id % 3] AS kind"
    )
    df.write.partitionBy("shop", "kind").parquet(source)
    assert compact(spark, source, target)[-1] == 3
    partition_dirs = [
        {file.rpartition("/")[0] for file in read_visible_files(path)}
        for path in (source, target)
    ]
    assert partition_dirs[0] == partition_dirs[1]
    assert spark.read.parquet(target, recursiveFileLookup=True).columns == ["id"]
    assert_same_rows(spark.read.parquet(target), spark.read.parquet(source))
