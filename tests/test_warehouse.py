"""Tests for versioned tables, append loads, and loading exports into the warehouse."""

from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tablewarden.exports.warehouse import TableLoadConfig, Warehouse
from tablewarden.extract.control import ControlTable
from tablewarden.extract.daily import DailyExtract
from tablewarden.extract.publish import get_daily_export_path, publish_csv
from tablewarden.extract.settings import ExtractSettings
from tablewarden.extract.strategies import IdIncrement
from tablewarden.migration.load import (
    ParquetTarget,
    VersionedTarget,
    load_table,
    target_in,
)
from tablewarden.plans.parallel import PartialFailure, run_parallel
from tablewarden.sources.files import Folder
from tablewarden.sources.journal import WriteConflictError, Journal
from tablewarden.sources.versioned_table import VersionedTable
from tests.support import (
    assert_same_rows,
    inject_read_failure,
    explain_plan,
    collect_rows,
)

SALES_SCHEMA = "region string, id long, year int"
ROWS = [
    ("a/b=c [*]", 1, 2025),
    ("007", 2, 2026),
    (None, 3, None),
    ("한 %20", 4, 2026),
    ("007", 2, 2026),
]
DAYS = DECEMBER, JUNE, JULY = date(2025, 12, 31), date(2026, 6, 30), date(2026, 7, 1)
MODES = {"whole": "full_snapshot", "yearly": "year_snapshot(year)", "items": "id(id)"}


@pytest.fixture
def sales(spark, output):
    return VersionedTable(
        spark, output / "sales.parquet", SALES_SCHEMA, ["year", "region"]
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    load_configs = {
        name: TableLoadConfig(mode, "id long, odd int", ["odd"])
        for name, mode in MODES.items()
    }
    return Warehouse(Folder(spark, str(tmp_path / "warehouse")), load_configs)


def export(output, day, start_id, end_id, tables=MODES):
    df = output.spark.range(start_id, end_id, 1, 1).selectExpr(
        "id", "int(id % 2) AS odd"
    )
    for name in tables:
        publish_csv(df, output, get_daily_export_path(day, name))


def held(warehouse, after=None):
    return [
        sorted(row_id for row_id, *_ in collect_rows(warehouse.read(name, after)))
        for name in MODES
    ]


def test_load_is_atomic_across_partitions_and_idempotent(
    spark, table, output, sales, monkeypatch
):
    def fail_commit(*_):
        assert len(list(Path(output.path).rglob("part-*"))) == 8
        raise OSError("made-up failure")

    df = table(ROWS, SALES_SCHEMA)
    with pytest.raises(FileNotFoundError, match="does not exist"):
        load_table(df, VersionedTarget(sales), "first")
    VersionedTarget.create(sales)
    target = target_in(spark, output.path, "sales")
    load_table(df, target, "first")
    snapshot_df = target.read()
    with pytest.raises(Exception, match="made-up failure"):
        load_table(inject_read_failure(df, col("id") == 3), target, "second")
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(Journal, "append", fail_commit)
        load_table(df, target, "second")
    assert_same_rows(target.read(), ROWS)
    for load_id in ("second", "first", "second"):
        load_table(df, target, load_id)
    assert_same_rows(target.read(), ROWS * 2)
    assert_same_rows(snapshot_df, ROWS)
    assert "PartitionFilters: [isnotnull(year" in explain_plan(
        target.read().filter("year = 2025")
    )


def test_concurrent_loads_commit_once_per_load_id(spark, table, sales):
    target = VersionedTarget.create(sales)
    run_parallel(
        spark,
        range(6),
        lambda i: load_table(table(ROWS, SALES_SCHEMA), target, f"load-{i % 4}"),
    )
    assert_same_rows(target.read(), ROWS * 4)


def test_rejects_stale_commit_and_mismatched_partition_columns(spark, table, sales):
    initial_version = sales.version()
    sales.commit(initial_version, sales.write(table(ROWS, SALES_SCHEMA)))
    with pytest.raises(WriteConflictError):
        sales.commit(initial_version, [])
    with pytest.raises(ValueError, match="is stored as"):
        VersionedTable(spark, sales.folder.path, SALES_SCHEMA, ["year"]).read()


def test_rejects_unversioned_partitioned_target(table, output):
    table(ROWS, SALES_SCHEMA).write.partitionBy("year").parquet(output.path)
    with pytest.raises(ValueError, match="partition folders"):
        load_table(table(ROWS, SALES_SCHEMA), ParquetTarget(output), "first")


def test_load_modes_overwrite_or_append_and_support_time_travel(output, warehouse):
    for day, id_range in zip(DAYS, ((0, 2), (2, 5), (4, 6))):
        export(output, day, *id_range)
    assert warehouse.load(output) == dict.fromkeys(MODES, list(DAYS))
    assert warehouse.load(output) == dict.fromkeys(MODES, [])
    assert held(warehouse) == [[4, 5], [0, 1, 4, 5], [0, 1, 2, 3, 4, 4, 5]]
    assert held(warehouse, after=JUNE) == [[2, 3, 4], [0, 1, 2, 3, 4], [0, 1, 2, 3, 4]]


def test_late_arriving_snapshot_does_not_overwrite_newer_snapshot(output, warehouse):
    export(output, JULY, 0, 0)
    warehouse.load(output)
    export(output, DECEMBER, 0, 2)
    export(output, JUNE, 2, 3)
    warehouse.load(output)
    assert held(warehouse) == [[], [0, 1], [0, 1, 2]]
    row_counts = {"whole": (0, 0, 0), "yearly": (2, 2, 0), "items": (2, 3, 0)}
    expected = [
        (day, name, row_count, 0, 0)
        for name in MODES
        for day, row_count in zip(DAYS, row_counts[name])
    ]
    assert_same_rows(warehouse.describe(), expected)


def test_corrupt_export_blocks_only_its_table_until_fixed(spark, output, warehouse):
    for i, day in enumerate(DAYS):
        export(output, day, i, i + 1, tables=["whole", "items"])
    # Deliberately corrupt one export with a non-numeric ID.
    publish_csv(
        spark.sql("SELECT 'x' AS id, 1 AS odd"),
        output,
        get_daily_export_path(JUNE, "items"),
    )
    with pytest.raises(PartialFailure) as exc_info:
        warehouse.load(output)
    assert list(exc_info.value.failures) == ["items"] and held(warehouse) == [
        [2],
        [],
        [0],
    ]
    export(output, JUNE, 1, 2, tables=["items"])
    assert warehouse.load(output)["items"] == [JUNE, JULY] and held(warehouse) == [
        [2],
        [],
        [0, 1, 2],
    ]


def test_rebuilt_exports_replace_previous_loads_only_on_explicit_reload(
    output, warehouse
):
    export(output, JUNE, 0, 1)
    export(output, JULY, 1, 2)
    warehouse.load(output)
    export(output, JUNE, 5, 6)
    export(output, JULY, 6, 7)
    assert warehouse.load(output) == dict.fromkeys(MODES, [])
    warehouse.load(output, again=[JUNE, JULY])
    assert held(warehouse) == [[6], [6], [5, 6]]


def test_export_is_not_loaded_until_extract_commits(
    spark, output, warehouse, monkeypatch
):
    def run_extract(num_rows):
        df = spark.range(num_rows).withColumn("odd", lit(0))
        settings = ExtractSettings({"items": IdIncrement("id")})
        run = DailyExtract(
            lambda _: df,
            replace(settings, retries=0),
            output,
            ControlTable.beside(output),
        ).run
        run(datetime(2026, 6, 30, 20, tzinfo=UTC))

    with monkeypatch.context() as patch, pytest.raises(PartialFailure):
        patch.setattr(ControlTable, "commit", lambda *_: 1 / 0)
        run_extract(2)
    assert warehouse.load(output)["items"] == []
    run_extract(4)
    assert warehouse.load(output)["items"] == [JULY] and held(warehouse)[2] == [1, 2, 3]


def test_rejects_unknown_extract_mode():
    with pytest.raises(ValueError, match="unknown extract mode"):
        TableLoadConfig("full", "id long")
