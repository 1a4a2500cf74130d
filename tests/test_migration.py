from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tablewarden.migration import jobs, script
from tablewarden.migration.catalog import TableLayout
from tablewarden.migration.checks import reconcile
from tablewarden.migration.database import DatabaseMigration
from tablewarden.migration.load import (
    ParquetTarget,
    normalize_for_load,
    load_table,
    target_in,
)
from tablewarden.migration.render import insert_lines
from tablewarden.migration.replay import replay_script
from tablewarden.migration.script import LoadScript, build_keyed_batches
from tablewarden.plans.parallel import PartialFailure
from tablewarden.sources.files import Folder
from tablewarden.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    inject_read_failure,
    collect_rows,
    read_visible_files,
)

NUMBERS_LAYOUT = TableLayout("t", {"id": "bigint"})

EXPECTED_SCRIPT = """\
SET DEFINE OFF;
WHENEVER SQLERROR EXIT SQL.SQLCODE;
ALTER SESSION SET NLS_DATE_FORMAT='YYYY-MM-DD';
ALTER SESSION SET NLS_TIMESTAMP_FORMAT='YYYY-MM-DD HH24:MI:SS';

-- ====================================================================
-- TABLE: a
-- ====================================================================

-- ====================================================================
-- TABLE: b
-- ====================================================================

INSERT ALL
  INTO b (id,name,d) VALUES (1,'O''Neil',TO_DATE('2026-02-01', 'YYYY-MM-DD'))
  INTO b (id,name,d) VALUES (2,NULL,NULL)
SELECT 1 FROM DUAL;

INSERT ALL
  INTO b (id,name,d) VALUES (3,'x y',NULL)
SELECT 1 FROM DUAL;

COMMIT;
"""


def script_text(path) -> str:
    return b"".join(read_visible_files(path).values()).decode()


@pytest.mark.parametrize("max_files", [99_999, 2])
def test_writes_expected_script_for_empty_and_small_tables(
    spark, table, tmp_path, monkeypatch, max_files
):
    monkeypatch.setattr(script, "_MAX_FILES", max_files)
    df = table(
        [(1, "O'Neil", date(2026, 2, 1)), (2, "", None), (3, "x\ty", None)],
        "id int, name string, d date",
    )
    tables = {"a": df.limit(0), "b": df}
    layouts = [TableLayout.from_schema(name, df.schema) for name in tables]
    load_script = LoadScript(spark, tables.get, layouts, batch_size=2)
    load_script.write(str(tmp_path / "script"))
    assert script_text(tmp_path / "script") == EXPECTED_SCRIPT
    assert len(read_visible_files(tmp_path / "script")) <= max_files
    assert collect_rows(load_script.table_sizes()) == [("a", 0), ("b", 3)]


def test_migration_script_contains_each_row_once_in_full_batches(
    spark, tmp_path, data_dir
):
    blocks = sorted(
        jobs.migration_script(spark, data_dir, str(tmp_path / "script")).collect()
    )
    assert [block.block_no for block in blocks] == list(range(1, len(blocks) + 1))
    assert "".join(block.script_text for block in blocks) == script_text(
        tmp_path / "script"
    )
    non_batch_blocks = [
        (block.kind, block.table_name, block.row_count)
        for block in blocks
        if block.kind != "batch"
    ]
    assert non_batch_blocks == [
        ("preamble", None, 0),
        *(("banner", name, 0) for name in jobs.TABLES),
        ("commit", None, 0),
    ]

    lines = []
    for name, (banner, *batches) in groupby(
        blocks[1:-1], lambda block: block.table_name
    ):
        assert banner.kind == "banner" and all(
            batch.row_count == 500 for batch in batches[:-1]
        )
        for batch in batches:
            header, *inserts, footer = batch.script_text.removesuffix("\n\n").split(
                "\n"
            )
            assert (header, len(inserts), footer) == (
                "INSERT ALL",
                batch.row_count,
                "SELECT 1 FROM DUAL;",
            )
            lines += [(name, line) for line in inserts]
    assert_same_rows(jobs.migration_insert_lines(spark, data_dir), lines)


def test_read_failure_leaves_no_partial_script(spark, tmp_path):
    unreadable_df = inject_read_failure(spark.range(9), col("id") == 8)
    with pytest.raises(Exception, match="made-up failure"):
        LoadScript(spark, lambda _: unreadable_df, [NUMBERS_LAYOUT]).write(
            str(tmp_path / "script")
        )
    assert list(tmp_path.iterdir()) == []


def test_insert_lines_rejects_catalog_schema_mismatch(spark):
    with pytest.raises(ValueError, match="the catalog lists"):
        insert_lines(spark.range(1).withColumn("added", lit(1)), NUMBERS_LAYOUT)


@pytest.mark.parametrize(
    ("size", "partitions"), [(0, 1), (500, 3), (501, 1), (1000, 17)]
)
def test_keyed_batches_do_not_depend_on_partitioning(spark, size, partitions):
    batches_df = build_keyed_batches(
        spark.range(size).repartition(partitions), NUMBERS_LAYOUT, "id"
    ).drop("statement_text")
    starts = range(0, size, 500)
    assert_same_rows(
        batches_df,
        [(s // 500 + 1, min(500, size - s), s, min(s + 500, size) - 1) for s in starts],
    )


@pytest.mark.parametrize(
    ("stored", "declared", "value", "literal"),
    [
        ("string", "text", "a\0b\r\nc\td", "'ab c d'"),
        ("string", "text", "NULL", "'NULL'"),
        ("string", "text", "\r", "NULL"),
        ("string", "time", "09:15:00.25", "'09:15:00'"),
        (
            "string",
            "date",
            "0000-00-00 00:00:00",
            "TO_DATE('0000-00-00', 'YYYY-MM-DD')",
        ),
        (
            "date",
            "datetime",
            date(2026, 3, 8),
            "TO_TIMESTAMP('2026-03-08 00:00:00', 'YYYY-MM-DD HH24:MI:SS')",
        ),
        ("int", "year", 2026, "'2026'"),
        ("binary", "bit", b"\x01\x02", "258"),
        ("binary", "blob", b"a\tb", "'a b'"),
        ("decimal(20,10)", "decimal", Decimal("0.0000000010"), "0.0000000010"),
        ("double", "double", 1e-7, "0.0000001"),
    ],
)
def test_renders_literals_by_declared_type(table, stored, declared, value, literal):
    lines_df = insert_lines(
        table([(value,)], f"v {stored}"), TableLayout("t", {"v": declared})
    )
    assert collect_rows(lines_df) == [(f"  INTO t (v) VALUES ({literal})",)]


def test_null_markers_can_be_restricted(table):
    lines_df = insert_lines(
        table([("\\N",), ("",)], "v string"),
        TableLayout("t", {"v": "text"}, null_texts=("",)),
    )
    assert collect_rows(lines_df) == [
        ("  INTO t (v) VALUES ('\\N')",),
        ("  INTO t (v) VALUES (NULL)",),
    ]


def test_script_replay_matches_direct_load(spark, odd_dir, tmp_path):
    jobs.migration_script(spark, odd_dir, str(tmp_path / "script"))
    for name, truncated_columns in (
        ("sales_contracts", []),
        ("contract_items", ["ends_on"]),
    ):
        source_df = read_table(spark, odd_dir, name)
        replayed_df = replay_script(
            spark, str(tmp_path / "script"), name, source_df.schema
        )
        assert_same_rows(
            replayed_df.drop(*truncated_columns),
            normalize_for_load(source_df).drop(*truncated_columns),
        )


# Synthetic lines, deliberately malformed for this test.
@pytest.mark.parametrize(
    "line",
    [
        "  INTO t (id,name) VALUES (1)",
        "  INTO t (id,name) VALUES (1,'a','b')",
        "  INTO t (id,name) VALUES (1,'open)",
        "  INTO t (id,name) VALUES (1,,'a')",
        "  INTO t (id,other) VALUES (1,'a')",
        "  INTO t (id,name) VALUES (1,'cut off'",
        "rest of a broken line')",
    ],
)
def test_replay_fails_on_malformed_line_even_for_count_only(
    spark, table, tmp_path, line
):
    (tmp_path / "script.sql").write_text(
        f"INSERT ALL\n  INTO t (name,id) VALUES ('a',1)\n{line}\n"
    )
    with pytest.raises(Exception, match="malformed load script"):
        replay_script(
            spark,
            str(tmp_path / "script.sql"),
            "t",
            table([], "id int, name string").schema,
        ).count()


@pytest.fixture
def source(table):
    rows = [
        (row_id, "a\tb", datetime(2026, 3, 8, 2, 30, 0, 999999))
        for row_id in (1, 1, 2, 3)
    ]
    return table(rows, "id long, name string, made timestamp_ntz")


def loaded(times: int) -> list[tuple]:
    return [
        (row_id, "a b", datetime(2026, 3, 8, 2, 30)) for row_id in (1, 1, 2, 3)
    ] * times


@pytest.fixture
def parquet_target(source, output) -> ParquetTarget:
    source.limit(0).write.parquet(output.path)
    return ParquetTarget(output)


def test_load_interrupted_between_file_moves_completes_on_rerun(
    source, parquet_target, monkeypatch
):
    original_move = Folder.move

    def fail_on_second_file(folder, source_path, target_path):
        if target_path.startswith("part-00001"):
            raise OSError("made-up failure")
        original_move(folder, source_path, target_path)

    with monkeypatch.context() as patch, pytest.raises(
        PartialFailure, match="made-up failure"
    ):
        patch.setattr(Folder, "move", fail_on_second_file)
        load_table(source.repartitionByRange(3, "id"), parquet_target, "first")
    assert 0 < parquet_target.read().count() < 4
    load_table(source, parquet_target, "first")
    assert_same_rows(parquet_target.read(), loaded(times=1))


VISITS_LAYOUT = TableLayout(
    "visits", {"id": "int", "day": "date", "seen": "datetime", "note": "text"}
)
VISITS_SCHEMA = "id int, day string, seen string, note string"
GOOD_VISITS = [
    (1, "2024-02-29 and more", "2026-03-08\t02:30:00.5", "é\r"),
    (2, "", "\\N", "__NULL__"),
] * 2
BAD_VISITS = [
    (3, "0000-00-00", None, "a"),
    (4, None, "2026-01-01 24:00:00", "b"),
    (5, "2026-02-29", "2026-01-01", "c"),
]


@pytest.fixture
def migration(spark, table, output) -> DatabaseMigration:
    tables = {
        "visits": table(GOOD_VISITS + BAD_VISITS, VISITS_SCHEMA),
        "t": spark.range(0),
    }
    for name, schema in {
        "visits": "note string, id int, day date, seen timestamp_ntz",
        "t": "id long",
    }.items():
        table([], schema).write.parquet(output / f"target/{name}.parquet")
    return DatabaseMigration(
        tables.get,
        [VISITS_LAYOUT, NUMBERS_LAYOUT],
        partial(target_in, spark, output / "target"),
        output,
    )


def test_target_schema_mismatch_aborts_migration_before_any_write(
    spark, migration, output
):
    spark.range(0).toDF("other").write.mode("overwrite").parquet(
        output / "target/t.parquet"
    )
    with pytest.raises(PartialFailure, match="the target has the columns"):
        migration.run()
    assert (
        output.names() == ["target"] and migration.target("visits").read().count() == 0
    )


def test_verification_fails_when_target_alters_value(migration, monkeypatch):
    original_append = ParquetTarget.append_once
    monkeypatch.setattr(
        ParquetTarget,
        "append_once",
        lambda target, df, load_id: original_append(
            target, df.replace("é", "e"), load_id
        ),
    )
    with pytest.raises(
        PartialFailure, match="the 4 rows of the target visits differ"
    ) as exc_info:
        migration.run()
    assert list(exc_info.value.completed) == ["t"]


def test_reconcile_reports_changed_missing_and_extra_rows(table):
    schema = "id long, name string, amount int"
    source_df = table(
        [(1, "a", 1), (2, "a", None), (3, None, None), (5, None, None)], schema
    )
    target_df = table(
        [(1, "a", 1), (2, "A ", 0), (4, None, None), (5, None, None)], schema
    )
    assert_same_rows(
        reconcile(source_df, target_df.select("amount", "name", "id"), "id"),
        [
            (2, "changed", "name", "a", "A "),
            (2, "changed", "amount", None, "0"),
            (3, "missing", None, None, None),
            (4, "extra", None, None, None),
        ],
    )
