from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tablewarden.sources.csv import header_line, read_csv, write_csv
from tablewarden.sources.daily_table import DailyTable
from tablewarden.sources.files import Folder, list_data_files, publish_parquet
from tablewarden.sources.keyed_table import KeyedTable
from tablewarden.sources.tiers import COMPACTION_THRESHOLD, count_commits_to_compact
from tests.support import (
    assert_same_rows,
    read_csv_records,
    inject_read_failure,
    read_visible_files,
)

BOM = b"\xef\xbb\xbf"


def test_csv_round_trips_special_character_combinations(spark, table, tmp_path):
    characters = [
        "a",
        '"',
        "\\",
        ",",
        "\n",
        "\r",
        "\0",
        "#",
        " ",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]
    rows = [
        ("".join(text),) * 2
        for length in (1, 2, 3)
        for text in product(characters, repeat=length)
    ]
    path = str(tmp_path / "export")
    write_csv(table(rows, "first string, last string"), path)
    assert_same_rows(read_csv(spark, path, "first string, last string"), rows)
    assert_same_rows(read_csv_records(path), rows)


def test_csv_output_matches_expected_bytes(table, tmp_path):
    schema = "id int, text string, empty string, missing string, day date, moment timestamp_ntz, price decimal(5,2)"
    row = (
        1,
        'say "a\\b", 한',
        "",
        None,
        date(2026, 3, 8),
        datetime(2026, 3, 8, 2, 30, 0, 7),
        Decimal("1.50"),
    )
    write_csv(table([row], schema), str(tmp_path / "export"))
    header = "id,text,empty,missing,day,moment,price\n"
    expected = (
        header + '1,"say ""a\\b"", 한",,,2026-03-08,2026-03-08 02:30:00.000007,1.50\n'
    )
    assert list(read_visible_files(tmp_path / "export").values()) == [
        BOM + expected.encode()
    ]


def test_csv_writes_header_for_empty_table(table, tmp_path):
    write_csv(table([], "a int, `b,c` int"), str(tmp_path / "export"))
    assert list(read_visible_files(tmp_path / "export").values()) == [
        BOM + b'a,"b,c"\n'
    ]
    assert header_line(["a", "b,c"]).encode() == BOM + b'a,"b,c"\n'


def test_single_column_csv_preserves_null_rows(spark, table, tmp_path):
    write_csv(table([("x",), (None,), ("",)], "a string"), str(tmp_path / "export"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "export"), "a string"),
        [("x",), (None,), (None,)],
    )


def test_republish_moves_previous_dataset_to_hidden_directory(spark, tmp_path):
    publish_parquet(spark.range(3), str(tmp_path / "table"))
    assert publish_parquet(spark.range(5), str(tmp_path / "table")).count() == 5
    assert Folder(spark, str(tmp_path)).names() == ["table"]
    (superseded_path,) = (tmp_path / "_superseded").glob("*/table")
    assert spark.read.parquet(str(superseded_path)).count() == 3


def test_publish_does_not_overwrite_non_dataset_directory(spark, tmp_path):
    (tmp_path / "reports/2026").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        publish_parquet(spark.range(3), str(tmp_path / "reports"))
    assert sorted(tmp_path.rglob("*")) == [
        tmp_path / "reports",
        tmp_path / "reports/2026",
    ]


def test_failed_move_restores_previous_dataset(spark, tmp_path, monkeypatch):
    publish_parquet(spark.range(3), str(tmp_path / "table"))
    original_move = Folder.move

    def fail_staging_move(folder, source, target):
        if source.startswith("_staging"):
            raise OSError("made-up failure")
        original_move(folder, source, target)

    monkeypatch.setattr(Folder, "move", fail_staging_move)
    with pytest.raises(OSError, match="made-up failure"):
        publish_parquet(spark.range(5), str(tmp_path / "table"))
    assert spark.read.parquet(str(tmp_path / "table")).count() == 3


def test_failed_write_preserves_previous_dataset_and_cleans_up(spark, tmp_path):
    publish_parquet(spark.range(3), str(tmp_path / "table"))
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(Exception, match="made-up failure"):
        publish_parquet(
            inject_read_failure(spark.range(0, 5, 1, 1), col("id") == 4),
            str(tmp_path / "table"),
        )
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_list_data_files_skips_non_data_files_and_handles_special_characters(
    spark, tmp_path
):
    root = tmp_path / "my exports.tmp"
    expected = ["a.csv", "deep/er/한 글+100%.csv/part-0.csv"]
    for name in [
        *expected,
        "_SUCCESS",
        ".a.csv.crc",
        "a.csv.md5",
        "b.csv.tmp",
        "c.csv._COPYING_",
        "_temporary/0/d.csv",
    ]:
        Path(root / name).parent.mkdir(parents=True, exist_ok=True)
        Path(root / name).write_text("abc")
    assert_same_rows(
        list_data_files(Folder(spark, str(root))).drop("modified"),
        [(name, 3) for name in expected],
    )


def counter_table(spark, path, **options) -> KeyedTable:
    def sum_totals(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    return KeyedTable(spark, str(path), "key string, total long", sum_totals, **options)


def test_keyed_table_upsert_is_idempotent_per_commit(spark, table, tmp_path):
    updates_df = table([("a", 1), ("a", 2), (None, 5)], "key string, total long")
    assert counter_table(spark, tmp_path).read().count() == 0
    for commit_id in (0, 0, 1, 0, 1):
        counter_table(spark, tmp_path).upsert(updates_df, commit_id)
    assert_same_rows(counter_table(spark, tmp_path).read(), [("a", 6), (None, 10)])


def test_compaction_preserves_rows_and_deletes_only_own_commits(spark, table, tmp_path):
    updates_df = table([("a", 1)], "key string, total long")
    counter_table(spark, tmp_path).upsert(updates_df)
    [other_writer_dir] = (tmp_path / "_data").iterdir()
    counters = counter_table(spark, tmp_path, fold_after=2)
    for _ in range(6):
        snapshot_df = counters.read()
        counters.upsert(updates_df)
    assert_same_rows(counters.read(), [("a", 7)])
    assert_same_rows(snapshot_df, [("a", 6)])
    # Six of the 13 writes remain: the other writer's, the current one, and those compacted by the last two commits.
    assert other_writer_dir.exists() and len(list((tmp_path / "_data").iterdir())) == 6


def test_compaction_rewrites_only_small_parts_of_changed_bucket(spark, table, tmp_path):
    initial_df = spark.range(20_000).selectExpr("string(id) AS key", "1L AS total")
    counter_table(spark, tmp_path, keys=["key"], buckets=4).upsert(initial_df)
    # An existing table keeps its original bucket count.
    counters = counter_table(spark, tmp_path, keys=["key"], buckets=7, fold_after=3)
    parts_before = counters.parts_by_bucket()
    for _ in range(5):
        counters.upsert(table([("42", 10)], counters.schema))
    parts_after = counters.parts_by_bucket()
    assert sorted(map(len, parts_after.values())) == [1, 1, 1, 2]
    assert {bucket: parts[:1] for bucket, parts in parts_after.items()} == parts_before
    assert_same_rows(counters.read().groupBy("total").count(), [(1, 19_999), (51, 1)])


def test_tiered_compaction_bounds_read_and_write_amplification():
    sizes, rewritten_size = [], 0
    for _ in range(100_000):
        sizes.append(1)
        if len(sizes) >= COMPACTION_THRESHOLD:
            count = count_commits_to_compact(sizes)
            sizes[-count:] = [sum(sizes[-count:])]
            rewritten_size += sizes[-1]
        assert len(sizes) < COMPACTION_THRESHOLD
    assert sum(sizes) == 100_000 and rewritten_size < 15 * 100_000


MONDAY = date(2026, 1, 5)
TUESDAY = date(2026, 1, 6)
DAILY_COUNTS_SCHEMA = "moment date, total long"


def daily_counter_table(spark, path, **options) -> DailyTable:
    def sum_totals(df):
        return df.groupBy("moment").agg(F.sum("total").alias("total"))

    return DailyTable(
        spark, str(path), DAILY_COUNTS_SCHEMA, "moment", sum_totals, **options
    )


def test_compaction_leaves_other_date_partitions_unchanged(spark, table, tmp_path):
    counters = daily_counter_table(spark, tmp_path, fold_after=2)
    counters.upsert(table([(MONDAY, 1), (TUESDAY, 1)], DAILY_COUNTS_SCHEMA), 0)
    monday_files = read_visible_files(tmp_path / "day=2026-01-05")
    for commit_id in (1, 1, 2, 3):
        counters.upsert(table([(TUESDAY, 10)], DAILY_COUNTS_SCHEMA), commit_id)
    assert_same_rows(counters.read(), [(MONDAY, 1), (TUESDAY, 31)])
    assert read_visible_files(tmp_path / "day=2026-01-05") == monday_files
    assert [name[11:] for name in counters.folder.names("day=2026-01-06")] == [
        "2.snapshot",
        "3.changes",
        "3.snapshot",
    ]
    assert all("3.snapshot" in file for file in counters.read([TUESDAY]).inputFiles())


def test_many_appends_with_restarts_preserve_rows_and_bound_directory_count(
    spark, table, tmp_path
):
    rows = [(MONDAY, i // 2) for i in range(200)]
    snapshot_df = None
    for commit_id, row in enumerate(rows):
        if commit_id % 45 == 0:
            log_table = DailyTable(spark, str(tmp_path), DAILY_COUNTS_SCHEMA, "moment")
        snapshot_df = log_table.read() if commit_id == 190 else snapshot_df
        log_table.upsert(table([row], DAILY_COUNTS_SCHEMA), commit_id)
        assert (
            len(list((tmp_path / "day=2026-01-05").iterdir()))
            <= 2 * COMPACTION_THRESHOLD
        )
    assert_same_rows(log_table.read(), rows)
    assert_same_rows(snapshot_df, rows[:190])
    assert len(log_table.read().inputFiles()) < COMPACTION_THRESHOLD
    log_table.settle()
    assert_same_rows(spark.read.parquet(str(tmp_path)).drop("day"), rows)


def test_compaction_merges_only_small_appends_and_recovers_from_failure(
    spark, table, tmp_path, monkeypatch
):
    def append(commit_id, day=MONDAY):
        log_table.upsert(table([(day, commit_id)], DAILY_COUNTS_SCHEMA), commit_id)

    log_table = DailyTable(
        spark, str(tmp_path), DAILY_COUNTS_SCHEMA, "moment", fold_after=3
    )
    log_table.upsert(
        spark.range(100, 20_100).select(
            lit(MONDAY).alias("moment"), col("id").alias("total")
        ),
        0,
    )
    append(1)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "total_bytes", lambda *_: 1 / 0)
        append(2)
    for commit_id in (2, 3, 4):
        append(commit_id)
    # Writes to the next day clean up the previous partition once the grace period for its readers has passed.
    for commit_id in (5, 6, 7):
        append(commit_id, TUESDAY)
    assert [name[11:] for name in log_table.folder.names("day=2026-01-05")] == [
        "0.changes",
        "4.merged-from-1",
    ]
    assert sorted(total for _, total in log_table.read([MONDAY]).collect()) == [
        1,
        2,
        3,
        4,
        *range(100, 20_100),
    ]


def test_partial_multi_partition_commit_is_invisible_until_completed(
    spark, table, tmp_path, monkeypatch
):
    df = table([(MONDAY, 1), (TUESDAY, 1)], DAILY_COUNTS_SCHEMA)
    original_move = Folder.move

    def fail_tuesday_move(folder, source, target):
        if target.startswith("day=2026-01-06"):
            raise OSError("made-up failure")
        original_move(folder, source, target)

    daily_counter_table(spark, tmp_path).upsert(df, 0)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(Folder, "move", fail_tuesday_move)
        daily_counter_table(spark, tmp_path).upsert(df, 1)
    assert_same_rows(daily_counter_table(spark, tmp_path).read(), df)
    daily_counter_table(spark, tmp_path).upsert(df, 1)
    assert_same_rows(
        daily_counter_table(spark, tmp_path).read(), [(MONDAY, 2), (TUESDAY, 2)]
    )
