import logging
from datetime import UTC, date, datetime, timedelta
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tablewarden.exports.ingest import ingest
from tablewarden.exports.inventory import inventory
from tablewarden.exports.merge import latest_version_table
from tablewarden.exports.weekly import dataset_name, export_weeks
from tablewarden.extract.publish import publish_csv
from tablewarden.plans.parallel import PartialFailure
from tests.support import (
    assert_same_rows,
    read_csv_records,
    inject_read_failure,
    collect_rows,
    read_visible_files,
)

SUNDAY_NIGHT = datetime(2025, 12, 28, 23, 59, 59, 999999)
MONDAY = datetime(2025, 12, 29)
LOG_SCHEMA = "collected_at timestamp_ntz, text string"


@pytest.mark.parametrize(
    ("day", "week"),
    [
        (date(2021, 1, 3), "2020_53"),
        (date(2024, 12, 30), "2025_01"),
        (date(2026, 4, 6), "2026_15"),
    ],
)
def test_datasets_are_named_by_iso_year_and_week(day, week):
    assert dataset_name("log", day) == f"log_{week}.csv"


def test_republishing_a_week_overwrites_only_that_week(table, output, caplog):
    export_weeks(
        {"log": table([(SUNDAY_NIGHT, " NULL "), (MONDAY, "old")], LOG_SCHEMA)},
        "collected_at",
        output,
    )
    with caplog.at_level(logging.INFO, "tablewarden"):
        updated_df = table([(SUNDAY_NIGHT, "new"), (MONDAY, "new\nline")], LOG_SCHEMA)
        assert export_weeks(
            {"log": updated_df}, "collected_at", output, date(2026, 1, 4)
        ) == {"log": ["log_2026_01.csv"]}
    assert [
        text for name in output.names() for _, text in read_csv_records(output / name)
    ] == [" NULL ", "new\nline"]
    assert (
        "before publishing: ['log_2025_52.csv'" in caplog.text
        and "after publishing" in caplog.text
    )


def test_failed_dataset_does_not_block_other_weeks_or_tables(
    spark, table, output, tmp_path
):
    table([(SUNDAY_NIGHT, "a"), (MONDAY, "b")], LOG_SCHEMA).write.parquet(
        str(tmp_path / "log")
    )
    df = spark.read.parquet(str(tmp_path / "log"))
    with pytest.raises(PartialFailure, match="bad_2026_01.csv failed"):
        export_weeks(
            {"bad": inject_read_failure(df, col("text") == "b"), "good": df},
            "collected_at",
            output,
        )
    assert output.names() == ["bad_2025_52.csv", "good_2025_52.csv", "good_2026_01.csv"]


def test_inventory_lists_directory_and_single_file_datasets(table, output):
    df = table([(1, "two\nlines"), (None, None), (3, '"')], "id int, text string")
    for _ in range(2):
        publish_csv(df, output, "2026/01/02/items.csv")
    publish_csv(df.limit(0), output, "2026/01/03/items.csv")
    Path(output / "a log_2026_01.csv").write_text("a,b\n1,2\n")
    for name in ("2026/01/02/items.csv/part-9.csv.tmp", "notes.txt"):
        Path(output / name).write_text("not\ndata\n")

    def get_file_stats(dataset):
        sizes = [
            len(content)
            for name, content in read_visible_files(output / dataset).items()
            if name.endswith(".csv")
        ]
        return len(sizes), sum(sizes)

    actual = collect_rows(inventory(output))
    expected = [
        (
            "2026/01/02/items.csv",
            date(2026, 1, 2),
            "items",
            3,
            *get_file_stats("2026/01/02/items.csv"),
        ),
        (
            "2026/01/03/items.csv",
            date(2026, 1, 3),
            "items",
            0,
            *get_file_stats("2026/01/03/items.csv"),
        ),
        ("a log_2026_01.csv", None, "a log_2026_01", 1, 1, 8),
    ]
    assert_same_rows([row[:-1] for row in actual], expected)
    assert all(
        abs(row[-1].replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=10)
        for row in actual
    )


def test_ingest_quarantines_invalid_rows_with_raw_values_and_reason(output, tmp_path):
    # Synthetic export with deliberately malformed rows.
    valid_rows = ['1,2026-01-05,"a\nb"', "2,,"]
    invalid_rows = ["3,2026-02-30,kept", "x,2026-1-5,both", "5,2026-01-05", "6,,,"]
    (tmp_path / "items.csv").write_text(
        "\n".join(["id,day,note", *valid_rows, *invalid_rows, ""]), encoding="utf-8-sig"
    )
    loaded, quarantined = ingest(
        str(tmp_path / "items.csv"), "id long, day date, note string", output
    )
    assert_same_rows(loaded, [(1, date(2026, 1, 5), "a\nb"), (2, None, None)])
    assert_same_rows(
        quarantined,
        [
            ("3", "2026-02-30", "kept", "day is not of type date", "2026-02-30"),
            ("x", "2026-1-5", "both", "id is not of type bigint", "x"),
            ("5", "2026-01-05", None, "wrong number of fields", "5,2026-01-05"),
            ("6", None, None, "wrong number of fields", "6,,,"),
        ],
    )


@pytest.mark.parametrize(
    "content", ["note,id\na,1\n", "id\n1\n", "id,note,more\n1,a,b\n", "id,text\n"]
)
def test_ingest_fails_on_header_mismatch(output, tmp_path, content):
    (tmp_path / "items.csv").write_text(content)
    with pytest.raises(PartialFailure, match="CSV header"):
        ingest(str(tmp_path / "items.csv"), "id long, note string", output)
    assert output.names() == []


def test_upserts_are_idempotent_and_order_independent(spark, table, tmp_path):
    schema = "id long, version int, text string"
    batches = [
        [(1, None, "unversioned"), (2, 1, "old")],
        [(1, 1, "first"), (3, None, "only")],
        [(2, 2, None)],
    ]
    for index, ordered_batches in enumerate(permutations(batches)):
        target = latest_version_table(
            spark, str(tmp_path / str(index)), schema, ["id"], ["version"]
        )
        for batch in (*ordered_batches, ordered_batches[0]):
            target.upsert(table(batch, schema))
        assert_same_rows(
            target.read(), [(1, 1, "first"), (2, 2, None), (3, None, "only")]
        )


def test_failed_upsert_leaves_table_unchanged(spark, table, tmp_path):
    target = latest_version_table(
        spark, str(tmp_path), "id long, version int", ["id"], ["version"]
    )
    target.upsert(table([(1, 1), (2, 1)], target.schema))
    with pytest.raises(Exception, match="made-up failure"):
        target.upsert(
            inject_read_failure(table([(1, 2), (2, 2)], target.schema), col("id") == 2)
        )
    assert_same_rows(target.read(), [(1, 1), (2, 1)])
