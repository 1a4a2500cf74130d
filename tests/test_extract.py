from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tablewarden.extract import jobs
from tablewarden.extract.audits import find_id_gaps
from tablewarden.extract.backfill import (
    backfill,
    backfill_id_ranges,
    date_range,
    get_logged_id_ranges,
)
from tablewarden.extract.control import ControlTable, advance_watermarks, get_watermark
from tablewarden.extract.daily import DailyExtract
from tablewarden.extract.publish import get_daily_export_path, publish_extract
from tablewarden.extract.settings import ExtractSettings, choose_strategy
from tablewarden.extract.strategies import (
    CreatedLastDay,
    FullSnapshot,
    IdIncrement,
    ExtractScope,
    YearRangeSnapshot,
    YearSnapshot,
)
from tablewarden.plans.parallel import PartialFailure
from tablewarden.session import temporary_settings
from tests.support import (
    assert_same_rows,
    read_csv_records,
    inject_read_failure,
    query_rows,
    collect_rows,
    read_visible_files,
)

DAY = date(2026, 7, 1)
LOGICAL_TIME = datetime(2026, 6, 30, 20, tzinfo=UTC)
ONE_DAY = timedelta(days=1)
ID_INCREMENT_SETTINGS = ExtractSettings(
    {"items": IdIncrement("id")}, retry_delay_seconds=0
)


def read_export(output, day, table_name="items"):
    return read_csv_records(output / get_daily_export_path(day, table_name))


def daily(output, source, config=ID_INCREMENT_SETTINGS) -> DailyExtract:
    return DailyExtract(source, config, output, ControlTable.beside(output))


def mark(output, table_name="items") -> int:
    return get_watermark(ControlTable.beside(output).marks(), table_name)


def test_strategy_precedence_is_full_year_created_id():
    options = {
        "full": True,
        "year": {"rule": "year_column", "column": "year"},
        "created_at": "made",
        "id": "id",
    }
    for expected in (
        FullSnapshot(),
        YearSnapshot("year"),
        CreatedLastDay("made"),
        IdIncrement("id"),
    ):
        assert choose_strategy("items", options) == expected
        del options[next(iter(options))]


@pytest.mark.parametrize(
    ("options", "message"),
    [
        (
            {"year": {"rule": "fiscal", "column": "year"}, "id": "id"},
            "unknown year rule",
        ),
        ({"full": False}, "no extract strategy"),
        ({"ful": True, "id": "id"}, "unknown settings"),
    ],
)
def test_invalid_settings_are_rejected(options, message):
    with pytest.raises(ValueError, match=message):
        choose_strategy("items", options)


def test_export_date_uses_source_time_zone():
    assert (
        get_daily_export_path(
            ID_INCREMENT_SETTINGS.logical_date(datetime(2025, 12, 31, 20, tzinfo=UTC)),
            "items",
        )
        == "2026/01/01/items.csv"
    )
    with pytest.raises(ValueError, match="time zone"):
        ID_INCREMENT_SETTINGS.logical_date(datetime(2025, 12, 31, 20))


def test_rows_are_deduplicated_before_cleansing(table, output):
    df = table([(1, "NULL"), (1, "none"), (1, "none")], "id int, note string")
    assert (
        publish_extract(
            df, "items", FullSnapshot(), ExtractScope(DAY), output
        ).row_count
        == 2
    )
    assert read_export(output, DAY) == [["1", ""], ["1", ""]]


@pytest.mark.parametrize(("collation", "kept"), [(None, 4), ("UTF8_LCASE_RTRIM", 2)])
def test_deduplication_respects_collation(table, output, collation, kept):
    df = table([("web",), ("WEB",), ("Web  ",), (" web",)], "channel string")
    scope = replace(ID_INCREMENT_SETTINGS, collation=collation).scope(LOGICAL_TIME)
    assert publish_extract(df, "items", FullSnapshot(), scope, output).row_count == kept


def test_part_files_are_globally_sorted_and_each_has_bom_and_header(spark, output):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        export = publish_extract(
            spark.range(-5, 3000).repartition(5),
            "items",
            IdIncrement("id"),
            ExtractScope(DAY),
            output,
        )
    files = read_visible_files(output.path).values()
    assert len(files) > 1 and all(
        content.startswith(b"\xef\xbb\xbfid\n") for content in files
    )
    assert read_export(output, DAY) == [[str(row_id)] for row_id in range(1, 3000)]
    assert (export.row_count, export.last_id) == (2999, 2999)


def test_republishing_a_day_overwrites_only_that_day(spark, output):
    for day, row_count in ((DAY, 3), (DAY + ONE_DAY, 2), (DAY, 1)):
        publish_extract(
            spark.range(row_count), "items", FullSnapshot(), ExtractScope(day), output
        )
    assert (len(read_export(output, DAY)), len(read_export(output, DAY + ONE_DAY))) == (
        1,
        2,
    )


def test_string_keys_advance_watermark_to_their_integer_part(table, output):
    df = table([("7",), ("x",), ("12.7",), ("5",), (None,)], "id string")
    export = publish_extract(
        df, "items", IdIncrement("id"), ExtractScope(DAY, from_id=5), output
    )
    assert (export.row_count, export.last_id) == (2, 12)


def test_empty_increment_publishes_header_and_keeps_watermark(spark, output):
    extract = daily(output, lambda _: spark.range(6))
    extract.run(LOGICAL_TIME)
    assert collect_rows(extract.run(LOGICAL_TIME + ONE_DAY)) == [
        ("items", "id(id)", 0, 5, "2026/07/02/items.csv")
    ]
    assert list(read_visible_files(output / "2026/07/02").values()) == [
        b"\xef\xbb\xbfid\n"
    ]
    assert mark(output) == 5


def test_negative_initial_watermark_includes_id_zero(spark, output):
    daily(
        output,
        lambda _: spark.range(2),
        replace(ID_INCREMENT_SETTINGS, initial_mark=-1),
    ).run(LOGICAL_TIME)
    assert read_export(output, DAY) == [["0"], ["1"]]


def test_rerunning_committed_day_is_noop_despite_new_source_rows(spark, output):
    config = replace(
        ID_INCREMENT_SETTINGS,
        tables={"items": IdIncrement("id"), "whole": FullSnapshot()},
    )
    manifest = collect_rows(
        daily(output, lambda _: spark.range(4), config).run(LOGICAL_TIME)
    )
    daily(output, lambda _: spark.range(7), config).run(LOGICAL_TIME + ONE_DAY)
    files_before = read_visible_files(output.path)
    assert (
        collect_rows(daily(output, lambda _: spark.range(9), config).run(LOGICAL_TIME))
        == manifest
    )
    assert read_visible_files(output.path) == files_before
    assert mark(output) == 6


def test_failed_table_retries_twice_keeps_watermark_and_does_not_block_others(
    spark, output
):
    reads = []

    def read_source(name):
        reads.append(name)
        return (
            inject_read_failure(spark.range(5), col("id") == 3)
            if name == "items"
            else spark.range(5)
        )

    config = replace(
        ID_INCREMENT_SETTINGS,
        tables={"items": IdIncrement("id"), "others": IdIncrement("id")},
    )
    with pytest.raises(PartialFailure) as exc_info:
        daily(output, read_source, config).run(LOGICAL_TIME)
    assert (list(exc_info.value.failures), list(exc_info.value.completed)) == (
        ["items"],
        ["others"],
    )
    assert reads.count("items") == 3
    assert (mark(output), mark(output, "others")) == (0, 4)
    assert output.names("2026/07/01") == ["others.csv"]


def test_failure_between_publish_and_commit_does_not_lose_or_duplicate_rows(
    spark, output, monkeypatch
):
    def fail_commit(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(PartialFailure):
        patch.setattr(ControlTable, "commit", fail_commit)
        daily(
            output, lambda _: spark.range(3), replace(ID_INCREMENT_SETTINGS, retries=0)
        ).run(LOGICAL_TIME)
    assert mark(output) == 0
    daily(output, lambda _: spark.range(4)).run(LOGICAL_TIME)
    daily(output, lambda _: spark.range(6)).run(LOGICAL_TIME + ONE_DAY)
    assert (read_export(output, DAY), read_export(output, DAY + ONE_DAY)) == (
        [["1"], ["2"], ["3"]],
        [["4"], ["5"]],
    )
    assert not list(Path(output.path).rglob("_staging*"))


def test_dry_run_predicts_manifest_and_writes_nothing(spark, output, data_dir):
    predicted = collect_rows(jobs.extract_dry_run(spark, data_dir, output.path))
    assert not output.exists()
    assert_same_rows(jobs.daily_extract_run(spark, data_dir, output.path), predicted)


def test_dry_run_of_committed_day_returns_committed_manifest(spark, output):
    daily(output, lambda _: spark.range(4)).run(LOGICAL_TIME)
    extract = daily(output, lambda _: spark.range(9))
    assert collect_rows(extract.preview(LOGICAL_TIME)) == [
        ("items", "id(id)", 3, 3, "2026/07/01/items.csv")
    ]
    assert collect_rows(extract.preview(LOGICAL_TIME + ONE_DAY)) == [
        ("items", "id(id)", 5, 8, "2026/07/02/items.csv")
    ]


def test_watermarks_are_last_write_wins_and_survive_a_failed_upsert(table, output):
    def make_watermarks(*rows):
        return table(rows, "table_name string, last_id long")

    control = ControlTable.beside(output, make_watermarks(("a", 9), ("b", None)))
    control.upsert_marks(make_watermarks(("a", 4), ("c", 1)))
    with pytest.raises(Exception, match="made-up failure"):
        control.upsert_marks(
            inject_read_failure(
                make_watermarks(("a", 7), ("b", 7)), col("table_name") == "b"
            )
        )
    assert_same_rows(
        ControlTable.beside(output, make_watermarks(("a", 1000))).marks(),
        [("a", 4), ("b", None), ("c", 1)],
    )


def test_advance_watermarks_is_idempotent(spark, output):
    args = (lambda _: spark.range(8), {"items": "id"}, ControlTable.beside(output))
    assert collect_rows(advance_watermarks(*args)) == [("items", None, 7, "inserted")]
    assert collect_rows(advance_watermarks(*args)) == [("items", 7, 7, "kept")]


def test_backfill_by_created_at_sorts_rows_writes_empty_days_and_preserves_other_days(
    spark, table, output
):
    config = ExtractSettings({"items": CreatedLastDay()})
    start = datetime(2026, 7, 1, 5)
    for day in (DAY - ONE_DAY, DAY, DAY + ONE_DAY):
        publish_extract(
            spark.range(1), "items", FullSnapshot(), ExtractScope(day), output
        )
    hours = [23, -1, 0, 48, 12, 72]
    df = table(
        [(hour, start + timedelta(hours=hour)) for hour in hours],
        "hour int, created_at timestamp_ntz",
    )
    backfill(df, "items", config, date_range(DAY, DAY + 2 * ONE_DAY), output)

    days = date_range(DAY - ONE_DAY, DAY + 2 * ONE_DAY)
    assert [[record[0] for record in read_export(output, day)] for day in days] == [
        ["0"],
        ["0", "12", "23"],
        [],
        ["48"],
    ]
    assert all(
        content.startswith(b"\xef\xbb\xbfhour,created_at\n")
        for content in read_visible_files(output / "2026/07").values()
    )
    assert output.names("2026/07") == ["01", "02", "03"]


@pytest.mark.parametrize(
    "strategy", [FullSnapshot(), YearSnapshot("year"), YearRangeSnapshot("issued")]
)
def test_backfilled_snapshots_match_daily_runs(table, output, strategy):
    issued = [
        "20251231",
        "20260102",
        "20260101 ",
        "20260101\t9",
        "20260101",
        "20260101",
        "2026-03-14",
        "20270101",
    ]
    df = table([(int(text[:4]), text) for text in issued], "year int, issued string")
    days = date_range(date(2025, 12, 31), date(2026, 1, 2))
    backfill(df, "items", ExtractSettings({"items": strategy}), days, output)
    normalize = list if strategy.order_by else sorted
    for day in days:
        publish_extract(df, "daily", strategy, ExtractScope(day), output)
        assert normalize(read_export(output, day)) == normalize(
            read_export(output, day, "daily")
        )


def test_backfill_by_id_rebuilds_only_committed_ranges(spark, output):
    daily(output, lambda _: spark.range(3)).run(LOGICAL_TIME)
    daily(output, lambda _: spark.range(5)).run(LOGICAL_TIME + ONE_DAY)
    corrected_df = spark.range(9).withColumn("note", lit("new"))
    control = ControlTable.beside(output)
    backfill(
        corrected_df,
        "items",
        ID_INCREMENT_SETTINGS,
        [DAY, DAY + ONE_DAY],
        output,
        control,
    )
    assert read_export(output, DAY + ONE_DAY) == [["3", "new"], ["4", "new"]]
    assert mark(output) == 4
    with pytest.raises(ValueError, match="no committed id range for 2026-07-03"):
        backfill(
            corrected_df,
            "items",
            ID_INCREMENT_SETTINGS,
            [DAY + 2 * ONE_DAY],
            output,
            control,
        )


def test_backfill_from_logged_ranges_reproduces_exports_and_keeps_watermarks(
    spark, output
):
    days = date_range(DAY, DAY + 2 * ONE_DAY)
    for offset, size in enumerate((30, 30, 50)):
        daily(output, lambda _, size=size: spark.range(size)).run(
            LOGICAL_TIME + offset * ONE_DAY
        )
    exports = [read_export(output, day) for day in days]
    control_files = read_visible_files(output / "_control")
    export_log = ControlTable.beside(output).exports().withColumn("commit_no", lit(1))
    backfill_id_ranges(
        spark.range(99),
        "items",
        ID_INCREMENT_SETTINGS,
        get_logged_id_ranges(export_log, "items"),
        output,
    )
    assert [read_export(output, day) for day in days] == exports and output.exists(
        "_superseded"
    )
    assert read_visible_files(output / "_control") == control_files


@pytest.mark.parametrize(
    ("top", "gaps"),
    [
        (0, []),
        (-3, []),
        (3, [(1, 2, 2)]),
        (2**63 - 1, [(1, 2, 2), (5, 2**63 - 1, 2**63 - 5)]),
    ],
)
def test_id_gaps_at_range_boundaries(table, top, gaps):
    assert_same_rows(
        find_id_gaps(table([(-1,), (0,), (3,), (3,), (4,)], "id long"), "id", top), gaps
    )


def test_cardinality_estimates_are_close_to_the_exact_counts(spark, data_dir):
    profile = collect_rows(jobs.source_column_cardinality(spark, data_dir))
    assert len(profile) == 39
    for name, column, row_count, null_count, estimate in profile:
        sql = f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {name}"
        [(total_count, non_null_count, distinct_count)] = query_rows(data_dir, sql)
        assert (row_count, null_count) == (total_count, total_count - non_null_count)
        assert estimate <= non_null_count and abs(estimate - distinct_count) <= max(
            2, 0.05 * distinct_count
        )


@pytest.mark.parametrize("data_dir", ["sample_dir", "odd_dir"], indirect=True)
def test_split_points_are_existing_keys_near_target_quantiles(spark, data_dir):
    points = sorted(collect_rows(jobs.extract_split_points(spark, data_dir)))
    key_columns = {
        "contract_items": "id",
        "end_users": "user_seq",
        "integrated_sales": "user_seq",
        "sales_contracts": "id",
    }
    for name, column in key_columns.items():
        values = [
            value
            for (value,) in query_rows(
                data_dir, f"SELECT {column} FROM {name} WHERE {column} NOTNULL"
            )
        ]
        split_numbers, counts, bounds = zip(
            *(point[1:] for point in points if point[0] == name)
        )
        assert (
            split_numbers == tuple(range(1, 16))
            and set(counts) == {len(values)}
            and list(bounds) == sorted(bounds)
        )
        for split_number, bound in zip(split_numbers, bounds):
            assert bound in values
            assert sum(value < bound for value in values) <= (
                split_number / 16 + 0.005
            ) * len(values)
            assert sum(value <= bound for value in values) >= (
                split_number / 16 - 0.005
            ) * len(values)


def test_empty_table_has_no_split_points(spark, empty_dir):
    assert jobs.extract_split_points(spark, empty_dir).collect() == []
