from datetime import date, datetime

import pytest

from tablewarden.cli import build_cli_parser, main
from tablewarden.commands import COMMANDS
from tablewarden.jobs import get_all_jobs
from tests.support import assert_same_rows, read_csv_records

SETTINGS = """
retries = 0

[tables.items]
id = "id"
"""


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_help_lists_all_commands_and_jobs():
    help_text = build_cli_parser().format_help()
    assert all(name in help_text for name in [*COMMANDS, *get_all_jobs()])


def test_options_are_parsed_to_declared_types():
    def parse(job, *options):
        return build_cli_parser().parse_args([job, "--data-dir", "tables", *options])

    assert parse("weekly_log_export", "--week-of", "2026-01-05").week_of == date(
        2026, 1, 5
    )
    assert parse(
        "digest_regression", "--release", "2026-01-05T12:00"
    ).release == datetime(2026, 1, 5, 12)
    assert parse("stream_thread_state", "--files-per-batch", "3").files_per_batch == 3


def test_save_option_writes_full_job_result(spark, sample_dir, tmp_path):
    assert (
        run(
            "top_digests",
            "--data-dir",
            sample_dir,
            "--top",
            2,
            "--save",
            tmp_path / "top",
        )
        == 0
    )
    assert {
        row.load_rank for row in spark.read.parquet(str(tmp_path / "top")).collect()
    } == {1, 2}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_weekly_publishes_csv_with_year_and_week_suffix(spark, tmp_path, line_end):
    (tmp_path / "log.csv").write_text(
        f'level,text{line_end}007," two\nlines"{line_end}'
    )
    options = [
        "--csv",
        tmp_path / "log.csv",
        "--name",
        "log",
        "--output",
        tmp_path / "shared",
    ]
    assert run("weekly", *options, "--day", "2026-04-06") == 0
    assert read_csv_records(tmp_path / "shared/log_2026_15.csv") == [
        ["007", " two\nlines"]
    ]


def test_compact_reports_control_totals(spark, tmp_path):
    spark.range(0, 80, 1, 40).selectExpr("id % 7 AS count").write.parquet(
        str(tmp_path / "old")
    )
    assert (
        run(
            "compact",
            "--source",
            tmp_path / "old",
            "--target",
            tmp_path / "new",
            "--save",
            tmp_path / "log",
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "log")).drop("bytes_before"),
        [(True, 40, 1, 80, 7)],
    )


def test_cluster_reports_min_max_per_file(spark, tmp_path):
    spark.range(80).repartition(5).write.parquet(str(tmp_path / "old"))
    options = [
        "--source",
        tmp_path / "old",
        "--target",
        tmp_path / "new",
        "--columns",
        "id",
    ]
    assert run("cluster", *options, "--save", tmp_path / "log") == 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "log")).drop("file"),
        [(1, 80, {"id": 0}, {"id": 79})],
    )
