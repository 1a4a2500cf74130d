"""Extract jobs for the sales database, reading its tables from a folder of Parquet files.

Jobs that publish write to ``output``, which defaults to a new folder under the shared checkpoint folder.
"""

from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, year

from tablewarden.extract import audits, profiling
from tablewarden.extract.backfill import (
    backfill,
    backfill_id_ranges,
    date_range,
    describe_days,
    get_logged_id_ranges,
)
from tablewarden.extract.control import ControlTable, advance_watermarks, get_watermark
from tablewarden.extract.daily import DailyExtract
from tablewarden.extract.first_load import FirstLoad
from tablewarden.extract.publish import get_daily_export_path, publish_extract
from tablewarden.extract.settings import ExtractSettings
from tablewarden.extract.strategies import Strategy, YearSnapshot
from tablewarden.operators.cleanse import cleanse
from tablewarden.operators.profile import profile_tables
from tablewarden.sources.datasets import read_exports
from tablewarden.sources.files import Folder, output_folder
from tablewarden.sources.tables import parquet_source, read_table, small_table

SALESDB_SETTINGS = ExtractSettings.load(Path(__file__).with_name("salesdb.toml"))

# By default, jobs replay the run for 1 July 2026, which started the next morning.
DEFAULT_LOGICAL_TIME = datetime(2026, 6, 30, 20, tzinfo=UTC)
DEFAULT_NOW = datetime(2026, 7, 2, 5)


def daily_extract_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    logical_time: datetime = DEFAULT_LOGICAL_TIME,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Extract each table using its strategy, publish dated CSVs, commit the watermarks and return the manifest."""
    return _build_daily_extract(spark, data_dir, output, SALESDB_SETTINGS).run(
        logical_time, now
    )


def extract_dry_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    logical_time: datetime = DEFAULT_LOGICAL_TIME,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Preview the daily run's manifest without publishing, to validate configuration changes."""
    return _build_daily_extract(spark, data_dir, output, SALESDB_SETTINGS).preview(
        logical_time, now
    )


def extract_full_snapshot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    logical_time: datetime = DEFAULT_LOGICAL_TIME,
) -> DataFrame:
    """Publish all booked revenue as the day's cleansed snapshot, and read it back."""
    return _publish(spark, data_dir, output, "integrated_sales", logical_time)


def extract_year_snapshot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    logical_time: datetime = datetime(2025, 12, 31, 20, tzinfo=UTC),
) -> DataFrame:
    """Publish the revenue booked in the logical year, and read it back."""
    return _publish(
        spark,
        data_dir,
        output,
        "integrated_sales",
        logical_time,
        strategy=YearSnapshot("sales_year"),
    )


def extract_year_range_snapshot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    logical_time: datetime = DEFAULT_LOGICAL_TIME,
) -> DataFrame:
    """Publish the sales contracts whose YYYYMMDD issue date sorts within the logical year, and read them back."""
    return _publish(spark, data_dir, output, "sales_contracts", logical_time)


def extract_created_last_day(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    logical_time: datetime = DEFAULT_LOGICAL_TIME,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Publish the customers created in the last day, and read them back."""
    return _publish(spark, data_dir, output, "end_users", logical_time, now)


def extract_id_increment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    logical_time: datetime = DEFAULT_LOGICAL_TIME,
) -> DataFrame:
    """Publish the contract items above the watermark, advance the watermark, and read the rows back."""
    table = "contract_items"
    extract = _build_daily_extract(
        spark, data_dir, output, SALESDB_SETTINGS.only(table)
    )
    extract.run(logical_time)
    path = get_daily_export_path(SALESDB_SETTINGS.logical_date(logical_time), table)
    return read_exports(extract.output, path, extract.source(table).schema)


def first_load_portions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "contract_items",
    split_columns: str = "contract_id,id",
    portions: int = 32,
) -> DataFrame:
    """Run a large table's initial load in balanced, resumable portions, and summarize each published portion."""
    load = FirstLoad(
        read_table(spark, data_dir, table),
        table,
        output_folder(spark, output, "first-load"),
    )
    load.run(split_columns.split(","), portions)
    return load.describe()


def backfill_created_days(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first: date = date(2026, 2, 1),
    last: date = date(2026, 7, 1),
) -> DataFrame:
    """Backfill the daily customer exports for a date range, and summarize each published export."""
    users_df = read_table(spark, data_dir, "end_users")
    days = date_range(first, last)
    folder = output_folder(spark, output, "backfill")
    backfill(users_df, "end_users", SALESDB_SETTINGS, days, folder)
    metrics = (
        F.min("user_seq").alias("min_user_seq"),
        F.max("user_seq").alias("max_user_seq"),
        count_if(col("email").isNull()).alias("null_emails"),
    )
    return describe_days(folder, "end_users", users_df.schema, days, *metrics).fillna(
        0, "null_emails"
    )


def backfill_year_snapshots(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first: datetime = datetime(2025, 12, 29, 20, tzinfo=UTC),
    last: datetime = datetime(2026, 1, 1, 20, tzinfo=UTC),
) -> DataFrame:
    """Backfill the year snapshots of sales contracts between two logical times, with a control total for each."""
    contracts_df = read_table(spark, data_dir, "sales_contracts")
    days = date_range(
        SALESDB_SETTINGS.logical_date(first), SALESDB_SETTINGS.logical_date(last)
    )
    folder = output_folder(spark, output, "backfill")
    backfill(contracts_df, "sales_contracts", SALESDB_SETTINGS, days, folder)
    amount_sum = F.sum(col("amount").cast("decimal(38,2)")).alias("amount_sum")
    return describe_days(
        folder, "sales_contracts", contracts_df.schema, days, amount_sum
    ).select(
        "logical_date",
        year("logical_date").alias("snapshot_year"),
        "path",
        "row_count",
        "amount_sum",
    )


def backfill_id_increments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill each committed contract item export from its logged id range, leaving watermarks unchanged."""
    table = "contract_items"
    folder = output_folder(spark, output, "backfill")
    items_df = read_table(spark, data_dir, table)
    ranges = get_logged_id_ranges(read_table(spark, data_dir, "extract_commits"), table)
    backfill_id_ranges(items_df, table, SALESDB_SETTINGS, ranges, folder)
    null_memos = count_if(col("memo").isNull()).alias("null_memos")
    metrics = (F.min("id").alias("min_id"), F.max("id").alias("max_id"), null_memos)
    summary_df = describe_days(
        folder, table, items_df.schema, list(ranges), *metrics
    ).fillna(0, "null_memos")
    range_rows = [(day, *bounds) for day, bounds in ranges.items()]
    return small_table(
        spark, range_rows, "logical_date date, from_id bigint, last_id bigint"
    ).join(summary_df, "logical_date")


def watermark_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Advance the watermarks of three tables to their maximum keys, and report the changes."""
    key_columns = {
        "contract_items": "id",
        "end_users": "user_seq",
        "sales_contracts": "contract_no",
    }
    control = _open_control_table(data_dir, output_folder(spark, output, "marks"))
    return advance_watermarks(parquet_source(spark, data_dir), key_columns, control)


def cleanse_table(
    spark: SparkSession, data_dir: str, table: str = "end_users"
) -> DataFrame:
    """Trim every string column of a table, and replace null placeholders and zero dates with null."""
    return cleanse(read_table(spark, data_dir, table))


def increment_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contract items missed by the daily id-based incremental extract."""
    items_df = read_table(spark, data_dir, "contract_items")
    return audits.find_missed_incremental_ids(
        items_df, "id", "created_at", SALESDB_SETTINGS.run_time
    )


def increment_stale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contract items updated after the id-based extract exported them, leaving the exports stale."""
    items_df = read_table(spark, data_dir, "contract_items")
    return audits.find_ids_changed_after_export(
        items_df, "id", "created_at", "updated_at", SALESDB_SETTINGS.run_time
    )


def year_snapshot_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sales contracts missing from every daily year snapshot."""
    contracts_df = read_table(spark, data_dir, "sales_contracts")
    return audits.find_rows_missing_from_year_snapshots(
        contracts_df, "id", "issue_date", "created_at", SALESDB_SETTINGS.run_time
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids, distinguishing those removed by deduplication from those that reach the exports."""
    source = parquet_source(spark, data_dir)
    return profile_tables(
        ("contract_items", "sales_contracts"),
        lambda table: audits.find_duplicate_keys(source(table), "id"),
    )


def id_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the id gaps below the watermark, where late-committed rows would never be exported."""
    source = parquet_source(spark, data_dir)
    return audits.find_id_gaps(
        source("contract_items"),
        "id",
        get_watermark(source("extract_control"), "contract_items"),
    )


def cleansing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values each cleansing rule would change in every string column of the extracted tables."""
    source = parquet_source(spark, data_dir)
    return profile_tables(
        SALESDB_SETTINGS.tables,
        lambda table: profiling.profile_cleansing_effects(source(table)),
    )


def source_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts and approximate distinct counts for every column, to help choose extract keys."""
    source = parquet_source(spark, data_dir)
    return profile_tables(
        SALESDB_SETTINGS.tables,
        lambda table: profiling.estimate_column_cardinality(source(table)),
    )


def extract_split_points(
    spark: SparkSession, data_dir: str, ranges: int = 16
) -> DataFrame:
    """Find the key values that split each large table into roughly equal ranges for its initial load."""
    source = parquet_source(spark, data_dir)
    split_columns = SALESDB_SETTINGS.split_columns
    return profile_tables(
        split_columns,
        lambda table: profiling.compute_split_points(
            source(table), split_columns[table][0], ranges
        ),
    )


def _open_control_table(data_dir: str, folder: Folder) -> ControlTable:
    """Open the control table, seeding it with the source's watermarks on first use."""
    return ControlTable.beside(
        folder, read_table(folder.spark, data_dir, "extract_control")
    )


def _build_daily_extract(
    spark: SparkSession, data_dir: str, output: str | None, settings: ExtractSettings
) -> DailyExtract:
    folder = output_folder(spark, output, "extract")
    return DailyExtract(
        parquet_source(spark, data_dir),
        settings,
        folder,
        _open_control_table(data_dir, folder),
    )


def _publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    table: str,
    logical_time: datetime,
    now: datetime | None = None,
    strategy: Strategy | None = None,
) -> DataFrame:
    df = read_table(spark, data_dir, table)
    folder = output_folder(spark, output, "extract")
    scope = SALESDB_SETTINGS.scope(logical_time, now)
    export = publish_extract(
        df, table, strategy or SALESDB_SETTINGS.tables[table], scope, folder
    )
    return read_exports(folder, export.path, df.schema)
