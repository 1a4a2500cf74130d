"""Generic commands that work on any database, folder or table rather than a fixed set of tables."""

import tomllib
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import cache, partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tablewarden.exports.ingest import ingest
from tablewarden.exports.inventory import inventory
from tablewarden.exports.warehouse import Warehouse, read_table_load_configs
from tablewarden.exports.weekly import publish_week
from tablewarden.extract.backfill import backfill, date_range, describe_days
from tablewarden.extract.control import ControlTable
from tablewarden.extract.daily import DailyExtract
from tablewarden.extract.first_load import FirstLoad
from tablewarden.extract.settings import ExtractSettings
from tablewarden.extract.writeback import (
    DatabaseWatermarkTable,
    ParquetWatermarkTable,
    WriteBackControl,
)
from tablewarden.jobs import Job
from tablewarden.migration.catalog import read_database_layouts, database_source
from tablewarden.migration.checks import reconcile
from tablewarden.migration.database import DatabaseMigration
from tablewarden.migration.load import load_table, target_in
from tablewarden.migration.replay import replay_script
from tablewarden.migration.script import BATCH_SIZE, LoadScript
from tablewarden.sources.csv import csv_reader
from tablewarden.sources.files import Folder, list_data_files
from tablewarden.sources.jdbc import Database
from tablewarden.sources.schemas import as_struct
from tablewarden.sources.tables import TableSource, parquet_source, small_table
from tablewarden.storage.clustering import RANGE, Clustering, cluster, get_file_bounds
from tablewarden.storage.compaction import CompactionPolicy, compact, describe
from tablewarden.storage.leftovers import leftovers
from tablewarden.streaming.intake import audit_intake


def extract_command(
    spark: SparkSession,
    source: str,
    settings: str,
    output: str,
    logical_time: datetime,
    now: datetime | None = None,
    login: str | None = None,
    marks_table: str | None = None,
    write_back: bool = False,
    dry_run: bool = False,
) -> DataFrame:
    """Run the daily extract defined in a settings file against a JDBC URL or a Parquet folder."""
    config = ExtractSettings.load(settings)
    folder = Folder(spark, output)
    table_source = _source(spark, source, login, config.split_columns)
    if not write_back:
        control_table = ControlTable.beside(
            folder, table_source(marks_table) if marks_table else None
        )
    elif not marks_table:
        raise ValueError("marks can only be written back to a marks table")
    elif source.startswith("jdbc:"):
        control_table = WriteBackControl(
            folder,
            DatabaseWatermarkTable(_create_database(spark, source, login), marks_table),
        )
    else:
        control_table = WriteBackControl(
            folder, ParquetWatermarkTable(spark, f"{source}/{marks_table}.parquet")
        )
    extract = DailyExtract(table_source, config, folder, control_table)
    return (
        extract.preview(logical_time, now)
        if dry_run
        else extract.run(logical_time, now)
    )


def backfill_command(
    spark: SparkSession,
    source: str,
    settings: str,
    output: str,
    table: str,
    first: date,
    last: date,
    login: str | None = None,
) -> DataFrame:
    """Rebuild one table's exports for a range of past logical dates."""
    config = ExtractSettings.load(settings)
    folder = Folder(spark, output)
    logical_dates = date_range(first, last)
    source_df = _source(spark, source, login, config.split_columns)(table)
    backfill(
        source_df, table, config, logical_dates, folder, ControlTable.beside(folder)
    )
    return describe_days(folder, table, source_df.schema, logical_dates)


def first_load_command(
    spark: SparkSession,
    source: str,
    table: str,
    split_columns: str,
    output: str,
    portions: int = 32,
    login: str | None = None,
) -> DataFrame:
    """Run the initial export of a large table in balanced chunks. A rerun exports only the missing chunks."""
    columns = split_columns.split(",")
    initial_load = FirstLoad(
        _source(spark, source, login, {table: columns})(table),
        table,
        Folder(spark, output),
    )
    initial_load.run(columns, portions)
    return initial_load.describe()


def warehouse_command(
    spark: SparkSession,
    exports: str,
    tables: str,
    output: str,
    reload_from: date | None = None,
) -> DataFrame:
    """Load pending daily exports into partitioned warehouse tables, and list the exports loaded."""
    reload_dates = date_range(reload_from, date.today()) if reload_from else []
    loaded_dates = Warehouse(
        Folder(spark, output), read_table_load_configs(tables)
    ).load(Folder(spark, exports), reload_dates)
    rows = [(table, day) for table, days in loaded_dates.items() for day in days]
    return small_table(spark, rows, "table_name string, logical_date date")


def migrate_command(
    spark: SparkSession,
    url: str,
    schema: str,
    output: str,
    login: str | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Generate a load script for a live database schema, discovering its tables through information_schema."""
    database = _create_database(spark, url, login)
    layouts = read_database_layouts(database, schema)
    script = LoadScript(
        spark, database_source(database, schema, layouts), layouts, batch_size
    )
    script.write(output)
    return script.table_sizes()


def transfer_command(
    spark: SparkSession,
    url: str,
    schema: str,
    target: str,
    output: str,
    load_id: str = "initial",
    login: str | None = None,
    target_login: str | None = None,
) -> DataFrame:
    """Load a live schema into empty tables in another database or folder, quarantine bad rows and verify the load."""
    database = _create_database(spark, url, login)
    target_factory = partial(target_in, spark, _place(spark, target, target_login))
    layouts = read_database_layouts(database, schema)
    source = cache(database_source(database, schema, layouts))
    return DatabaseMigration(
        source, layouts, target_factory, Folder(spark, output), load_id
    ).run()


def replay_command(
    spark: SparkSession, script: str, table: str, schema: str
) -> DataFrame:
    """Parse the rows that a load script inserts into a table, using the given schema."""
    return replay_script(spark, script, table, as_struct(schema))


def load_command(
    spark: SparkSession,
    source: str,
    target: str,
    table: str,
    load_id: str,
    split_column: str | None = None,
    login: str | None = None,
    target_login: str | None = None,
) -> DataFrame:
    """Append a table to an existing table of the same name in another database or folder, and return its row count."""
    target_table = target_in(spark, _place(spark, target, target_login), table)
    load_table(_table(spark, source, login, table, split_column), target_table, load_id)
    return target_table.read().groupBy().count()


def reconcile_command(
    spark: SparkSession,
    source: str,
    target: str,
    table: str,
    key: str,
    split_column: str | None = None,
    login: str | None = None,
    target_login: str | None = None,
) -> DataFrame:
    """Compare source and target tables on a unique key, and list missing rows, extra rows and changed values."""
    source_df = _table(spark, source, login, table, split_column)
    target_df = _table(spark, target, target_login, table, split_column)
    return reconcile(source_df, target_df, key)


def weekly_command(
    spark: SparkSession, csv: str, name: str, output: str, day: date | None = None
) -> DataFrame:
    """Publish a CSV file or folder under a date's ISO week (default: today), and list the shared output folder."""
    folder = Folder(spark, output)
    publish_week(
        csv_reader(spark, detect_line_ends=True).csv(csv),
        name,
        day or date.today(),
        folder,
    )
    return list_data_files(folder)


def inventory_command(spark: SparkSession, folder: str) -> DataFrame:
    """List the CSV datasets under an export folder, with their row counts and sizes."""
    return inventory(Folder(spark, folder))


def leftovers_command(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's superseded versions and incomplete writes, which new readers do not need, with their sizes."""
    return leftovers(Folder(spark, folder))


def ingest_command(
    spark: SparkSession, export: str, schema: str, output: str
) -> DataFrame:
    """Load a CSV export with the given schema, and count the quarantined rows by reason."""
    return (
        ingest(export, schema, Folder(spark, output))
        .quarantined.groupBy("quarantine_reason")
        .count()
    )


def compact_command(
    spark: SparkSession,
    source: str,
    target: str,
    columns: str | None = None,
    order: str = RANGE,
) -> DataFrame:
    """Compact a Parquet table's small files to a new path if worthwhile, optionally clustering by the given columns."""
    result = compact(
        spark,
        source,
        target,
        clustering=Clustering(columns.split(","), order) if columns else None,
    )
    return describe(result, spark.read.parquet(result.path))


def cluster_command(
    spark: SparkSession,
    source: str,
    target: str,
    columns: str,
    files: int | None = None,
    order: str = RANGE,
) -> DataFrame:
    """Rewrite a Parquet table to a new path, clustered by its lookup columns, and list each file's min/max values."""
    files = files or CompactionPolicy().wanted_files(
        Folder(spark, source).total_bytes("")
    )
    clustering = Clustering(columns.split(","), order)
    return get_file_bounds(
        cluster(spark, source, target, clustering, files), clustering.columns
    )


def intake_command(
    spark: SparkSession, stream: str, data_dir: str, table_names: str
) -> DataFrame:
    """Show which of a stream's input files are processed, pending, or modified or deleted since processing."""
    return audit_intake(
        Folder(spark, stream), Folder(spark, data_dir), table_names.split(",")
    )


COMMANDS: dict[str, Job] = {
    "extract": extract_command,
    "backfill": backfill_command,
    "first-load": first_load_command,
    "warehouse": warehouse_command,
    "migrate": migrate_command,
    "transfer": transfer_command,
    "replay": replay_command,
    "load": load_command,
    "reconcile": reconcile_command,
    "weekly": weekly_command,
    "inventory": inventory_command,
    "leftovers": leftovers_command,
    "ingest": ingest_command,
    "compact": compact_command,
    "cluster": cluster_command,
    "intake": intake_command,
}


def _create_database(spark: SparkSession, url: str, login: str | None) -> Database:
    """Create a ``Database``. ``login`` is a TOML file of JDBC options, which keeps passwords off the command line."""
    options = tomllib.loads(Path(login).read_text(encoding="utf-8")) if login else {}
    connections = options.pop("connections", Database.connections)
    return Database(
        spark, url, {name: str(value) for name, value in options.items()}, connections
    )


def _place(spark: SparkSession, location: str, login: str | None) -> str | Database:
    return (
        _create_database(spark, location, login)
        if location.startswith("jdbc:")
        else location
    )


def _source(
    spark: SparkSession,
    location: str,
    login: str | None,
    split_columns: Mapping[str, Sequence[str]],
) -> TableSource:
    if location.startswith("jdbc:"):
        return _create_database(spark, location, login).source(split_columns)
    return parquet_source(spark, location)


def _table(
    spark: SparkSession,
    location: str,
    login: str | None,
    table: str,
    split_column: str | None,
) -> DataFrame:
    if location.startswith("jdbc:"):
        return _source(
            spark, location, login, {table: [split_column]} if split_column else {}
        )(table)
    return target_in(spark, location, table).read()
