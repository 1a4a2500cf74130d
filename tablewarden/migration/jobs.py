"""Migration jobs for the sales database. Tables and catalogs are read from a directory of Parquet data."""

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, split_part

from tablewarden.migration import catalog, checks, render
from tablewarden.migration.database import DatabaseMigration, convert_rows
from tablewarden.migration.load import (
    ParquetTarget,
    Target,
    VersionedTarget,
    load_table,
    target_in,
)
from tablewarden.migration.script import BATCH_SIZE, LoadScript, build_keyed_batches
from tablewarden.operators.profile import profile_tables
from tablewarden.plans.checkpoints import new_work_folder
from tablewarden.plans.parallel import run_parallel
from tablewarden.sources.files import Folder, output_folder, publish_text
from tablewarden.sources.jdbc import Database
from tablewarden.sources.tables import parquet_source, read_table, read_tables
from tablewarden.sources.versioned_table import VersionedTable

INSTANCE, SCHEMA = "db-00001", "salesdb"
TABLES = (
    "contract_items",
    "end_users",
    "extract_control",
    "integrated_sales",
    "sales_contracts",
)
FOREIGN_KEYS = (
    checks.ForeignKey("contract_items", "contract_id", "sales_contracts", "id"),
    checks.ForeignKey("sales_contracts", "user_seq", "end_users", "user_seq"),
    checks.ForeignKey("integrated_sales", "user_seq", "end_users", "user_seq"),
)


def salesdb_layouts(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, catalog.TableLayout]:
    layouts = catalog.get_table_layouts(
        read_table(spark, data_dir, "column_catalog"), INSTANCE, SCHEMA, *tables
    )
    return {layout.name: layout for layout in layouts}


def catalog_table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each schema's base tables in migration order, with their columns and declared types."""
    return catalog.table_columns(
        *read_tables(spark, data_dir, "table_catalog", "column_catalog")
    )


def catalog_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect column-level schema drift between database instances before migrating data between them."""
    return catalog.detect_schema_drift(read_table(spark, data_dir, "column_catalog"))


def migration_script(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    instance: str = INSTANCE,
    schema: str = SCHEMA,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Write every base table of a schema into one batched load script, and return the script's blocks."""
    source = parquet_source(spark, data_dir)
    layouts = catalog.get_schema_layouts(
        source("table_catalog"), source("column_catalog"), instance, schema
    )
    script = LoadScript(spark, source, layouts, batch_size)
    script.write(output or new_work_folder(spark, "script"))
    return script.blocks()


def migration_insert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every row of the database as a type-aware insert line."""
    source = parquet_source(spark, data_dir)
    layouts = salesdb_layouts(spark, data_dir, *TABLES)
    return profile_tables(
        TABLES, lambda table: render.insert_lines(source(table), layouts[table])
    )


def migration_text_dump(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "contract_items",
    key: str = "id",
) -> DataFrame:
    """Dump a table as tab-separated text, one line per row, and return the written lines with their keys."""
    df = read_table(spark, data_dir, table)
    layout = salesdb_layouts(spark, data_dir, table)[table]
    lines_df = render.render_dump_line(df, layout).select(
        render.render_insert_line(layout).alias("line")
    )
    written_df = publish_text(lines_df, output or new_work_folder(spark, "dump"))
    key_text = split_part("line", lit("\t"), lit(list(layout.columns).index(key) + 1))
    return written_df.select(
        key_text.try_cast(df.schema[key].dataType).alias(key), "line"
    )


def migration_insert_batches(
    spark: SparkSession,
    data_dir: str,
    table: str = "end_users",
    key: str = "user_seq",
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Split a table into deterministic, key-ordered insert batches so that an interrupted load can resume."""
    layout = salesdb_layouts(spark, data_dir, table)[table]
    return build_keyed_batches(
        read_table(spark, data_dir, table), layout, key, batch_size
    )


def migration_load_target(
    spark: SparkSession,
    data_dir: str,
    target: str | Target | None = None,
    table: str = "sales_contracts",
    load_id: str = "initial",
) -> DataFrame:
    """Append a table to its existing target, and return the target's rows.

    ``target`` is a Parquet table path or any ``Target``. If omitted, the load is a dry run against
    a new, empty table.
    """
    df = read_table(spark, data_dir, table)
    if target is None:
        target = new_work_folder(spark, "target")
        df.limit(0).write.parquet(target)
    if isinstance(target, str):
        target = ParquetTarget(Folder(spark, target))
    load_table(df, target, load_id)
    return target.read()


def migration_partitioned_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "integrated_sales",
    partition_by: str = "sales_year,sales_month",
    load_id: str = "initial",
) -> DataFrame:
    """Atomically append a table to a partitioned target, created if missing, and return row counts per partition."""
    df = read_table(spark, data_dir, table)
    partition_columns = partition_by.split(",")
    path = output_folder(spark, output, "target") / f"{table}.parquet"
    target = VersionedTarget.create(
        VersionedTable(spark, path, df.schema, partition_columns)
    )
    load_table(df, target, load_id)
    return (
        target.read()
        .groupBy(*partition_columns)
        .count()
        .withColumnRenamed("count", "row_count")
    )


def migration_database_run(
    spark: SparkSession,
    data_dir: str,
    target: str | Database | None = None,
    output: str | None = None,
    instance: str = INSTANCE,
    schema: str = SCHEMA,
    load_id: str = "initial",
) -> DataFrame:
    """Load a schema's base tables into typed targets, quarantine rows with invalid dates, and verify the load.

    ``target`` is a directory of empty Parquet tables or a ``Database``. If omitted, the migration is a dry run
    against new, empty tables. Rerun with the same ``output`` to resume, skipping completed tables.
    """
    source = cache(parquet_source(spark, data_dir))
    layouts = catalog.get_schema_layouts(
        source("table_catalog"), source("column_catalog"), instance, schema
    )
    if target is None:
        target = new_work_folder(spark, "target")
        empty_dfs = {
            layout.name: convert_rows(source(layout.name), layout)[0].limit(0)
            for layout in layouts
        }
        run_parallel(
            spark,
            empty_dfs,
            lambda table: empty_dfs[table].write.parquet(f"{target}/{table}.parquet"),
        )
    folder = output_folder(spark, output, "migration")
    return DatabaseMigration(
        source, layouts, partial(target_in, spark, target), folder, load_id
    ).run()


def migration_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the values that the target would reject or the conversion would alter."""
    source = parquet_source(spark, data_dir)
    layouts = salesdb_layouts(spark, data_dir, *TABLES)
    return profile_tables(
        TABLES, lambda table: checks.run_preflight_checks(source(table), layouts[table])
    )


def migration_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values without a parent row, which would fail the load."""
    return checks.find_orphan_keys(parquet_source(spark, data_dir), FOREIGN_KEYS)
