"""Lookup of a schema's tables and declared column types in the collected catalogs."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    lower,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from tablewarden.operators.ranking import with_rank
from tablewarden.sources.jdbc import Database
from tablewarden.sources.tables import TableSource
from tablewarden.storage.catalog import (
    TABLE_KEYS,
    filter_base_tables,
    get_latest_snapshot,
)

# The null marker in text dumps, and the strings loaded as null unless a layout overrides them.
NULL_MARKER = "__NULL__"
NULL_TEXTS = ("", NULL_MARKER, "\\N")
# Maps Spark types to the source database's declared types where the names differ.
_SPARK_TO_DECLARED_TYPES = {
    "boolean": "bit",
    "string": "varchar",
    "timestamp_ntz": "datetime",
}
# Declared types with values that JDBC would reject or alter: zero dates, long decimals, tinyints read as booleans.
_READ_AS_TEXT = ("date", "datetime", "timestamp", "time", "year", "decimal", "tinyint")


class TableLayout(NamedTuple):
    name: str
    # Maps each column name to its lowercase declared type, in ordinal order.
    columns: dict[str, str]
    null_texts: tuple[str, ...] = NULL_TEXTS

    @classmethod
    def from_schema(cls, name: str, schema: StructType) -> "TableLayout":
        """Derive a layout from the Spark schema of a table with no catalog entry, such as a file-based table."""
        spark_types = {
            field.name: field.dataType.simpleString().partition("(")[0]
            for field in schema
        }
        return cls(
            name,
            {
                column: _SPARK_TO_DECLARED_TYPES.get(spark_type, spark_type)
                for column, spark_type in spark_types.items()
            },
        )

    def columns_of(self, *declared_types: str) -> list[str]:
        return [
            column
            for column, declared_type in self.columns.items()
            if declared_type in declared_types
        ]


def table_columns(table_catalog: DataFrame, column_catalog: DataFrame) -> DataFrame:
    """List each server's current base tables, numbered by name within their schema, with their columns in order."""
    tables = filter_base_tables(get_latest_snapshot(table_catalog)).select(*TABLE_KEYS)
    numbered_tables = with_rank(
        tables, ["instance", "table_schema"], ["table_name"], "table_no"
    )
    joined_df = numbered_tables.join(
        _aggregate_column_lists(column_catalog, TABLE_KEYS, lower("data_type")),
        TABLE_KEYS,
        "left",
    )
    empty_array = array().cast("array<string>")
    return joined_df.withColumns(
        {name: coalesce(name, empty_array) for name in ("column_names", "data_types")}
    )


def detect_schema_drift(column_catalog: DataFrame) -> DataFrame:
    """Find columns that are missing from a server's copy of a table, or differ in type or position across servers."""
    table_keys = ["table_schema", "table_name"]
    server_counts = column_catalog.groupBy(*table_keys).agg(
        count_distinct("instance").alias("servers_with_table")
    )
    column_stats = column_catalog.groupBy(*table_keys, "column_name").agg(
        count("*").alias("servers_with_column"),
        sort_array(collect_set(lower("data_type"))).alias("data_types"),
        F.min("ordinal_position").alias("min_position"),
        F.max("ordinal_position").alias("max_position"),
    )
    has_drifted = (
        (col("servers_with_column") < col("servers_with_table"))
        | (size("data_types") > 1)
        | (col("min_position") < col("max_position"))
    )
    drifted_columns = column_stats.join(server_counts, table_keys).filter(has_drifted)
    return drifted_columns.select(
        *table_keys,
        "column_name",
        "servers_with_table",
        "servers_with_column",
        "data_types",
        "min_position",
        "max_position",
    )


def get_schema_layouts(
    table_catalog: DataFrame, column_catalog: DataFrame, instance: str, schema: str
) -> list[TableLayout]:
    """Return the layouts of a schema's base tables in a server's latest catalog snapshot, sorted by name."""
    on_server = col("instance") == instance
    in_schema = col("table_schema") == schema
    current_tables = filter_base_tables(
        get_latest_snapshot(table_catalog.filter(on_server))
    ).filter(in_schema)
    table_names = [name for (name,) in current_tables.select("table_name").collect()]
    return _collect_layouts(column_catalog.filter(on_server & in_schema), table_names)


def get_table_layouts(
    column_catalog: DataFrame, instance: str, schema: str, *table_names: str
) -> list[TableLayout]:
    """Return the layouts of the given tables, sorted by name."""
    return _collect_layouts(
        column_catalog.filter(
            (col("instance") == instance) & (col("table_schema") == schema)
        ),
        table_names,
    )


def read_database_layouts(database: Database, schema: str) -> list[TableLayout]:
    """Read base table layouts from a live database's ``information_schema``, sorted by name."""
    in_schema = col("table_schema") == schema
    tables = filter_base_tables(database.scan("information_schema.tables")).filter(
        in_schema
    )
    table_names = [name for (name,) in tables.select("table_name").collect()]
    return _collect_layouts(
        database.scan("information_schema.columns").filter(in_schema), table_names
    )


def database_source(
    database: Database, schema: str, layouts: Sequence[TableLayout]
) -> TableSource:
    """Return a source that reads a live schema's tables with their exact values.

    Each read is range-partitioned on the table's first mediumint, int or bigint column, if it has one.
    """
    layouts_by_name = {layout.name: layout for layout in layouts}

    def scan(table: str) -> DataFrame:
        qualified_name = database.table_name(schema, table)
        text_columns = layouts_by_name[table].columns_of(*_READ_AS_TEXT)
        if integer_columns := layouts_by_name[table].columns_of(
            "mediumint", "int", "bigint"
        ):
            return database.balanced_scan(
                qualified_name, integer_columns[0], as_text=text_columns
            )
        return database.scan(qualified_name, as_text=text_columns)

    return scan


def _aggregate_column_lists(
    column_catalog: DataFrame, table_keys: Sequence[str], data_type: Column
) -> DataFrame:
    # collect_list is bounded because the server limits a table to a few thousand columns.
    column_struct = struct(
        "ordinal_position", col("column_name").alias("name"), data_type.alias("type")
    )
    column_lists = column_catalog.groupBy(*table_keys).agg(
        sort_array(collect_list(column_struct)).alias("columns")
    )
    return column_lists.select(
        *table_keys,
        col("columns.name").alias("column_names"),
        col("columns.type").alias("data_types"),
    )


def _collect_layouts(
    schema_columns: DataFrame, table_names: Sequence[str]
) -> list[TableLayout]:
    """Collect a schema's column metadata to the driver, one row per table, for building each table's query plan."""
    column_lists = _aggregate_column_lists(
        schema_columns, ["table_name"], col("data_type")
    ).collect()
    columns_by_table = {
        table: dict(zip(names, map(str.lower, types)))
        for table, names, types in column_lists
    }
    if missing := sorted(set(table_names) - columns_by_table.keys()):
        raise ValueError(f"the catalog lists no columns for {missing}")
    return [
        TableLayout(table, columns_by_table[table]) for table in sorted(table_names)
    ]
