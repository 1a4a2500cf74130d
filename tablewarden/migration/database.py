"""Migrate a database into typed target tables, quarantining rows with invalid dates."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    date_trunc,
    lit,
    octet_length,
    when,
    zeroifnull,
)
from pyspark.sql.types import TimestampNTZType, TimestampType

from tablewarden.functions.clock import DAY, period_start
from tablewarden.functions.columns import (
    is_string_type,
    named,
    row_fingerprint,
    have_same_column_names,
    get_column_type,
)
from tablewarden.functions.numbers import sum_or_zero
from tablewarden.functions.text import parse_timestamp_ntz, parse_date
from tablewarden.migration.catalog import TableLayout
from tablewarden.migration.load import Target, validate_load_id
from tablewarden.migration.render import DATE_CONVERSIONS, nullify_markers, format_value
from tablewarden.operators.combine import union_all
from tablewarden.plans.parallel import run_parallel
from tablewarden.sources.files import Folder, publish_parquet
from tablewarden.sources.tables import TableSource, small_table

_REPORT_SCHEMA = """
    table_name string, source_rows bigint, loaded_rows bigint, quarantined_rows bigint, null_values bigint,
    text_bytes bigint
"""


class VerificationError(RuntimeError):
    """Raised when a target's contents do not exactly match the rows written to it."""


def convert_rows(df: DataFrame, layout: TableLayout) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows, normalized to match their SQL literals, and quarantined rows.

    String columns declared as dates or timestamps are parsed. Rows that fail to parse are quarantined with their
    original values and a ``quarantine_reason``.
    """
    if not have_same_column_names(layout.columns, df.columns):
        raise ValueError(
            f"{layout.name} has the columns {df.columns}, but the catalog lists {list(layout.columns)}"
        )
    columns, errors = [], []
    for name, declared_type in layout.columns.items():
        value = named(name)
        spark_type = get_column_type(df, name)
        if is_string_type(spark_type):
            value = text = nullify_markers(
                format_value(value, spark_type, declared_type), layout.null_texts
            )
            if declared_type in DATE_CONVERSIONS:
                value = (
                    parse_date(text)
                    if declared_type == "date"
                    else parse_timestamp_ntz(text)
                )
                errors.append(
                    when(
                        text.isNotNull() & value.isNull(),
                        f"{name} is no real {declared_type}",
                    )
                )
        elif isinstance(spark_type, TimestampNTZType):
            value = period_start(
                value, DAY if declared_type == "date" else timedelta(seconds=1)
            )
        elif isinstance(spark_type, TimestampType):
            value = date_trunc("day" if declared_type == "date" else "second", value)
        columns.append(value.alias(name))
    reason = concat_ws("; ", *errors)
    quarantined_df = df.filter(reason != "").select(
        "*", reason.alias("quarantine_reason")
    )
    return df.filter(reason == "").select(*columns), quarantined_df


@dataclass(frozen=True)
class DatabaseMigration:
    """Loads the tables in ``layouts`` into empty targets. Quarantined rows and completion markers go to ``output``."""

    source: TableSource
    layouts: Sequence[TableLayout]
    target: Callable[[str], Target]
    output: Folder
    load_id: str = "initial"

    def run(self) -> DataFrame:
        """Load and verify all tables in parallel, and return per-table metrics.

        Nothing is written unless every target exists with matching columns. A failed table does not stop the
        others. Reruns are idempotent: completed tables are skipped and no row is loaded twice.
        """
        marker_dir = f"_finished/{validate_load_id(self.load_id)}"
        splits = {
            layout.name: convert_rows(self.source(layout.name), layout)
            for layout in self.layouts
        }
        valid_dfs = run_parallel(
            self.output.spark,
            splits,
            lambda table: self.target(table).conform(splits[table][0]),
        )

        def migrate_table(table: str) -> DataFrame:
            if not self.output.exists(f"{marker_dir}/{table}"):
                publish_parquet(splits[table][1], self._quarantine_path(table))
                self.target(table).append_once(valid_dfs[table], self.load_id)
                verify_load(valid_dfs[table], self.target(table).read(), table)
                self.output.write_text(f"{marker_dir}/{table}", "")
            return self._figures(table)

        metrics = run_parallel(self.output.spark, splits, migrate_table)
        empty_report_df = small_table(self.output.spark, [], _REPORT_SCHEMA)
        totals = (sum_or_zero(name).alias(name) for name in empty_report_df.columns[1:])
        return (
            union_all([empty_report_df, *metrics.values()])
            .groupBy("table_name")
            .agg(*totals)
        )

    def quarantined(self, table: str) -> DataFrame:
        return self.output.spark.read.parquet(self._quarantine_path(table))

    def _quarantine_path(self, table: str) -> str:
        return self.output / f"quarantine/{table}.parquet"

    def _figures(self, table: str) -> DataFrame:
        loaded_df = self.target(table).read()
        zero = lit(0).cast("long")
        null_count = sum(
            (named(name).isNull().cast("int") for name in loaded_df.columns), zero
        )
        string_columns = [
            named(field.name)
            for field in loaded_df.schema
            if is_string_type(field.dataType)
        ]
        text_bytes = sum(
            (zeroifnull(octet_length(column)) for column in string_columns), zero
        )
        metric_dfs = [
            self.source(table).agg(count("*").alias("source_rows")),
            self.quarantined(table).agg(count("*").alias("quarantined_rows")),
            loaded_df.agg(count("*"), F.sum(null_count), F.sum(text_bytes)).toDF(
                "loaded_rows", "null_values", "text_bytes"
            ),
        ]
        return union_all(metric_dfs).withColumn("table_name", lit(table))


def verify_load(expected_df: DataFrame, target_df: DataFrame, table: str) -> None:
    """Raise unless both DataFrames match, including duplicates. Summing 128-bit row hashes avoids a shuffle."""

    def compute_checksum(df: DataFrame) -> Row:
        return df.agg(
            count("*"),
            *(F.sum(part.cast("decimal(28,0)")) for part in row_fingerprint(df)),
        ).first()

    aligned_df = target_df.select(
        *(
            named(field.name).cast(field.dataType).alias(field.name)
            for field in expected_df.schema
        )
    )
    expected = compute_checksum(expected_df)
    actual = compute_checksum(aligned_df)
    if expected != actual:
        raise VerificationError(
            f"the {actual[0]} rows of the target {table} differ from the {expected[0]} sent"
        )
