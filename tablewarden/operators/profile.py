"""Profiling reports with one row per column or per table."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from tablewarden.operators.combine import union_all
from tablewarden.sources.tables import small_table


def profile_columns(
    df: DataFrame,
    columns: Sequence[str],
    metrics: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per ``column_name`` with the aggregates that ``metrics`` defines for it, in a single scan."""
    if not columns:
        return small_table(df.sparkSession, [], "column_name string")
    profiles = [
        struct(
            lit(name).alias("column_name"),
            *(expr.alias(label) for label, expr in metrics(name).items())
        )
        for name in columns
    ]
    return df.agg(array(*profiles).alias("columns")).select(inline("columns"))


def profile_tables(
    tables: Iterable[str], build_report: Callable[[str], DataFrame]
) -> DataFrame:
    """Build a report for each table and union the results, with ``table_name`` as the first column."""
    return union_all(
        build_report(table).select(lit(table).alias("table_name"), "*")
        for table in tables
    )
