"""Checks before and after a migration."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    extract,
    inline,
    lit,
    octet_length,
    struct,
    substring,
    when,
)
from pyspark.sql.types import TimestampNTZType, TimestampType

from tablewarden.functions.columns import (
    is_string_type,
    named,
    have_same_column_names,
    get_column_type,
)
from tablewarden.functions.text import parse_date
from tablewarden.migration.catalog import TableLayout
from tablewarden.migration.render import DATE_CONVERSIONS, TEMPORAL_WIDTHS, scrubbed
from tablewarden.operators.cleanse import map_string_columns
from tablewarden.operators.combine import union_all
from tablewarden.operators.profile import profile_columns
from tablewarden.sources.tables import TableSource

# The longest string literal that the target accepts.
MAX_LITERAL_BYTES = 4000

PREFLIGHT_CHECKS = (
    "control_chars",
    "becomes_null",
    "too_long",
    "impossible_dates",
    "fractions_cut",
)


class ForeignKey(NamedTuple):
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


def run_preflight_checks(rows: DataFrame, layout: TableLayout) -> DataFrame:
    """For each column, count the values that the target would reject or the conversion would alter."""

    def counts(name: str) -> dict[str, Column]:
        stored, declared, tests = get_column_type(rows, name), layout.columns[name], {}
        if is_string_type(stored):
            tests = _build_text_checks(
                named(name)["raw"], named(name)["scrubbed"], declared, layout.null_texts
            )
        elif isinstance(stored, (TimestampNTZType, TimestampType)):
            tests = {"fractions_cut": extract(lit("second"), named(name)) % 1 != 0}
        found = {
            hazard: count_if(tests.get(hazard, lit(False)))
            for hazard in PREFLIGHT_CHECKS
        }
        return {"data_type": lit(declared), **found}

    both_forms = map_string_columns(
        rows, lambda text: struct(text.alias("raw"), scrubbed(text).alias("scrubbed"))
    )
    return profile_columns(both_forms, list(layout.columns), counts)


def _build_text_checks(
    raw: Column, text: Column, declared: str, null_texts: Sequence[str]
) -> dict[str, Column]:
    tests = {
        "control_chars": text != raw,
        "becomes_null": text.isin(*null_texts),
        "too_long": octet_length(text) > MAX_LITERAL_BYTES,
    }
    if declared in DATE_CONVERSIONS:
        day = substring(text, 1, TEMPORAL_WIDTHS["date"])
        tests["impossible_dates"] = ~tests["becomes_null"] & parse_date(day).isNull()
    if declared in TEMPORAL_WIDTHS and declared != "date":
        tests["fractions_cut"] = raw.contains(".")
    return tests


def find_orphan_keys(
    source: TableSource, foreign_keys: Iterable[ForeignKey]
) -> DataFrame:
    """The foreign key values without a parent row, which would stop a load into a schema that enforces them."""

    def orphans(key: ForeignKey) -> DataFrame:
        # Both sides are reduced to one row per value first, so a popular parent weighs no more than any other.
        children = (
            source(key.child_table)
            .groupBy(named(key.child_column).alias("missing_key"))
            .count()
            .dropna()
        )
        parents = (
            source(key.parent_table)
            .select(named(key.parent_column).alias("missing_key"))
            .distinct()
        )
        return children.join(parents, "missing_key", "anti").select(
            lit(key.child_table).alias("child_table"),
            lit(key.child_column).alias("child_column"),
            lit(key.parent_table).alias("parent_table"),
            "missing_key",
            col("count").alias("row_count"),
        )

    return union_all(map(orphans, foreign_keys))


def reconcile(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Compare two tables by their unique ``key``: every ``missing`` row, ``extra`` row and ``changed`` value."""
    if not have_same_column_names(source.columns, target.columns):
        raise ValueError(
            f"the target has the columns {target.columns}, but the source has {source.columns}"
        )
    columns = source.drop(key).columns

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(named(key), struct(*map(named, columns)).alias(name))

    def finding(difference: str, column: str | None = None) -> Column:
        values = [
            col(name)[column] if column else lit(None)
            for name in ("_source", "_target")
        ]
        return struct(
            lit(difference).alias("difference"),
            lit(column).cast("string").alias("column_name"),
            values[0].cast("string").alias("source_value"),
            values[1].cast("string").alias("target_value"),
        )

    before, after = col("_source"), col("_target")
    changes = [
        when(~before[name].eqNullSafe(after[name]), finding("changed", name))
        for name in columns
    ]
    findings = (
        when(after.isNull(), array(finding("missing")))
        .when(before.isNull(), array(finding("extra")))
        .otherwise(array(*changes))
    )
    return (
        side(source, "_source")
        .join(side(target, "_target"), key, "full")
        .filter(~before.eqNullSafe(after))
        .select(named(key), inline(findings))
        .filter(col("difference").isNotNull())
    )
