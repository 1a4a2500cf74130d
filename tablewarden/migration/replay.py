"""Parse a load script back into rows to validate it against the source before delivery."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    get,
    inline,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from tablewarden.functions.columns import named
from tablewarden.migration.render import DATE_CONVERSIONS
from tablewarden.migration.script import BATCH_FOOTER, BATCH_HEADER, COMMIT, PREAMBLE
from tablewarden.operators.cleanse import map_string_columns

_BOILERPLATE_LINES = "\n".join((PREAMBLE, BATCH_HEADER, BATCH_FOOTER, COMMIT)).split(
    "\n"
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long strings.
_QUOTED_PATTERN = r"(?:'[^']*+')++"
_DATE_FUNCTION_PATTERN = "|".join(
    sorted({function for function, _ in DATE_CONVERSIONS.values()})
)
_LITERAL_PATTERN = rf"(?:{_DATE_FUNCTION_PATTERN})\({_QUOTED_PATTERN}, {_QUOTED_PATTERN}\)|{_QUOTED_PATTERN}|[^,'()]++"


def replay_script(
    spark: SparkSession, path: str, table: str, schema: StructType
) -> DataFrame:
    """Parse the script at ``path``, without executing it, and return the rows it inserts into ``table``.

    Evaluation fails on unrecognized lines, on column lists that differ from ``schema``, and on values that
    do not match their column list in count or type.
    """
    line = col("value")
    is_other_table = line.startswith("  INTO ") & ~line.startswith(f"  INTO {table} (")
    should_skip = (
        line.isin(_BOILERPLATE_LINES) | line.startswith("-- ") | is_other_table
    )
    literals_df = _extract_literals(
        spark.read.text(path, lineSep="\n").filter(~should_skip), table, schema.names
    )
    return map_string_columns(literals_df, _parse_literal).select(
        *(_cast_or_fail(named(field.name), field).alias(field.name) for field in schema)
    )


def _extract_literals(
    lines_df: DataFrame, table: str, columns: Sequence[str]
) -> DataFrame:
    """Extract the raw SQL literals from each insert line into separate columns."""
    prefix_pattern = rf"\A  INTO {re.escape(table)} \((.*)\z"
    parsed_df = (
        lines_df.withColumn("halves", split("value", r"\) VALUES \(", 2))
        .withColumn(
            "names", split(regexp_extract(get("halves", 0), prefix_pattern, 1), ",")
        )
        .withColumn(
            "literals", regexp_extract_all(get("halves", 1), lit(_LITERAL_PATTERN), 0)
        )
    )
    is_valid = (
        (sort_array("names") == lit(sorted(columns)))
        & (size("literals") == len(columns))
        & (concat(array_join("literals", ","), lit(")")) == get("halves", 1))
    )
    values = (
        element_at("literals", array_position("names", name).cast("int")).alias(name)
        for name in columns
    )
    row = when(is_valid, array(struct(*values))).otherwise(
        _raise_malformed_script("columns and values differ", col("value"))
    )
    # Using a generator (inline) ensures validation runs even if the caller only counts rows.
    return parsed_df.select(inline(row))


def _parse_literal(literal: Column) -> Column:
    """Return a literal's first quoted string, unescaped, or else its raw text. Unquoted NULL becomes null."""
    quoted = regexp_extract(literal, r"'((?:[^']++|'')*+)'", 1)
    return when(literal.contains("'"), replace(quoted, lit("''"), lit("'"))).when(
        literal != "NULL", literal
    )


def _cast_or_fail(text: Column, field: StructField) -> Column:
    cast_error = _raise_malformed_script(
        f"{field.name} is not of type {field.dataType.simpleString()}", text
    )
    return when(text.isNotNull(), coalesce(text.try_cast(field.dataType), cast_error))


def _raise_malformed_script(reason: str, text: Column) -> Column:
    return raise_error(concat(lit(f"malformed load script, {reason}: "), text))
