"""Rendering rows as text and as the target's SQL literals, by each column's declared source type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    conv,
    lit,
    replace,
    substring,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tablewarden.functions.columns import named, have_same_column_names, get_column_type
from tablewarden.functions.numbers import plain_number
from tablewarden.migration.catalog import NULL_MARKER, NULL_TEXTS, TableLayout

# Declared types whose literal is the bare text.
NUMERIC_TYPES = (
    "tinyint",
    "smallint",
    "mediumint",
    "int",
    "bigint",
    "decimal",
    "numeric",
    "float",
    "double",
    "bit",
)
# How many characters of its text a temporal type keeps; fractions of a second are cut.
TEMPORAL_WIDTHS = {"date": 10, "datetime": 19, "timestamp": 19, "time": 8}
# The target's conversion function and format for each declared date type.
DATE_FORMAT = "YYYY-MM-DD"
TIMESTAMP_FORMAT = "YYYY-MM-DD HH24:MI:SS"
DATE_CONVERSIONS = {
    "date": ("TO_DATE", DATE_FORMAT),
    "datetime": ("TO_TIMESTAMP", TIMESTAMP_FORMAT),
    "timestamp": ("TO_TIMESTAMP", TIMESTAMP_FORMAT),
}
# What becomes of the characters that would break a line of the dump or the script.
CONTROL_CHARACTERS = {"\0": "", "\r": "", "\n": " ", "\t": " "}


def scrubbed(text: Column) -> Column:
    """Delete NUL and CR and turn each LF and TAB into a space, so that a row stays on one line."""
    for character, replacement in CONTROL_CHARACTERS.items():
        text = replace(text, lit(character), lit(replacement))
    return text


def nullify_markers(text: Column, null_texts: Sequence[str] = NULL_TEXTS) -> Column:
    return when(~text.isin(*null_texts), text)


def format_value(value: Column, stored: DataType, declared: str) -> Column:
    """The text form of a value; null stays null."""
    match stored:
        case BooleanType():
            text = value.cast("int").cast("string")
        case BinaryType() if declared == "bit":
            text = conv(F.hex(value), 16, 10)
        case FloatType() | DoubleType():
            text = plain_number(value, stored.typeName())
        case DateType() if declared == "date":
            text = value.cast("string")
        case DateType() | TimestampNTZType() | TimestampType():
            text = substring(
                value.cast("timestamp_ntz").cast("string"),
                1,
                TEMPORAL_WIDTHS["datetime"],
            )
        case NumericType():
            # Unlike a lenient cast, this never gives a small decimal an exponent.
            text = value.try_cast("string")
        case _:
            text = scrubbed(value.cast("string"))
    return (
        substring(text, 1, TEMPORAL_WIDTHS[declared])
        if declared in TEMPORAL_WIDTHS
        else text
    )


def literal(
    text: Column, declared: str, null_texts: Sequence[str] = NULL_TEXTS
) -> Column:
    """The target's SQL literal for a value's text form."""
    value = nullify_markers(text, null_texts)
    if declared not in NUMERIC_TYPES:
        value = concat(lit("'"), replace(value, lit("'"), lit("''")), lit("'"))
    if declared in DATE_CONVERSIONS:
        function, pattern = DATE_CONVERSIONS[declared]
        value = concat(lit(f"{function}("), value, lit(f", '{pattern}')"))
    return coalesce(value, lit("NULL"))


def render_dump_line(rows: DataFrame, layout: TableLayout, *keep: Column) -> DataFrame:
    """The layout's columns in their text form, followed by ``keep``."""
    if not have_same_column_names(layout.columns, rows.columns):
        raise ValueError(
            f"{layout.name} has the columns {rows.columns}, but the catalog lists {list(layout.columns)}"
        )
    texts = (
        format_value(named(name), get_column_type(rows, name), declared).alias(name)
        for name, declared in layout.columns.items()
    )
    return rows.select(*texts, *keep)


def render_insert_line(layout: TableLayout) -> Column:
    """A row of ``render_text`` as one tab-separated line."""
    return concat_ws(
        "\t", *(coalesce(named(name), lit(NULL_MARKER)) for name in layout.columns)
    )


def render_insert_lines(layout: TableLayout) -> Column:
    """A row of ``render_text`` as its line of an ``INSERT ALL`` statement."""
    literals = (
        literal(named(name), declared, layout.null_texts)
        for name, declared in layout.columns.items()
    )
    opening = f"  INTO {layout.name} ({','.join(layout.columns)}) VALUES ("
    return concat(lit(opening), concat_ws(",", *literals), lit(")"))


def insert_lines(rows: DataFrame, layout: TableLayout) -> DataFrame:
    """One ``line`` for every row, repeats included."""
    return render_dump_line(rows, layout).select(
        render_insert_lines(layout).alias("line")
    )
