"""Table-level data cleansing. String columns are detected from the schema; other columns pass through."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collate, when

from tablewarden.functions import text
from tablewarden.functions.columns import is_string_type, named


def map_string_columns(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``transform`` to every string column in a single projection."""
    return df.select(
        *(
            (
                transform(named(f.name)).alias(f.name)
                if is_string_type(f.dataType)
                else named(f.name)
            )
            for f in df.schema
        )
    )


def distinct_rows(df: DataFrame, collation: str | None = None) -> DataFrame:
    """Deduplicate rows. Among rows that are equal only under ``collation``, an arbitrary one is kept."""
    if collation is None:
        return df.distinct()
    deduplicated_df = map_string_columns(
        df, lambda value: collate(value, collation)
    ).distinct()
    return map_string_columns(
        deduplicated_df, lambda value: collate(value, "UTF8_BINARY")
    )


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing whitespace."""
    return map_string_columns(df, text.strip)


def null_words_to_null(df: DataFrame) -> DataFrame:
    """Replace null-like strings with null."""
    return map_string_columns(
        df, lambda value: when(~text.is_null_string(value), value)
    )


def zero_dates_to_null(df: DataFrame) -> DataFrame:
    """Replace zero-date placeholders with null."""
    return map_string_columns(df, lambda value: when(~text.is_zero_date(value), value))


def cleanse(df: DataFrame) -> DataFrame:
    """Trim strings, then replace null-like strings and zero dates with null. This operation is idempotent."""
    return zero_dates_to_null(null_words_to_null(trim_strings(df)))
