"""Row-level expressions and helpers for columns whose names come from a source database."""

import json
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    sha2,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StringType


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots, spaces or backticks."""
    return col(quote_identifier(name))


def quote_identifier(name: str) -> str:
    """Quote an identifier with backticks for Spark SQL and MySQL."""
    return "`" + name.replace("`", "``") + "`"


def nested_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a single expression that the optimizer constant-folds."""
    return from_json(lit(json.dumps(value)), data_type)


def get_column_type(df: DataFrame, name: str) -> DataType:
    """Return a column's data type. The lookup is case-insensitive, as in SQL."""
    return {field.name.lower(): field.dataType for field in df.schema}[name.lower()]


def have_same_column_names(left: Iterable[str], right: Iterable[str]) -> bool:
    """Check whether column names match in any order. Ignores case, since databases case-fold unquoted identifiers."""
    return sorted(map(str.lower, left)) == sorted(map(str.lower, right))


def is_string_type(data_type: DataType) -> bool:
    return isinstance(data_type, StringType)


def order_numeric_keys_first(df: DataFrame, keys: Iterable[str]) -> list[str]:
    """Move string grouping keys to the end to speed up sorting.

    Spark compares an eight-byte prefix of the first key before comparing full rows, and server
    and table names tend to share a prefix.
    """
    return sorted(keys, key=lambda key: is_string_type(get_column_type(df, key)))


def count_below(sorted_array: Column, max_size: int, value: Column) -> Column:
    """Count elements less than ``value`` by binary search in a sorted array of at most ``max_size``. Null gives 0."""
    return aggregate(
        lit([1 << bit for bit in reversed(range(max_size.bit_length()))]),
        lit(0),
        lambda acc, step: when(
            get(sorted_array, acc + step - 1) < value, acc + step
        ).otherwise(acc),
    )


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def row_hash(df: DataFrame) -> Column:
    """Return a cheap row hash, used as a deterministic tiebreaker that spreads skewed sort keys across tasks."""
    return xxhash64(*map(named, df.columns))


def fingerprint(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a string, for equality comparisons."""
    return unhex(sha2(text, 256))


def row_fingerprint(df: DataFrame) -> list[Column]:
    """Return two 64-bit hashes that together represent a row in equality comparisons."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [
        expr for name in df.columns for expr in (named(name).isNull(), named(name))
    ]
    return [xxhash64(lit(seed), *hash_inputs) for seed in (1, 2)]
