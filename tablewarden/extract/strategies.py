"""Row selection strategies for the daily extract.

All predicates use raw values so they can be pushed down to the Parquet scan or the database server.
"""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame

from tablewarden.functions.clock import DAY, timestamp_literal
from tablewarden.functions.columns import is_string_type, named, get_column_type
from tablewarden.functions.text import parse_key


@dataclass(frozen=True)
class ExtractScope:
    """Parameters for extracting one table in one run."""

    logical_date: date
    # The run timestamp in the source's local time.
    now: datetime | None = None
    # The watermark: ids above it are new.
    from_id: int = 0
    # The collation used for deduplication. If unset, strings are compared exactly.
    collation: str | None = None


@dataclass(frozen=True)
class FullSnapshot:
    """Select the entire table, unordered."""

    mode = "full_snapshot"
    order_by = None

    def select(self, df: DataFrame, scope: ExtractScope) -> DataFrame:
        return df


@dataclass(frozen=True)
class YearSnapshot:
    """Select rows whose year column matches the year of the logical date."""

    column: str
    order_by = None

    @property
    def mode(self) -> str:
        return f"year_snapshot({self.column})"

    def in_year(self, year: int) -> Column:
        return named(self.column) == year

    def select(self, df: DataFrame, scope: ExtractScope) -> DataFrame:
        return df.filter(self.in_year(scope.logical_date.year))


@dataclass(frozen=True)
class YearRangeSnapshot(YearSnapshot):
    """Select rows whose YYYYMMDD string falls in the logical year, comparing lexicographically without parsing."""

    @property
    def order_by(self) -> str:
        return self.column

    def in_year(self, year: int) -> Column:
        return (named(self.column) >= f"{year}0101") & (
            named(self.column) < f"{year + 1}0101"
        )


@dataclass(frozen=True)
class CreatedLastDay:
    """Select rows created no earlier than one day before the run."""

    column: str = "created_at"
    mode = "created_at_last_1day"

    @property
    def order_by(self) -> str:
        return self.column

    def select(self, df: DataFrame, scope: ExtractScope) -> DataFrame:
        return df.filter(named(self.column) >= timestamp_literal(scope.now - DAY))


@dataclass(frozen=True)
class IdIncrement:
    """Select rows with an id above the watermark. Updates, deletes and late-arriving lower ids are not captured."""

    column: str

    @property
    def mode(self) -> str:
        return f"id({self.column})"

    @property
    def order_by(self) -> str:
        return self.column

    def key(self, df: DataFrame) -> Column:
        """Return the id as a bigint, or null for a non-numeric string key."""
        key = named(self.column)
        return (
            parse_key(key)
            if is_string_type(get_column_type(df, self.column))
            else key.cast("long")
        )

    def select(self, df: DataFrame, scope: ExtractScope) -> DataFrame:
        incremental_df = df.filter(self.key(df) > scope.from_id)
        # Repeat the predicate on the raw column, since the cast can block pushdown (e.g. from a decimal).
        return (
            incremental_df
            if is_string_type(get_column_type(df, self.column))
            else incremental_df.filter(named(self.column) > scope.from_id)
        )


Strategy = FullSnapshot | YearSnapshot | CreatedLastDay | IdIncrement
