"""Partitioned warehouse tables, loaded incrementally from the daily exports."""

import tomllib
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import pairwise, takewhile
from pathlib import Path

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length
from pyspark.sql.types import StructType

from tablewarden.extract.daily import find_uncommitted_exports
from tablewarden.extract.publish import get_daily_export_path, list_published_days
from tablewarden.functions.columns import is_string_type, named
from tablewarden.functions.numbers import sum_or_zero
from tablewarden.operators.profile import profile_tables
from tablewarden.plans.parallel import run_parallel
from tablewarden.sources.datasets import read_exports
from tablewarden.sources.files import Folder
from tablewarden.sources.schemas import as_struct
from tablewarden.sources.tables import small_table
from tablewarden.sources.versioned_table import (
    WRITE_COLUMN,
    Version,
    VersionedTable,
    partition_value,
)

EXPORT_DATE_COLUMN = "_export_date"
_FULL, _YEAR = "full_snapshot", "year_snapshot"
_LOAD_MODES = (_FULL, _YEAR, "created_at_last_1day", "id")


@dataclass(frozen=True)
class TableLoadConfig:
    """Load settings for one table. ``mode`` matches the extract manifest; its column suffix is optional."""

    mode: str
    schema: StructType | str
    # Source columns to partition by within each export date partition.
    partition_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.mode.partition("(")[0] not in _LOAD_MODES:
            raise ValueError(
                f"unknown extract mode {self.mode!r}; give one of {list(_LOAD_MODES)}"
            )

    def cover_same_rows(self, day: date, other_day: date) -> bool:
        """Return whether the exports for two dates cover the same rows, so the later one supersedes the earlier."""
        return (
            day == other_day
            or self.mode.startswith(_FULL)
            or (self.mode.startswith(_YEAR) and day.year == other_day.year)
        )


def read_table_load_configs(path: str | Path) -> dict[str, TableLoadConfig]:
    """Parse each ``[tables.<name>]`` section of a TOML file into a ``TableLoadConfig``."""
    sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))["tables"]
    return {table: TableLoadConfig(**options) for table, options in sections.items()}


@dataclass(frozen=True)
class Warehouse:
    """A folder of typed tables, partitioned by ``_export_date`` and any configured source columns.

    A full snapshot overwrites the table, a year snapshot overwrites that year's data, and an incremental export is
    appended. Each export is loaded in a single commit that also records its date, so loads are atomic and a restarted
    load applies each export exactly once. Overwritten rows stay on disk to support time travel.
    """

    folder: Folder
    tables: Mapping[str, TableLoadConfig]

    def load(
        self, exports: Folder, again: Collection[date] = ()
    ) -> dict[str, list[date]]:
        """Load pending exports in date order, with tables in parallel, and return the dates loaded per table.

        A table stops at its first uncommitted export and fails on an unreadable one, without affecting other
        tables. Dates in ``again`` are reloaded and replace their earlier loads, for example after a backfill.
        """
        return run_parallel(
            self.folder.spark,
            self.tables,
            lambda table: self._load_table(table, exports, again),
        )

    def stored(self, table: str) -> VersionedTable:
        config = self.tables[table]
        schema = as_struct(config.schema)[:].add(EXPORT_DATE_COLUMN, "date")
        return VersionedTable(
            self.folder.spark,
            self.folder / table,
            schema,
            [EXPORT_DATE_COLUMN, *config.partition_by],
        )

    def read(self, table: str, as_of: date | None = None) -> DataFrame:
        """Read a table's latest version, or the version created by loading the export dated ``as_of``."""
        versioned_table = self.stored(table)
        latest_version = versioned_table.version()
        version_by_date = {
            day: number
            for number, day in enumerate(_get_loaded_dates(latest_version), 1)
        }
        return versioned_table.read(
            (
                latest_version
                if as_of is None
                else versioned_table.version(version_by_date[as_of])
            ).parts
        )

    def describe(self) -> DataFrame:
        """Return each table's total row count, null count and text bytes after each load."""
        summary_df = profile_tables(self.tables, self._describe_table)
        return summary_df.select(
            "logical_date", "table_name", "row_count", "null_values", "text_bytes"
        )

    def _load_table(
        self, table: str, exports: Folder, again: Collection[date]
    ) -> list[date]:
        config = self.tables[table]
        versioned_table = self.stored(table)
        version = versioned_table.version()
        pending_dates = list_published_days(
            exports, table, besides=set(_get_loaded_dates(version)).difference(again)
        )
        uncommitted_paths = find_uncommitted_exports(exports)
        dates_to_load = list(
            takewhile(
                lambda day: get_daily_export_path(day, table) not in uncommitted_paths,
                pending_dates,
            )
        )
        for day in dates_to_load:
            parts, loaded_dates = version.parts, _get_loaded_dates(version)
            overlapping_dates = {
                str(other_day)
                for other_day in (day, *loaded_dates)
                if config.cover_same_rows(day, other_day)
            }
            # A snapshot that arrives after a newer one (e.g. from a backfill) is recorded as loaded but not written.
            if max(overlapping_dates) == str(day):
                export_df = read_exports(
                    exports, get_daily_export_path(day, table), config.schema
                )
                if config.partition_by:
                    export_df = export_df.hint(
                        "rebalance", *map(named, config.partition_by)
                    )
                parts = [
                    part
                    for part in parts
                    if partition_value(part, EXPORT_DATE_COLUMN)
                    not in overlapping_dates
                ]
                parts += versioned_table.write(
                    export_df.withColumn(EXPORT_DATE_COLUMN, lit(day))
                )
            version = versioned_table.commit(
                version, parts, loaded=[*map(str, loaded_dates), str(day)]
            )
        return dates_to_load

    def _describe_table(self, table: str) -> DataFrame:
        """Compute table metrics after each load, scanning each load's files only once.

        A write's metrics are added to the running totals when it is loaded and subtracted when it is replaced.
        """
        versioned_table = self.stored(table)
        schema = as_struct(self.tables[table].schema)
        parts, changes = set(), []
        for previous, current in pairwise(
            map(versioned_table.version, range(versioned_table.version().number + 1))
        ):
            parts.update(current.parts)
            signs = Counter(
                {partition_value(part, WRITE_COLUMN) for part in current.parts}
            )
            signs.subtract(
                {partition_value(part, WRITE_COLUMN) for part in previous.parts}
            )
            changed_writes = [
                (write_id, sign) for write_id, sign in signs.items() if sign
            ] or [(None, 0)]
            changes += [
                (current.number, _get_loaded_dates(current)[-1], *change)
                for change in changed_writes
            ]

        zero = lit(0)
        string_columns = (
            named(field.name) for field in schema if is_string_type(field.dataType)
        )
        metrics = {
            "row_count": lit(1),
            "null_values": sum(
                (named(name).isNull().cast("long") for name in schema.names), zero
            ),
            "text_bytes": sum(
                (
                    coalesce(octet_length(column), zero).cast("long")
                    for column in string_columns
                ),
                zero,
            ),
        }
        grouped_by_write = versioned_table.read(sorted(parts), with_write=True).groupBy(
            WRITE_COLUMN
        )
        write_metrics_df = grouped_by_write.agg(
            *(F.sum(metric).alias(name) for name, metric in metrics.items())
        )
        loads_df = small_table(
            self.folder.spark,
            changes,
            f"load_no int, logical_date date, {WRITE_COLUMN} string, sign int",
        )
        return (
            loads_df.join(write_metrics_df, WRITE_COLUMN, "left")
            .groupBy("load_no", "logical_date")
            .agg(
                *(sum_or_zero(col(name) * col("sign")).alias(name) for name in metrics)
            )
            .withColumns(
                {name: F.sum(name).over(Window.orderBy("load_no")) for name in metrics}
            )
        )


def _get_loaded_dates(version: Version) -> list[date]:
    """Return the export dates loaded as of a version, in load order."""
    return [date.fromisoformat(day) for day in version.notes.get("loaded", [])]
