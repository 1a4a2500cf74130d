"""Daily extract settings, usually loaded from a TOML file such as ``salesdb.toml``."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime, time
from pathlib import Path
from typing import Any
from zoneinfo import ZoneInfo

from tablewarden.extract.strategies import (
    CreatedLastDay,
    FullSnapshot,
    IdIncrement,
    ExtractScope,
    Strategy,
    YearRangeSnapshot,
    YearSnapshot,
)

YEAR_STRATEGIES = {"year_column": YearSnapshot, "yyyymmdd_text": YearRangeSnapshot}


@dataclass(frozen=True)
class ExtractSettings:
    tables: Mapping[str, Strategy]
    # The source time zone, which determines export dates, and the local time of the daily run.
    time_zone: str = "Asia/Seoul"
    run_time: time = time(5)
    # Watermark for tables that do not have one yet. Ids at or below it are never exported.
    initial_mark: int = 0
    # Set to "UTF8_LCASE_RTRIM" to deduplicate like a database that ignores case and trailing spaces.
    collation: str | None = None
    retries: int = 2
    retry_delay_seconds: float = 300
    tables_at_once: int = 8
    # Heartbeat interval and timeout. A run whose heartbeat times out is considered dead, and another may take over.
    heartbeat_seconds: float = 60
    dead_after_seconds: float = 600
    # Per-table range partitioning columns for parallel database reads. The last column must hold integers.
    split_columns: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str | Path) -> "ExtractSettings":
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        table_configs = settings.pop("tables")
        tables = {
            name: choose_strategy(name, options)
            for name, options in table_configs.items()
        }
        splits = {
            name: options.get("split_column", options.get("id"))
            for name, options in table_configs.items()
        }
        split_columns = {
            name: [cols] if isinstance(cols, str) else cols
            for name, cols in splits.items()
            if cols
        }
        return cls(tables, split_columns=split_columns, **settings)

    def only(self, *tables: str) -> "ExtractSettings":
        """Return a copy of these settings restricted to the given tables."""
        return replace(self, tables={table: self.tables[table] for table in tables})

    def logical_date(self, logical_time: datetime) -> date:
        """Return the export date for ``logical_time`` in the source time zone."""
        if logical_time.tzinfo is None:
            raise ValueError("the logical time needs a time zone")
        return logical_time.astimezone(ZoneInfo(self.time_zone)).date()

    def scope(
        self, logical_time: datetime, now: datetime | None = None
    ) -> ExtractScope:
        """Build a run's scope with the initial watermark. ``now`` defaults to the source's current local time."""
        now = now or datetime.now(ZoneInfo(self.time_zone)).replace(tzinfo=None)
        return ExtractScope(
            self.logical_date(logical_time), now, self.initial_mark, self.collation
        )


def choose_strategy(table: str, options: Mapping[str, Any]) -> Strategy:
    """Return a table's extract strategy. If several are configured, precedence is full, year, created_at, id."""
    if unknown_keys := options.keys() - {
        "full",
        "year",
        "created_at",
        "id",
        "split_column",
    }:
        raise ValueError(f"{table}: unknown settings {sorted(unknown_keys)}")
    match options:
        case {"full": True}:
            return FullSnapshot()
        case {"year": {"rule": rule, "column": column}} if rule in YEAR_STRATEGIES:
            return YEAR_STRATEGIES[rule](column)
        case {"year": rule}:
            raise ValueError(
                f"{table}: unknown year rule {rule}; give a column and one of {list(YEAR_STRATEGIES)}"
            )
        case {"created_at": column}:
            return CreatedLastDay(column)
        case {"id": column}:
            return IdIncrement(column)
    raise ValueError(f"{table}: no extract strategy is set")
