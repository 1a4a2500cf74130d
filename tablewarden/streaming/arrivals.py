"""Deduplication and lookup of micro-batch rows against earlier data, regardless of file arrival order.

Files are read in modification time order, which is unrelated to event time once a table has been copied or written in
parallel. No watermark is used: earlier rows are stored in date-partitioned tables, and a batch reads the days it needs.
"""

from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array_union, col, collect_set, lit, struct

from tablewarden.plans.scratch import Store
from tablewarden.sources.daily_table import DailyTable
from tablewarden.workload.events import EVENT_KEY


class Arrivals(NamedTuple):
    """A batch's time bounds: the start dates of its events and a predicate for its ``collected_at`` range."""

    days: list[date]
    was_collected: Column

    @classmethod
    def of(cls, events: DataFrame) -> "Arrivals":
        return cls._within(*events.agg(_time_bounds(timedelta(0))).first()[0])

    @classmethod
    def while_storing(
        cls, events: DataFrame, store: Store, margin: timedelta
    ) -> tuple[DataFrame, "Arrivals"]:
        """Materialize a batch for reuse and compute its bounds in one pass, padded by ``margin`` (12 hours at most)."""
        observation = Observation()
        materialized = store(
            events.observe(observation, _time_bounds(margin).alias("extent"))
        )
        return materialized, cls._within(*observation.get["extent"])

    @classmethod
    def _within(cls, days: list[date], *time_range: str | None) -> "Arrivals":
        return cls(
            days,
            col("collected_at").between(
                *(lit(bound).cast("timestamp_ntz") for bound in time_range)
            ),
        )

    def read(self, table: DailyTable) -> DataFrame:
        """Read the stored events within these bounds. Files outside them are skipped using min/max statistics."""
        return table.read(self.days).filter(self.was_collected)


def filter_new_events(events: DataFrame, seen: DailyTable) -> DataFrame:
    """Deduplicate a batch and drop events already in ``seen``. Assumes duplicates are identical in all columns."""
    if not seen.next_commit():
        return events.distinct()
    return events.distinct().join(
        Arrivals.of(events).read(seen).select(*EVENT_KEY), EVENT_KEY, "anti"
    )


def deduplicate_within_arrow_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch, without a shuffle.

    Unlike ``distinct``, a stateful operator does no map-side aggregation, so all copies of a heavily duplicated
    row would otherwise be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", pa.arange(0, len(batch))
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)


def _time_bounds(margin: timedelta) -> Column:
    started = col("started_at")
    collected = col("collected_at")
    padding = lit(margin)
    days = array_union(
        *(collect_set(ts.cast("date")) for ts in (started - padding, started + padding))
    )
    return struct(
        days,
        *(
            bound.cast("string")
            for bound in (F.min(collected) - padding, F.max(collected) + padding)
        )
    )
