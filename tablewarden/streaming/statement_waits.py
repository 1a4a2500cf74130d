"""Streaming range join of long lock waits to the statements they blocked."""

from datetime import timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from tablewarden.functions.clock import HOUR, MICROSECOND, MINUTE, period_number
from tablewarden.functions.numbers import div
from tablewarden.operators.combine import join_lookup, union_all
from tablewarden.operators.ranking import greatest_per_key
from tablewarden.plans.checkpoints import materialize
from tablewarden.plans.scratch import scratch_tables
from tablewarden.plans.shipping import ship_package
from tablewarden.plans.sizing import MAX_GROUP_ROWS, prefilter
from tablewarden.sources.daily_table import DailyTable
from tablewarden.streaming.arrivals import Arrivals
from tablewarden.streaming.base import StreamJob, build_batch_writer
from tablewarden.streaming.running_statements import Event, match_waits_to_statements
from tablewarden.workload.events import (
    EVENT_KEY,
    LOCK_WAIT_PREFIX,
    PICOS_PER_MICROSECOND,
    PICOS_PER_SECOND,
    STATEMENT_PREFIX,
    THREAD_KEY,
    deduplicate_events,
    has_event_prefix,
    picos,
    picos_to_seconds,
)

# Maximum lookback from a wait to its statement, and maximum difference between their arrival times.
MATCH_WINDOW = HOUR

# Time bucket widths in microseconds, from finest to coarsest.
_BUCKET_WIDTHS = [
    width // MICROSECOND
    for width in (
        timedelta(milliseconds=50),
        timedelta(seconds=2),
        MINUTE,
        MATCH_WINDOW,
    )
]
_BUCKET_KEY = [*THREAD_KEY, "width", "cell"]
_KEY_SCHEMA = "instance string, thread_id bigint, event_id bigint"
_TIMES_SCHEMA = "started_at timestamp_ntz, collected_at timestamp_ntz"
_MATCH_SCHEMA = "statement_id bigint, digest_text string"


class StatementLockWaits(StreamJob):
    """Match each lock wait of at least a second to the latest statement running on its thread when it started.

    Statements and waits are partitioned by day. Each micro-batch matches its own events and the stored ones within
    ``MATCH_WINDOW``, and the match table keeps the highest ``statement_id`` per wait. The result is therefore
    unaffected by duplicates or out-of-order files.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        match_schema = f"{_KEY_SCHEMA}, object_schema string, object_name string, wait_sec double, {_MATCH_SCHEMA}, {_TIMES_SCHEMA}"
        keep_latest_match = partial(
            greatest_per_key, keys=EVENT_KEY, by=["statement_id"]
        )
        self.table = DailyTable(
            spark,
            self.folder / "matches",
            match_schema,
            "started_at",
            keep_latest_match,
        )
        statement_schema = f"{_KEY_SCHEMA}, {_TIMES_SCHEMA}, timer_wait decimal(20,0), digest_text string"
        self.statements = DailyTable(
            spark, self.folder / "_statements", statement_schema, "started_at"
        )

    def writer(self, events: DataFrame) -> DataStreamWriter:
        relevant_events = events.filter(
            has_event_prefix(STATEMENT_PREFIX)
            | (has_event_prefix(LOCK_WAIT_PREFIX) & (picos() >= PICOS_PER_SECOND))
        )
        return build_batch_writer(
            relevant_events.drop("sql_text"), self._advance, self.table
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("started_at", "collected_at")

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(batch_df.sparkSession) as store:
            self._match(
                *Arrivals.while_storing(batch_df, store, MATCH_WINDOW), batch_id
            )

    def _match(self, batch_df: DataFrame, arrivals: Arrivals, batch_id: int) -> None:
        self.statements.upsert(
            batch_df.filter(has_event_prefix(STATEMENT_PREFIX)), batch_id
        )
        detail_cols = (
            "object_schema",
            "object_name",
            "started_at",
            "collected_at",
            picos_to_seconds(picos()).alias("wait_sec"),
        )
        new_waits = deduplicate_events(
            batch_df.filter(has_event_prefix(LOCK_WAIT_PREFIX)),
            *detail_cols,
            lit(True).alias("is_new"),
        )
        waits = materialize(union_all([new_waits, arrivals.read(self.table)]))

        previous_matches = waits.withColumnRenamed("statement_id", "stored_id").drop(
            "digest_text"
        )
        matched = previous_matches.join(
            match_statements(waits, arrivals.read(self.statements)), EVENT_KEY, "left"
        )
        has_newer_match = ~greatest("statement_id", "stored_id").eqNullSafe(
            col("stored_id")
        )
        self.table.upsert(matched.filter(col("is_new") | has_newer_match), batch_id)


def match_statements(waits: DataFrame, statements: DataFrame) -> DataFrame:
    """Return the key of each matched wait with its statement's ``statement_id`` and ``digest_text``.

    Each statement is assigned to the one or two narrowest time buckets that cover it, and each wait to one bucket
    per width. Each bucket is matched in a single sweep. Skewed buckets too large for one task are salted into tiles.
    """
    ship_package(waits.sparkSession)
    bucketed_waits = _bucket_waits(waits)
    bucketed_statements = prefilter(
        _bucket_statements(statements), bucketed_waits, _BUCKET_KEY
    )
    events = materialize(union_all([bucketed_statements, bucketed_waits]).distinct())

    is_wait = col("end").isNull()
    max_rows = MAX_GROUP_ROWS.of(waits.sparkSession)
    join_sides = {"wait_part": is_wait, "statement_part": ~is_wait}
    salt_counts = events.groupBy(*_BUCKET_KEY).agg(
        *(
            ceil(count_if(is_on_side) / max_rows).alias(name)
            for name, is_on_side in join_sides.items()
        )
    )
    salted = join_lookup(
        events, salt_counts.filter(least(*join_sides) > 0), _BUCKET_KEY
    )
    for name, is_on_side in join_sides.items():
        hashed_salt = array(pmod(xxhash64("event_id"), name))
        all_salts = sequence(lit(0), col(name) - 1)
        salted = salted.withColumn(
            name, explode(when(is_on_side, hashed_salt).otherwise(all_salts))
        )
    candidates = salted.groupBy(*_BUCKET_KEY, *join_sides).applyInArrow(
        _sweep_match, f"{_KEY_SCHEMA}, {_MATCH_SCHEMA}"
    )
    return greatest_per_key(candidates, EVENT_KEY, ["statement_id"])


def _sweep_match(tile: pa.Table) -> pa.Table:
    events = list(map(Event, *(tile[name].to_pylist() for name in Event._fields)))
    matches = dict(match_waits_to_statements(events, MATCH_WINDOW // MICROSECOND))
    waits, statements = (
        tile.take(pa.array(indices, pa.int64()))
        for indices in (matches.keys(), matches.values())
    )
    key_cols = {name: waits[name] for name in EVENT_KEY}
    return pa.table(
        key_cols
        | {
            "statement_id": statements["event_id"],
            "digest_text": statements["digest_text"],
        }
    )


def _bucket_waits(waits: DataFrame) -> DataFrame:
    exploded = waits.select(
        *EVENT_KEY,
        *_times_in_micros(),
        explode(lit(_BUCKET_WIDTHS).cast("array<long>")).alias("width"),
    )
    return exploded.withColumn("cell", div(col("start"), col("width")))


def _bucket_statements(statements: DataFrame) -> DataFrame:
    # An untimed statement may still be running, so assume it spans the whole match window.
    duration = least(
        div(picos(), PICOS_PER_MICROSECOND), lit(MATCH_WINDOW // MICROSECOND)
    )
    bucket_width = coalesce(
        *(when(duration <= width, width) for width in _BUCKET_WIDTHS)
    )
    buckets = array_distinct(
        array(*(div(col(name), col("width")) for name in ("start", "end")))
    )
    return (
        statements.select(*EVENT_KEY, *_times_in_micros(), "digest_text", "timer_wait")
        .withColumns({"end": col("start") + duration, "width": bucket_width})
        .withColumn("cell", explode(buckets))
        .drop("timer_wait")
    )


def _times_in_micros() -> list[Column]:
    timestamp_cols = {"start": "started_at", "collected": "collected_at"}
    return [
        period_number(col(source_col), MICROSECOND).alias(name)
        for name, source_col in timestamp_cols.items()
    ]
