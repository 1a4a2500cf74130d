"""Streaming jobs that incrementally maintain tables from the event log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from tablewarden.functions.numbers import INTEGER_DECIMAL_TYPE, sum_or_zero
from tablewarden.operators.ranking import greatest_per_key
from tablewarden.plans.checkpoints import materialize
from tablewarden.sources.daily_table import DailyTable
from tablewarden.sources.keyed_table import DEFAULT_NUM_BUCKETS, KeyedTable
from tablewarden.sources.schemas import FLEET_SCHEMAS
from tablewarden.sources.tiers import COMPACTION_THRESHOLD
from tablewarden.streaming.arrivals import filter_new_events
from tablewarden.streaming.base import (
    StreamJob,
    build_batch_writer,
    build_upsert_writer,
)
from tablewarden.workload.digests import DIGEST_KEY, average_timer
from tablewarden.workload.events import (
    EVENT_KEY,
    STATEMENT_PREFIX,
    THREAD_KEY,
    event_date,
    in_profile,
    has_event_prefix,
    sql_preview,
    wait_sec,
)


class DigestSummary(StreamJob):
    """Maintains totals per server and statement digest. Each batch increments the digests that it contains."""

    SCHEMA = """
        instance string, digest_text string, count_star bigint, sum_timer_wait decimal(38,0),
        sum_rows_examined bigint, last_seen timestamp_ntz
    """

    SEEN_SCHEMA = """
        instance string, thread_id bigint, event_id bigint, started_at timestamp_ntz, collected_at timestamp_ntz
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int = DEFAULT_NUM_BUCKETS,
        fold_after: int = COMPACTION_THRESHOLD,
    ):
        super().__init__(spark, path)
        # Bucket by server, because a collector's files cover only some servers but most of their digests.
        summary_path = self.folder / "summary"
        self.table = KeyedTable(
            spark,
            summary_path,
            self.SCHEMA,
            self._add_up,
            ["instance"],
            buckets,
            fold_after,
        )
        self.seen = DailyTable(
            spark, self.folder / "_seen", self.SEEN_SCHEMA, "started_at"
        )

    def writer(self, events: DataFrame) -> DataStreamWriter:
        columns = (
            *self.seen.schema.names,
            "digest_text",
            "timer_wait",
            "rows_examined",
        )
        return build_batch_writer(
            events.filter(has_event_prefix(STATEMENT_PREFIX)).select(*columns),
            self._advance,
            self.table,
        )

    def result(self) -> DataFrame:
        average = average_timer(col("sum_timer_wait"), col("count_star"))
        totals = self.table.read()
        return totals.select(
            *DIGEST_KEY,
            "count_star",
            "sum_timer_wait",
            average,
            "sum_rows_examined",
            "last_seen"
        )

    def _advance(self, batch: DataFrame, batch_id: int) -> None:
        """Update totals before marking events as seen, so a replay between the two writes finds the same new events."""
        new_events = materialize(filter_new_events(batch, self.seen))
        totals = (
            lit(1).cast("long"),
            col("timer_wait").cast(INTEGER_DECIMAL_TYPE),
            "rows_examined",
            "started_at",
        )
        self.table.upsert(
            new_events.select(*DIGEST_KEY, *totals).toDF(*self.table.schema.names),
            batch_id,
        )
        self.seen.upsert(new_events, batch_id)

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        sums = (
            sum_or_zero(name).alias(name)
            for name in ("count_star", "sum_timer_wait", "sum_rows_examined")
        )
        return df.groupBy(*DIGEST_KEY).agg(*sums, F.max("last_seen").alias("last_seen"))


class ThreadState(StreamJob):
    """Tracks the latest statement for each thread.

    The table itself keeps the highest ``event_id``, so duplicate and late statements have no effect, and idle
    threads need no streaming state.
    """

    SCHEMA = """
        instance string, thread_id bigint, event_id bigint, started_at timestamp_ntz, timer_wait decimal(20,0),
        sql_text string
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        keep_latest = partial(greatest_per_key, keys=THREAD_KEY, by=["event_id"])
        self.table = KeyedTable(
            spark, self.folder / "threads", self.SCHEMA, keep_latest, ["instance"]
        )

    def writer(self, events: DataFrame) -> DataStreamWriter:
        statements = events.filter(has_event_prefix(STATEMENT_PREFIX)).select(
            *EVENT_KEY, "started_at", "timer_wait", sql_preview()
        )
        return build_upsert_writer(statements, self.table)

    def result(self) -> DataFrame:
        return self.table.read().select(
            *EVENT_KEY, "started_at", wait_sec(col("timer_wait")), "sql_text"
        )


class ProfileArchive(StreamJob):
    """Archives the raw events that match a collection profile, deduplicated and partitioned by start date."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        profile: str = "baseline",
        fold_after: int = COMPACTION_THRESHOLD,
    ):
        super().__init__(spark, path)
        self.is_covered = in_profile(profile)
        events_path = self.folder / "events"
        schema = FLEET_SCHEMAS["perf_events"]
        self.table = DailyTable(
            spark,
            events_path,
            schema,
            "started_at",
            day_column="event_date",
            fold_after=fold_after,
        )

    def catch_up(self, events: DataFrame) -> DataFrame:
        """Archive all available events and finalize the folder so that any Parquet reader can use it."""
        archive = super().catch_up(events)
        self.table.settle()
        return archive

    def writer(self, events: DataFrame) -> DataStreamWriter:
        return build_batch_writer(
            events.filter(self.is_covered), self._advance, self.table
        )

    def result(self) -> DataFrame:
        return self.table.read().select("*", event_date())

    def _advance(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(filter_new_events(batch, self.table), batch_id)


def describe_archive(archive: DataFrame) -> DataFrame:
    """Return the archived event count and time range per server, date and event name."""
    return archive.groupBy("instance", "event_date", "event_name").agg(
        count("*").alias("event_count"),
        F.min("started_at").alias("first_started"),
        F.max("started_at").alias("last_started"),
    )
