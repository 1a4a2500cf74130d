"""Streaming lock-wait gauge and alerts, computed from incoming scrapes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    collect_set,
    explode,
    get,
    lit,
    sort_array,
)
from pyspark.sql.streaming import DataStreamWriter

from tablewarden.functions.clock import HOUR, period_start
from tablewarden.metrics.lock_waits import detect_alert_transitions
from tablewarden.metrics.scrapes import LOCK_WAIT_THRESHOLD, SCRAPE_KEYS
from tablewarden.operators.combine import union_all
from tablewarden.plans.checkpoints import materialize
from tablewarden.sources.daily_table import DailyTable
from tablewarden.sources.keyed_table import KeyedTable
from tablewarden.streaming.base import (
    StreamJob,
    build_batch_writer,
    build_upsert_writer,
)

# Allowed lateness: rows collected more than this long after their scrape are dropped.
MAX_DELAY = HOUR
WINDOW = timedelta(minutes=10)


def filter_on_time_rows(
    lock_waits: DataFrame, status: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Union both streams and drop late rows. Status rows act as heartbeats with a wait count of zero."""
    waits = lock_waits.select(
        *SCRAPE_KEYS, "collected_at", lit(1).cast("long").alias("lock_wait_count")
    )
    heartbeats = status.select(*SCRAPE_KEYS, "collected_at", lit(0))
    return waits.union(heartbeats).filter(
        col("collected_at") <= col("scrape_ts") + lit(max_delay)
    )


class LockWaitGauge(StreamJob):
    """Count lock waits per server and tumbling window of scrape time, including zero counts.

    Each micro-batch adds its counts to the stored windows. Lateness is based on a row's ``scrape_ts`` and
    ``collected_at`` rather than a watermark, so neither arrival order nor a server's clock skew affects the result.
    """

    SCHEMA = "instance string, window_start timestamp_ntz, lock_wait_count bigint, last_scrape_ts timestamp_ntz"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window: timedelta = WINDOW,
        max_delay: timedelta = MAX_DELAY,
    ):
        super().__init__(spark, path)
        self.window, self.max_delay = window, max_delay
        self.table = DailyTable(
            spark, self.folder / "gauge", self.SCHEMA, "window_start", self._add_up
        )

    def writer(self, lock_waits: DataFrame, status: DataFrame) -> DataStreamWriter:
        increments = filter_on_time_rows(lock_waits, status, self.max_delay).select(
            "instance",
            period_start(col("scrape_ts"), self.window),
            "lock_wait_count",
            "scrape_ts",
        )
        return build_upsert_writer(
            increments.toDF(*self.table.schema.names), self.table
        )

    def result(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("instance", "window_start").agg(
            F.sum("lock_wait_count").alias("lock_wait_count"),
            F.max("last_scrape_ts").alias("last_scrape_ts"),
        )


class LockWaitAlarm(StreamJob):
    """Record one row each time a server's lock-wait alert fires or clears.

    Each micro-batch adds to the stored per-scrape counts. It then recomputes alerts for each day on which a server
    has new rows, and for that server's next scraped day, whose first scrape may have a new predecessor. Alerts are
    therefore written as soon as their scrape arrives, and corrected in place by late or out-of-order rows.
    """

    ALERT_SCHEMA = "instance string, scrape_ts timestamp_ntz, alert_state string, lock_wait_count bigint"
    COUNT_SCHEMA = "instance string, scrape_ts timestamp_ntz, lock_wait_count bigint"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        threshold: int = LOCK_WAIT_THRESHOLD,
        max_delay: timedelta = MAX_DELAY,
    ):
        super().__init__(spark, path)
        self.threshold = threshold
        self.max_delay = max_delay
        self.alerts = DailyTable(
            spark, self.folder / "alerts", self.ALERT_SCHEMA, "scrape_ts"
        )
        self.counts = DailyTable(
            spark,
            self.folder / "_scrapes",
            self.COUNT_SCHEMA,
            "scrape_ts",
            self._add_up,
        )
        # Index each server's scraped days to find adjacent ones across an outage without scanning the gap.
        self.calendar = KeyedTable(
            spark,
            self.folder / "_days",
            "instance string, days array<date>",
            self._unite,
        )

    def writer(self, lock_waits: DataFrame, status: DataFrame) -> DataStreamWriter:
        return build_batch_writer(
            filter_on_time_rows(lock_waits, status, self.max_delay),
            self._advance,
            self.counts,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = materialize(self._add_up(batch_df))
        day_col = self.counts.day
        updated_days = batch_counts.select("instance", day_col).distinct()
        self.counts.upsert(batch_counts, batch_id)
        self.calendar.upsert(
            updated_days.select("instance", array("day").alias("days")), batch_id
        )

        required_days = materialize(self._with_neighbours(updated_days))
        may_change_by_day = dict(
            required_days.groupBy("day").agg(bool_or("may_change")).collect()
        )
        days_to_overwrite = [
            day for day, may_change in may_change_by_day.items() if may_change
        ]
        join_keys = ["instance", "day"]
        scrapes = (
            self.counts.read(may_change_by_day)
            .select("*", day_col)
            .join(required_days, join_keys)
        )
        stored_alerts = self.alerts.read(days_to_overwrite).select("*", day_col)
        alert_dfs = (
            detect_alert_transitions(scrapes, self.threshold).filter("may_change"),
            stored_alerts.join(required_days.filter("may_change"), join_keys, "anti"),
        )
        self.alerts.replace_days(union_all(alert_dfs), days_to_overwrite, batch_id)

    def _with_neighbours(self, updated_days: DataFrame) -> DataFrame:
        """Return each server's days whose alerts ``may_change``, plus the preceding days for the initial state."""
        day_index = array_position("days", col("day")).cast("int") - 1 + col("step")
        return (
            updated_days.join(self.calendar.read(), "instance")
            .withColumn("step", explode(lit([-1, 0, 1])))
            .groupBy("instance", get("days", day_index).alias("day"))
            .agg((F.max("step") >= 0).alias("may_change"))
            .dropna(subset="day")
        )

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy(*SCRAPE_KEYS).agg(
            F.sum("lock_wait_count").alias("lock_wait_count")
        )

    @staticmethod
    def _unite(df: DataFrame) -> DataFrame:
        exploded = df.select("instance", explode("days").alias("day"))
        return exploded.groupBy("instance").agg(
            sort_array(collect_set("day")).alias("days")
        )
