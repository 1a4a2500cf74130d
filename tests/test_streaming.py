"""Verify that streaming jobs match batch results across incremental file arrivals and restarts."""

import os
import time
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import numpy as np
import pytest

from tablewarden.extract.control import ControlTable, get_watermark
from tablewarden.sources.daily_table import DailyTable
from tablewarden.sources.files import Folder
from tablewarden.sources.tables import read_table, stream_table
from tablewarden.streaming import jobs
from tablewarden.streaming.arrivals import deduplicate_within_arrow_batches
from tablewarden.streaming.events import DigestSummary, ProfileArchive, ThreadState
from tablewarden.streaming.intake import audit_intake
from tablewarden.streaming.lock_waits import LockWaitAlarm
from tablewarden.streaming.statement_waits import StatementLockWaits
from tablewarden.workload.events import in_profile
from tests.odd_tables import make_tables, write_table
from tests.support import assert_matches_sql, assert_same_rows, collect_rows

SCRAPES = ["lock_waits", "global_status"]
EVENTS = ["perf_events"]
STREAMS = {
    "stream_incremental_extract": ["contract_items"],
    "stream_lock_wait_gauge": SCRAPES,
    "stream_lock_wait_alerts": SCRAPES,
    "stream_digest_summary": EVENTS,
    "stream_thread_state": EVENTS,
    "stream_profile_archive": EVENTS,
    "stream_statement_lock_waits": EVENTS,
}
NOON = datetime(2026, 1, 1, 12)


class LandingFolder:
    """A landing directory that simulates source table files arriving one at a time."""

    def __init__(self, folder: Path):
        self.folder, self.files = folder, 0

    def deliver(
        self, table_name: str, rows: list[tuple], mtime: float | None = None
    ) -> None:
        self.files += 1
        staging_path = self.folder / f"{table_name}.parquet" / "_unfinished"
        write_table(staging_path, table_name, rows)
        os.utime(staging_path, (mtime or time.time() + self.files,) * 2)
        staging_path.rename(staging_path.with_name(f"{self.files:04d}.parquet"))

    def scrape(self, minutes: int, waits: int, delay: int = 0) -> None:
        scrape_ts = NOON + timedelta(minutes=minutes)
        collected_ts = scrape_ts + timedelta(minutes=delay)
        self.deliver(
            "lock_waits", [("db", scrape_ts, 1, 2, None, None, collected_ts)] * waits
        )
        self.deliver("global_status", [("db", scrape_ts, "Uptime", "1", collected_ts)])


@pytest.fixture
def landing(spark, tmp_path) -> LandingFolder:
    return LandingFolder(tmp_path / "landing")


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Return edge-case rows by table, with scrape and event tables sorted by collection time."""
    tables = make_tables(seed=11)
    return tables | {
        name: sorted(tables[name], key=lambda row: row[-1]) for name in SCRAPES + EVENTS
    }


def read_job_sql(name: str) -> str:
    return (Path(jobs.__file__).with_name("sql") / f"{name}.sql").read_text()


def delete_last_commit(output) -> None:
    """Simulate a crash between the stream's last write and its checkpoint commit."""
    commits_dir = Path(output / "_checkpoint/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_archive_deduplicates_across_batches_without_modifying_events(
    spark, landing, output, odd_rows
):
    events = odd_rows["perf_events"]
    landing.deliver("perf_events", events[:500])
    landing.deliver("perf_events", events[450:])
    stream_df = stream_table(
        spark, str(landing.folder), "perf_events", files_per_batch=1
    )
    archive_df = ProfileArchive(spark, output.path, "incident").catch_up(stream_df)
    expected_df = (
        read_table(spark, str(landing.folder), "perf_events")
        .filter(in_profile("incident"))
        .distinct()
    )
    assert_same_rows(archive_df.drop("event_date"), expected_df)
    assert archive_df.filter("event_name LIKE 'stage/%'").count() > 0
    assert output.names("events") == ["event_date=2025-12-31", "event_date=2026-01-01"]
    assert_same_rows(spark.read.parquet(output / "events"), archive_df)


def test_arrow_batch_deduplication_runs_per_task(spark):
    df = spark.range(0, 3000, 1, 3).selectExpr("if(id % 1000 = 1, id, NULL) AS key")
    assert_same_rows(
        deduplicate_within_arrow_batches(df, ["key"]),
        [(1,), (1001,), (2001,), *[(None,)] * 3],
    )


def test_extract_keeps_initial_watermark_and_records_max_id(spark, landing, output):
    def deliver_and_extract(*ids):
        landing.deliver("contract_items", [(item_id, *[None] * 11) for item_id in ids])
        exported_df = jobs.stream_incremental_extract(
            spark, str(landing.folder), output.path
        )
        return sorted(row.id for row in exported_df.collect())

    landing.deliver("extract_control", [("contract_items", 2)])
    assert deliver_and_extract(2, 9) == [9]
    write_table(
        landing.folder / "extract_control.parquet/0001.parquet",
        "extract_control",
        [("contract_items", 9)],
    )
    assert deliver_and_extract(1, 5, 9) == [5, 9]
    assert get_watermark(ControlTable.beside(output).marks(), "contract_items") == 9


def catch_up_and_read_alerts(spark, landing, output):
    """Process available input and return stored alerts as (minutes after noon, state, count) tuples."""
    jobs.stream_lock_wait_alerts(spark, str(landing.folder), output.path)
    alerts = sorted(collect_rows(LockWaitAlarm(spark, output.path).alerts.read()))
    return [
        ((scrape_ts - NOON) // timedelta(minutes=1), *rest)
        for _, scrape_ts, *rest in alerts
    ]


def test_spike_followed_only_by_heartbeats_fires_and_resolves_once(
    spark, landing, output
):
    landing.scrape(0, waits=10)
    assert catch_up_and_read_alerts(spark, landing, output) == [(0, "firing", 10)]
    landing.scrape(0, waits=2, delay=60)
    landing.scrape(0, waits=50, delay=61)
    heartbeat_times = (
        NOON + timedelta(minutes=minutes) for minutes in range(10, 3 * 1440, 10)
    )
    landing.deliver(
        "global_status", [("db", ts, "Uptime", "1", ts) for ts in heartbeat_times]
    )
    assert catch_up_and_read_alerts(spark, landing, output) == [
        (0, "firing", 12),
        (10, "resolved", 0),
    ]


def test_out_of_order_scrape_corrects_adjacent_alerts(spark, landing, output):
    landing.scrape(0, waits=0)
    landing.scrape(9000, waits=11)
    landing.scrape(20_000, waits=1)
    assert catch_up_and_read_alerts(spark, landing, output) == [
        (9000, "firing", 11),
        (20_000, "resolved", 1),
    ]
    landing.scrape(4000, waits=10)
    assert catch_up_and_read_alerts(spark, landing, output) == [
        (4000, "firing", 10),
        (20_000, "resolved", 1),
    ]


def test_intake_audit_reports_status_of_each_file(spark, landing, output, odd_rows):
    for i in range(11):
        landing.deliver("perf_events", odd_rows["perf_events"][i : i + 1])
    jobs.stream_thread_state(spark, str(landing.folder), output.path, files_per_batch=1)
    delete_last_commit(output)
    landing.deliver("perf_events", [])
    (landing.folder / "perf_events.parquet/0001.parquet").unlink()
    os.utime(landing.folder / "perf_events.parquet/0002.parquet", (1, 1))
    audit_rows = sorted(
        collect_rows(audit_intake(output, Folder(spark, str(landing.folder)), EVENTS))
    )
    expected = [
        ("removed", 0),
        ("rewritten", 1),
        *(("read", batch_id) for batch_id in range(2, 10)),
    ]
    assert [row[1:3] for row in audit_rows] == [
        *expected,
        ("waiting", 10),
        ("waiting", None),
    ]


@pytest.mark.parametrize("job", [DigestSummary, ProfileArchive, StatementLockWaits])
def test_batch_reads_only_affected_date_partitions(
    spark, landing, output, odd_rows, monkeypatch, job
):
    def process_events(rows):
        landing.deliver("perf_events", rows)
        job(spark, output.path).start(
            stream_table(spark, str(landing.folder), "perf_events")
        ).awaitTermination()

    process_events(odd_rows["perf_events"])
    original_read, days_read = DailyTable.read, []
    monkeypatch.setattr(
        DailyTable,
        "read",
        lambda table, days: days_read.extend(days) or original_read(table, days),
    )
    process_events(
        [make_event_row(10**6, "statement/sql/select", NOON + timedelta(days=9), None)]
    )
    assert set(days_read) == {NOON.date() + timedelta(days=9)}


def make_event_row(event_id, name, started, picos, delay=timedelta(0)):
    return (
        "db",
        1,
        event_id,
        None,
        name,
        started,
        picos,
        None,
        None,
        None,
        None,
        None,
        None,
        started + delay,
    )


def test_matching_waits_to_untimed_statements_runs_in_near_linear_time(spark, landing):
    rng = np.random.default_rng(1)
    size = 40_000
    hour = 3600
    starts = rng.integers(hour, size=size)
    delays = rng.integers(6 * hour, size=size)
    is_wait = np.arange(size) % 2 == 1
    landing.deliver(
        "perf_events",
        [
            make_event_row(
                event_id,
                name,
                NOON + timedelta(seconds=start),
                picos,
                timedelta(seconds=delay),
            )
            for event_id, (start, delay) in enumerate(
                zip(starts.tolist(), delays.tolist())
            )
            for name, picos in [
                (
                    ("wait/lock/table", 10**12)
                    if is_wait[event_id]
                    else ("statement/sql/select", None)
                )
            ]
        ],
    )
    start_time = time.monotonic()
    matches_df = jobs.stream_statement_lock_waits(spark, str(landing.folder))
    statement_by_wait = dict(
        collect_rows(matches_df.select("event_id", "statement_id"))
    )
    assert time.monotonic() - start_time < 90 and len(statement_by_wait) == size // 2
    arrivals = starts + delays
    for wait, statement_id in statement_by_wait.items():
        eligible = (
            ~is_wait[:wait]
            & (starts[:wait] <= starts[wait])
            & (abs(arrivals[:wait] - arrivals[wait]) <= hour)
        )
        assert statement_id == (
            np.flatnonzero(eligible)[-1] if eligible.any() else None
        )


def test_tiled_sweep_for_skewed_groups_matches_reference_sql(
    spark, odd_dir, every_group_hot
):
    job_name = "stream_statement_lock_waits"
    assert_matches_sql(
        getattr(jobs, job_name)(spark, odd_dir), read_job_sql(job_name), odd_dir
    )


def test_stream_rejects_existing_table_when_checkpoint_is_missing(
    spark, landing, output, odd_rows
):
    landing.deliver("perf_events", odd_rows["perf_events"])
    job = ThreadState(spark, output.path)
    job.table.upsert(job.table.read(), commit=5)
    with pytest.raises(Exception, match="is at batch 5"):
        job.catch_up(stream_table(spark, str(landing.folder), "perf_events"))


def test_running_stream_processes_new_files_and_preserves_session_config(
    spark, landing, output, odd_rows
):
    landing.deliver("perf_events", odd_rows["perf_events"][500:])
    job = ThreadState(spark, output.path)
    original_conf = spark.conf.getAll
    query = job.start(
        stream_table(spark, str(landing.folder), "perf_events"),
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        landing.deliver("perf_events", odd_rows["perf_events"][:500])
        query.processAllAvailable()
        assert_matches_sql(
            job.result(), read_job_sql("stream_thread_state"), landing.folder
        )
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf
