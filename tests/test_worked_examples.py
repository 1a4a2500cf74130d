"""Test reports on small synthetic datasets against hand-calculated expected values."""

from datetime import date, datetime, timedelta

import pytest

from tablewarden.jobs import get_all_jobs
from tablewarden.storage.catalog import MIB
from tests.odd_tables import write_tables
from tests.support import assert_same_rows

EVE = datetime(2025, 12, 31)
NEW_YEAR = datetime(2026, 1, 1)
PICOS_PER_SECOND = 10**12


@pytest.fixture
def report(spark, tmp_path):
    return lambda job_name, **tables: get_all_jobs()[job_name](
        spark, write_tables(tmp_path, tables)
    )


def status(scrape_ts, variable="Uptime", value="1", server="db"):
    return server, scrape_ts, variable, value, scrape_ts


def event(
    event_id,
    name,
    parent=None,
    picos=None,
    digest=None,
    started=NEW_YEAR,
    table=None,
    thread=1,
):
    return (
        "db",
        thread,
        event_id,
        parent,
        name,
        started,
        picos,
        table and "app",
        table,
        digest,
        digest,
        0,
        0,
        started,
    )


def size(snapshot_ts, name, total_mib, free_mib, engine="InnoDB"):
    return (
        "db",
        snapshot_ts,
        "app",
        name,
        "BASE TABLE",
        engine,
        0,
        total_mib * MIB,
        0,
        free_mib and free_mib * MIB,
    )


def item(item_id, created_at=None, updated_at=None, memo=None):
    return item_id, *[None] * 8, memo, created_at, updated_at


def test_scrape_gaps(report):
    # The intervals are 600, 600, 900, 901 (rounded up) and 1500 seconds. One scrape appears only in lock_waits.
    times = [
        EVE + timedelta(seconds=second)
        for second in (0, 600, 1200, 2100, 3000.5, 4500.5)
    ]
    tied_rows = [
        status(EVE + timedelta(seconds=second), server="tied") for second in (0, 10, 50)
    ]
    gaps_df = report(
        "scrape_gaps",
        global_status=[status(ts) for ts in times if ts != times[1]] * 2 + tied_rows,
        lock_waits=[("db", times[1], 1, 2, None, None, times[1])],
    )
    expected = [
        ("db", times[3], times[4], 901, 600, 1),
        ("db", times[4], times[5], 1500, 600, 2),
    ]
    assert_same_rows(
        gaps_df, [*expected, ("tied", tied_rows[1][1], tied_rows[2][1], 40, 10, 3)]
    )


def test_slow_query_increase(report):
    counters = {
        0: ("5", "100"),
        12: ("8", "160"),
        24: ("n/a", "200"),
        30: ("2", "40"),
        48: ("2", " 90"),
    }
    rows = [
        status(EVE + timedelta(hours=hour), name, value)
        for hour, values in counters.items()
        for name, value in zip(("SLOW_QUERIES", "Questions"), values)
    ]
    expected = [
        ("db", date(2025, 12, 31), 3, 60, 0, 0.05),
        ("db", date(2026, 1, 1), 2, 40 + 40, 1, 0.025),
        ("db", date(2026, 1, 2), 0, 0, 0, None),
    ]
    assert_same_rows(report("slow_query_increase", global_status=rows * 2), expected)


def test_metric_anomalies(report):
    def make_sample(day, hour, value):
        return status(day + timedelta(hours=hour), "Threads_running", str(value))

    # The night baseline (2, 4, 8, 30) has median 6; its absolute deviations (4, 2, 2, 24) have median 3.
    baseline = [
        make_sample(EVE, hour, value)
        for hour, value in {0: 2, 1: 4, 2: 8, 5: 30, 6: 7, 7: 7}.items()
    ]
    observed = {0: 21, 5: 18, 6: 5, 12: 999}
    df = report(
        "metric_anomalies",
        global_status=baseline
        + [make_sample(NEW_YEAR, *pair) for pair in observed.items()],
    )
    expected = [
        (21, 6.0, 3.0, 5.0, True),
        (18, 6.0, 3.0, 4.0, False),
        (5, 7.0, 1.0, -2.0, False),
    ]
    assert_same_rows(
        df.drop("instance", "scrape_ts"), [*expected, (999, None, None, None, False)]
    )


def test_monitor_recheck(report):
    start, too_soon, due, late = (
        datetime(2026, *day) for day in ((1, 31), (2, 27), (2, 28), (3, 20))
    )
    catalog = [
        size(start, "a", 50, 5),
        size(too_soon, "a", 50, 0),
        size(due, "a", 300, 40),
        size(late, "a", 50, 0),
    ]
    catalog += [
        size(start, "b", 40, 4),
        size(late, "b", 40, None),
        size(due, "c", 40, 4),
        size(late, "c", 40, 3),
    ]
    expected = [
        (start, "a", due, "review", 35 * MIB),
        (start, "b", late, "keep", None),
        (due, "c", None, None, None),
    ]
    assert_same_rows(
        report("monitor_recheck", table_catalog=catalog).drop(
            "instance", "table_schema"
        ),
        expected,
    )


def test_optimize_quiet_hours(report):
    catalog = [
        size(NEW_YEAR, "busy", 320, 32),
        size(NEW_YEAR, "unused", 256, 32),
        size(NEW_YEAR, "tidy", 321, 32),
    ]
    catalog += [
        size(EVE, "dropped", 320, 32),
        size(NEW_YEAR, "other engine", 320, 32, "Aria"),
    ]
    # The table is accessed once in hours 3, 9 and 20, and twice otherwise. The server has an extra event in hour 3.
    hits = [
        (hour, "busy")
        for hour in range(24)
        for _ in range(1 if hour in (3, 9, 20) else 2)
    ] + [(3, None)]
    events = [
        event(n, "wait/io", started=EVE + timedelta(hours=hour), table=name)
        for n, (hour, name) in enumerate(hits)
    ]
    duplicate_event = next(row for row in events if row[5].hour == 9)
    df = report(
        "optimize_quiet_hours",
        table_catalog=catalog,
        perf_events=[*events, duplicate_event],
    )
    assert_same_rows(
        df, [("db", "app", "busy", 9, 1, 1), ("db", "app", "unused", 9, 0, 1)]
    )


def test_digest_time_breakdown(report):
    events = [
        event(1, "statement/select", digest="A"),
        event(2, "stage/sort", 1, 4 * PICOS_PER_SECOND),
        event(3, "wait/io", 2, PICOS_PER_SECOND),
        event(4, "wait/io", 1, 2**63),
        event(5, "stage/inner", 2, None),
        event(6, "wait/io", 5, 2 * PICOS_PER_SECOND),
        event(7, "wait/io", 99, 3 * PICOS_PER_SECOND),
        event(8, "wait/io", 1, PICOS_PER_SECOND // 2, thread=2),
    ]
    expected = [
        ("A", "stage/sort", 1, 4.0),
        ("A", "wait/io", 2, 1.0),
        ("A", "stage/inner", 1, 0.0),
    ]
    assert_same_rows(
        report("digest_time_breakdown", perf_events=events * 2),
        [*expected, (None, "wait/io", 3, 5.5)],
    )


def test_rows_missed_by_id_extract_are_not_reported_as_stale(report):
    day1, day2, day3 = (datetime(2026, 1, day, 5) for day in (1, 2, 3))
    before_day1 = day1 - timedelta(microseconds=1)
    items = [
        item(0, before_day1, day3),
        item(10, before_day1, day1),
        item(9, before_day1, before_day1),
        item(99, None, day3),
    ]
    items += [
        item(5, day1, day3),
        item(5, day1, day3),
        item(10, day1),
        item(11, day1, day3),
    ]
    expected_missed = [
        (0, before_day1, day1, 0),
        (5, day1, day2, 10),
        (10, day1, day2, 10),
    ]
    assert_same_rows(
        report("increment_missed_rows", contract_items=items), expected_missed
    )
    assert_same_rows(
        report("increment_stale_rows", contract_items=items),
        [(10, day1, day1), (11, day2, day3)],
    )


def test_id_backfill_handles_overlapping_empty_and_superseded_ranges(report):
    ranges = [(1, None, 2), (2, 2, 9), (2, 1, 4), (3, 4, 4), (4, 7, 5), (6, 5, 9)]
    commits = [
        (n, "contract_items", date(2026, 1, day), low, high, None)
        for n, (day, low, high) in enumerate(ranges)
    ]
    commits.append((9, "retired", date(2026, 1, 5), 0, 9, None))
    items = [item(item_id, memo="text") for item_id in (0, 1, 2, 2, 4, 5, 6)] + [
        item(2, memo=" NULL")
    ]
    df = report(
        "backfill_id_increments", contract_items=items, extract_commits=commits
    ).drop("path")
    expected = {1: (0, 2, 3, 1, 2, 1), 2: (1, 4, 3, 2, 4, 1), 6: (5, 9, 1, 6, 6, 0)}
    expected |= {3: (4, 4, 0, None, None, 0), 4: (7, 5, 0, None, None, 0)}
    assert_same_rows(
        df, [(date(2026, 1, day), *stats) for day, stats in expected.items()]
    )


def test_root_blocker_sessions(report):
    after_scrape = NEW_YEAR + timedelta(microseconds=1)
    sessions = [
        (EVE, 70, "old"),
        (after_scrape, 71, "batch"),
        (after_scrape + timedelta(days=1), 72, None),
    ]
    statements = [
        (3, NEW_YEAR, "earlier"),
        (4, EVE, "x" * 501),
        (5, after_scrape, "too late"),
    ]
    df = report(
        "root_blocker_sessions",
        lock_waits=[
            ("db", NEW_YEAR, *pair, None, None, NEW_YEAR)
            for pair in ((2, 1), (3, 2), (5, 4), (7, 6))
        ],
        open_transactions=[("db", NEW_YEAR, 1, 1, EVE, 40, EVE)] * 2
        + [("db", NEW_YEAR, 4, None, EVE, 2, EVE), ("db", EVE, 6, 1, EVE, 9, EVE)],
        thread_snapshots=[
            ("db", ts, 1, session_id, account, None, None)
            for ts, session_id, account in sessions
        ],
        perf_events=[
            event(n, "statement/update", digest=text, started=ts)
            for n, ts, text in statements
        ],
    )
    expected = [
        (1, 2, 1, EVE, 40, 71, "batch", 4, "x" * 501, "x" * 500),
        (4, 1, None, EVE, 2, *[None] * 5),
    ]
    assert_same_rows(df.drop("instance", "scrape_ts"), [*expected, (6, 1, *[None] * 8)])
