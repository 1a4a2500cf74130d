"""Hand-calculated workload edge cases that generated test data is unlikely to cover."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tablewarden.sources.schemas import FLEET_SCHEMAS
from tablewarden.workload import digests, history, nesting, volume
from tests.support import assert_same_rows, collect_rows

NOON = datetime(2026, 1, 1, 12)
PICOS_PER_SECOND = 10**12


def event(
    event_id, second=0, picos=1, digest=None, parent=None, name="statement/sql/select"
):
    started = NOON + timedelta(seconds=second)
    return (
        "db",
        1,
        event_id,
        parent,
        name,
        started,
        picos,
        None,
        None,
        digest,
        None,
        None,
        None,
        started,
    )


@pytest.fixture
def log(table):
    return lambda *events: table(events, FLEET_SCHEMAS["perf_events"])


def test_top_digests_break_ties_by_full_text_with_nulls_last(log):
    prefix = "x" * 200
    timings = [(6, None), (6, prefix + "b"), (3, prefix + "a"), (3, prefix + "a")]
    df = log(
        *(
            event(event_id, picos=picos, digest=digest)
            for event_id, (picos, digest) in enumerate(timings)
        )
    )
    top_df = digests.get_top_digests(digests.summary(df)).select(
        "load_rank", "digest_text", "count_star"
    )
    assert_same_rows(top_df, [(1, prefix, 2), (2, prefix, 1), (3, None, 1)])


def test_wrapped_timers_sum_without_precision_loss(log):
    summary = digests.summary(
        log(
            event(1, picos=2**64 - 1),
            event(2, picos=2**64 - 2),
            event(2, picos=2**64 - 2),
        )
    )
    assert collect_rows(summary.select("sum_timer_wait", "avg_timer_wait")) == [
        (Decimal(2**65 - 3), Decimal(2**64 - 2))
    ]


def test_server_history_includes_statement_at_start_of_cutoff_minute(log, both_plans):
    df = log(
        *(event(minute, second=60 * minute) for minute in range(5)),
        event(4, second=240)
    )
    assert_same_rows(
        history.get_server_history(df, depth=3).select("recency", "event_id"),
        [(1, 4), (2, 3), (3, 2)],
    )


def test_peak_concurrency_counts_statements_across_hours_with_exclusive_end(
    log, both_plans
):
    df = log(
        event(1, 0, 7200 * PICOS_PER_SECOND),
        event(2, 3600, PICOS_PER_SECOND),
        event(3, 3601, PICOS_PER_SECOND),
        event(4, 7200),
    )
    hour = timedelta(hours=1)
    expected = [
        (NOON, 1, 1, NOON),
        (NOON + hour, 2, 2, NOON + hour),
        (NOON + 2 * hour, 1, 1, NOON + 2 * hour),
    ]
    assert_same_rows(
        volume.compute_hourly_peak_concurrency(df).drop("instance"), expected
    )


def test_rollup_handles_deep_nesting_and_splits_at_missing_parent(log):
    calls = [event(n, parent=n - 1 if n else None) for n in range(200) if n != 150]
    df = log(
        *calls, event(500, picos=2 * PICOS_PER_SECOND, parent=149, name="wait/io/file")
    )
    roots_df = nesting.rollup_to_roots(df).drop("instance", "thread_id", "event_name")
    assert_same_rows(
        roots_df, [(0, False, 150, 150, 149, 2.0), (151, True, 48, 48, 48, 0.0)]
    )
