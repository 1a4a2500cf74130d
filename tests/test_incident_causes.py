"""Check that an incident's injected root cause is ranked first. All rows are synthetic."""

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from tablewarden.locks.causes import Incidents, Telemetry
from tablewarden.locks.jobs import incident_cause_ranking
from tablewarden.metrics.jobs import lock_wait_episodes
from tests.odd_tables import write_tables
from tests.support import assert_same_rows

PEAK_TIME = datetime(2026, 1, 1, 12)
PICOS_PER_SECOND = 10**12
DISJOINT_WAITS = [(waiter, waiter + 100) for waiter in range(12)]
# Servers where a blocked statement waits directly, within a stage, and deep inside a procedure call, respectively.
SLOW_SERVERS = ("slow", "staged", "called")


class FleetBuilder:
    """Builds telemetry rows for one incident per server."""

    def __init__(self):
        self.tables = defaultdict(list)

    def row_locks(self, server, wait_pairs, table=None):
        for waiter, blocker in wait_pairs:
            self.tables["lock_waits"].append(
                (
                    server,
                    PEAK_TIME,
                    waiter,
                    blocker,
                    "app",
                    table or f"t{waiter}",
                    PEAK_TIME,
                )
            )

    def session(self, server, thread_id, command, lock_type, status):
        self.tables["thread_snapshots"].append(
            (server, PEAK_TIME, thread_id, thread_id, "batch", command, 60)
        )
        self.tables["metadata_locks"].append(
            (server, PEAK_TIME, "app", "orders", lock_type, status, thread_id)
        )

    def event(
        self,
        server,
        event_id,
        minutes_before,
        picos,
        digest=None,
        parent=None,
        name=None,
    ):
        name = name or (
            "statement/sql/select" if digest else "wait/lock/table/sql/handler"
        )
        started_at = PEAK_TIME - timedelta(minutes=minutes_before)
        event = (
            server,
            1,
            event_id,
            parent,
            name,
            started_at,
            picos,
            None,
            None,
            digest,
            None,
            0,
            0,
            PEAK_TIME,
        )
        self.tables["perf_events"].append(event)


@pytest.fixture(scope="module")
def ranking(spark, tmp_path_factory):
    fleet = FleetBuilder()
    fleet.row_locks("chain", [(waiter, waiter // 2) for waiter in range(2, 14)])
    fleet.row_locks("circle", [(waiter, (waiter + 1) % 12) for waiter in range(12)])
    fleet.row_locks("hot table", DISJOINT_WAITS, table="orders")
    fleet.row_locks("calm", DISJOINT_WAITS[:9])
    for server in ("idle", "alter", *SLOW_SERVERS):
        fleet.row_locks(server, DISJOINT_WAITS)

    fleet.session("idle", 1, "Sleep", "SHARED_WRITE", "GRANTED")
    fleet.event("idle", 1, 45, 1000, "UPDATE orders SET state = ?")
    fleet.session("alter", 1, "Query", "EXCLUSIVE", "PENDING")
    for thread_id in range(2, 8):
        fleet.session("idle", thread_id, "Query", "SHARED_READ", "PENDING")
        fleet.session("alter", thread_id, "Query", "SHARED_READ", "PENDING")
        fleet.session("alter", thread_id + 10, "Query", "SHARED_READ", "GRANTED")

    for server in SLOW_SERVERS:
        for event_id in range(1, 61):
            fleet.event(
                server,
                event_id,
                500 - event_id,
                PICOS_PER_SECOND // 1000,
                ("culprit", "victim", "inner")[event_id % 3],
            )
        fleet.event(server, 70, 3, 60 * PICOS_PER_SECOND, "culprit")
        fleet.event(server, 71, 2, 80 * PICOS_PER_SECOND, "victim")
    fleet.event("slow", 79, 2, 80 * PICOS_PER_SECOND, parent=71)
    fleet.event(
        "staged", 72, 2, 80 * PICOS_PER_SECOND, parent=71, name="stage/sql/Updating"
    )
    fleet.event("staged", 79, 2, 80 * PICOS_PER_SECOND, parent=72)
    fleet.event("called", 72, 2, None, parent=71, name="stage/sql/Executing")
    fleet.event("called", 73, 2, 80 * PICOS_PER_SECOND, "inner", parent=72)
    fleet.event("called", 74, 2, None, "untimed", parent=73)
    fleet.event(
        "called", 75, 2, 80 * PICOS_PER_SECOND, parent=74, name="stage/sql/Updating"
    )
    fleet.event("called", 79, 2, 80 * PICOS_PER_SECOND, parent=75)

    rows = incident_cause_ranking(
        spark, write_tables(tmp_path_factory.mktemp("incidents"), fleet.tables)
    ).collect()
    return {
        server: list(causes)
        for server, causes in groupby(sorted(rows), lambda row: row.instance)
    }


@pytest.mark.parametrize(
    ("server", "kind", "suspect", "evidence"),
    [
        (
            "chain",
            "blocking_transaction",
            "transaction 1",
            "held up 12 transactions, in chains up to 3 deep",
        ),
        ("circle", "deadlock", "transaction 0", "one of 12 transactions"),
        ("hot table", "contended_table", "app.orders", "12 row-lock waits"),
        (
            "idle",
            "idle_lock_holder",
            "thread 1",
            "while 6 waited; it last ran: UPDATE orders SET state = ?",
        ),
        ("alter", "queued_schema_change", "thread 1", "with 6 more in the queue"),
        *(
            (server, "slow_statement_pattern", "culprit", "60.000 s")
            for server in SLOW_SERVERS
        ),
    ],
)
def test_injected_root_cause_ranks_first(ranking, server, kind, suspect, evidence):
    top_cause = ranking[server][0]
    assert (top_cause.cause_rank, top_cause.cause_kind, top_cause.suspect) == (
        1,
        kind,
        suspect,
    )
    assert evidence in top_cause.evidence


def test_ranking_excludes_blocked_statements_and_servers_without_incidents(ranking):
    assert "calm" not in ranking
    assert not {"victim", "inner"} & {
        cause.suspect for server in SLOW_SERVERS for cause in ranking[server]
    }


def test_every_incident_has_causes_ranked_by_descending_score(spark, data_dir):
    rows = sorted(incident_cause_ranking(spark, data_dir).collect())
    incidents = {
        incident: list(causes)
        for incident, causes in groupby(rows, lambda row: row[:4])
    }
    episodes = lock_wait_episodes(spark, data_dir).select(
        "instance", "first_ts", "last_ts", "peak_count"
    )
    assert_same_rows(episodes, incidents)
    for causes in incidents.values():
        scores = [cause.score for cause in causes]
        assert [cause.cause_rank for cause in causes] == list(range(1, len(causes) + 1))
        assert (
            scores == sorted(scores, reverse=True) and 0 <= scores[-1] <= scores[0] <= 1
        )


def test_row_matches_each_incident_once_within_scrape_lookback_window(table):
    def at_minute(offset):
        return PEAK_TIME + timedelta(minutes=offset)

    episodes = [(0, 1, 2, 7, 33, 40), (44, 70)]
    non_surge_minutes = (42, 71)
    schema = "instance string, scrape_ts timestamp_ntz"
    waits_df = table(
        [("db", at_minute(offset)) for episode in episodes for offset in episode],
        schema,
    )
    status_df = table(
        [("db", at_minute(offset)) for offset in non_surge_minutes], schema
    )
    incidents = Incidents(
        Telemetry(waits_df, status_df, None, None, None), 1, timedelta(minutes=10)
    )
    df = table(
        [
            (server, at_minute(offset))
            for server in ("db", "db", "other")
            for offset in range(-15, 80)
        ],
        schema,
    )
    matched_df = incidents.during(df.toDF("instance", "seen_at"), "seen_at").select(
        "instance", "seen_at", "first_ts"
    )
    expected = [
        (offset, episode[0])
        for episode in episodes
        for offset in range(-15, 80)
        if any(0 <= scrape - offset < 10 for scrape in episode)
    ]
    assert_same_rows(
        matched_df,
        [("db", at_minute(offset), at_minute(start)) for offset, start in expected],
    )
