"""Test that each row is exported exactly once when extract runs overlap, stall and resume."""

import threading
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

import pytest

from tablewarden.extract import daily
from tablewarden.extract.control import ControlTable
from tablewarden.extract.daily import DailyExtract
from tablewarden.extract.lease import Lease, LeaseHeldError, LeaseLostError
from tablewarden.extract.publish import ExportRecord, get_daily_export_path
from tablewarden.extract.settings import ExtractSettings
from tablewarden.extract.strategies import IdIncrement
from tablewarden.extract.writeback import ParquetWatermarkTable, WriteBackControl
from tablewarden.plans.parallel import PartialFailure
from tablewarden.sources.files import Folder
from tablewarden.sources.journal import WriteConflictError
from tablewarden.sources.versioned_table import VersionedTable
from tests.support import assert_same_rows, read_published_ids

DAY = date(2026, 7, 1)
LOGICAL_TIME = datetime(2026, 6, 30, 20, tzinfo=UTC)
SETTINGS = ExtractSettings({"items": IdIncrement("id")}, retries=0)
# With a zero timeout, the lease expires as soon as the run stalls.
ZERO_TIMEOUT_SETTINGS = replace(
    SETTINGS, dead_after_seconds=0, retries=2, retry_delay_seconds=0
)


@pytest.fixture(autouse=True)
def no_superseded_run_tries_again(caplog):
    yield
    assert not [
        record
        for record in caplog.get_records("call")
        if "tried again" in record.getMessage()
    ]


def run(output, size, days=0, settings=SETTINGS, control=ControlTable.beside):
    extract = DailyExtract(
        lambda _: output.spark.range(size), settings, output, control(output)
    )
    return extract.run(LOGICAL_TIME + timedelta(days))


def exports(output):
    return [
        read_published_ids(
            output, get_daily_export_path(DAY + timedelta(days), "items")
        )
        for days in (0, 1)
    ]


def pause_next_call(monkeypatch, owner, name, when, callback):
    """Pause the next call to a function to run ``callback``, either ``before`` or ``after`` the function executes."""
    original = getattr(owner, name)

    def wrapper(*args, **kwargs):
        monkeypatch.setattr(owner, name, original)
        if when == "before":
            callback()
        result = original(*args, **kwargs)
        if when == "after":
            callback()
        return result

    monkeypatch.setattr(owner, name, wrapper)


def test_exactly_one_concurrent_run_acquires_lease(spark, output):
    barrier = threading.Barrier(8, timeout=60)

    def try_acquire(_):
        lease = Lease(Folder(spark, output.path), 600, 60)
        barrier.wait()
        with suppress(LeaseHeldError), lease:
            barrier.wait()
            return lease.fence
        barrier.wait()

    with ThreadPoolExecutor(8) as pool:
        assert [
            list(filter(None, pool.map(try_acquire, range(8)))) for _ in range(4)
        ] == [[1], [3], [5], [7]]


def test_heartbeats_prevent_lease_expiry(output):
    with Lease(output, dead_after_seconds=2, heartbeat_seconds=0.1):
        time.sleep(2.2)
        with pytest.raises(LeaseHeldError, match="run 1 on .* is active"), Lease(
            output, 600, 60
        ):
            pass


def test_overlapping_run_is_rejected_before_publishing(output, monkeypatch):
    pause_next_call(
        monkeypatch,
        daily,
        "write_extract",
        "before",
        lambda: pytest.raises(LeaseHeldError, run, output, 9, days=1),
    )
    run(output, 3)
    assert exports(output) == [[1, 2], None]


@pytest.mark.parametrize("object_store", [False, True], ids=["renames", "manifests"])
@pytest.mark.parametrize(
    ("owner", "name", "when", "days", "expected"),
    [
        (daily, "write_extract", "before", 1, [None, [1, 2, 3, 4]]),
        (Lease, "note", "after", 1, [None, [1, 2, 3, 4]]),
        (Lease, "note", "after", 0, [[1, 2, 3, 4], None]),
        (ControlTable, "commit", "before", 1, [[1, 2], [3, 4]]),
        (ControlTable, "commit", "before", 0, [[1, 2], None]),
        (VersionedTable, "commit", "before", 1, [[1, 2], [3, 4]]),
    ],
)
def test_rows_are_exported_exactly_once_regardless_of_stall_point(
    spark, output, monkeypatch, object_store, owner, name, when, days, expected
):
    folder = Folder(spark, output.path, object_store)
    pause_next_call(monkeypatch, owner, name, when, lambda: run(folder, 5, days))
    with pytest.raises(LeaseLostError):
        run(folder, 3, settings=ZERO_TIMEOUT_SETTINGS)
    assert exports(folder) == expected
    assert ControlTable.beside(folder).state_for(DAY)[0] == {
        "items": max(filter(None, expected))[-1]
    }


def test_next_day_does_not_reexport_rows_after_failed_commit(output, monkeypatch):
    pause_next_call(monkeypatch, ControlTable, "commit", "before", lambda: 1 / 0)
    with pytest.raises(PartialFailure):
        run(output, 3)
    run(output, 5, days=1)
    assert exports(output) == [[1, 2], [3, 4]]


def test_commit_rejects_stale_starting_watermark(output):
    control = ControlTable.beside(output)
    export = ExportRecord("items", DAY, "id(id)", 5, from_id=0, last_id=5)
    control.state_for(DAY)
    for _ in range(2):
        ControlTable.beside(output).commit(export)
    for stale_export in (
        replace(export, last_id=3),
        replace(export, logical_date=DAY + timedelta(1), last_id=9),
    ):
        with pytest.raises(WriteConflictError, match="committed by another run"):
            control.commit(stale_export)
    assert control.state_for(DAY) == ({"items": 5}, {"items": export})


@pytest.mark.parametrize("when", ["before", "after"])
def test_run_stalled_during_writeback_cannot_overwrite_newer_watermarks(
    spark, table, output, tmp_path, monkeypatch, when
):
    table([("retired", 7)], "table_name string, last_id long").write.parquet(
        str(tmp_path / "marks")
    )
    stalled_watermarks, takeover_watermarks = (
        ParquetWatermarkTable(spark, str(tmp_path / "marks")) for _ in range(2)
    )

    def take_over():
        run(
            output,
            5,
            days=1,
            control=lambda folder: WriteBackControl(folder, takeover_watermarks),
        )

    pause_next_call(monkeypatch, stalled_watermarks._folder, "move", when, take_over)
    with pytest.raises(LeaseLostError):
        run(
            output,
            3,
            settings=ZERO_TIMEOUT_SETTINGS,
            control=lambda folder: WriteBackControl(folder, stalled_watermarks),
        )
    assert exports(output) == [[1, 2], [3, 4]]
    assert_same_rows(takeover_watermarks.read(), [("items", 4), ("retired", 7)])
