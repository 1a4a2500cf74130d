"""Test journals, and export publishing on a store without atomic directory renames."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tablewarden.exports.ingest import ingest
from tablewarden.exports.inventory import inventory
from tablewarden.exports.weekly import export_weeks, publish_week
from tablewarden.extract.backfill import backfill
from tablewarden.extract.control import ControlTable
from tablewarden.extract.daily import DailyExtract
from tablewarden.extract.publish import (
    publish_csv,
    publish_by_column,
    list_published_days,
)
from tablewarden.extract.settings import ExtractSettings
from tablewarden.extract.strategies import IdIncrement
from tablewarden.plans.parallel import PartialFailure
from tablewarden.session import temporary_settings
from tablewarden.sources.csv import write_csv
from tablewarden.sources.datasets import (
    current_paths,
    open_draft,
    read_exports,
    revoke_draft,
)
from tablewarden.sources.files import OBJECT_STORES_SETTING, Folder
from tablewarden.sources.journal import WriteConflictError, Journal
from tablewarden.sources.versioned_table import VersionedTable
from tablewarden.storage.leftovers import leftovers
from tests.support import assert_same_rows, inject_read_failure, read_published_ids

DAY = date(2026, 7, 1)
DATASET = "2026/07/01/items.csv"


class NonAtomicMoveStore(Folder):
    """A store that moves folders one file at a time, calling ``after_step`` after each move and around each create."""

    def __init__(self, spark, path, after_step=lambda: None, object_store=True):
        super().__init__(spark, path, object_store)
        self.after_step = after_step

    def move(self, source, target):
        for name in self.names(source):
            super().move(f"{source}/{name}", f"{target}/{name}")
            self.after_step()

    def create_once(self, relative_path, text):
        self.after_step()
        is_created = super().create_once(relative_path, text)
        self.after_step()
        return is_created


@pytest.fixture
def store(spark, output):
    return NonAtomicMoveStore(spark, output.path)


def publish_from_stage(rows, folder, dataset):
    publish_by_column(rows.withColumn("all", lit(1)), "all", lambda _: dataset, folder)


def test_exactly_one_concurrent_writer_claims_each_sequence_number(spark, output):
    def try_append(last_number, writer_id):
        try:
            return Journal(Folder(spark, output.path), "journal").append(
                last_number, {"writer": writer_id}
            )
        except WriteConflictError:
            return None

    with ThreadPoolExecutor(8) as pool:
        for last_number in range(20):
            results, journal = list(
                pool.map(try_append, [last_number] * 8, range(8))
            ), Journal(output, "journal")
            assert results.count(None) == 7 and journal.last_number() == last_number + 1
            assert journal.read(last_number + 1) == {
                "writer": results.index(last_number + 1)
            }
    assert [path.name for path in Path(output.path).iterdir()] == ["journal"]


def test_journal_append_succeeds_when_write_acknowledgement_is_lost(
    output, monkeypatch
):
    original_create = Folder.create_once
    monkeypatch.setattr(
        Folder, "create_once", lambda *args: original_create(*args) and False
    )
    assert Journal(output, "journal").append(0, {}) == 1
    with pytest.raises(WriteConflictError):
        Journal(output, "journal").append(0, {})


def test_non_atomic_rename_exposes_partial_dataset(spark, output):
    row_counts = []
    store = NonAtomicMoveStore(
        spark,
        output.path,
        lambda: row_counts.append(len(read_published_ids(output, DATASET))),
        False,
    )
    publish_csv(spark.range(0, 6, 1, 3), store, DATASET)
    assert row_counts == [2, 4, 6]


@pytest.mark.parametrize("publish", [publish_csv, publish_from_stage])
def test_publish_is_atomic_at_every_failure_point(spark, output, publish):
    def try_publish(new_ids, previous_ids, fail_at_step):
        def check_and_inject_failure():
            assert read_published_ids(output, DATASET) in (previous_ids, new_ids)
            if next(steps) == fail_at_step:
                raise OSError("made-up failure")

        steps = count()
        try:
            publish(
                spark.range(new_ids[0], new_ids[-1] + 1, 1, 2),
                NonAtomicMoveStore(spark, output.path, check_and_inject_failure),
                DATASET,
            )
        except (OSError, PartialFailure) as error:
            assert "made-up failure" in str(error) and read_published_ids(
                output, DATASET
            ) in (previous_ids, new_ids)
            return False
        return True

    for previous_ids, new_ids in ((None, [1, 2, 3, 4]), ([1, 2, 3, 4], [7, 8, 9])):
        failed_attempts = next(
            fail_at_step
            for fail_at_step in count()
            if try_publish(new_ids, previous_ids, fail_at_step)
        )
        assert failed_attempts >= 2 and read_published_ids(output, DATASET) == new_ids


def test_reader_keeps_snapshot_when_dataset_is_overwritten(spark, store):
    publish_csv(spark.range(0, 6, 1, 3), store, DATASET)
    snapshot_df = read_exports(store, DATASET, "id long")
    with pytest.raises(Exception, match="made-up failure"):
        publish_csv(
            inject_read_failure(spark.range(0, 9, 1, 1), col("id") == 8), store, DATASET
        )
    publish_csv(spark.range(0), Folder(spark, store.path), DATASET)
    assert_same_rows(snapshot_df, spark.range(6))
    assert [Path(path).read_bytes() for path in current_paths(store, DATASET)] == [
        b"\xef\xbb\xbfid\n"
    ]


def test_stalled_publish_cannot_overwrite_newer_version(spark, store):
    with open_draft(store, DATASET) as stalled_draft:
        write_csv(spark.range(1), stalled_draft.path)
        assert list_published_days(store, "items") == []
        with pytest.raises(FileNotFoundError, match="not published"):
            read_exports(store, DATASET, "id long")
        publish_csv(spark.range(2), store, DATASET)
        with pytest.raises(WriteConflictError):
            stalled_draft.publish()
    assert read_published_ids(store, DATASET) == [0, 1] and list_published_days(
        store, "items"
    ) == [DAY]


@pytest.mark.parametrize("object_store", [False, True])
def test_revoking_draft_preserves_current_version(spark, output, object_store):
    folder = Folder(spark, output.path, object_store)
    with open_draft(folder, DATASET) as first:
        write_csv(spark.range(1), first.path)
        first.publish()
    with open_draft(folder, DATASET) as second:
        write_csv(spark.range(2), second.path)
        assert [
            revoke_draft(folder, draft.ticket) for draft in (second, first, second)
        ] == [False, True, False]
        with pytest.raises(Exception, match="has changed|cannot move"):
            second.publish()
    assert read_published_ids(folder, DATASET) == [0]


def test_manifest_publish_rejects_existing_non_manifest_dataset(spark, output, store):
    publish_csv(spark.range(1), output, DATASET)
    with pytest.raises(FileExistsError, match="not published by manifest"):
        publish_csv(spark.range(2), store, DATASET)


def test_object_store_schemes_are_read_from_session_config(spark, output):
    with temporary_settings(spark, {OBJECT_STORES_SETTING: "s3a,file"}):
        assert Folder(spark, output.path).is_object_store and not output.is_object_store


def test_daily_and_weekly_jobs_work_without_atomic_renames(
    spark, table, store, tmp_path
):
    settings = ExtractSettings({"items": IdIncrement("id")}, retries=0)
    control = ControlTable.beside(store)
    DailyExtract(lambda _: spark.range(9), settings, store, control).run(
        datetime(2026, 6, 30, 20, tzinfo=UTC)
    )
    backfill(spark.range(4), "items", settings, [DAY], store, control)
    log_df = table(
        [(datetime(2026, 1, day),) for day in (1, 2, 5)], "collected_at timestamp_ntz"
    )
    export_weeks({"log": log_df}, "collected_at", store)
    publish_week(log_df.limit(0), "log", date(2026, 1, 5), store)
    with open_draft(store, "log_2026_09.csv") as unpublished_draft:
        write_csv(log_df, unpublished_draft.path)

    expected = [(DATASET, 3), ("log_2026_01.csv", 2), ("log_2026_02.csv", 0)]
    assert_same_rows(inventory(store).select("path", "row_count"), expected)
    assert_same_rows(
        ingest(store / DATASET, "id long", Folder(spark, str(tmp_path / "in"))).loaded,
        spark.range(1, 4),
    )


def test_leftovers_lists_exactly_the_orphan_files(spark, output, store):
    table = VersionedTable(spark, output / "tables/items", "id long, odd long", ["odd"])
    for size in (2, 3):
        publish_csv(spark.range(size), store, DATASET)
        publish_csv(spark.range(size), output, "plain.csv")
        table.commit(
            table.version(),
            table.write(spark.range(size).withColumn("odd", col("id") % 2)),
        )
    with open_draft(store, "never/finished.csv") as draft:
        write_csv(spark.range(1), draft.path)

    referenced_files = [
        *read_exports(output, [DATASET, "plain.csv"], "id long").inputFiles(),
        *table.read().inputFiles(),
    ]
    orphan_files = [
        file.name
        for path, _ in leftovers(output).collect()
        for file in Path(output / path).rglob("part-*")
    ]
    all_files = [file.name for file in Path(output.path).rglob("part-*")]
    assert sorted(
        [*orphan_files, *(Path(file).name for file in referenced_files)]
    ) == sorted(all_files)
