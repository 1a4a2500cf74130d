"""Upserts on date-partitioned plain Parquet tables, without reading or rewriting unaffected partitions."""

from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tablewarden.sources.files import SUPERSEDED_DIR, Folder, Stage
from tablewarden.sources.schemas import as_struct
from tablewarden.sources.tiers import COMPACTION_THRESHOLD, count_commits_to_compact

# Commit directory suffixes, in sort order: one commit's changes, a compacted commit range, a full partition snapshot.
CHANGES = "changes"
MERGED_FROM = "merged-from-"
SNAPSHOT = "snapshot"
_COMMIT_LOG_DIR = "_commits"


def commit_name(number: int, kind: str) -> str:
    return f"{number:012d}.{kind}"


def commit_number(name: str) -> int:
    return int(name.partition(".")[0])


def first_commit(name: str) -> int:
    """Return the earliest commit number covered by a commit directory."""
    return (
        0
        if name.endswith(SNAPSHOT)
        else int(name.partition(MERGED_FROM)[2] or commit_number(name))
    )


def live_commits(names: Sequence[str], end: float = inf) -> list[str]:
    """Return the minimal subset of a partition's sorted directories that covers each commit below ``end`` once."""
    live = []
    for name in reversed(names):
        if commit_number(name) < end:
            live.insert(0, name)
            end = first_commit(name)
    return live


class DailyTable:
    """A single-writer table partitioned as ``<day_column>=<date>`` by the date of its ``time`` column.

    Each partition contains numbered commits. As in ``KeyedTable``, ``merge`` is applied on read; all rows for a key
    must be in the same partition. Without ``merge``, the table is append-only.

    When a partition reaches ``fold_after`` commits, the newest undergo size-tiered compaction. A read therefore scans
    fewer than ``fold_after`` directories per partition, and a partition never stores more than twice that number.
    Compacted commits are retained for up to ``fold_after`` further commits so that in-flight reads can finish. After
    ``settle``, any Parquet reader can read an append-only table directly.

    A commit is first renamed atomically into the commit log. Its partitions are then moved into place, and readers
    ignore it until all moves are complete. An interrupted writer completes the pending moves on its next call.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        time: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        day_column: str = "day",
        fold_after: int = COMPACTION_THRESHOLD,
    ):
        self.folder = Folder(spark, path)
        self.schema = as_struct(schema).toNullable()
        self.time = time
        self.merge = merge
        self.day_column = day_column
        self.fold_after = fold_after
        self._own_commits: dict[str, Stage] = {}
        # Maps each partition that still contains superseded commits to the commit that superseded them.
        self._replaced_at: dict[str, int] = {}

    @property
    def day(self) -> Column:
        return col(self.time).cast("date").alias(self.day_column)

    def days(self) -> list[date]:
        return list(map(self._day_of, self.folder.names()))

    def next_commit(self) -> int:
        last_commit = self._last_logged()
        return commit_number(last_commit) + 1 if last_commit else 0

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read ``days`` (default: all) as of the latest complete commit, without listing files in other partitions."""
        end = self._complete_commits()
        partitions = (
            self.folder.names()
            if days is None
            else {self._day_folder(day) for day in days}
        )
        commits = {partition: self.folder.names(partition) for partition in partitions}
        # A compaction that ran during the listing may also have cleaned up commits that this version needs.
        was_compacted = (
            first_commit(name) < end <= commit_number(name)
            for names in commits.values()
            for name in names
        )
        if any(was_compacted) and self._complete_commits() > end:
            return self.read(None if days is None else map(self._day_of, partitions))
        return self._rows(
            {
                partition: live_commits(names, end)
                for partition, names in commits.items()
            }
        )

    def upsert(self, df: DataFrame, commit: int) -> None:
        """Upsert ``df`` into its date partitions. A ``commit`` number that was already applied is skipped."""
        updated_partitions = self._commit(
            self.merge(df) if self.merge else df, commit, CHANGES
        )
        live = {
            partition: live_commits(self.folder.names(partition))
            for partition in updated_partitions
        }
        self._fold(
            {
                partition: names
                for partition, names in live.items()
                if len(names) >= self.fold_after
            },
            commit,
        )
        self._retire(
            [
                partition
                for partition, replaced_at in self._replaced_at.items()
                if replaced_at + self.fold_after <= commit
            ]
        )

    def replace_days(self, df: DataFrame, days: Collection[date], commit: int) -> None:
        """Overwrite the partitions for ``days`` with ``df``, which must have one row per key."""
        self._commit(df, commit, SNAPSHOT, also_empty=days)

    def settle(self) -> None:
        """Clean up compacted and superseded commits in all partitions, without waiting for in-flight reads."""
        self._retire(self.folder.names(), self._complete_commits())

    def _rows(self, commits: dict[str, list[str]]) -> DataFrame:
        paths = [
            self.folder / f"{partition}/{name}"
            for partition, names in commits.items()
            for name in names
        ]
        df = (
            self.folder.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
        needs_merge = self.merge and any(len(names) > 1 for names in commits.values())
        return self.merge(df).to(self.schema) if needs_merge else df

    def _commit(
        self, df: DataFrame, commit: int, kind: str, also_empty: Iterable[date] = ()
    ) -> list[str]:
        """Commit ``df`` and return the partition directories that were written."""
        if last_commit := self._last_logged():
            self.folder.move_all(self._moves(last_commit))
        if commit < self.next_commit():
            return []
        name = commit_name(commit, kind)
        with Stage(self.folder) as stage:
            self._write(df, stage)
            for partition in set(map(self._day_folder, also_empty)) - set(
                stage.names("rows")
            ):
                stage.write_text(f"rows/{partition}/_EMPTY", "")
            stage.publish("rows", f"{_COMMIT_LOG_DIR}/{name}", replace=False)
        moves = self._moves(name)
        stage.move_on(moves)
        self._own_commits |= dict.fromkeys(
            [f"{_COMMIT_LOG_DIR}/{name}", *moves.values()], stage
        )
        if last_commit:
            self._clear(f"{_COMMIT_LOG_DIR}/{last_commit}")
        updated_partitions = [target.partition("/")[0] for target in moves.values()]
        if kind == SNAPSHOT:
            self._replaced(updated_partitions, commit)
        return updated_partitions

    def _fold(self, live: dict[str, list[str]], commit: int) -> None:
        """Compact each partition's newest commits. The data is unchanged, so partitions are published independently."""
        if not live:
            return
        sizes = {
            partition: [
                self.folder.total_bytes(f"{partition}/{name}")
                for name in live[partition]
            ]
            for partition in live
        }
        to_compact = {
            partition: names[-count_commits_to_compact(sizes[partition]) :]
            for partition, names in live.items()
        }
        with Stage(self.folder) as stage:
            self._write(
                self._rows(to_compact)
                .select("*", self.day)
                .hint("rebalance", self.day_column),
                stage,
            )
            for partition in stage.names("rows"):
                kind = (
                    SNAPSHOT
                    if to_compact[partition] == live[partition]
                    else f"{MERGED_FROM}{first_commit(to_compact[partition][0])}"
                )
                target = f"{partition}/{commit_name(commit, kind)}"
                stage.publish(f"rows/{partition}", target, replace=False)
                self._own_commits[target] = stage
        self._replaced(list(live), commit)

    def _replaced(self, partitions: list[str], commit: int) -> None:
        """Defer cleanup of the version before ``commit``, which may still have readers, and clean up older ones now."""
        self._retire(partitions, commit)
        self._replaced_at |= dict.fromkeys(partitions, commit)

    def _retire(self, partitions: Iterable[str], end: float = inf) -> None:
        """Clean up commits in ``partitions`` that were superseded before ``end``."""
        for partition in partitions:
            names = [
                name
                for name in self.folder.names(partition)
                if commit_number(name) < end
            ]
            for name in set(names).difference(live_commits(names)):
                self._clear(f"{partition}/{name}")
            self._replaced_at.pop(partition, None)

    def _clear(self, dataset: str) -> None:
        """Delete a dataset if this writer created it; otherwise archive it under ``SUPERSEDED_DIR``."""
        if stage := self._own_commits.pop(dataset, None):
            stage.withdraw(dataset)
        else:
            self.folder.move(dataset, f"{SUPERSEDED_DIR}/{dataset}")

    def _write(self, df: DataFrame, stage: Stage) -> None:
        df.to(self.schema).select("*", self.day).write.partitionBy(
            self.day_column
        ).parquet(stage / "rows")

    def _moves(self, name: str) -> dict[str, str]:
        return {
            f"{_COMMIT_LOG_DIR}/{name}/{partition}": f"{partition}/{name}"
            for partition in self.folder.names(f"{_COMMIT_LOG_DIR}/{name}")
        }

    def _complete_commits(self) -> int:
        last_commit = self._last_logged()
        return (
            commit_number(last_commit)
            + (not self.folder.names(f"{_COMMIT_LOG_DIR}/{last_commit}"))
            if last_commit
            else 0
        )

    def _last_logged(self) -> str | None:
        return next(self.folder.names_from_last(_COMMIT_LOG_DIR), None)

    def _day_folder(self, day: date) -> str:
        return f"{self.day_column}={day.isoformat()}"

    @staticmethod
    def _day_of(partition_dir: str) -> date:
        return date.fromisoformat(partition_dir.partition("=")[2])
