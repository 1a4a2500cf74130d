"""Upserts on Parquet, for state that must persist across process restarts."""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tablewarden.functions.columns import named
from tablewarden.sources.schemas import as_struct
from tablewarden.sources.tiers import COMPACTION_THRESHOLD, count_commits_to_compact
from tablewarden.sources.versioned_table import Version, VersionedTable, partition_value

DEFAULT_NUM_BUCKETS = 16
_BUCKET_COLUMN = "_bucket"


class KeyedTable:
    """A merge-on-read table, hash-partitioned into ``buckets`` by ``keys``. Without keys, it has a single bucket.

    An upsert atomically adds one part to each affected bucket. Its cost scales with the change rather than the table,
    and an interrupted upsert leaves the table unchanged. Readers apply ``merge``, which reduces each key to one row
    and must be commutative and associative. When a bucket reaches ``fold_after`` parts, its newest parts are
    compacted; other buckets are neither read nor rewritten. The first commit fixes the number of buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
        keys: Sequence[str] = (),
        buckets: int = DEFAULT_NUM_BUCKETS,
        fold_after: int = COMPACTION_THRESHOLD,
    ):
        self.schema = as_struct(schema).toNullable()
        self.merge = merge
        self.keys = list(keys)
        self.fold_after = fold_after
        self._buckets = buckets if keys else 1
        self._table = VersionedTable(
            spark, path, self.schema[:].add(_BUCKET_COLUMN, "integer"), [_BUCKET_COLUMN]
        )
        self.folder = self._table.folder
        # Parts superseded by compaction, keyed by the first commit at which they can be deleted.
        self._expiring: dict[int, list[str]] = {}

    def next_commit(self) -> int:
        return self._table.version().notes.get("next_commit", 0)

    def parts_by_bucket(self) -> dict[int, list[str]]:
        """Return each bucket's data directories, oldest first."""
        return _group_by_bucket(self._table.version().parts)

    def read(self) -> DataFrame:
        """Read the table as of its latest commit. Only buckets with multiple parts are merged and incur a shuffle."""
        buckets = self.parts_by_bucket().values()
        single_part_df = self._rows([parts[0] for parts in buckets if len(parts) == 1])
        parts_to_merge = [part for parts in buckets if len(parts) > 1 for part in parts]
        return (
            single_part_df.union(self.merge(self._rows(parts_to_merge)).to(self.schema))
            if parts_to_merge
            else single_part_df
        )

    def upsert(self, df: DataFrame, commit: int | None = None) -> bool:
        """Upsert ``df`` unless ``commit`` was already applied. Return whether the upsert was performed.

        If another writer commits concurrently, this raises ``WriteConflictError`` and leaves the table unchanged.
        """
        base_version = self._table.version()
        next_commit = base_version.notes.get("next_commit", 0)
        commit = next_commit if commit is None else commit
        if commit < next_commit:
            return False
        parts = base_version.parts + self._write(df, base_version)
        if to_compact := [
            part
            for bucket_parts in _group_by_bucket(parts).values()
            for part in self._to_fold(bucket_parts)
        ]:
            superseded = set(to_compact)
            parts = [part for part in parts if part not in superseded] + self._write(
                self._rows(to_compact), base_version
            )
        self._table.commit(
            base_version,
            parts,
            next_commit=commit + 1,
            buckets=base_version.notes.get("buckets", self._buckets),
        )

        # Retain superseded parts for another fold_after commits so that reads of earlier versions can finish.
        self._expiring[commit + self.fold_after] = to_compact
        for expiry_commit in [number for number in self._expiring if number <= commit]:
            self._table.release(self._expiring.pop(expiry_commit))
        return True

    def _to_fold(self, bucket_parts: list[str]) -> list[str]:
        if len(bucket_parts) < self.fold_after:
            return []
        return bucket_parts[
            -count_commits_to_compact(
                [self._table.part_bytes(part) for part in bucket_parts]
            ) :
        ]

    def _write(self, df: DataFrame, base_version: Version) -> list[str]:
        merged_df = self.merge(df)
        num_buckets = base_version.notes.get("buckets", self._buckets)
        if num_buckets == 1:
            return self._table.write(merged_df.withColumn(_BUCKET_COLUMN, lit(0)))
        bucket_id = pmod(xxhash64(*map(named, self.keys)), lit(num_buckets)).cast("int")
        # Rebalancing writes one file per small bucket and splits large buckets across tasks.
        return self._table.write(
            merged_df.to(self.schema)
            .withColumn(_BUCKET_COLUMN, bucket_id)
            .hint("rebalance", _BUCKET_COLUMN)
        )

    def _rows(self, parts: list[str]) -> DataFrame:
        return self._table.read(parts).drop(_BUCKET_COLUMN)


def _group_by_bucket(parts: Sequence[str]) -> dict[int, list[str]]:
    buckets = defaultdict(list)
    for part in parts:
        buckets[int(partition_value(part, _BUCKET_COLUMN))].append(part)
    return dict(buckets)
