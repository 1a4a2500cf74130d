"""Load rows directly into an existing target table, producing the same values as the load script.

Loads are idempotent: the target records each load ID. Rerunning with the same ID either resumes the load
or is a no-op, so every source row is appended exactly once.
"""

import re
import threading
from contextlib import suppress
from dataclasses import dataclass
from datetime import timedelta
from functools import cache, partial
from math import ceil
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_trunc, lit, pmod
from pyspark.sql.types import StringType, StructField, TimestampNTZType, TimestampType

from tablewarden.functions.clock import period_start
from tablewarden.functions.columns import named, row_hash, have_same_column_names
from tablewarden.migration.render import scrubbed, nullify_markers
from tablewarden.migration.script import BATCH_SIZE
from tablewarden.operators.cleanse import map_string_columns
from tablewarden.plans.scratch import scratch_tables
from tablewarden.sources.files import Folder, Stage
from tablewarden.sources.jdbc import Database, text_literal
from tablewarden.sources.journal import WriteConflictError
from tablewarden.sources.versioned_table import VersionedTable

_HASH_RANGE = 1 << 30
# Concurrent table loads share one ledger table.
_LEDGER_CREATION_LOCK = threading.Lock()


class Target(Protocol):
    def read(self) -> DataFrame:
        """The target's rows; fails if it does not exist."""

    def conform(self, df: DataFrame) -> DataFrame:
        """``rows`` with the target's order of columns; fails if it does not exist or cannot take them."""

    def append_once(self, df: DataFrame, load_id: str) -> None:
        """Append the conformed ``df``, unless it was already loaded under ``load_id``."""


def normalize_for_load(df: DataFrame) -> DataFrame:
    """Sanitize strings, convert null markers to null, and truncate timestamps to seconds."""

    def normalize_column(field: StructField) -> Column:
        value = named(field.name)
        match field.dataType:
            case StringType():
                return nullify_markers(value)
            case TimestampNTZType():
                return period_start(value, timedelta(seconds=1))
            case TimestampType():
                return date_trunc("second", value)
        return value

    return map_string_columns(df, scrubbed).select(
        *(normalize_column(field).alias(field.name) for field in df.schema)
    )


def load_table(df: DataFrame, target: Target, load_id: str) -> None:
    """Append ``df`` to ``target``. Nothing is written if the target is missing or its columns do not match."""
    target.append_once(
        target.conform(normalize_for_load(df)), validate_load_id(load_id)
    )


def validate_load_id(load_id: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", load_id, re.ASCII):
        raise ValueError(
            f"a load id consists of letters, digits, '_', '.' and '-', unlike {load_id!r}"
        )
    return load_id


def _reorder_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    if not have_same_column_names(columns, df.columns):
        raise ValueError(
            f"the target has the columns {columns}, but the source has {df.columns}"
        )
    return df.select(*(named(name).alias(name) for name in columns))


def _conform_to_schema(df: DataFrame, target_df: DataFrame) -> DataFrame:
    reordered_df = _reorder_columns(df, target_df.columns)
    if target_df.dtypes != reordered_df.dtypes:
        raise ValueError(
            f"the target has the columns {target_df.dtypes}, but the source has {reordered_df.dtypes}"
        )
    return reordered_df


@dataclass(frozen=True)
class VersionedTarget:
    """A partitioned, manifest-based table. Each load and its ID are committed atomically across all partitions."""

    table: VersionedTable

    @classmethod
    def create(cls, table: VersionedTable) -> "VersionedTarget":
        """Create an empty table if it does not exist."""
        if (base_version := table.version()).number == 0:
            table.commit(base_version, [])
        return cls(table)

    def read(self) -> DataFrame:
        if (latest_version := self.table.version()).number == 0:
            raise FileNotFoundError(
                f"the target {self.table.folder.path} does not exist"
            )
        return self.table.read(latest_version.parts)

    def conform(self, df: DataFrame) -> DataFrame:
        return _conform_to_schema(df, self.read())

    def append_once(self, df: DataFrame, load_id: str) -> None:
        """Append with optimistic concurrency: on conflict, commit the same files against the latest version."""
        partition_columns = map(named, self.table.partition_by)
        write_once = cache(
            partial(self.table.write, df.hint("rebalance", *partition_columns))
        )
        while load_id not in (
            load_ids := (base_version := self.table.version()).notes.get("loads", [])
        ):
            with suppress(WriteConflictError):
                self.table.commit(
                    base_version,
                    base_version.parts + write_once(),
                    loads=[*load_ids, load_id],
                )


@dataclass(frozen=True)
class ParquetTarget:
    """A plain, unpartitioned Parquet table. Each load is fully staged under ``_loads``, then moved into place.

    Unlike a ``VersionedTarget`` commit, the move is not atomic, so readers may see a partial load.
    """

    folder: Folder

    def read(self) -> DataFrame:
        return self.folder.spark.read.parquet(self.folder.path)

    def conform(self, df: DataFrame) -> DataFrame:
        if self.folder.has_match("*=*"):
            raise ValueError(
                f"{self.folder.path} has partition folders, which only a versioned table fills at once"
            )
        return _conform_to_schema(df, self.read())

    def append_once(self, df: DataFrame, load_id: str) -> None:
        load_dir = f"_loads/{load_id}"
        if not self.folder.exists(load_dir):
            with Stage(self.folder) as stage:
                df.write.parquet(stage / "rows")
                stage.publish("rows", load_dir, replace=False)
        self.folder.move_all(
            {f"{load_dir}/{name}": name for name in self.folder.names(load_dir)}
        )


@dataclass(frozen=True)
class JdbcTarget:
    """A relational database table accessed over JDBC.

    Each load is split by row hash into deterministic chunks of about ``portion_rows`` rows. For each chunk,
    executors write to a staging table in parallel batches. A single transaction then copies it into the target
    and records the chunk in the ``ledger`` table, which is created on first use. An interruption or a duplicate
    task attempt costs only one chunk of work.
    """

    database: Database
    table: str
    batch_size: int = BATCH_SIZE
    ledger: str = "tablewarden_loads"
    portion_rows: int = 5_000_000

    def read(self) -> DataFrame:
        return self.database.scan(self.table)

    def conform(self, df: DataFrame) -> DataFrame:
        return _reorder_columns(df, self.read().columns)

    def append_once(self, df: DataFrame, load_id: str) -> None:
        with _LEDGER_CREATION_LOCK:
            if not self.database.has_table(self.ledger):
                self.database.execute(
                    f"CREATE TABLE {self.ledger} (load_key VARCHAR(400) NOT NULL PRIMARY KEY)"
                )
        load_key = f"{self.table}/{load_id}"
        key_col = col("load_key")
        ledger_df = self.database.scan(self.ledger).filter(
            (key_col == load_key) | key_col.startswith(f"{load_key}/")
        )
        committed_keys = {key for (key,) in ledger_df.collect()}
        if load_key in committed_keys:
            return
        with scratch_tables(df.sparkSession) as materialize:
            hashed_df = materialize(
                df.withColumn("_draw", pmod(row_hash(df), lit(_HASH_RANGE)))
            )
            num_chunks = max(ceil(hashed_df.count() / self.portion_rows), 1)
            # Sort by hash so that reading one chunk can skip the data of the others.
            hashed_df = (
                materialize(hashed_df.orderBy("_draw")) if num_chunks > 1 else hashed_df
            )
            # The last chunk is recorded under the load key, marking the whole load as complete.
            chunk_keys = [
                *(
                    f"{load_key}/{index}-of-{num_chunks}"
                    for index in range(1, num_chunks)
                ),
                load_key,
            ]
            if committed_keys - set(chunk_keys):
                raise ValueError(
                    f"the source of the load {load_key} has changed since it was stopped"
                )
            for index, chunk_key in enumerate(chunk_keys):
                if chunk_key not in committed_keys:
                    low, high = (
                        _HASH_RANGE * boundary // num_chunks
                        for boundary in (index, index + 1)
                    )
                    self._append_portion(
                        hashed_df.filter(col("_draw").between(low, high - 1)).drop(
                            "_draw"
                        ),
                        chunk_key,
                    )

    def _append_portion(self, df: DataFrame, chunk_key: str) -> None:
        staging_table = self.database.fill_new_table(
            df, self.batch_size, like=self.table
        )
        try:
            self.database.execute(
                f"INSERT INTO {self.ledger} VALUES ({text_literal(chunk_key)})",
                f"INSERT INTO {self.table} SELECT * FROM {staging_table}",
            )
        finally:
            self.database.execute(f"DROP TABLE {staging_table}")


def target_in(spark: SparkSession, place: str | Database, table: str) -> Target:
    """Resolve ``table`` to a target in a database or a directory of Parquet tables."""
    if isinstance(place, Database):
        return JdbcTarget(place, table)
    path = f"{place}/{table}.parquet"
    versioned_table = VersionedTable.find(spark, path)
    return (
        VersionedTarget(versioned_table)
        if versioned_table
        else ParquetTarget(Folder(spark, path))
    )
