"""Control table for watermarks and the log of committed exports."""

import threading
from collections.abc import Mapping
from dataclasses import astuple
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tablewarden.extract.publish import ExportRecord
from tablewarden.extract.strategies import IdIncrement
from tablewarden.operators.combine import union_all
from tablewarden.operators.ranking import greatest_per_key
from tablewarden.sources.files import Folder
from tablewarden.sources.journal import WriteConflictError
from tablewarden.sources.keyed_table import KeyedTable
from tablewarden.sources.tables import TableSource, small_table

_EXPORT_SCHEMA = "table_name string, logical_date date, extract_mode string, row_count bigint, from_id bigint, last_id bigint"


class ControlTable:
    """Persistent extract state: one watermark row per table, and one export row per table and committed day.

    Watermark rows have a null ``logical_date``. Both row types share one table so that an export record and its
    watermark update commit atomically. ``initial_watermarks`` seeds the table with existing ``(table_name, last_id)``
    rows; the first commit copies them, after which they are not read again.
    """

    FOLDER = "_control"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        initial_watermarks: DataFrame | None = None,
    ):
        self._spark = spark
        keep_latest = partial(
            greatest_per_key, keys=["table_name", "logical_date"], by=["commit"]
        )
        self._table = KeyedTable(
            spark, path, f"{_EXPORT_SCHEMA}, commit bigint", keep_latest
        )
        self._initial_marks = initial_watermarks
        self._writing = threading.Lock()
        self._known: _State | None = None

    @classmethod
    def beside(
        cls, export_folder: Folder, initial_watermarks: DataFrame | None = None
    ) -> "ControlTable":
        """Open the control table stored in a hidden subfolder of ``export_folder``."""
        return cls(export_folder.spark, export_folder / cls.FOLDER, initial_watermarks)

    def marks(self) -> DataFrame:
        return (
            self._rows()
            .filter(col("logical_date").isNull())
            .select("table_name", "last_id")
        )

    def exports(self) -> DataFrame:
        return self._rows().filter(col("logical_date").isNotNull()).drop("commit")

    def state_for(self, day: date) -> tuple[dict[str, int], dict[str, ExportRecord]]:
        """Return the non-null watermarks and the exports committed for ``day``, both keyed by table name."""
        state = self._state(day)
        return state.marks, state.exports

    def upsert_marks(self, watermarks_df: DataFrame) -> None:
        """Upsert ``(table_name, last_id)`` rows. The last write wins, so this can also rewind a watermark."""
        with self._writing:
            self._upsert(
                watermarks_df.select("table_name", "last_id"), self._table.next_commit()
            )

    def commit(self, export: ExportRecord) -> None:
        """Record a published export and, if it contains new ids, advance the watermark in one compare-and-set.

        Raises ``WriteConflictError`` if the table already has a different export for the day, or its watermark has
        changed since the export started. Committing the same export again is a no-op.
        """
        table = export.table_name
        with self._writing:
            state = self._state(export.logical_date)
            if state.exports.get(table) == export:
                return
            if table in state.exports or (
                export.from_id is not None and self._has_moved(export, state.marks)
            ):
                raise WriteConflictError(
                    f"{table} has been committed by another run since the export {export.path} began"
                )
            new_watermarks = (
                {table: export.last_id} if export.last_id != export.from_id else {}
            )
            rows = [
                astuple(export),
                *(
                    (table, None, None, None, None, watermark)
                    for watermark in new_watermarks.values()
                ),
            ]
            self._upsert(small_table(self._spark, rows, _EXPORT_SCHEMA), state.commit)
            self._known = _State(
                state.commit + 1,
                state.day,
                state.marks | new_watermarks,
                state.exports | {table: export},
            )

    def _has_moved(self, export: ExportRecord, watermarks: Mapping[str, int]) -> bool:
        return watermarks.get(export.table_name, export.from_id) != export.from_id

    def _state(self, day: date) -> "_State":
        """Return the cached state, reloading it only for a different day or after another writer has committed."""
        commit_no = self._table.next_commit()
        state = self._known
        if state is None or (state.commit, state.day) != (commit_no, day):
            is_watermark = col("logical_date").isNull() & col("last_id").isNotNull()
            rows = (
                self._rows()
                .filter(is_watermark | (col("logical_date") == day))
                .drop("commit")
                .collect()
            )
            watermarks = {
                row.table_name: row.last_id for row in rows if row.logical_date is None
            }
            exports = {
                row.table_name: ExportRecord(*row)
                for row in rows
                if row.logical_date is not None
            }
            self._known = state = _State(commit_no, day, watermarks, exports)
        return state

    def _rows(self) -> DataFrame:
        if self._initial_marks is not None and self._table.next_commit() == 0:
            return self._initial_marks.select("table_name", "last_id").to(
                self._table.schema
            )
        return self._table.read()

    def _upsert(self, df: DataFrame, commit_no: int) -> None:
        changes_df = df.withColumn("commit", lit(commit_no)).to(self._table.schema)
        if not self._table.upsert(
            changes_df if commit_no else changes_df.union(self._rows()), commit_no
        ):
            raise WriteConflictError(
                f"another run has just written to {self._table.folder.path}"
            )


class _State(NamedTuple):
    """Snapshot of the control table for one day, taken before the given commit."""

    commit: int
    day: date
    marks: dict[str, int]
    exports: dict[str, ExportRecord]


def get_watermark(watermarks_df: DataFrame, table: str) -> int:
    """Return the last id exported from ``table``, or 0 if its watermark is missing or null."""
    return (
        watermarks_df.filter(col("table_name") == table)
        .agg(F.max("last_id"))
        .first()[0]
        or 0
    )


def find_new_watermarks(
    source: TableSource, key_columns: Mapping[str, str], watermarks_df: DataFrame
) -> DataFrame:
    """Return ``(table_name, last_id)`` for each table whose maximum numeric key exceeds its watermark."""
    max_key_dfs = []
    for table, column in key_columns.items():
        df = source(table)
        max_key_dfs.append(
            df.agg(
                lit(table).alias("table_name"),
                F.max(IdIncrement(column).key(df)).alias("key"),
            )
        )
    return (
        union_all(max_key_dfs)
        .join(watermarks_df, "table_name", "left")
        .filter(col("key") > coalesce("last_id", lit(0)))
        .select("table_name", col("key").alias("last_id"))
    )


def advance_watermarks(
    source: TableSource, key_columns: Mapping[str, str], control: ControlTable
) -> DataFrame:
    """Advance watermarks to each table's maximum key (e.g. after an initial load) and report old and new values."""
    before_df = control.marks()
    control.upsert_marks(find_new_watermarks(source, key_columns, before_df))
    previous_df = before_df.select(
        "table_name",
        col("last_id").alias("previous_last_id"),
        lit(True).alias("existed"),
    )
    change_type = (
        when(col("existed").isNull(), "inserted")
        .when(col("last_id").eqNullSafe(col("previous_last_id")), "kept")
        .otherwise("updated")
    )
    after_df = control.marks().join(previous_df, "table_name", "left")
    return after_df.select(
        "table_name", "previous_last_id", "last_id", change_type.alias("change")
    )
