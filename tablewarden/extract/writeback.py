"""Watermarks stored in the source system's control table, where they are visible to its other consumers."""

import posixpath
import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tablewarden.extract.control import ControlTable
from tablewarden.extract.daily import DailyExtract
from tablewarden.extract.publish import ExportRecord
from tablewarden.functions.columns import named
from tablewarden.operators.combine import union_all
from tablewarden.sources.datasets import read_exports
from tablewarden.sources.files import SUPERSEDED_DIR, Folder, Stage
from tablewarden.sources.jdbc import Database, text_literal
from tablewarden.sources.tables import small_table

_DUMMY_TABLES = {"derby": "SYSIBM.SYSDUMMY1", "oracle": "DUAL"}


class WatermarkTable(Protocol):
    def read(self) -> DataFrame:
        """Return one row per table, with ``table_name`` and ``last_id``."""

    def upsert(self, table: str, last_id: int, expected: int) -> None:
        """Set a table's watermark if it is ``expected``, null or missing. Other rows and columns are unchanged."""


class ParquetWatermarkTable:
    """A control table stored as a plain Parquet directory and fully rewritten on every update.

    Superseded versions are archived under sequential version numbers. Writers use optimistic concurrency: each picks
    the next number at read time, so archiving fails if another writer has since replaced the table. If a writer
    crashes between archiving and publishing, the next read restores the latest archived version.
    """

    def __init__(self, spark: SparkSession, path: str):
        parent, self._name = posixpath.split(path.rstrip("/"))
        self.path, self._folder, self._kept = (
            path,
            Folder(spark, parent or "."),
            f"{SUPERSEDED_DIR}/{self._name}",
        )

    def read(self) -> DataFrame:
        if not self._folder.exists(self._name) and (
            archived_versions := self._folder.names(self._kept)
        ):
            self._folder.move(f"{self._kept}/{archived_versions[-1]}", self._name)
        return self._folder.spark.read.parquet(self.path)

    def upsert(self, table: str, last_id: int, expected: int) -> None:
        next_version = int(next(self._folder.names_from_last(self._kept), 0)) + 1
        watermarks_df = self.read()
        update_df = small_table(
            self._folder.spark, [(table, last_id)], "table_name string, _new bigint"
        )
        watermark = when(col("last_id") != expected, col("last_id")).otherwise(
            coalesce("_new", "last_id")
        )
        merged_df = watermarks_df.join(update_df, "table_name", "full").withColumn(
            "last_id", watermark
        )
        with Stage(self._folder) as stage:
            merged_df.to(watermarks_df.schema).coalesce(1).write.parquet(
                stage / "marks"
            )
            self._folder.move(self._name, f"{self._kept}/{next_version:012d}")
            stage.publish("marks", self._name, replace=False)


@dataclass(frozen=True)
class DatabaseWatermarkTable:
    """A control table in a relational database."""

    database: Database
    table: str

    def read(self) -> DataFrame:
        return self.database.scan(self.table)

    def upsert(self, table: str, last_id: int, expected: int) -> None:
        """Compare and upsert the watermark in a single statement. On MySQL, ``table_name`` must be a unique key."""
        name_literal = text_literal(table)
        dialect = self.database.url.split(":")[1]
        insert_clause = f"(table_name, last_id) VALUES ({name_literal}, {last_id:d})"
        update_clause = f"last_id = CASE WHEN last_id <> {expected:d} THEN last_id ELSE {last_id:d} END"
        if dialect in ("mysql", "mariadb"):
            self.database.execute(
                f"INSERT INTO {self.table} {insert_clause} ON DUPLICATE KEY UPDATE {update_clause}"
            )
        else:
            dummy_table = _DUMMY_TABLES.get(dialect, "(SELECT 1 AS one) one_row")
            self.database.execute(
                f"MERGE INTO {self.table} marks USING {dummy_table} ON (marks.table_name = {name_literal})"
                f" WHEN MATCHED THEN UPDATE SET {update_clause} WHEN NOT MATCHED THEN INSERT {insert_clause}"
            )


class WriteBackControl(ControlTable):
    """A control table that reads all watermarks from the source and writes updates back to it.

    Commits are still recorded alongside the exports, before the watermark advances. Otherwise, rerunning a day
    would start from the advanced watermark and overwrite that day's export with an empty one.
    """

    def __init__(self, exports: Folder, source_watermarks: WatermarkTable):
        super().__init__(exports.spark, exports / self.FOLDER)
        self._source_marks = source_watermarks
        self._writing_back = threading.Lock()

    def marks(self) -> DataFrame:
        return self._source_marks.read().select(
            "table_name", col("last_id").cast("long")
        )

    def state_for(
        self, logical_date: date
    ) -> tuple[dict[str, int], dict[str, ExportRecord]]:
        return self._set_marks(), super().state_for(logical_date)[1]

    def commit(self, export: ExportRecord) -> None:
        """Record the export, then write its watermark. Retrying the commit recovers from a crash between the steps."""
        super().commit(export)
        if export.last_id != export.from_id:
            with self._writing_back:
                self._source_marks.upsert(
                    export.table_name, export.last_id, expected=export.from_id
                )

    def _has_moved(self, export: ExportRecord, watermarks: Mapping[str, int]) -> bool:
        return super()._has_moved(export, self._set_marks())

    def _set_marks(self) -> dict[str, int]:
        return dict(self.marks().dropna().collect())


def describe_run(
    extract: DailyExtract, logical_date: date, date_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Summarize each table committed for ``logical_date``: starting watermark, published row count, current watermark.

    ``null_dates`` counts the published nulls in the table's ``date_columns``, including zero dates cleansed to null.
    """
    watermarks, exports = extract.control.state_for(logical_date)

    def summarize_export(table: str, export: ExportRecord) -> DataFrame:
        published_df = read_exports(
            extract.output, export.path, extract.source(table).schema
        )
        null_count = sum(
            (count_if(named(name).isNull()) for name in date_columns[table]),
            lit(0).cast("long"),
        )
        return published_df.agg(
            lit(logical_date).alias("logical_date"),
            lit(table).alias("table_name"),
            lit(export.from_id).cast("long").alias("from_id"),
            count("*").alias("row_count"),
            lit(watermarks.get(table)).cast("long").alias("source_last_id"),
            null_count.alias("null_dates"),
        )

    return union_all(
        summarize_export(table, export) for table, export in exports.items()
    )
