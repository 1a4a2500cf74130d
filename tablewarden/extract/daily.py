"""Run the daily extract for all configured tables."""

import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tablewarden.extract.control import ControlTable
from tablewarden.extract.lease import Lease
from tablewarden.extract.publish import (
    ExportRecord,
    get_daily_export_path,
    write_extract,
)
from tablewarden.extract.settings import ExtractSettings
from tablewarden.extract.strategies import IdIncrement, ExtractScope
from tablewarden.operators.cleanse import distinct_rows
from tablewarden.operators.combine import union_all
from tablewarden.plans.parallel import run_parallel
from tablewarden.sources.datasets import DraftHandle, open_draft, revoke_draft
from tablewarden.sources.files import Folder
from tablewarden.sources.jdbc import DatabaseSource
from tablewarden.sources.journal import WriteConflictError
from tablewarden.sources.tables import TableSource, small_table

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = "table_name string, extract_mode string, row_count bigint, new_last_id bigint, path string"


@dataclass(frozen=True)
class DailyExtract:
    """Extracts the tables configured in ``settings`` from ``source`` into ``output``."""

    source: TableSource
    settings: ExtractSettings
    output: Folder
    control: ControlTable

    def run(self, logical_time: datetime, now: datetime | None = None) -> DataFrame:
        """Publish and commit every table for one logical date, and return the manifest.

        A table is committed only after its export is published, and committed tables are skipped, so an
        interrupted run is safe to restart. A table that exhausts its retries does not stop the
        others; its error is raised at the end in a ``PartialFailure``.

        Only one run can be active per output folder. A concurrent run raises ``LeaseHeldError`` before writing
        anything. An expired lease can be taken over; if the previous holder then resumes, it raises
        ``LeaseLostError`` and can neither publish nor advance a watermark.
        """
        spark = self.output.spark
        settings = self.settings
        scope = self.settings.scope(logical_time, now)
        with Lease(
            self.output, settings.dead_after_seconds, settings.heartbeat_seconds
        ) as lease:
            self._finish_earlier_runs(lease, scope.logical_date)
            watermarks, committed = self.control.state_for(scope.logical_date)
            published = dict(committed)

            def extract_table(table: str) -> ExportRecord:
                try:
                    if table not in published:
                        table_scope = replace(
                            scope, from_id=watermarks.get(table, scope.from_id)
                        )
                        published[table] = self._publish(table, table_scope, lease)
                    self.control.commit(published[table])
                except Exception:
                    # A draft revoked by a newer run fails like any other write. Check the lease before retrying.
                    lease.renew()
                    raise
                lease.drop_notes(
                    lambda intent: DraftHandle(*intent["ticket"]).dataset
                    == published[table].path
                )
                return published[table]

            retry_policy = settings.retries, timedelta(
                seconds=settings.retry_delay_seconds
            )
            exports = run_parallel(
                spark,
                settings.tables,
                extract_table,
                *retry_policy,
                settings.tables_at_once,
                final=WriteConflictError
            )
        return self._manifest(exports.values())

    def preview(self, logical_time: datetime, now: datetime | None = None) -> DataFrame:
        """Return the manifest that ``run`` would produce now, without publishing or committing anything."""
        scope = self.settings.scope(logical_time, now)
        watermarks, committed = self.control.state_for(scope.logical_date)
        return union_all(
            (
                self._manifest([committed[table]])
                if table in committed
                else self._preview_table(
                    table, replace(scope, from_id=watermarks.get(table, scope.from_id))
                )
            )
            for table in self.settings.tables
        )

    def _publish(self, table: str, scope: ExtractScope, lease: Lease) -> ExportRecord:
        """Write a draft export and record it in the lease before publishing it.

        This order ensures that, on takeover, either the new run sees the draft or this run detects the lost lease.
        """
        strategy = self.settings.tables[table]
        if isinstance(self.source, DatabaseSource):
            df = self.source.balanced_for(table, partial(strategy.select, scope=scope))
        else:
            df = self.source(table)
        with open_draft(
            self.output, get_daily_export_path(scope.logical_date, table)
        ) as draft:
            export = write_extract(df, table, strategy, scope, draft.path)
            lease.note(
                ticket=draft.ticket,
                export=asdict(export) | {"logical_date": str(scope.logical_date)},
            )
            draft.publish()
        return export

    def _finish_earlier_runs(self, lease: Lease, day: date) -> None:
        """Revoke earlier runs' pending drafts and commit their published exports to avoid exporting rows twice.

        Only a run that has ended is guaranteed not to commit again. Its uncommitted exports for ``day`` are republished.
        """
        rerun_paths = {
            get_daily_export_path(day, table) for table in self.settings.tables
        }
        resolved_intents = []
        for intent in lease.notes:
            handle = DraftHandle(*intent["ticket"])
            fields = intent["export"]
            if intent["has_ended"] and handle.dataset in rerun_paths:
                continue
            if revoke_draft(self.output, handle):
                try:
                    self.control.commit(
                        ExportRecord(
                            **fields
                            | {
                                "logical_date": date.fromisoformat(
                                    fields["logical_date"]
                                )
                            }
                        )
                    )
                except WriteConflictError as conflict:
                    log.warning("%s stays uncommitted: %s", handle.dataset, conflict)
            resolved_intents.append(intent)
        lease.drop_notes(lambda intent: intent in resolved_intents)

    def _manifest(self, exports: Iterable[ExportRecord]) -> DataFrame:
        rows = [
            (e.table_name, e.extract_mode, e.row_count, e.last_id, e.path)
            for e in exports
        ]
        return small_table(self.output.spark, rows, MANIFEST_SCHEMA)

    def _preview_table(self, table: str, scope: ExtractScope) -> DataFrame:
        strategy = self.settings.tables[table]
        df = self.source(table)
        last_id = lit(None)
        if isinstance(strategy, IdIncrement):
            last_id = coalesce(F.max(strategy.key(df)), lit(scope.from_id))
        return distinct_rows(strategy.select(df, scope), scope.collation).agg(
            lit(table).alias("table_name"),
            lit(strategy.mode).alias("extract_mode"),
            count("*").alias("row_count"),
            last_id.cast("long").alias("new_last_id"),
            lit(get_daily_export_path(scope.logical_date, table)).alias("path"),
        )


def find_uncommitted_exports(output: Folder) -> set[str]:
    """Return the paths of exports that may be published but not committed. A run can still overwrite these."""
    return {
        DraftHandle(*intent["ticket"]).dataset for intent in Lease.stored_notes(output)
    }
