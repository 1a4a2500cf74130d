"""Daily extract of a single table: filter, deduplicate, sort, cleanse and publish."""

from collections.abc import Callable, Container, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tablewarden.extract.strategies import IdIncrement, ExtractScope, Strategy
from tablewarden.functions.columns import named, row_hash
from tablewarden.operators.cleanse import cleanse, distinct_rows
from tablewarden.plans.parallel import run_parallel
from tablewarden.sources.csv import header_line, write_csv
from tablewarden.sources.datasets import current_paths, open_draft, publish_staged
from tablewarden.sources.files import Folder, Stage, escape_glob


@dataclass(frozen=True)
class ExportRecord:
    """Metadata for a table's daily export. ``from_id`` and ``last_id`` are only set in id mode."""

    table_name: str
    logical_date: date
    extract_mode: str
    row_count: int
    from_id: int | None = None
    last_id: int | None = None

    @property
    def path(self) -> str:
        return get_daily_export_path(self.logical_date, self.table_name)


def get_daily_export_path(logical_date: date, table: str) -> str:
    """Return the path of a daily export, relative to the output folder."""
    return f"{logical_date.isoformat().replace('-', '/')}/{table}.csv"


def list_published_days(
    output: Folder, table: str, besides: Container[date] = ()
) -> list[date]:
    """Return the sorted dates with a complete export of ``table`` in ``output``, excluding those in ``besides``."""
    paths = output.matching(
        f"[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]/{escape_glob(table)}.csv"
    )
    days = (date(*map(int, path.split("/")[:3])) for path in paths)
    return [
        day
        for day in days
        if day not in besides
        and current_paths(output, get_daily_export_path(day, table))
    ]


def extract_rows(rows: DataFrame, strategy: Strategy, scope: ExtractScope) -> DataFrame:
    """Return the rows to publish for a run.

    Deduplication and sorting use the raw values, so rows that only become identical after cleansing
    are all retained.
    """
    deduplicated_df = distinct_rows(strategy.select(rows, scope), scope.collation)
    if strategy.order_by:
        deduplicated_df = deduplicated_df.orderBy(
            named(strategy.order_by), row_hash(rows)
        )
    return cleanse(deduplicated_df)


def publish_csv(
    rows: DataFrame, output: Folder, path: str, **measures: Column
) -> Mapping[str, Any]:
    """Publish ``rows`` as CSV at ``path``. Return ``row_count`` and any ``measures``, computed during the write."""
    with open_draft(output, path) as draft:
        metrics = _write_with_metrics(rows, draft.path, **measures)
        draft.publish()
    return metrics


def publish_by_column(
    rows: DataFrame,
    column: str,
    get_path: Callable[[str], str],
    output: Folder,
    required_values: Iterable[str] = (),
) -> None:
    """Partition ``rows`` by ``column`` in a single pass and publish each partition as a separate export.

    Partition values are passed as strings. Any of ``required_values`` with no rows gets a header-only export.
    """
    header = header_line([name for name in rows.columns if name != column])
    with Stage(output) as stage:
        write_csv(rows, stage / "split", partition_by=column)
        written_values = {name.partition("=")[2] for name in stage.names("split")}

        def publish_partition(value: str) -> None:
            staged_path = f"split/{column}={value}"
            if value not in written_values:
                stage.write_text(f"{staged_path}/part-00000.csv", header)
            publish_staged(stage, staged_path, get_path(value))

        run_parallel(
            output.spark,
            sorted(written_values.union(required_values)),
            publish_partition,
        )


def write_extract(
    rows: DataFrame, table: str, strategy: Strategy, scope: ExtractScope, path: str
) -> ExportRecord:
    """Write a table's extract to a draft path and return its export record."""
    extracted_df = extract_rows(rows, strategy, scope)
    if not isinstance(strategy, IdIncrement):
        return ExportRecord(
            table,
            scope.logical_date,
            strategy.mode,
            **_write_with_metrics(extracted_df, path),
        )
    last_id = coalesce(F.max(strategy.key(rows)), lit(scope.from_id))
    metrics = _write_with_metrics(extracted_df, path, last_id=last_id)
    return ExportRecord(
        table, scope.logical_date, strategy.mode, from_id=scope.from_id, **metrics
    )


def publish_extract(
    rows: DataFrame, table: str, strategy: Strategy, scope: ExtractScope, output: Folder
) -> ExportRecord:
    """Publish a table's extract to its daily path, overwriting only that export. Does not persist a watermark."""
    with open_draft(output, get_daily_export_path(scope.logical_date, table)) as draft:
        export = write_extract(rows, table, strategy, scope, draft.path)
        draft.publish()
    return export


def _write_with_metrics(
    rows: DataFrame, path: str, **measures: Column
) -> Mapping[str, Any]:
    observation = Observation()
    aggregates = [
        measure.alias(name)
        for name, measure in {"row_count": count("*"), **measures}.items()
    ]
    write_csv(rows.observe(observation, *aggregates), path)
    return observation.get
