"""Weekly CSV datasets named ``<table>_<ISO year>_<ISO week>.csv``."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, substring_index, trunc
from pyspark.sql.types import StructType

from tablewarden.functions.clock import timestamp_literal
from tablewarden.plans.parallel import run_parallel
from tablewarden.sources.csv import write_csv
from tablewarden.sources.datasets import open_draft, publish_staged, read_exports
from tablewarden.sources.files import Folder, Stage

log = logging.getLogger(__name__)

_WEEK_COLUMN = "export_week"


def dataset_name(table: str, day: date) -> str:
    """Return the dataset name for ``day``'s week. Around New Year the ISO year can differ from the calendar year."""
    year, week, _ = day.isocalendar()
    return f"{table}_{year}_{week:02d}.csv"


def publish_week(df: DataFrame, table: str, day: date, output: Folder) -> None:
    """Publish all rows of ``df`` as the dataset for the week containing ``day``."""
    with open_draft(output, dataset_name(table, day)) as draft:
        write_csv(df, draft.path, bom=False)
        draft.publish()


def export_weeks(
    tables: Mapping[str, DataFrame],
    time_column: str,
    output: Folder,
    week_of: date | None = None,
) -> dict[str, list[str]]:
    """Publish each table's rows unchanged as weekly datasets, and return the dataset names per table.

    With ``week_of``, only that date's week is published. Weeks without rows are left untouched. A failed dataset
    does not stop the others; failures are raised at the end as a ``PartialFailure``.
    """

    def export_table(table: str) -> list[str]:
        timestamp = col(time_column)
        df = (
            tables[table].filter(_is_in_week(timestamp, week_of))
            if week_of
            else tables[table]
        )
        try:
            return _publish_in_one_pass(df, table, timestamp, output)
        except Exception as error:
            log.warning(
                "%s could not be published in one pass and is tried week by week: %s",
                table,
                error,
            )
            return _publish_week_by_week(df, table, timestamp, output)

    log.info("%s holds before publishing: %s", output.path, output.names())
    try:
        return run_parallel(output.spark, tables, export_table)
    finally:
        log.info("%s holds after publishing: %s", output.path, output.names())


def describe_weeks(
    output: Folder, datasets: Sequence[str], schema: StructType, time_column: str
) -> DataFrame:
    """Read the published weekly datasets and return each one's row count and time range."""
    dataset = substring_index(output.relative_path(col("file")), "/", 1)
    return (
        read_exports(output, datasets, schema)
        .groupBy(col("_metadata.file_path").alias("file"))
        .agg(
            count("*").alias("rows"),
            F.min(time_column).alias("first"),
            F.max(time_column).alias("last"),
        )
        .groupBy(dataset.alias("dataset_name"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("first").alias("first_collected"),
            F.max("last").alias("last_collected"),
        )
    )


def _is_in_week(timestamp: Column, day: date) -> Column:
    monday = datetime.combine(day - timedelta(days=day.weekday()), time())
    return (timestamp >= timestamp_literal(monday)) & (
        timestamp < timestamp_literal(monday + timedelta(weeks=1))
    )


def _week_start(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "week")


def _publish_in_one_pass(
    df: DataFrame, table: str, timestamp: Column, output: Folder
) -> list[str]:
    """Stage all weeks in a single scan without a shuffle, then publish each week's partition."""
    with Stage(output) as stage:
        write_csv(
            df.withColumn(_WEEK_COLUMN, _week_start(timestamp)),
            stage / "weeks",
            bom=False,
            partition_by=_WEEK_COLUMN,
        )
        weeks = [
            date.fromisoformat(name.partition("=")[2]) for name in stage.names("weeks")
        ]
        for week in weeks:
            publish_staged(
                stage, f"weeks/{_WEEK_COLUMN}={week}", dataset_name(table, week)
            )
    return [dataset_name(table, week) for week in weeks]


def _publish_week_by_week(
    df: DataFrame, table: str, timestamp: Column, output: Folder
) -> list[str]:
    """Publish each week in a separate job to isolate failures."""
    week_by_dataset = {
        dataset_name(table, week): week
        for (week,) in df.select(_week_start(timestamp)).distinct().collect()
    }

    def publish_dataset(dataset: str) -> None:
        publish_week(
            df.filter(_is_in_week(timestamp, week_by_dataset[dataset])),
            table,
            week_by_dataset[dataset],
            output,
        )

    return list(run_parallel(output.spark, sorted(week_by_dataset), publish_dataset))
