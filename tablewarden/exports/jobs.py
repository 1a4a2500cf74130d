"""Export jobs over a folder of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tablewarden.exports.weekly import describe_weeks, export_weeks
from tablewarden.operators.profile import profile_tables
from tablewarden.sources.files import output_folder
from tablewarden.sources.tables import read_table

SERVER_LOG_TABLES = ("perf_events", "lock_waits", "global_status")


def weekly_log_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    week_of: date | None = None,
) -> DataFrame:
    """Publish the three server log tables as weekly CSV datasets, and return a summary of each published dataset."""
    log_dfs = {name: read_table(spark, data_dir, name) for name in SERVER_LOG_TABLES}
    folder = output_folder(spark, output, "weekly")
    datasets = export_weeks(log_dfs, "collected_at", folder, week_of)
    summary_df = profile_tables(
        log_dfs,
        lambda table: describe_weeks(
            folder, datasets[table], log_dfs[table].schema, "collected_at"
        ),
    )
    return summary_df.select(
        "dataset_name", "table_name", "row_count", "first_collected", "last_collected"
    )
