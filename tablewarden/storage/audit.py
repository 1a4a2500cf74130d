"""Fleet storage audit: classify every table and generate rebuild and recheck lists."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablewarden.plans.checkpoints import materialize
from tablewarden.plans.parallel import run_parallel
from tablewarden.sources.files import Folder, publish_parquet
from tablewarden.storage import reports
from tablewarden.storage.catalog import (
    MONITOR,
    TABLE_KEYS,
    filter_base_tables,
    is_log_like,
    get_latest_snapshot,
    size_measures,
    tier,
)
from tablewarden.storage.history import recheck_due


class AuditResults(NamedTuple):
    """Audit outputs, each stored in a directory named after its field."""

    tables: DataFrame
    summary: DataFrame
    optimize_statements: DataFrame
    recheck_list: DataFrame


def run_audit(catalog_df: DataFrame, output: Folder) -> AuditResults:
    """Audit each server's latest snapshot. Rebuild statements are saved for manual review and never executed."""
    latest_df = materialize(filter_base_tables(get_latest_snapshot(catalog_df)))
    tables_df = latest_df.select(
        *TABLE_KEYS,
        "snapshot_ts",
        "engine",
        *size_measures(),
        tier().alias("tier"),
        is_log_like().alias("is_log_like")
    )
    results = AuditResults(
        tables=tables_df,
        summary=reports.summarize_tiers(latest_df),
        optimize_statements=reports.generate_rebuild_statements(latest_df),
        recheck_list=tables_df.filter(col("tier") == MONITOR.name).withColumn(
            "recheck_due", recheck_due()
        ),
    )._asdict()
    return AuditResults(
        **run_parallel(
            output.spark,
            results,
            lambda name: publish_parquet(results[name], output / name),
        )
    )
