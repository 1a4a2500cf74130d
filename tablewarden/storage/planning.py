"""Prioritization and scheduling of table rebuilds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, hour, lit, sequence

from tablewarden.functions.numbers import INTEGER_DECIMAL_TYPE
from tablewarden.operators.combine import join_lookup
from tablewarden.operators.ranking import greatest_per_key
from tablewarden.operators.running import RunningAggregate, with_running
from tablewarden.plans.checkpoints import materialize
from tablewarden.storage.catalog import (
    MONITOR,
    OPTIMIZE_NOW,
    REVIEW,
    TABLE_KEYS,
    filter_base_tables,
    get_latest_snapshot,
    tier,
    total_bytes,
    find_rebuild_candidates,
)
from tablewarden.workload.events import deduplicate_events


def rank_by_reclaimable_space(catalog: DataFrame) -> DataFrame:
    """Rank each server's tables by reclaimable space, with running totals of bytes freed and rewritten."""
    tables = materialize(
        filter_base_tables(get_latest_snapshot(catalog))
        .select(
            *TABLE_KEYS,
            tier().alias("tier"),
            col("data_free").cast(INTEGER_DECIMAL_TYPE).alias("free"),
            total_bytes().cast(INTEGER_DECIMAL_TYPE).alias("total"),
        )
        .filter(col("tier").isin(OPTIMIZE_NOW.name, REVIEW.name, MONITOR.name))
    )
    running_totals = {
        "step_no": RunningAggregate(F.sum, lit(1)),
        "freed_bytes": RunningAggregate(F.sum, col("free")),
        "rewritten_bytes": RunningAggregate(F.sum, col("total")),
    }
    ranked = with_running(
        tables,
        ["instance"],
        [desc("free"), "total", "table_schema", "table_name"],
        running_totals,
    )
    reclaimable = tables.groupBy("instance").agg(
        F.sum("free").cast("double").alias("reclaimable")
    )
    return join_lookup(ranked, reclaimable, ["instance"]).select(
        *TABLE_KEYS,
        "tier",
        *running_totals,
        (col("freed_bytes").cast("double") / col("reclaimable")).alias("freed_share"),
    )


def find_quiet_hours(catalog: DataFrame, events: DataFrame) -> DataFrame:
    """Find the hour of day with the fewest events for each rebuild candidate, breaking ties by server activity."""
    table_activity = (
        deduplicate_events(
            events,
            "object_schema",
            "object_name",
            hour("started_at").alias("quiet_hour"),
        )
        .withColumnsRenamed(
            {"object_schema": "table_schema", "object_name": "table_name"}
        )
        .groupBy(*TABLE_KEYS, "quiet_hour")
        .agg(count("*").alias("table_events"))
        .transform(materialize)
    )
    server_activity = table_activity.groupBy("instance", "quiet_hour").agg(
        F.sum("table_events").alias("server_events")
    )
    sort_cols = ["table_events", "server_events", "quiet_hour"]
    candidate_hours = (
        find_rebuild_candidates(get_latest_snapshot(catalog))
        .select(*TABLE_KEYS, explode(sequence(lit(0), lit(23))).alias("quiet_hour"))
        .transform(join_lookup, server_activity, ["instance", "quiet_hour"], "left")
        .join(table_activity, [*TABLE_KEYS, "quiet_hour"], "left")
        .fillna(0, sort_cols)
        .select(*TABLE_KEYS, "quiet_hour", "table_events", "server_events")
    )
    return greatest_per_key(
        candidate_hours, TABLE_KEYS, [-col(name) for name in sort_cols]
    )
