"""Attribute nested events to their enclosing statements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
    zeroifnull,
)

from tablewarden.operators.forest import find_roots
from tablewarden.plans.checkpoints import materialize
from tablewarden.workload.events import (
    EVENT_KEY,
    STAGE_PREFIX,
    STATEMENT_PREFIX,
    THREAD_KEY,
    WAIT_PREFIX,
    deduplicate_events,
    has_event_prefix,
    picos,
    picos_to_seconds,
    statements,
    total_picos,
)

_TOTAL_COLUMNS = ("children", "statements", "waited")
# Event key columns, with event_id first for faster sorting.
_EVENT_ID_FIRST = ["event_id", *THREAD_KEY]


def compute_time_breakdown(events: DataFrame) -> DataFrame:
    """Aggregate stage and wait counts and durations by statement digest and event name.

    The enclosing statement is either the event's parent or the parent of its enclosing stage.
    """
    stages_and_waits = deduplicate_events(
        events.filter(has_event_prefix(STAGE_PREFIX, WAIT_PREFIX)),
        "event_name",
        picos().alias("picos"),
        _parent_id(),
    )
    stages = deduplicate_events(
        events.filter(has_event_prefix(STAGE_PREFIX)), "nesting_event_id"
    ).withColumnsRenamed({"event_id": "parent_id", "nesting_event_id": "above_stage"})
    digests = statements(events, "digest_text").withColumnRenamed(
        "event_id", "statement_id"
    )
    return (
        stages_and_waits.join(stages, [*THREAD_KEY, "parent_id"], "left")
        .withColumn("statement_id", coalesce("above_stage", "parent_id"))
        .join(digests, [*THREAD_KEY, "statement_id"], "left")
        .groupBy("digest_text", "event_name")
        .agg(
            count("*").alias("event_count"),
            picos_to_seconds(total_picos("picos")).alias("total_sec"),
        )
    )


def rollup_to_roots(events: DataFrame) -> DataFrame:
    """Return each root event with totals aggregated over all of its descendants.

    An event whose parent is missing is also a root, flagged ``is_orphan``. Children are pre-aggregated into
    their parents, so only the few internal nodes (events with both a parent and children) need a root lookup.
    """
    nodes = materialize(_with_child_totals(events))
    # A row with child totals but no event name represents a missing parent. Edges to it are ignored.
    missing_parents = nodes.filter(col("event_name").isNull()).select(
        *THREAD_KEY, col("event_id").alias("parent")
    )
    child_nodes = nodes.dropna(subset="parent")
    top_level = nodes.filter(col("event_name").isNotNull() & col("parent").isNull())
    roots = top_level.unionByName(
        child_nodes.join(missing_parents, [*THREAD_KEY, "parent"], "semi")
    )

    internal_nodes = child_nodes.dropna(subset="children").join(
        missing_parents, [*THREAD_KEY, "parent"], "anti"
    )
    indirect_totals = (
        find_roots(
            internal_nodes.select(
                *THREAD_KEY, col("event_id").alias("node"), "parent", *_TOTAL_COLUMNS
            ),
            THREAD_KEY,
        )
        .groupBy(*THREAD_KEY, col("top").alias("event_id"))
        .agg(
            *(F.sum(name).alias(f"deeper_{name}") for name in _TOTAL_COLUMNS),
            F.max("distance").alias("distance"),
        )
    )
    descendant_count, nested_statements, wait_picos = (
        zeroifnull(name) + zeroifnull(f"deeper_{name}") for name in _TOTAL_COLUMNS
    )
    return roots.join(indirect_totals, _EVENT_ID_FIRST, "left").select(
        *EVENT_KEY,
        "event_name",
        "is_orphan",
        descendant_count.alias("descendant_count"),
        when(col("children").isNull(), 0)
        .otherwise(zeroifnull("distance") + 1)
        .alias("max_depth"),
        nested_statements.alias("nested_statements"),
        picos_to_seconds(wait_picos).alias("wait_sec"),
    )


def _with_child_totals(events: DataFrame) -> DataFrame:
    """Return each event with its ``parent`` ID and totals over its direct children, plus a row per missing parent.

    The log is scanned and deduplicated once. Each event is then grouped under both its own ID and its parent's.
    """
    parent_id = col("nesting_event_id")
    is_child = col("family") != col("event_id")
    event_columns = {
        "event_name": col("event_name"),
        "parent": when(parent_id < col("event_id"), parent_id),
        "is_orphan": parent_id.isNotNull(),
    }
    metrics = (
        lit(1),
        has_event_prefix(STATEMENT_PREFIX).cast("int"),
        col("picos").cast("double"),
    )
    return (
        deduplicate_events(
            events.withColumns(event_columns),
            *event_columns,
            when(has_event_prefix(WAIT_PREFIX), picos()).alias("picos"),
        )
        .withColumn("family", explode(array("event_id", "parent")))
        .dropna(subset="family")
        .groupBy("family", *THREAD_KEY)
        .agg(
            *(F.max(when(~is_child, col(name))).alias(name) for name in event_columns),
            *(
                F.sum(when(is_child, metric)).alias(name)
                for name, metric in zip(_TOTAL_COLUMNS, metrics)
            ),
        )
        .withColumnRenamed("family", "event_id")
    )


def _parent_id() -> Column:
    """Return the parent ID, falling back to the event's own ID for top-level events.

    The fallback matches no statement and avoids the skew that null join keys would cause.
    """
    return coalesce("nesting_event_id", "event_id").alias("parent_id")
