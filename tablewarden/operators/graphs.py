"""Reachability and cycle detection across many directed graphs.

The input is a table of edges from ``source`` to ``target`` (both bigint), with one graph per value of
``keys``. Graph sizes are checked first. Graphs that fit in a task are searched in memory after a single
shuffle; larger ones use distributed joins, which give the same result.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from tablewarden.operators import small_graphs
from tablewarden.operators.combine import join_lookup, union_all
from tablewarden.operators.forest import find_roots
from tablewarden.plans.checkpoints import materialize, materialize_and_measure
from tablewarden.plans.sizing import MAX_GRAPH_EDGES, split_by_hot_keys

# Serialize the search functions with the task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(small_graphs)

# Target number of edge traversals per task, used to distribute sinks across tasks.
# The search for one sink traverses each edge of a branch node (out-degree > 1) at most once.
_STEPS_PER_TASK = 5_000_000
# Trimming repeats as long as it retains at most this fraction of the edges.
_FAST_SHRINK_RATIO = 0.8


def compute_sink_reachability(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return reachability statistics for each ``sink``, a node with no outgoing edges.

    ``direct`` counts the nodes with an edge to it, ``total`` those with a path to it, and ``depth`` is the
    length of the longest of their shortest paths.
    """
    fields = "sink bigint, direct bigint, total bigint, depth int"

    def solve_in_tasks(graphs: DataFrame) -> DataFrame:
        return _search_in_tasks(
            _split_by_sinks(graphs),
            keys,
            fields,
            small_graphs.sink_reach,
            "part",
            "parts",
        )

    return _dispatch_by_graph_size(
        edges, keys, solve_in_tasks, _sink_reachability_by_joins
    )


def find_cycle_members(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per ``node`` on a cycle.

    ``component`` is the minimum node ID of its strongly connected component, which has ``size`` nodes.
    """
    fields = "node bigint, component bigint, size bigint"
    solve_in_tasks = partial(
        _search_in_tasks, keys=keys, fields=fields, search=small_graphs.cycle_members
    )
    return _dispatch_by_graph_size(edges, keys, solve_in_tasks, _cycle_members_by_joins)


def _dispatch_by_graph_size(
    edges: DataFrame,
    keys: Sequence[str],
    solve_in_tasks: Callable[[DataFrame], DataFrame],
    solve_by_joins: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    small_df, large_df = split_by_hot_keys(
        edges.select(*keys, "source", "target"), keys, MAX_GRAPH_EDGES
    )
    if large_df is not None:
        # A graph may exceed the limit only because of duplicate edges.
        deduped_small_df, large_df = split_by_hot_keys(
            materialize(large_df.distinct()), keys, MAX_GRAPH_EDGES
        )
        small_df = small_df.unionByName(deduped_small_df)
    result = solve_in_tasks(
        small_df.groupBy(*keys).agg(
            collect_set(struct("source", "target")).alias("edges")
        )
    )
    return (
        result
        if large_df is None
        else result.unionByName(solve_by_joins(large_df, keys))
    )


def _search_in_tasks(
    graphs: DataFrame,
    keys: Sequence[str],
    fields: str,
    search: Callable[..., Iterator[tuple]],
    *arguments: str,
) -> DataFrame:
    """Apply ``search`` to each row's ``edges``, converting only one graph at a time to Python objects."""
    result_type = ArrayType(StructType.fromDDL(fields))

    @arrow_udf(result_type)
    def search_batch(*columns: pa.Array) -> pa.Array:
        rows = ([value.as_py() for value in row] for row in zip(*columns))
        results = [
            list(search(zip(sources, targets), *args))
            for sources, targets, *args in rows
        ]
        return pa.array(results, to_arrow_type(result_type))

    return graphs.select(
        *keys, inline(search_batch("edges.source", "edges.target", *arguments))
    )


def _split_by_sinks(graphs: DataFrame) -> DataFrame:
    """Replicate each graph per ``part`` of its sinks. Only graphs with many sinks and branch nodes are split."""
    num_sinks = size(array_except("edges.target", "edges.source")).cast("long")
    extra_edges = size("edges") - size(array_distinct("edges.source"))
    num_tasks = int(graphs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = graphs.withColumn(
        "parts",
        least(floor(num_sinks * extra_edges / _STEPS_PER_TASK) + 1, lit(num_tasks)),
    )
    parts = df.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    return parts.where("parts = 1").unionByName(
        parts.where("parts > 1").repartition(num_tasks)
    )


def _sink_reachability_by_joins(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Contract chains into the branch node or sink they lead to, then find shortest paths on the contracted graph."""
    out_degrees = materialize(
        edges.groupBy(*keys, col("source").alias("node")).agg(
            count("*").alias("degree"), F.min("target").alias("parent")
        )
    )
    chains = find_roots(out_degrees.where("degree = 1").drop("degree"), keys)
    branch_nodes = out_degrees.where("degree > 1").select(
        *keys, col("node").alias("source")
    )
    weighted_edges = materialize(
        edges.join(branch_nodes, [*keys, "source"], "semi")
        .join(chains.withColumnRenamed("node", "target"), [*keys, "target"], "left")
        .select(
            *keys,
            "source",
            coalesce("top", "target").alias("node"),
            (coalesce("distance", lit(0)) + 1).alias("length"),
        )
    )
    sinks = materialize(
        edges.groupBy(*keys, col("target").alias("node"))
        .agg(count("*").alias("direct"))
        .join(out_degrees, [*keys, "node"], "anti")
        .withColumnRenamed("node", "sink")
    )
    chain_stats = chains.groupBy(*keys, col("top").alias("node")).agg(
        count("*").alias("tail_nodes"), F.max("distance").alias("tail_depth")
    )
    return (
        _shortest_paths(sinks, weighted_edges, keys)
        .join(chain_stats, [*keys, "node"], "left")
        .fillna(0, ["tail_nodes", "tail_depth"])
        .groupBy(*keys, "sink")
        .agg(
            (F.sum(col("tail_nodes") + 1) - 1).alias("total"),
            F.max(col("distance") + col("tail_depth")).alias("depth"),
        )
        .join(sinks, [*keys, "sink"])
    )


def _shortest_paths(
    sinks: DataFrame, weighted_edges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the ``distance`` from each ``node`` to each ``sink`` it reaches, relaxing only newly improved paths."""
    paths = sinks.select(
        *keys,
        "sink",
        col("sink").alias("node"),
        lit(0).alias("distance"),
        lit(True).alias("improved"),
    )
    num_improved = 1
    while num_improved:
        extended_paths = (
            paths.where("improved")
            .join(weighted_edges, [*keys, "node"])
            .withColumns(
                {"node": col("source"), "distance": col("distance") + col("length")}
            )
            .select(*paths.columns)
        )
        best_paths = (
            extended_paths.unionByName(paths.withColumn("improved", lit(False)))
            .groupBy(*keys, "sink", "node")
            .agg(F.min(struct("distance", "improved")).alias("best"))
            .select(*keys, "sink", "node", "best.*")
        )
        paths, num_improved = materialize_and_measure(best_paths, count_if("improved"))
    return paths


def _cycle_members_by_joins(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find cycle members after trimming edges that have no predecessor or no successor.

    A graph that shrinks quickly is dispatched again, as it may now fit in a task. Otherwise, use label propagation.
    """
    has_input = edges.select(*keys, col("target").alias("source")).distinct()
    has_output = edges.select(*keys, col("source").alias("target")).distinct()
    inner = join_lookup(
        join_lookup(edges, has_input, [*keys, "source"], "semi"),
        has_output,
        [*keys, "target"],
        "semi",
    )
    trimmed, num_remaining = materialize_and_measure(inner, count("*"))
    if num_remaining <= _FAST_SHRINK_RATIO * edges.count():
        return find_cycle_members(trimmed, keys)
    return _cycle_members_by_labels(trimmed, keys)


def _cycle_members_by_labels(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find cycle members by labelling each node with the minimum node ID reachable forward and backward.

    When the two labels match, they identify the node's component. Edges between differently labelled
    nodes cannot be on a cycle and are dropped, splitting the rest into subgraphs that are labelled again.
    """
    members = []
    num_remaining = 1
    while num_remaining:
        labels = _propagate_min_labels(edges, keys)
        inner = edges.join(
            labels.withColumnRenamed("node", "source"), [*keys, "source"]
        ).join(
            labels.withColumnRenamed("node", "target"),
            [*keys, "target", "ahead", "behind"],
            "semi",
        )
        is_resolved = col("ahead") == col("behind")
        inner, num_remaining = materialize_and_measure(inner, count_if(~is_resolved))
        members.append(
            inner.where(is_resolved)
            .select(*keys, "source", "ahead")
            .toDF(*keys, "node", "component")
        )
        edges = inner.where(~is_resolved).select(*keys, "source", "target")
    nodes = union_all(members).distinct()
    sizes = nodes.groupBy(*keys, "component").agg(count("*").alias("size"))
    return join_lookup(nodes, sizes, [*keys, "component"])


def _propagate_min_labels(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the minimum node ID reachable forward (``ahead``) and backward (``behind``) from each ``node``."""
    forward = edges.select(*keys, lit(True), "source", "target")
    backward = edges.select(*keys, lit(False), "target", "source")
    graph_keys = [*keys, "forward"]
    arcs = forward.union(backward).toDF(*graph_keys, "node", "via")

    # Each node reads labels from its neighbours, from its current label node, and from a jump pointer
    # (the scout column) whose distance doubles every iteration.
    labels = (
        union_all([arcs, arcs.select(*graph_keys, col("via").alias("node"))])
        .groupBy(*graph_keys, "node")
        .agg(coalesce(F.min("via"), "node").alias("scout"))
        .withColumn("label", least("node", "scout"))
    )
    num_changed = 1
    while num_changed:
        links = union_all(
            [
                arcs,
                labels.select(
                    *graph_keys, "node", explode(array("label", "scout")).alias("via")
                ),
            ]
        )
        candidates = links.join(
            labels.withColumnRenamed("node", "via"), [*graph_keys, "via"]
        )
        prev = labels.select(
            *graph_keys,
            "node",
            col("label").alias("old_label"),
            col("scout").alias("old_scout"),
        )
        updated = (
            candidates.join(prev, [*graph_keys, "node"])
            .groupBy(*graph_keys, "node", "old_label")
            .agg(
                F.min("label").alias("label"),
                F.min(when(col("via") == col("old_scout"), col("scout"))).alias(
                    "scout"
                ),
            )
        )
        labels, num_changed = materialize_and_measure(
            updated, count_if(col("label") < col("old_label"))
        )
        labels = labels.drop("old_label")
    return labels.groupBy(*keys, "node").agg(
        F.min(when(col("forward"), col("label"))).alias("ahead"),
        F.min(when(~col("forward"), col("label"))).alias("behind"),
    )
