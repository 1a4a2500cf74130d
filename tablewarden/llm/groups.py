"""Group linked rows into connected components of near duplicates, without enumerating the pairs in a component.

Rows that must have the same links, such as exact duplicates, form an *equivalence class*, and only classes are
compared. A task that finds links reports one row per class: its link count and one edge that preserves connectivity.

Classes that are all close enough to one centre are guaranteed to link with each other. They form a *clique*, whose
links are counted without pairwise comparison, so a dense cluster of near duplicates costs no more than the same
number of other rows.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    unhex,
    when,
)

from tablewarden.operators.combine import join_lookup
from tablewarden.plans.checkpoints import materialize
from tablewarden.plans.scratch import Store
from tablewarden.plans.sizing import fits_broadcast

LINK_REPORT_SCHEMA = "key binary, first_id long, root long, links long"


class EquivalenceClasses(NamedTuple):
    """The key, minimum id and row count of each equivalence class in one task."""

    keys: pa.Array
    first_ids: np.ndarray
    weights: np.ndarray


def build_link_report(
    classes: EquivalenceClasses, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Aggregate the links between the classes at indices ``left`` and ``right`` into ``LINK_REPORT_SCHEMA`` rows."""
    num_classes = len(classes.weights)
    link_counts = np.bincount(left, classes.weights[right], num_classes) + np.bincount(
        right, classes.weights[left], num_classes
    )
    components = _find_local_components(num_classes, left, right)
    min_ids = classes.first_ids.copy()
    np.minimum.at(min_ids, components, classes.first_ids)
    report = {
        "key": classes.keys,
        "first_id": classes.first_ids,
        "root": min_ids[components],
        "links": link_counts.astype(int),
    }
    return pa.record_batch(report).filter(pa.array(link_counts > 0))


def find_hot_bucket_leaders(
    buckets_df: DataFrame, max_bucket_size: int, store: Store
) -> DataFrame | None:
    """Return (key, leader) for each class in a bucket larger than ``max_bucket_size``, or None if there are none.

    The ``place`` column identifies the bucket. Each hot bucket's candidate is its class with the highest ``merit``,
    and a class's leader is the best candidate across its buckets. A cluster that spans overlapping buckets therefore
    still gets a single leader.
    """
    hot_counts_df = (
        buckets_df.groupBy("place").count().filter(col("count") > max_bucket_size)
    )
    if (hot_buckets_df := store(hot_counts_df)).isEmpty():
        return None
    members_df = store(
        join_lookup(
            buckets_df,
            hot_buckets_df,
            ["place"],
            "semi",
            is_small=fits_broadcast(hot_buckets_df),
        )
    )
    candidates_df = members_df.groupBy("place").agg(
        F.max(struct("merit", "key")).alias("nominee")
    )
    return store(
        join_lookup(members_df, candidates_df, ["place"])
        .groupBy("key")
        .agg(F.max("nominee")["key"].alias("leader"))
    )


def build_clique_reports(classes_df: DataFrame) -> DataFrame:
    """Build ``LINK_REPORT_SCHEMA`` rows for the links within each clique, skipping classes with a null ``clique``."""
    members_df = classes_df.dropna(subset="clique")
    cliques_df = members_df.groupBy("clique").agg(
        F.min("first_id").alias("root"), F.sum("weight").alias("rows")
    )
    link_count = (col("rows") - col("weight")).alias("links")
    return join_lookup(members_df, cliques_df, ["clique"]).select(
        "key", "first_id", "root", link_count
    )


def assign_components(
    members_df: DataFrame, classes_df: DataFrame, reports_df: DataFrame, store: Store
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``members_df`` (id, key, ...) and materialize the result.

    ``classes_df`` has key, first_id, weight and ``cohesive``, which flags classes whose own rows link with each other.
    Each link between classes must appear in ``reports_df`` exactly once. A member with a null key has no links.
    """
    reports_df = store(reports_df)
    roots_df = connected_components(reports_df.select("first_id", "root"), store).toDF(
        "first_id", "root"
    )
    inter_class_links_df = reports_df.groupBy("key").agg(F.sum("links").alias("links"))
    intra_class_links = when(col("cohesive"), col("weight") - 1).otherwise(0)
    linked_df = (
        classes_df.join(inter_class_links_df, "key", "left")
        .withColumn("n_links", intra_class_links + coalesce("links", lit(0)))
        .filter(col("n_links") > 0)
        .join(roots_df, "first_id", "left")
        .select("key", "n_links", coalesce("root", "first_id").alias("component_id"))
    )
    # Salt null join keys with values that match nothing, to avoid skewing those rows into one task.
    salted_df = members_df.withColumn("key", coalesce("key", unhex(F.hex("id"))))
    output_columns = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": coalesce("component_id", "id"),
    }
    return materialize(
        join_lookup(salted_df, linked_df, ["key"], "left")
        .withColumns(output_columns)
        .drop("key")
    )


def connected_components(edges_df: DataFrame, store: Store) -> DataFrame:
    """Return (node, root) for each non-root node of the two-column ``edges_df``. A root is a component's minimum node.

    Large-star and small-star steps alternate until every component is a star (Kiveris et al., 2014). Both only
    compute minima, which are partially aggregated before the shuffle, so no task collects all the neighbours of a
    high-degree node.
    """
    edges_df = store(_canonicalize_edges(edges_df))
    while not _is_star_forest(edges_df):
        edges_df = store(_small_star(_large_star(edges_df)))
    return edges_df.toDF("node", "root")


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoint_columns = edges_df.columns
    oriented_df = edges_df.select(
        greatest(*endpoint_columns).alias("high"), least(*endpoint_columns).alias("low")
    )
    return oriented_df.filter(col("high") != col("low")).distinct()


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined_df = join_lookup(
        edges_df, _find_min_neighbours(edges_df).toDF("low", "lowest"), ["low"], "left"
    )
    return _canonicalize_edges(
        joined_df.select("high", coalesce("lowest", "low").alias("low"))
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _canonicalize_edges(
        join_lookup(edges_df, _find_min_neighbours(edges_df), ["high"]).select(
            source_node.alias("node"), "lowest"
        )
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        ((F.max("is_high") == 1) & (count("*") > 1)).alias("unsettled")
    )
    return nodes_df.filter("unsettled").count() == 0


def _find_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node index in each node's connected component."""
    parents = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    return parents
