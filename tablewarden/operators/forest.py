"""Root lookup for forests stored as parent links."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, struct

from tablewarden.operators.combine import union_all
from tablewarden.plans.checkpoints import materialize_and_measure


def find_roots(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find each node's root by following ``links`` from ``node`` to ``parent`` within ``keys``.

    Each node must have at most one parent. The result has the link's other columns, the root (``top``)
    and the ``distance`` to it. Nodes that are on or lead into a cycle have no root and are omitted.

    Uses pointer jumping: each iteration doubles the distance covered, so a chain of a million links
    takes twenty joins. ``links`` is read twice.
    """
    other_cols = [
        name for name in links.columns if name not in (*keys, "node", "parent")
    ]
    pending = links.withColumnRenamed("parent", "top").withColumns(
        {"distance": lit(1), "_done": lit(False)}
    )
    resolved: list[DataFrame] = []
    while True:
        ancestors = union_all([pending, *resolved]).select(
            *keys,
            col("node").alias("top"),
            struct("top", "distance", "_done").alias("_next"),
        )
        updated, counts = materialize_and_measure(
            pending.join(ancestors, [*keys, "top"], "left").select(
                *keys,
                "node",
                *other_cols,
                coalesce("_next.top", "top").alias("top"),
                (col("distance") + coalesce("_next.distance", lit(0))).alias(
                    "distance"
                ),
                coalesce("_next._done", lit(True)).alias("_done"),
            ),
            struct(
                count_if("_done").alias("arrived"),
                count_if(~col("_done")).alias("climbing"),
            ),
        )
        resolved.append(updated.filter("_done"))
        pending = updated.filter(~col("_done"))
        # If an iteration resolves no nodes, all remaining nodes are on or lead into a cycle.
        if not counts.climbing or not counts.arrived:
            return union_all(resolved).drop("_done")
