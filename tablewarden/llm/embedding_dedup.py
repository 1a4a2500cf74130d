"""Near-duplicate vector detection by LSH collision counting on sorted one-dimensional projections (Huang et al., 2015).

Unit vectors that are close stay close under every random projection. Vectors are sorted along each projection, and
those in a window centred on a query collide with it. Cosine similarity is only computed for pairs that collide often
enough.

A window covers a fixed fraction of the vectors, so a large label is first partitioned into cells (LSH buckets) by
random hyperplanes, and each cell is searched by one task. This is repeated over several independent cuts (LSH tables).
Both the minimum collision count and the number of cuts are derived from the target recall. Vectors with a common
direction are mean-centred before partitioning, and clustered vectors get more hyperplanes.

A cell that is still oversized, such as a hot bucket of near duplicates, is split into tiles and searched by many tasks.
Vectors within half the threshold angle of a hot bucket's centroid form a clique and are never compared pairwise.
Since every link is counted, the rest of a hot bucket still costs one tile per 2,048 by 2,048 block of vectors.
"""

import json
import math
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tablewarden.functions.columns import named
from tablewarden.llm.arrays import lengths_to_offsets, list_array
from tablewarden.llm.groups import (
    LINK_REPORT_SCHEMA,
    EquivalenceClasses,
    build_clique_reports,
    find_hot_bucket_leaders,
    assign_components,
    build_link_report,
)
from tablewarden.llm.tasks import prepare_tasks
from tablewarden.operators.combine import join_lookup
from tablewarden.plans.checkpoints import materialize_and_measure
from tablewarden.plans.scratch import Store, scratch_tables
from tablewarden.plans.sizing import MAX_BROADCAST_ROWS, broadcast_if_small

_VECTOR_SPACE_KEYS = ["label", "dimensions"]
_CELL_KEYS = [*_VECTOR_SPACE_KEYS, "cut", "cell"]
# Upper bound on the floating-point error in a cosine.
_ROUNDING_TOLERANCE = 1e-9
# Approximate number of vectors sampled per label to choose its partitioning. Affects cost, but not recall.
VECTOR_SAMPLE_SIZE = 256
_INNER_FRACTION = 0.05
# A cell id uses one bit per hyperplane.
_MAX_HYPERPLANES = 62


@dataclass(frozen=True)
class LshSearch:
    """LSH parameters. A pair at ``threshold`` is found with probability at least ``recall``, higher for closer pairs.

    ``window`` is the half-width of the collision window, in multiples of the distance of a pair at the threshold.
    ``cell_vectors`` is the target maximum cell size. A task never holds much more than four times that many vectors.
    """

    threshold: float = 0.98
    recall: float = 0.999
    projections: int = 32
    window: float = 1.5
    cell_vectors: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")

    @property
    def least_collisions(self) -> int:
        """The highest collision count cutoff that uses at most half of the false-negative budget."""
        collision_prob = math.erf(self.window / math.sqrt(2))
        num_projections = self.projections
        miss_prob = 0.0
        for count in range(num_projections):
            miss_prob += (
                math.comb(num_projections, count)
                * collision_prob**count
                * (1 - collision_prob) ** (num_projections - count)
            )
            if miss_prob > (1 - self.recall) / 2:
                return count
        return num_projections

    @property
    def distance(self) -> float:
        """The Euclidean distance between two unit vectors at the similarity threshold."""
        return math.sqrt(2 - 2 * self.threshold)

    def cuts(self, num_planes: int, radius: float | None = None) -> int:
        """Return the number of cuts needed to stay within the other half of the false-negative budget.

        Each cut uses ``num_planes`` hyperplanes. They pass through the origin, or through a point that is at least
        ``radius`` away from one vector of the pair.
        """
        angle = (
            math.asin(self.distance / radius) if radius else math.acos(self.threshold)
        )
        same_cell_prob = (1 - angle / math.pi) ** num_planes
        return (
            math.ceil(math.log((1 - self.recall) / 2) / math.log1p(-same_cell_prob))
            if num_planes
            else 1
        )

    def cells(
        self, points: np.ndarray, num_planes: int, radius: float | None = None
    ) -> np.ndarray:
        """Return each point's cell id in every cut."""
        num_cuts = self.cuts(num_planes, radius)
        sign_bits = (
            points
            @ _generate_random_projections(
                points.shape[1], num_cuts * num_planes, 2 * self.seed + 1
            )
            > 0
        )
        return sign_bits.reshape(len(points), num_cuts, num_planes) @ (
            1 << np.arange(num_planes)
        )

    def cutting(self, sample: np.ndarray, num_vectors: int) -> "Cutting":
        """Choose the cheaper partitioning for ``num_vectors`` vectors, given a ``sample`` of their unit vectors."""
        (cost, num_planes), centroid = self._planes(sample, num_vectors), sample.mean(
            axis=0
        )
        radii = np.linalg.norm(sample - centroid, axis=1)
        if (radius := float(np.quantile(radii, _INNER_FRACTION))) > self.distance:
            directions = (sample - centroid)[radii > 0] / radii[radii > 0, None]
            centred_cost, centred_planes = self._planes(directions, num_vectors, radius)
            inner_cost, inner_planes = self._planes(
                sample, _INNER_FRACTION * num_vectors
            )
            if centred_cost + _INNER_FRACTION * inner_cost < cost:
                return Cutting(inner_planes, centred_planes, radius, centroid.tolist())
        return Cutting(num_planes)

    def _planes(
        self, directions: np.ndarray, num_vectors: float, radius: float | None = None
    ) -> tuple[float, int]:
        """Return the cost per vector and the number of hyperplanes needed to reach the target cell size.

        Hyperplanes cannot split a cluster of near duplicates, so fewer are used if that is cheaper. In each cut a
        vector is shuffled once, which costs as much as searching a full cell, and compared with the rest of its cell.
        """
        cosines = (directions @ directions.T)[np.triu_indices(len(directions), 1)].clip(
            -1, 1
        )
        same_side_probs = np.append(1 - np.arccos(cosines) / math.pi, 0.5)
        costs = []
        for num_planes in range(
            max(math.ceil(math.log2(num_vectors / self.cell_vectors)), 0),
            _MAX_HYPERPLANES + 1,
        ):
            expected_cell_size = num_vectors * np.mean(same_side_probs**num_planes)
            costs.append(
                (
                    self.cuts(num_planes, radius)
                    * (self.cell_vectors + expected_cell_size),
                    num_planes,
                )
            )
            if expected_cell_size <= self.cell_vectors:
                break
        return min(costs)

    def collisions(self, queries: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Count the projections on which each of ``others`` falls in the window around each of ``queries``."""
        projections = _generate_random_projections(
            queries.shape[1], self.projections, 2 * self.seed
        )
        half_width = self.window * self.distance
        counts = np.zeros(
            (len(queries), len(others)), np.min_scalar_type(self.projections)
        )
        ranks = np.empty(len(others), np.min_scalar_type(len(others)))
        for centres, points in zip((queries @ projections).T, (others @ projections).T):
            order = np.argsort(points)
            ranks[order] = np.arange(len(others))
            start, end = np.searchsorted(
                points[order], [centres - half_width, centres + half_width]
            ).astype(ranks.dtype)
            # Ranks are unsigned, so a rank before the window wraps around and fails the range check.
            counts += (ranks - start[:, None] < (end - start)[:, None]).view(np.uint8)
        return counts


class Cutting(NamedTuple):
    """One label's partitioning: ``planes`` hyperplanes through the origin, or ``centred_planes`` through ``centre``.

    After centring, two close vectors within ``radius`` of the centre can point in any direction, so those few vectors
    are partitioned both ways.
    """

    planes: int = 0
    centred_planes: int = 0
    radius: float | None = None
    centre: list[float] | None = None

    def cells(self, units: np.ndarray, search: LshSearch) -> pa.ListArray:
        """Return each vector's cell id in every cut that applies to it."""
        cell_ids = search.cells(units, self.planes)
        cut_counts = np.full(len(units), cell_ids.shape[1])
        if self.radius:
            centred_cell_ids = search.cells(
                centred_vectors := units - self.centre, self.centred_planes, self.radius
            )
            cut_counts = centred_cell_ids.shape[1] + cut_counts * (
                np.linalg.norm(centred_vectors, axis=1) < self.radius
            )
            cell_ids = np.hstack([centred_cell_ids, cell_ids])
        return list_array(
            cell_ids[np.arange(cell_ids.shape[1]) < cut_counts[:, None]],
            lengths_to_offsets(cut_counts),
        )


def group_similar_embeddings(
    df: DataFrame,
    search: LshSearch = LshSearch(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Group near-duplicate embeddings, returning each row's integer id, ``n_links``, ``component_id`` and ``kept``.

    Rows with the same label (all rows, without a ``label_column``) and dimensionality are linked if the search finds
    them and their double-precision cosine similarity is at least the threshold. ``component_id`` is the minimum id in
    the row's connected component, and the row with that id is marked ``kept``.

    A row has no links if its id or label is null, or its vector is null, empty, zero, or has a null or non-finite
    component. Identical vectors, including duplicate rows, are always linked and are deduplicated before the search.
    Other columns are ignored, and empty input gives an empty result.
    """
    prepare_tasks(df.sparkSession)
    keyed_df = df.select(
        named(id_column).cast("long").alias("id"),
        (named(label_column) if label_column else lit(0)).alias("label"),
        named(vector_column).alias("vector"),
    ).withColumn("key", _key())
    with scratch_tables(df.sparkSession) as store:
        classes = store(
            keyed_df.filter(col("key").isNotNull())
            .groupBy("key", "label", size("vector").alias("dimensions"))
            .agg(
                F.min("id").alias("first_id"),
                F.count("*").alias("weight"),
                first("vector").alias("vector"),
            )
        )
        part_vectors = 2 * search.cell_vectors
        bucketed_df = _with_cliques(
            store(_with_cells(classes, search)), search.threshold, part_vectors, store
        )
        reports_df = (
            _tiles(bucketed_df, part_vectors)
            .groupBy(*_CELL_KEYS, "low_part", "high_part")
            .applyInArrow(lambda tile: _search_tile(tile, search), LINK_REPORT_SCHEMA)
            .union(build_clique_reports(bucketed_df))
        )
        components_df = assign_components(
            keyed_df.select("id", "key"),
            classes.withColumn("cohesive", lit(True)),
            reports_df,
            store,
        )
    is_representative = col("id").eqNullSafe(col("component_id"))
    return components_df.select(
        col("id").alias(id_column),
        "n_links",
        "component_id",
        is_representative.alias("kept"),
    )


def _key() -> Column:
    """Return a 128-bit hash of a row's label and vector, or null if the row cannot be linked."""
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = (
        col("id").isNotNull()
        & col("label").isNotNull()
        & is_finite
        & exists("vector", lambda x: x != 0)
    )
    hex_hashes = (
        lpad(F.hex(xxhash64(lit(seed), "label", "vector")), 16, "0") for seed in (1, 2)
    )
    return when(is_valid, unhex(concat(*hex_hashes)))


def _with_cells(classes: DataFrame, search: LshSearch) -> DataFrame:
    """Add a ``cells`` column with one cell id per cut. A label that fits in one cell is not partitioned."""

    def choose_partitioning(sample: pa.Table) -> pa.Table:
        unit_vectors = _to_unit_vectors(
            sample.sort_by("key")["vector"].combine_chunks()
        )
        partitioning_json = json.dumps(
            search.cutting(unit_vectors, sample["count"][0].as_py())
        )
        return sample.select(_VECTOR_SPACE_KEYS)[:1].append_column(
            "cutting", pa.array([partitioning_json])
        )

    @arrow_udf("array<long>")
    def assign_cells(vectors: pa.Array, partitionings: pa.Array) -> pa.Array:
        group_keys = np.stack(
            [vectors.value_lengths(), partitionings.dictionary_encode().indices], axis=1
        )
        row_indices, cell_arrays = [], []
        for group_key in np.unique(group_keys, axis=0):
            row_indices.append(np.flatnonzero((group_keys == group_key).all(axis=1)))
            partitioning = Cutting(
                *json.loads(partitionings[row_indices[-1][0]].as_py())
            )
            cell_arrays.append(
                partitioning.cells(
                    _to_unit_vectors(vectors.take(row_indices[-1])), search
                )
            )
        return pa.concat_arrays(cell_arrays).take(
            np.argsort(np.concatenate(row_indices))
        )

    large_labels_df = (
        classes.groupBy(*_VECTOR_SPACE_KEYS)
        .count()
        .filter(col("count") > search.cell_vectors)
    )
    large_labels_df, total_dimensions = materialize_and_measure(
        large_labels_df, F.sum("dimensions")
    )
    with_partitioning_df = classes.withColumn("cutting", lit(None).cast("string"))
    if total_dimensions:
        is_small = total_dimensions <= MAX_BROADCAST_ROWS.of(classes.sparkSession)
        with_counts_df = join_lookup(
            classes, large_labels_df, _VECTOR_SPACE_KEYS, is_small=is_small
        )
        grouped_samples = with_counts_df.filter(
            pmod(xxhash64("key"), "count") < VECTOR_SAMPLE_SIZE
        ).groupBy(*_VECTOR_SPACE_KEYS)
        partitionings_df = grouped_samples.applyInArrow(
            choose_partitioning,
            with_partitioning_df.select(*_VECTOR_SPACE_KEYS, "cutting").schema,
        )
        with_partitioning_df = join_lookup(
            classes, partitionings_df, _VECTOR_SPACE_KEYS, "left", is_small
        )
    return with_partitioning_df.withColumn(
        "cells", assign_cells("vector", coalesce("cutting", lit("[]")))
    ).drop("cutting")


def _with_cliques(
    placed: DataFrame, threshold: float, max_bucket_size: int, store: Store
) -> DataFrame:
    """Add a ``clique`` id to vectors so close to their hot bucket's centroid that every pair of them must link."""
    buckets_df = _explode_cells(placed).select(
        "key", lit(0).alias("merit"), struct(*_CELL_KEYS).alias("place")
    )
    leaders_df = find_hot_bucket_leaders(buckets_df, max_bucket_size, store)
    if leaders_df is None:
        return placed.withColumn("clique", lit(None).cast("long"))

    @arrow_udf("array<double>")
    def normalize(vectors: pa.Array) -> pa.Array:
        return pa.array(
            [_to_unit_vectors(vectors[i : i + 1])[0] for i in range(len(vectors))]
        )

    def filter_near_centroid(
        df: DataFrame, reference_df: DataFrame, max_angle: float
    ) -> DataFrame:
        """Keep rows within ``max_angle`` of the centroid of the ``reference_df`` rows that share their leader."""
        sums_df = (
            reference_df.select("leader", posexplode("unit"))
            .groupBy("leader", "pos")
            .agg(F.sum("col").alias("sum"))
        )
        centroids_df = sums_df.groupBy("leader").agg(
            sort_array(collect_list(struct("pos", "sum")))["sum"].alias("centre"),
            sqrt(F.sum(col("sum") ** 2)).alias("length"),
        )
        dot_product = aggregate(
            zip_with("unit", "centre", lambda a, b: a * b),
            lit(0.0),
            lambda acc, x: acc + x,
        )
        cliques_df = store(
            centroids_df.withColumn("clique", monotonically_increasing_id())
        )
        return join_lookup(df, cliques_df, ["leader"]).filter(
            dot_product > (math.cos(max_angle) + _ROUNDING_TOLERANCE) * col("length")
        )

    # Unrelated vectors in a hot bucket would bias its centroid, so recompute it without these outliers.
    members_df = store(
        placed.join(leaders_df, "key").select(
            "key", "leader", normalize("vector").alias("unit")
        )
    )
    clique_members_df = filter_near_centroid(
        members_df,
        filter_near_centroid(members_df, members_df, math.pi / 4).drop("clique"),
        math.acos(threshold) / 2,
    )
    return placed.join(
        broadcast_if_small(store(clique_members_df.select("key", "clique"))),
        "key",
        "left",
    )


def _explode_cells(placed: DataFrame) -> DataFrame:
    return placed.select("*", posexplode("cells").alias("cut", "cell"))


def _tiles(placed: DataFrame, part_vectors: int) -> DataFrame:
    """Assign each vector to a ``part`` of its cell in every cut, and replicate it to each tile that uses that part.

    A tile is a pair of parts, and most cells have a single part. Each clique gets its own parts, which are numbered
    after the non-clique parts and never compared with each other.
    """
    exploded_df = _explode_cells(placed).fillna(-1, "clique")
    group_keys = [*_CELL_KEYS, "clique"]
    cell_window = Window.partitionBy(*_CELL_KEYS)
    split_cells_df = (
        exploded_df.groupBy(*group_keys)
        .agg(ceil(F.count("*") / part_vectors).alias("own"))
        .withColumns(
            {
                "end": F.sum("own").over(cell_window.orderBy("clique")),
                "all": F.sum("own").over(cell_window),
            }
        )
        .filter(col("all") > 1)
    )
    start_part = col("end") - col("own")
    end_part = col("end")

    def build_part_range(start: Column, stop: Column) -> Column:
        return when(start < stop, sequence(start, stop - 1)).otherwise(array())

    paired_parts = concat(
        build_part_range(
            lit(0), when(col("clique") < 0, end_part).otherwise(start_part)
        ),
        build_part_range(end_part, col("all")),
    )
    return (
        exploded_df.join(broadcast_if_small(split_cells_df), group_keys, "left")
        .fillna(1, ["own", "end", "all"])
        .withColumn("part", start_part + pmod(xxhash64("key"), "own"))
        .withColumn("other", explode(paired_parts))
        .withColumns(
            {"low_part": least("part", "other"), "high_part": greatest("part", "other")}
        )
        .withColumn("earlier_cells", F.slice("cells", 1, "cut"))
        .drop("clique", "own", "end", "all", "other", "cells")
    )


def _search_tile(tile: pa.Table, search: LshSearch) -> pa.Table:
    unit_vectors = _to_unit_vectors(tile["vector"].combine_chunks())
    part_ids = tile["part"].to_numpy()
    low_part = tile["low_part"][0].as_py()
    high_part = tile["high_part"][0].as_py()
    query_indices = np.flatnonzero(part_ids == low_part)
    other_indices = np.flatnonzero(part_ids == high_part)

    candidate_mask = (
        search.collisions(unit_vectors[query_indices], unit_vectors[other_indices])
        >= search.least_collisions
    )
    if low_part == high_part:
        candidate_mask = np.triu(candidate_mask, 1)
    left, right = np.nonzero(candidate_mask)
    # Deduplicate across cuts: count a pair only in the first cut where it shares a cell.
    for cell_ids in _to_matrix(tile["earlier_cells"].combine_chunks()).T:
        in_different_cells = (
            cell_ids[query_indices][left] != cell_ids[other_indices][right]
        )
        left = left[in_different_cells]
        right = right[in_different_cells]

    # In a hot bucket, where most pairs are candidates, one matrix product is cheaper than per-pair dot products.
    if len(left) * unit_vectors.shape[1] > candidate_mask.size:
        cosines = (unit_vectors[query_indices] @ unit_vectors[other_indices].T)[
            left, right
        ]
    else:
        cosines = np.einsum(
            "ij,ij->i",
            unit_vectors[query_indices[left]],
            unit_vectors[other_indices[right]],
        )
    left = left[cosines >= search.threshold]
    right = right[cosines >= search.threshold]
    classes = EquivalenceClasses(
        tile["key"].combine_chunks(),
        tile["first_id"].to_numpy(),
        tile["weight"].to_numpy(),
    )
    return pa.Table.from_batches(
        [build_link_report(classes, query_indices[left], other_indices[right])]
    )


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _to_unit_vectors(lists: pa.ListArray) -> np.ndarray:
    vectors = _to_matrix(lists).astype(np.float64)
    # Rescale first to avoid overflow or underflow when squaring.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@lru_cache(maxsize=16)
def _generate_random_projections(dimensions: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((dimensions, count))
