"""Exact Jaccard similarity self-join on word shingles, using prefix filtering (PPJoin+, Xiao et al., 2008).

Two sets can only reach the threshold if they share one of their rarest shingles, the *prefix*. In a document-level
join, a thousand near duplicates would produce half a million pairs per prefix shingle. To avoid this, documents
verified as similar to a leader are first grouped into *bundles* of bounded size; every other document forms a
singleton bundle. The join on prefix shingles produces bundle pairs, and a single task filters and verifies the
document pairs of each. Every document pair belongs to one bundle pair and is verified once. Bundling affects only
performance, not the result.

Exact duplicates, and near duplicates that differ only in shingles unique to them, are compared as one equivalence
class. In a large cluster of other near duplicates, those close to the most representative document form a clique and
skip pairwise comparison. When links are counted, the rest of the cluster costs one bundle pair per 512 x 512
documents. When only groups are needed, that cost applies only to documents that do not link to the representative.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    first,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tablewarden.functions.columns import fingerprint, named
from tablewarden.llm import arrays
from tablewarden.llm.groups import (
    LINK_REPORT_SCHEMA,
    EquivalenceClasses,
    build_clique_reports,
    find_hot_bucket_leaders,
    assign_components,
    build_link_report,
)
from tablewarden.llm.shingles import build_shingle_sets
from tablewarden.operators.combine import join_lookup, union_all
from tablewarden.operators.ranking import number_rows
from tablewarden.plans.checkpoints import materialize
from tablewarden.plans.scratch import Store, scratch_tables
from tablewarden.plans.sizing import broadcast_if_small

# Approximate limits on the sets and tokens per bundle. A single large set may exceed the token limit.
MAX_BUNDLE_SETS = 512
MAX_BUNDLE_TOKENS = 1 << 18
# Number of ranges into which the suffix filter partitions the token ordering.
SUFFIX_RANGES = 8
_TOKENS_PER_BATCH = 4096
# Stop clustering an anchor's sets after this many leaders have matched no other set.
_MAX_SINGLETON_LEADERS = 3


def group_by_jaccard_similarity(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = True,
    bundle_sets: int = MAX_BUNDLE_SETS,
) -> DataFrame:
    """Return each row's integer id, ``n_shingles``, ``component_id`` and, if ``count_links`` is set, ``n_links``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A document's shingle set contains its distinct
    n-grams of ``shingle_words`` words; a shorter document forms a single shingle. Two rows are linked if their Jaccard
    similarity is at least ``threshold``. ``component_id`` is the smallest id in the row's connected component, which
    is its own id if it has no links.

    Rows with a null id, or null or blank text, are never linked. Repeated rows count as duplicates and each gets a
    result. Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(
        named(id_column).cast("long").alias("id"),
        named(text_column).cast("string").alias("text"),
    )
    with scratch_tables(docs.sparkSession) as store:
        sets = store(build_shingle_sets(texts, shingle_words, ratio))
        classes = _with_cliques(
            store(_build_equivalence_classes(sets, ratio)),
            ratio,
            2 * bundle_sets,
            count_links,
            store,
        )
        bundles = store(_build_bundles(classes, ratio, bundle_sets))
        candidates = _candidates(
            bundles, store(_build_prefix_index(bundles, ratio)), bundle_sets
        )
        reports = candidates.mapInArrow(
            partial(_generate_link_reports, ratio=ratio), LINK_REPORT_SCHEMA
        ).union(build_clique_reports(classes))
        labelled = assign_components(
            sets.select("id", "key", "size"), classes, reports, store
        )
    groups = labelled.select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each ``group_by_jaccard_similarity`` group, with all its columns.

    Unlinked rows and rows with a null id are retained. If an id is repeated, each of its distinct texts is evaluated
    separately and retained at most once.
    """
    doc_id = named(id_column)
    repeated_ids = (
        docs.groupBy(doc_id.alias("id")).count().dropna().filter(col("count") > 1)
    )
    if repeated_ids.isEmpty():
        groups = group_by_jaccard_similarity(
            docs, threshold, shingle_words, id_column, text_column, count_links=False
        )
        ids_to_drop = broadcast_if_small(
            groups.toDF("id", "size", "first").filter("id != first").select("id")
        )
        return docs.join(ids_to_drop, docs[id_column] == ids_to_drop["id"], "anti")

    # Assign a surrogate key to each distinct (id, text) pair, preserving id order.
    digest = coalesce(fingerprint(named(text_column).cast("string")), lit(b""))
    key_columns = ["id", "digest"]
    rows = docs.select(doc_id, digest, struct(*map(named, docs.columns))).toDF(
        *key_columns, "row"
    )
    unique = materialize(rows.dropna(subset="id").dropDuplicates(key_columns))
    positions, _ = number_rows(unique.select(*key_columns).orderBy(*key_columns))
    numbered = unique.join(positions, key_columns).select(
        "position", col("row")[text_column].alias("text"), "row"
    )
    deduplicated = drop_near_duplicates(
        numbered, threshold, shingle_words, "position", "text"
    )
    return deduplicated.select("row.*").union(docs.filter(doc_id.isNull()))


def _build_equivalence_classes(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Aggregate to one row per key. Any two documents with the same key overlap in exactly the ``shared`` shingles."""
    overlap = octet_length("shared").cast("long") / 8
    return (
        sets.filter(col("key").isNotNull())
        .groupBy("key", "size")
        .agg(
            F.min("id").alias("first_id"),
            F.count("*").alias("weight"),
            *(
                first(name, ignorenulls=True).alias(name)
                for name in ("shared", "anchors", "merit")
            ),
        )
        .withColumn(
            "cohesive",
            overlap * ratio.denominator
            >= (2 * col("size") - overlap) * ratio.numerator,
        )
    )


def _with_cliques(
    classes: DataFrame,
    ratio: Fraction,
    hot_bucket_size: int,
    count_links: bool,
    store: Store,
) -> DataFrame:
    """Add ``clique``: the key of a hot bucket's leader, for classes close enough to it to skip pairwise comparison.

    Two sets containing c and d of the leader's n tokens share at least c + d - n. They are therefore guaranteed to
    link if each contains n / 2 of those tokens plus its own share of the overlap required by the threshold. When
    only groups are needed, it is enough that both link to the leader.
    """
    leaders = find_hot_bucket_leaders(
        classes.select("key", "merit", explode("anchors").alias("place")),
        hot_bucket_size,
        store,
    )
    if leaders is None:
        return classes.withColumn("clique", lit(None).cast("binary"))

    @arrow_udf("long")
    def count_overlap(sets: pa.Array, centres: pa.Array) -> pa.Array:
        pairs = (
            [np.frombuffer(tokens.as_buffer(), np.int64) for tokens in pair]
            for pair in zip(sets, centres)
        )
        return pa.array(
            [arrays.find_sorted(centre, member)[0].sum() for member, centre in pairs]
        )

    overlap = count_overlap("shared", "centre")
    total_size = col("size") + col("centre_size")
    if count_links:
        overlap = 2 * overlap - octet_length("centre") / 8
        total_size = 2 * col("size")
    is_close = (
        overlap * (ratio.numerator + ratio.denominator) >= total_size * ratio.numerator
    )
    centres = classes.select("key", "shared", "size").toDF(
        "leader", "centre", "centre_size"
    )
    centres = centres.join(leaders.select("leader").distinct(), "leader")
    members = join_lookup(classes.join(leaders, "key"), centres, ["leader"]).filter(
        is_close
    )
    return classes.join(
        broadcast_if_small(store(members.select("key", col("leader").alias("clique")))),
        "key",
        "left",
    )


def _build_bundles(classes: DataFrame, ratio: Fraction, bundle_sets: int) -> DataFrame:
    """Group classes into size-bounded bundles by clique, or otherwise by first anchor and similarity.

    ``party`` identifies bundles in the prefix join. All bundles of a clique share one value, and every other bundle
    uses its leader's key.
    """
    bucketed = classes.withColumn(
        "home", xxhash64("clique", when(col("clique").isNull(), col("anchors")[0]))
    )
    fill_ratio = greatest(
        octet_length("shared") / (8 * MAX_BUNDLE_TOKENS), lit(1 / bundle_sets)
    )
    oversized = (
        bucketed.groupBy("home")
        .agg(ceil(F.sum(fill_ratio)).alias("parts"))
        .filter(col("parts") > 1)
    )
    members = collect_list(
        struct("merit", "key", "first_id", "weight", "size", "shared")
    )
    initial_bundles = (
        bucketed.join(broadcast_if_small(oversized), "home", "left")
        .groupBy("home", "clique", pmod(xxhash64("key"), "parts"))
        .agg(sort_array(members, asc=False).alias("members"))
        .select(concat("clique", lit(b"+")).alias("party"), "clique", "members")
    )

    def split_by_similarity(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["clique"].is_valid())
            if len(member_lists := batch["members"].filter(batch["clique"].is_null())):
                flat, offsets = member_lists.flatten(), arrays.lengths_to_offsets(
                    member_lists.value_lengths().to_numpy()
                )
                sets = _Sets.of(flat, ratio)
                clusters = [
                    bundle
                    for span in pairwise(offsets)
                    for bundle in _cluster_similar_sets(sets, range(*span), ratio)
                ]
                grouped = arrays.list_array(
                    flat.take(np.concatenate(clusters)),
                    arrays.lengths_to_offsets(list(map(len, clusters))),
                )
                leaders = flat.field("key").take([bundle[0] for bundle in clusters])
                yield pa.record_batch(
                    [leaders, pa.nulls(len(clusters), pa.binary()), grouped],
                    schema=batch.schema,
                )

    return initial_bundles.mapInArrow(split_by_similarity, initial_bundles.schema)


def _cluster_similar_sets(
    sets: "_Sets", indices: Sequence[int], ratio: Fraction
) -> Iterator[list[int]]:
    """Cluster sets greedily, using the first unassigned set as each cluster's leader.

    A cluster covers up to twice the threshold's Jaccard distance, the furthest that two links can span.
    """
    remaining, n_singletons, min_similarity = (
        list(indices),
        0,
        max(2 * ratio - 1, ratio / 2),
    )
    while remaining and n_singletons < _MAX_SINGLETON_LEADERS:
        leader, *others = remaining
        matches = {
            other for other in others if sets.are_similar(leader, other, min_similarity)
        }
        yield [leader, *sorted(matches)]
        remaining, n_singletons = [
            other for other in others if other not in matches
        ], n_singletons + (not matches)
    yield from ([other] for other in remaining)


def _build_prefix_index(bundles: DataFrame, ratio: Fraction) -> DataFrame:
    """Build an inverted index with one row per prefix token and ``party``.

    ``smallest`` is the minimum size of the sets with that prefix token, and ``reach`` the maximum size they can match.
    """

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _Sets.of(batch["members"].flatten(), ratio)
            set_indices = arrays.lengths_to_row_indices(sets.prefix_lengths)
            positions = arrays.concat_ranges(sets.bounds[:-1], sets.prefix_lengths)
            sizes = sets.sizes[set_indices]
            remaining = sets.bounds[set_indices + 1] - positions
            entries = pa.table(
                {
                    "token": sets.tokens[positions],
                    "row": arrays.lengths_to_row_indices(
                        batch["members"].value_lengths().to_numpy()
                    )[set_indices],
                    "size": sizes,
                    # Size of the largest set that can still meet the threshold if this is the first common token.
                    "reach": remaining
                    * (ratio.numerator + ratio.denominator)
                    // ratio.numerator
                    - sizes,
                }
            )
            merged = entries.group_by(["token", "row"], use_threads=False).aggregate(
                [("size", "min"), ("reach", "max")]
            )
            columns = [
                merged["token"],
                batch["party"].take(merged["row"]),
                merged["size_min"],
                merged["reach_max"],
            ]
            yield from pa.table(
                columns, ["token", "party", "smallest", "reach"]
            ).to_batches()

    postings = bundles.mapInArrow(
        build_postings, "token long, party binary, smallest long, reach long"
    )
    return postings.groupBy("token", "party").agg(
        F.min("smallest").alias("smallest"), F.max("reach").alias("reach")
    )


def _candidates(
    bundles: DataFrame, prefixes: DataFrame, salt_parties: int
) -> DataFrame:
    """Return candidate bundle pairs as ``members`` and ``others``, with null ``others`` for within-bundle comparisons.

    Tokens shared by more than ``salt_parties`` parties are salted to spread pair generation across tasks.
    """
    hot_tokens = (
        prefixes.groupBy("token")
        .agg(ceil(F.count("*") / salt_parties).alias("salts"))
        .filter("salts > 1")
    )
    postings = prefixes.join(broadcast_if_small(hot_tokens), "token", "left").fillna(
        1, "salts"
    )
    salted = postings.withColumn("salt", pmod(xxhash64("party"), "salts"))
    replicated = postings.select(
        explode(sequence(lit(0), col("salts") - 1)), *prefixes.columns
    )
    pairs = (
        salted.join(
            replicated.toDF("salt", "token", "other", "other_smallest", "other_reach"),
            ["token", "salt"],
        )
        .filter(col("party") < col("other"))
        .filter(
            (col("other_smallest") <= col("reach"))
            & (col("smallest") <= col("other_reach"))
        )
        .select("party", "other")
        .distinct()
    )
    others = bundles.select("party", "members").toDF("other", "others")
    self_pairs = bundles.filter(col("clique").isNull() & (size("members") > 1)).select(
        "members"
    )
    return union_all(
        [
            pairs.join(bundles, "party")
            .join(others, "other")
            .select("members", "others"),
            self_pairs,
        ]
    )


@dataclass(frozen=True)
class _Sets:
    """Shingle sets stored as flat arrays.

    ``sizes`` counts all shingles, while ``tokens`` holds only the shared ones. Each prefix ends within those tokens.
    """

    sizes: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray
    prefix_lengths: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray, ratio: Fraction) -> "_Sets":
        sizes = members.field("size").to_numpy()
        tokens, offsets = arrays.unpack_rows(members.field("shared"), np.int64)
        min_overlap = -(-sizes * ratio.numerator // ratio.denominator)
        return cls(sizes, tokens, offsets, np.diff(offsets) - min_overlap + 1)

    @property
    def prefix_ends(self) -> np.ndarray:
        return self.bounds[:-1] + self.prefix_lengths

    def prefixes(self) -> list[np.ndarray]:
        return [
            self.tokens[start:end] for start, end in zip(self.bounds, self.prefix_ends)
        ]

    def wholes(self) -> list[np.ndarray]:
        return [self.tokens[start:end] for start, end in pairwise(self.bounds)]

    def are_similar(self, x: int, y: int, ratio: Fraction) -> bool:
        """Check whether two sets reach ``ratio``, using the length filter, suffix filter and exact verification."""
        min_overlap = -(
            -int(self.sizes[x] + self.sizes[y])
            * ratio.numerator
            // (ratio.numerator + ratio.denominator)
        )
        left, right = (self.tokens[self.bounds[i] : self.bounds[i + 1]] for i in (x, y))
        if min(len(left), len(right)) < min_overlap:
            return False
        left_split = len(left) // 2
        right_split = right.searchsorted(left[len(left) // 2])
        if (
            min(left_split, right_split)
            + min(len(left) - left_split, len(right) - right_split)
            < min_overlap
        ):
            return False
        return (
            np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
            >= min_overlap
        )


def _generate_link_reports(
    batches: Iterator[pa.RecordBatch], ratio: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        reports = [
            build_link_report(
                EquivalenceClasses(
                    sets.field("key"),
                    *(sets.field(n).to_numpy() for n in ("first_id", "weight")),
                ),
                *links,
            )
            for sets, *links in _iter_linked_sets(batch, ratio)
            if len(links[0])
        ]
        if reports:
            yield pa.concat_batches(reports)


def _iter_linked_sets(
    batch: pa.RecordBatch, ratio: Fraction
) -> Iterator[tuple[pa.StructArray, np.ndarray, np.ndarray]]:
    """Yield sets and their links' endpoint indices: first for all singleton pairs, then for each other bundle pair."""
    is_singleton_pair = pc.equal(
        pc.add(batch["members"].value_lengths(), batch["others"].value_lengths()), 2
    ).fill_null(False)
    if n_pairs := len(pairs := batch.filter(is_singleton_pair)):
        combined = pa.concat_arrays(
            [pairs["members"].flatten(), pairs["others"].flatten()]
        )
        sets = _Sets.of(combined, ratio)
        linked = np.flatnonzero(
            [sets.are_similar(i, n_pairs + i, ratio) for i in range(n_pairs)]
        )
        yield combined, linked, n_pairs + linked
    for members, others in zip(*batch.filter(pc.invert(is_singleton_pair)).columns):
        combined = (
            pa.concat_arrays([members.values, others.values])
            if others.is_valid
            else members.values
        )
        rows = np.arange(len(members))
        columns = np.arange(len(members) if others.is_valid else 0, len(combined))
        yield combined, *_find_similar_pairs(
            _Sets.of(combined, ratio), rows, columns, ratio
        )


def _find_similar_pairs(
    sets: _Sets, rows: np.ndarray, columns: np.ndarray, ratio: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs (x, y) from ``rows`` and ``columns``, with x < y, whose sets reach the threshold."""
    x, y = rows[:, None], columns[None, :]
    min_overlap = -(
        -(sets.sizes[x] + sets.sizes[y])
        * ratio.numerator
        // (ratio.numerator + ratio.denominator)
    )
    is_candidate = (x < y) & (np.minimum(sets.sizes[x], sets.sizes[y]) >= min_overlap)

    # Positional filter: the prefix that ends first is fully counted, so only that set's suffix can add matches.
    prefix_overlap = _compute_intersection_sizes(sets.prefixes(), rows, columns)
    last_prefix_tokens = sets.tokens[sets.prefix_ends - 1]
    suffix_lengths = sets.bounds[1:] - sets.prefix_ends
    max_suffix_overlap = np.where(
        last_prefix_tokens[x] <= last_prefix_tokens[y],
        suffix_lengths[x],
        suffix_lengths[y],
    )
    is_candidate &= (prefix_overlap > 0) & (
        prefix_overlap + max_suffix_overlap >= min_overlap
    )

    # Suffix filter: the overlap between two pivots is bounded by the smaller token count in that range.
    token_sets = sets.wholes()
    pivots = token_sets[0][
        np.linspace(
            sets.prefix_lengths[0] - 1, len(token_sets[0]) - 1, SUFFIX_RANGES - 1
        ).astype(int)
    ]
    counts = np.diff(
        [[0, *np.searchsorted(tokens, pivots), len(tokens)] for tokens in token_sets]
    )
    is_candidate &= (
        sum(np.minimum(count[x], count[y]) for count in counts.T) >= min_overlap
    )

    active_rows = np.flatnonzero(is_candidate.any(axis=1))
    active_columns = np.flatnonzero(is_candidate.any(axis=0))
    if len(active_rows):
        cells = np.ix_(active_rows, active_columns)
        is_candidate[cells] &= (
            _compute_intersection_sizes(
                token_sets, rows[active_rows], columns[active_columns]
            )
            >= min_overlap[cells]
        )
    left, right = np.nonzero(is_candidate)
    return rows[left], columns[right]


def _compute_intersection_sizes(
    sets: Sequence[np.ndarray], rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Count the tokens each set in ``rows`` shares with each set in ``columns`` by multiplying indicator matrices."""
    selected = [sets[index] for index in (*rows, *columns)]
    tokens = np.concatenate(selected)
    set_indices = arrays.lengths_to_row_indices(
        [len(token_set) for token_set in selected]
    )
    vocabulary = arrays.sorted_distinct(tokens)
    batch_ids, positions = np.divmod(
        np.searchsorted(vocabulary, tokens), _TOKENS_PER_BATCH
    )
    overlaps = np.zeros((len(rows), len(columns)))
    for batch_id in range(batch_ids.max() + 1):
        indicators = np.zeros(
            (len(selected), min(len(vocabulary), _TOKENS_PER_BATCH)), np.float32
        )
        indicators[
            set_indices[batch_ids == batch_id], positions[batch_ids == batch_id]
        ] = 1
        overlaps += indicators[: len(rows)] @ indicators[len(rows) :].T
    return overlaps
