from collections import Counter, defaultdict
from fractions import Fraction
from itertools import chain, combinations
from random import Random

import pytest
from pyspark.sql.functions import array_size, lower, regexp_replace

from tablewarden.llm import jaccard
from tablewarden.llm.jaccard import drop_near_duplicates, group_by_jaccard_similarity
from tests.llm.texts import (
    components,
    apply_random_edits,
    make_edge_case_documents,
    random_prose,
    words_of,
)
from tests.support import assert_same_rows, collect_rows


def brute_force_clusters(rows, threshold, shingle_size):
    tokenized_texts = [words_of(text) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized_texts
    ]
    adjacency = {node: set() for node in range(len(rows))}
    for left, right in combinations(
        [
            node
            for node in adjacency
            if shingle_sets[node] and rows[node][0] is not None
        ],
        2,
    ):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap >= Fraction(str(threshold)) * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            adjacency[left].add(right)
            adjacency[right].add(left)
    return [
        (
            rows[node][0],
            len(shingle_sets[node]),
            min(rows[member][0] for member in cluster),
            len(adjacency[node]),
        )
        for node, cluster in components(adjacency).items()
    ]


def make_varied_corpus():
    """Build a corpus with duplicate clusters, an edit chain, prefixes, a shared passage, short texts and edge cases."""
    rng = Random(2)
    base, chain_text, passage, full_text = (random_prose(rng, 150) for _ in range(4))
    texts = [base] * 30 + [base.upper().replace(" ", "\n ")]
    texts += [apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(120)]
    texts += [chain_text := apply_random_edits(rng, chain_text, 3) for _ in range(25)]
    texts += [" ".join(full_text.split()[:length]) for length in range(1, 150, 2)]
    texts += [
        f"{passage} {random_prose(rng, length, 'bb')}"
        for length in [10, 24, 25, 40, 100] * 4
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(120)]
    long_text = random_prose(rng, 6000, "cc")
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 150),
        apply_random_edits(rng, long_text, 200),
    ]
    return [
        *zip(rng.sample(range(100, 10_000), len(texts)), texts),
        *make_edge_case_documents(),
        (None, base),
    ]


@pytest.mark.parametrize(
    ("threshold", "size", "bundle_sets"),
    [(0.75, 5, 512), (0.75, 5, 4), (0.5, 2, 16), (1, 3, 8)],
)
def test_clusters_and_link_counts_match_brute_force(
    crowded, threshold, size, bundle_sets
):
    rows = make_varied_corpus()
    clusters_df = group_by_jaccard_similarity(
        crowded(rows), threshold, size, bundle_sets=bundle_sets
    )
    assert_same_rows(clusters_df, brute_force_clusters(rows, threshold, size))


def test_clusters_match_brute_force_with_link_counting_disabled(crowded):
    rows = make_varied_corpus()
    clusters_df = group_by_jaccard_similarity(
        crowded(rows), count_links=False, bundle_sets=4
    )
    assert_same_rows(
        clusters_df, [row[:3] for row in brute_force_clusters(rows, 0.75, 5)]
    )


@pytest.mark.parametrize(("edits", "links"), [(3, [599]), (8, [])])
def test_groups_large_cluster_without_generating_candidate_pairs(
    crowded, monkeypatch, edits, links
):
    rng = Random(3)
    candidate_counts = []
    get_candidates = jaccard._candidates
    base = random_prose(rng, 400)
    rows = [
        (doc_id, apply_random_edits(rng, base, min(doc_id, edits)))
        for doc_id in range(600)
    ]
    monkeypatch.setattr(
        jaccard,
        "_candidates",
        lambda *args: candidate_counts.append(get_candidates(*args).count())
        or get_candidates(*args),
    )
    clusters_df = group_by_jaccard_similarity(
        crowded(rows), count_links=bool(links), bundle_sets=8
    )
    assert_same_rows(clusters_df, [(doc_id, 396, 0, *links) for doc_id in range(600)])
    assert candidate_counts == [0]


def test_shared_sentences_yield_no_more_candidate_pairs_than_naive_prefix_join(
    crowded, monkeypatch
):
    rng = Random(4)
    pair_counts = []
    get_candidates = jaccard._candidates
    sentences = [random_prose(rng, 12) for _ in range(100)]
    rows = [(doc_id, " ".join(rng.sample(sentences, 10))) for doc_id in range(2000)]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(116)}
        for words in (words_of(text) for _, text in rows)
    ]
    doc_frequency = Counter(chain.from_iterable(shingle_sets))
    inverted_index = defaultdict(list)
    for doc_id, shingles in enumerate(shingle_sets):
        for shingle in sorted(shingles, key=lambda s: (doc_frequency[s], s))[
            : len(shingles) // 4 + 1
        ]:
            inverted_index[shingle].append(doc_id)
    baseline_pairs = {
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    }

    def spy_on_candidates(*args):
        sizes = collect_rows(
            get_candidates(*args).select(array_size("members"), array_size("others"))
        )
        pair_counts.append(
            sum(
                n_members * (n_others or (n_members - 1) / 2)
                for n_members, n_others in sizes
            )
        )
        return get_candidates(*args)

    monkeypatch.setattr(jaccard, "_candidates", spy_on_candidates)
    assert (
        group_by_jaccard_similarity(crowded(rows), bundle_sets=64)
        .filter("n_links > 0")
        .count()
        == 0
    )
    assert 0 < pair_counts[0] <= len(baseline_pairs)


def test_deduplicates_texts_with_same_id_independently(crowded):
    expected = [
        (1, "first text"),
        (2, "second text"),
        (2, "third text"),
        (2, None),
        (2, ""),
    ]
    docs_df = crowded(
        [*expected, (2, "first text"), (2, "Second  text"), (3, "third text")]
    )
    deduped_df = drop_near_duplicates(docs_df).withColumn(
        "text", regexp_replace(lower("text"), " +", " ")
    )
    assert_same_rows(deduped_df, crowded(expected))


def test_threshold_is_inclusive_and_applies_to_jaccard_not_overlap(crowded):
    rows = [
        (1, "a b c d e f g"),
        (2, "a b c d e f g h"),
        (3, "p q r s t u v x"),
        (4, "p q r s t u v y"),
    ]
    assert_same_rows(
        group_by_jaccard_similarity(crowded(rows)),
        [(1, 3, 1, 1), (2, 4, 1, 1), (3, 4, 3, 0), (4, 4, 4, 0)],
    )


def test_finds_duplicates_across_batches_in_one_partition(spark):
    docs_df = spark.range(0, 5000, 1, 1).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'hot', string(id % 2500)) AS text"
    )
    expected = [
        (doc_id, 1, doc_id % 2500, 1) if doc_id % 2 else (doc_id, 1, 0, 2499)
        for doc_id in range(5000)
    ]
    assert_same_rows(group_by_jaccard_similarity(docs_df), expected)


def test_keeps_one_document_per_cluster_and_preserves_columns(crowded):
    singletons = [(4, "alone"), (5, None), (6, None), (None, "same text")]
    docs_df = crowded(
        [
            (2, "same text"),
            (1, "Same  text"),
            (7, "twice"),
            (7, "twice"),
            (8, "twice"),
            *singletons,
        ]
    )
    assert_same_rows(
        drop_near_duplicates(docs_df),
        crowded([(1, "Same  text"), (7, "twice"), *singletons]),
    )


def test_rejects_invalid_threshold(crowded):
    with pytest.raises(ValueError, match="threshold"):
        group_by_jaccard_similarity(crowded([]), 0)
