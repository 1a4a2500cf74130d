import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tablewarden.llm import arrays
from tablewarden.llm.groups import connected_components
from tablewarden.llm.sampling import bounded_sample, in_fold, stratified_sample
from tablewarden.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, split_words
from tablewarden.plans.scratch import scratch_tables
from tests.llm.texts import components, words_of
from tests.support import assert_same_rows, collect_rows

PATTERNS = {
    WHITE_SPACE: r"[^\x20\x09-\x0D]+",
    NOT_ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aaaaAÉ1_ \n\0\x1c\xa0🙂", max_size=40)),
    st.sampled_from(list(PATTERNS)),
)
def test_split_words_matches_regex_and_hashes_without_collisions(texts, separators):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], separators)
    expected = [words_of(text, PATTERNS[separators]) for text in texts]
    flat_words = [word.encode() for text_words in expected for word in text_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == flat_words
    assert (
        len(set(zip(flat_words, words.hashes())))
        == len(set(flat_words))
        == len(set(words.hashes()))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(split_words(pa.array([" ".join(variants)])).hashes())) == 100


def test_slice_by_size_respects_limit_without_splitting_rows():
    assert list(arrays.slice_by_size(np.array([3, 3, 20, 0, 1, 5, 1]), 6)) == [
        *map(slice, (0, 2, 3, 6), (2, 3, 6, 7))
    ]


def test_fold_assignment_uses_crc32_of_id(table):
    ids = [None, -3, *range(50)]
    actual = collect_rows(
        table([(row_id,) for row_id in ids], "id long").select(in_fold(col("id"), 2, 4))
    )
    assert actual == [
        (row_id is not None and zlib.crc32(str(row_id).encode()) % 4 == 2,)
        for row_id in ids
    ]


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    sampled_rows = collect_rows(bounded_sample(spark.range(0, 5000, 1, 1), 200))
    assert len(sampled_rows) == 200
    assert_same_rows(bounded_sample(spark.range(0, 5000, 1, 7), 200), sampled_rows)


def test_stratified_sample_keeps_rare_values(spark):
    df = spark.range(5000).withColumn(
        "kind", when(col("id") < 3, "rare").otherwise("common")
    )
    assert Counter(
        kind for _, kind in collect_rows(stratified_sample(df, "kind", 400))
    ) == {"common": 200, "rare": 3}


def test_connected_components_on_chain_star_and_random_graphs(spark, table):
    rng = Random(1)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 800)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    expected = [
        (node, min(component))
        for node, component in components(adjacency).items()
        if node != min(component)
    ]
    with scratch_tables(spark) as store:
        assert_same_rows(
            connected_components(table(edges, "a long, b long"), store), expected
        )
