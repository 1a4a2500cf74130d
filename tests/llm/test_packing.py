import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewarden.llm import jobs
from tablewarden.llm.encoders import ByteLevelEncoder, tokenizer_file
from tablewarden.llm.packing import (
    assemble_sequences,
    chunk_documents,
    compute_packing_patterns,
    assign_chunks_to_sequences,
)
from tests.llm.texts import make_edge_case_documents
from tests.support import assert_same_rows, query_rows, collect_rows


def reference_pack(lengths, capacity):
    """Pack chunks one at a time using worst-fit decreasing and return the sorted sequence lengths."""
    sequences = []
    for length in sorted(lengths, reverse=True):
        sequences.sort()
        if sequences and sequences[0] + length <= capacity:
            sequences[0] += length
        else:
            sequences.append(length)
    return sorted(sequences)


def checked_sequence_lengths(packed_df):
    """Assert that sequence IDs and offsets are contiguous and totals match, then return the sorted lengths."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert list(token_counts) == list(range(len(token_counts)))
    assert set(collect_rows(packed_df.select("sequence_id", "sequence_tokens"))) == set(
        token_counts.items()
    )
    return sorted(token_counts.values())


@given(st.lists(st.integers(1, 24), max_size=200))
def test_packing_patterns_match_reference_implementation(lengths):
    patterns = compute_packing_patterns(Counter(lengths), 24)
    assert sorted(
        tokens for tokens, _, sequences in patterns for _ in range(sequences)
    ) == reference_pack(lengths, 24)
    packed_lengths = [
        length
        for _, runs, sequences in patterns
        for length, chunks in runs
        for _ in range(chunks * sequences)
    ]
    assert sorted(packed_lengths) == sorted(lengths)


def test_pattern_count_is_bounded_for_a_trillion_chunks():
    rng = Random(1)
    histogram = {length: rng.randrange(10**9) for length in range(1, 2049)} | {
        3: 10**12 // 3
    }
    patterns = compute_packing_patterns(histogram, 2048)
    assert len(patterns) <= 3 * 2048
    assert sum(tokens * sequences for tokens, _, sequences in patterns) == sum(
        length * count for length, count in histogram.items()
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(crowded):
    rng = Random(2)
    rows = [
        (doc_id, 0, 3 if doc_id % 3 else rng.randint(1, 50), "mine")
        for doc_id in range(3000)
    ]
    chunks_df = crowded(rows, "doc_id long, start long, length long, position string")
    packed_df = assign_chunks_to_sequences(chunks_df, 50)
    assert checked_sequence_lengths(packed_df) == reference_pack(
        [row[2] for row in rows], 50
    )
    assert_same_rows(
        packed_df.drop("sequence_id", "offset", "sequence_tokens"), chunks_df
    )
    assert_same_rows(
        assign_chunks_to_sequences(packed_df.repartition(7), 50), packed_df
    )


def test_edge_case_documents_round_trip_through_packing(crowded, byte_library):
    docs = make_edge_case_documents()
    encoder = ByteLevelEncoder(tokenizer_file(jobs.BYTE_LEVEL_FILE))
    packed_df = assign_chunks_to_sequences(
        chunk_documents(crowded(docs), encoder, end_id=7, capacity=100), 100
    )
    sequences = {
        row[0]: np.frombuffer(row[2], "<u4")
        for row in collect_rows(assemble_sequences(packed_df, 9, 100))
    }
    actual = [
        (doc_id, start + position, token)
        for doc_id, start, length, _, _, sequence_id, offset, _ in collect_rows(
            packed_df
        )
        for position, token in enumerate(
            sequences[sequence_id][offset : offset + length].tolist()
        )
    ]
    encoded = [
        (doc_id, [*byte_library.encode(text or "").ids, 7]) for doc_id, text in docs
    ]
    assert Counter(actual) == Counter(
        (doc_id, position, token)
        for doc_id, ids in encoded
        for position, token in enumerate(ids)
    )
    assert max(checked_sequence_lengths(packed_df)) == 100


def test_sequences_are_padded_unless_length_is_a_power_of_two(table):
    rows = [
        (length, 0, length, np.full(length, length, "<u4").tobytes())
        for length in (8, 7, 2)
    ]
    packed_df = assign_chunks_to_sequences(
        table(rows, "doc_id long, start long, length long, ids binary"), 10
    )
    sequences = collect_rows(
        assemble_sequences(packed_df, pad_id=300, capacity=10).select("ids", "lengths")
    )
    actual = sorted(
        (np.frombuffer(ids, "<u4").tolist(), lengths) for ids, lengths in sequences
    )
    assert actual == [([*[7] * 7, 2, 2, 300], [7, 2]), ([8] * 8, [8])]


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_chunk_length_raises(length):
    with pytest.raises(ValueError, match="does not fit"):
        compute_packing_patterns({length: 1}, 10)


def test_sample_data_packs_with_under_one_percent_padding(
    spark, sample_dir, byte_library
):
    packed_df = jobs.sequence_packing(spark, sample_dir)
    expected = [
        (doc_id, start, len(chunk), zlib.crc32(chunk.tobytes()), len(ids))
        for doc_id, text in query_rows(sample_dir, "SELECT doc_id, text FROM documents")
        for ids in [np.array([*byte_library.encode(text).ids, 1], "<u4")]
        for start in range(0, len(ids), 2048)
        for chunk in [ids[start : start + 2048]]
    ]
    assert_same_rows(packed_df.select(packed_df.columns[:5]), expected)
    assert (
        0.99 * 2048 < np.mean(checked_sequence_lengths(packed_df))
        and max(checked_sequence_lengths(packed_df)) <= 2048
    )
