"""Pack tokenised documents into fixed-length training sequences with little padding.

The packing plan is computed from the length histogram alone, using shortest-pack-first histogram packing (Krell et al.
2021). Its size depends on the sequence length, not on the corpus size. Chunks are assigned to slots in the plan by rank.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    get,
    inline_outer,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from tablewarden.functions.columns import nested_literal, named
from tablewarden.functions.numbers import div
from tablewarden.llm.arrays import (
    lengths_to_offsets,
    list_array,
    pack_rows,
    concat_ranges,
    struct_array,
)
from tablewarden.llm.encoders import Encoder
from tablewarden.llm.tasks import map_texts
from tablewarden.operators.ranking import number_rows
from tablewarden.plans.scratch import scratch_tables
from tablewarden.sources.tables import small_table

SEQUENCE_TOKENS = 2048

_ID_BYTES = 4
_CHUNKS_SCHEMA = (
    "array<struct<start: long, length: long, doc_tokens: long, ids: binary>>"
)


class Pattern(NamedTuple):
    """A packing layout shared by a group of sequences.

    ``tokens`` is the token count per sequence, ``runs`` holds (chunk length, chunk count) pairs, and ``sequences`` is
    the number of sequences with this layout.
    """

    tokens: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, num_sequences: int) -> "Pattern":
        *previous_runs, (last_length, num_chunks) = self.runs
        runs = (
            (*previous_runs, (length, num_chunks + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return Pattern(self.tokens + length, runs, num_sequences)


class PackingSlot(NamedTuple):
    """Maps chunks of a given ``length``, ranked ``first_rank`` through ``last_rank``, to one run of a pattern."""

    length: int
    first_rank: int
    last_rank: int
    first_sequence: int
    sequences: int
    first_offset: int
    sequence_tokens: int


def chunk_documents(
    docs: DataFrame, encoder: Encoder, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Encode each ``text`` in full, append ``end_id`` and split it into chunks of at most ``capacity`` tokens.

    Returns one row per chunk with ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens`` and
    ``ids`` (packed little-endian 32-bit integers). Null or empty text yields only ``end_id``. Each row is a separate
    document, including duplicates and rows with a null id. Other columns are ignored. Empty input gives empty output.
    """
    chunks = map_texts(
        partial(_encode_and_chunk, encoder, end_id, capacity),
        col("text"),
        _CHUNKS_SCHEMA,
    )
    # Use inline_outer: with inline, Spark would encode each text a second time to check that it has chunks.
    return docs.select("doc_id", inline_outer(chunks))


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Assign each chunk to a sequence, adding ``sequence_id``, ``offset`` and ``sequence_tokens`` columns.

    Sequences are numbered from 0 and filled without gaps. Chunks of the same ``length`` are ranked by ``doc_id`` and
    ``start`` across as many tasks as needed, so the layout is independent of partitioning, although tied chunks may
    swap positions. Input columns are preserved unless they share a name with one of the three new columns.

    Raises ``ValueError`` if a length is null or outside the range 1 to ``capacity``.
    """
    keyed_chunks = chunks.select(
        "length", "doc_id", "start", struct(*map(named, chunks.columns)).alias("piece")
    )
    with scratch_tables(chunks.sparkSession) as store:
        ranked_chunks, histogram = number_rows(
            store(keyed_chunks).orderBy("length", "doc_id", "start"), section="length"
        )
    slots = list(_iter_packing_slots(compute_packing_patterns(histogram, capacity)))

    # Bucket the range join: each length gets as many rank buckets as slots, so a chunk joins to two slots on average.
    slot_counts = Counter(slot.length for slot in slots)
    bucket_widths = [
        histogram[length] // max(slot_counts[length], 1) + 1
        for length in range(capacity + 1)
    ]
    bucketed_slots = [
        (bucket, *slot)
        for slot in slots
        for bucket in range(
            slot.first_rank // bucket_widths[slot.length],
            slot.last_rank // bucket_widths[slot.length] + 1,
        )
    ]
    plan = small_table(
        chunks.sparkSession,
        bucketed_slots,
        ", ".join(f"{name} long" for name in ("stretch", *PackingSlot._fields)),
    )

    rank = col("position")
    length = col("length")
    num_sequences = col("sequences")
    rank_in_slot = rank - col("first_rank")
    new_columns = {
        "sequence_id": col("first_sequence") + rank_in_slot % num_sequences,
        "offset": col("first_offset") + div(rank_in_slot, num_sequences) * length,
        "sequence_tokens": col("sequence_tokens"),
    }
    passthrough_columns = (
        col("piece")[name].alias(name)
        for name in chunks.columns
        if name.lower() not in new_columns
    )
    return (
        ranked_chunks.withColumn(
            "stretch",
            div(
                rank,
                get(nested_literal(bucket_widths, "array<long>"), length.cast("int")),
            ),
        )
        .join(broadcast(plan), ["length", "stretch"])
        .filter(rank.between(col("first_rank"), col("last_rank")))
        .select(
            *passthrough_columns,
            *(value.alias(name) for name, value in new_columns.items()),
        )
    )


def assemble_sequences(
    assigned_chunks: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, plus its chunks' ``doc_ids`` and ``lengths`` for masking."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_bytes = (
        padded_length(col("sequence_tokens"), capacity).cast("int") * _ID_BYTES
    )
    return (
        assigned_chunks.groupBy("sequence_id", "sequence_tokens")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            "sequence_tokens",
            rpad(
                concatenated_ids,
                padded_bytes,
                lit(pad_id.to_bytes(_ID_BYTES, "little")),
            ).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def padded_length(num_tokens: Column, capacity: int = SEQUENCE_TOKENS) -> Column:
    """Return the padded sequence length: ``num_tokens`` if it is a power of two, otherwise ``capacity``."""
    return when(bit_count(num_tokens) == 1, num_tokens).otherwise(capacity)


def compute_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[Pattern]:
    """Pack chunks longest first, adding each to the shortest existing sequence, or to a new one if it does not fit.

    All sequences of a pattern are extended in one step. Each length splits at most one pattern and creates at most two,
    so there are at most three patterns per length, each with fewer than ``sqrt(2 * capacity)`` runs.
    """
    if invalid_lengths := [
        length for length in histogram if length is None or not 0 < length <= capacity
    ]:
        raise ValueError(
            f"a piece of length {invalid_lengths[0]} does not fit a sequence of {capacity} tokens"
        )
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].tokens + length <= capacity:
            shortest = heapq.heappop(patterns)
            num_assigned = min(remaining, shortest.sequences)
            heapq.heappush(patterns, shortest.extended(length, num_assigned))
            if num_assigned < shortest.sequences:
                heapq.heappush(
                    patterns,
                    shortest._replace(sequences=shortest.sequences - num_assigned),
                )
            remaining -= num_assigned
        # No existing sequence has room, so fill each new one with as many chunks of this length as fit.
        num_full_sequences, remainder = divmod(remaining, capacity // length)
        for num_chunks, num_sequences in (
            (capacity // length, num_full_sequences),
            (remainder, 1),
        ):
            if num_chunks and num_sequences:
                heapq.heappush(
                    patterns,
                    Pattern(
                        length * num_chunks, ((length, num_chunks),), num_sequences
                    ),
                )
    return sorted(patterns, reverse=True)


def _iter_packing_slots(patterns: Sequence[Pattern]) -> Iterator[PackingSlot]:
    next_rank, first_sequence = Counter(), 0
    for num_tokens, runs, num_sequences in patterns:
        offset = 0
        for length, num_chunks in runs:
            first_rank = next_rank[length]
            next_rank[length] += num_chunks * num_sequences
            yield PackingSlot(
                length,
                first_rank,
                next_rank[length] - 1,
                first_sequence,
                num_sequences,
                offset,
                num_tokens,
            )
            offset += length * num_chunks
        first_sequence += num_sequences


def _encode_and_chunk(
    encoder: Encoder, end_id: int, capacity: int, texts: pa.Array
) -> pa.Array:
    ids, offsets = encoder.encode(texts)
    doc_lengths = np.diff(offsets) + 1
    chunk_counts = -(-doc_lengths // capacity)
    start = concat_ranges(0, chunk_counts) * capacity
    doc_tokens = np.repeat(doc_lengths, chunk_counts)
    length = np.minimum(doc_tokens - start, capacity)
    packed_ids = pack_rows(
        np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False),
        lengths_to_offsets(length),
    )
    return list_array(
        struct_array(start=start, length=length, doc_tokens=doc_tokens, ids=packed_ids),
        lengths_to_offsets(chunk_counts),
    )
