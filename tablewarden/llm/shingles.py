"""Build each document's set of word shingles, sorted by corpus-wide document frequency (rarest first).

A corpus has about as many shingles as words, so they are shuffled as packed arrays of 8-byte entries instead of rows:

1. Each *block* of documents deduplicates its shingles and hash-partitions them into *buckets*.
   A bucket receives at most one entry per block for a shingle, however frequent it is.
2. Each bucket sums the document frequencies and responds only for shingles found in two or more documents.
3. Each block rebuilds its sets from the responses. Shingles unique to one document sort first and cannot be in any
   intersection, so only their count is kept.

An entry packs a 52-bit hash above a 12-bit payload: the row index if only one document in the block has the shingle,
otherwise the document count. Shingles are compared by hash; two 20,000-word documents have a 1 in 10^7 collision risk.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tablewarden.llm import arrays
from tablewarden.llm.tasks import prepare_tasks, iter_text_chunks
from tablewarden.llm.words import hash_ngrams, find_ngram_starts, mix64, split_words

# Target bytes of input text per block and per bucket.
BLOCK_BYTES = BUCKET_BYTES = 8 << 20

_NOTE_BITS, _HASH_BITS = 12, 52
_PAYLOAD_MASK = np.uint64((1 << _NOTE_BITS) - 1)
_HASH_MASK = (1 << _HASH_BITS) - 1
# Payloads below this value are row indices. From this value up they encode document counts, starting at one.
_BLOCK_ROWS = 1 << (_NOTE_BITS - 1)
# Frequencies are quantized on a log scale with this many levels per doubling, which fits the 11 bits above a hash.
_LEVELS_PER_DOUBLING = 48
# An edit can remove any single anchor from a near-duplicate, but is unlikely to remove all of them.
_NUM_ANCHORS = 10

_REQUEST_SCHEMA = "bucket long, block long, entries binary, documents binary"
_RESPONSE_SCHEMA = "block long, entries binary, steps binary, documents binary"
_SHINGLE_SET_SCHEMA = (
    "id long, size long, key binary, shared binary, anchors array<long>, merit double"
)


def build_shingle_sets(
    docs_df: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return one row per document in ``docs_df`` (id, text), with its ``id`` and the ``size`` of its shingle set.

    A document with enough shared shingles to reach ``threshold`` also gets a ``key``, which is equal for documents
    with the same size and shared shingles. At least one row per key stores those shingles in ``shared``, as packed
    64-bit tokens in ascending order (rarest first). Its ``anchors`` are hashes that near-duplicates are likely to
    have in common. Among near-duplicates, the one with the most frequent shingles has the highest ``merit``.
    """
    spark = docs_df.sparkSession
    prepare_tasks(spark)
    text_bytes = docs_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        text_bytes // BUCKET_BYTES + 1,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        # Sort so that a retried task produces the same blocks regardless of input row order.
        docs_df.sortWithinPartitions("id", "text")
        .mapInArrow(
            partial(
                _build_frequency_requests, shingle_words=shingle_words, buckets=buckets
            ),
            _REQUEST_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(_build_frequency_responses, _RESPONSE_SCHEMA)
        .groupBy("block")
        .applyInArrow(
            lambda responses: _build_block_sets(responses, threshold),
            _SHINGLE_SET_SCHEMA,
        )
    )


def _build_postings(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return a block's sorted, distinct (shingle, row) postings. A text with too few words becomes one shingle."""
    words = split_words(texts)
    hashes = words.hashes()
    starts, counts = find_ngram_starts(words.bounds, shingle_words)

    short_rows = np.flatnonzero((counts == 0) & (words.counts > 0))
    lengths = words.counts[short_rows]
    positional_hashes = mix64(
        hashes[arrays.concat_ranges(words.bounds[short_rows], lengths)]
        + arrays.concat_ranges(0, lengths).astype(np.uint64)
    )
    short_text_hashes = arrays.row_sums(
        positional_hashes, arrays.lengths_to_offsets(lengths)
    )

    shingles = np.concatenate(
        [hash_ngrams(hashes, shingle_words)[starts], short_text_hashes]
    )
    row_indices = np.concatenate([arrays.lengths_to_row_indices(counts), short_rows])
    return arrays.sorted_distinct(
        shingles & ~_PAYLOAD_MASK | row_indices.astype(np.uint64)
    )


def _build_frequency_requests(
    batches: Iterator[pa.RecordBatch], shingle_words: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's entries grouped by bucket, plus a pass-through metadata row with a negative bucket id."""
    for chunk_index, docs in enumerate(
        iter_text_chunks(batches, BLOCK_BYTES, BLOCK_BYTES // _BLOCK_ROWS)
    ):
        block_id = TaskContext.get().partitionId() << 32 | chunk_index
        postings = _build_postings(docs["text"], shingle_words)
        sizes = np.bincount(_extract_payloads(postings), minlength=len(docs))
        has_id = docs["id"].is_valid().to_numpy(zero_copy_only=False)
        doc_metadata = np.stack([docs["id"].fill_null(0).to_numpy(), has_id, sizes])

        run_starts = arrays.find_run_starts(postings >> _NOTE_BITS)
        doc_counts = np.diff(run_starts, append=len(postings))
        entries = postings[run_starts]
        is_shared = doc_counts > 1
        entries[is_shared] = entries[is_shared] & ~_PAYLOAD_MASK | (
            doc_counts[is_shared] - 1 + _BLOCK_ROWS
        ).astype(np.uint64)

        bucket_ids = ((entries >> 32) * np.uint64(buckets) >> 32).astype(np.int64)
        bucket_starts = arrays.find_run_starts(bucket_ids)
        request_entries = np.concatenate(
            [entries, postings[np.repeat(is_shared, doc_counts)]]
        )
        yield pa.record_batch(
            {
                "bucket": np.append(bucket_ids[bucket_starts], -1 - block_id),
                "block": np.full(len(bucket_starts) + 1, block_id),
                "entries": arrays.pack_rows(
                    request_entries,
                    np.append(bucket_starts, [len(entries), len(request_entries)]),
                ),
                "documents": pa.concat_arrays(
                    [
                        pa.nulls(len(bucket_starts), pa.binary()),
                        pa.array([doc_metadata.tobytes()]),
                    ]
                ),
            }
        )


def _build_frequency_responses(requests: pa.Table) -> pa.Table:
    """Return each block's entries that occur in multiple documents, with their quantized document frequencies."""
    if requests["bucket"][0].as_py() < 0:
        return requests.drop_columns("bucket").add_column(
            2, "steps", pa.nulls(len(requests), pa.binary())
        )
    entries, offsets = arrays.unpack_rows(requests["entries"], np.uint64)
    sorted_entries = np.sort(entries)
    run_starts = arrays.find_run_starts(sorted_entries >> _NOTE_BITS)
    frequencies = np.add.reduceat(
        (_extract_payloads(sorted_entries) + 1 - _BLOCK_ROWS).clip(1), run_starts
    )
    is_shared = frequencies > 1
    levels = (_LEVELS_PER_DOUBLING * np.log2(frequencies[is_shared])).astype(np.uint16)

    found, positions = arrays.find_sorted(
        sorted_entries[run_starts[is_shared]] >> _NOTE_BITS, entries >> _NOTE_BITS
    )
    offsets = np.searchsorted(np.flatnonzero(found), offsets)
    responses = pa.table(
        {
            "block": requests["block"],
            "entries": arrays.pack_rows(entries[found], offsets),
            "steps": arrays.pack_rows(levels[positions], offsets),
            "documents": requests["documents"],
        }
    )
    return responses.filter(pa.array(np.diff(offsets) > 0))


def _build_block_sets(rows: pa.Table, threshold: Fraction) -> pa.Table:
    metadata = rows.filter(pc.field("documents").is_valid())
    responses = rows.filter(pc.field("documents").is_null())
    ids, has_id, sizes = arrays.unpack_rows(metadata["documents"], np.int64)[0].reshape(
        3, -1
    )
    tokens, offsets = _get_shared_tokens(
        arrays.unpack_rows(metadata["entries"], np.uint64)[0], responses, len(ids)
    )
    is_candidate = (has_id * sizes > 0) & (
        np.diff(offsets) * threshold.denominator >= sizes * threshold.numerator
    )

    keys, sets, anchors, merits = ([None] * len(ids) for _ in range(4))
    seen_keys = set()
    for row in np.flatnonzero(is_candidate):
        shared = np.sort(tokens[offsets[row] : offsets[row + 1]])
        keys[row] = hashlib.blake2b(
            sizes[row].tobytes() + shared.tobytes(), digest_size=16
        ).digest()
        if keys[row] not in seen_keys:
            seen_keys.add(keys[row])
            # Use mid-frequency shingles as anchors: edits are among the rarest and boilerplate is the most frequent.
            mid_frequency_hashes = (
                shared[len(shared) // 5 : len(shared) // 2 + 1] & _HASH_MASK
            )
            anchors[row] = np.sort(
                mix64(mid_frequency_hashes.view(np.uint64)).view(np.int64)
            )[:_NUM_ANCHORS]
            sets[row], merits[row] = (
                shared.tobytes(),
                (shared >> _HASH_BITS).sum() / sizes[row],
            )
    return pa.table(
        {
            "id": pa.array(ids, mask=has_id == 0),
            "size": sizes,
            "key": pa.array(keys, pa.binary()),
            "shared": pa.array(sets, pa.binary()),
            "anchors": pa.array(anchors, pa.list_(pa.int64())),
            "merit": pa.array(merits, pa.float64()),
        }
    )


def _get_shared_tokens(
    shared_postings: np.ndarray, responses: pa.Table, num_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's shared shingle tokens. ``shared_postings`` are the postings that were sent as a count."""
    entries = arrays.unpack_rows(responses["entries"], np.uint64)[0]
    levels = arrays.unpack_rows(responses["steps"], np.uint16)[0]
    tokens = levels.astype(np.int64) << _HASH_BITS | (entries >> _NOTE_BITS).astype(
        np.int64
    )
    has_row_index = _extract_payloads(entries) < _BLOCK_ROWS
    count_indices = np.flatnonzero(~has_row_index)
    count_indices = count_indices[np.argsort(entries[count_indices])]
    tokens = np.concatenate(
        [
            tokens[has_row_index],
            tokens[
                count_indices[np.searchsorted(entries[count_indices], shared_postings)]
            ],
        ]
    )
    row_indices = _extract_payloads(
        np.concatenate([entries[has_row_index], shared_postings])
    ).astype(np.uint16)
    return tokens[np.argsort(row_indices, kind="stable")], arrays.lengths_to_offsets(
        np.bincount(row_indices, minlength=num_docs)
    )


def _extract_payloads(entries: np.ndarray) -> np.ndarray:
    return (entries & _PAYLOAD_MASK).astype(np.int64)
