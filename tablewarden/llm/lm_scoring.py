"""Score texts with a causal self-attention model trained on the corpus, alongside a unigram baseline.

Both models are fitted on all training documents. The attention model trains for one epoch, in phases of local gradient
descent: each phase trains one replica per shard, and Spark averages the weight deltas. Only the fixed-size weights and
token co-occurrence counts, plus a bounded list of common words, are collected to the driver.

A hash of each row determines its phase, shard and position in the shard, and deltas are summed as integers. The model
therefore depends only on the input rows, not on partitioning, cluster size or task retries.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tablewarden.functions.columns import named
from tablewarden.llm import arrays
from tablewarden.llm.attention import AttentionModel, ModelConfig, Trainer
from tablewarden.llm.bpe import Tokenizer
from tablewarden.llm.tasks import prepare_tasks, share, iter_text_chunks
from tablewarden.llm.token_tree import (
    PROFILE_COLUMNS,
    assign_leaves,
    get_profile_indices,
)
from tablewarden.llm.unigrams import (
    COMMON_WORDS,
    LOOKUP_SCHEMA,
    VOCABULARY_BYTES,
    IndexedWords,
    WordCounts,
    look_up_words,
)
from tablewarden.plans.checkpoints import materialize
from tablewarden.plans.scratch import scratch_tables

# Documents are hashed into buckets, and each phase trains on the buckets up to the next boundary. The first phase is
# short because replicas trained for too long from random weights diverge too far to be averaged.
_PHASE_BOUNDARIES = (0, 1, 4, 16)
_TOKENS_PER_BATCH = 1 << 20
# Target number of shards, subject to a minimum and maximum number of subwords per shard.
_SHARDS = 96
_LEAST_SHARD_TOKENS = 1 << 20
_MOST_SHARD_TOKENS = 1 << 25
_WEIGHT_DELTA_UNIT = 2.0**-24


def score_corpus(
    docs: DataFrame,
    tokenizer: Tokenizer,
    held_out: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    shape: ModelConfig = ModelConfig(),
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score every row.

    Returns the id, ``held_out`` and ``score``, the model's log10 probability of the text's subwords and end-of-text
    token (``n_subwords`` in total). ``n_tokens``, ``n_known`` and ``base_score`` come from ``WordCounts``, fitted on
    ``train_tokens`` words. Words are split on ASCII whitespace, and only A to Z are lowercased.

    Null or blank text has only the end-of-text token, and long texts are never truncated. Duplicate rows are each
    trained on and scored, null ids are preserved, and a null ``held_out`` is treated as false. Other columns are
    ignored. With no training rows, all words are unknown and subword probabilities are roughly uniform. Empty input
    gives empty output.
    """
    spark = docs.sparkSession
    prepare_tasks(spark)
    text = named(text_column).cast("string")
    texts = docs.select(
        named(id_column).alias("id"),
        held_out.eqNullSafe(True).alias("held_out"),
        text.alias("text"),
    )
    with scratch_tables(spark) as store:
        word_counts = WordCounts.of(texts.filter(~col("held_out")), store, common_words)
        encoded = store(
            _encode_texts(texts, tokenizer, word_counts).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        broadcast_model = share(
            spark, _trained(encoded.filter(~col("held_out")), tokenizer, shape)
        )
        id_type = tokenizer.id_type

        @arrow_udf("double")
        def log10_probability(subwords: pa.Array) -> pa.Array:
            log_probabilities = [
                arrays.row_sums(
                    broadcast_model.value.token_log_probabilities(ids, offsets),
                    offsets + np.arange(len(offsets)),
                )
                for ids, offsets in _unpack_token_batches([subwords], id_type)
            ]
            return pa.array(np.concatenate(log_probabilities) / math.log(10))

        scored = encoded.withColumn("score", log10_probability("subwords")).drop(
            "subwords"
        )
        return materialize(
            word_counts.with_base_score(scored, "row").select(
                col("id").alias(id_column),
                "held_out",
                "n_tokens",
                "n_known",
                lit(word_counts.tokens).cast("long").alias("train_tokens"),
                "base_score",
                "score",
                "n_subwords",
            )
        )


def _encode_texts(
    texts: DataFrame, tokenizer: Tokenizer, word_counts: WordCounts
) -> DataFrame:
    """Replace each text with its common-word lookup results and its packed token ids (``subwords``)."""
    common_words = word_counts.common()
    common_word_tokens = _tokenize_words(
        common_words["word"].combine_chunks(), tokenizer
    )
    broadcast_state = share(
        texts.sparkSession,
        (tokenizer, common_words.append_column("spelling", common_word_tokens)),
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_tokenizer, lookup_table = broadcast_state.value
        for docs in iter_text_chunks(batches, VOCABULARY_BYTES):
            words = IndexedWords.of(docs["text"])
            entries = words.entries_in(lookup_table)
            # Only tokenise words that have no precomputed tokens in the lookup table.
            cached_tokens = entries["spelling"].combine_chunks()[:-1]
            indices = np.arange(len(cached_tokens))
            cache_misses = np.flatnonzero(cached_tokens.is_null())
            indices[cache_misses] = len(cached_tokens) + np.arange(len(cache_misses))
            combined_tokens = pa.concat_arrays(
                [
                    cached_tokens,
                    _tokenize_words(
                        words.distinct.take(cache_misses), worker_tokenizer
                    ),
                ]
            )
            word_tokens = combined_tokens.take(indices).take(words.indices)
            offsets = word_tokens.offsets.to_numpy()[words.bounds].astype(np.int64)
            yield pa.record_batch(
                {
                    "id": docs["id"],
                    "held_out": docs["held_out"],
                    **look_up_words(words, entries),
                    "subwords": arrays.pack_rows(
                        word_tokens.values.to_numpy().astype(worker_tokenizer.id_type),
                        offsets,
                    ),
                    "n_subwords": np.diff(offsets) + 1,
                }
            )

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        encode,
        f"id {id_type}, held_out boolean, {LOOKUP_SCHEMA}, subwords binary, n_subwords long",
    )


def _tokenize_words(words: pa.Array, tokenizer: Tokenizer) -> pa.ListArray:
    """Encode each word as subwords, with a leading space to match how it appears in running text."""
    return tokenizer.encode_words(pc.binary_join_element_wise(b"", words, b" "))


def _unpack_token_batches(
    columns: Iterable[pa.Array], id_type: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Unpack subwords into batches of flat token ids and text offsets, independent of input batch boundaries."""
    pending = pa.array([], pa.binary())
    for column in columns:
        packed = pa.concat_arrays([pending, column.cast(pa.binary())])
        lengths = pc.binary_length(packed).to_numpy() // id_type.itemsize + 1
        *full_batches, pending = [
            packed[batch_slice]
            for batch_slice in arrays.slice_by_size(lengths, _TOKENS_PER_BATCH)
        ] or [packed]
        yield from (arrays.unpack_rows(batch, id_type) for batch in full_batches)
    if len(pending):
        yield arrays.unpack_rows(pending, id_type)


def _trained(
    training: DataFrame, tokenizer: Tokenizer, shape: ModelConfig
) -> AttentionModel:
    cooccurrences = _compute_cooccurrence_counts(
        training.select("subwords"), tokenizer.size, tokenizer.id_type
    )
    token_to_leaf = assign_leaves(cooccurrences, shape.classes, shape.leaves)
    model = AttentionModel.untrained(cooccurrences.sum(axis=1), token_to_leaf, shape)
    total_shards = cooccurrences.sum() / np.clip(
        cooccurrences.sum() / _SHARDS, _LEAST_SHARD_TOKENS, _MOST_SHARD_TOKENS
    )
    hashed_docs = training.select(xxhash64("id", "subwords").alias("draw"), "subwords")
    completed_batches = 0
    for start, end in pairwise(_PHASE_BOUNDARIES):
        phase_docs = hashed_docs.filter(
            pmod("draw", lit(_PHASE_BOUNDARIES[-1])).between(start, end - 1)
        )
        num_shards = max(1, round(total_shards * (end - start) / _PHASE_BOUNDARIES[-1]))
        shards = phase_docs.repartitionById(
            num_shards, pmod(F.hash("draw"), lit(num_shards))
        ).sortWithinPartitions(*hashed_docs.columns)
        model, num_batches = _train_phase(
            model, completed_batches, shards, tokenizer.id_type
        )
        completed_batches += num_batches
    return model


def _compute_cooccurrence_counts(
    training: DataFrame, size: int, id_type: np.dtype
) -> np.ndarray:
    """Count how often each token follows the tokens mapped to each profile column.

    The result has one row for each of the ``size`` tokens, plus a final row for the end-of-text token.
    """
    num_cells = (size + 1) * PROFILE_COLUMNS

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_cells, np.int64)
        for ids, offsets in _unpack_token_batches(
            (batch["subwords"] for batch in batches), id_type
        ):
            np.add.at(counts, get_profile_indices(ids, offsets, size), 1)
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "count": counts[nonzero_cells]})

    cell_counts = (
        training.mapInArrow(count_cooccurrences, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    return np.bincount(
        cell_counts[0].to_numpy(), cell_counts[1].to_numpy(), num_cells
    ).reshape(-1, PROFILE_COLUMNS)


def _train_phase(
    model: AttentionModel,
    completed_batches: int,
    training: DataFrame,
    id_type: np.dtype,
) -> tuple[AttentionModel, int]:
    """Run one training phase and return the updated model and the maximum batch count across shards.

    Each partition is one shard. Each weight is updated by its mean delta over the shards that changed it.
    """
    broadcast_model = share(training.sparkSession, model)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(broadcast_model.value, completed_batches)
        for ids, offsets in _unpack_token_batches(
            (batch["subwords"] for batch in batches), id_type
        ):
            trainer.learn(ids, offsets)
        deltas = np.concatenate(
            [
                (trainer.weights[name] - initial).ravel()
                for name, initial in broadcast_model.value.weights.items()
            ]
        )
        indices = np.flatnonzero(deltas)
        quantized_deltas = np.rint(deltas[indices] / _WEIGHT_DELTA_UNIT).astype(
            np.int64
        )
        yield pa.record_batch(
            {
                "place": indices,
                "units": quantized_deltas,
                "batches": np.full(len(indices), trainer.batches),
            }
        )

    indices, mean_deltas, batch_counts = (
        training.mapInArrow(train_shard, "place long, units long, batches long")
        .groupBy("place")
        .agg(F.sum("units") * _WEIGHT_DELTA_UNIT / count("*"), F.max("batches"))
        .toArrow()
        .columns
    )
    broadcast_model.destroy()
    offsets = arrays.lengths_to_offsets(
        [values.size for values in model.weights.values()]
    )
    deltas = np.bincount(
        indices.to_numpy(), mean_deltas.to_numpy(), offsets[-1]
    ).astype(np.float32)
    updates = zip(model.weights.items(), np.split(deltas, offsets[1:-1]))
    weights = {
        name: values + delta.reshape(values.shape) for (name, values), delta in updates
    }
    return replace(model, weights=weights), pc.max(batch_counts).as_py() or 0
