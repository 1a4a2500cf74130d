"""Compute exact corpus word counts and score texts with the resulting unigram model.

Texts are split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended. The counts of the most
frequent words are broadcast for a map-side lookup. Only the remaining words, none of which is frequent in the counted
corpus, go through a shuffle join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    log10,
    octet_length,
    zeroifnull,
)

from tablewarden.llm import arrays
from tablewarden.llm.tasks import CHUNK_BYTES, iter_text_chunks, iter_text_slices
from tablewarden.llm.words import split_words
from tablewarden.plans.scratch import Store

# Limits for the broadcast counts: maximum number of words, and maximum bytes per word.
COMMON_WORDS, _COMMON_WORD_BYTES = 500_000, 32
# Bytes of text that are dictionary-encoded together.
VOCABULARY_BYTES = 16 << 20
# Schema of the per-text columns returned by ``look_up_words``.
LOOKUP_SCHEMA = (
    "n_tokens long, n_common long, common_gain double, other_words array<binary>"
)

# The end-of-text token is empty so that it cannot collide with a real word.
_END_TOKEN = b""


@dataclass(frozen=True)
class IndexedWords:
    """A batch of texts, dictionary-encoded as ``indices`` into their ``distinct`` words."""

    distinct: pa.Array
    indices: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "IndexedWords":
        chunks = (
            split_words(texts[row_slice])
            for row_slice in iter_text_slices(texts, CHUNK_BYTES)
        )
        strings, counts = zip(*((words.strings(), words.counts) for words in chunks))
        encoded = pa.concat_arrays(strings).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            arrays.lengths_to_offsets(np.concatenate(counts)),
        )

    def distinct_and_end(self) -> pa.Array:
        return pa.concat_arrays([self.distinct, pa.array([_END_TOKEN])])

    def entries_in(self, common_counts: pa.Table) -> pa.Table:
        """Look up each distinct word, then the end token, in ``common_counts``. Unmatched words get a row of nulls."""
        return common_counts.drop_columns("word").take(
            pc.index_in(self.distinct_and_end(), common_counts["word"])
        )


@dataclass(frozen=True)
class WordCounts:
    """A ``table`` of (word, count), with vocabulary size ``distinct`` and total token count ``tokens``."""

    table: DataFrame
    tokens: int
    distinct: int
    is_common: Column

    @classmethod
    def of(
        cls, texts_df: DataFrame, store: Store, max_common_words: int = COMMON_WORDS
    ) -> "WordCounts":
        """Count the words in the ``text`` column. Each task pre-aggregates its counts before the shuffle."""
        partial_counts_df = texts_df.select("text").mapInArrow(
            _count_words, "word binary, count long"
        )
        counts_df = store(
            partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
        )

        histogram = (
            counts_df.groupBy(length(F.bin("count")))
            .agg(count("*"), F.sum("count"))
            .collect()
        )
        num_tokens, vocab_size, min_count = 0, 0, 1
        for bit_length, num_words, occurrences in sorted(histogram, reverse=True):
            num_tokens = num_tokens + occurrences
            vocab_size = vocab_size + num_words
            if vocab_size > max_common_words:
                min_count = max(min_count, 1 << bit_length)
        is_common = (col("count") >= min_count) & (
            octet_length("word") <= _COMMON_WORD_BYTES
        )
        return cls(
            counts_df,
            num_tokens,
            vocab_size,
            is_common | (col("word") == lit(_END_TOKEN)),
        )

    def common(self) -> pa.Table:
        return self.table.filter(self.is_common).toArrow().combine_chunks()

    def with_base_score(self, lookup_df: DataFrame, key_column: str) -> DataFrame:
        """Replace the ``look_up_words`` columns with scores. ``lookup_df`` must be materialized and unique on ``key_column``.

        ``n_known`` is how many of the ``n_tokens`` are in the vocabulary. ``base_score`` is the text's log10
        probability, using add-0.5 smoothing with one extra entry for all out-of-vocabulary words.
        """
        rare_stats_df = (
            lookup_df.select(key_column, explode("other_words").alias("word"))
            .join(self.table.filter(~self.is_common).hint("shuffle_hash"), "word")
            .groupBy(key_column)
            .agg(
                count("*").alias("n_rare"),
                F.sum(log10(2 * col("count") + 1)).alias("rare_gain"),
            )
        )
        oov_log_prob = math.log10(0.5 / (self.tokens + 0.5 * (self.distinct + 1)))
        return (
            lookup_df.join(rare_stats_df, key_column, "left")
            .withColumn("n_known", col("n_common") + zeroifnull("n_rare"))
            .withColumn(
                "base_score",
                col("n_tokens") * oov_log_prob
                + col("common_gain")
                + zeroifnull("rare_gain"),
            )
            .drop("n_common", "common_gain", "other_words", "n_rare", "rare_gain")
        )


def look_up_words(
    words: IndexedWords, entries: pa.Table
) -> dict[str, np.ndarray | pa.Array]:
    """Return the ``LOOKUP_SCHEMA`` columns. A word's gain is its log10 probability minus that of an unknown word."""
    counts = entries["count"].fill_null(0).to_numpy()
    gains = np.log10(2 * counts + 1)
    unmatched_positions = np.flatnonzero((counts == 0).take(words.indices))
    unmatched_offsets = np.searchsorted(unmatched_positions, words.bounds)
    return {
        "n_tokens": np.diff(words.bounds) + 1,
        "n_common": np.diff(words.bounds)
        - np.diff(unmatched_offsets)
        + (counts[-1] > 0),
        "common_gain": arrays.row_sums(gains.take(words.indices), words.bounds)
        + gains[-1],
        "other_words": arrays.list_array(
            words.distinct.take(words.indices[unmatched_positions]), unmatched_offsets
        ),
    }


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in iter_text_chunks(batches, VOCABULARY_BYTES):
        words = IndexedWords.of(docs["text"])
        counts = np.append(np.bincount(words.indices), len(docs))
        yield pa.record_batch({"word": words.distinct_and_end(), "count": counts})
