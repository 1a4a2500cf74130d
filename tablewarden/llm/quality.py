"""Score document quality with a k-nearest-neighbours classifier in a latent semantic (LSA) space.

A text's features are its words, its word shapes (case, digits, punctuation and length), consecutive duplicate words,
and counts of distinct and repeated n-grams. Terms are hashed into a fixed number of columns, weighted by inverse
document frequency (IDF), and reduced with a truncated singular value decomposition (SVD).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tablewarden.functions.columns import named
from tablewarden.llm import arrays
from tablewarden.llm.sampling import bounded_sample
from tablewarden.llm.tasks import map_texts
from tablewarden.llm.words import (
    TokenizedTexts,
    hash_ngrams,
    find_ngram_starts,
    mix64,
    split_words,
)

# Minimum score for a document to be considered high quality.
QUALITY_THRESHOLD = 0.7
MAX_EXAMPLES = 8_000

_WORD_TERMS = 256
_SHAPE_TERMS = 512
_RUN_LENGTHS = (2, 5)
NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + 1 + 2 * len(_RUN_LENGTHS)
_LONG_WORD_LENGTH = 6
_BLOCK_ROWS = 128


@dataclass(frozen=True)
class QualityClassifier:
    """A k-NN classifier over the unit vectors ``examples`` and their ``labels``. ``projection`` embeds the terms."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        text_column: str = "text",
        label_column: str = "quality",
        max_examples: int = MAX_EXAMPLES,
        dimensions: int = 48,
        neighbours: int = 9,
    ) -> "QualityClassifier":
        """Fit the latent space on at most ``max_examples`` distinct rows labelled 0 or 1, and store them as examples.

        Rows with any other label, or with no words, are dropped. ``max_examples`` also limits the broadcast size.
        """
        training_df = labelled_df.select(
            named(text_column).alias("text"),
            named(label_column).cast("int").alias("label"),
        )
        sample_df = bounded_sample(
            training_df.filter(col("label").isin(0, 1)), max_examples
        )
        # The sample ends up in a single partition, so repartition it to count terms in parallel.
        sample_df = sample_df.repartition(
            labelled_df.sparkSession.sparkContext.defaultParallelism
        )
        features = sample_df.select(
            map_texts(_pack_term_weights, col("text"), "binary").alias("terms"), "label"
        ).toArrow()
        features = features.sort_by([("terms", "ascending"), ("label", "ascending")])
        terms = arrays.unpack_rows(features["terms"], np.float32)[0].reshape(
            -1, NUM_TERMS
        )
        has_words = terms.any(axis=1)
        terms = terms[has_words]
        labels = features["label"].to_numpy()[has_words]

        idf = (
            1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
        ).astype(np.float32)
        tfidf = _normalize_rows(terms * idf)
        components = np.linalg.eigh(tfidf.T @ tfidf)[1][:, -dimensions:]
        projection = idf[:, None] * components
        return cls(projection, _normalize_rows(terms @ projection), labels, neighbours)

    def score(self, text: Column) -> Column:
        """Score each full text from 0 to 1 as the mean label of its nearest neighbours, weighted by cosine similarity.

        The search is exhaustive and includes all ties for the k-th neighbour. A null or blank text scores 0. A text
        with no similar example gets the mean training label, or defaults to 1 if there are no examples at all. The
        score depends only on the row's text and requires no shuffle.
        """
        return map_texts(self.score_texts, text, "double")

    def score_texts(self, texts: pa.Array) -> pa.Array:
        terms = compute_term_weights(texts)
        scores = np.ones(len(texts))
        if len(self.labels):
            vectors = _normalize_rows(terms @ self.projection)
            for start in range(0, len(texts), _BLOCK_ROWS):
                scores[start : start + _BLOCK_ROWS] = self.vote(
                    vectors[start : start + _BLOCK_ROWS]
                )
        return pa.array(np.where(terms.any(axis=1), scores, 0.0))

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        similarities = vectors @ self.examples.T
        kth = max(len(self.labels) - self.neighbours, 0)
        # Allow for rounding error: identical vectors can get similarities that differ in the last bit.
        cutoff = np.partition(similarities, kth, axis=1)[:, [kth]] - np.float32(1e-6)
        row_indices, example_indices = np.divmod(
            np.flatnonzero(similarities >= cutoff), len(self.labels)
        )
        weights = similarities[row_indices, example_indices].clip(0)
        total_weight = np.bincount(row_indices, weights, len(vectors))
        positive_weight = np.bincount(
            row_indices, weights * self.labels[example_indices], len(vectors)
        )
        return np.divide(
            positive_weight,
            total_weight,
            out=np.full(len(vectors), self.labels.mean()),
            where=total_weight > 0,
        )


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return one row of term counts per text, square-root scaled so that frequent terms do not dominate."""
    words = split_words(texts, keep_case=True)
    hashes = words.hashes()
    text_ids = arrays.lengths_to_row_indices(words.counts)

    def count_terms(term_hashes: np.ndarray, num_columns: int) -> np.ndarray:
        flat_indices = text_ids * num_columns + (
            term_hashes & np.uint64(num_columns - 1)
        ).astype(np.int64)
        return np.bincount(flat_indices, minlength=len(texts) * num_columns).reshape(
            len(texts), num_columns
        )

    adjacent_repeats = np.bincount(
        text_ids[1:][(hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])],
        minlength=len(texts),
    )
    ngram_counts = [
        count
        for n in _RUN_LENGTHS
        for count in _count_distinct_and_repeated_ngrams(hashes, words.bounds, n)
    ]
    terms = np.column_stack(
        [
            count_terms(hashes, _WORD_TERMS),
            count_terms(_hash_word_shapes(words), _SHAPE_TERMS),
            adjacent_repeats,
            *ngram_counts,
        ]
    )
    return np.sqrt(terms, dtype=np.float32)


def _pack_term_weights(texts: pa.Array) -> pa.Array:
    return arrays.pack_rows(
        compute_term_weights(texts).ravel(), np.arange(len(texts) + 1) * NUM_TERMS
    )


def _classify_byte(byte: int) -> int:
    """Map lowercase and non-ASCII bytes to ``a``, uppercase to ``A`` and digits to ``0``. Leave others unchanged."""
    character = chr(byte)
    if byte >= 128 or character.islower():
        return ord("a")
    return (
        ord("A") if character.isupper() else ord("0") if character.isdigit() else byte
    )


_BYTE_CLASS_TABLE = bytes(map(_classify_byte, range(256)))


def _hash_word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Hash the character classes of each word's first, middle and last byte, together with a long-word flag."""
    byte_classes = np.frombuffer(words.data.translate(_BYTE_CLASS_TABLE), np.uint8)
    shapes = (words.lengths >= _LONG_WORD_LENGTH).astype(np.uint64)
    for offset in (0, words.lengths // 2, words.lengths - 1):
        shapes = shapes << 8 | byte_classes[words.starts + offset]
    return mix64(shapes)


def _count_distinct_and_repeated_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct word n-grams and the number of repeat occurrences in each text."""
    starts, ngram_counts = find_ngram_starts(offsets, n)
    text_ids = arrays.lengths_to_row_indices(ngram_counts).astype(np.uint64)
    distinct_keys = arrays.sorted_distinct(
        text_ids << 44 | hash_ngrams(hashes, n)[starts] >> 20
    )
    distinct_counts = np.bincount(
        (distinct_keys >> 44).astype(np.int64), minlength=len(ngram_counts)
    )
    return distinct_counts, ngram_counts - distinct_counts


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(1e-12)
