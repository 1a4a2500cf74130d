"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1 bits. For each bit, a logistic regression on hashed byte n-grams separates
the +1 languages from the -1 languages. The prediction is the language whose codeword has the lowest loss, which
tolerates a few bit errors. Each bit's loss is weighted by its reliability for that language (Escalera et al., 2010).
"""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, regexp_extract_all

from tablewarden.functions.columns import named
from tablewarden.llm import arrays
from tablewarden.llm.sampling import stratified_sample
from tablewarden.llm.tasks import map_texts

UNDETERMINED = "und"

_BUCKET_BITS = 18
_NGRAM_MASKS = np.array([0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)
# Knuth's 32-bit multiplicative hash constant.
_HASH_MULTIPLIER = np.uint32(2654435761)
_LETTERS_ONLY_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
# Train on snippets of a few words so that short texts are classified as reliably as long ones.
_SNIPPET_PATTERN = r"\S{1,30}(?:\s{1,4}\S{1,30}){0,5}"
_EPOCHS = 3
_BATCH_SNIPPETS = 256
_LEARNING_RATE = 0.5
_CHUNK_BYTES = 128 << 10


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier built from one binary classifier per codeword bit.

    ``codewords`` and ``reliability`` have a row per language, and ``weights`` has a row per hash bucket. All three
    have a column per bit.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray
    least_lead: float

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        text_column: str = "text",
        language_column: str = "lang",
        max_documents: int = 8_000,
        max_snippets: int = 24_000,
        min_score_gap: float = 0.1,
    ) -> "LanguageIdentifier":
        """Train on rows that have a language label and text containing at least one letter.

        Samples up to ``max_documents`` distinct rows, stratified evenly by language, then up to ``max_snippets``
        snippets of at most six words from anywhere in their texts. Only those snippets are collected to the driver.
        """
        text = named(text_column).cast("string")
        language = named(language_column).cast("string")
        valid_examples = examples.select(
            language.alias("lang"), text.alias("text")
        ).dropna()
        documents = stratified_sample(valid_examples, "lang", max_documents).persist()
        try:
            snippets = explode(regexp_extract_all("text", lit(_SNIPPET_PATTERN), 0))
            # Swap the column order so that the second sample is independent of the first.
            snippets = documents.select(snippets.alias("snippet"), "lang").filter(
                col("snippet").rlike(r"\p{L}")
            )
            sample = stratified_sample(snippets, "lang", max_snippets).toArrow()
        finally:
            documents.unpersist()
        sample = sample.sort_by([("lang", "ascending"), ("snippet", "ascending")])
        sample = sample.take(np.random.default_rng(0).permutation(len(sample)))
        languages = sorted(pc.unique(sample["lang"]).to_pylist())
        labels = pc.index_in(
            sample["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        codewords = make_codewords(len(languages))
        weights, accuracy = _train_bit_classifiers(
            sample["snippet"].combine_chunks(), labels, codewords
        )
        return cls(
            languages,
            codewords,
            weights,
            accuracy / accuracy.sum(axis=1, keepdims=True),
            min_score_gap,
        )

    def identify(self, text: Column) -> Column:
        """Classify each full text, returning a struct of ``language``, ``score``, ``ambiguous`` and ``familiarity``.

        Scores sum to 1 across languages. A prediction is ambiguous if the top two scores differ by less than
        ``least_lead``; ties are broken alphabetically. Familiarity is the fraction of the text's 4-grams seen in
        training, and is low for unseen languages.

        Null texts and texts without letters return ``und`` with zero score and familiarity, and are not ambiguous.
        The same applies to all texts if the training set was empty. Each row is processed independently, and only
        the fixed-size model is broadcast.
        """
        schema = "language string, score double, ambiguous boolean, familiarity double"
        return map_texts(self.identify_texts, text, schema, _CHUNK_BYTES)

    def identify_texts(self, texts: pa.Array) -> pa.StructArray:
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        is_classifiable = has_letter & bool(self.languages)
        familiarity = np.zeros(len(texts))
        # The first column represents "undetermined"; the last is padding that guarantees a runner-up.
        scores = np.zeros((len(texts), len(self.languages) + 2))
        if is_classifiable.any():
            buckets, offsets = _hash_ngrams_to_buckets(texts.filter(is_classifiable))
            scores[is_classifiable, 1:-1] = self.decode(
                _compute_margins(self.weights, buckets, offsets)
            )
            was_seen = self.weights[buckets[-1], 0] != 0
            familiarity[is_classifiable] = np.add.reduceat(
                was_seen, offsets[:-1], dtype=np.int64
            ) / np.diff(offsets)
        runner_up, best = np.sort(scores)[:, -2:].T
        return arrays.struct_array(
            language=pa.array([UNDETERMINED, *self.languages]).take(
                scores.argmax(axis=1)
            ),
            score=best.copy(),
            ambiguous=is_classifiable & (best - runner_up < self.least_lead),
            familiarity=familiarity,
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert the bit classifiers' margins to per-language scores, where the nearest codeword scores highest."""
        losses = sum(
            np.logaddexp(0, -bit * margins.astype(np.float64))
            @ (self.reliability * (self.codewords == bit)).T
            for bit in (1, -1)
        )
        # Codewords differ in about half of their bits, so twice the difference in mean loss gives the log-odds.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)


def is_reliable(
    result: Column, min_score: float = 0.65, min_familiarity: float = 0.5
) -> Column:
    """Check that an ``identify`` result is unambiguous and meets the score and familiarity thresholds."""
    return (
        ~result["ambiguous"]
        & (result["score"] >= min_score)
        & (result["familiarity"] >= min_familiarity)
    )


def make_codewords(n_classes: int) -> np.ndarray:
    """Build the code matrix, with one codeword per class.

    Uses an exhaustive code for up to five classes, and otherwise the best separated of 100 random codes with
    ``ceil(10 * log2(n_classes))`` bits.
    """
    if n_classes <= 5:
        splits = [
            (1, *rest)
            for rest in product((-1, 1), repeat=max(n_classes - 1, 0))
            if -1 in rest
        ]
        return np.array(splits).T if splits else np.ones((n_classes, 1), int)
    rng = np.random.default_rng(0)
    n_bits = math.ceil(10 * math.log2(n_classes))
    balanced_splits = np.tile(np.resize([1, -1], n_classes)[:, None], n_bits)
    codes = (rng.permuted(balanced_splits, axis=0) for _ in range(100))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(n_classes, 1)].max()
    )


def _hash_ngrams_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the 1- to 4-grams (rows) starting at each byte (columns), and the text offsets.

    Texts are lowercased, and each run of non-letter ASCII characters is collapsed to one space.
    """
    data, offsets = arrays.unpack_rows(
        pc.binary_join_element_wise("", pc.utf8_lower(texts.cast(pa.string())), "", " ")
    )
    data = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY_TABLE), np.uint8)
    is_letter = data != ord(" ")
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    data = data[keep_mask]
    offsets = arrays.lengths_to_offsets(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    )

    four_grams = np.ndarray(
        len(data), "<u4", data.tobytes() + bytes(4), strides=1
    ).copy()
    for bytes_left, mask in enumerate(_NGRAM_MASKS[:-1], start=1):
        four_grams[offsets[1:][np.diff(offsets) >= bytes_left] - bytes_left] &= mask
    return (four_grams & _NGRAM_MASKS[:, None]) * _HASH_MULTIPLIER >> (
        32 - _BUCKET_BITS
    ), offsets


def _compute_margins(
    weights: np.ndarray, buckets: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    byte_scores = weights.take(buckets[0], axis=0)
    for ngram_buckets in buckets[1:]:
        byte_scores += weights.take(ngram_buckets, axis=0)
    return arrays.row_sums(byte_scores, offsets) / np.sqrt(np.diff(offsets))[:, None]


def _train_bit_classifiers(
    snippets: pa.Array, labels: np.ndarray, codewords: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Train all bit classifiers with Adagrad, and return their weights and per-language accuracy.

    Accuracy uses progressive validation: in the first epoch, each batch is evaluated before it is trained on.
    """
    weights = np.zeros((1 << _BUCKET_BITS, codewords.shape[1]), np.float32)
    grad_sq_sums = np.full_like(weights, 0.1)
    n_correct = np.ones(codewords.shape)
    n_seen = np.bincount(labels, minlength=len(codewords))[:, None] + 2
    for epoch, start in product(
        range(_EPOCHS), range(0, len(snippets), _BATCH_SNIPPETS)
    ):
        batch = slice(start, start + _BATCH_SNIPPETS)
        buckets, offsets = _hash_ngrams_to_buckets(snippets[batch])
        targets = codewords[labels[batch]]
        lengths = np.diff(offsets)
        signed_margins = targets * _compute_margins(weights, buckets, offsets)
        if epoch == 0:
            np.add.at(n_correct, labels[batch], signed_margins > 0)

        neg_grads = (
            targets
            * np.exp(-np.logaddexp(0, signed_margins))
            / np.sqrt(lengths)[:, None]
        )
        active_buckets = arrays.sorted_distinct(buckets.ravel())
        slots = np.empty(len(weights), np.int64)
        slots[active_buckets] = np.arange(len(active_buckets))
        slots, snippet_indices = slots[buckets.ravel()], np.tile(
            arrays.lengths_to_row_indices(lengths), len(buckets)
        )
        step = np.stack(
            [np.bincount(slots, neg_grad[snippet_indices]) for neg_grad in neg_grads.T],
            axis=1,
        )
        grad_sq_sums[active_buckets] += step**2
        weights[active_buckets] += (
            _LEARNING_RATE * step / np.sqrt(grad_sq_sums[active_buckets])
        )
    return weights, n_correct / n_seen
