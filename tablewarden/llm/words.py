"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewarden.llm.arrays import (
    lengths_to_offsets,
    pack_rows,
    concat_ranges,
    row_sums,
    unpack_rows,
)

# Word separators. All are ASCII, so UTF-8 text can be split byte by byte.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MIX = np.uint64(0x94D049BB133111EB)
_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, as offsets into ``data``. Text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    separators: bytes

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as binary values."""
        word_bytes = np.frombuffer(self.data.translate(None, self.separators), np.uint8)
        return pack_rows(word_bytes, lengths_to_offsets(self.lengths))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing it in 8-byte blocks."""
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)
        head_blocks = blocks[self.starts] & _PREFIX_MASKS.take(
            self.lengths, mode="clip"
        )
        hashes = mix64(head_blocks + self.lengths.astype(np.uint64) * GOLDEN_RATIO)

        long_word_indices = np.flatnonzero(self.lengths > 8)
        tail_block_counts = (self.lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, tail_block_counts)
        offsets = 8 * concat_ranges(1, tail_block_counts)
        tail_blocks = blocks[self.starts[word_indices] + offsets] & _PREFIX_MASKS.take(
            self.lengths[word_indices] - offsets, mode="clip"
        )
        hashes[long_word_indices] += row_sums(
            mix64(tail_blocks + mix64(offsets.astype(np.uint64))),
            lengths_to_offsets(tail_block_counts),
        )
        return hashes


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, keep_case: bool = False
) -> TokenizedTexts:
    """Split texts on ``separators``, lowercasing ASCII letters unless ``keep_case`` is set. A null text has no words."""
    text_bytes, text_bounds = unpack_rows(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    )
    data = text_bytes.tobytes() if keep_case else text_bytes.tobytes().lower()
    in_word = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    word_bounds = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = word_bounds[0::2].copy()
    return TokenizedTexts(
        data,
        starts,
        word_bounds[1::2] - starts,
        np.searchsorted(starts, text_bounds),
        separators,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` words starting at each position, ignoring text boundaries."""
    padded = np.concatenate([hashes, np.zeros(size - 1, np.uint64)])
    ngram_hashes = hashes.copy()
    for offset in range(1, size):
        ngram_hashes *= GOLDEN_RATIO
        ngram_hashes += padded[offset : offset + len(hashes)]
    return mix64(ngram_hashes)


def find_ngram_starts(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of n-grams of ``size`` words that fit within one text, and their count per text."""
    counts = (np.diff(bounds) - size + 1).clip(0)
    return concat_ranges(bounds[:-1], counts), counts
