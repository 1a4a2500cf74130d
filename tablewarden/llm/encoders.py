"""Wrappers that run pretrained tokenizers through their own libraries and cache the token ids of each word.

Text is only split between two bytes that are never adjacent within a vocabulary token, and only where the libraries'
own pre-tokenization does not look across the split. The ids therefore match those from encoding the whole text, at a
fraction of the cost.
"""

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tablewarden.llm.arrays import lengths_to_offsets, pack_rows, unpack_rows
from tablewarden.llm.words import TokenizedTexts

# Per-worker cache capacity in bytes, for words and their token ids. The cache is cleared when it overflows.
MEMORY_BYTES = 64 << 20

# Average size of a cached word, and also of its token ids. Determines the number of buffer rows and hash slots.
_WORD_BYTES = 16
_WORDS_PER_BATCH = 128
_WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# ``normalizer_spec { add_dummy_prefix: false }`` as a protocol buffer. Appended to a model, it overrides that field.
_NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
_ASCII_LETTER_BYTES = [byte for byte in range(128) if chr(byte).isalpha()]


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder(ABC):
    """Base class for tokenizers. Executors receive just the file's content, so they need no local copy of the file."""

    def __init__(self, path: str | Path):
        self.content = Path(path).read_bytes()

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not hasattr(type(self), name)
        }

    @property
    @abstractmethod
    def spellings(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""

    @abstractmethod
    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word independently with the underlying library and return packed 32-bit token ids."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, adding no tokens or spaces. Nulls are treated as empty."""
        data, offsets = unpack_rows(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1 : len(data)] = self._may_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_word_start[offsets] = True
        word_starts = np.flatnonzero(is_word_start)
        words = pack_rows(data, word_starts).dictionary_encode()
        encoded = self._memory.ids_of(words.dictionary, self._encode_words)
        ids, word_offsets = unpack_rows(encoded.take(words.indices), np.uint32)
        return ids, word_offsets[np.searchsorted(word_starts, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the token ids and offsets returned by ``encode`` into the bytes of each text."""
        data, token_offsets = unpack_rows(self.spellings.take(ids))
        return pack_rows(data, token_offsets[offsets])

    @cached_property
    def sizes(self) -> np.ndarray:
        """The byte length of each token, indexed by token id."""
        return pc.binary_length(self.spellings).to_numpy()

    @cached_property
    def _may_cut(self) -> np.ndarray:
        """A lookup table of whether text can safely be split between each pair of bytes."""
        can_split = np.zeros((256, 256), bool)
        can_split[:, list(b" \n")] = True
        can_split[np.ix_(_ASCII_LETTER_BYTES, list(b".,;:!?"))] = True
        data, offsets = unpack_rows(self.spellings)
        interior_positions = np.setdiff1d(np.arange(len(data)), offsets)
        can_split[data[interior_positions - 1], data[interior_positions]] = False
        return can_split.ravel()

    @cached_property
    def _memory(self) -> "_Memory":
        return _Memory()


class ByteLevelEncoder(Encoder):
    """Encoder for a byte-level BPE file from the ``tokenizers`` library.

    With ``plain_specials``, special token strings in the input are encoded as ordinary text instead of special tokens.
    """

    def __init__(self, path: str | Path, plain_specials: bool = True):
        super().__init__(path)
        self.plain_specials = plain_specials
        config = json.loads(self.content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_supported = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
        )
        if config["normalizer"] or not is_supported:
            raise ValueError(
                f"{path} is not a byte-level tokenizer that leaves its text unchanged"
            )

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.encode_special_tokens = self.plain_specials
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def spellings(self) -> pa.Array:
        # In the vocabulary, a visible Latin-1 character represents its own byte. Other bytes map to U+0100 onwards.
        remapped_bytes = [
            byte
            for byte in range(256)
            if chr(byte) == " " or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(remapped_bytes, 256))
        added_tokens = self._library.get_added_tokens_decoder()
        vocab = enumerate(
            map(self._library.id_to_token, range(self._library.get_vocab_size()))
        )
        return pa.array(
            (
                token.encode()
                if token_id in added_tokens
                else token.translate(byte_decoder).encode("latin-1")
            )
            for token_id, token in vocab
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encode = partial(
            self._library.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        strings = words.view(pa.string()).to_numpy(zero_copy_only=False)
        batches = np.array_split(strings, len(strings) // _WORDS_PER_BATCH + 1)
        ids = np.fromiter(
            chain.from_iterable(encode([batch.tolist()])[0].ids for batch in batches),
            np.uint32,
        )
        return pack_rows(
            ids,
            np.searchsorted(
                lengths_to_offsets(self.sizes.take(ids)), unpack_rows(words)[1]
            ),
        )


class SentencePieceEncoder(Encoder):
    """Encoder for a ``sentencepiece`` model with byte fallback. Adding the dummy prefix space is left to the caller."""

    def __init__(self, path: str | Path):
        super().__init__(path)
        probe = "\N{LATIN SMALL LIGATURE FI}  A\t"
        if self._library.normalize(probe) != probe.replace(" ", _WORD_BOUNDARY_MARKER):
            raise ValueError(
                f"{path} is not a sentencepiece model that leaves its text unchanged"
            )

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(
            model_proto=self.content + _NO_DUMMY_PREFIX
        )

    @cached_property
    def spellings(self) -> pa.Array:
        pieces = enumerate(map(self._library.id_to_piece, range(len(self._library))))
        return pa.array(
            (
                bytes.fromhex(piece[3:5])
                if self._library.is_byte(token_id)
                else piece.replace(_WORD_BOUNDARY_MARKER, " ").encode()
            )
            for token_id, piece in pieces
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts. SentencePiece treats its word boundary marker as a space, so the marker does not round-trip."""
        return super().encode(pc.replace_substring(texts, _WORD_BOUNDARY_MARKER, " "))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids = self._library.encode(
            words.view(pa.string()).to_numpy(zero_copy_only=False).tolist(),
            num_threads=1,
        )
        return pack_rows(
            np.fromiter(chain.from_iterable(ids), np.uint32),
            lengths_to_offsets(list(map(len, ids))),
        )


class _Memory:
    """Cache of words and their packed token ids, backed by fixed-size, preallocated buffers.

    A lookup hashes the word to a slot and checks the word stored there, so a collision only costs a re-encode.
    The cache holds no reference back to the encoder: a worker has to free one job's cache before filling the next.
    """

    def __init__(self):
        self._forget()

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the packed token ids of distinct words, encoding only the cache misses."""
        data, offsets = unpack_rows(words)
        slots = TokenizedTexts(
            data.tobytes(), offsets[:-1], np.diff(offsets), offsets, b""
        ).hashes() % len(self._places)
        row_indices = self._places[slots]
        miss_indices = pc.indices_nonzero(
            pc.not_equal(self._words.take(row_indices), words)
        ).to_numpy()
        cached_ids = self._ids.take(row_indices)
        if not len(miss_indices):
            return cached_ids
        new_ids = encode(new_words := words.take(miss_indices))
        self._remember(slots[miss_indices], new_words, new_ids)
        order = np.arange(len(words))
        order[miss_indices] = len(words) + np.arange(len(miss_indices))
        return pa.concat_arrays([cached_ids, new_ids]).take(order)

    def _remember(self, slots: np.ndarray, words: pa.Array, ids: pa.Array) -> None:
        self._places[slots] = self._words.count + np.arange(len(words))
        if not (self._words.append(words) and self._ids.append(ids)):
            self._forget()

    def _forget(self) -> None:
        self._words, self._ids = _BinaryRowBuffer(MEMORY_BYTES // 2), _BinaryRowBuffer(
            MEMORY_BYTES // 2
        )
        self._places = np.zeros(MEMORY_BYTES // _WORD_BYTES + 1, np.int32)


class _BinaryRowBuffer:
    """Binary rows in a buffer of ``size`` bytes. Row 0 is an empty sentinel, so unused slots point to a valid row."""

    def __init__(self, size: int):
        self._data = np.empty(size, np.uint8)
        self._bounds = np.zeros(size // _WORD_BYTES + 2, np.int32)
        self.count = 1

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.count, buffers).take(indices)

    def append(self, rows: pa.Array) -> bool:
        """Append ``rows`` if they all fit, and return whether they were appended."""
        (data, offsets), used_bytes, new_count = (
            unpack_rows(rows),
            int(self._bounds[self.count]),
            self.count + len(rows),
        )
        if used_bytes + len(data) > len(self._data) or new_count >= len(self._bounds):
            return False
        (
            self._data[used_bytes : used_bytes + len(data)],
            self._bounds[self.count : new_count + 1],
        ) = (data, used_bytes + offsets)
        self.count = new_count
        return True
