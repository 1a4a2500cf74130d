"""Byte-level byte-pair encoding (BPE) and decoding with a given rank table.

Merging is vectorized across words. The distinct words in many megabytes of text are stored as one linked list of
bytes, with an inverted index of the positions of every mergeable adjacent pair. Merges are then applied in rank
order, each at all of its positions at once, and only the pairs adjacent to a merge are reindexed.
"""

import base64
import heapq
import os
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tablewarden.llm import arrays
from tablewarden.llm.tasks import map_texts, share
from tablewarden.llm.words import GOLDEN_RATIO

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The pre-tokenization pattern used to train the vocabulary: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes of text per merge pass. Larger batches save little work, since new words keep appearing.
REPLAY_BYTES = 8 << 20

_NO_MERGE = np.iinfo(np.int32).max
_SLOT_BITS = 21
_POSITIONS_PER_BATCH = 1 << 17


class Tokenizer:
    """A BPE tokenizer in which a token's id is its rank. Produces the same ids as ``tiktoken`` for ordinary text."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern = pattern
        self.size = max(ranks.values()) + 1
        self.id_type = np.min_scalar_type(self.size - 1)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self.size)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        # Append a sentinel pair that never merges to keep binary search results in bounds.
        left, right, self._merged = np.array(
            [*merges, (self.size, self.size, _NO_MERGE)], np.int64
        ).T.copy()
        self._pairs = left << 32 | right
        # Hash table from pair to index. Slots with collisions hold -1 and fall back to binary search.
        slots = _hash_pairs_to_slots(self._pairs)
        self._places = np.zeros(1 << _SLOT_BITS, np.int32)
        self._places[slots] = np.where(
            np.bincount(slots)[slots] == 1, np.arange(len(slots)), -1
        )
        # Flag tokens that are the left or right half of a lower-ranked token.
        self.can_be_overtaken = np.zeros(self.size, bool)
        self.can_be_overtaken[
            np.concatenate([left[self._merged < left], right[self._merged < right]])
        ] = True

    @classmethod
    def load(
        cls,
        directory: str | None = None,
        filename: str = RANK_FILE,
        pattern: str = SPLIT_PATTERN,
    ) -> "Tokenizer":
        """Load a rank file (one base64 token and rank per line) from a local ``directory``, by default ``$TOKENIZER_DIR``."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], filename)
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line.strip())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of the token that each pair merges into, or ``_NO_MERGE`` if there is none."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._places.take(_hash_pairs_to_slots(pairs))
        collisions = np.flatnonzero(indices < 0)
        indices[collisions] = self._pairs.searchsorted(pairs[collisions])
        return np.where(
            self._pairs.take(indices) == pairs, self._merged.take(indices), _NO_MERGE
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode non-empty binary ``words`` as token ids, without further pre-tokenization."""
        return _MergeState(self, words).run()

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        pretokenize = regex.compile(self.pattern).findall
        pieces = [
            pa.array(pretokenize(text or ""), pa.string()) for text in texts.to_pylist()
        ]
        words = pa.concat_arrays(pieces).cast(pa.binary()).dictionary_encode()
        ids = self.encode_words(words.dictionary).take(words.indices)
        return arrays.list_array(
            ids.values,
            ids.offsets.to_numpy()[arrays.lengths_to_offsets(list(map(len, pieces)))],
        )

    def decode_ids(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= self.size))
        )
        data, token_offsets = arrays.unpack_rows(tokens)
        row_offsets = arrays.lengths_to_offsets(
            ids.value_lengths().fill_null(0).to_numpy()
        )
        has_invalid_id = arrays.row_sums(
            tokens.is_null().to_numpy(zero_copy_only=False), row_offsets
        )
        return pc.if_else(
            pa.array(has_invalid_id),
            None,
            arrays.pack_rows(data, token_offsets[row_offsets]),
        )

    def encode_and_decode(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode_texts(texts)
        return arrays.struct_array(ids=ids, decoded=self.decode_ids(ids))


def encode(text: Column, tokenizer: Tokenizer) -> Column:
    """Encode each text as token ids, without truncation or special tokens. Null or empty text gives an empty array.

    The result depends only on the row's text. Only the vocabulary is broadcast, and there is no shuffle.
    """
    return map_texts(tokenizer.encode_texts, text, "array<int>", REPLAY_BYTES)


def decode(ids: Column, tokenizer: Tokenizer) -> Column:
    """Decode token ids to bytes. A null array gives empty bytes; a null or out-of-vocabulary id gives null."""
    broadcast_tokenizer = share(SparkSession.active(), tokenizer)

    @arrow_udf("binary")
    def decoded(id_lists: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.decode_ids(id_lists)

    return decoded(ids)


def round_trip(text: Column, tokenizer: Tokenizer) -> Column:
    """Encode and decode in a single Python worker, returning a struct of the token ``ids`` and ``decoded`` bytes."""
    return map_texts(
        tokenizer.encode_and_decode,
        text,
        "ids array<int>, decoded binary",
        REPLAY_BYTES,
    )


def _hash_pairs_to_slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs.view(np.uint64) * GOLDEN_RATIO >> (64 - _SLOT_BITS)).view(np.int64)


class _MergeState:
    """The tokens of a batch of words as a doubly linked list over byte positions, with a sentinel node at the end."""

    def __init__(self, tokenizer: Tokenizer, words: pa.Array):
        data, self.bounds = arrays.unpack_rows(words)
        self.tokenizer = tokenizer
        self.gone = tokenizer.size
        sentinel = len(data)
        starts = self.bounds[:-1]
        lengths = np.diff(self.bounds)
        self.ids = np.append(tokenizer.byte_ids[data], np.int32(self.gone))
        self.before = np.arange(-1, sentinel, dtype=np.int32)
        self.after = np.arange(1, sentinel + 2, dtype=np.int32)
        self.before[starts] = self.after[starts + lengths - 1] = self.after[
            sentinel
        ] = sentinel

        # A word that is in the vocabulary maps directly to its token, even if no merge sequence would produce it.
        word_token_ids = pc.index_in(words, tokenizer.tokens).fill_null(-1).to_numpy()
        in_vocab = word_token_ids >= 0
        self.ids[arrays.concat_ranges(starts[in_vocab], lengths[in_vocab])] = self.gone
        self.ids[starts[in_vocab]] = word_token_ids[in_vocab]

        # Stale pairs are left in the index; ``pair_rank`` identifies the entries that are still valid.
        self.pair_rank = np.full(sentinel + 1, _NO_MERGE, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.queue: list[int] = []
        for start in range(0, sentinel, _POSITIONS_PER_BATCH):
            self._file(np.arange(start, min(start + _POSITIONS_PER_BATCH, sentinel)))

    def run(self) -> pa.ListArray:
        while self.queue:
            rank = heapq.heappop(self.queue)
            candidates = np.concatenate(self.index.pop(rank))
            positions = arrays.sorted_distinct(
                candidates.compress(self.pair_rank.take(candidates) == rank)
            ).astype(np.intp)
            if len(positions):
                self._merge(self._due(positions, rank), rank)
        token_positions = np.flatnonzero(self.ids != self.gone)
        return arrays.list_array(
            self.ids[token_positions], np.searchsorted(token_positions, self.bounds)
        )

    def _due(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Filter a rank's sorted positions to those that sequential left-to-right BPE would merge next in each word."""
        if self.tokenizer.can_be_overtaken[rank] and self._opens_earlier_merge(
            positions, rank
        ):
            leftmost = arrays.find_run_starts(
                np.searchsorted(self.bounds, positions, "right")
            )
            self._file(np.delete(positions, leftmost))
            return positions[leftmost]
        overlaps = self.after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        index_in_run = indices - np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[index_in_run % 2 == 0]

    def _opens_earlier_merge(self, positions: np.ndarray, rank: int) -> bool:
        """Return whether a merged token could merge with a neighbour at a lower rank, which would take priority."""
        merged = np.full(len(positions) + 1, rank)
        left = np.concatenate([self.ids[self.before[positions]], merged])
        right = np.concatenate([merged, self.ids[self.after[self.after[positions]]]])
        return self.tokenizer.merge_ranks(left, right).min() < rank

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self.after[positions]
        next_positions = self.after[right_positions]
        (
            self.ids[positions],
            self.ids[right_positions],
            self.pair_rank[right_positions],
        ) = (rank, self.gone, _NO_MERGE)
        self.after[positions], self.before[next_positions] = next_positions, positions
        self._file(np.concatenate([self.before[positions], positions]))

    def _file(self, positions: np.ndarray) -> None:
        """Index the pairs that currently start at ``positions`` by merge rank."""
        ranks = self.tokenizer.merge_ranks(
            self.ids.take(positions), self.ids.take(self.after.take(positions))
        )
        self.pair_rank[positions] = ranks
        entries = np.sort((ranks << 32 | positions).compress(ranks != _NO_MERGE))
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = arrays.find_run_starts(ranks).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(entries)]
        ):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.queue, rank)
            self.index[rank].append(positions[start:end])
