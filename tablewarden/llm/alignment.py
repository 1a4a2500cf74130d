"""Byte-level token alignment between two tokenizers, for transferring labels or logits across vocabularies.

A text is split into groups at the token boundaries shared by both tokenizers. Within a group, every A token is linked
to every B token. Aggregated over a corpus, the link counts show which B id best matches each A id.
"""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
)

from tablewarden.functions.columns import named
from tablewarden.llm.arrays import (
    lengths_to_offsets,
    list_array,
    pack_rows,
    concat_ranges,
    lengths_to_row_indices,
    find_run_starts,
    struct_array,
    unpack_rows,
)
from tablewarden.llm.encoders import Encoder
from tablewarden.llm.tasks import map_texts
from tablewarden.plans.checkpoints import materialize
from tablewarden.plans.scratch import scratch_tables
from tablewarden.plans.sizing import MAX_BROADCAST_ROWS

# Output fields available for each aligned text. Positions are zero-based token indices per tokenizer.
ALIGNMENT_FIELDS = {
    "ids_a": "array<int>",
    "ids_b": "array<int>",
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    # The token ids of each group, formatted as ``a1,a2|b1;a3|b2,b3``.
    "groups": "string",
    # Token pairs with overlapping byte ranges, in text order.
    "overlaps": "array<struct<position_a: int, position_b: int, bytes: int>>",
    # Distinct pairs of linked ids, with the number of token pairs for each.
    "links": "array<struct<id_a: int, id_b: int, times: long>>",
}
TOKEN_PAIR_COLUMNS = ["id_a", "id_b"]

_ID_BITS = 20
_ID_MASK = (1 << _ID_BITS) - 1
_CHUNK_BYTES = 512 << 10
_SEPARATORS = _COMMA, _BAR, _SEMICOLON, _NOTHING = range(4)


@dataclass(frozen=True)
class TokenizerAligner:
    """Align two tokenizers with up to a million ids each. A space is prepended to the text before encoding."""

    a: Encoder
    b: Encoder

    def align(self, text: Column, *fields: str) -> Column:
        """Return a struct of the requested ``ALIGNMENT_FIELDS`` (default: all) for a full text of any length.

        Requires no shuffle and is deterministic. A text that is null, empty or does not round-trip through both
        tokenizers yields no tokens: its counts are 0, its arrays are empty and ``groups`` is the empty string.
        """
        fields = fields or tuple(ALIGNMENT_FIELDS)
        fields_ddl = ", ".join(f"{name}: {ALIGNMENT_FIELDS[name]}" for name in fields)
        return map_texts(
            partial(self._describe, fields), text, f"struct<{fields_ddl}>", _CHUNK_BYTES
        )

    def _describe(self, fields: tuple[str, ...], texts: pa.Array) -> pa.Array:
        prefixed = pc.if_else(
            pc.not_equal(texts, ""), pc.binary_join_element_wise("", texts, " "), ""
        ).fill_null("")
        encodings = [
            (encoder, *encoder.encode(prefixed)) for encoder in (self.a, self.b)
        ]
        round_trip_masks = (
            pc.equal(encoder.decode(ids, row_offsets), prefixed.cast(pa.binary()))
            for encoder, ids, row_offsets in encodings
        )
        is_lossless = pc.and_(*round_trip_masks).to_numpy(zero_copy_only=False)
        batch = _AlignedBatch(
            *(_Side.of(*encoding, is_lossless) for encoding in encodings),
            self._numerals,
        )
        return struct_array(**{name: getattr(batch, name) for name in fields})

    @cached_property
    def _numerals(self) -> pa.Array:
        """Lookup table of every token id as a decimal string, with one entry per trailing separator."""
        ids = range(max(len(self.a.sizes), len(self.b.sizes)))
        return pa.array(
            [
                f"{token_id}{separator}"
                for token_id in ids
                for separator in (",", "|", ";", "")
            ]
        )


def count_documents_per_link(aligned_df: DataFrame) -> DataFrame:
    """Count the ``documents`` (rows) containing each linked id pair, and flag the most frequent pairs per A id."""
    counts_df = (
        aligned_df.select(inline("links"))
        .groupBy(*TOKEN_PAIR_COLUMNS)
        .agg(count("*").alias("documents"))
    )
    return counts_df.withColumn(
        "is_best",
        col("documents") == F.max("documents").over(Window.partitionBy("id_a")),
    )


def with_link_scores(aligned_df: DataFrame) -> DataFrame:
    """Replace ``links`` with scores based on corpus-wide frequency: ``n_links``, ``n_best`` and ``count_sum``.

    ``n_best`` counts the links whose pair has the highest document frequency for its A id, including ties.
    ``count_sum`` sums the document frequency of every link's pair. Each row counts as a document, including duplicates.
    Rows without links score zero. Other columns are preserved unless they share a name with one of the three scores.
    Empty input produces empty output.
    """
    link_count = col("times")
    scores = {
        "n_links": link_count,
        "n_best": link_count * col("is_best").cast("int"),
        "count_sum": link_count * col("documents"),
    }
    passthrough_columns = [
        name for name in aligned_df.columns if name.lower() not in (*scores, "links")
    ]
    aliases = [f"field_{index}" for index in range(len(passthrough_columns))]
    indexed_df = aligned_df.select(
        monotonically_increasing_id(), "links", *map(named, passthrough_columns)
    ).toDF("row", "links", *aliases)
    with scratch_tables(aligned_df.sparkSession) as store:
        stored_df = store(indexed_df)
        link_counts_df = _join_link_counts(
            stored_df.select("row", inline("links")),
            store(count_documents_per_link(stored_df)),
        )
        totals_df = link_counts_df.groupBy("row").agg(
            *(F.sum(score).alias(name) for name, score in scores.items())
        )
        scored_df = stored_df.join(totals_df, "row", "left").select(
            *aliases, *(coalesce(name, lit(0)) for name in scores)
        )
        return materialize(scored_df.toDF(*passthrough_columns, *scores))


def _join_link_counts(links_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Join links to their counts, broadcasting all counts if within the row limit and only the hot keys otherwise."""
    broadcast_limit = MAX_BROADCAST_ROWS.of(links_df.sparkSession)
    num_pairs, total = counts_df.agg(count("*"), F.sum("documents")).first()
    if num_pairs <= broadcast_limit:
        return links_df.join(broadcast(counts_df), TOKEN_PAIR_COLUMNS)
    # Fewer than ``broadcast_limit`` pairs can exceed this threshold, so they are safe to broadcast.
    hot_keys_df = broadcast(
        counts_df.where(col("documents") > total // broadcast_limit)
    )
    rare_links_df = links_df.join(hot_keys_df, TOKEN_PAIR_COLUMNS, "anti")
    return links_df.join(hot_keys_df, TOKEN_PAIR_COLUMNS).unionByName(
        rare_links_df.join(counts_df.hint("shuffle_hash"), TOKEN_PAIR_COLUMNS)
    )


@dataclass(frozen=True)
class _Side:
    """One tokenizer's output for a batch of texts. Byte offsets are cumulative across the batch."""

    ids: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        encoder: Encoder,
        ids: np.ndarray,
        row_offsets: np.ndarray,
        is_valid: np.ndarray,
    ) -> "_Side":
        counts = np.diff(row_offsets)
        ids = ids.view(np.int32)[np.repeat(is_valid, counts)]
        return cls(
            ids,
            lengths_to_offsets(counts * is_valid),
            lengths_to_offsets(encoder.sizes.take(ids)),
        )

    @cached_property
    def tokens(self) -> pd.DataFrame:
        columns = {
            "doc": lengths_to_row_indices(np.diff(self.bounds)),
            "start": self.offsets[:-1],
        }
        return pd.DataFrame({**columns, "token": np.arange(len(self.ids))}, copy=False)

    def covered_by(self, other: "_Side") -> np.ndarray:
        """For each token, return the index of the token in ``other`` that contains its first byte."""
        matches = pd.merge_asof(
            self.tokens, other.tokens, on="start", by="doc", suffixes=("", "_covering")
        )
        return matches["token_covering"].to_numpy()

    def distinct_ids(
        self, group_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group index, token id and token count for each distinct (group, id) pair."""
        keys, counts = np.unique(
            lengths_to_row_indices(np.diff(group_offsets)) << _ID_BITS | self.ids,
            return_counts=True,
        )
        return keys >> _ID_BITS, keys & _ID_MASK, counts


class _AlignedBatch:
    """The alignment of a batch of texts, with an attribute for each of the ``ALIGNMENT_FIELDS``."""

    def __init__(self, a: _Side, b: _Side, id_strings: pa.Array):
        self.a, self.b, self._numerals = a, b, id_strings
        self.n_a = np.diff(a.bounds)
        self.n_b = np.diff(b.bounds)
        self.ids_a = list_array(a.ids, a.bounds)
        self.ids_b = list_array(b.ids, b.bounds)

        # When two tokens overlap, one contains the other's first byte. Count pairs with the same start only once.
        a_to_b, b_to_a = a.covered_by(b), b.covered_by(a)
        unaligned_b = np.flatnonzero(a.offsets[b_to_a] != b.offsets[:-1])
        self._overlap_a = np.concatenate([np.arange(len(a_to_b)), b_to_a[unaligned_b]])
        self._overlap_b = np.concatenate([a_to_b, unaligned_b])

        next_a = self._overlap_a + 1
        next_b = self._overlap_b + 1
        shared_ends = np.flatnonzero(a.offsets[next_a] == b.offsets[next_b])
        self._cuts_a = np.sort(np.append(0, next_a[shared_ends]), kind="stable")
        self._cuts_b = np.sort(np.append(0, next_b[shared_ends]), kind="stable")
        self.n_groups = np.diff(np.searchsorted(self._cuts_a, a.bounds))

    @property
    def overlaps(self) -> pa.Array:
        order = np.argsort(self._overlap_a + self._overlap_b, kind="stable")
        indices_a = self._overlap_a[order]
        indices_b = self._overlap_b[order]
        row_offsets = np.searchsorted(indices_a, self.a.bounds)
        doc_indices = lengths_to_row_indices(np.diff(row_offsets))
        end_offsets = np.minimum(
            self.a.offsets[indices_a + 1], self.b.offsets[indices_b + 1]
        )
        overlaps = struct_array(
            position_a=(indices_a - self.a.bounds[doc_indices]).astype(np.int32),
            position_b=(indices_b - self.b.bounds[doc_indices]).astype(np.int32),
            bytes=np.diff(end_offsets, prepend=0).astype(np.int32),
        )
        return list_array(overlaps, row_offsets)

    @property
    def groups(self) -> pa.Array:
        sizes = np.column_stack([np.diff(self._cuts_a), np.diff(self._cuts_b)])
        is_a = np.repeat(np.tile([True, False], len(sizes)), sizes.ravel())
        last_indices = sizes.cumsum() - 1
        ids = np.empty(len(is_a), np.int32)
        separators = np.full(len(is_a), _COMMA, np.int32)
        ids[np.flatnonzero(is_a)], ids[np.flatnonzero(~is_a)] = self.a.ids, self.b.ids
        row_offsets = self.a.bounds + self.b.bounds
        separators[last_indices[0::2]], separators[last_indices[1::2]] = (
            _BAR,
            _SEMICOLON,
        )
        separators[row_offsets[row_offsets > 0] - 1] = _NOTHING
        text_bytes, byte_offsets = unpack_rows(
            self._numerals.take(ids * len(_SEPARATORS) + separators)
        )
        return pack_rows(text_bytes, byte_offsets[row_offsets]).view(pa.string())

    @property
    def links(self) -> pa.Array:
        """Linked id pairs per text. Pairing distinct ids, not tokens, keeps long unaligned runs of one character cheap."""
        group_a, id_a, counts_a = self.a.distinct_ids(self._cuts_a)
        group_b, id_b, counts_b = self.b.distinct_ids(self._cuts_b)
        sizes_b = np.bincount(group_b)
        fanout = sizes_b[group_a]
        indices_b = concat_ranges(lengths_to_offsets(sizes_b)[group_a], fanout)
        keys = (
            np.repeat(
                (lengths_to_row_indices(self.n_groups)[group_a] << _ID_BITS | id_a)
                << _ID_BITS,
                fanout,
            )
            | id_b[indices_b]
        )
        pair_counts = np.repeat(counts_a, fanout) * counts_b[indices_b]

        # Nearly all pair counts are 1, so sort and count the keys, then add the excess for the few larger counts.
        sorted_keys = np.sort(keys)
        repeated_indices = np.flatnonzero(pair_counts > 1)
        run_starts = find_run_starts(sorted_keys)
        distinct_keys = sorted_keys[run_starts]
        totals = np.diff(run_starts, append=len(sorted_keys))
        np.add.at(
            totals,
            np.searchsorted(distinct_keys, keys[repeated_indices]),
            pair_counts[repeated_indices] - 1,
        )
        pairs = {
            name: (distinct_keys >> shift & _ID_MASK).astype(np.int32)
            for name, shift in zip(TOKEN_PAIR_COLUMNS, (_ID_BITS, 0))
        }
        row_offsets = np.searchsorted(
            distinct_keys, np.arange(len(self.a.bounds)) << 2 * _ID_BITS
        )
        return list_array(struct_array(**pairs, times=totals), row_offsets)
