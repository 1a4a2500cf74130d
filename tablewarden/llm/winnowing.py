"""Winnowing (Schleimer et al., 2003) and an index of the word windows in benchmark items.

In each run of ``window`` consecutive words, the k-gram with the smallest hash is selected as a fingerprint. Texts that
share a window select the same k-gram, so joining on fingerprints finds every shared window while comparing only a
fraction of the k-grams. Each hit is expanded to its surrounding windows, and those found in an item are merged into spans.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewarden.llm import arrays
from tablewarden.llm.words import (
    GOLDEN_RATIO,
    NOT_ALPHANUMERIC,
    hash_ngrams,
    find_ngram_starts,
    mix64,
    split_words,
)

# Number of leading fingerprint bits used to index the filter's bitmap, which takes 16 MiB.
FILTER_BITS = 27

_ITEMS_PER_BATCH = 1 << 19
_POSITION_MASK = np.uint64((1 << 32) - 1)


class Texts(NamedTuple):
    """Concatenated word hashes for a batch of texts. Positions are relative to the whole batch."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        words = split_words(texts, NOT_ALPHANUMERIC)
        return cls(words.hashes(), words.bounds)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def winnow(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all window starts, plus the length and fingerprint of each run of windows sharing a minimum k-gram."""
        ngram_hashes = hash_ngrams(self.hashes, _ngram_size(window))
        sort_keys = ngram_hashes & ~_POSITION_MASK | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        rolling_min = sort_keys.copy()
        for shift in range(1, window - _ngram_size(window) + 1):
            np.minimum(
                rolling_min[:-shift], sort_keys[shift:], out=rolling_min[:-shift]
            )
        starts = find_ngram_starts(self.bounds, window)[0]
        min_keys = rolling_min[starts]
        run_starts = arrays.find_run_starts(min_keys)
        return (
            starts,
            np.diff(run_starts, append=len(starts)),
            ngram_hashes[(min_keys[run_starts] & _POSITION_MASK).astype(np.int64)],
        )

    def window_hashes(self, starts: np.ndarray, window: int) -> np.ndarray:
        hashes = np.full(len(starts), window, np.uint64)
        for offset in range(window):
            hashes = hashes * GOLDEN_RATIO + self.hashes[starts + offset]
        return mix64(hashes).view(np.int64)

    def hit_windows(
        self, window_lengths: Iterable[int], is_hit: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return stacked starts, ends and hashes of the windows whose fingerprint passes ``is_hit``, sorted by start."""
        hits = [np.zeros((3, 0), np.int64)]
        for window in window_lengths:
            starts, run_lengths, fingerprints = self.winnow(window)
            starts = starts[np.repeat(is_hit(fingerprints), run_lengths)]
            hits.append(
                np.stack([starts, starts + window, self.window_hashes(starts, window)])
            )
        hits = np.concatenate(hits, axis=1)
        return hits[:, np.argsort(hits[0], kind="stable")]


def item_windows(texts: pa.Array, window: int) -> pa.ListArray:
    """Return the ``length``, ``hash`` and ``fingerprint`` of each item's windows. Items shorter than ``window`` form one."""
    lengths = np.minimum(np.diff(Texts.of(texts).bounds), window)
    window_data = [np.zeros((4, 0), np.int64)]
    for length in np.unique(lengths[lengths > 0]).tolist():
        row_indices = np.flatnonzero(lengths == length)
        items = Texts.of(texts.take(row_indices))
        starts, run_lengths, fingerprints = items.winnow(length)
        columns = (
            np.full(len(starts), length),
            items.window_hashes(starts, length),
            fingerprints.repeat(run_lengths),
        )
        window_data.append(
            np.stack(
                [
                    row_indices[items.row_at(starts)],
                    *(column.view(np.int64) for column in columns),
                ]
            )
        )
    window_data = np.concatenate(window_data, axis=1)
    item_indices, length, hashes, fingerprints = window_data.take(
        np.argsort(window_data[0], kind="stable"), axis=1
    )
    windows = arrays.struct_array(length=length, hash=hashes, fingerprint=fingerprints)
    return _group_into_lists(windows, item_indices, len(texts))


class WindowIndex:
    """A benchmark's fingerprints and an inverted index from windows to items. Windows and posting lists are deduplicated.

    As a result, an instruction shared by thousands of items costs no more to match than any other passage.
    """

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        windows = item_windows(texts, window)
        self.item_ids = pc.unique(item_ids).sort()
        lengths, hashes, fingerprints = (
            field.to_numpy() for field in windows.flatten().flatten()
        )
        self.lengths = np.unique(lengths).tolist()
        self.fingerprints = arrays.sorted_distinct(fingerprints.view(np.uint64))

        item_indices = (
            pc.index_in(item_ids, self.item_ids)
            .take(windows.value_parent_indices())
            .to_numpy()
        )
        order = np.lexsort([item_indices, hashes])
        hashes = hashes[order]
        item_indices = item_indices[order]
        is_new_pair = (np.diff(hashes, prepend=0) != 0) | (
            np.diff(item_indices, prepend=-1) != 0
        )
        hashes = hashes[is_new_pair]
        item_indices = item_indices[is_new_pair]
        bounds = np.append(arrays.find_run_starts(hashes), len(hashes))
        list_hashes = arrays.row_sums(
            mix64(item_indices.astype(np.uint64) + GOLDEN_RATIO), bounds
        )
        _, first_indices, list_ids = np.unique(
            list_hashes, return_index=True, return_inverse=True
        )
        self.windows = hashes[bounds[:-1]]
        self.list_of_window = list_ids.astype(np.int32)
        self.list_sizes = np.diff(bounds)[first_indices]
        self.list_starts = arrays.lengths_to_offsets(self.list_sizes)
        self.listed = item_indices[
            arrays.concat_ranges(bounds[first_indices], self.list_sizes)
        ]

    def match(self, texts: pa.Array) -> Iterator[pa.StructArray]:
        """Yield ``n_words``, ``item_ids`` and ``spans`` for each text, in batches with a bounded number of item ids."""
        docs = Texts.of(texts)
        starts, ends, hashes = docs.hit_windows(
            self.lengths,
            lambda probes: arrays.find_sorted(self.fingerprints, probes)[0],
        )
        is_match, window_indices = arrays.find_sorted(self.windows, hashes)
        starts, ends = starts[is_match], ends[is_match]
        spans = _merged(
            np.stack(
                [docs.row_at(starts), self.list_of_window[window_indices], starts, ends]
            )
        )
        matches = np.unique(spans[:2], axis=1)
        for row_slice in arrays.slice_by_size(
            np.bincount(matches[0], self.list_sizes[matches[1]], len(texts)),
            _ITEMS_PER_BATCH,
        ):
            (span_docs, span_lists, start, end), (match_docs, match_lists) = (
                _slice_by_rows(columns, row_slice) for columns in (spans, matches)
            )
            first_item_ids = self.item_ids.take(
                self.listed[self.list_starts[span_lists]]
            )
            span_structs = arrays.struct_array(
                start=start - docs.bounds[span_docs],
                end=end - docs.bounds[span_docs],
                item_id=first_item_ids,
            )
            yield arrays.struct_array(
                n_words=np.diff(docs.bounds)[row_slice],
                item_ids=self._item_ids(match_docs, match_lists, len(texts))[row_slice],
                spans=_group_into_lists(span_structs, span_docs, len(texts))[row_slice],
            )

    def _item_ids(
        self, match_docs: np.ndarray, match_lists: np.ndarray, num_docs: int
    ) -> pa.ListArray:
        sizes = self.list_sizes[match_lists]
        postings = self.listed[
            arrays.concat_ranges(self.list_starts[match_lists], sizes)
        ]
        doc_indices, item_indices = np.divmod(
            arrays.sorted_distinct(np.repeat(match_docs, sizes) << 32 | postings),
            1 << 32,
        )
        has_id = item_indices < len(self.item_ids) - self.item_ids.null_count
        return _group_into_lists(
            self.item_ids.take(item_indices[has_id]), doc_indices[has_id], num_docs
        )


class FingerprintFilter(NamedTuple):
    """A fixed-size bitmap filter over a benchmark's fingerprints, with a few false positives and no false negatives."""

    lengths: list[int]
    bits: np.ndarray

    def suspects(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``n_words`` and the candidate ``windows`` that may occur in the benchmark."""
        docs = Texts.of(texts)
        starts, ends, hashes = docs.hit_windows(self.lengths, self._passes)
        doc_indices = docs.row_at(starts)
        windows = arrays.struct_array(
            start=starts - docs.bounds[doc_indices],
            end=ends - docs.bounds[doc_indices],
            hash=hashes,
        )
        return arrays.struct_array(
            n_words=np.diff(docs.bounds),
            windows=_group_into_lists(windows, doc_indices, len(texts)),
        )

    def _passes(self, fingerprints: np.ndarray) -> np.ndarray:
        bit_indices = fingerprints >> (64 - FILTER_BITS)
        return (self.bits[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(bool)


def _ngram_size(window: int) -> int:
    """Return half the window length, with a lower bound to limit spurious hits in ordinary text."""
    return max(window // 2, min(window, 5))


def _group_into_lists(
    values: pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    return arrays.list_array(
        values, arrays.lengths_to_offsets(np.bincount(row_indices, minlength=num_rows))
    )


def _slice_by_rows(columns: np.ndarray, row_slice: slice) -> np.ndarray:
    return columns[
        :, slice(*np.searchsorted(columns[0], [row_slice.start, row_slice.stop]))
    ]


def _merged(spans: np.ndarray) -> np.ndarray:
    """Sort (document, list, start, end) spans and merge overlapping or adjacent ones per document and posting list."""
    if not spans.size:
        return spans
    doc_indices, list_ids, starts, ends = spans[:, np.lexsort(spans[::-1])]
    group_offsets = (
        np.cumsum(
            (np.diff(doc_indices, prepend=-1) != 0)
            | (np.diff(list_ids, prepend=-1) != 0)
        )
        << 32
    )
    running_max_end = np.maximum.accumulate(group_offsets + ends)
    run_starts = np.flatnonzero(
        group_offsets + starts > np.append(0, running_max_end[:-1])
    )
    return np.stack(
        [
            doc_indices[run_starts],
            list_ids[run_starts],
            starts[run_starts],
            np.maximum.reduceat(ends, run_starts),
        ]
    )
