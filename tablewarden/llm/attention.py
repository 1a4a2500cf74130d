"""A small causal self-attention model over subword ids, with forward and backward passes in NumPy.

Token and position embeddings pass through one attention head with a value projection and one hidden layer, each with
a residual connection. A hierarchical softmax predicts the next token's leaf in a tree over the vocabulary, and the
token's probability within that leaf comes from corpus counts. The cost per token is therefore independent of the
vocabulary size, so training and scoring on a whole corpus is feasible on CPUs.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tablewarden.llm import arrays
from tablewarden.llm.token_tree import HierarchicalSoftmax, exp_in_place

Weights = dict[str, np.ndarray]

# Sized so that a batch's arrays fit in the CPU cache. A multiple of 1,024 would cause cache conflicts between rows.
_BATCH_TOKENS = 3120
_LEARNING_RATE = 0.02
_FIRST_DECAY = 0.9
_SECOND_DECAY = 0.99
# Without weight decay, weights would grow on highly predictable text until the probabilities saturate.
_WEIGHT_DECAY = 0.02
# Instead of decaying the learning rate, accumulate one more batch per step at this interval, up to a maximum.
_BATCHES_PER_GROWTH = 200
_MOST_BATCHES_PER_STEP = 16


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions. Each window has ``context`` tokens and scores the last ``stride``; earlier windows score the rest.

    The hierarchical softmax has ``classes`` classes with ``leaves`` leaves each.
    """

    width: int = 16
    hidden: int = 16
    classes: int = 16
    leaves: int = 24
    context: int = 16
    stride: int = 12

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.context or min(self.classes, self.leaves) < 1:
            raise ValueError(
                "the stride must lie within the context, and the tree needs a class with a leaf"
            )

    @property
    def overlap(self) -> int:
        return self.context - self.stride

    @cached_property
    def causal_mask(self) -> np.ndarray:
        """For each scored position, ones up to that position and zeros after it."""
        return np.tri(self.stride, self.context, self.overlap, np.float32)

    def batches(self, num_windows: int) -> list[slice]:
        batch_size = max(_BATCH_TOKENS // self.stride, 1)
        return [
            slice(start, start + batch_size)
            for start in range(0, num_windows, batch_size)
        ]


class ContextWindows(NamedTuple):
    """Rows of ``context`` tokens plus the next token, and a mask of which of the last ``stride`` are not padding."""

    tokens: np.ndarray
    scored: np.ndarray


class _ForwardCache(NamedTuple):
    """Activations cached by the forward pass for backpropagation."""

    embedded: np.ndarray
    current: np.ndarray
    queries: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    clipped: np.ndarray
    scale: np.ndarray
    recalled: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray
    choice: HierarchicalSoftmax


@dataclass(frozen=True)
class AttentionModel:
    """A language model whose last token id is a boundary token, used for left padding and as the end-of-text target."""

    shape: ModelConfig
    token_leaf: np.ndarray
    log_share: np.ndarray
    weights: Weights

    @classmethod
    def untrained(
        cls, counts: np.ndarray, token_leaf: np.ndarray, config: ModelConfig
    ) -> "AttentionModel":
        """Initialize a model close to the unigram distribution of ``counts``, whose last entry is the boundary token."""
        smoothed = counts + 0.5
        rng = np.random.default_rng(0)
        width = config.width
        leaf_counts = np.bincount(token_leaf, smoothed, config.classes * config.leaves)

        def init_softmax_layer(label_counts: np.ndarray) -> np.ndarray:
            bias = np.log(
                label_counts / label_counts.sum(axis=-1, keepdims=True).clip(0.5) + 1e-9
            )[..., None]
            return np.concatenate(
                [rng.normal(0, width**-0.5, (*label_counts.shape, width)), bias],
                axis=-1,
            )

        weights = {
            "embedding": rng.normal(0, 0.1, (len(counts), width)),
            "position": rng.normal(0, 0.1, (config.context, width)),
            "query": rng.normal(0, 1 / width, (width, width)),
            "value": np.eye(width),
            "to_hidden": rng.normal(0, width**-0.5, (width, config.hidden)),
            "from_hidden": rng.normal(0, 1 / config.hidden, (config.hidden, width)),
            "class": init_softmax_layer(
                leaf_counts.reshape(config.classes, -1).sum(axis=1)
            ),
            "leaf": init_softmax_layer(leaf_counts.reshape(config.classes, -1)),
        }
        weights = {name: values.astype(np.float32) for name, values in weights.items()}
        # NumPy sorts integers of up to 16 bits in linear time.
        downcast_leaves = token_leaf.astype(np.min_scalar_type(len(leaf_counts) - 1))
        return cls(
            config, downcast_leaves, np.log(smoothed / leaf_counts[token_leaf]), weights
        )

    def windows(self, ids: np.ndarray, offsets: np.ndarray) -> ContextWindows:
        """Split texts into overlapping windows that score each token, including end-of-text, exactly once."""
        config, lengths = self.shape, np.diff(offsets)
        window_counts = lengths // config.stride + 1
        padded_offsets = arrays.lengths_to_offsets(
            config.overlap + 1 + window_counts * config.stride
        )
        padded_ids = np.full(padded_offsets[-1], len(self.token_leaf) - 1, np.int32)
        padded_ids[
            arrays.concat_ranges(padded_offsets[:-1] + config.overlap + 1, lengths)
        ] = ids
        starts = arrays.concat_ranges(0, window_counts) * config.stride
        tokens = sliding_window_view(padded_ids, config.context + 1)[
            np.repeat(padded_offsets[:-1], window_counts) + starts
        ]
        return ContextWindows(
            tokens,
            np.arange(config.stride)
            <= (np.repeat(lengths, window_counts) - starts)[:, None],
        )

    def token_log_probabilities(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of every token, including an end-of-text token after each text."""
        tokens, score_mask = self.windows(ids, offsets)
        log_probs = np.empty(score_mask.shape)
        for batch in self.shape.batches(len(tokens)):
            targets = tokens[batch, -self.shape.stride :]
            softmax = forward(
                self.weights,
                tokens[batch, :-1],
                self.token_leaf.take(targets),
                self.shape,
            ).choice
            log_probs[batch] = softmax.log_probabilities().reshape(
                targets.shape
            ) + self.log_share.take(targets)
        return log_probs[score_mask]


class Trainer:
    """Train a copy of a model's weights with Adam. Each step updates only the embedding rows of its input tokens."""

    def __init__(self, model: AttentionModel, batches_before: int = 0):
        self.model = model
        self.batches_before = batches_before
        self.batches = 0
        self.weights = {name: values.copy() for name, values in model.weights.items()}
        self._slopes, self._means, self._squares = (
            zero_weights_like(model.weights) for _ in range(3)
        )
        self._steps = 0

    def learn(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Train for one epoch over the shuffled windows of the given texts."""
        config = self.model.shape
        windows = self.model.windows(ids, offsets)
        order = np.random.default_rng(self.batches).permutation(len(windows.tokens))
        pending_batches = config.batches(len(order))
        while pending_batches:
            num_batches = min(
                1 + (self.batches_before + self.batches) // _BATCHES_PER_GROWTH,
                _MOST_BATCHES_PER_STEP,
            )
            is_seen = np.zeros(len(self.model.token_leaf), bool)
            for batch in pending_batches[:num_batches]:
                tokens, loss_mask = (
                    array.take(order[batch], axis=0) for array in windows
                )
                inputs = tokens[:, :-1].astype(np.intp)
                targets = self.model.token_leaf.take(tokens[:, -config.stride :])
                add_slopes(
                    self._slopes, self.weights, inputs, targets, loss_mask, config
                )
                is_seen[inputs] = True
                self.batches += 1
            self._descend(np.flatnonzero(is_seen))
            del pending_batches[:num_batches]

    def _descend(self, token_ids: np.ndarray) -> None:
        self._steps += 1
        step_size = (
            _LEARNING_RATE
            * math.sqrt(1 - _SECOND_DECAY**self._steps)
            / (1 - _FIRST_DECAY**self._steps)
        )
        for name, weights in self.weights.items():
            rows = token_ids if name == "embedding" else np.arange(len(weights))
            grad = self._slopes[name].take(rows, axis=0)
            exp_avg = self._means[name]
            exp_avg_sq = self._squares[name]
            exp_avg[rows] = m = (
                _FIRST_DECAY * exp_avg.take(rows, axis=0) + (1 - _FIRST_DECAY) * grad
            )
            exp_avg_sq[rows] = v = (
                _SECOND_DECAY * exp_avg_sq.take(rows, axis=0)
                + (1 - _SECOND_DECAY) * grad * grad
            )
            decayed = (1 - step_size * _WEIGHT_DECAY) * weights.take(rows, axis=0)
            weights[rows] = decayed - step_size * m / (np.sqrt(v) + 1e-3)
            self._slopes[name][rows] = 0


def zero_weights_like(weights: Weights) -> Weights:
    # An unpickled array has its own dtype instance, which makes ``np.add.at`` twenty times slower.
    return {
        name: np.zeros(values.shape, values.dtype.type)
        for name, values in weights.items()
    }


def forward(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray, config: ModelConfig
) -> _ForwardCache:
    """Run the forward pass. ``targets`` holds the next token's leaf for the last ``stride`` positions of each window."""
    embedded = weights["embedding"].take(inputs, axis=0)
    embedded += weights["position"]
    residual = embedded[:, config.overlap :].reshape(-1, config.width)
    # With one head, the key projection folds into the query projection, and values are projected after the weighted sum.
    queries = (residual @ weights["query"]).reshape(
        len(inputs), config.stride, config.width
    )
    keys = np.ascontiguousarray(embedded.transpose(0, 2, 1))
    attention = queries @ keys
    clipped = exp_in_place(attention)
    attention *= config.causal_mask
    # Normalizing the context vectors is cheaper than normalizing the attention weights.
    scale = 1 / (
        attention.reshape(-1, config.context)
        @ np.ones((config.context, config.width), attention.dtype)
    )
    context = (attention @ embedded).reshape(-1, config.width)
    context *= scale
    attended = context @ weights["value"]
    attended += residual
    hidden = attended @ weights["to_hidden"]
    hidden *= hidden > 0
    state = hidden @ weights["from_hidden"]
    state += attended
    softmax = HierarchicalSoftmax(
        weights["class"], weights["leaf"], state, targets.ravel()
    )
    return _ForwardCache(
        embedded,
        residual,
        queries,
        keys,
        attention,
        clipped,
        scale,
        context,
        attended,
        hidden,
        softmax,
    )


def add_slopes(
    grads: Weights,
    weights: Weights,
    inputs: np.ndarray,
    targets: np.ndarray,
    loss_mask: np.ndarray,
    config: ModelConfig,
) -> None:
    """Accumulate into ``grads`` the gradient of the log loss, summed over the target leaves selected by ``loss_mask``."""
    cache = forward(weights, inputs, targets, config)
    d_residual = cache.choice.add_slopes(
        grads["class"], grads["leaf"], loss_mask.ravel()
    )

    grads["from_hidden"] += cache.hidden.T @ d_residual
    d_hidden = d_residual @ weights["from_hidden"].T
    d_hidden *= cache.hidden > 0
    grads["to_hidden"] += cache.attended.T @ d_hidden
    d_residual += d_hidden @ weights["to_hidden"].T
    grads["value"] += cache.recalled.T @ d_residual

    d_weighted_sum = d_residual @ weights["value"].T
    d_weighted_sum *= cache.scale
    d_context = d_weighted_sum.reshape(cache.queries.shape)
    d_scores = d_context @ cache.keys
    d_scale = (d_weighted_sum * cache.recalled) @ np.ones(
        (config.width, config.context), d_weighted_sum.dtype
    )
    d_scores -= d_scale.reshape(d_scores.shape)
    d_scores *= cache.attention
    # Clipped scores have zero gradient. Otherwise training would keep pushing them past the limit with no effect.
    d_scores.reshape(-1)[cache.clipped] = 0
    d_queries = (d_scores @ cache.embedded).reshape(-1, config.width)
    grads["query"] += cache.current.T @ d_queries

    d_residual += d_queries @ weights["query"].T
    d_embedded = cache.attention.transpose(0, 2, 1) @ d_context
    d_embedded += d_scores.transpose(0, 2, 1) @ cache.queries
    d_embedded[:, config.overlap :] += d_residual.reshape(cache.queries.shape)
    grads["position"] += d_embedded.sum(axis=0)
    _scatter_add_rows(
        grads["embedding"], inputs.ravel(), d_embedded.reshape(-1, config.width)
    )


def _scatter_add_rows(
    totals: np.ndarray, indices: np.ndarray, rows: np.ndarray
) -> None:
    """Compute ``totals[indices] += rows``, accumulating over duplicate indices.

    ``np.add.at`` is fast on a single column, and a complex view processes two columns at once.
    """
    if totals.shape[1] % 2 == 0:
        totals, rows = (
            values.view(np.result_type(values, np.complex64))
            for values in (totals, rows)
        )
    for total, column in zip(totals.T, rows.T):
        np.add.at(total, indices, column)
