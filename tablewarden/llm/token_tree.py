"""A two-level vocabulary tree and its hierarchical softmax (Morin and Bengio, 2005).

Tokens with similar preceding tokens are clustered into a *class*, and the most similar of those into a *leaf*. A
network predicts the class and then a leaf within it, so it distinguishes hundreds of leaves with a few dozen logits.
"""

from itertools import pairwise

import numpy as np

from tablewarden.llm import arrays

# Number of buckets in a token's context profile, which counts the tokens that precede it.
PROFILE_COLUMNS = 64
_KMEANS_ITERATIONS = 12
# Logits are clipped to this magnitude so that the softmax denominator cannot overflow or underflow.
_MAX_EXPONENT = 40


def get_profile_indices(
    token_ids: np.ndarray, offsets: np.ndarray, boundary_id: int
) -> np.ndarray:
    """Return the flat index into the profile table for each token, including the ``boundary_id`` ending each text."""
    stream = np.insert(token_ids.astype(np.intp), offsets, boundary_id)
    return stream[1:] * PROFILE_COLUMNS + (stream[:-1] & (PROFILE_COLUMNS - 1))


def assign_leaves(profiles: np.ndarray, classes: int, leaves: int) -> np.ndarray:
    """Assign each token a leaf by clustering ``profiles``. Class ``c`` has ``leaves`` leaves, starting at ``c * leaves``."""
    token_class = _cluster_profiles(profiles, classes)
    token_leaf = token_class * leaves
    for class_id in range(classes):
        members = np.flatnonzero(token_class == class_id)
        token_leaf[members] += _cluster_profiles(profiles[members], leaves)
    return token_leaf


class HierarchicalSoftmax:
    """A softmax over the classes, and over the leaves of the target's class, for a batch of positions.

    ``class_weights`` has one row per class, and ``leaf_weights`` has one matrix per class with one row per leaf. Their
    columns match those of ``features`` (one row per position), followed by a bias column. Positions are sorted by
    target so that each class needs only one matrix multiplication.
    """

    def __init__(
        self,
        class_weights: np.ndarray,
        leaf_weights: np.ndarray,
        features: np.ndarray,
        targets: np.ndarray,
    ):
        self._class_weights = class_weights
        self._leaf_weights = leaf_weights
        (classes, leaves, input_dim), batch_size = leaf_weights.shape, len(targets)
        self._order = np.argsort(targets, kind="stable")
        self._places = np.empty(batch_size, np.intp)
        self._places[self._order] = np.arange(batch_size)
        self._state = np.ones((input_dim, batch_size), class_weights.dtype)
        self._state[:-1] = features.take(self._order, axis=0).T

        leaf_counts = np.bincount(targets, minlength=classes * leaves)
        self._runs = [
            slice(*bounds)
            for bounds in pairwise(
                arrays.lengths_to_offsets(leaf_counts)[::leaves].tolist()
            )
        ]
        class_row, leaf_row = np.divmod(np.arange(classes * leaves), leaves)
        self._chosen = np.repeat(
            np.array([class_row, classes + leaf_row]) * batch_size, leaf_counts, axis=1
        )
        self._chosen += np.arange(batch_size)

        logits = np.empty((classes + leaves, batch_size), class_weights.dtype)
        np.matmul(class_weights, self._state, out=logits[:classes])
        for weights, class_slice in zip(leaf_weights, self._runs):
            np.matmul(
                weights, self._state[:, class_slice], out=logits[classes:, class_slice]
            )
        exp_in_place(logits)
        self._odds = logits
        self._levels = self._odds[:classes], self._odds[classes:]
        self._sums = [
            np.ones(len(exp_logits), exp_logits.dtype) @ exp_logits
            for exp_logits in self._levels
        ]

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log probability of each position's target leaf."""
        return (
            np.log(self._odds.take(self._chosen) / self._sums)
            .sum(axis=0)
            .take(self._places)
        )

    def add_slopes(
        self, class_grads: np.ndarray, leaf_grads: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Accumulate weight gradients of the masked log loss and return the feature gradients. Overwrites ``_odds``."""
        sorted_mask = loss_mask.take(self._order).astype(self._odds.dtype)
        for exp_logits, total in zip(self._levels, self._sums):
            exp_logits *= sorted_mask / total
        self._odds.reshape(-1)[self._chosen] -= sorted_mask
        d_classes, d_leaves = self._levels

        class_grads += d_classes @ self._state.T
        d_state = np.empty_like(self._state[:-1])
        for weights, grads, class_slice in zip(
            self._leaf_weights[..., :-1], leaf_grads, self._runs
        ):
            grads += d_leaves[:, class_slice] @ self._state[:, class_slice].T
            np.matmul(weights.T, d_leaves[:, class_slice], out=d_state[:, class_slice])
        d_state += self._class_weights[:, :-1].T @ d_classes
        return d_state.T.take(self._places, axis=0)


def exp_in_place(values: np.ndarray) -> np.ndarray:
    """Exponentiate ``values`` in place and return the flat indices of those that were clipped first."""
    clipped_indices = np.zeros(0, np.intp)
    if values.min() < -_MAX_EXPONENT or values.max() > _MAX_EXPONENT:
        clipped_indices = np.flatnonzero(np.abs(values) > _MAX_EXPONENT)
        np.clip(values, -_MAX_EXPONENT, _MAX_EXPONENT, out=values)
    np.exp(values, out=values)
    return clipped_indices


def _cluster_profiles(profiles: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run k-means with KL divergence, initialized from frequency bins. All-zero rows join the least frequent cluster."""
    totals = profiles.sum(axis=1)
    nonzero_indices = np.argsort(-totals, kind="stable")[: np.count_nonzero(totals)]
    rows = profiles[nonzero_indices].astype(np.float64)
    assignments = _split_by_frequency(totals[nonzero_indices], num_clusters)
    for _ in range(_KMEANS_ITERATIONS):
        centroids = (assignments == np.arange(num_clusters)[:, None]) @ rows + 0.5
        log_likelihoods = (
            rows @ np.log(centroids / centroids.sum(axis=1, keepdims=True)).T
        )
        # Reassign a token only if the gain exceeds noise, so indistinguishable tokens stay spread across clusters.
        log_likelihoods[np.arange(len(rows)), assignments] += 1
        assignments = log_likelihoods.argmax(axis=1)
    clusters = np.full(
        len(profiles),
        np.bincount(assignments, totals[nonzero_indices], num_clusters).argmin(),
    )
    clusters[nonzero_indices] = assignments
    return clusters


def _split_by_frequency(counts: np.ndarray, num_bins: int) -> np.ndarray:
    """Split descending ``counts`` into ``num_bins`` contiguous bins, each with an equal share of the remaining total."""
    cumulative = np.cumsum(counts)
    bin_ids = np.empty(len(counts), np.int64)
    start = 0
    for bin_id in range(min(num_bins, len(counts))):
        bin_ids[start:] = bin_id
        consumed = cumulative[start - 1] if start else 0
        start = min(
            int(
                np.searchsorted(
                    cumulative,
                    consumed + (cumulative[-1] - consumed) / (num_bins - bin_id),
                )
            )
            + 1,
            len(counts),
        )
    return bin_ids
