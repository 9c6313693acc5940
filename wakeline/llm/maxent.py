"""A hashed maximum-entropy model for next-unit prediction (Mikolov et al., 2011; Goodman, 2001).

The `width` * `width` units are grouped into `width` classes. The softmax is factored into P(class) * P(unit | class),
so each token needs 2 * `width` logits. Each feature, an n-gram or skip-gram of the preceding units, hashes to one
weight row for predicting the class and one additional row per class for predicting the unit within it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wakeline.llm.batches import expand_ranges, splitmix64

# Lags of the context units for each feature: a bigram, a trigram and two skip-grams.
CONTEXT_TEMPLATES = ((1,), (1, 2), (2,), (3,))

_BATCH_TOKENS = 2048
_MAX_SCORE = 40
# Per-row learning rate is 1 / (damping + curvature * update count): damped early, then decaying like a running mean.
_DAMPING, _CURVATURE = 6.0, 0.06


@dataclass(frozen=True)
class MaxEnt:
    """Learned weights on top of fixed log priors. With zero weights, the model predicts corpus unit frequencies."""

    class_priors: np.ndarray
    member_priors: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, masses: np.ndarray, hash_bits: int) -> "MaxEnt":
        """Create a model with 2 ** `hash_bits` weight rows from a square matrix of positive unit counts by class."""
        class_masses = masses.sum(axis=1)
        priors = np.log(class_masses / masses.sum()), np.log(
            masses / class_masses[:, None]
        )
        return cls(
            *map(np.float32, priors),
            np.zeros((1 << hash_bits, len(masses)), np.float32)
        )

    def _feature_rows(self, units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the weight row index for each template and token. Contexts never cross text boundaries."""
        positions = expand_ranges(0 * lengths, lengths)
        padding_id = self.member_priors.size
        rows = np.empty((len(CONTEXT_TEMPLATES), len(units)), np.intp)
        for template_id, lags in enumerate(CONTEXT_TEMPLATES):
            context = 0
            for lag in lags:
                context = context * (padding_id + 1) + np.where(
                    positions >= lag, np.roll(units, lag), padding_id
                )
            rows[template_id] = splitmix64(
                context * len(CONTEXT_TEMPLATES) + template_id
            ) & (len(self.weights) - 1)
        return rows

    def _choices(self, units: np.ndarray, lengths: np.ndarray) -> Iterator[tuple]:
        """Yield the token slice, weight rows, probabilities and target indices for each batch and softmax factor."""
        features = self._feature_rows(units, lengths)
        for start in range(0, len(units), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            classes, members = np.divmod(units[batch], len(self.class_priors))
            member_rows = (features[:, batch] + classes + 1) & (len(self.weights) - 1)
            for rows, priors, targets in (
                (features[:, batch], self.class_priors, classes),
                (member_rows, self.member_priors.take(classes, axis=0), members),
            ):
                probs = np.exp(
                    (self.weights.take(rows, axis=0).sum(axis=0) + priors).clip(
                        -_MAX_SCORE, _MAX_SCORE
                    )
                )
                probs /= np.einsum("ij->i", probs)[:, None]
                yield batch, rows, probs, (np.arange(len(targets)), targets)

    def log10_probabilities(self, units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each unit's log10 probability given its context, for concatenated texts of the given `lengths`."""
        log_probs = np.zeros(len(units))
        for batch, _, probs, target_indices in self._choices(units, lengths):
            log_probs[batch] += np.log10(probs[target_indices], dtype=float)
        return log_probs

    def descend(
        self, units: np.ndarray, lengths: np.ndarray, update_counts: np.ndarray
    ) -> None:
        """Run mini-batch SGD in place, updating only active rows. `update_counts` tracks the updates per row."""
        # View the weights as complex numbers to update two at a time.
        weight_pairs = self.weights.view(np.complex64)
        for _, rows, gradients, target_indices in self._choices(units, lengths):
            gradients[target_indices] -= 1
            np.add.at(update_counts, rows.ravel(), 1)
            deltas = (
                gradients
                * np.float32(-1 / (_DAMPING + _CURVATURE * update_counts.take(rows)))[
                    :, :, None
                ]
            )
            flat_indices = (rows * weight_pairs.shape[1])[:, :, None] + np.arange(
                weight_pairs.shape[1]
            )
            np.add.at(
                weight_pairs.ravel(),
                flat_indices.ravel(),
                deltas.view(np.complex64).ravel(),
            )
