"""Byte-level Kneser-Ney language models for two text classes, with shared backoff counts.

Each byte of a word is predicted from the preceding bytes, so inflected and unseen words benefit
from their stems. All orders are interpolated (Chen and Goodman, 1999) using the pooled counts of
both classes. Class-specific counts are kept only for n-grams on which the classes differ
significantly (following Moore and Quirk, 2009); rare n-grams back off to the shared model.

Above any order n, a probability depends only on n-grams whose histories end in the same n bytes.
Given the lowest-order levels, a model can therefore be estimated per partition with the same result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from daybeam.llm.blocks import sizes_to_offsets

_END_OF_WORD = b" "


def encode_byte_ngrams(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte and end-of-word marker, and the index of its word.

    Each n-gram of up to 7 bytes is packed into an int64, with its last byte least significant.
    Positions before the start of a word are zero-padded.
    """
    encoded = [word.encode() + _END_OF_WORD for word in words.to_pylist()]
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    data = np.frombuffer(b"".join(encoded), np.uint8).astype(np.int64)
    word_indices = np.repeat(np.arange(len(sizes)), sizes)
    ngrams = data.copy()
    for lag in range(1, order):
        ngrams[lag:] |= data[:-lag] << (8 * lag)
    lengths = np.minimum(
        np.arange(1, len(data) + 1) - sizes_to_offsets(sizes)[word_indices], order
    )
    return ngrams & ((1 << (8 * lengths)) - 1), word_indices


def _lookup_sorted(
    keys: np.ndarray,
    values: np.ndarray,
    queries: np.ndarray,
    default: float | np.ndarray,
) -> np.ndarray:
    if len(keys) == 0:
        return np.full(len(queries), default)
    indices = np.searchsorted(keys, queries).clip(max=len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], default)


@dataclass(frozen=True)
class Level:
    """One interpolation level: P = n-gram mass + history backoff weight * backoff probability."""

    grams: np.ndarray
    masses: np.ndarray
    histories: np.ndarray
    weights: np.ndarray

    @classmethod
    def discounting(
        cls, ngrams: np.ndarray, counts: np.ndarray, discount: float
    ) -> "Level":
        """Apply absolute discounting to sorted `ngrams`, reserving the freed mass for backoff."""
        ngrams = ngrams[counts > 0]
        counts = counts[counts > 0]
        histories, history_idx, n_types = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(history_idx, counts)
        masses = (counts - discount) / totals[history_idx]
        return cls(ngrams, masses, histories, discount * n_types / totals)

    @classmethod
    def overriding(
        cls, ngrams: np.ndarray, target_probs: np.ndarray, backoff_probs: np.ndarray
    ) -> "Level":
        """Assign `target_probs` to `ngrams` and rescale the others so each history sums to 1."""
        histories, history_idx = np.unique(ngrams >> 8, return_inverse=True)
        remaining_mass = [
            np.maximum(1 - np.bincount(history_idx, probs), 1e-12)
            for probs in (target_probs, backoff_probs)
        ]
        weights = remaining_mass[0] / remaining_mass[1]
        return cls(
            ngrams,
            target_probs - weights[history_idx] * backoff_probs,
            histories,
            weights,
        )

    def over(self, ngrams: np.ndarray, backoff_probs: np.ndarray) -> np.ndarray:
        """Return the probabilities of `ngrams`, interpolated with those from the lower levels."""
        weights = _lookup_sorted(self.histories, self.weights, ngrams >> 8, 1.0)
        return (
            _lookup_sorted(self.grams, self.masses, ngrams, 0.0)
            + weights * backoff_probs
        )


def _suffixes(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & ((1 << (8 * length)) - 1)


def _interpolate(levels: tuple[Level, ...], ngrams: np.ndarray) -> np.ndarray:
    probabilities = np.full(len(ngrams), 1 / 256)
    for length, level in enumerate(levels, start=1):
        probabilities = level.over(_suffixes(ngrams, length), probabilities)
    return probabilities


def g_statistic(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Compute the G-test statistic (Dunning, 1993) of the success rates, with one class per row."""

    def log_likelihood(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
        return sum(
            n * np.log(n.clip(min=1) / trials.clip(min=1))
            for n in (successes, trials - successes)
        )

    return 2 * (
        log_likelihood(successes, trials).sum(axis=0)
        - log_likelihood(successes.sum(axis=0), trials.sum(axis=0))
    )


def estimate_shared_levels(
    ngrams: np.ndarray,
    counts: np.ndarray,
    order: int,
    discount: float,
    base_order: int = 0,
) -> tuple[Level, ...]:
    """Estimate the levels above `base_order`, lowest first, from sorted n-grams and their counts."""
    levels = [Level.discounting(ngrams, counts, discount)]
    for length in range(order - 1, base_order, -1):
        # Lower orders use continuation counts: the number of distinct bytes preceding an n-gram.
        ngrams, continuation_counts = np.unique(
            _suffixes(ngrams, length), return_counts=True
        )
        levels.insert(0, Level.discounting(ngrams, continuation_counts, discount))
    return tuple(levels)


def _log_mixtures(
    log_first: np.ndarray | float,
    log_second: np.ndarray,
    mixture_weights: Sequence[float],
) -> list[np.ndarray]:
    return [
        np.logaddexp(np.log1p(-weight) + log_first, np.log(weight) + log_second)
        for weight in mixture_weights
    ]


@dataclass(frozen=True)
class ClassContrast:
    """Log-probability ratios between the two classes. The shared model cancels out elsewhere."""

    grams: np.ndarray
    """Sorted n-grams that have class-specific counts."""
    ratios: np.ndarray
    """Per n-gram, the log ratio of the second class's probability to the first's."""
    other_ratios: np.ndarray
    """Per n-gram, the log ratio for any n-gram with the same history that is not in `grams`."""

    def log_ratios(
        self, words: pa.Array, order: int, mixture_weights: Sequence[float]
    ) -> list[np.ndarray]:
        """Return `ClassModels.log_likelihoods` minus each word's first-class log-likelihood."""
        ngrams, word_indices = encode_byte_ngrams(words, order)
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        backoff_ratios = _lookup_sorted(
            self.grams >> 8, self.other_ratios, unique_ngrams >> 8, 0.0
        )
        ratios = _lookup_sorted(self.grams, self.ratios, unique_ngrams, backoff_ratios)
        return _log_mixtures(
            0.0, np.bincount(word_indices, ratios[inverse], len(words)), mixture_weights
        )


@dataclass(frozen=True)
class ClassModels:
    """Shared backoff levels, lowest order first, plus one top level per class."""

    shared: tuple[Level, ...]
    classes: tuple[Level, ...]

    @classmethod
    def estimate(
        cls,
        ngrams: np.ndarray,
        counts: np.ndarray,
        class_specific_mask: np.ndarray,
        order: int,
        discount: float,
        base_levels: tuple[Level, ...] = (),
    ) -> "ClassModels":
        """Estimate from sorted n-grams, one row of counts per class, and a class-specific mask.

        To estimate one partition of a model, pass the full model's lowest levels as `base_levels`.
        """
        levels = base_levels + estimate_shared_levels(
            ngrams, counts.sum(axis=0), order, discount, len(base_levels)
        )
        class_ngrams = ngrams[class_specific_mask]
        shared_probs = _interpolate(levels, class_ngrams)
        class_probs = (
            Level.discounting(ngrams, row, discount).over(class_ngrams, shared_probs)
            for row in counts
        )
        return cls(
            levels,
            tuple(
                Level.overriding(class_ngrams, row, shared_probs) for row in class_probs
            ),
        )

    def probabilities(self, ngrams: np.ndarray) -> list[np.ndarray]:
        """Return, per class, the probability of each n-gram's last byte given its history."""
        shared_probs = _interpolate(self.shared, ngrams)
        return [level.over(ngrams, shared_probs) for level in self.classes]

    def log_probabilities(self, ngrams: np.ndarray) -> list[np.ndarray]:
        """Return the natural logarithms of `probabilities`."""
        return [np.log(row.clip(min=1e-30)) for row in self.probabilities(ngrams)]

    def contrast(self) -> ClassContrast:
        """Return the n-grams on which the two classes differ, with their log ratios."""
        first, second = self.classes
        log_probs = self.log_probabilities(first.grams)
        history_idx = np.searchsorted(first.histories, first.grams >> 8)
        backoff_ratios = np.log(second.weights / first.weights)
        return ClassContrast(
            first.grams, log_probs[1] - log_probs[0], backoff_ratios[history_idx]
        )

    def log_likelihoods(
        self, words: pa.Array, mixture_weights: Sequence[float]
    ) -> list[np.ndarray]:
        """Return each word's natural log-likelihood under each mixture of the two classes.

        Each mixture weight is the prior probability of the second class, strictly between 0 and 1.
        """
        ngrams, word_indices = encode_byte_ngrams(words, len(self.shared))
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        log_probs = self.log_probabilities(unique_ngrams)
        log_first, log_second = (
            np.bincount(word_indices, row[inverse], len(words)) for row in log_probs
        )
        return _log_mixtures(log_first, log_second, mixture_weights)
