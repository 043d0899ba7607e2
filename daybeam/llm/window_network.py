"""A small neural network that predicts a masked symbol from its left and right context.

The context embeddings feed one hidden layer (Bengio et al., 2003). The output is a two-level
hierarchical softmax, over groups of symbols and then over the members of a group (Goodman, 2001),
so it is exactly normalised at a small fraction of the cost of a full softmax.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Weights are stored in one flat array so Spark can average them."""

    window: int = 2
    """Number of context symbols on each side."""
    embedding: int = 16
    hidden: int = 32
    branching: int = 64
    """Number of softmax groups, and of symbols per group."""

    @property
    def n_symbols(self) -> int:
        """The output vocabulary size, which is also the id of the padding symbol."""
        return self.branching**2

    @property
    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.n_symbols + 1, self.embedding),
            (2 * self.window * self.embedding, self.hidden),
            (1 + self.branching, self.branching, self.hidden),
        ]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return views of the embedding, hidden and output (root, then each group) weights."""
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in self._shapes])[:-1]
        )
        return [part.reshape(shape) for part, shape in zip(parts, self._shapes)]

    def initial_weights(self, counts: np.ndarray, seed: int) -> np.ndarray:
        """Return weights that predict the unigram distribution of `counts`, which must be positive."""
        size = sum(map(math.prod, self._shapes))
        weights = np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)
        output_weights = self._layers(weights)[2]
        counts_by_group = counts.reshape(self.branching, -1)
        output_weights[:] = 0
        output_weights[:, :, 0] = np.log(
            [counts_by_group.sum(axis=1), *counts_by_group]
        )
        return weights

    def log_probabilities(
        self,
        weights: np.ndarray,
        symbols: np.ndarray,
        positions: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log-probability of the symbol at each of `positions`, given only its context.

        If passed, `gradient` must be zeroed and receives the gradient of the summed negative
        log-likelihood with respect to the weights.
        """
        embeddings, hidden_weights, output_weights = self._layers(weights)
        order = np.argsort(symbols[positions], kind="stable")
        positions = positions[order]
        offsets = np.r_[-self.window : 0, 1 : self.window + 1]
        groups, members = np.divmod(symbols[positions], self.branching)
        group_bounds = np.searchsorted(groups, np.arange(self.branching + 1)).tolist()
        group_slices = [
            (node, slice(start, stop))
            for node, (start, stop) in enumerate(pairwise(group_bounds), 1)
            if start < stop
        ]

        context = symbols[positions + offsets[:, None]].astype(np.intp)
        inputs = embeddings.take(context.T, axis=0).reshape(len(positions), -1)
        hidden = inputs @ hidden_weights
        np.tanh(hidden, out=hidden)
        hidden[:, 0] = 1
        scores = np.empty((2, self.branching, len(positions)), weights.dtype)
        np.matmul(output_weights[0], hidden.T, out=scores[0])
        for node, group_slice in group_slices:
            np.matmul(
                output_weights[node],
                hidden[group_slice].T,
                out=scores[1, :, group_slice],
            )
        target_indices = (
            np.arange(2)[:, None],
            np.stack([groups, members]),
            np.arange(len(positions)),
        )
        scores -= scores.max(axis=1, keepdims=True)
        target_scores = scores[target_indices]
        exp_sums = np.exp(scores, out=scores).sum(axis=1)
        log_probs = np.empty(len(positions))
        log_probs[order] = (target_scores - np.log(exp_sums)).sum(axis=0)
        if gradient is None:
            return log_probs

        grad_embeddings, grad_hidden_weights, grad_output_weights = self._layers(
            gradient
        )
        grad_scores = np.multiply(scores, 1 / exp_sums[:, None], out=scores)
        grad_scores[target_indices] -= 1
        grad_output_weights[0], grad_hidden = (
            grad_scores[0] @ hidden,
            grad_scores[0].T @ output_weights[0],
        )
        for node, group_slice in group_slices:
            grad_output_weights[node] = (
                grad_scores[1, :, group_slice] @ hidden[group_slice]
            )
            grad_hidden[group_slice] += (
                grad_scores[1, :, group_slice].T @ output_weights[node]
            )
        grad_hidden *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        grad_hidden_weights[:] = inputs.T @ grad_hidden
        grad_inputs = (hidden_weights @ grad_hidden.T).reshape(
            len(offsets), self.embedding, -1
        )
        for context_symbols, grad_context in zip(context, grad_inputs):
            for column, values in zip(grad_embeddings.T, grad_context):
                np.add.at(column, context_symbols, values)
        return log_probs

    def descend(
        self,
        weights: np.ndarray,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rate: float,
    ) -> tuple[np.ndarray, int]:
        """Run one Adam step per (symbols, positions) batch; return the weights and example count."""
        weights, n_examples = weights.copy(), 0
        gradient, first_moment, second_moment = np.zeros(
            (3, len(weights)), weights.dtype
        )
        for step, (symbols, positions) in enumerate(batches, start=1):
            gradient.fill(0)
            self.log_probabilities(weights, symbols, positions, gradient)
            # Keep the moments of unused weights out of the subnormal range, where arithmetic is slow.
            gradient += 1e-12
            # Store the moments as decayed sums so that every update can be done in place.
            first_moment *= 0.9
            first_moment += gradient
            second_moment *= 0.99
            second_moment += np.square(gradient, out=gradient)
            update = np.sqrt(second_moment, out=gradient)
            update += 1
            np.divide(first_moment, update, out=update)
            update *= learning_rate * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            weights -= update
            n_examples += len(positions)
        return weights, n_examples
