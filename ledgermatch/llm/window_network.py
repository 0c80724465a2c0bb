"""A small NumPy neural network that predicts a word from its left and right context.

The context embeddings pass through one hidden layer. The output is factored into a group and a slot
within the group (Goodman, "Classes for Fast Maximum Entropy Training", 2001), so two small softmaxes
cover all `groups * slots` output classes (cells). All weights are stored in one flat vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np


@dataclass(frozen=True)
class TokenStream:
    """A token sequence, stored as embedding indices, target cells and a mask that is false for padding."""

    inputs: np.ndarray
    cells: np.ndarray
    is_word: np.ndarray

    def __len__(self) -> int:
        return len(self.inputs)

    def __getitem__(self, key: slice) -> TokenStream:
        return TokenStream(self.inputs[key], self.cells[key], self.is_word[key])


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. The context window covers `reach` tokens on each side and excludes the target."""

    reach: int = 2
    embedded_words: int = 8192
    embedding_size: int = 8
    hidden_size: int = 32
    groups: int = 16
    slots: int = 32

    @property
    def cells(self) -> int:
        """The number of output classes."""
        return self.groups * self.slots

    def initial_weights(self, cell_counts: np.ndarray, seed: int = 0) -> np.ndarray:
        """Return weights that predict each cell's relative frequency in `cell_counts`, regardless of context."""
        weights = np.zeros(sum(map(math.prod, self._shapes().values())), np.float32)
        layers = self._layers(weights)
        rng = np.random.default_rng(seed)
        layers.embeddings[:] = rng.normal(0, 0.3, layers.embeddings.shape)
        layers.hidden[:] = rng.normal(
            0, layers.hidden.shape[1] ** -0.5, layers.hidden.shape
        )
        counts = cell_counts.reshape(self.slots, self.groups) + 1e-9
        layers.output_bias[: self.groups, 0] = np.log(counts.sum(axis=0) / counts.sum())
        layers.slot_bias[:] = np.log(counts / counts.sum(axis=0))
        return weights

    def log_probabilities(self, weights: np.ndarray, stream: TokenStream) -> np.ndarray:
        """Return the log-probability of each token's cell, excluding the `reach` tokens at each end."""
        return self._forward(self._layers(weights), stream).log_probabilities

    def gradient(self, weights: np.ndarray, stream: TokenStream) -> np.ndarray:
        """Compute the gradient of the negative log-likelihood, summed over non-padding tokens."""
        layers = self._layers(weights)
        gradient = np.zeros_like(weights)
        layer_grads = self._layers(gradient)
        forward = self._forward(layers, stream)
        n_targets = len(forward.group)
        logits_grad = forward.probabilities
        logits_grad.ravel()[forward.targets] -= 1
        logits_grad *= stream.is_word[self.reach : -self.reach]
        layer_grads.output[:] = logits_grad @ forward.hidden.T
        layer_grads.output_bias[:, 0] = logits_grad.sum(axis=1)
        layer_grads.slot_bias[:] = (
            logits_grad[self.groups :]
            @ np.eye(self.groups, dtype=weights.dtype)[forward.group]
        )

        hidden_grad = layers.output.T @ logits_grad
        hidden_grad *= forward.hidden > 0
        layer_grads.hidden[:] = hidden_grad @ forward.context.T
        layer_grads.hidden_bias[:, 0] = hidden_grad.sum(axis=1)

        context_grad = (layers.hidden.T @ hidden_grad).reshape(
            2 * self.reach, self.embedding_size, n_targets
        )
        embedded_grad = np.zeros((self.embedding_size, len(stream)), weights.dtype)
        for offset, neighbour_grad in zip(self._shifts(), context_grad):
            embedded_grad[:, offset : offset + n_targets] += neighbour_grad
        for row, values in zip(layer_grads.embeddings, embedded_grad):
            np.add.at(row, stream.inputs, values)
        return gradient

    def train(
        self, weights: np.ndarray, batches: Iterable[TokenStream], learning_rate: float
    ) -> tuple[np.ndarray, int]:
        """Run one RMSProp step per batch and return the new weights and the number of words processed."""
        weights, mean_squared_grad, n_words = weights.copy(), np.zeros_like(weights), 0
        for step, batch in enumerate(batches, 1):
            gradient = self.gradient(weights, batch)
            mean_squared_grad += (gradient * gradient + 1e-2 - mean_squared_grad) / min(
                step, 100
            )
            weights -= learning_rate * gradient / np.sqrt(mean_squared_grad)
            n_words += int(batch.is_word[self.reach : -self.reach].sum())
        return weights, n_words

    def _forward(self, layers: SimpleNamespace, stream: TokenStream) -> SimpleNamespace:
        """Run the forward pass. Matrices have one column per token, so NumPy vectorizes along the long axis."""
        n_targets = len(stream) - 2 * self.reach
        slot, group = np.divmod(stream.cells[self.reach : -self.reach], self.groups)
        embedded = layers.embeddings.take(stream.inputs, axis=1)
        context = np.concatenate(
            [embedded[:, offset : offset + n_targets] for offset in self._shifts()]
        )
        hidden = layers.hidden @ context
        hidden += layers.hidden_bias
        np.maximum(hidden, 0, out=hidden)
        scores = layers.output @ hidden
        scores += layers.output_bias
        scores[self.groups :] += layers.slot_bias.take(group, axis=1)

        targets = np.stack([group, self.groups + slot]) * n_targets + np.arange(
            n_targets
        )
        log_probabilities = scores.ravel()[targets].sum(axis=0)
        for head_scores in (scores[: self.groups], scores[self.groups :]):
            max_score = head_scores.max(axis=0)
            head_scores -= max_score
            sum_exp = np.exp(head_scores, out=head_scores).sum(axis=0)
            head_scores *= 1 / sum_exp
            log_probabilities -= max_score + np.log(sum_exp)
        return SimpleNamespace(
            context=context,
            hidden=hidden,
            group=group,
            targets=targets,
            probabilities=scores,
            log_probabilities=log_probabilities,
        )

    def _shifts(self) -> list[int]:
        return [offset for offset in range(2 * self.reach + 1) if offset != self.reach]

    def _shapes(self) -> dict[str, tuple[int, int]]:
        return {
            "embeddings": (self.embedding_size, self.embedded_words),
            "hidden": (self.hidden_size, 2 * self.reach * self.embedding_size),
            "hidden_bias": (self.hidden_size, 1),
            "output": (self.groups + self.slots, self.hidden_size),
            "output_bias": (self.groups + self.slots, 1),
            "slot_bias": (self.slots, self.groups),
        }

    def _layers(self, weights: np.ndarray) -> SimpleNamespace:
        """Return named per-layer views into the flat `weights` vector."""
        layers, start = SimpleNamespace(), 0
        for name, shape in self._shapes().items():
            setattr(
                layers, name, weights[start : start + math.prod(shape)].reshape(shape)
            )
            start += math.prod(shape)
        return layers
