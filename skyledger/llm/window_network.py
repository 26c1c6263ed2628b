"""A small neural network that predicts the class of a masked token from its left and right context."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd

# Sums of exponentials between this value and its reciprocal are safe from float32 overflow and underflow.
_MAX_EXP_SUM = 1e15


@dataclass(frozen=True)
class NetworkConfig:
    """Layer dimensions for a `WindowNetwork`.

    The `radius` tokens on each side, from a vocabulary of size `inputs`, are embedded and fed to one hidden layer. A
    hierarchical softmax predicts one of `classes`, then one of the `groups` within it. The first `undivided` classes
    hold a single token each, so they need no group prediction. Training sets `inputs` and `undivided` from the corpus.
    """

    radius: int = 2
    inputs: int = 0
    embedding: int = 16
    hidden: int = 32
    classes: int = 96
    groups: int = 32
    undivided: int = 0

    @property
    def layers(self) -> list[tuple[int, ...]]:
        context_dim = 2 * self.radius * self.embedding
        matrix_shapes = [
            (self.inputs, self.embedding),
            (context_dim, self.hidden),
            (self.hidden, self.classes),
        ]
        return [
            *matrix_shapes,
            (self.hidden, self.groups),
            (self.hidden,),
            (self.classes,),
            (self.groups, self.classes),
        ]


def _tanh(values: np.ndarray) -> None:
    """Apply tanh in place as 1 - 2 / (exp(2x) + 1), because NumPy's exp is much faster than its tanh."""
    values += values
    with np.errstate(over="ignore"):
        np.exp(values, out=values)
    values += 1
    np.divide(-2, values, out=values)
    values += 1


def _compute_softmax_terms(
    compute_logits: Callable[[], np.ndarray], targets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the exponentiated logits, their column sums, and the flat index and logit of each column's target row.

    Logits are close to log-probabilities, so the column maximum is subtracted only if a sum is out of range.
    """
    target_indices = targets * len(targets) + np.arange(len(targets))
    for subtract_max in (False, True):
        logits = compute_logits()
        if subtract_max:
            logits -= logits.max(axis=0)
        target_logits = logits.take(target_indices)
        with np.errstate(over="ignore", invalid="ignore"):
            exp_sums = np.ones(len(logits), logits.dtype) @ np.exp(logits, out=logits)
        if (
            1 / _MAX_EXP_SUM < exp_sums.min(initial=1)
            and exp_sums.max(initial=1) < _MAX_EXP_SUM
        ):
            break
    return logits, exp_sums, target_indices, target_logits


def _scatter_add_rows(
    rows: np.ndarray, indices: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum `rows` by index into `num_rows` rows. Adjacent floats are packed as complex numbers to add two at once."""
    packed = (
        rows if rows.shape[1] % 2 else rows.view(np.result_type(rows, np.complex64))
    )
    sums = np.zeros((num_rows, packed.shape[1]), packed.dtype)
    flat_indices = np.arange(sums.size).reshape(sums.shape).take(indices, axis=0)
    np.add.at(sums.ravel(), flat_indices.ravel(), packed.ravel())
    return sums.view(rows.dtype)


class WindowNetwork:
    """A masked-token model whose layers are views of the flat `weights` vector: `embeddings` first, then `shared`.

    A target identifies a class and a group within it, encoded as class * groups + group.
    """

    def __init__(self, config: NetworkConfig, weights: np.ndarray) -> None:
        self.shape, self.weights = config, weights
        flat_layers = np.split(
            weights, np.cumsum([math.prod(shape) for shape in config.layers])[:-1]
        )
        self.embeddings, *layers = [
            flat_layer.reshape(shape)
            for flat_layer, shape in zip(flat_layers, config.layers)
        ]
        (
            self.to_hidden,
            self.to_classes,
            self.to_groups,
            self.hidden_bias,
            self.class_bias,
            self.group_bias,
        ) = layers
        self.shared = weights[self.embeddings.size :]
        self._slots = np.empty(config.inputs, np.int32)

    @classmethod
    def untrained(
        cls, config: NetworkConfig, target_log_priors: np.ndarray, seed: int
    ) -> "WindowNetwork":
        """Create a network that initially ignores the context and predicts each target's relative corpus frequency."""
        num_weights = sum(math.prod(shape) for shape in config.layers)
        network = cls(
            config,
            0.1 * np.random.default_rng(seed).standard_normal(num_weights, np.float32),
        )
        joint_log_priors = target_log_priors.reshape(config.classes, config.groups).T
        class_log_priors = np.logaddexp.reduce(joint_log_priors)
        network.to_classes[:], network.class_bias[:] = 0, class_log_priors
        network.to_groups[:], network.group_bias[:] = (
            0,
            joint_log_priors - class_log_priors,
        )
        return network

    def _forward(
        self, contexts: np.ndarray, classes: np.ndarray, groups: np.ndarray
    ) -> tuple:
        """Return the concatenated embeddings, the hidden activations, and the class and group softmax terms.

        The embeddings have one row per example, and the other outputs have one column per example. Examples must be
        sorted by class, and those in `undivided` classes skip the group softmax. The last row of the hidden
        activations is all ones, for the bias terms.
        """
        embedded = self.embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = np.empty((self.shape.hidden + 1, len(contexts)), self.weights.dtype)
        activations, hidden[-1] = (
            np.matmul(self.to_hidden.T, embedded.T, out=hidden[:-1]),
            1,
        )
        activations += self.hidden_bias[:, None]
        _tanh(activations)
        grouped_start = classes.searchsorted(self.shape.undivided)

        def compute_class_logits() -> np.ndarray:
            return np.concatenate([self.to_classes, self.class_bias[None]]).T @ hidden

        def compute_group_logits() -> np.ndarray:
            logits = self.to_groups.T @ activations[:, grouped_start:]
            logits += self.group_bias.repeat(
                np.bincount(classes[grouped_start:], minlength=self.shape.classes),
                axis=1,
            )
            return logits

        return (
            embedded,
            hidden,
            _compute_softmax_terms(compute_class_logits, classes),
            _compute_softmax_terms(compute_group_logits, groups[grouped_start:]),
        )

    def _by_class(self, targets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the indices that sort the examples by class, and their classes and groups in that order."""
        classes = targets // self.shape.groups
        order = classes.astype(np.min_scalar_type(self.shape.classes)).argsort(
            kind="stable"
        )
        classes = classes.take(order)
        return order, classes, targets.take(order) - classes * self.shape.groups

    def _distinct(self, input_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the unique input ids and their inverse indices, using a lookup table to avoid hashing or sorting."""
        positions = np.arange(len(input_ids), dtype=np.int32)
        self._slots[input_ids] = positions
        unique_ids = input_ids.compress(self._slots.take(input_ids) == positions)
        self._slots[unique_ids] = positions[: len(unique_ids)]
        return unique_ids, self._slots.take(input_ids)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target given its row of `contexts`."""
        order, classes, groups = self._by_class(targets)
        _, _, *outputs = self._forward(contexts.take(order, axis=0), classes, groups)
        log_probs = np.zeros(len(order), self.weights.dtype)
        for _, exp_sums, _, target_logits in outputs:
            log_probs[order[len(order) - len(exp_sums) :]] += target_logits - np.log(
                exp_sums
            )
        return log_probs

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the gradient of the mean negative log-likelihood.

        Return the unique input ids, the gradient rows for their embeddings, and the flat gradient for `shared`.
        """
        order, classes, groups = self._by_class(targets)
        contexts = contexts.take(order, axis=0)
        embedded, hidden, *outputs = self._forward(contexts, classes, groups)
        for exp_logits, exp_sums, target_indices, _ in outputs:
            exp_logits.ravel()[target_indices] -= exp_sums
            exp_logits *= 1 / (exp_sums * len(order))
        (grad_class_logits, *_), (grad_group_logits, *_) = outputs
        grouped_start = len(order) - grad_group_logits.shape[1]
        grad_class_layer = (grad_class_logits @ hidden.T).T
        grad_group_weights = hidden[:-1, grouped_start:] @ grad_group_logits.T
        present_classes = np.bincount(classes[grouped_start:]).nonzero()[0]
        grad_group_bias = np.zeros_like(self.group_bias)
        grad_group_bias[:, present_classes] = np.add.reduceat(
            grad_group_logits,
            classes[grouped_start:].searchsorted(present_classes),
            axis=1,
        )

        grad_hidden = self.to_classes @ grad_class_logits
        tanh_derivative = np.square(hidden[:-1], out=hidden[:-1])
        grad_hidden[:, grouped_start:] += self.to_groups @ grad_group_logits
        grad_hidden *= np.subtract(1, tanh_derivative, out=tanh_derivative)
        unique_ids, inverse = self._distinct(contexts.ravel())
        grad_embeddings = _scatter_add_rows(
            (grad_hidden.T @ self.to_hidden.T).reshape(len(inverse), -1),
            inverse,
            len(unique_ids),
        )
        layer_grads = [
            (grad_hidden @ embedded).T,
            grad_class_layer[:-1],
            grad_group_weights,
            grad_hidden @ hidden[-1],
            grad_class_layer[-1],
            grad_group_bias,
        ]
        return (
            unique_ids,
            grad_embeddings,
            np.concatenate([grad.ravel() for grad in layer_grads]),
        )

    def lower_embeddings(self, unique_ids: np.ndarray, updates: np.ndarray) -> None:
        """Subtract `updates` from the embeddings of `unique_ids`. Each row is written back as one array element."""
        row_dtype = np.dtype((np.void, self.embeddings[0].nbytes))
        updated_rows = self.embeddings.take(unique_ids, axis=0)
        updated_rows -= updates
        self.embeddings.view(row_dtype).put(unique_ids, updated_rows.view(row_dtype))
