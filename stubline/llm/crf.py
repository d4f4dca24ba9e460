"""A linear-chain conditional random field (Lafferty et al., 2001) over batches of sequences.

Tokens with the same features share a *type*, so features are looked up once per type. A token's
label is scored from its own type and those of its neighbours. Computation is vectorized across all
sequences in a batch, with one NumPy step per position.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from stubline.llm.batches import lengths_to_offsets, spread

_CONTEXT_RADIUS = 2
_WINDOW = 2 * _CONTEXT_RADIUS + 1
_PADDING_FEATURES = ("outside",)


class PackedSequences:
    """A batch of sequences with the given ``lengths``, whose ``type_ids`` index into ``features``.

    Tokens are stored in time-major order, longest sequence first: ``steps[p]`` is the slice of all
    tokens at position ``p``, and its leading tokens have successors in ``steps[p + 1]``. ``order``
    maps each packed token to its original index.
    """

    def __init__(
        self,
        type_ids: np.ndarray,
        lengths: np.ndarray,
        features: Sequence[Sequence[str]],
    ):
        self.features = [*features, _PADDING_FEATURES]
        batch_sizes = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
        step_offsets = lengths_to_offsets(batch_sizes).tolist()
        self.steps = list(map(slice, step_offsets, step_offsets[1:]))
        sequence_starts = lengths_to_offsets(lengths)[
            np.argsort(-lengths, kind="stable")
        ]
        positions = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        self.order = (
            sequence_starts[spread(np.zeros_like(batch_sizes), batch_sizes)] + positions
        )

        token_offsets = np.arange(len(type_ids)) + _CONTEXT_RADIUS * np.repeat(
            np.arange(len(lengths)), lengths
        )
        padded = np.full(
            len(type_ids) + _CONTEXT_RADIUS * (len(lengths) + 1), len(features)
        )
        padded[token_offsets + _CONTEXT_RADIUS] = type_ids
        self.windows = padded[token_offsets[self.order] + np.arange(_WINDOW)[:, None]]

    def links(self) -> list[tuple[slice, slice]]:
        """Return aligned ``(previous, current)`` token slices for each position after the first."""
        return [
            (slice(prev.start, prev.start + step.stop - step.start), step)
            for prev, step in zip(self.steps, self.steps[1:])
        ]

    def incidence(self, vocabulary: dict[str, int]) -> np.ndarray:
        """Build the binary type-by-feature incidence matrix for ``vocabulary``."""
        matrix = np.zeros((len(self.features), len(vocabulary)), np.float32)
        for row, features in enumerate(self.features):
            matrix[
                row, [vocabulary[name] for name in features if name in vocabulary]
            ] = 1
        return matrix


@dataclass(frozen=True)
class Crf:
    """A CRF with ``weights[neighbour, feature, label]`` and ``transitions[label, next label]``.

    Each sequence starts with an implicit transition from label 0.
    """

    vocabulary: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, sequences: PackedSequences) -> np.ndarray:
        """Compute the emission score of each label for each token, in packed order."""
        score_tables = sequences.incidence(self.vocabulary) @ self.weights
        scores = score_tables[0].take(sequences.windows[0], axis=0)
        for table, type_ids in zip(score_tables[1:], sequences.windows[1:]):
            scores += table.take(type_ids, axis=0)
        for first_step in sequences.steps[:1]:
            scores[first_step] += self.transitions[0]
        return scores

    def viterbi(self, sequences: PackedSequences) -> np.ndarray:
        """Decode each sequence's highest-scoring label path, in the original token order."""
        path_scores = np.ascontiguousarray(self.emissions(sequences).T)
        step_pairs = sequences.links()
        transitions = self.transitions[:, :, None]
        for prev, step in step_pairs:
            path_scores[:, step] += (path_scores[:, None, prev] + transitions).max(
                axis=0
            )
        labels = np.empty(len(sequences.order), np.int64)
        for prev, step in reversed(step_pairs):
            labels[sequences.order[step]] = best_labels = path_scores[:, step].argmax(
                axis=0
            )
            path_scores[:, prev] += self.transitions[:, best_labels]
        for first_step in sequences.steps[:1]:
            labels[sequences.order[first_step]] = path_scores[:, first_step].argmax(
                axis=0
            )
        return labels

    def marginals(self, sequences: PackedSequences) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token label marginals and expected transition counts by forward-backward."""
        scores = self.emissions(sequences)
        transition_potentials = np.exp(self.transitions)
        step_pairs = sequences.links()
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=float)
        forward = potentials / potentials.sum(axis=1, keepdims=True)
        for prev, step in step_pairs:
            unnormalized = (forward[prev] @ transition_potentials) * potentials[step]
            scale = unnormalized.sum(axis=1, keepdims=True)
            forward[step], potentials[step] = (
                unnormalized / scale,
                potentials[step] / scale,
            )
        backward = np.ones_like(forward)
        expected = np.zeros(transition_potentials.shape)
        for prev, step in reversed(step_pairs):
            backward_message = backward[step] * potentials[step]
            backward[prev] = backward_message @ transition_potentials.T
            expected += forward[prev].T @ backward_message
        return forward * backward, expected * transition_potentials


def _compute_gradients(
    model: Crf, sequences: PackedSequences, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute negative log-likelihood gradients for ``labels``: expected minus observed counts."""
    emission_grad, transition_grad = model.marginals(sequences)
    emission_grad[np.arange(len(labels)), labels] -= 1
    for prev, step in sequences.links():
        np.subtract.at(transition_grad, (labels[prev], labels[step]), 1)
    label_grads = np.ascontiguousarray(emission_grad.T)
    n_types = len(sequences.features)
    type_grads = np.array(
        [
            [np.bincount(type_ids, grad, n_types) for grad in label_grads]
            for type_ids in sequences.windows
        ]
    )
    return (type_grads @ sequences.incidence(model.vocabulary)).transpose(
        0, 2, 1
    ), transition_grad


def train_crf(
    sequences: PackedSequences,
    labels: np.ndarray,
    n_labels: int,
    *,
    l2: float = 0.05,
    epochs: int = 80
) -> Crf:
    """Fit a CRF by maximizing the L2-regularized likelihood of ``labels`` with full-batch Adam."""
    feature_names = sorted(
        {name for features in sequences.features for name in features}
    )
    parameters = (
        np.zeros((_WINDOW, len(feature_names), n_labels), np.float32),
        np.zeros((n_labels, n_labels), np.float32),
    )
    model = Crf({name: index for index, name in enumerate(feature_names)}, *parameters)
    moments = [(np.zeros(param.shape), np.zeros(param.shape)) for param in parameters]
    for epoch in range(1, epochs + 1):
        gradients = _compute_gradients(model, sequences, labels[sequences.order])
        learning_rate = 0.3 * (1 - epoch / (epochs + 1)) / np.sqrt(1 - 0.9**epoch)
        for param, grad, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            regularized_grad = grad + l2 * param
            first_moment += 0.1 * (regularized_grad - first_moment)
            second_moment += 0.1 * (regularized_grad * regularized_grad - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model
