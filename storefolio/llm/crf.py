"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), vectorised across sequences."""

from dataclasses import dataclass

import numpy as np

from storefolio.llm.batches import Ragged

# Number of tokens on either side whose features contribute to a token's score.
CONTEXT_RADIUS = 3
TRAINING_STEPS = 120
LEARNING_RATE = 0.3
WEIGHT_PENALTY = 0.05


@dataclass(frozen=True)
class TokenSequences:
    """Sequences of token types, with a row of feature indices per type. The last type is used for padding."""

    types: Ragged
    features: np.ndarray

    def neighbours(self) -> list[np.ndarray]:
        """Return the type of every token's neighbour at each offset from ``-CONTEXT_RADIUS`` to ``CONTEXT_RADIUS``."""
        positions = (
            np.arange(len(self.types.values)) + CONTEXT_RADIUS * self.types.owners()
        )
        padded = np.full(
            len(positions) + CONTEXT_RADIUS * (len(self.types) + 1),
            len(self.features) - 1,
        )
        padded[positions + CONTEXT_RADIUS] = self.types.values
        return [
            padded[shift:].take(positions) for shift in range(2 * CONTEXT_RADIUS + 1)
        ]

    def time_steps(self) -> list[np.ndarray]:
        """Return the token indices at each time step, longest sequence first, omitting sequences that have ended."""
        lengths = np.diff(self.types.offsets)
        order = np.argsort(-lengths, kind="stable")
        starts = self.types.offsets[order]
        batch_sizes = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        return [starts[:count] + t for t, count in enumerate(batch_sizes)]


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with ``weights`` by offset, feature and tag, and tag ``transitions`` whose last row holds start scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, sequences: TokenSequences) -> np.ndarray:
        """Compute the emission score of each tag for each token."""
        type_scores = self.weights[:, sequences.features].sum(axis=2)
        scores = np.zeros(
            (len(sequences.types.values), type_scores.shape[2]), type_scores.dtype
        )
        for offset_scores, types in zip(type_scores, sequences.neighbours()):
            scores += offset_scores.take(types, axis=0)
        return scores

    def viterbi(self, sequences: TokenSequences) -> np.ndarray:
        """Return the tags on the highest-scoring path of each sequence."""
        emissions = self.emissions(sequences)
        steps = sequences.time_steps()
        transitions = self.transitions[:-1]
        trellis: list[np.ndarray] = []
        for step in steps:
            incoming = (
                (trellis[-1][:, None, : len(step)] + transitions[:, :, None]).max(0)
                if trellis
                else self.transitions[-1:].T
            )
            trellis.append(
                np.ascontiguousarray(emissions.take(step, axis=0).T) + incoming
            )
        tags = np.empty(len(emissions), np.int64)
        next_tags = np.empty(0, np.int64)
        for step, scores in zip(reversed(steps), reversed(trellis)):
            scores[:, : len(next_tags)] += transitions[:, next_tags]
            tags[step] = next_tags = scores.argmax(0)
        return tags

    def expectations(self, sequences: TokenSequences) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts with the forward-backward algorithm."""
        emissions = self.emissions(sequences)
        steps = sequences.time_steps()
        exp_transitions = np.exp(self.transitions)
        likelihood = np.exp(emissions - emissions.max(1, keepdims=True))
        forward = np.empty_like(likelihood)
        backward = np.ones_like(likelihood)
        scale = np.empty((len(likelihood), 1))
        for t, step in enumerate(steps):
            unscaled = likelihood[step] * (
                forward[step - 1] @ exp_transitions[:-1] if t else exp_transitions[-1]
            )
            scale[step] = unscaled.sum(1, keepdims=True)
            forward[step] = unscaled / scale[step]
        counts = np.zeros_like(exp_transitions)
        for step in reversed(steps[1:]):
            weighted_backward = likelihood[step] * backward[step] / scale[step]
            backward[step - 1] = weighted_backward @ exp_transitions[:-1].T
            counts[:-1] += exp_transitions[:-1] * (
                forward[step - 1].T @ weighted_backward
            )
        marginals = forward * backward
        counts[-1] = marginals[sequences.types.offsets[:-1]].sum(0)
        return marginals, counts


def fit_crf(
    sequences: TokenSequences, tags: np.ndarray, n_features: int, n_tags: int
) -> LinearChainCRF:
    """Maximise the L2-regularised conditional log-likelihood of ``tags`` with AdaGrad. Sequences must be non-empty."""
    model = LinearChainCRF(
        np.zeros((2 * CONTEXT_RADIUS + 1, n_features, n_tags)),
        np.zeros((n_tags + 1, n_tags)),
    )
    prev_tags = np.roll(tags, 1)
    prev_tags[sequences.types.offsets[:-1]] = n_tags
    one_hot = np.eye(n_tags)[tags]
    neighbours = sequences.neighbours()
    observed_counts = _sum_rows_by_group(one_hot, prev_tags, n_tags + 1)
    sq_grad_sums = [
        np.full_like(model.weights, 1e-8),
        np.full_like(model.transitions, 1e-8),
    ]
    for _ in range(TRAINING_STEPS):
        marginals, expected_counts = model.expectations(sequences)
        type_grads = (
            _sum_rows_by_group(one_hot - marginals, types, len(sequences.features))
            for types in neighbours
        )
        features_per_type = sequences.features.shape[1]
        feature_grads = [
            _sum_rows_by_group(
                rows.repeat(features_per_type, axis=0),
                sequences.features.ravel(),
                n_features,
            )
            for rows in type_grads
        ]
        grads = (np.stack(feature_grads), observed_counts - expected_counts)
        for params, grad, sq_grad_sum in zip(
            (model.weights, model.transitions), grads, sq_grad_sums
        ):
            grad -= WEIGHT_PENALTY * params
            sq_grad_sum += grad**2
            params += LEARNING_RATE * grad / np.sqrt(sq_grad_sum)
    return LinearChainCRF(
        model.weights.astype(np.float32), model.transitions.astype(np.float32)
    )


def _sum_rows_by_group(
    rows: np.ndarray, groups: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(groups, column, n_groups) for column in rows.T],
        axis=1,
        dtype=float,
    )
