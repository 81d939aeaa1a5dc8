"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from fieldledger.llm.arrays import lengths_to_offsets, lengths_to_parent_indices
from fieldledger.llm.html_blocks import TextBlock

_STEPS, _STEP_SIZE, _MOMENTUM = 150, 0.7, 0.8


@dataclass(frozen=True)
class ChainCRF:
    """A CRF that scores a labelling by summing main-content feature weights and transitions between adjacent blocks.

    In ``transitions[is_sibling][prev_label][label]``, ``is_sibling`` is whether the two blocks have the same parent.
    """

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def evidence(self, block: TextBlock) -> float:
        return sum(self.weights.get(feature, 0.0) for feature in block.features)

    def decode(self, blocks: Sequence[TextBlock]) -> list[bool]:
        """Return the highest-scoring label sequence using the Viterbi algorithm. Ties resolve to "not main"."""
        if not blocks:
            return []
        other_score = 0.0
        main_score = self.evidence(blocks[0])
        backpointers = []
        for block in blocks[1:]:
            (stay_out, enter), (leave, stay_in) = self.transitions[
                block.follows_sibling
            ]
            backpointers.append(
                (
                    main_score + leave > other_score + stay_out,
                    main_score + stay_in > other_score + enter,
                )
            )
            other_score, main_score = max(
                other_score + stay_out, main_score + leave
            ), max(other_score + enter, main_score + stay_in) + self.evidence(block)
        labels = [main_score > other_score]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]


class SequenceBatch:
    """Labelled sequences stored as flat arrays, so the forward-backward algorithm is vectorized across them."""

    def __init__(self, sequences: Sequence[Sequence[TextBlock]]):
        blocks = [block for sequence in sequences for block in sequence]
        self.names = sorted({feature for block in blocks for feature in block.features})
        feature_to_index = {name: index for index, name in enumerate(self.names)}
        self._features = np.array(
            [
                feature_to_index[feature]
                for block in blocks
                for feature in block.features
            ]
        )
        self._blocks = lengths_to_parent_indices(
            [len(block.features) for block in blocks]
        )
        self._labels = np.array([block.is_main for block in blocks], np.int64)
        self._kinds = np.array([block.follows_sibling for block in blocks], np.int64)
        lengths = np.array([len(sequence) for sequence in sequences])
        self._layers = [
            lengths_to_offsets(lengths)[:-1][lengths > step] + step
            for step in range(1, lengths.max())
        ]
        self._later = np.concatenate([np.empty(0, np.int64), *self._layers])

    def gradient(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradient: observed minus expected counts for each feature and transition."""
        emissions = np.zeros((len(self._labels), 2))
        emissions[:, 1] = np.bincount(
            self._blocks, weights[self._features], len(self._labels)
        )
        log_potentials = transitions[self._kinds] + emissions[:, None, :]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for idx in self._layers:
            forward[idx] = np.logaddexp(
                forward[idx - 1, :1] + log_potentials[idx, 0],
                forward[idx - 1, 1:] + log_potentials[idx, 1],
            )
        for idx in self._layers[::-1]:
            backward[idx - 1] = np.logaddexp(
                backward[idx, :1] + log_potentials[idx, :, 0],
                backward[idx, 1:] + log_potentials[idx, :, 1],
            )

        dest_idx = self._later
        log_z = np.logaddexp(*(forward + backward).T)
        residuals = self._labels - np.exp(forward[:, 1] + backward[:, 1] - log_z)
        pair_scores = (
            forward[dest_idx - 1, :, None]
            + log_potentials[dest_idx]
            + backward[dest_idx, None, :]
        )
        pair_residuals = -np.exp(pair_scores - log_z[dest_idx, None, None])
        pair_residuals[
            np.arange(len(dest_idx)), self._labels[dest_idx - 1], self._labels[dest_idx]
        ] += 1
        transition_gradient = np.stack(
            [
                pair_residuals[self._kinds[dest_idx] == is_sibling].sum(axis=0)
                for is_sibling in (0, 1)
            ]
        )
        return (
            np.bincount(self._features, residuals[self._blocks], len(weights)),
            transition_gradient,
        )


def fit_crf(sequences: Sequence[Sequence[TextBlock]], l2: float = 1.0) -> ChainCRF:
    """Fit a CRF by maximizing the L2-regularized log-likelihood, using AdaGrad with momentum."""
    if not any(sequences):
        raise ValueError("There is no labelled text to learn from")
    batch = SequenceBatch(sequences)
    parameters, squared_grad_sum, velocity = np.zeros((3, len(batch.names) + 8))
    weights = parameters[:-8]
    transitions = parameters[-8:].reshape(2, 2, 2)
    for _ in range(_STEPS):
        gradient = (
            np.concatenate(batch.gradient(weights, transitions), axis=None)
            - l2 * parameters
        )
        squared_grad_sum += gradient**2
        velocity = _MOMENTUM * velocity + _STEP_SIZE * gradient / np.sqrt(
            squared_grad_sum + 1
        )
        parameters += velocity
    return ChainCRF(dict(zip(batch.names, weights.tolist())), transitions.tolist())
