"""Subword segmentation lattices and the forward-backward algorithm in log space."""

from __future__ import annotations

from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fieldledger.llm.arrays import (
    find_equal_runs,
    find_in_sorted,
    lengths_to_parent_indices,
)
from fieldledger.llm.words import to_utf8_buffer

# In a rank-only vocabulary, the piece of rank r gets a weight of 1 / (r + _RANK_OFFSET).
_RANK_OFFSET = 10


class PieceTrie(NamedTuple):
    """A byte-level vocabulary trie. The transition from ``node`` on ``byte`` is encoded as ``256 * node + byte``."""

    steps: np.ndarray
    targets: np.ndarray
    piece_of_node: np.ndarray

    @classmethod
    def of(cls, piece_bytes: list[bytes]) -> PieceTrie:
        transitions, terminal_nodes = {}, {}
        for piece_id, piece in enumerate(piece_bytes):
            node = 0
            for byte in piece:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            terminal_nodes[node] = piece_id
        piece_of_node = np.full(len(transitions) + 1, -1)
        piece_of_node[list(terminal_nodes)] = list(terminal_nodes.values())
        transition_keys, targets = np.array(sorted(transitions.items())).T.copy()
        return cls(transition_keys, targets, piece_of_node)


def read_vocabulary(model_file: str) -> dict[bytes, float]:
    """Read a SentencePiece model's pieces and their natural log weights. A space marks the start of a word.

    Unigram model scores are log probabilities and are used unchanged. BPE model scores are negated ranks,
    which are converted to weights using Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array(model.get_score(ids))
    if np.array_equal(scores, scores.round()):
        scores = -np.log(np.minimum(-scores, len(model)) + _RANK_OFFSET)
    return {
        piece.replace("▁", " ").encode(): score
        for piece, score in zip(model.id_to_piece(ids), scores)
    }


class Lattice:
    """Segmentation lattices for space-prefixed words, with a state per byte boundary and an arc per matching piece."""

    def __init__(self, pieces: PieceTrie, words: pa.Array):
        data, bounds = to_utf8_buffer(words)
        data = np.insert(data, bounds[:-1], ord(" "))
        bounds = bounds + np.arange(len(bounds))
        byte_to_word = lengths_to_parent_indices(np.diff(bounds))
        starts, lengths, piece_ids = _find_arcs(pieces, data, bounds[1:][byte_to_word])

        offsets = starts - bounds[byte_to_word[starts]]
        order = np.argsort(
            offsets.astype(np.min_scalar_type(offsets.max())), kind="stable"
        )
        self.piece = piece_ids[order]
        self.word = byte_to_word[starts[order]]
        self._tails = starts[order] + self.word
        self._heads = self._tails + lengths[order]
        # Arcs that start at the same offset within their words are independent, so they are processed as one layer.
        self._layers = [
            slice(*span)
            for span in pairwise(
                [*find_equal_runs(offsets[order])[0].tolist(), len(order)]
            )
        ]
        self._first = bounds[:-1] + np.arange(len(words))
        self._last = bounds[1:] + np.arange(len(words))

    def log_marginals(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the log of each word's total weight over all segmentations."""
        return self._sweep(
            self._first, self._tails, self._heads, self._layers, log_weights[self.piece]
        )[self._last]

    def expected_uses(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighted by ``word_counts``."""
        weights = log_weights[self.piece]
        forward = self._sweep(
            self._first, self._tails, self._heads, self._layers, weights
        )
        backward = self._sweep(
            self._last, self._heads, self._tails, self._layers[::-1], weights
        )
        posteriors = np.exp(
            forward[self._tails]
            + weights
            + backward[self._heads]
            - forward[self._last][self.word]
        )
        return np.bincount(
            self.piece, posteriors * word_counts[self.word], len(log_weights)
        )

    def _sweep(
        self,
        start_states: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        layers: list[slice],
        weights: np.ndarray,
    ) -> np.ndarray:
        log_totals = np.full(self._last[-1] + 1, -np.inf)
        log_totals[start_states] = 0
        for layer in layers:
            np.logaddexp.at(
                log_totals, targets[layer], log_totals[sources[layer]] + weights[layer]
            )
        return log_totals


def _find_arcs(
    pieces: PieceTrie, data: np.ndarray, word_ends: np.ndarray
) -> np.ndarray:
    """Return the start, length and piece id of every match by traversing the trie from all positions at once."""
    arcs = []
    starts = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    for length in count(1):
        transitions = find_in_sorted(
            pieces.steps, 256 * nodes + data[starts + length - 1]
        )
        starts = starts[transitions >= 0]
        nodes = pieces.targets[transitions[transitions >= 0]]
        piece_ids = pieces.piece_of_node[nodes]
        arcs.append(
            np.stack((starts, np.full(len(starts), length), piece_ids))[
                :, piece_ids >= 0
            ]
        )
        has_more = starts + length < word_ends[starts]
        starts, nodes = starts[has_more], nodes[has_more]
        if not len(starts):
            return np.concatenate(arcs, axis=1)
