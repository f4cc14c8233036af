"""Subword segmentation lattices and their marginal probabilities.

Implements the unigram model from Kudo, "Subword regularization" (2018): pieces are independent, and
the probability of a text is the sum over all its segmentations. Lattices are built over UTF-8 bytes
and vectorised across a batch of words.
"""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from rxfield.llm.batches import is_run_start, utf8_bytes

_WORD_START = "▁"


class Vocabulary:
    """A byte-level trie of pieces. The first 256 are single bytes, so any text can be segmented."""

    def __init__(self, pieces: list[bytes]) -> None:
        self.pieces = list(
            dict.fromkeys([*(bytes([byte]) for byte in range(256)), *pieces])
        )
        # Transitions are keyed by parent_node * 256 + byte. Transition n - 1 leads to node n.
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self.steps = pd.Index(np.fromiter(transitions, np.int64))
        self.piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self.piece_at[terminal_nodes] = np.arange(len(terminal_nodes))


def read_vocabulary(path: str) -> tuple[Vocabulary, np.ndarray]:
    """Load a SentencePiece model's pieces and their scores as natural log probabilities.

    Unigram models store log probabilities. BPE models store integer ranks, which are converted to
    probabilities using Zipf's law. Single bytes that are not regular pieces in the model get the
    probability of the rarest piece.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = model.is_control, model.is_unknown, model.is_unused, model.is_byte
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    pieces = [model.id_to_piece(i).replace(_WORD_START, " ").encode() for i in ids]
    scores = np.array([model.get_score(i) for i in ids])
    if np.array_equal(scores, np.round(scores)):
        scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
    vocabulary = Vocabulary(pieces)
    score_by_piece = dict(zip(pieces, scores))
    min_score = scores.min()
    scores = np.array(
        [score_by_piece.get(piece, min_score) for piece in vocabulary.pieces]
    )
    return vocabulary, scores - np.logaddexp.reduce(scores)


class Lattice:
    """A lattice for a batch of words, where each piece match is an edge between byte offsets.

    Each word is prefixed with a space, following SentencePiece. Edges are grouped by their end
    offset within the word, so each forward or backward step advances all words by one byte.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        # A trailing space keeps each word's end position distinct from the next word's start.
        space = pa.scalar(" ", words.type)
        separator = pa.scalar("", words.type)
        data, offsets = utf8_bytes(
            pc.binary_join_element_wise(space, words, space, separator)
        )
        self._firsts = offsets[:-1]
        self._lasts = offsets[1:] - 1
        self._word_at = np.repeat(np.arange(len(words)), np.diff(offsets))
        is_word_byte = np.ones(len(data), bool)
        is_word_byte[self._lasts] = False

        starts, ends, piece_ids = _find_pieces(data, is_word_byte, vocabulary)
        depths = ends - self._firsts[self._word_at[ends]]
        depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))
        order = np.argsort(depths, kind="stable")
        self._starts = starts[order]
        self._ends = ends[order]
        self._pieces = piece_ids[order]
        self._steps = np.append(np.flatnonzero(is_run_start(depths[order])), len(order))

    def log_probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return each word's natural log probability, marginalised over its segmentations."""
        return self._forward(scores[self._pieces])[self._lasts]

    def expected_counts(
        self, scores: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts by forward-backward, weighted by word ``frequencies``."""
        weights = scores[self._pieces]
        word_indices = self._word_at[self._starts]
        forward = self._forward(weights)
        backward = self._backward(weights)
        edge_log_probs = forward[self._starts] + weights + backward[self._ends]
        posteriors = np.exp(edge_log_probs - forward[self._lasts][word_indices])
        return np.bincount(
            self._pieces, posteriors * frequencies[word_indices], len(scores)
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        log_alpha = self._zero_at(self._firsts)
        for lo, hi in pairwise(self._steps):
            np.logaddexp.at(
                log_alpha,
                self._ends[lo:hi],
                log_alpha[self._starts[lo:hi]] + weights[lo:hi],
            )
        return log_alpha

    def _backward(self, weights: np.ndarray) -> np.ndarray:
        log_beta = self._zero_at(self._lasts)
        for hi, lo in pairwise(self._steps[::-1]):
            np.logaddexp.at(
                log_beta,
                self._starts[lo:hi],
                log_beta[self._ends[lo:hi]] + weights[lo:hi],
            )
        return log_beta

    def _zero_at(self, positions: np.ndarray) -> np.ndarray:
        log_probs = np.full(len(self._word_at), -np.inf)
        log_probs[positions] = 0
        return log_probs


def _find_pieces(
    data: np.ndarray, is_word_byte: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Traverse the trie from all byte offsets at once. Return rows of starts, ends and piece ids."""
    ends = np.flatnonzero(is_word_byte)
    nodes = np.zeros(len(ends), np.int64)
    length = 0
    edges = [np.zeros((3, 0), np.int64)]
    while len(ends):
        nodes = vocabulary.steps.get_indexer(nodes * 256 + data[ends]) + 1
        ends, length = ends + 1, length + 1
        piece_ids = vocabulary.piece_at[nodes]
        match_ends = ends[piece_ids >= 0]
        edges.append(
            np.stack([match_ends - length, match_ends, piece_ids[piece_ids >= 0]])
        )
        is_active = (nodes > 0) & is_word_byte[ends]
        nodes, ends = nodes[is_active], ends[is_active]
    return np.concatenate(edges, axis=1)
