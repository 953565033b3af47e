"""Marginalize over all segmentations of words into subword pieces from a fixed vocabulary.

A state is a position in a word, and each piece that matches there is an edge to a later state. The
forward-backward algorithm is vectorized over the edges of many words, one position at a time.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from freightmart.llm.batches import lengths_to_offsets, run_indices

# Longer words are split into runs of this many bytes. With probabilities of at least
# MIN_PROBABILITY and per-byte scaling, the sums over a run stay within floating-point range.
RUN_BYTES = 64
MIN_PROBABILITY = 1e-8
_BYTE_SCALE = 1e4
# Sentinel byte that never occurs in UTF-8, so no piece can match across a run boundary.
_STOP = 0xFF


class Pieces:
    """A vocabulary of byte strings, in which a leading space marks the start of a word.

    All single bytes are added as a fallback, so every word has at least one segmentation.
    """

    def __init__(self, pieces: Iterable[str]):
        single_bytes = (bytes([value]) for value in range(_STOP))
        self.spellings = sorted(
            {*single_bytes, *(piece.encode() for piece in pieces if piece)}
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Pieces":
        """Load the non-special pieces of a SentencePiece model, ignoring their scores."""
        model = SentencePieceProcessor(model_file=path)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        normal_ids = (
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        )
        return cls(
            model.id_to_piece(piece_id).replace("▁", " ") for piece_id in normal_ids
        )

    def __len__(self) -> int:
        return len(self.spellings)

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The child of each (node, byte), or 0 if none, and each node's piece id, or -1 if none."""
        prefixes = sorted(
            {piece[:n] for piece in self.spellings for n in range(len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        children = np.zeros((len(node_ids), 256), np.min_scalar_type(len(node_ids)))
        for prefix in prefixes[1:]:
            children[node_ids[prefix[:-1]], prefix[-1]] = node_ids[prefix]
        node_piece_ids = np.full(len(node_ids), -1, np.int32)
        node_piece_ids[[node_ids[piece] for piece in self.spellings]] = np.arange(
            len(self)
        )
        return children, node_piece_ids


class Lattice:
    """The segmentation lattice for a batch of words, each implicitly prefixed with a space."""

    def __init__(self, words: pa.Array, pieces: Pieces):
        encoded_words = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        text_bytes = np.frombuffer(b" ".join([b"", *encoded_words]), np.uint8)
        word_lengths = pc.binary_length(words).to_numpy().astype(np.int64) + 1
        run_counts = -(-word_lengths // RUN_BYTES)
        self._word_of_run = np.repeat(np.arange(len(word_lengths)), run_counts)
        self._words = len(word_lengths)
        run_offsets = run_indices(np.zeros_like(run_counts), run_counts) * RUN_BYTES
        run_lengths = np.minimum(
            word_lengths[self._word_of_run] - run_offsets, RUN_BYTES
        )

        # A state is identified by the index of the next byte.
        delimited = np.insert(text_bytes, lengths_to_offsets(run_lengths)[1:], _STOP)
        self._states = len(delimited)
        self._firsts = lengths_to_offsets(run_lengths + 1)[:-1]
        self._lasts = self._firsts + run_lengths
        self._edges = [
            edges
            for position in range(run_lengths.max(initial=0))
            for edges in _iter_piece_matches(
                delimited, self._firsts[run_lengths > position] + position, pieces
            )
        ]

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over all its segmentations."""
        scaled_log_probs = np.log(self._forward(probabilities)[self._lasts])
        run_log_probs = scaled_log_probs - (self._lasts - self._firsts) * np.log(
            _BYTE_SCALE
        )
        return np.bincount(self._word_of_run, run_log_probs, self._words)

    def expected_counts(
        self, probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, given that word i occurs `weights[i]` times."""
        forward = self._forward(probabilities)
        backward = np.zeros(self._states)
        backward[self._lasts] = weights[self._word_of_run] / forward[self._lasts]
        counts = np.zeros(len(probabilities))
        for states, length, piece_ids in reversed(self._edges):
            edge_backward = (
                probabilities[piece_ids]
                * _BYTE_SCALE**length
                * backward[states + length]
            )
            backward[states] += edge_backward
            np.add.at(counts, piece_ids, forward[states] * edge_backward)
        return counts

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros(self._states)
        forward[self._firsts] = 1
        for states, length, piece_ids in self._edges:
            scaled_probs = probabilities[piece_ids] * _BYTE_SCALE**length
            forward[states + length] += scaled_probs * forward[states]
        return forward


def _iter_piece_matches(
    text_bytes: np.ndarray, states: np.ndarray, pieces: Pieces
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Yield (start states, length, piece ids) for pieces that match at `states`, by length."""
    children, node_piece_ids = pieces.trie
    nodes = np.zeros(len(states), children.dtype)
    length = 0
    while len(states):
        nodes = children[nodes, text_bytes[states + length]]
        active = np.flatnonzero(nodes)
        states = states[active]
        nodes = nodes[active]
        length = length + 1
        piece_ids = node_piece_ids[nodes]
        matches = np.flatnonzero(piece_ids >= 0)
        if len(matches):
            yield states[matches], length, piece_ids[matches]
