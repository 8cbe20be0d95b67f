"""Batched word segmentation lattices over a fixed subword vocabulary."""

import os
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from indicator_mart.llm.words import (
    to_object_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
)

DEFAULT_VOCABULARY = "piece_bpe_32k.model"

_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
_ZIPF_OFFSET = 10


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces as byte strings, with natural-log probabilities. A space marks a word start.

    ``steps`` encodes the trie transitions: node ``n + 1`` is reached from node ``steps[n] >> 8`` by
    the byte ``steps[n] & 255``, and ``node_pieces[n + 1]`` is the piece id ending there, or -1.
    """

    log_probs: np.ndarray
    steps: np.ndarray
    node_pieces: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> "Vocabulary":
        """Build a vocabulary from piece weights, with byte fallback so any text can be segmented."""
        weights = {
            bytes([byte]): min(weights.values()) for byte in range(256)
        } | weights
        prefixes = {piece[:size] for piece in weights for size in range(len(piece) + 1)}
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        nodes = {prefix: node for node, prefix in enumerate(sorted_prefixes)}
        node_pieces = np.full(len(nodes), -1, np.int32)
        node_pieces[[nodes[piece] for piece in weights]] = np.arange(len(weights))
        transitions = np.array(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in sorted_prefixes[1:]]
        )
        return cls(
            _to_log_probs(np.array(list(weights.values()))), transitions, node_pieces
        )

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a SentencePiece vocabulary, defaulting to the model in ``TOKENIZER_DIR``.

        Unigram model scores are log-probabilities. BPE model scores only rank the pieces, so they
        are converted to probabilities using Zipf's law.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            i
            for i in range(model.vocab_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        weights = np.exp(scores)
        if scores.max() >= 0 or not weights.all():
            weights = 1 / (
                np.argsort(np.argsort(-scores, kind="stable")) + _ZIPF_OFFSET
            )
        pieces = [
            piece.replace(_WORD_START, " ").encode() for piece in model.id_to_piece(ids)
        ]
        return cls.of(
            {
                piece: weight
                for piece, weight in zip(pieces, weights)
                if b" " not in piece[1:]
            }
        )

    def reweighted(self, counts: np.ndarray, prior_count: float) -> "Vocabulary":
        """Return a copy with probabilities re-estimated from ``counts``.

        The current distribution acts as a prior, adding ``prior_count`` pseudocounts in total.
        """
        return replace(
            self, log_probs=_to_log_probs(counts + prior_count * np.exp(self.log_probs))
        )


class Lattice:
    """The subword pieces that match at each byte position in a batch of words.

    Words are concatenated, each with a leading space and a trailing padding byte. ``pieces[i, k]``
    is the id of the piece covering ``k + 1`` bytes from position ``i``, or -1.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        self.sizes = pc.binary_length(words).to_numpy() + 1
        self.starts = sizes_to_offsets(self.sizes + 1)[:-1]
        self.log_probs = np.append(vocabulary.log_probs, -np.inf)
        text = np.frombuffer(b" " + b"  ".join(to_object_array(words)) + b" ", np.uint8)
        remaining_bytes = np.repeat(
            self.starts + self.sizes, self.sizes + 1
        ) - np.arange(len(text))
        positions = np.flatnonzero(remaining_bytes)
        nodes = np.zeros(len(positions), np.int64)
        columns = []
        while len(positions):
            transitions = nodes << 8 | text[positions + len(columns)]
            indices = np.searchsorted(vocabulary.steps, transitions).clip(
                max=len(vocabulary.steps) - 1
            )
            is_match = vocabulary.steps[indices] == transitions
            positions = positions[is_match]
            nodes = indices[is_match] + 1
            columns.append(np.full(len(text), -1, np.int32))
            columns[-1][positions] = vocabulary.node_pieces[nodes]
            can_extend = remaining_bytes[positions] > len(columns)
            positions = positions[can_extend]
            nodes = nodes[can_extend]
        self.pieces = np.column_stack(columns)

    def log_marginals(self) -> np.ndarray:
        """Return each word's log-probability, marginalized over all segmentations."""
        return self._forward()[self.starts + self.sizes]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute the expected count of each piece using the forward-backward algorithm."""
        forward = self._forward()
        backward = self._backward()
        word_indices = sizes_to_parent_indices(self.sizes + 1)
        forward -= forward[self.starts + self.sizes][word_indices]
        counts = np.zeros(len(self.log_probs) - 1)
        for size, column in enumerate(self.pieces.T, 1):
            positions = np.flatnonzero(column >= 0)
            pieces = column[positions]
            posteriors = np.exp(
                forward[positions] + self.log_probs[pieces] + backward[positions + size]
            )
            counts += np.bincount(
                pieces, posteriors * word_counts[word_indices[positions]], len(counts)
            )
        return counts

    def _depths(self):
        """Yield each depth, starting at 1, with the indices of words at least that many bytes long."""
        longest_first = np.argsort(-self.sizes)
        n_words = np.cumsum(np.bincount(self.sizes)[::-1])[::-1]
        return (
            (depth, longest_first[: n_words[depth]]) for depth in range(1, len(n_words))
        )

    def _forward(self) -> np.ndarray:
        log_alpha = np.zeros(len(self.pieces))
        for depth, word_indices in self._depths():
            ends = self.starts[word_indices] + depth
            columns = np.arange(min(depth, self.pieces.shape[1]))
            piece_starts = ends - 1 - columns[:, None]
            pieces = self.pieces[piece_starts, columns[:, None]]
            log_alpha[ends] = _logsumexp(
                log_alpha[piece_starts] + self.log_probs[pieces]
            )
        return log_alpha

    def _backward(self) -> np.ndarray:
        log_beta = np.zeros(len(self.pieces))
        for depth, word_indices in self._depths():
            piece_starts = self.starts[word_indices] + self.sizes[word_indices] - depth
            columns = np.arange(min(depth, self.pieces.shape[1]))[:, None]
            pieces = self.pieces[piece_starts, columns]
            log_beta[piece_starts] = _logsumexp(
                log_beta[piece_starts + columns + 1] + self.log_probs[pieces]
            )
        return log_beta


def _logsumexp(terms: np.ndarray) -> np.ndarray:
    max_term = terms.max(axis=0)
    return max_term + np.log(np.exp(terms - max_term).sum(axis=0))


def _to_log_probs(weights: np.ndarray) -> np.ndarray:
    return np.log(weights / weights.sum())
