"""Compute word probabilities under a unigram subword model, marginalised over all segmentations.

The byte positions in a word are the nodes of a lattice, and the vocabulary's pieces are its edges.
The forward-backward algorithm is vectorised across all words in a batch, one position at a time.
See Kudo, "Subword regularization" (ACL 2018).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from ordermill.llm.ragged import RaggedArray

_ZIPF_SHIFT = 10


@dataclass(frozen=True)
class PieceModel:
    """A subword trie, with natural log probabilities for each node and the end-of-text token.

    Node 0 is the root. ``edges`` holds ``256 * parent + byte`` for nodes 1, 2, ... in ascending
    order. Nodes that are not complete pieces have probability zero.
    """

    edges: np.ndarray
    log_probs: np.ndarray
    end_log_prob: float

    @classmethod
    def from_weights(
        cls, weights: Mapping[bytes, float], end_weight: float
    ) -> PieceModel:
        """Build a model by normalising piece weights.

        Missing single bytes get the minimum weight, so that any word can be segmented.
        """
        min_weight = min(weights.values())
        weights = {bytes([byte]): min_weight for byte in range(256)} | dict(weights)
        prefixes = {piece[:end] for piece in weights for end in range(len(piece) + 1)}
        nodes = {
            prefix: i
            for i, prefix in enumerate(sorted(prefixes, key=lambda x: (len(x), x)))
        }
        edges = [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in nodes if prefix]
        total = sum(weights.values()) + end_weight
        log_probs = np.full(len(nodes), -np.inf)
        piece_nodes = [nodes[piece] for piece in weights]
        log_probs[piece_nodes] = np.log(list(weights.values())) - np.log(total)
        return cls(np.array(edges), log_probs, float(np.log(end_weight / total)))

    @classmethod
    def from_sentencepiece(cls, path: str) -> PieceModel:
        """Load a SentencePiece model's pieces and scores, using a space to mark word boundaries.

        Unigram scores are log probabilities. BPE scores are integers that only rank the pieces,
        so the ranks are converted to weights using Zipf's law.
        """
        sp = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused
        ids = [
            i
            for i in range(sp.vocab_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([sp.get_score(i) for i in ids])
        ranks = np.argsort(np.argsort(-scores, kind="stable"))
        raw_weights = (
            np.exp(scores) if (scores % 1).any() else 1 / (ranks + _ZIPF_SHIFT)
        )
        weights: dict[bytes, float] = defaultdict(float)
        for i, weight in zip(ids, raw_weights):
            weights[sp.id_to_piece(i).replace("▁", " ").encode()] += weight
        return cls.from_weights(weights, raw_weights.mean())

    def adapted(
        self, piece_counts: np.ndarray, texts: int, prior_uses: float
    ) -> PieceModel:
        """Re-estimate from counts, using this model as a prior of ``prior_uses`` pseudo-counts."""
        total = piece_counts.sum() + texts + prior_uses
        with np.errstate(divide="ignore"):
            log_probs = np.log(
                (piece_counts + prior_uses * np.exp(self.log_probs)) / total
            )
        end_prob = (texts + prior_uses * np.exp(self.end_log_prob)) / total
        return replace(self, log_probs=log_probs, end_log_prob=float(np.log(end_prob)))


class Lattices:
    """Segmentation lattices for a non-empty batch of words, each prefixed with a space."""

    def __init__(self, words: pa.Array, model: PieceModel) -> None:
        # Each byte represents the node before it, so a trailing sentinel provides the final node.
        encoded = RaggedArray.from_binary(
            pc.binary_join_element_wise("", words, "", " "), np.uint8
        )
        self._model = model
        self._last_nodes = encoded.offsets[1:] - 1
        self._arriving = self._match(encoded)
        by_length = np.argsort(-encoded.lengths, kind="stable")
        self._first_nodes = encoded.offsets[by_length]
        self._still_going = len(encoded) - np.cumsum(np.bincount(encoded.lengths))
        self._forward = np.zeros(len(encoded.values))
        for nodes, _, scores in self._steps(range(1, len(self._still_going) - 1)):
            max_score = scores.max(axis=0)
            self._forward[nodes] = max_score + np.log(
                np.exp(scores - max_score).sum(axis=0)
            )

    def log_marginals(self) -> np.ndarray:
        """Return the natural log of each word's marginal probability over all segmentations."""
        return self._forward[self._last_nodes]

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece given ``word_counts``, indexed by trie node."""
        node_counts = np.zeros(len(self._forward))
        edge_counts = np.zeros(self._arriving.shape)
        node_counts[self._last_nodes] = word_counts
        for nodes, predecessors, scores in self._steps(
            range(len(self._still_going) - 2, 0, -1)
        ):
            incoming_counts = np.exp(scores - self._forward[nodes]) * node_counts[nodes]
            edge_counts[: len(incoming_counts), nodes] = incoming_counts
            node_counts[predecessors] += incoming_counts
        return np.bincount(
            self._arriving.ravel(), edge_counts.ravel(), len(self._model.log_probs)
        )

    def _match(self, encoded: RaggedArray) -> np.ndarray:
        """Match the substrings of each word against the trie.

        Entry ``[n, i]`` is the trie node for the ``n + 1`` bytes before lattice node ``i``, or 0.
        """
        edges, rows = self._model.edges, []
        has_next = np.ones(len(encoded.values), bool)
        has_next[self._last_nodes] = False
        positions = np.flatnonzero(has_next)
        states = np.zeros(len(positions), np.int64)
        while len(positions):
            edge_keys = 256 * states + encoded.values[positions]
            edge_indices = np.searchsorted(edges, edge_keys)
            matches = edges.take(edge_indices, mode="clip") == edge_keys
            positions = positions[matches] + 1
            states = edge_indices[matches] + 1
            rows.append(np.zeros(len(has_next), np.int32))
            rows[-1][positions] = states
            positions, states = (
                positions[has_next[positions]],
                states[has_next[positions]],
            )
        return np.stack(rows)

    def _steps(self, positions: Iterable[int]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each position's nodes, predecessors and per-edge forward log probabilities."""
        for position in positions:
            nodes = self._first_nodes[: self._still_going[position]] + position
            pieces = self._arriving[:position, nodes]
            predecessors = nodes - np.arange(1, len(pieces) + 1)[:, None]
            yield nodes, predecessors, self._forward[
                predecessors
            ] + self._model.log_probs[pieces]
