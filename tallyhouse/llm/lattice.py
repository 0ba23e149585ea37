"""Subword lattices for marginalizing over all segmentations of a word in log space."""

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.arrays import (
    flatten_bytes,
    offsets_to_sequence_ids,
    run_offsets,
    segment_sums,
)

# Offset used when converting ranks to probabilities with Zipf's law.
_RANK_OFFSET = 10


@dataclass(frozen=True)
class Pieces:
    """A subword vocabulary of byte strings and their ``probabilities``, indexed by a trie.

    Word-initial pieces start with a space. Every single byte is a piece, so every word has a
    segmentation. Trie edge ``n`` has the key ``256 * parent + byte`` and leads to node ``n + 1``.
    """

    spellings: list[bytes]
    probabilities: np.ndarray
    edges: pd.Index
    piece_at_node: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> "Pieces":
        """Normalize positive weights into a vocabulary. Missing bytes get the minimum weight."""
        weights = (
            dict.fromkeys((bytes([b]) for b in range(256)), min(weights.values()))
            | weights
        )
        nodes, terminal_nodes = {}, []
        for piece in weights:
            node = 0
            for byte in piece:
                node = nodes.setdefault(256 * node + byte, len(nodes) + 1)
            terminal_nodes.append(node)
        piece_at_node = np.full(len(nodes) + 1, -1, np.int32)
        piece_at_node[terminal_nodes] = np.arange(len(terminal_nodes))
        values = np.array(list(weights.values()))
        return cls(
            list(weights), values / values.sum(), pd.Index(list(nodes)), piece_at_node
        )

    @classmethod
    def load(cls, path: str) -> "Pieces":
        """Load the pieces and scores from a SentencePiece model.

        Unigram model scores are log probabilities. BPE model scores are integers that only rank
        the pieces by frequency.
        """
        model = SentencePieceProcessor(model_file=path)
        exclusion_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in exclusion_checks)
        ]
        scores = np.array(model.get_score(ids))
        ranks = np.argsort(np.argsort(-scores, kind="stable"))
        weights = (
            1 / (ranks + _RANK_OFFSET) if (scores % 1 == 0).all() else np.exp(scores)
        )
        pieces = [piece.replace("▁", " ").encode() for piece in model.id_to_piece(ids)]
        return cls.of(
            {p: w for p, w in zip(pieces, weights.tolist()) if b" " not in p[1:]}
        )


class Lattice:
    """Lattices for a batch of words, with a node per byte boundary and an arc per matched piece.

    A node that no arc spans is a cut point on every path, so the *segments* between cut points are
    independent. Summation is vectorized across segments, which keeps text without spaces fast.
    """

    def __init__(self, pieces: Pieces, words: pa.Array):
        data, offsets = flatten_bytes(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        offsets = offsets + np.arange(len(offsets))
        word_ids = offsets_to_sequence_ids(offsets).astype(np.int32)
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), int)
        arcs = []
        for length in count(1):
            nodes = (
                pieces.edges.get_indexer(256 * nodes + data[starts + length - 1]) + 1
            )
            piece_ids = pieces.piece_at_node[nodes]
            arcs.append(
                np.stack([starts, starts + length, piece_ids])[:, piece_ids >= 0]
            )
            can_extend = (nodes > 0) & (starts + length < offsets[word_ids[starts] + 1])
            starts = starts[can_extend]
            nodes = nodes[can_extend]
            if not len(starts):
                break
        starts, ends, self._pieces = np.hstack(arcs)
        n_bounds = len(data) + 1
        deltas = np.bincount(starts + 1, minlength=n_bounds) - np.bincount(
            ends, minlength=n_bounds
        )
        cut_points = np.flatnonzero(np.cumsum(deltas) == 0)
        self._word_offsets = cut_points.searchsorted(offsets)
        # A segment of n bytes has n + 1 nodes, so node index = byte offset + segment index.
        self._segments = offsets_to_sequence_ids(cut_points).astype(np.int32)[starts]
        self._sources, self._targets = starts + self._segments, ends + self._segments
        bounds = cut_points + np.arange(len(cut_points))
        self._first = bounds[:-1]
        self._last = bounds[1:] - 1
        self._size = bounds[-1]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, marginalized over segmentations."""
        weights = log_probabilities[self._pieces]
        forward = self._sum_paths(self._first, self._sources, self._targets, weights)
        return segment_sums(forward[self._last], self._word_offsets)

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts by forward-backward, weighted by ``word_counts``."""
        weights = log_probabilities[self._pieces]
        forward = self._sum_paths(self._first, self._sources, self._targets, weights)
        backward = self._sum_paths(self._last, self._targets, self._sources, weights)
        arc_scores = forward[self._sources] + weights + backward[self._targets]
        repeats = word_counts.repeat(np.diff(self._word_offsets))
        counts = (
            np.exp(arc_scores - forward[self._last][self._segments])
            * repeats[self._segments]
        )
        return np.bincount(self._pieces, counts, len(log_probabilities))

    def _sum_paths(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Return the log of the total weight of all paths to each node.

        Each iteration processes the nodes at one distance from the origin, across all segments.
        """
        distances = np.abs(targets - origins[self._segments])
        order = np.argsort(distances << 32 | targets, kind="stable")
        sources, weights = sources[order], weights[order]
        arc_offsets = run_offsets(targets[order])
        first_arcs = order[arc_offsets[:-1]]
        nodes = targets[first_arcs]
        totals = np.zeros(self._size)
        for start, end in pairwise(run_offsets(distances[first_arcs])):
            arcs = slice(arc_offsets[start], arc_offsets[end])
            totals[nodes[start:end]] = np.logaddexp.reduceat(
                totals[sources[arcs]] + weights[arcs],
                arc_offsets[start:end] - arcs.start,
            )
        return totals
