"""Segmentation lattices over a SentencePiece vocabulary."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from waybill.llm.arrays import (
    GOLDEN_GAMMA,
    byte_view,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

_SPACE_MARK = "▁"
# Detects normalization: any normalizer would change the spaces, tab, ligature or case.
_NORMALIZATION_PROBE = " A  ﬁ\t"


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece vocabulary, indexed by piece id.

    Attributes:
        surfaces: The surface bytes of each piece; empty for control pieces.
        log_probs: The unigram log-probability of each piece.
        byte_pieces: The fallback piece id for each byte.
        trie: Transitions keyed by ``256 * node + byte``. Transition ``i`` leads to node ``i + 1``.
        node_pieces: The id of the piece that ends at each trie node, or -1.
        joinable: Whether each pair of bytes can be adjacent within a piece.
        prefix: The dummy prefix that the model prepends to each text.
    """

    surfaces: pa.Array
    log_probs: np.ndarray
    byte_pieces: np.ndarray
    trie: pd.Index
    node_pieces: np.ndarray
    joinable: np.ndarray
    prefix: bytes

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load a lossless model, which must have byte fallback and no normalization.

        Unigram models provide their own probabilities. BPE models only have a merge order,
        most frequent first, so their piece probabilities are derived from Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        normalized = model.normalize(_NORMALIZATION_PROBE).replace(_SPACE_MARK, " ")
        if not normalized.endswith(_NORMALIZATION_PROBE) or not all(
            map(model.is_byte, byte_pieces)
        ):
            raise ValueError(f"{model_file} normalises text or lacks byte fallback")

        special_piece_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = range(model.get_piece_size())
        pieces = {
            piece_id: model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
            for piece_id in ids
            if not any(check(piece_id) for check in special_piece_checks)
        }
        log_probs = np.array([model.get_score(piece_id) for piece_id in ids])
        if np.all(log_probs == np.round(log_probs)):
            weights = 1 / np.arange(1, len(ids) + 1)
            log_probs = np.log(weights / weights.sum())
        return cls.of(
            pieces,
            log_probs,
            byte_pieces,
            normalized.removesuffix(_NORMALIZATION_PROBE).encode(),
        )

    @classmethod
    def of(
        cls,
        pieces: dict[int, bytes],
        log_probs: np.ndarray,
        byte_pieces: list[int],
        prefix: bytes,
    ) -> "Vocabulary":
        """Build a vocabulary and its trie from the non-special ``pieces``, keyed by id."""
        transitions, node_pieces = {}, {}
        joinable = np.zeros((256, 256), bool)
        # Never split before a UTF-8 continuation byte.
        joinable[:, 0x80:0xC0] = True
        for piece_id, surface in pieces.items():
            node = 0
            for byte in surface:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            node_pieces[node] = piece_id
            for pair in pairwise(surface):
                joinable[pair] = True
        surfaces = pieces | {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_pieces)
        }
        return cls(
            pa.array(
                [surfaces.get(piece_id, b"") for piece_id in range(len(log_probs))]
            ),
            log_probs,
            np.array(byte_pieces, np.int32),
            pd.Index(list(transitions), dtype=np.int64),
            np.array(
                [node_pieces.get(node, -1) for node in range(len(transitions) + 1)],
                np.int32,
            ),
            joinable,
            prefix,
        )


class Lattice:
    """All segmentations of a batch of non-empty byte strings, as probability-weighted paths.

    A state is a byte position in a string. States are ordered by distance from the end of their
    string, so the first ``n_finals`` are final and the backward pass is vectorized across strings.

    Attributes:
        entries: The start state of each string.
        edge_offsets: The offsets of each state's outgoing edges, ordered longest piece first.
        pieces, sources, targets: Each edge's piece id, source state and target state.
        log_probs: The log-probability of taking each edge, given its source state.
        log_rests: The log-probability of taking any other edge from that state.
    """

    def __init__(self, vocabulary: Vocabulary, strings: pa.Array, alpha: float):
        data, offsets = byte_view(strings)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        level_sizes = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1]
        level_offsets = lengths_to_offsets(level_sizes)
        distances = offsets_to_segment_ids(level_offsets)
        ranks = concat_ranges(0, level_sizes)
        positions = offsets[1:][longest_first][ranks] - distances

        self.n_finals = len(strings)
        self.entries = level_offsets[lengths] + np.argsort(longest_first)
        self.edge_offsets, self.pieces = _build_edges(
            vocabulary, data, positions, distances
        )
        self.sources = offsets_to_segment_ids(self.edge_offsets)
        piece_lengths = np.diff(byte_view(vocabulary.surfaces)[1])[self.pieces]
        self.targets = (
            level_offsets[distances[self.sources] - piece_lengths] + ranks[self.sources]
        )

        log_weights = alpha * vocabulary.log_probs[self.pieces]
        backward_scores = np.zeros(len(positions))
        for start, stop in pairwise(level_offsets[1:].tolist()):
            bounds = self.edge_offsets[start : stop + 1]
            edges = slice(bounds[0], bounds[-1])
            log_weights[edges] += backward_scores[self.targets[edges]]
            backward_scores[start:stop] = np.logaddexp.reduceat(
                log_weights[edges], bounds[:-1] - bounds[0]
            )
        self.log_probs = np.minimum(log_weights - backward_scores[self.sources], 0)
        with np.errstate(divide="ignore"):
            self.log_rests = np.log(-np.expm1(self.log_probs))
        # Each state's last edge absorbs any probability mass lost to rounding.
        self._shares = np.exp(self.log_probs)
        self._shares[self.edge_offsets[self.n_finals + 1 :] - 1] = np.inf

    def walk(
        self, states: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a seeded path from each state to its final state; return edges and offsets."""
        lengths = np.zeros(len(states), np.int64)
        path_ids, steps = np.arange(len(states)), []
        while len(path_ids):
            seeds = mix64(seeds + GOLDEN_GAMMA)
            edges = self.edge_offsets[states]
            residuals = (seeds >> 11).view(np.int64) * 2.0**-53 - self._shares[edges]
            pending = np.flatnonzero(residuals >= 0)
            while len(pending):
                edges[pending] += 1
                residuals[pending] -= self._shares[edges[pending]]
                pending = pending[residuals[pending] >= 0]
            steps.append((path_ids, edges))
            lengths[path_ids] = len(steps)
            states = self.targets[edges]
            active = np.flatnonzero(states >= self.n_finals)
            path_ids = path_ids[active]
            states = states[active]
            seeds = seeds[active]
        offsets = lengths_to_offsets(lengths)
        paths = np.empty(offsets[-1], np.int64)
        for step, (path_ids, edges) in enumerate(steps):
            paths[offsets[path_ids] + step] = edges
        return paths, offsets


def _build_edges(
    vocabulary: Vocabulary,
    data: np.ndarray,
    positions: np.ndarray,
    distances: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return offsets and ids of the pieces starting at each position, with byte fallback."""
    states = np.flatnonzero(distances)
    nodes = np.zeros(len(states), np.int64)
    counts = np.zeros(len(positions), np.int64)
    matches = []
    while len(states):
        nodes = (
            vocabulary.trie.get_indexer(
                256 * nodes + data[positions[states] + len(matches)]
            )
            + 1
        )
        piece_ids = vocabulary.node_pieces[nodes]
        matched = np.flatnonzero(piece_ids >= 0)
        matches.append((states[matched], piece_ids[matched]))
        counts[states[matched]] += 1
        active = np.flatnonzero((nodes > 0) & (distances[states] > len(matches)))
        states, nodes = states[active], nodes[active]
    unmatched = np.flatnonzero((counts == 0) & (distances > 0))
    matches.append((unmatched, vocabulary.byte_pieces[data[positions[unmatched]]]))
    counts[unmatched] = 1

    offsets = lengths_to_offsets(counts)
    edge_pieces = np.empty(offsets[-1], np.int32)
    write_offsets = offsets[1:].copy()
    for states, piece_ids in matches:
        write_offsets[states] -= 1
        edge_pieces[write_offsets[states]] = piece_ids
    return offsets, edge_pieces
