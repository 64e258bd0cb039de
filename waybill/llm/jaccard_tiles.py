"""Filter and verify the candidates of a Jaccard join, one bounded tile at a time.

Two sets with enough overlap share a prefix token under any total order of the tokens. True matches
therefore pass the prefix filter under several orders, while sets that only share a passage rarely
do (Rong et al., "Efficient and Scalable Processing of String Similarity Join", 2013).
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import chain, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from waybill.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, concat_ranges

EDGE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "other_id": pa.int64(), "jaccard": pa.float64()}
)

_EDGE_BATCH_SIZE = 10_000


class TokenSet(NamedTuple):
    """A document in a tile, either a block member (build side) or a probe.

    ``tokens`` is sorted and omits shingles unique to the document; ``n_shingles`` includes them.
    Documents with the same ``root`` are already known to be connected.
    """

    tile: str
    is_probe: bool
    doc_id: int
    root: int
    n_shingles: int
    tokens: np.ndarray


def prefixes(document: TokenSet, threshold: Fraction, orders: int) -> list[np.ndarray]:
    """Return the document's prefixes under frequency order and additional pseudorandom orders.

    Unshared shingles sort first in every order and count towards the prefix length.
    """
    min_overlap = -(-document.n_shingles * threshold.numerator // threshold.denominator)
    length = len(document.tokens) - min_overlap + 1
    keys = document.tokens.view(np.uint64)
    result = [document.tokens[:length]]
    for _ in range(1, orders):
        keys = mix64(keys + GOLDEN_GAMMA)
        result.append(np.sort(keys)[:length])
    return result


class _PackedArrays:
    """Non-empty arrays stored contiguously for vectorized intersection with a sorted array."""

    def __init__(self, arrays: Iterable[np.ndarray]):
        arrays = list(arrays)
        self.lengths = np.array([len(array) for array in arrays])
        self.values, self.offsets = np.concatenate(arrays), lengths_to_offsets(
            self.lengths
        )

    def overlaps(self, indices: np.ndarray, sorted_tokens: np.ndarray) -> np.ndarray:
        values = self.values[
            concat_ranges(self.offsets[indices], self.lengths[indices])
        ]
        present = (
            sorted_tokens.take(np.searchsorted(sorted_tokens, values), mode="clip")
            == values
        )
        return np.add.reduceat(
            present, lengths_to_offsets(self.lengths[indices])[:-1], dtype=np.int64
        )


class Block:
    """The in-memory build side of a tile: the members that probes are compared against."""

    def __init__(self, members: list[TokenSet], threshold: Fraction, orders: int):
        self.threshold, self.orders = threshold, orders
        self.ids = np.array([member.doc_id for member in members])
        self.roots = np.array([member.root for member in members])
        self.sizes = np.array([member.n_shingles for member in members])
        self.tokens = _PackedArrays(member.tokens for member in members)
        member_prefixes = (prefixes(member, threshold, orders) for member in members)
        self.prefixes = [
            _PackedArrays(order_prefixes) for order_prefixes in zip(*member_prefixes)
        ]

    def candidates(self, probe: TokenSet, mask: np.ndarray) -> np.ndarray:
        """Return indices of the members in ``mask`` that pass the length and all prefix filters."""
        bound = np.minimum(self.tokens.lengths, len(probe.tokens))
        indices = np.flatnonzero(
            mask & self._enough(bound, self.sizes + probe.n_shingles - bound)
        )
        for packed, prefix in zip(
            self.prefixes, prefixes(probe, self.threshold, self.orders)
        ):
            if len(indices):
                indices = indices[packed.overlaps(indices, prefix) > 0]
        return indices

    def matches(
        self, probe: TokenSet, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and similarities of the members in ``mask`` that match the probe."""
        indices = self.candidates(probe, mask)
        overlaps = self.tokens.overlaps(indices, probe.tokens)
        unions = self.sizes[indices] + probe.n_shingles - overlaps
        is_match = self._enough(overlaps, unions)
        return indices[is_match], (overlaps / unions)[is_match]

    def _enough(self, overlaps: np.ndarray, unions: np.ndarray) -> np.ndarray:
        return (
            overlaps * self.threshold.denominator >= unions * self.threshold.numerator
        )


def join_tiles(
    batches: Iterator[pa.RecordBatch],
    threshold: Fraction,
    orders: int,
    every_pair: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield the edges between probes and members. Rows must be sorted by tile, members first.

    Unless ``every_pair`` is set, pairs already known to be connected are skipped, so a tile
    produces fewer edges than it has rows. Only one block is held in memory at a time.
    """

    def iter_edges() -> Iterator[tuple]:
        for _, rows in groupby(_iter_token_sets(batches), attrgetter("tile")):
            sides = groupby(rows, attrgetter("is_probe"))
            block = Block(list(next(sides)[1]), threshold, orders)
            for probe in chain.from_iterable(probes for _, probes in sides):
                mask = (
                    block.ids < probe.doc_id
                    if every_pair
                    else block.roots != probe.root
                )
                members, similarities = block.matches(probe, mask)
                if len(members) and not every_pair:
                    roots, first_indices = np.unique(
                        block.roots[members], return_index=True
                    )
                    members = members[first_indices]
                    similarities = similarities[first_indices]
                    block.roots[np.isin(block.roots, roots)] = probe.root
                for member, similarity in zip(
                    block.ids[members].tolist(), similarities.tolist()
                ):
                    yield member, probe.doc_id, similarity

    edges = iter_edges()
    while edge_batch := list(islice(edges, _EDGE_BATCH_SIZE)):
        yield pa.record_batch(list(map(list, zip(*edge_batch))), EDGE_SCHEMA)


def _iter_token_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenSet]:
    for batch in batches:
        *scalars, token_lists = (batch[name] for name in TokenSet._fields)
        tokens = (row.values.to_numpy() for row in token_lists)
        yield from map(TokenSet, *(column.to_pylist() for column in scalars), tokens)
