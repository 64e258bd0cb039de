"""Sample distinct SentencePiece segmentations of texts, and decode piece ids.

Adding Gumbel noise to the log-probability of every segmentation and taking the top k samples
without replacement (Kool et al., "Stochastic Beams and Where to Find Them", 2019). A* search
finds the top k without enumerating the rest: each priority queue entry is a set of lattice paths,
and its priority is the maximum perturbed score in that set, sampled top-down
(Maddison et al., "A* Sampling", 2014).
"""

import heapq
import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64
from pyspark.sql.types import StructType

from waybill.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_list_array,
    byte_view,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from waybill.llm.piece_lattice import Lattice, Vocabulary
from waybill.llm.texts import iter_chunks, to_valid_utf8

# Lattices and sampled paths use about 80 times as much memory as the input text.
_CHUNK_BYTES = 2**19
_SAMPLE_SCHEMA = "sample_no int, ids array<int>, log_prob double, log_inclusion double, round_trip boolean"


def sample_segmentations(
    documents: DataFrame,
    vocabulary: Vocabulary,
    samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample ``samples`` distinct segmentations of each full text, or all if fewer exist.

    A segmentation's probability is proportional to the product of its piece probabilities raised
    to the power ``alpha``. Sampling depends only on ``seed``, ``doc_id`` and the text, so results
    are deterministic across partitionings and task retries. No shuffle is required.

    Returns ``doc_id``, ``sample_no`` (zero-based, in sampling order), ``ids``, ``log_prob``,
    ``log_inclusion`` and ``round_trip`` (whether the ids decode back to the text).
    ``log_inclusion`` is the log inclusion probability, conditional on the score threshold;
    weighting by ``exp(log_prob - log_inclusion)`` gives unbiased estimates.

    A null or empty text yields one sample with no ids. Duplicate rows get identical samples, and
    rows with a null id share a seed. Gumbel noise breaks ties between equally likely segmentations.
    Other columns are ignored, and empty input returns no rows. Each text is handled in a single
    search regardless of length, so a task's memory usage grows with its longest text.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("samples must be positive, and alpha must not be negative")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"], _CHUNK_BYTES):
                yield _encode(batch[chunk], vocabulary, samples, alpha)

    row_seed = xxhash64(lit(str(seed)), col("doc_id").cast("string"))
    seeded_texts = documents.select(
        "doc_id", to_valid_utf8("text").alias("text"), row_seed.alias("seed")
    )
    return seeded_texts.mapInArrow(
        encode_batches,
        StructType([seeded_texts.schema[0], *StructType.fromDDL(_SAMPLE_SCHEMA)]),
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Control pieces decode to an empty string. Null ids, out-of-vocabulary ids and invalid UTF-8
    bytes are replaced with U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pc.if_else(
            id_lists.is_valid(), _decode_pieces(id_lists, vocabulary), None
        )

    return make_valid_utf8(arrow_udf(decode_batch, "binary")(ids).cast("string"))


def _decode_pieces(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    surfaces = pa.concat_arrays([vocabulary.surfaces, pa.array(["�".encode()])])
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    in_range = (ids >= 0) & (ids < len(surfaces))
    data, byte_offsets = byte_view(
        surfaces.take(np.where(in_range, ids, len(surfaces) - 1))
    )
    list_offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    texts = to_binary_array(byte_offsets[list_offsets], data).cast(pa.binary())
    without_prefix = pc.binary_replace_slice(texts, 0, len(vocabulary.prefix), b"")
    return pc.if_else(pc.starts_with(texts, vocabulary.prefix), without_prefix, texts)


def _encode(
    batch: pa.RecordBatch, vocabulary: Vocabulary, samples: int, alpha: float
) -> pa.RecordBatch:
    """Presample paths for the whole batch, then run the top-k search for each text.

    Every path goes through the boundaries that no piece spans. These split a text into independent
    segments (mostly words), so only one lattice is needed per distinct segment.
    """
    texts = batch["text"].cast(pa.binary())
    seeds = batch["seed"].to_numpy().view(np.uint64)
    segments, text_offsets = _split_segments(texts, vocabulary)
    lattice = Lattice(vocabulary, segments.dictionary, alpha)
    start_states = lattice.entries[segments.indices.to_numpy()]
    segment_seeds = (
        seeds[offsets_to_segment_ids(text_offsets)]
        + concat_ranges(0, np.diff(text_offsets)).view(np.uint64) * GOLDEN_GAMMA
    )
    batch_paths = [
        lattice.walk(start_states, mix64(segment_seeds + np.uint64(draw)))
        for draw in range(samples)
    ]

    results = []
    for seed, (start, stop) in zip(seeds.tolist(), pairwise(text_offsets.tolist())):
        presampled_paths = [
            (edges, offsets[start : stop + 1]) for edges, offsets in batch_paths
        ]
        results.append(
            _search_top_paths(lattice, presampled_paths, np.random.default_rng(seed))
        )
    counts = np.array([len(text_samples) for text_samples in results])
    paths, log_probs, log_inclusions = zip(
        *(sample for text_samples in results for sample in text_samples)
    )
    ids = to_list_array(
        lengths_to_offsets(list(map(len, paths))), lattice.pieces[np.concatenate(paths)]
    )
    row_indices = offsets_to_segment_ids(lengths_to_offsets(counts))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "sample_no": concat_ranges(0, counts).astype(np.int32),
            "ids": ids,
            "log_prob": np.array(log_probs),
            "log_inclusion": np.array(log_inclusions),
            "round_trip": pc.equal(
                _decode_pieces(ids, vocabulary), texts.take(row_indices)
            ),
        }
    )


def _split_segments(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded segments of all texts and each text's offset into them."""
    prefixed = pc.binary_join_element_wise(vocabulary.prefix, texts, b"")
    data, offsets = byte_view(pc.if_else(pc.equal(texts, b""), texts, prefixed))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(boundaries, data).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


class _Branch(NamedTuple):
    """The set of paths with prefix ``stem`` whose next edge is not in ``taken``.

    ``cost`` is the negated maximum perturbed score in the set; ``origin`` breaks ties.
    """

    cost: float
    origin: tuple[int, int]
    stem: np.ndarray
    taken: tuple[int, ...]


def _search_top_paths(
    lattice: Lattice, presampled_paths: list[tuple], rng: np.random.Generator
) -> list[tuple]:
    """Return one text's top paths by perturbed score as (path, log_prob, log_inclusion) tuples.

    A branch's best path is distributed like an ordinary sample from that branch and keeps the
    branch's priority at every depth. Each pop therefore samples a complete path. The remaining
    paths are pushed back onto the heap, partitioned by where they first diverge from it.
    """
    edges, offsets = presampled_paths[0]
    heap = [_Branch(-rng.gumbel(), (0, 0), edges[:0], ())]
    results = []
    while heap and len(results) < len(presampled_paths):
        branch = heapq.heappop(heap)
        if results:
            path = _sample_path(lattice, branch, *presampled_paths[len(results)], rng)
        else:
            path = edges[offsets[0] : offsets[-1]]
        prefix_log_probs = np.concatenate([[0.0], lattice.log_probs[path].cumsum()])
        results.append((path, prefix_log_probs[-1]))

        prefix_len = len(branch.stem)
        log_masses = (
            prefix_log_probs[prefix_len:-1] + lattice.log_rests[path[prefix_len:]]
        )
        if branch.taken:
            other_edges = _remaining_edges(
                lattice,
                lattice.sources[path[prefix_len]],
                (*branch.taken, path[prefix_len]),
            )
            log_masses[0] = prefix_log_probs[prefix_len] + np.logaddexp.reduce(
                lattice.log_probs[other_edges]
            )
        costs = np.log(rng.standard_exponential(len(log_masses))) - log_masses
        # Push only as many branches as can still be popped, plus one to set the threshold.
        for _ in range(min(len(presampled_paths) + 1 - len(results), len(costs))):
            step = int(costs.argmin())
            if costs[step] == math.inf:
                break
            excluded_edges = (*(() if step else branch.taken), path[prefix_len + step])
            # Truncated Gumbel: condition the score on being below that of the path just found.
            cost = np.logaddexp(branch.cost, costs[step])
            heapq.heappush(
                heap,
                _Branch(
                    cost,
                    (len(results), step),
                    path[: prefix_len + step],
                    excluded_edges,
                ),
            )
            costs[step] = math.inf
    threshold = -heap[0].cost if heap else -math.inf
    return [
        (path, log_prob, _log_inclusion(log_prob - threshold))
        for path, log_prob in results
    ]


def _remaining_edges(
    lattice: Lattice, state: int, excluded_edges: tuple[int, ...]
) -> list[int]:
    return [
        e
        for e in range(*lattice.edge_offsets[state : state + 2].tolist())
        if e not in excluded_edges
    ]


def _sample_path(
    lattice: Lattice,
    branch: _Branch,
    edges: np.ndarray,
    offsets: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a path from the branch: finish the current segment, then reuse presampled edges."""
    state = lattice.sources[branch.taken[0]]
    sampled_edges = []
    while state >= lattice.n_finals:
        candidates = _remaining_edges(lattice, state, branch.taken)
        sampled_edges.append(
            max(candidates, key=lambda edge: lattice.log_probs[edge] + rng.gumbel())
        )
        state = lattice.targets[sampled_edges[-1]]
    next_segment = np.count_nonzero(lattice.targets[branch.stem] < lattice.n_finals) + 1
    return np.concatenate(
        [branch.stem, sampled_edges, edges[offsets[next_segment] : offsets[-1]]]
    )


def _log_inclusion(margin: float) -> float:
    """Return the log-probability that standard Gumbel noise exceeds ``-margin``."""
    return margin if margin < -40 else math.log(-math.expm1(-math.exp(min(margin, 40))))
