"""Build word shingle sets ordered by document frequency.

Each shingle is represented by its 64-bit hash. Most shingles occur in only one document and cannot
contribute to any overlap, so only their count is kept.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    desc,
    flatten,
    inline,
    sort_array,
    xxhash64,
)

from waybill.llm.arrays import (
    to_binary_array,
    to_list_array,
    byte_view,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from waybill.llm.texts import (
    NON_BLANK,
    iter_chunks,
    hash_ngrams,
    to_valid_utf8,
    split_words,
    make_text_udf,
)

# Limits the size of the common shingle list, which is sent to every task.
MAX_COMMON_SHINGLES = 100_000

_MIN_GROUPS, _MAX_GROUPS = 2**8, 2**27 - 1
_COMMON_IN_CHUNK = 8
# Each task buffers enough occurrences to pack this many into each group's row, up to a limit.
_SHINGLES_PER_ROW, _MAX_GATHERED = 64, 2**22
# Token bit layout, from high to low: frequency level, group id, index within the group.
_LEVEL_SHIFT, _GROUP_SHIFT = 56, 29

_PROFILE_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "common": pa.list_(pa.struct({"shingle": pa.int64(), "n": pa.int64()})),
    }
)


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles as a flat array with per-text offsets.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than
    ``shingle_size`` words yields one shingle of all its words, or none if it has no words.
    """
    words = split_words(texts, NON_BLANK)
    n_words = np.diff(words.offsets)
    padded_offsets = words.offsets + (shingle_size - 1) * np.arange(len(texts) + 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes
    counts = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    shingles = hash_ngrams(padded, shingle_size)[
        concat_ranges(padded_offsets[:-1], counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    duplicate_indices = np.setdiff1d(
        np.flatnonzero(shingles[1:] == shingles[:-1]) + 1, offsets
    )
    return np.delete(shingles, duplicate_indices).view(
        np.int64
    ), offsets - np.searchsorted(duplicate_indices, offsets)


def profile_sets(documents: DataFrame, shingle_size: int) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, and shingle set ``n_shingles`` and ``digest``.

    The first row of each chunk also lists that chunk's frequent shingles in ``common``.
    """

    def profile_chunk(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, shingle_size)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]
        distinct, counts = np.unique(shingles, return_counts=True)
        is_common = counts >= _COMMON_IN_CHUNK
        common_shingles = pa.StructArray.from_arrays(
            [distinct[is_common], counts[is_common]], ["shingle", "n"]
        )
        common_column = to_list_array(
            np.sign(np.arange(len(texts) + 1)) * len(common_shingles), common_shingles
        )
        columns = np.diff(offsets), pa.array(digests), common_column
        return pa.StructArray.from_arrays(columns, _PROFILE_TYPE.names)

    return documents.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        make_text_udf(profile_chunk, _PROFILE_TYPE)("text").alias("profile"),
    ).select("doc_id", "text_hash", "profile.*")


def shared_tokens(
    documents: DataFrame, profiles: DataFrame, shingle_size: int, min_groups: int
) -> DataFrame:
    """For each ``doc_id``, return its potentially shared shingles as sorted integer ``tokens``.

    Each token identifies one shingle across the whole corpus, and rarer shingles have smaller
    tokens.

    Occurrences are hash-partitioned by shingle into at least ``min_groups`` groups and shuffled as
    packed arrays, which is much cheaper than one row each. The most common shingles would cause
    skew, so they are partitioned by document instead, with frequencies taken from ``profiles``.
    """
    n_groups = min(max(min_groups, _MIN_GROUPS), _MAX_GROUPS)
    top_shingles = (
        profiles.select(inline("common"))
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .orderBy(desc("n"), "shingle")
        .limit(MAX_COMMON_SHINGLES)
        .toArrow()
    )
    common_shingles = pd.Index(top_shingles["shingle"].to_numpy())
    common_tokens = _assign_token_ids(top_shingles["n"].to_numpy(), n_groups)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer_size = min(_SHINGLES_PER_ROW * n_groups, _MAX_GATHERED)
        for shingles, doc_ids in _iter_occurrences(batches, shingle_size, buffer_size):
            yield _partition_shingles(shingles, doc_ids, common_shingles, n_groups)

    def tokenize(group: pa.Table) -> pa.Table:
        return _tokenize_group(group, common_shingles, common_tokens)

    return (
        documents.select("doc_id", to_valid_utf8("text").alias("text"))
        .mapInArrow(partition_batches, "group long, shingles binary, holders binary")
        .groupBy("group")
        .applyInArrow(tokenize, "doc_id long, tokens array<long>")
        # A document has one row per group, so map-side aggregation would save little.
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            sort_array(array_distinct(flatten(collect_list("tokens")))).alias("tokens")
        )
    )


def _assign_token_ids(frequencies: np.ndarray, group_id: int) -> np.ndarray:
    levels = (2 * np.log2(frequencies)).astype(np.int64)
    return (
        levels << _LEVEL_SHIFT | group_id << _GROUP_SHIFT | np.arange(len(frequencies))
    )


def _iter_occurrences(
    batches: Iterator[pa.RecordBatch], shingle_size: int, buffer_size: int
) -> Iterator:
    """Yield two-row arrays of shingles and their document ids."""
    buffer = []
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            shingles, offsets = shingle_sets(batch["text"][chunk], shingle_size)
            buffer.append(
                [shingles, np.repeat(batch["doc_id"][chunk], np.diff(offsets))]
            )
            if sum(len(chunk_shingles) for chunk_shingles, _ in buffer) >= buffer_size:
                yield np.hstack(buffer)
                buffer = []
    if buffer:
        yield np.hstack(buffer)


def _partition_shingles(
    shingles: np.ndarray, doc_ids: np.ndarray, common_shingles: pd.Index, n_groups: int
) -> pa.RecordBatch:
    partition_keys = shingles.view(np.uint64).copy()
    hot_key_indices = np.flatnonzero(common_shingles.get_indexer(shingles) >= 0)
    partition_keys[hot_key_indices] = mix64(doc_ids[hot_key_indices].view(np.uint64))
    group_ids = (partition_keys % n_groups).astype(np.min_scalar_type(n_groups - 1))
    order = np.argsort(group_ids, kind="stable")
    group_offsets = run_offsets(group_ids[order])
    return pa.record_batch(
        {
            "group": group_ids[order[group_offsets[:-1]]].astype(np.int64),
            "shingles": to_binary_array(
                8 * group_offsets, shingles[order].view(np.uint8)
            ).cast(pa.binary()),
            "holders": to_binary_array(
                8 * group_offsets, doc_ids[order].view(np.uint8)
            ).cast(pa.binary()),
        }
    )


def _tokenize_group(
    group: pa.Table, common_shingles: pd.Index, common_tokens: np.ndarray
) -> pa.Table:
    shingles = byte_view(group["shingles"].combine_chunks())[0].view(np.int64)
    doc_ids = byte_view(group["holders"].combine_chunks())[0].view(np.int64)
    distinct, counts = np.unique(shingles, return_counts=True)
    is_shared = (counts > 1) & (common_shingles.get_indexer(distinct) < 0)
    tokens = np.concatenate(
        [common_tokens, _assign_token_ids(counts[is_shared], group["group"][0].as_py())]
    )
    token_indices = common_shingles.append(pd.Index(distinct[is_shared])).get_indexer(
        shingles
    )
    matched_indices = np.flatnonzero(token_indices >= 0)
    doc_offsets = run_offsets(doc_ids[matched_indices])
    return pa.table(
        {
            "doc_id": doc_ids[matched_indices[doc_offsets[:-1]]],
            "tokens": to_list_array(
                doc_offsets, tokens[token_indices[matched_indices]]
            ),
        }
    )
