"""Detect benchmark contamination in documents by fuzzy matching on word-level edit distance.

A window of the item's length slides over each text one word at a time. Windows and items are
embedded and hashed as described in ``cgk``, and each candidate pair is verified by exact edit
distance, so there are no false positives. Exact copies always collide. Case, punctuation and line
breaks are ignored. In scripts without spaces, such as Chinese, each character counts as a word.

A bigram prefilter skips embedding for windows that cannot match: each edit breaks at most two of
an item's bigrams, so a match must contain nearly all of them.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    inline,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    unhex,
    xxhash64,
)

from waybill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from waybill.llm.cgk import Hashes, find_closest_passage
from waybill.llm.texts import (
    Words,
    hash_ngrams,
    to_valid_utf8,
    split_any_script,
    make_text_udf,
)
from waybill.plans.lookup import Lookup
from waybill.plans.workspace import stage

_WINDOWS_PER_BATCH = 1024
_POSITION_BITS = 40
_MATCH_TYPE = pa.struct(
    dict.fromkeys(("item_id", "part", "start", "end", "edits"), pa.int64())
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and search settings for contamination detection.

    Attributes:
        edit_share: Maximum edit distance, as a fraction of the item's word count.
        recall: Probability of finding a match at the maximum edit distance; higher for closer ones.
        min_words: Items with at least this many words are searched for, regardless of word length.
        part_words: Longer items are split evenly into parts that are searched for separately. A
            match for the whole item always contains a match for at least one part.
        block_bytes: Approximate size of each benchmark block that is indexed and sent to the tasks.
            Each additional block requires another scan of the documents.
        min_chars: Items below ``min_words`` are searched for if their words total at least this
            many characters. Shorter items would match by chance; ``find_skipped_items`` lists them.
    """

    edit_share: float = 0.15
    recall: float = 0.99
    min_words: int = 8
    part_words: int = 64
    block_bytes: int = 4 * 2**20
    seed: int = 0
    min_chars: int = 20

    def __post_init__(self):
        if not (0 <= self.edit_share <= 0.3 and 0 < self.recall < 1):
            raise ValueError(
                "edit_share must be from 0 to 0.3, and recall between 0 and 1"
            )
        if not 2 <= self.min_words <= self.part_words // 2:
            raise ValueError("min_words must be from 2 to half of part_words")
        if self.min_chars < 1:
            raise ValueError("min_chars must be at least 1")


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and matching part of a benchmark item.

    ``benchmark`` must have an integer ``item_id`` and a ``text`` column. Returns ``doc_id``,
    ``item_id``, ``part``, and the ``start``, ``end`` and ``edits`` of the closest passage, taking
    the earliest on ties. Offsets are zero-based code point indices, and ``end`` is exclusive.

    Texts are never truncated. Null or empty texts and items produce no matches, nor do empty
    tables. Null ids are preserved. Duplicate documents are each reported, while benchmark rows
    are deduplicated. Other columns are ignored. If any items are skipped as too short, a warning
    is logged with their count.
    """
    match_cols = _iter_match_columns(benchmark, config)
    matches = documents.select("doc_id", inline(next(match_cols)))
    for match_col in match_cols:
        matches = stage(matches, "matches").unionByName(
            documents.select("doc_id", inline(match_col))
        )
    return matches


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents that ``find_contamination`` matches, preserving all columns.

    The first benchmark block is applied as a filter. The others stage only the digests of matching
    texts for an anti join, so the corpus is never rewritten, regardless of benchmark size.
    """
    match_cols = _iter_match_columns(benchmark, config)
    is_clean = size(next(match_cols)) == 0
    digest = unhex(sha2("text", 256)).alias("digest")
    hits = [
        stage(documents.where(size(col) > 0).select(digest), "hits")
        for col in match_cols
    ]
    if hits:
        contaminated = Lookup(reduce(DataFrame.union, hits).distinct(), "digest")
        keyed_docs = documents.select(struct("*").alias("row"), digest)
        documents = contaminated.attach(keyed_docs, "anti", rereadable=True).select(
            "row.*"
        )
    return documents.where(is_clean)


def find_skipped_items(
    benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the distinct ``item_id`` and ``text`` of items below both length thresholds."""

    def is_searchable(texts: pa.Array) -> pa.Array:
        return pa.array(_meets_min_length(_tokenize(texts), config))

    return _select_distinct_items(benchmark).where(
        ~make_text_udf(is_searchable, pa.bool_())("text")
    )


def _select_distinct_items(benchmark: DataFrame) -> DataFrame:
    text = to_valid_utf8("text").alias("text")
    return benchmark.select(F.col("item_id").cast("long"), text).distinct()


def _tokenize(texts: pa.Array) -> Words:
    return split_any_script(pc.utf8_lower(texts))


def _meets_min_length(words: Words, config: MatchConfig) -> np.ndarray:
    """Return a mask of the items that meet the minimum word count or character count."""
    char_offsets = lengths_to_offsets(words.data >> 6 != 0b10)
    word_lengths = char_offsets[words.ends] - char_offsets[words.starts]
    n_chars = np.diff(lengths_to_offsets(word_lengths)[words.offsets])
    return (np.diff(words.offsets) >= config.min_words) | (n_chars >= config.min_chars)


def _iter_match_columns(benchmark: DataFrame, config: MatchConfig) -> Iterator[Column]:
    """Yield a column of the matches in ``text`` per benchmark block. Always yields at least one."""
    items = _select_distinct_items(benchmark)
    n_skipped = 0
    total_bytes = items.select(F.sum(octet_length("text") + 8)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / config.block_bytes)
    for block in range(n_blocks):
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        )
        index = ItemIndex(block_items.toArrow().sort_by("item_id"), config)
        n_skipped += index.n_unsearched
        if n_skipped and block == n_blocks - 1:
            _log.warning("Benchmark items too short to be searched for: %d", n_skipped)
        yield make_text_udf(index.search, pa.list_(_MATCH_TYPE))("text")


class ItemIndex:
    """An LSH index of benchmark item parts, grouped into length classes by word count."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self.words = _tokenize(items["text"].combine_chunks())
        n_words = np.diff(self.words.offsets)
        n_parts = -(-n_words // config.part_words) * _meets_min_length(
            self.words, config
        )
        self.n_unsearched = np.count_nonzero(n_parts == 0)
        item_idx = offsets_to_segment_ids(lengths_to_offsets(n_parts))
        self.part_nos = concat_ranges(0, n_parts)
        self.item_ids = items["item_id"].take(item_idx).to_pylist()
        self.firsts, self.stops = (
            self.words.offsets[item_idx]
            + (self.part_nos + boundary) * n_words[item_idx] // n_parts[item_idx]
            for boundary in (0, 1)
        )
        self.lengths, self.classes = np.unique(
            self.stops - self.firsts, return_inverse=True
        )
        self.edits = np.floor(self.lengths * config.edit_share + 1e-9).astype(np.int64)
        self.hashes = [
            Hashes.for_recall(length, edits, config.recall, config.seed)
            for length, edits in zip(self.lengths.tolist(), self.edits.tolist())
        ]
        self.buckets = [
            self._buckets(class_id) for class_id in range(len(self.lengths))
        ]
        self._index_pairs()

    def _buckets(self, class_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted hash keys of a length class and the part index for each key."""
        parts = np.flatnonzero(self.classes == class_id)
        strings = self.words.hashes[
            self.firsts[parts, None] + np.arange(self.lengths[class_id])
        ]
        keys = self.hashes[class_id].keys(strings)
        rows, repetitions = np.nonzero(keys)
        order = np.argsort(keys[rows, repetitions])
        return keys[rows, repetitions][order], parts[rows][order].astype(np.int32)

    def _index_pairs(self) -> None:
        """Index length classes by bigram and compute the minimum distinct bigrams per match."""
        n_bigrams = self.stops - self.firsts - 1
        bigram_ids, unique_bigrams = pd.factorize(
            hash_ngrams(self.words.hashes, 2)[concat_ranges(self.firsts, n_bigrams)]
        )
        parts = offsets_to_segment_ids(lengths_to_offsets(n_bigrams))
        self.pairs = pd.Index(unique_bigrams)
        postings = np.unique(bigram_ids << 32 | self.classes[parts])
        self.pair_offsets, self.pair_classes = (
            run_offsets(postings >> 32),
            postings & 0xFFFFFFFF,
        )
        n_distinct = np.bincount(
            np.unique(parts << 32 | bigram_ids) >> 32, minlength=len(n_bigrams)
        )
        self.min_variety = self.lengths.copy()
        np.minimum.at(
            self.min_variety, self.classes, n_distinct - 2 * self.edits[self.classes]
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of verified matches for each text."""
        words = _tokenize(texts)
        candidates = defaultdict(list)
        for class_id, starts in self._possible_windows(words).items():
            for offset in range(0, len(starts), _WINDOWS_PER_BATCH):
                batch = starts[offset : offset + _WINDOWS_PER_BATCH]
                for text_idx, part, start in self._collisions(words, class_id, batch):
                    candidates[text_idx, part].append(start)
        matches = [[] for _ in range(len(texts))]
        for (text_idx, part), starts in sorted(candidates.items()):
            if match := self._verify(words, text_idx, part, np.array(starts)):
                matches[text_idx].append(match)
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    def _possible_windows(self, words: Words) -> dict[int, np.ndarray]:
        """Return the window starts that pass the bigram prefilter, keyed by length class."""
        bigram_ids = self.pairs.get_indexer(hash_ngrams(words.hashes, 2))
        positions = np.flatnonzero(bigram_ids >= 0)
        lo = self.pair_offsets[bigram_ids[positions]]
        hi = self.pair_offsets[bigram_ids[positions] + 1]
        # Pack the length class into the high bits so hits from different classes sort far apart.
        hits = self.pair_classes[concat_ranges(lo, hi - lo)] << _POSITION_BITS
        hits = np.sort(hits | np.repeat(positions, hi - lo))
        classes = hits >> _POSITION_BITS
        positions = hits & (1 << _POSITION_BITS) - 1

        last_required = (
            np.arange(len(hits)) + (self.lengths - 2 * self.edits - 2)[classes]
        )
        slack = (self.lengths + self.edits - 2)[classes] - (
            hits.take(last_required, mode="clip") - hits
        )
        dense_hits = np.flatnonzero((slack >= 0) & (last_required < len(hits)))
        starts = defaultdict(list)
        run_bounds = run_offsets(
            dense_hits - np.arange(len(dense_hits)) + classes[dense_hits]
        )
        for run_start, run_end in pairwise(run_bounds.tolist()):
            first_hit = dense_hits[run_start]
            last_hit = dense_hits[run_end - 1]
            n_distinct = len(
                set(
                    bigram_ids[
                        positions[first_hit : last_required[last_hit] + 1]
                    ].tolist()
                )
            )
            if n_distinct >= self.min_variety[classes[first_hit]]:
                min_start = max(positions[first_hit] - slack[first_hit], 0)
                starts[classes[first_hit]].append(
                    np.arange(min_start, positions[last_hit] + 1)
                )
        # Single-word items have no bigrams. They form length class 0 and are looked up directly.
        if 1 in self.lengths:
            unigrams = self.words.hashes[self.firsts[self.classes == 0]]
            starts[0].append(np.flatnonzero(np.isin(words.hashes, unigrams)))
        return {
            class_id: np.unique(np.concatenate(runs))
            for class_id, runs in starts.items()
        }

    def _collisions(
        self, words: Words, class_id: int, starts: np.ndarray
    ) -> Iterator[tuple]:
        """Return (text index, part index, window start) for each LSH collision in a length class."""
        text_idx = words.text_of(starts)
        positions = starts[:, None] + np.arange(self.lengths[class_id])
        windows = words.hashes.take(positions, mode="clip") * (
            positions < words.offsets[text_idx + 1, None]
        )
        keys = self.hashes[class_id].keys(windows)
        bucket_keys, bucket_parts = self.buckets[class_id]
        bucket_starts = np.searchsorted(bucket_keys, keys)
        bucket_sizes = np.searchsorted(bucket_keys, keys, side="right") - bucket_starts
        window_idx = offsets_to_segment_ids(
            lengths_to_offsets(bucket_sizes.sum(axis=1))
        )
        collisions = np.unique(
            window_idx << 32
            | bucket_parts[concat_ranges(bucket_starts.ravel(), bucket_sizes.ravel())]
        )
        window_idx = collisions >> 32
        parts = collisions & 0xFFFFFFFF
        return zip(
            text_idx[window_idx].tolist(), parts.tolist(), starts[window_idx].tolist()
        )

    def _verify(
        self, words: Words, text_idx: int, part: int, starts: np.ndarray
    ) -> tuple | None:
        """Return the best match near the candidate windows, or None if it exceeds the edit limit."""
        pattern = self.words.spelled(self.firsts[part], self.stops[part])
        passages = []
        for group in np.split(
            starts, np.flatnonzero(np.diff(starts) > 3 * len(pattern)) + 1
        ):
            search_start = max(group[0] - len(pattern), words.offsets[text_idx])
            search_end = min(group[-1] + 2 * len(pattern), words.offsets[text_idx + 1])
            edits, start, end = find_closest_passage(
                pattern, words.spelled(search_start, search_end)
            )
            passages.append((edits, search_start + start, search_start + end))
        edits, start, end = min(passages)
        if edits > self.edits[self.classes[part]]:
            return None

        def to_char_offset(byte_offset: int) -> int:
            return np.count_nonzero(
                words.data[words.text_offsets[text_idx] : byte_offset] >> 6 != 0b10
            )

        span = to_char_offset(words.starts[start]), to_char_offset(words.ends[end - 1])
        return self.item_ids[part], self.part_nos[part], *span, edits
