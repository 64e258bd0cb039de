"""Detect license notices with an exact set-similarity join of text blocks and templates.

A token is a word bigram. A block matches a template if it contains a given fraction of the
template's tokens, regardless of line wrapping, comment markers or punctuation. Blocks overlap by
50%, so any passage up to 25% longer than the longest template fits entirely within one block.

Tokens are sorted by ascending corpus frequency. The prefix, length and positional filters of
Xiao et al. ("Efficient Similarity Joins for Near Duplicate Detection", 2008) prune candidate
pairs without false negatives. Texts are read once and never shuffled.
"""

import json
import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from waybill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from waybill.llm.license_templates import PHRASES, TEMPLATES
from waybill.llm.texts import (
    ALPHANUMERIC,
    Words,
    hash_ngrams,
    split_words,
    make_text_udf,
)
from waybill.plans.lookup import Lookup
from waybill.plans.workspace import stage

# Limit the total word count across templates, because their tokens are broadcast.
MAX_TEMPLATE_WORDS = 500_000

_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "mentions": pa.list_(pa.struct({"label": pa.string(), "word": pa.int64()})),
        "blocks": pa.list_(
            pa.struct({"first_word": pa.int64(), "tokens": pa.list_(pa.int32())})
        ),
    }
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    containment: float = 0.8,
) -> DataFrame:
    """Scan each document for templates and literal phrases, both given as (label, text) pairs.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased, and are
    indexed from 0. Returns, for each input row:

    - ``doc_id`` and ``n_words``.
    - ``mentions``: the ``label`` and starting ``word`` index of every phrase occurrence.
    - ``matches``: the sorted block-template pairs that meet the threshold, each with the block's
      ``first_word`` and ``end_word``, the ``template`` index, ``label`` and ``containment``.

    A null or empty text has no words, mentions or matches. Duplicate rows and rows with a null id
    are scanned independently, and texts are never truncated. Tied templates are all reported.
    Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    tokenizer = _BlockTokenizer([text for _, text in templates], phrases)
    tokenized = documents.select(
        "doc_id", make_text_udf(tokenizer.read, _SCAN_RESULT_TYPE)("text").alias("read")
    )
    # Row ids are assigned when the table is staged, so they are stable across later passes.
    row_id = monotonically_increasing_id().alias("row")
    staged = stage(tokenized.select(row_id, "doc_id", "read.*"), "blocks")

    blocks = staged.select("row", "n_words", inline("blocks"))
    matched_pairs = _containment_join(
        blocks, tokenizer.token_sets, Fraction(str(containment))
    )
    labels = _array_literal([label for label, _ in templates], "array<string>")
    match = struct(
        "first_word",
        least(col("first_word") + 2 * tokenizer.stride + 1, "n_words").alias(
            "end_word"
        ),
        "template",
        labels[col("template")].alias("label"),
        "containment",
    )
    matches = matched_pairs.groupBy("row").agg(
        sort_array(collect_list(match)).alias("matches")
    )
    return (
        Lookup(matches, "row")
        .attach(staged.drop("blocks"), rereadable=True)
        .select(
            "doc_id",
            "n_words",
            "mentions",
            coalesce("matches", array()).alias("matches"),
        )
    )


def _array_literal(values: list, data_type: str) -> Column:
    """Build a large array literal from JSON to avoid one JVM call per element."""
    return from_json(lit(json.dumps(values)), data_type)


def _containment_join(
    blocks: DataFrame, token_sets: list[np.ndarray], threshold: Fraction
) -> DataFrame:
    """Return one row per block and ``template`` whose ``containment`` meets the threshold."""
    ranks = _frequency_ranks(blocks, 1 + max(tokens.max() for tokens in token_sets))
    ranked_token_sets = [sorted(ranks[tokens].tolist()) for tokens in token_sets]
    min_overlaps = [math.ceil(threshold * len(tokens)) for tokens in ranked_token_sets]
    # Prefix filter: a block with none of a template's prefix tokens cannot meet the threshold.
    prefixes = pa.Table.from_pylist(
        [
            {"token": token, "template": template_id, "needed": min_overlap}
            for template_id, (tokens, min_overlap) in enumerate(
                zip(ranked_token_sets, min_overlaps)
            )
            for token in tokens[: len(tokens) - min_overlap + 1]
        ]
    )
    rank_lookup = _array_literal(ranks.tolist(), "array<int>")
    probes = (
        blocks.where(size("tokens") >= min(min_overlaps))
        .withColumn(
            "tokens", sort_array(transform("tokens", lambda token: rank_lookup[token]))
        )
        .select("*", posexplode("tokens").alias("position", "token"))
    )
    length_filter = size("tokens") >= col("needed")
    positional_filter = size("tokens") - col("position") >= col("needed")
    template_tokens = _array_literal(ranked_token_sets, "array<array<int>>")[
        col("template")
    ]
    shared_tokens = array_intersect("tokens", template_tokens)
    return (
        probes.join(broadcast(blocks.sparkSession.createDataFrame(prefixes)), "token")
        .where(length_filter & positional_filter)
        # The join emits a pair once per shared prefix token; deduplicate by keeping the first.
        .where(
            (get(shared_tokens, 0) == col("token"))
            & (size(shared_tokens) >= col("needed"))
        )
        .withColumn("containment", size(shared_tokens) / size(template_tokens))
    )


def _frequency_ranks(blocks: DataFrame, n_tokens: int) -> np.ndarray:
    """Rank template tokens by the number of corpus blocks that contain them, rarest first."""
    frequencies = np.zeros(n_tokens, np.int64)
    counts = blocks.select(explode("tokens").alias("token")).groupBy("token").count()
    for token, count in counts.collect():
        frequencies[token] = count
    return np.argsort(np.argsort(frequencies, kind="stable"))


class _BlockTokenizer:
    """Splits texts into blocks, keeping only the tokens that occur in at least one template."""

    def __init__(self, templates: Sequence[str], phrases: Sequence[tuple[str, str]]):
        template_words = [_word_hashes(text) for text in templates]
        self.phrases = [_word_hashes(text) for _, text in phrases]
        self.labels = pa.array([label for label, _ in phrases], pa.string())
        if min(map(len, template_words), default=0) < 2 or not all(
            map(len, self.phrases)
        ):
            raise ValueError(
                "Give at least one template, each of two words, and no empty phrase"
            )
        if sum(map(len, template_words)) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"Scan for at most {MAX_TEMPLATE_WORDS} words of templates at a time"
            )
        bigrams = [np.unique(hash_ngrams(words, 2)[:-1]) for words in template_words]
        self.tokens = pd.Index(np.unique(np.concatenate(bigrams)))
        self.token_sets = [self.tokens.get_indexer(hashes) for hashes in bigrams]
        self.stride = math.ceil(1.25 * max(map(len, template_words)))

    def read(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC)
        columns = (
            pa.array(np.diff(words.offsets)),
            self._mentions(words),
            self._blocks(words),
        )
        return pa.StructArray.from_arrays(columns, _SCAN_RESULT_TYPE.names)

    def _mentions(self, words: Words) -> pa.Array:
        is_phrase_start = np.zeros((len(words.hashes), len(self.phrases)), bool)
        for phrase_id, phrase in enumerate(self.phrases):
            positions = np.flatnonzero(words.hashes == phrase[0])
            positions = positions[
                positions + len(phrase) <= words.offsets[words.text_of(positions) + 1]
            ]
            windows = words.hashes[positions[:, None] + np.arange(len(phrase))]
            is_phrase_start[positions, phrase_id] = (windows == phrase).all(axis=1)
        positions, phrase_ids = np.nonzero(is_phrase_start)
        columns = self.labels.take(phrase_ids), pa.array(
            positions - words.offsets[words.text_of(positions)]
        )
        mentions = pa.StructArray.from_arrays(columns, ["label", "word"])
        return to_list_array(np.searchsorted(positions, words.offsets), mentions)

    def _blocks(self, words: Words) -> pa.Array:
        """Group bigrams into blocks; block ``b`` holds those starting in stride ``b`` or ``b + 1``."""
        tokens = self.tokens.get_indexer(hash_ngrams(words.hashes, 2))
        positions = np.flatnonzero(tokens >= 0)
        positions = positions[
            positions + 1 < words.offsets[words.text_of(positions) + 1]
        ]
        text_ids = words.text_of(positions)

        n_blocks = np.maximum((np.diff(words.offsets) - 2) // self.stride, 1)
        block_offsets = lengths_to_offsets(n_blocks)
        stride_ids = (positions - words.offsets[text_ids]) // self.stride
        block_ids = block_offsets[text_ids] + np.clip(
            [stride_ids - 1, stride_ids], 0, n_blocks[text_ids] - 1
        )
        entries = np.unique(block_ids * len(self.tokens) + tokens[positions])
        entry_blocks, entry_tokens = np.divmod(entries, len(self.tokens))
        token_offsets = run_offsets(entry_blocks)
        nonempty_blocks = entry_blocks[token_offsets[:-1]]
        columns = pa.array(
            self.stride * concat_ranges(0, n_blocks)[nonempty_blocks]
        ), to_list_array(token_offsets, entry_tokens)
        blocks = pa.StructArray.from_arrays(columns, ["first_word", "tokens"])
        return to_list_array(np.searchsorted(nonempty_blocks, block_offsets), blocks)


def _word_hashes(text: str) -> np.ndarray:
    return split_words(pa.array([text]), ALPHANUMERIC).hashes
