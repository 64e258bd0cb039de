"""Split texts into passages and extract character, word and repetition features."""

import string
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from waybill.llm.arrays import (
    byte_view,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from waybill.llm.texts import NON_BLANK, hash_ngrams, split_words

PASSAGE_WORDS = 48

_WORD_BUCKETS = 64
_WORD_LENGTHS = 16
# Bins of the byte histogram. Unlisted bytes (control characters) form one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    *(char.encode() for char in string.punctuation + " \t\n"),
    range(0x80, 0xC0),
    range(0xC0, 0xE0),
    range(0xE0, 0xF0),
    range(0xF0, 0x100),
)
_N_CLASSES = len(_BYTE_CLASSES) + 1
_CLASS_OF_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES, 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ]
)

N_FEATURES = _N_CLASSES + _WORD_LENGTHS + _WORD_BUCKETS + 4


class Bags(NamedTuple):
    """Documents as bags of passages: one ``features`` row per passage, grouped by ``offsets``."""

    features: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "Bags":
        """Return the bags at the given indices."""
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        return Bags(
            self.features[concat_ranges(self.offsets[indices], sizes)],
            lengths_to_offsets(sizes),
        )


def extract_passage_features(texts: pa.Array) -> Bags:
    """Split each text evenly into passages of at most ``PASSAGE_WORDS`` and compute their features.

    Every text produces at least one passage, even if it is empty.
    """
    words = split_words(texts, NON_BLANK)
    n_words = np.diff(words.offsets)
    n_passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    passage_offsets = lengths_to_offsets(n_passages)
    text_ids = offsets_to_segment_ids(passage_offsets)
    passage_indices = concat_ranges(0, n_passages)
    first_words = (
        words.offsets[text_ids]
        + passage_indices * n_words[text_ids] // n_passages[text_ids]
    )
    word_offsets = np.append(first_words, len(words.hashes))

    # Word positions refer to the normalized texts, which each have one extra byte.
    data, text_offsets = byte_view(texts)
    first_bytes = np.append(words.starts, 0)[first_words] - text_ids
    byte_offsets = np.append(
        np.where(passage_indices == 0, text_offsets[text_ids], first_bytes), len(data)
    )

    def compute_duplicate_fraction(
        hashes: np.ndarray, group_offsets: np.ndarray
    ) -> np.ndarray:
        salted = pd.Series(
            hashes + mix64(offsets_to_segment_ids(group_offsets).view(np.uint64)),
            copy=False,
        )
        return _shares(salted.duplicated(keep=False).to_numpy(), 2, word_offsets)[:, 1]

    repeats_previous = np.append(False, words.hashes[1:] == words.hashes[:-1])[
        : len(words.hashes)
    ]
    repeats_previous[words.offsets[:-1][n_words > 0]] = False
    # A text's last two words don't start a trigram, so give them unique placeholder values.
    trigrams = hash_ngrams(words.hashes, 3)
    tail_positions = concat_ranges(
        words.offsets[1:] - np.minimum(n_words, 2), np.minimum(n_words, 2)
    )
    trigrams[tail_positions] = tail_positions
    length_bins = np.minimum(words.ends - words.starts, _WORD_LENGTHS) - 1
    hash_buckets = (words.hashes % _WORD_BUCKETS).view(np.int64)
    columns = (
        np.sqrt(_shares(_CLASS_OF_BYTE.take(data), _N_CLASSES, byte_offsets)),
        np.sqrt(_shares(length_bins, _WORD_LENGTHS, word_offsets)),
        _shares(hash_buckets, _WORD_BUCKETS, word_offsets),
        _shares(repeats_previous, 2, word_offsets)[:, 1],
        compute_duplicate_fraction(words.hashes, word_offsets),
        compute_duplicate_fraction(trigrams, words.offsets),
        np.diff(word_offsets) / PASSAGE_WORDS,
    )
    return Bags(np.column_stack(columns).astype(np.float32), passage_offsets)


def _shares(values: np.ndarray, n_bins: int, offsets: np.ndarray) -> np.ndarray:
    """Return a normalized histogram of ``values`` for each passage."""
    sizes = np.diff(offsets)
    flat_indices = np.repeat(np.arange(len(sizes)) * n_bins, sizes) + values
    counts = np.bincount(flat_indices, minlength=len(sizes) * n_bins).reshape(
        -1, n_bins
    )
    return counts / np.maximum(sizes, 1)[:, None]
