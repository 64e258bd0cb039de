"""Process texts with NumPy in chunks of about 1 MiB, and tokenize them into hashed words."""

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from waybill.llm.arrays import (
    GOLDEN_GAMMA,
    byte_view,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

CHUNK_BYTES = 2**20
SPACE = ord(" ")

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Code point ranges of scripts written without spaces between words.
_UNSPACED_SCRIPT_RANGES = (
    range(0x0E00, 0x0F00),  # Thai and Lao
    range(0x1000, 0x10A0),  # Burmese
    range(0x1780, 0x1800),  # Khmer
    range(0x2E80, 0xA4D0),  # Han, kana, Bopomofo and Yi
    range(0xF900, 0xFB00),  # Han variants
    range(0xFF66, 0xFFA0),  # Half-width kana
    range(0x20000, 0x40000),  # Rare Han
)
_IN_WORD, _ALONE, _SEPARATOR = range(3)


def _build_translation_table(is_word_char: Callable[[bytes], bool]) -> bytes:
    """Build a translation table that lowercases A to Z and maps ASCII separators to spaces."""
    characters = (bytes([code]) for code in range(256))
    return b"".join(
        c.lower() if is_word_char(c) or not c.isascii() else b" " for c in characters
    )


# Translation tables that define word characters. Non-ASCII characters are always included.
NON_BLANK = _build_translation_table(lambda character: not character.isspace())
ALPHANUMERIC = _build_translation_table(bytes.isalnum)
ALPHABETIC = _build_translation_table(bytes.isalpha)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few chunks, unless the session already configures a size.

    Spark's default suits short rows. A batch of documents is copied several times off-heap,
    and the allocators do not release that memory.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, 4 * CHUNK_BYTES)


def to_valid_utf8(text: Column | str) -> Column:
    """Convert the text to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts. A chunk exceeds ``chunk_bytes`` by at most its last text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(starts // chunk_bytes).tolist())
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of texts cleaned by ``to_valid_utf8``.

    It is marked nondeterministic so that Catalyst evaluates it once instead of inlining it into
    downstream filters.
    """

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[chunk]).cast(return_type)
            for chunk in iter_chunks(texts, chunk_bytes)
        ]
        return pa.chunked_array(results, return_type).combine_chunks()

    udf = arrow_udf(apply_in_chunks, from_arrow_type(return_type)).asNondeterministic()
    return lambda text: udf(to_valid_utf8(text))


def normalize_texts(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Append a space to each text, apply ``translation_table``, and return bytes and offsets."""
    data, offsets = byte_view(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    return np.frombuffer(data.tobytes().translate(translation_table), np.uint8), offsets


class Words(NamedTuple):
    """The tokenized words of a batch of texts.

    Attributes:
        hashes: A 64-bit hash of each word.
        offsets: The index of each text's first word.
        data: The normalized bytes of the texts. ``starts`` and ``ends`` are word offsets into it.
        text_offsets: The byte offset of each text in ``data``.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_offsets: np.ndarray

    def spelled(self, start_index: int, stop_index: int) -> list[bytes]:
        """Return the bytes of each word in the range, for checks that must not rely on hashes."""
        spans = zip(
            self.starts[start_index:stop_index].tolist(),
            self.ends[start_index:stop_index].tolist(),
        )
        return [self.data[start:end].tobytes() for start, end in spans]

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Split texts into maximal runs of word characters, as defined by ``translation_table``."""
    data, text_offsets = normalize_texts(texts, translation_table)
    boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    hashes = _hash_words(data, starts, ends - starts)
    return Words(
        hashes, np.searchsorted(starts, text_offsets), data, starts, ends, text_offsets
    )


def split_any_script(texts: pa.Array) -> Words:
    """Split texts into alphanumeric words, also splitting on non-ASCII punctuation and spaces.

    Each non-ASCII symbol, and each character of a script without spaces, is a separate word.
    """
    data, text_offsets = normalize_texts(texts, ALPHANUMERIC)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    byte_widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    code_points = np.frombuffer(
        data[data >= 0x80].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    encoded = pc.dictionary_encode(pa.array(code_points))
    char_classes = np.fromiter(
        map(_classify_code_point, encoded.dictionary.to_pylist()), np.int8
    )[encoded.indices.to_numpy()]
    is_separator = char_classes == _SEPARATOR
    is_standalone = char_classes == _ALONE

    in_word = data != SPACE
    in_word[concat_ranges(lead_offsets[is_separator], byte_widths[is_separator])] = (
        False
    )
    is_boundary = np.diff(in_word, prepend=False)
    is_boundary[lead_offsets[is_standalone]] = is_boundary[
        lead_offsets[is_standalone] + byte_widths[is_standalone]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    start_indices = np.flatnonzero(in_word[boundaries])
    starts = boundaries[start_indices]
    ends = boundaries[start_indices + 1]
    hashes = _hash_words(data, starts, ends - starts)
    return Words(
        hashes, np.searchsorted(starts, text_offsets), data, starts, ends, text_offsets
    )


def _classify_code_point(code: int) -> int:
    category = unicodedata.category(chr(code))
    if category.startswith(("P", "Z", "Cc", "Cf")):
        return _SEPARATOR
    is_standalone = category.startswith("S") or any(
        code in script for script in _UNSPACED_SCRIPT_RANGES
    )
    return _ALONE if is_standalone else _IN_WORD


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each 8-byte block with its distance from the word's end, and sum the hashes per word."""
    blocks = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))

    def hash_blocks(offsets, remaining_bytes):
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
        return mix64(
            (blocks[offsets] << excess_bits)
            + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_blocks(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, n_extra_blocks)
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        word_indices,
        hash_blocks(
            starts[word_indices] + block_offsets, lengths[word_indices] - block_offsets
        ),
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each word, padding with zeros after the last word."""
    padded = np.pad(hashes, (0, ngram_size - 1))
    ngrams = hashes.copy()
    for shift in range(1, ngram_size):
        ngrams *= GOLDEN_GAMMA
        ngrams += padded[shift : shift + len(hashes)]
    return mix64(ngrams)
