"""Vectorized fast path that builds outlines per Arrow batch, without creating Python objects.

Most producers already serialize strings and numbers canonically, so their messages only need
whitespace normalization. These *plain* objects are detected with a single linear-time regex.
Anything ambiguous is left null and falls back to the general parser in ``codec``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Strings must be canonical and contain nothing that could be mistaken for JSON syntax: no quote,
# comma or bracket, and no leading colon.
_ESCAPE = r"\\[bfnrt]|\\u(?:00[89a-f][0-9a-f]|0[1-9a-f][0-9a-f]{2}|[1-9a-f][0-9a-f]{3})"
_STRING = rf'"(?:(?:[ !#-+\--9;-Z^-z|~]|{_ESCAPE}):*)*"'
# Below 8e9, doubles are less than 1e-6 apart, so up to six decimal places round-trip unchanged.
_NUMBER = r"-?(?:[1-7]\d{9}|[1-9]\d{0,8})\.(?:\d{0,5}[1-9]|0)|-?[1-9]\d*|0"
_SCALAR = f"(?:{_STRING}|{_NUMBER}|true|false|null)"


def _object_pattern(value: str) -> str:
    member = f"{_STRING}: ?{value}"
    return rf"\{{(?:{member}(?:, ?{member})*)?\}}"


def _nested_value_pattern(value: str) -> str:
    return rf"(?:{_SCALAR}|{_object_pattern(value)}|\[(?:{value}(?:, ?{value})*)?\])"


_PLAIN_OBJECT = (
    f"^{_object_pattern(_nested_value_pattern(_nested_value_pattern(_SCALAR)))}$"
)
_SPACING_REPLACEMENTS = (('": ', '":'), ('":', '": '), (", ", ","), (",", ", "))
# Larger payloads are mostly long strings, for which ``json`` is faster than multiple passes.
_MAX_BYTES = 2048


def build_outlines(payloads: pa.BinaryArray) -> pa.StringArray:
    """Build outlines for short, plain, non-empty objects; return null for all other payloads."""
    result = pa.nulls(len(payloads), pa.string())
    length = pc.binary_length(payloads).fill_null(0)
    is_eligible = pc.and_(
        pc.greater(length, len("{}")), pc.less_equal(length, _MAX_BYTES)
    )
    matches = pc.match_substring_regex(payloads.filter(is_eligible), _PLAIN_OBJECT)
    is_plain = pc.replace_with_mask(is_eligible, is_eligible, matches)
    texts = payloads.filter(is_plain)
    if len(texts) == 0:
        return result
    for old, new in _SPACING_REPLACEMENTS:
        texts = pc.replace_substring(texts, old, new)

    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1)
    chars = np.frombuffer(data_buffer, np.uint8, offsets[-1]).copy()
    chars[_find_top_level_commas(chars) + 1] = ord("\n")
    chars[offsets[:-1]] = ord("\n")
    chars[offsets[1:] - 1] = ord(",")

    outlines = pa.StringArray.from_buffers(
        len(texts), offsets_buffer, pa.py_buffer(chars)
    )
    valid_outlines = pc.if_else(
        _has_distinct_key_fingerprints(chars, offsets), outlines, None
    )
    return pc.replace_with_mask(result, is_plain, valid_outlines)


def _find_top_level_commas(chars: np.ndarray) -> np.ndarray:
    commas = np.flatnonzero(chars == ord(","))
    open_brackets = np.flatnonzero((chars == ord("{")) | (chars == ord("[")))
    close_brackets = np.flatnonzero((chars == ord("}")) | (chars == ord("]")))
    return commas[
        open_brackets.searchsorted(commas) - close_brackets.searchsorted(commas) == 1
    ]


def _has_distinct_key_fingerprints(
    chars: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Check per message that key fingerprints (length plus three characters) are unique."""
    quotes = np.flatnonzero(chars == ord('"')).reshape(-1, 2)
    start, end = quotes[chars[quotes[:, 1] + 1] == ord(":")].T
    fingerprints = offsets.searchsorted(start) - 1
    for byte in (
        (end - start) & 0xFF,
        chars[start + 1],
        chars[(start + end) // 2],
        chars[end - 1],
    ):
        fingerprints = fingerprints << 8 | byte
    fingerprints.sort()
    is_distinct = np.ones(len(offsets) - 1, bool)
    is_distinct[fingerprints[1:][fingerprints[1:] == fingerprints[:-1]] >> 32] = False
    return is_distinct
