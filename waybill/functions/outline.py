r"""Read and edit messages of any schema with built-in string functions.

An *outline* is a message's canonical JSON text with the outer braces removed and each top-level
member on its own line::

    {"user_id": "7", "device": {"os": "x"}}     the canonical text
    \n"user_id": "7",\n"device": {"os": "x"},   its outline, of the same length

Canonical text is printable ASCII, so a newline always starts a member. Keys can be found by
substring search without false matches on nested keys or string content, and members are added by
concatenation. An array's outline has one line per element; a scalar's is just its text.

Functions that take an outline generally default to the column that ``operators.parse`` adds.
"""

import json
import re
from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    col,
    floor,
    greatest,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    split_part,
    substring_index,
    when,
)

from waybill.functions import json_text

OUTLINE_COLUMN = "_outline"

# Valid event times range from 1970 (inclusive) to 2100 (exclusive).
EVENT_SECONDS_END = 4_102_444_800

_KEY_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def _to_column(outline: Column | str) -> Column:
    return col(outline) if isinstance(outline, str) else outline


def _key_prefix(key: str) -> str:
    return f"\n{json.dumps(key)}: "


def _key_prefix_pattern(keys: Iterable[str]) -> str:
    names = [re.escape(json.dumps(key)[1:-1]) for key in keys]
    return rf'\n"{names[0]}": ' if len(names) == 1 else rf'\n"(?:{"|".join(names)})": '


def of(members: Mapping[str, str | Column], separator: str = "\n") -> Column:
    """Build an outline from a mapping of keys to canonical JSON values.

    With a space as ``separator``, the result is already flattened (see ``flat``).
    """
    lines = (
        (separator, json.dumps(key), ": ", value, ",") for key, value in members.items()
    )
    return json_text.concat(*chain.from_iterable(lines))


def serialized_length(members: Mapping[str, str | Column]) -> Column:
    """Compute the length of ``of(members)`` without building the string."""
    fixed_length = sum(len(_key_prefix(key)) + len(",") for key in members)
    fixed_length += sum(
        len(value) for value in members.values() if isinstance(value, str)
    )
    column_lengths = (
        octet_length(value) for value in members.values() if isinstance(value, Column)
    )
    return sum(column_lengths, lit(fixed_length))


def flat(outline: Column | str = OUTLINE_COLUMN) -> Column:
    """Replace newlines with spaces. The result supports concatenation, but not key lookups."""
    return array_join(split(outline, "\n"), " ")


def wrap_in_brackets(flattened: Column, brackets: str = "{}") -> Column:
    """Convert a ``flat`` outline to canonical JSON."""
    return json_text.concat(brackets[0], json_text.inner(flattened), brackets[1])


def text(outline: Column | str = OUTLINE_COLUMN, brackets: str = "{}") -> Column:
    """Convert an object's outline to canonical JSON. Pass ``brackets="[]"`` for an array."""
    return json_text.concat(
        brackets[0], flat(json_text.inner(_to_column(outline))), brackets[1]
    )


def size(outline: Column | str = OUTLINE_COLUMN) -> Column:
    """Return the length of an object's canonical JSON."""
    return greatest(octet_length(outline), lit(len("{}"))).cast("long")


def has(key: str, outline: Column | str = OUTLINE_COLUMN) -> Column:
    """Check whether the object has the top-level ``key``, even with a null value."""
    return _to_column(outline).contains(_key_prefix(key))


def has_any_key(keys: Iterable[str], outline: Column | str = OUTLINE_COLUMN) -> Column:
    """Check whether the object has at least one of the top-level ``keys``."""
    return reduce(or_, (has(key, outline) for key in keys))


def has_string(key: str, outline: Column | str = OUTLINE_COLUMN) -> Column:
    """Check whether the top-level ``key`` holds a string."""
    return _to_column(outline).contains(_key_prefix(key) + '"')


def has_value(
    key: str, value: object, outline: Column | str = OUTLINE_COLUMN
) -> Column:
    """Check whether the top-level ``key`` holds exactly the Python ``value``."""
    return _to_column(outline).contains(f"{_key_prefix(key)}{json.dumps(value)},")


def _extract_value_or_empty(key: str, outline: Column | str) -> Column:
    return regexp_extract(outline, f"{_key_prefix_pattern([key])}(.*),", 1)


def get_member(key: str, outline: Column | str = OUTLINE_COLUMN) -> Column:
    """Return the value of a top-level key as canonical JSON, or null if the key is absent."""
    return when(has(key, outline), _extract_value_or_empty(key, outline))


def get_member_by_column(
    quoted_key: Column, outline: Column | str = OUTLINE_COLUMN
) -> Column:
    """Look up a value like ``get_member``, using a per-row key given as canonical JSON."""
    rest = split_part(
        _to_column(outline), json_text.concat("\n", quoted_key, ": "), lit(2)
    )
    return nullif(btrim(substring_index(rest, "\n", 1), lit(",")), lit(""))


def string(key: str, outline: Column | str = OUTLINE_COLUMN) -> Column:
    """Return the value of a top-level key if it is a string, else null."""
    return json_text.unquote(_extract_value_or_empty(key, outline))


def integer(key: str, outline: Column | str = OUTLINE_COLUMN) -> Column:
    """Return the value of a top-level key if it is an integer that fits in a long, else null."""
    return get_member(key, outline).try_cast("long")


def number(key: str, outline: Column | str = OUTLINE_COLUMN) -> Column:
    """Return the value of a top-level key as a double if it is a finite number, else null."""
    value = get_member(key, outline).try_cast("double")
    return when(F.abs(value) < float("inf"), value)


def event_seconds(outline: Column | str = OUTLINE_COLUMN) -> Column:
    """Return event time in whole epoch seconds; null if ``timestamp`` is invalid or out of range."""
    seconds = get_member("timestamp", outline).try_cast("double")
    return when((seconds >= 0) & (seconds < EVENT_SECONDS_END), floor(seconds))


def lines(
    outline: Column | str = OUTLINE_COLUMN, keys: Iterable[str] | None = None
) -> Column:
    """Extract array elements or ``"key": value`` members, optionally filtered to ``keys``."""
    key_filter = "" if keys is None else f"(?={_key_prefix_pattern(keys)})"
    return regexp_extract_all(outline, lit(rf"{key_filter}\n(.*),"), 1)


def line_key(line: Column | str) -> Column:
    """Extract the canonical, quoted key from a member returned by ``lines``."""
    return regexp_extract(line, rf"\A{_KEY_PATTERN}", 0)


def line_value(line: Column | str) -> Column:
    """Extract the canonical value from a member returned by ``lines``."""
    return regexp_extract(line, rf"\A{_KEY_PATTERN}: (.*)", 1)


def quoted_keys(outline: Column | str = OUTLINE_COLUMN) -> Column:
    """Return an object's top-level keys as canonical JSON, in order."""
    return regexp_extract_all(outline, lit(rf"\n({_KEY_PATTERN}):"), 1)


def key_count(outline: Column | str = OUTLINE_COLUMN) -> Column:
    """Count an object's distinct top-level keys."""
    return F.size(split(outline, "\n")) - 1


def drop_keys(keys: Iterable[str], outline: Column | str = OUTLINE_COLUMN) -> Column:
    """Remove the given top-level keys from the outline."""
    return regexp_replace(outline, f"{_key_prefix_pattern(keys)}.*", "")


def deduplicate_keys(keys: Iterable[str], outline: Column) -> Column:
    """Deduplicate ``keys`` after concatenation, keeping the first position and last value."""
    next_value_pattern = r"(?=(?:(?!\1)\n[^\n]*)*+\1([^\n]*))"
    updated = regexp_replace(
        outline, rf"({_key_prefix_pattern(keys)})(?>[^\n]*){next_value_pattern}", "$1$2"
    )
    return array_join(array_distinct(split(updated, "\n")), "\n")
