"""Convert between typed columns and JSON text, inside the JVM."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat_ws,
    from_json,
    get,
    lit,
    map_entries,
    octet_length,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    translate,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StructType,
)

# Matches text that needs no escaping. Searching for characters that do is ten times slower.
_PLAIN_TEXT_PATTERN = r"\A[\]-~#-\[ !]*+\z"

_UNLIMITED = str(2**31 - 1)
_READ_OPTIONS = {
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
    "maxNestingDepth": _UNLIMITED,
}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Restore two case-swapped short escapes and escape DEL, masking escaped backslashes with tabs.
_ESCAPE_FIXES = (
    (r"\\", "\t"),
    (r"\B", r"\b"),
    (r"\F", r"\f"),
    ("\x7f", r"\u007f"),
    ("\t", r"\\"),
)


def replace(text: Column, old: str, new: str) -> Column:
    """Replace every literal occurrence of ``old`` in ``text`` with ``new``."""
    return F.replace(text, lit(old), lit(new))


def concat(*parts: str | Column) -> Column:
    """Concatenate columns and literal strings, merging adjacent literals."""
    merged: list[str | Column] = []
    for part in parts:
        if isinstance(part, str) and merged and isinstance(merged[-1], str):
            merged[-1] += part
        else:
            merged.append(part)
    return F.concat(*(lit(part) if isinstance(part, str) else part for part in merged))


def inner(text: Column) -> Column:
    """Strip the first and last characters, which must be ASCII. Slicing bytes avoids a scan."""
    return substring(text.cast("binary"), 2, octet_length(text) - 2).cast("string")


def decode(text: Column, schema: str) -> Column:
    """Parse well-formed JSON text as ``schema``, without length or nesting limits."""
    return from_json(text, schema, _READ_OPTIONS)


def quote(text: Column) -> Column:
    """Encode a string as canonical JSON: ASCII only, with lower-case hex escapes."""

    def swap_hex_case(value: Column) -> Column:
        return translate(value, "ABCDEFabcdef", "abcdefABCDEF")

    def escape(value: Column) -> Column:
        # Spark writes upper-case hex. Swapping case before and after affects only its escapes.
        encoded = _to_json(
            swap_hex_case(value), writeNonAsciiCharacterAsCodePoint="true"
        )
        encoded = swap_hex_case(encoded)
        for old, new in _ESCAPE_FIXES:
            encoded = replace(encoded, old, new)
        return encoded

    # A higher-order function keeps this rare branch out of codegen. A few inlined copies would
    # make the stage's generated method too large for the JVM to compile, slowing down every row.
    escaped = transform(array(text), escape)[0]
    return (
        when(text.isNull(), "null")
        .when(text.rlike(_PLAIN_TEXT_PATTERN), concat('"', text, '"'))
        .otherwise(escaped)
    )


def unquote(text: Column) -> Column:
    """Decode a JSON string, returning null for any other JSON type."""
    return (
        when(~text.startswith('"'), None)
        .when(
            text.contains("\\"), get(decode(concat("[", text, "]"), "array<string>"), 0)
        )
        .otherwise(inner(text))
    )


def type_name(
    text: Column, *, integer: str | Column = "number", fraction: str = "number"
) -> Column:
    """Return the JSON type of canonical text, labelling numbers as ``integer`` or ``fraction``."""
    first_char = text.substr(1, 1)
    return (
        when(first_char == '"', "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == "n", "null")
        .when(first_char.isin("t", "f"), "boolean")
        .when(text.rlike(r"\A-?\d++\z"), integer)
        .otherwise(fraction)
    )


def encode(value: Column, data_type: DataType) -> Column:
    """Serialize a typed value to valid, though not necessarily canonical, JSON.

    Unlike ``to_json`` it writes ``NaN`` and the infinities as numbers, not as strings.
    """
    if isinstance(data_type, (NumericType, BooleanType)):
        text = value.cast("string")
    elif not _contains_floats(data_type):
        return _to_json(value)
    elif isinstance(data_type, ArrayType):
        items = transform(value, lambda item: encode(item, data_type.elementType))
        text = concat("[", array_join(items, ","), "]")
    elif isinstance(data_type, MapType):
        members = transform(
            map_entries(value),
            lambda entry: concat(
                _to_json(entry.key.cast("string")),
                ":",
                encode(entry.value, data_type.valueType),
            ),
        )
        text = concat("{", array_join(members, ","), "}")
    else:
        members = [
            concat(
                json.dumps(field.name), ":", encode(value[field.name], field.dataType)
            )
            for field in data_type
        ]
        text = when(value.isNotNull(), concat("{", concat_ws(",", *members), "}"))
    return coalesce(text, lit("null"))


def _contains_floats(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _contains_floats(data_type.elementType)
    if isinstance(data_type, MapType):
        return _contains_floats(data_type.valueType)
    if isinstance(data_type, StructType):
        return any(_contains_floats(field.dataType) for field in data_type)
    return isinstance(data_type, (FloatType, DoubleType))


def _to_json(value: Column, **options: str) -> Column:
    """Apply ``to_json`` to any type by wrapping it in an array and stripping the brackets."""
    array_json = to_json(array(value), _WRITE_OPTIONS | options)
    # The JSON has no raw tabs, so a tab sentinel marks the last bracket without a second evaluation.
    return substring_index(concat(substr(array_json, lit(2)), "\t"), "]\t", 1)
