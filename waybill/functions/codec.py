"""Arrow UDFs for JSON semantics that Spark's built-in parsers do not support.

Parsing must preserve key order, full integer precision and the difference between ``1`` and
``1.0``. It must accept duplicate keys and ``NaN``, but reject trailing text. No built-in parser
meets all of these requirements, so each payload is parsed once here into an outline, and all
downstream processing uses Column expressions (see ``outline``).
"""

import json
import re
import sys
from collections import Counter
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from waybill.functions import deep_json, plain_objects

# Pickle the UDFs by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(deep_json)
cloudpickle.register_pickle_by_value(plain_objects)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PARSE_RESULT_TYPE = pa.struct(
    dict.fromkeys(("kind", "outline", "original", "reason"), pa.string())
)
_UNWRAP_RESULT_TYPE = pa.struct([pa.field("layers", pa.int32()), *_PARSE_RESULT_TYPE])
_SPLIT_RESULT_TYPE = pa.struct(
    {"layers": pa.int32(), "whole": pa.bool_(), "pieces": pa.list_(pa.string())}
)
_PATH_COUNTS_TYPE = pa.list_(
    pa.struct({"path": pa.string(), "json_type": pa.string(), "n": pa.int64()})
)

# Consumers of error envelopes match on the exact wording of ``error_details``.
_MISSING_REASON = "the JSON object must be str, bytes or bytearray, not NoneType"
_ARRAY_REASON = "list indices must be integers or slices, not str"
_SCALAR_REASON = "'{}' object has no attribute 'copy'"
_TRAILING_COMMA_REASONS = {
    "Illegal trailing comma before end of object": (
        "Expecting property name enclosed in double quotes"
    ),
    "Illegal trailing comma before end of array": "Expecting value",
}

_SINGLE_LINE_ENCODER = json.JSONEncoder(check_circular=False)
_LINE_PER_ITEM_ENCODER = json.JSONEncoder(
    separators=(",\n", ": "), check_circular=False
)
_OBJECT_START = re.compile(r'("\s*:\s*)?\{')
_BRACE_OR_STRING = re.compile(
    r"""[{}]|"(?:[^"\\]++|\\.)*+"?|'(?:[^'\\\n]++|\\.)*+'""", re.DOTALL
)
_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
    int: "integer",
    float: "float",
}


def _nondeterministic_udf(return_type: pa.DataType):
    """Return a decorator for Arrow UDFs that Catalyst evaluates once, not again in later filters."""
    return lambda func: arrow_udf(
        func, from_arrow_type(return_type)
    ).asNondeterministic()


def _to_python_strings(column: pa.Array) -> list[str | None]:
    """Decode the column to Python strings and lift the integer digit limit for ``json``."""
    sys.set_int_max_str_digits(0)
    raw = column.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return [None if data is None else data.decode("utf-8", "replace") for data in raw]


def _reason(error: json.JSONDecodeError) -> str:
    """Format a parse error, using the pre-Python 3.13 message and position for trailing commas."""
    if error.msg in _TRAILING_COMMA_REASONS:
        bracket_pos = len(error.doc) - len(error.doc[error.pos + 1 :].lstrip())
        error = json.JSONDecodeError(
            _TRAILING_COMMA_REASONS[error.msg], error.doc, bracket_pos
        )
    return str(error)


def _parse_payload(text: str | None) -> tuple:
    def reject(kind, reason, outline=None):
        return kind, outline, json.dumps(text), json.dumps(reason)

    if text is None:
        return reject("missing", _MISSING_REASON)
    try:
        value = deep_json.loads(text)
    except json.JSONDecodeError as error:
        return reject("malformed", _reason(error))
    if isinstance(value, dict):
        return "object", _build_object_outline(value), None, None
    if isinstance(value, list):
        return reject(
            "array", _ARRAY_REASON, "".join(f"\n{_serialize(item)}," for item in value)
        )
    return reject(
        "scalar", _SCALAR_REASON.format(type(value).__name__), _serialize(value)
    )


def _serialize(value: object) -> str:
    return deep_json.dumps(value, _SINGLE_LINE_ENCODER)


def _build_object_outline(value: dict) -> str:
    if value and {dict, list}.isdisjoint(map(type, value.values())):
        return f"\n{_LINE_PER_ITEM_ENCODER.encode(value)[1:-1]},"
    # Serialize members individually, since the line-per-item encoder would also split nested items.
    return "".join(
        [f"\n{_serialize(key)}: {_serialize(item)}," for key, item in value.items()]
    )


@_nondeterministic_udf(_PARSE_RESULT_TYPE)
def read(payloads: pa.Array) -> pa.Array:
    """Parse each payload into its ``kind`` and, for valid JSON, its ``outline``.

    Non-object payloads also get the JSON-encoded ``original`` and ``reason`` fields for their
    error envelope.
    """
    plain_outlines = plain_objects.build_outlines(payloads.cast(pa.binary()))
    needs_fallback = plain_outlines.is_null()
    parsed = pa.array(
        [
            _parse_payload(text)
            for text in _to_python_strings(payloads.filter(needs_fallback))
        ],
        _PARSE_RESULT_TYPE,
    )
    nulls = pa.nulls(len(plain_outlines), pa.string())
    defaults = pa.repeat("object", len(plain_outlines)), plain_outlines, nulls, nulls
    columns = [
        pc.replace_with_mask(default, needs_fallback, fallback)
        for default, fallback in zip(defaults, parsed.flatten())
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_PARSE_RESULT_TYPE))


@_nondeterministic_udf(_UNWRAP_RESULT_TYPE)
def peel(payloads: pa.Array) -> pa.Array:
    """Unwrap and count all layers of string encoding, then parse as in ``read``."""
    unwrapped = map(_unwrap_payload, _to_python_strings(payloads))
    return pa.array(
        [(layers, *parsed) for _, layers, parsed in unwrapped], _UNWRAP_RESULT_TYPE
    )


def _unwrap_payload(text: str | None) -> tuple[str | None, int, tuple]:
    layers, parsed = 0, _parse_payload(text)
    while parsed[0] == "scalar" and parsed[1].startswith('"'):
        text = json.loads(text)
        layers, parsed = layers + 1, _parse_payload(text)
    return text, layers, parsed


@_nondeterministic_udf(_SPLIT_RESULT_TYPE)
def split_objects(payloads: pa.Array) -> pa.Array:
    """Unwrap all ``layers`` of string encoding and extract top-level objects, even malformed ones.

    ``whole`` is true when ``pieces`` has a single element equal to the entire unwrapped text.
    """

    def split_payload(payload):
        text, layers, _ = _unwrap_payload(payload or "")
        pieces = list(_extract_top_level_objects(text))
        # Unwrapping can leave a lone surrogate, which must be escaped to encode as UTF-8.
        return (
            layers,
            pieces == [text],
            [p.encode("utf-8", "backslashreplace") for p in pieces],
        )

    return pa.array(
        list(map(split_payload, _to_python_strings(payloads))), _SPLIT_RESULT_TYPE
    )


def _extract_top_level_objects(text: str) -> Iterator[str]:
    """Yield top-level objects, skipping any that are the value of a key.

    An unclosed object ends before the next line that starts with an opening brace.
    """
    end = 0
    while start_match := _OBJECT_START.search(text, end):
        start, depth = start_match.end() - 1, 0
        for token in _BRACE_OR_STRING.finditer(text, start):
            depth = depth + (token[0] == "{") - (token[0] == "}")
            end = token.end()
            if not depth:
                break
        piece, *remaining = (
            re.split(r"\r?\n(?=\{)", text[start:]) if depth else [text[start:end]]
        )
        if not start_match[1]:
            yield piece
        if depth:
            for chunk in remaining:
                yield from _extract_top_level_objects(chunk)
            return


@_nondeterministic_udf(pa.string())
def canonical(texts: pa.Array) -> pa.Array:
    """Normalize valid JSON text to its canonical form."""
    return pa.array(
        [_serialize(deep_json.loads(text)) for text in _to_python_strings(texts)],
        pa.string(),
    )


@_nondeterministic_udf(pa.bool_())
def equal(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compare two JSON texts by value, ignoring key order and formatting."""

    def parse_number(literal):
        # Wrap in a tuple so that ``true`` differs from 1. Keep NaN as text so it equals itself.
        return (literal if literal == "NaN" else Decimal(literal),)

    def parse_json(text):
        return deep_json.loads(
            text,
            parse_int=parse_number,
            parse_float=parse_number,
            parse_constant=parse_number,
        )

    pairs = zip(_to_python_strings(left), _to_python_strings(right))
    results = [
        deep_json.equal(parse_json(a), parse_json(b)) if a and b else None
        for a, b in pairs
    ]
    return pa.array(results, pa.bool_())


@_nondeterministic_udf(_PATH_COUNTS_TYPE)
def inner_paths(values: pa.Array) -> pa.Array:
    """Count the values nested in each JSON value by path and type; ``*`` is any array index."""

    def escape_key(key):
        return (
            key.encode("utf-8", "replace")
            .decode()
            .replace("~", "~0")
            .replace("/", "~1")
        )

    def count_paths(root):
        counts, stack = Counter(), [("", root)]
        while stack:
            path, value = stack.pop()
            if path:
                counts[path, _TYPE_NAMES[type(value)]] += 1
            if isinstance(value, dict):
                stack += [
                    (f"{path}/{escape_key(key)}", item) for key, item in value.items()
                ]
            elif isinstance(value, list):
                stack += [(f"{path}/*", item) for item in value]
        return [(*path_and_type, n) for path_and_type, n in counts.items()]

    path_counts = [
        count_paths(deep_json.loads(text)) if text else []
        for text in _to_python_strings(values)
    ]
    return pa.array(path_counts, _PATH_COUNTS_TYPE)
