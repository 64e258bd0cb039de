"""Parse, serialize and compare arbitrarily nested JSON.

The standard library hits the recursion limit at a thousand or more nesting levels. Only then does
this module fall back to an explicit stack; keys and scalars are still handled by the library.
"""

import json
import re
from collections.abc import Iterator

_WHITESPACE = re.compile(r"[ \t\n\r]*")
_CLOSING_BRACKETS = {dict: "}", list: "]"}


def loads(text: str, **options) -> object:
    """Parse with ``json.loads``, falling back to iterative parsing for deeply nested input."""
    try:
        return json.loads(text, **options)
    except RecursionError:
        return loads_iterative(text, json.JSONDecoder(**options))


def dumps(value: object, encoder: json.JSONEncoder) -> str:
    """Serialize a value of any depth. ``encoder`` must use the default separators."""
    try:
        return encoder.encode(value)
    except RecursionError:
        return dumps_iterative(value, encoder)


def equal(left: object, right: object) -> bool:
    """Check deep equality without recursion, requiring types to match exactly."""
    stack = [(left, right)]
    while stack:
        left, right = stack.pop()
        if type(left) is not type(right):
            return False
        if isinstance(left, dict) and left.keys() == right.keys():
            stack += [(item, right[key]) for key, item in left.items()]
        elif isinstance(left, list) and len(left) == len(right):
            stack += zip(left, right)
        elif type(left) in _CLOSING_BRACKETS or left != right:
            return False
    return True


def loads_iterative(text: str, decoder: json.JSONDecoder) -> object:
    """Parse JSON without recursion."""

    def skip_whitespace(pos: int) -> int:
        return _WHITESPACE.match(text, pos).end()

    def expect(token: str, pos: int, description: str) -> int:
        if not text.startswith(token, pos):
            raise json.JSONDecodeError(f"Expecting {description}", text, pos)
        return skip_whitespace(pos + 1)

    stack, pos = [[]], skip_whitespace(0)
    while True:
        if isinstance(stack[-1], dict):
            expect('"', pos, "property name enclosed in double quotes")
            key, pos = decoder.raw_decode(text, pos)
            pos = expect(":", skip_whitespace(pos), "':' delimiter")
        else:
            key = len(stack[-1])
            stack[-1].append(None)
        container_type = {"{": dict, "[": list}.get(text[pos : pos + 1])
        value, pos = (
            (container_type(), pos + 1)
            if container_type
            else decoder.raw_decode(text, pos)
        )
        stack[-1][key], pos = value, skip_whitespace(pos)
        if container_type:
            stack.append(value)
            if not text.startswith(_CLOSING_BRACKETS[container_type], pos):
                continue
        while len(stack) > 1 and text.startswith(
            _CLOSING_BRACKETS[type(stack[-1])], pos
        ):
            stack.pop()
            pos = skip_whitespace(pos + 1)
        if len(stack) > 1:
            pos = expect(",", pos, "',' delimiter")
        elif pos < len(text):
            raise json.JSONDecodeError("Extra data", text, pos)
        else:
            return stack[0][0]


def dumps_iterative(value: object, encoder: json.JSONEncoder) -> str:
    """Serialize to JSON without recursion."""
    chunks, stack = [], [(iter([("", value)]), "")]
    while stack:
        members, closing_bracket = stack[-1]
        prefix, item = next(members, (None, None))
        if prefix is None:
            chunks.append(closing_bracket)
            stack.pop()
        elif type(item) in _CLOSING_BRACKETS:
            chunks.append(prefix + ("{" if isinstance(item, dict) else "["))
            stack.append((_members(item, encoder), _CLOSING_BRACKETS[type(item)]))
        else:
            chunks.append(prefix + encoder.encode(item))
    return "".join(chunks)


def _members(container: dict | list, encoder: json.JSONEncoder) -> Iterator[tuple]:
    """Return ``(prefix, item)`` pairs, where the prefix holds the separator and key, if any."""
    if isinstance(container, list):
        entries = (("", item) for item in container)
    else:
        entries = (
            (f"{encoder.encode(key)}: ", item) for key, item in container.items()
        )
    return (
        (", " * bool(index) + prefix, item)
        for index, (prefix, item) in enumerate(entries)
    )
