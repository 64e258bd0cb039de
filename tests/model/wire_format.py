"""Pure-Python reference implementation of the message format."""

import json
import math
import sys
from datetime import UTC, datetime, timedelta
from decimal import Decimal

sys.set_int_max_str_digits(0)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
METADATA_KEYS = (
    "processed_at processing_timestamp message_id source_topic destination_topic "
    "enrichment_version enrichment_type original_message_size enriched_message_size processing_node"
).split()
OVERWRITTEN_KEYS = [key for key in METADATA_KEYS if key != "message_id"]


def kind(payload):
    if payload is None:
        return "missing"
    try:
        return {dict: "object", list: "array"}.get(type(json.loads(payload)), "scalar")
    except ValueError:
        return "malformed"


def parse_object(payload):
    return json.loads(payload) if kind(payload) == "object" else None


def field(payload, key, expected_type=str):
    """Return a top-level value as ``expected_type`` (str, int or float), or None on a mismatch."""
    value = (parse_object(payload) or {}).get(key)
    if expected_type is float and type(value) in (int, float):
        return float(value) if abs(value) <= sys.float_info.max else None
    if expected_type is int and type(value) is int:
        return value if -(2**63) <= value < 2**63 else None
    return value if expected_type is str and type(value) is str else None


def event_time(payload):
    seconds = field(payload, "timestamp", float)
    in_range = seconds is not None and 0 <= seconds < 4102444800
    return EPOCH + timedelta(seconds=math.floor(seconds)) if in_range else None


def to_epoch_millis(timestamp):
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def format_iso_timestamp(timestamp, time_zone=UTC):
    return timestamp.astimezone(time_zone).replace(tzinfo=None).isoformat()


def enriched(message, clock, source="topic-a", sink="topic-b", node="taskmanager-1"):
    message_id = message.get("message_id", f"msg_{to_epoch_millis(clock)}")

    def add_metadata(*values):
        return message | dict(
            zip(
                METADATA_KEYS,
                (
                    format_iso_timestamp(clock),
                    to_epoch_millis(clock),
                    message_id,
                    *values,
                ),
            )
        )

    common_values = ("1.0", "basic_metadata", len(json.dumps(message)))
    return add_metadata(
        source,
        sink,
        *common_values,
        len(json.dumps(add_metadata("topic-a", "topic-b", *common_values))),
        node,
    )


def enriched_text(
    payload,
    clock,
    source="topic-a",
    sink="topic-b",
    node="taskmanager-1",
    **extra_fields,
):
    message = parse_object(payload)
    if message is None:
        return None
    return json.dumps(enriched(message, clock, source, sink, node) | extra_fields)


def outcome(payload, *args, **kwargs):
    """Return ``(enriched JSON, None)``, or ``(None, payload)`` if the payload is rejected."""
    text = enriched_text(payload, *args, **kwargs)
    return text, payload if text is None else None


def equal(left, right):
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            equal(left[key], right[key]) for key in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(equal, left, right))
    if type(left) in (int, float) and type(right) in (int, float):
        return repr(left) == repr(right) or Decimal(repr(left)) == Decimal(repr(right))
    return type(left) is type(right) and left == right


def type_name(value, integer="number", fraction="number"):
    names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    return (names | {int: integer, float: fraction})[type(value)]
