"""Reference implementation of table loads with schema evolution."""

import json
from collections import Counter, defaultdict

from tests.model.wire_format import parse_object


def infer_type(value):
    if type(value) is int:
        return "bigint" if -(2**63) <= value < 2**63 else "json"
    return {bool: "boolean", float: "double", str: "string"}.get(type(value), "json")


def expected_loaded_rows(runs):
    """Yield the record ID, run number, stored values and rescued values of each JSON object.

    Each run is a list of ``(record_id, payload)`` pairs.
    """
    schema = {}
    for run_no, records in enumerate(runs, 1):
        messages = {
            record_id: {
                key: message[key] for key in sorted(message) if message[key] is not None
            }
            for record_id, payload in records
            if (message := parse_object(payload)) is not None
        }
        type_counts = defaultdict(Counter)
        for key, value in (
            item for message in messages.values() for item in message.items()
        ):
            type_counts[key][infer_type(value)] += 1
        schema = {
            key: max(sorted(counts), key=counts.get)
            for key, counts in type_counts.items()
        } | schema
        for record_id, message in messages.items():
            stored, rescued = {}, {}
            for key, value in message.items():
                if (
                    schema[key] == "double"
                    and type(value) is int
                    and abs(value) <= 2**53
                ):
                    value = float(value)
                (stored if infer_type(value) == schema[key] else rescued)[key] = value
            yield record_id, run_no, json.dumps(stored), json.dumps(rescued)
