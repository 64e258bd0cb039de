"""Reference implementations of the jobs that convert between typed tables and messages."""

import json
from datetime import UTC, datetime

from tests.model.wire_format import METADATA_KEYS, enriched, field, kind

REPLAY_TIME = datetime(2025, 3, 17, tzinfo=UTC)

_ACTION_TYPES = {
    "user_id": str,
    "action": str,
    "timestamp": float,
    "amount": float,
    "session_duration": int,
}
_SIZE_KEYS = ("original_message_size", "enriched_message_size")


def _drop_nulls(**values):
    return {key: value for key, value in values.items() if value is not None}


def _build_core_message(row):
    values = (
        row.user_id,
        row.action_name,
        row.event_epoch,
        row.amount,
        row.session_duration,
    )
    return _drop_nulls(**dict(zip(_ACTION_TYPES, values)))


def _build_full_message(row):
    extra_fields = _drop_nulls(
        message_id=row.message_id, device=row.device, tags=row.tag_list, note=row.note
    )
    return _build_core_message(row) | extra_fields


def publish_actions(tables):
    return [
        (row.action_id, json.dumps(_build_full_message(row)))
        for row in tables.user_actions
    ]


def enrich_typed_rows(tables):
    for row in tables.user_actions:
        result = enriched(_build_full_message(row), row.created_at)
        yield row.action_id, row.user_id, row.action_name, *(
            result[key] for key in METADATA_KEYS
        )


def publish_enrich_consume(tables):
    for row in tables.user_actions:
        result = enriched(
            {"action_id": row.action_id} | _build_core_message(row), row.created_at
        )
        values = (
            field(json.dumps(result), *field_spec)
            for field_spec in _ACTION_TYPES.items()
        )
        metadata = (
            result[key] for key in ("message_id", "processing_timestamp", *_SIZE_KEYS)
        )
        yield row.action_id, *values, *metadata


def enrich_long_documents(tables):
    for doc in tables.documents:
        message = _drop_nulls(
            doc_id=doc.doc_id, text=doc.text, lang=doc.lang, source=doc.source
        )
        result = enriched(message, REPLAY_TIME, "documents", "documents-enriched")
        yield doc.doc_id, *(result[key] for key in _SIZE_KEYS), len(
            json.dumps(result)
        ), doc.text


def read_sink_messages(tables):
    schema = _ACTION_TYPES | dict.fromkeys(["trace_id", *METADATA_KEYS], str)
    schema |= dict.fromkeys(["processing_timestamp", *_SIZE_KEYS], int)
    schema |= {"original_message": str, "error_details": str}
    message_types = {"basic_metadata": "enriched", "error_handling": "envelope"}
    for r in tables.sink_messages:
        message_type = message_types.get(field(r.payload, "enrichment_type"), "other")
        values = (field(r.payload, *field_spec) for field_spec in schema.items())
        yield r.sink_id, r.topic, (
            message_type if kind(r.payload) == "object" else "unreadable"
        ), *values
