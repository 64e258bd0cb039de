"""Reference implementations of the record-level batch jobs."""

import json
from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

from tests.model.tables import group_by
from tests.model.wire_format import (
    EPOCH,
    METADATA_KEYS,
    OVERWRITTEN_KEYS,
    parse_object,
    enriched,
    event_time,
    field,
    format_iso_timestamp,
    kind,
    to_epoch_millis,
    outcome,
)


def parse_object_records(tables):
    """Return ``(record, parsed payload)`` pairs for source records containing a JSON object."""
    return [
        (r, m)
        for r in tables.source_messages
        if (m := parse_object(r.payload)) is not None
    ]


def profile_order(profile):
    return profile.valid_from or datetime.min.replace(tzinfo=UTC), profile.version_id


def walk(value, path=()):
    """Yield ``(path, item)`` for every nested value; None in a path denotes an array element."""
    if isinstance(value, (dict, list)):
        for key, item in (
            value.items() if isinstance(value, dict) else ((None, x) for x in value)
        ):
            yield (*path, key), item
            yield from walk(item, (*path, key))


def decode_values(tables):
    for r in tables.wire_records:
        if r.value_bytes is None:
            yield r.wire_id, None, None, None
        else:
            text = r.value_bytes.decode("utf-8", "replace")
            yield r.wire_id, text, text.encode() == r.value_bytes, len(r.value_bytes)


def classify_messages(tables):
    for r in tables.source_messages:
        message = parse_object(r.payload)
        yield r.record_id, kind(r.payload), None if message is None else len(message)


def canonical_json(tables):
    for r in tables.source_messages:
        if kind(r.payload) not in ("missing", "malformed"):
            text = json.dumps(json.loads(r.payload))
            yield r.record_id, text, len(text)


def enrich_messages(tables):
    for r, message in parse_object_records(tables):
        result = enriched(message, r.received_at, r.topic, "enriched")
        result["message_id"] = json.dumps(result["message_id"])
        yield r.record_id, *(result[key] for key in METADATA_KEYS)


def local_time_stamps(tables):
    for r in tables.source_messages:
        yield r.record_id, format_iso_timestamp(
            r.received_at, ZoneInfo("America/New_York")
        ), to_epoch_millis(r.received_at)


def unique_message_ids(tables):
    for r, message in parse_object_records(tables):
        generated_id = f"msg_{to_epoch_millis(r.received_at)}_{r.topic}_{r.partition_no}_{r.offset_no}"
        has_id = "message_id" in message
        yield r.record_id, json.dumps(
            message["message_id"] if has_id else generated_id
        ), not has_id


def metadata_overwrites(tables):
    for r, message in parse_object_records(tables):
        for key in message.keys() & OVERWRITTEN_KEYS:
            old = json.dumps(message[key])
            new = json.dumps(enriched(message, r.received_at, r.topic)[key])
            yield r.record_id, key, old, new, old != new


def filter_false_drops(tables):
    for r, message in parse_object_records(tables):
        result = enriched(message, r.received_at, r.topic)
        if any(path[-1] == "error" for path, _ in walk(result)):
            yield r.record_id, r.topic, "key"
        elif any(value == "error" for _, value in walk(result)):
            yield r.record_id, r.topic, "value"
        elif '"error"' in json.dumps(result):
            yield r.record_id, r.topic, "suffix"


def validate_action_messages(tables):
    for r in tables.source_messages:
        user_id = field(r.payload, "user_id")
        action = field(r.payload, "action")
        amount = field(r.payload, "amount", float)
        duration = field(r.payload, "session_duration", int)
        violations = {
            "user_id": not user_id,
            "action": not action,
            "timestamp": not event_time(r.payload),
            "amount": action == "purchase" and amount is None,
            "session_duration": action == "logout" and duration is None,
        }
        is_object = kind(r.payload) == "object"
        errors = (
            ",".join(filter(violations.get, violations)) if is_object else "not_object"
        )
        yield r.record_id, user_id, action, event_time(
            r.payload
        ), amount, duration, not errors, errors


def enrich_json_column(tables):
    for e in tables.events:
        processed_at = e.ts.replace(tzinfo=UTC) if e.ts else EPOCH
        outputs = outcome(e.props, processed_at, "events", "events-enriched")
        enrichment_type = "basic_metadata" if outputs[0] else "error_handling"
        yield e.event_id, e.user_id, e.event_type, e.value, enrichment_type, *outputs


def enrich_with_profile_asof(tables):
    profiles_by_user = group_by(tables.user_profiles, lambda p: p.user_id)
    for r, _ in parse_object_records(tables):
        user_id, event_ts = field(r.payload, "user_id"), event_time(r.payload)
        candidates = [
            p
            for p in profiles_by_user.get(user_id, [])
            if event_ts and profile_order(p)[0] <= event_ts
        ]
        p = max(candidates, key=profile_order, default=None)
        yield r.record_id, user_id, event_ts, p and p.version_id, p and p.tier, p and p.home_zone


def backfill_enriched_table(tables):
    for r in tables.source_messages:
        day = r.received_at.date()
        node = "taskmanager-2" if day == date(2025, 3, 9) else "taskmanager-1"
        outputs = outcome(r.payload, r.received_at, r.topic, node=node)
        yield r.record_id, day, outputs[0] and node, *outputs


def enrich_in_partition_order(tables):
    partitions = group_by(tables.source_messages, lambda r: (r.topic, r.partition_no))
    for key, records in partitions.items():
        for position, r in enumerate(sorted(records, key=lambda r: r.offset_no)):
            yield r.record_id, *key, position, *outcome(
                r.payload, r.received_at, r.topic
            )


def enrich_fail_on_scalar(tables):
    for topic, records in group_by(tables.source_messages, lambda r: r.topic).items():
        scalar_ids = [r.record_id for r in records if kind(r.payload) == "scalar"]
        object_count = sum(kind(r.payload) == "object" for r in records)
        if scalar_ids:
            yield topic, "failed", min(scalar_ids), 0, 0
        else:
            yield topic, "finished", None, object_count, len(records) - object_count
