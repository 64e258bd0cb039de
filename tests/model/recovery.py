"""Reference implementations of the recovery jobs."""

import json

from tests.model.audits import envelopes, traces
from tests.model.publishing import REPLAY_TIME
from tests.model.tables import group_by
from tests.model.wire_format import enriched_text, field, kind


def redeliver_lost_messages(tables):
    sent, delivered = traces(tables)
    for trace_id in sent.keys() - delivered.keys():
        yield trace_id, sent[trace_id][0].send_id, enriched_text(
            sent[trace_id][0].payload, REPLAY_TIME
        )


def dedup_sink_messages(tables):
    groups = group_by(
        tables.sink_messages, lambda r: (r.topic, field(r.payload, "trace_id"))
    )
    for (topic, trace_id), records in groups.items():
        for duplicates in [[r] for r in records] if trace_id is None else [records]:
            earliest = min(duplicates, key=lambda r: (r.written_at, r.sink_id))
            yield earliest.sink_id, topic, trace_id, earliest.payload, len(duplicates)


def split_items(text):
    text = text.removeprefix("\ufeff")
    if kind(text) == "array":
        return map(json.dumps, json.loads(text))
    return text.split("\n") if kind(text) == "malformed" else [text]


def replay_error_envelopes(tables):
    for r in envelopes(tables.sink_messages):
        for item_no, item in enumerate(
            split_items(field(r.payload, "original_message") or ""), 1
        ):
            if message := enriched_text(item, r.written_at, r.topic, "recovered"):
                yield r.sink_id, item_no, message


def unwrap_encoded_payloads(tables):
    for r in tables.source_messages:
        text, depth = r.payload, 0
        while kind(text) == "scalar" and isinstance(json.loads(text), str):
            text, depth = json.loads(text), depth + 1
        if depth:
            yield r.record_id, depth, kind(text), enriched_text(
                text, r.received_at, r.topic
            )
