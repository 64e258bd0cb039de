"""Reference implementations of the audit jobs."""

import json
import re
from collections import Counter
from datetime import UTC, datetime, timedelta

from tests.model.tables import group_by, filter_by_topic
from tests.model.wire_format import (
    METADATA_KEYS,
    OVERWRITTEN_KEYS,
    parse_object,
    enriched,
    equal,
    field,
    kind,
    to_epoch_millis,
)

_SIZE_KEYS = ("original_message_size", "enriched_message_size")


def traces(tables):
    """Yield sent records (in send order), then delivered records, each grouped by trace ID."""
    sent = sorted(
        filter_by_topic(tables.sent_messages, "topic-a"), key=lambda r: r.send_id
    )
    for records in sent, filter_by_topic(tables.sink_messages, "topic-b"):
        by_trace = group_by(records, lambda r: field(r.payload, "trace_id"))
        by_trace.pop(None, None)
        yield by_trace


def envelopes(records):
    return [
        r for r in records if field(r.payload, "enrichment_type") == "error_handling"
    ]


def _join_sent_and_delivered(tables):
    sent, delivered = traces(tables)
    return [
        (sent[trace_id][0], d) for trace_id in sent for d in delivered.get(trace_id, [])
    ]


def audit_changed_fields(tables):
    for s, d in _join_sent_and_delivered(tables):
        delivered = parse_object(d.payload)
        for key, value in parse_object(s.payload).items():
            if key not in OVERWRITTEN_KEYS and not (
                key in delivered and equal(value, delivered[key])
            ):
                delivered_json = (
                    json.dumps(delivered[key]) if key in delivered else None
                )
                yield d.sink_id, key, s.send_id, json.dumps(value), delivered_json


def enrichment_audit(tables):
    sent, delivered = traces(tables)
    send_counts, delivery_counts = (
        Counter({t: len(side[t]) for t in side}) for side in (sent, delivered)
    )
    payloads = [d.payload for records in delivered.values() for d in records]
    tags = [[field(payload, key) for key in METADATA_KEYS[3:7]] for payload in payloads]
    sizes = [[field(payload, key, int) for key in _SIZE_KEYS] for payload in payloads]
    yield (
        send_counts.total(),
        delivery_counts.total(),
        (send_counts - delivery_counts).total(),
        (delivery_counts - send_counts).total(),
        len({row[0] for row in audit_changed_fields(tables)}),
        sum(
            None in map(parse_object(payload).get, METADATA_KEYS)
            for payload in payloads
        ),
        sum(
            actual != ["topic-a", "topic-b", "1.0", "basic_metadata"] for actual in tags
        ),
        sum(None in pair or not 0 < pair[0] < pair[1] for pair in sizes),
    )


def audit_recorded_sizes(tables):
    for s, d in _join_sent_and_delivered(tables):
        raw_timestamp = field(d.payload, "processed_at") or ""
        try:
            processed_at = datetime.fromisoformat(raw_timestamp).replace(tzinfo=UTC)
        except ValueError:
            continue
        result = enriched(parse_object(s.payload), processed_at)
        sizes = [(result[key], field(d.payload, key, int)) for key in _SIZE_KEYS]
        format_match = re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{6})?", raw_timestamp
        )
        if format_match and any(expected != recorded for expected, recorded in sizes):
            yield d.sink_id, s.send_id, *sizes[0], *sizes[1]


def audit_envelopes(tables):
    inputs = filter_by_topic(tables.sent_messages, "topic-a")
    outputs = envelopes(filter_by_topic(tables.sink_messages, "topic-b"))
    send_counts = Counter(r.payload for r in inputs if kind(r.payload) != "object")
    envelope_counts = Counter(field(r.payload, "original_message") for r in outputs)
    for text in send_counts | envelope_counts:
        count_diff = send_counts[text] - envelope_counts[text]
        status = "lost" if count_diff > 0 else "extra" if count_diff < 0 else "ok"
        yield text, send_counts[text], envelope_counts[text], status


def audit_partition_order(tables):
    sent, delivered = traces(tables)
    pairs = [
        (sent[t][0], min(d.written_at for d in delivered[t]))
        for t in sent
        if t in delivered
    ]
    for partition, rows in group_by(pairs, lambda pair: pair[0].partition_no).items():
        lead_times = [
            max(
                [
                    written_at,
                    *(ts for other, ts in rows if other.offset_no < s.offset_no),
                ]
            )
            - written_at
            for s, written_at in rows
        ]
        yield partition, len(rows), sum(map(bool, lead_times)), max(
            lead_times
        ) // timedelta(microseconds=1)


def delivery_latency(tables):
    sent, delivered = traces(tables)
    latencies = []
    for trace_id, sends in sent.items():
        first_sent_at = min(s.sent_at for s in sends)
        timestamps = {
            field(d.payload, "processing_timestamp", int)
            for d in delivered.get(trace_id, [])
        }
        if timestamps - {None}:
            latencies.append(
                (
                    first_sent_at.date(),
                    min(timestamps - {None}) - to_epoch_millis(first_sent_at),
                )
            )
    for day, rows in group_by(latencies, lambda row: row[0]).items():
        values = sorted(latency for _, latency in rows)
        percentiles = (
            values[(len(values) * p + 99) // 100 - 1] for p in (50, 95, 99, 100)
        )
        yield day, len(values), sum(value < 0 for value in values), *percentiles


def message_id_collisions(tables):
    rows = [
        (r.topic, field(r.payload, "message_id"), field(r.payload, "trace_id"))
        for r in tables.sink_messages
    ]
    non_null_rows = [row for row in rows if None not in row]
    for key, group in group_by(non_null_rows, lambda row: row[:2]).items():
        if len(set(group)) > 1:
            yield *key, len(group), len(set(group)), bool(
                re.fullmatch("msg_[0-9]+", key[1])
            )


def envelope_reason_report(tables):
    def get_reason_key(r):
        return r.topic, re.sub("[0-9]+", "N", field(r.payload, "error_details") or "")

    for key, records in group_by(
        envelopes(tables.sink_messages), get_reason_key
    ).items():
        texts = {field(r.payload, "original_message") for r in records} - {None}
        timestamps = [r.written_at for r in records]
        example_id = min(r.sink_id for r in records)
        yield *key, len(records), len(texts), min(timestamps), max(
            timestamps
        ), example_id


def topic_lineage_closure(tables):
    edges = Counter(
        (field(r.payload, "source_topic"), r.topic) for r in tables.sink_messages
    )
    for origin in {source for source, _ in edges} - {None}:
        frontier, visited, hops = {origin}, set(), 0
        while (
            frontier := {sink for source, sink in edges if source in frontier} - visited
        ):
            visited, hops = visited | frontier, hops + 1
            yield from (
                (origin, topic, hops, edges[origin, topic]) for topic in frontier
            )
