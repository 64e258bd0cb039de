"""Reference implementations that compute expected rows for the stateless streaming jobs."""

from datetime import timedelta

from tests.model.messages import profile_order
from tests.model.reports import get_latest_commits
from tests.model.tables import group_by, filter_by_topic
from tests.model.wire_format import enriched_text, event_time, field, kind, outcome


def _main_topic_records(tables):
    return filter_by_topic(tables.source_messages, "topic-a")


def _enrich_record(record, sink="topic-b", **extra_fields):
    return outcome(
        record.payload, record.received_at, record.topic, sink, **extra_fields
    )


def stream_enrich(tables):
    for r in _main_topic_records(tables):
        enrichment_type = (
            "basic_metadata" if kind(r.payload) == "object" else "error_handling"
        )
        yield enrichment_type, r.received_at.replace(
            tzinfo=None
        ).isoformat(), *_enrich_record(r)


def stream_enrich_drop_envelopes(tables):
    return [
        (r.record_id, text)
        for r in _main_topic_records(tables)
        if (text := _enrich_record(r)[0])
    ]


def stream_enrich_filtered(tables):
    return [
        (text,)
        for _, text in stream_enrich_drop_envelopes(tables)
        if '"error"' not in text
    ]


def stream_enrich_wire_records(tables):
    for r in filter_by_topic(tables.wire_records, "topic-a"):
        payload = (
            None if r.value_bytes is None else r.value_bytes.decode("utf-8", "replace")
        )
        yield r.wire_id, "topic-b", *outcome(payload, r.received_at)


def stream_custom_enricher(tables):
    for r in _main_topic_records(tables):
        yield r.record_id, *_enrich_record(r, custom_field="custom_value")


def stream_forward(tables):
    return [(r.record_id, "topic-b", r.payload) for r in _main_topic_records(tables)]


def stream_reenrich_sink(tables):
    for r in filter_by_topic(tables.sink_messages, "topic-b"):
        yield r.sink_id, *outcome(r.payload, r.written_at, "topic-b", "topic-d")


def stream_dead_letter_split(tables):
    for r in tables.source_messages:
        destination = "main" if kind(r.payload) == "object" else "dead_letter"
        yield r.record_id, r.topic, destination, kind(r.payload), *_enrich_record(r)


def stream_route_by_action(tables):
    routes = {"login": "sessions", "logout": "sessions", "purchase": "purchases"}
    for r in tables.source_messages:
        sink = routes.get(field(r.payload, "action"), "topic-b")
        yield r.record_id, sink, *_enrich_record(r, sink)


def stream_oversize_guard(tables):
    for r in tables.source_messages:
        text = _enrich_record(r)[0]
        if text and len(text) > 8192:
            payload_size = len(r.payload.encode())
            yield r.record_id, r.topic, payload_size, len(text), payload_size <= 8192


def stream_late_messages(tables):
    for r in tables.source_messages:
        if event_ts := event_time(r.payload):
            delay_seconds = (r.received_at - event_ts) // timedelta(seconds=1)
            yield r.record_id, r.topic, delay_seconds, (
                "late" if delay_seconds > 3600 else "on_time"
            )
        elif kind(r.payload) == "object":
            yield r.record_id, r.topic, None, "undated"


def stream_lookup_enrich(tables):
    versions = group_by(tables.user_profiles, lambda p: p.user_id)
    for r in tables.source_messages:
        p = max(
            versions.get(field(r.payload, "user_id"), []),
            key=profile_order,
            default=None,
        )
        attributes = {"tier": p and p.tier, "home_zone": p and p.home_zone}
        yield r.record_id, p and p.version_id, *_enrich_record(r, **attributes)


def resume_from_commits(tables):
    offsets = get_latest_commits(tables)
    for r in tables.source_messages:
        if r.offset_no >= offsets.get(
            ("consumer-group", r.topic, r.partition_no), r.offset_no
        ):
            yield r.record_id, r.topic, r.partition_no, r.offset_no, *_enrich_record(r)


def stream_metrics(tables):
    received = len(_main_topic_records(tables))
    enriched = len(stream_enrich_drop_envelopes(tables))
    written = len(stream_enrich_filtered(tables))
    return [(received, enriched, received - enriched, enriched - written, written)]


def run_configured_jobs(tables):
    for job in tables.job_configs:
        config = (
            job.source_topic,
            job.sink_topic,
            job.custom_processing,
            job.parallelism,
        )
        options = [
            d if v is None else v
            for v, d in zip(config, ("topic-a", "topic-b", False, 1))
        ]
        source, sink, drop_errors, parallelism = options
        records = (
            filter_by_topic(tables.source_messages, source) if parallelism > 0 else []
        )
        texts = [enriched_text(r.payload, r.received_at, source, sink) for r in records]
        valid = [
            text for text in texts if text and not (drop_errors and '"error"' in text)
        ]
        counts = (
            len(records),
            len(valid),
            0 if drop_errors else texts.count(None),
            sum(map(len, valid)),
        )
        yield job.job_id, *options, (
            "finished" if parallelism > 0 else "rejected"
        ), *counts
