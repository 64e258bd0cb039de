"""Test invariants and error bounds for jobs that have more than one valid output."""

import json
import math
import re
from collections import Counter
from contextlib import suppress
from datetime import UTC, datetime, timedelta

from tests.compare import assert_same_rows, collect_rows
from tests.model.messages import parse_object_records
from tests.model.tables import group_by, filter_by_topic
from tests.model.wire_format import (
    OVERWRITTEN_KEYS,
    parse_object,
    enriched,
    field,
    format_iso_timestamp,
    kind,
    to_epoch_millis,
    outcome,
)
from waybill.jobs import learning, messages, recovery, reports, stateful, streams


def _source_records_by_id(tables):
    return {r.record_id: r for r in tables.source_messages}


def test_parallel_enrichment_preserves_output_and_uses_all_workers(spark, tables):
    rows = collect_rows(streams.stream_enrich_parallel(spark, tables.folder))
    assert_same_rows(
        [(row.record_id, row.enriched_text, row.rejected_text) for row in rows],
        [
            (r.record_id, *outcome(r.payload, r.received_at, sink="enriched-wide"))
            for r in filter_by_topic(tables.source_messages, "topic-a")
        ],
    )
    assert {row.worker_no for row in rows} == set(range(8) if rows else ())


def test_wall_clock_metadata_is_consistent_with_processing_time(spark, tables):
    started_at = datetime.now(UTC)
    rows = collect_rows(streams.stream_enrich_wall_clock(spark, tables.folder))
    timestamps = {
        row.record_id: datetime.fromisoformat(row.processed_at + "Z") for row in rows
    }
    assert all(
        started_at <= timestamp <= datetime.now(UTC)
        for timestamp in timestamps.values()
    )

    def expected_row(r):
        timestamp = timestamps[r.record_id]
        message = parse_object(r.payload)
        if message is None:
            return (
                "error_handling",
                format_iso_timestamp(timestamp),
                to_epoch_millis(timestamp),
                None,
                False,
                None,
                None,
            )
        result = enriched(message, timestamp)
        id_fields = json.dumps(result["message_id"]), "message_id" not in message
        sizes = result["original_message_size"], result["enriched_message_size"]
        return (
            "basic_metadata",
            format_iso_timestamp(timestamp),
            to_epoch_millis(timestamp),
            *id_fields,
            *sizes,
        )

    records = filter_by_topic(tables.source_messages, "topic-a")
    assert_same_rows(rows, [(r.record_id, *expected_row(r)) for r in records])


def _expected_envelope(record, reason, sink_topic):
    timestamps = format_iso_timestamp(record.received_at), to_epoch_millis(
        record.received_at
    )
    error_fields = "Failed to parse message", record.payload, reason
    return *error_fields, *timestamps, record.topic, sink_topic, "1.0", "error_handling"


def test_every_invalid_record_gets_an_error_envelope(spark, tables):
    envelopes = collect_rows(messages.error_envelopes(spark, tables.folder))
    reasons = {row.record_id: row.error_details for row in envelopes}
    invalid_records = [r for r in tables.source_messages if kind(r.payload) != "object"]
    assert all(reasons.values())
    assert_same_rows(
        envelopes,
        [
            (r.record_id, *_expected_envelope(r, reasons[r.record_id], "enriched"))
            for r in invalid_records
        ],
    )

    def expected_json(r):
        values = _expected_envelope(r, reasons[r.record_id], "topic-b")
        return json.dumps(dict(zip(envelopes[0]._fields[1:], values)))

    assert_same_rows(
        collect_rows(messages.exact_error_details(spark, tables.folder)),
        [
            (r.record_id, kind(r.payload), reasons[r.record_id], expected_json(r))
            for r in invalid_records
        ],
    )


def test_repair_reports_on_every_malformed_record(spark, tables):
    rows = collect_rows(recovery.repair_malformed_messages(spark, tables.folder))
    records = _source_records_by_id(tables)
    malformed_ids = [
        record_id for record_id, r in records.items() if kind(r.payload) == "malformed"
    ]
    assert sorted(row.record_id for row in rows) == sorted(malformed_ids)
    for row in rows:
        if row.repaired:
            assert (
                row.repairs
                and field(row.enriched_text, "enrichment_type") == "basic_metadata"
            )
        else:
            assert row[2:] == (None, None, records[row.record_id].payload)
    assert sum(row.repaired for row in rows) >= len(rows) / 3


def _parse_intact_objects(text):
    """Unwrap nested JSON strings, then yield each object as JSON until parsing fails."""
    while kind(text) == "scalar" and isinstance(json.loads(text), str):
        text = json.loads(text)
    with suppress(ValueError):
        while text := (text or "").strip():
            value, end = json.JSONDecoder().raw_decode(text)
            items, text = value if isinstance(value, list) else [value], text[end:]
            yield from (json.dumps(item) for item in items if isinstance(item, dict))


def test_rescue_recovers_all_intact_messages(spark, tables):
    rows = collect_rows(recovery.rescue_unreadable_records(spark, tables.folder))
    invalid_records = [r for r in tables.source_messages if kind(r.payload) != "object"]
    intact_counts = Counter(
        (r.record_id, outcome(text, r.received_at, r.topic)[0])
        for r in invalid_records
        for text in _parse_intact_objects(r.payload)
    )
    unrepaired_rows = (row for row in rows if "repaired" not in row.method)
    assert intact_counts <= Counter(
        (row.record_id, row.enriched_text) for row in unrepaired_rows
    )
    assert {row.record_id for row in rows} <= {r.record_id for r in invalid_records}
    assert len({row[:2] for row in rows}) == len(rows)
    repair_rows = collect_rows(recovery.repair_malformed_messages(spark, tables.folder))
    assert {row.record_id for row in repair_rows if row.repaired} <= {
        row.record_id for row in rows
    }


def test_every_enriched_message_is_restored_with_a_status(spark, tables):
    rows = collect_rows(recovery.restore_original_messages(spark, tables.folder))
    sink_payloads = {r.sink_id: r.payload for r in tables.sink_messages}
    enriched_ids = [
        n
        for n in sink_payloads
        if field(sink_payloads[n], "enrichment_type") == "basic_metadata"
    ]
    assert sorted(row.sink_id for row in rows) == sorted(enriched_ids)
    for sink_id, topic, text, status in rows:
        message = parse_object(sink_payloads[sink_id])
        original_fields = {
            key: value for key, value in message.items() if key not in OVERWRITTEN_KEYS
        }
        original_size = field(sink_payloads[sink_id], "original_message_size", int)
        generated_id_match = re.fullmatch(
            "msg_-?[0-9]+", str(original_fields.get("message_id"))
        )
        if generated_id_match and len(json.dumps(original_fields)) != original_size:
            del original_fields["message_id"]
        assert topic == field(sink_payloads[sink_id], "source_topic")
        assert text == (
            message["original_message"]
            if status == "envelope"
            else json.dumps(original_fields)
        )
        assert (status == "verified") == (
            len(json.dumps(original_fields)) == original_size
        )


def test_restore_status_indicates_match_with_sent_payload(spark, sample_tables):
    payloads = [r.payload for r in sample_tables.sent_messages]
    sent_texts = {
        *payloads,
        *(json.dumps(parse_object(payload)) for payload in payloads),
    }
    rows = collect_rows(recovery.restore_original_messages(spark, sample_tables.folder))
    counts = Counter((row.status, row.restored_text in sent_texts) for row in rows)
    assert counts["envelope", False] == 0
    # The sample includes messages that were never sent and intact messages with incorrect sizes.
    assert counts["verified", False] < counts["verified", True] / 10
    assert counts["altered", True] < len(rows) / 20
    # A chained message reflects the first job's output, even if that job altered the message.
    first_hop_texts = {row.restored_text for row in rows if row.status != "chained"}
    assert {
        row.restored_text for row in rows if row.status == "chained"
    } <= sent_texts | first_hop_texts
    assert counts["chained", True] > 0


def test_launched_job_generates_unique_ids_with_wall_clock_time(spark, tables):
    started_at = datetime.now(UTC)
    rows = collect_rows(streams.launch_with_unique_ids(spark, tables.folder))
    iso_timestamps = {field(row.enriched_text, "processed_at") for row in rows} - {None}
    [processed_at] = [datetime.fromisoformat(ts + "Z") for ts in iso_timestamps] or [
        started_at
    ]
    assert started_at <= processed_at <= datetime.now(UTC)

    def expected_row(r):
        message = parse_object(r.payload)
        suffix = f"{r.topic}_{r.partition_no}_{r.offset_no}"
        if message is None:
            return (
                "error_handling",
                to_epoch_millis(processed_at),
                None,
                None,
                None,
                None,
            )
        result = enriched(message, processed_at)
        if "message_id" in message:
            id_fields = json.dumps(message["message_id"]), None
        else:
            id_fields = None, suffix
            result["message_id"] += f"_{suffix}"
            result["enriched_message_size"] += len(f"_{suffix}")
        original_size = result["original_message_size"]
        return (
            "basic_metadata",
            to_epoch_millis(processed_at),
            original_size,
            *id_fields,
            json.dumps(result),
        )

    assert_same_rows(
        rows, map(expected_row, filter_by_topic(tables.source_messages, "topic-a"))
    )


def deduplicate_retries(records):
    """Return (topic, message ID, payload) tuples, deduplicating those that have a message ID."""
    rows = [(r.topic, field(r.payload, "message_id"), r.payload) for r in records]
    rows_with_id = {row for row in rows if row[1] is not None}
    return [*rows_with_id, *(row for row in rows if row[1] is None)]


def test_retried_messages_are_deduplicated(spark, tables):
    rows = collect_rows(stateful.stream_dedup_retries(spark, tables.folder))
    records = _source_records_by_id(tables)
    assert_same_rows([row[1:] for row in rows], deduplicate_retries(records.values()))
    assert all(records.pop(row.record_id).payload == row.payload for row in rows)


def assert_heavy_users(rows, records):
    counts = Counter(
        user for r in records if (user := field(r.payload, "user_id")) is not None
    )
    total = counts.total()
    assert {row.user_id for row in rows} >= {
        user for user in counts if counts[user] >= total / 100
    }
    for user, estimate, reported_total in rows:
        assert reported_total == total
        assert counts[user] >= total / 200 >= abs(estimate - counts[user])


def test_heavy_user_estimates_are_within_error_bounds(spark, tables):
    rows = collect_rows(stateful.stream_heavy_users(spark, tables.folder))
    assert_heavy_users(rows, tables.source_messages)


def test_distinct_user_estimates_are_within_tolerance(spark, tables):
    records = tables.source_messages
    visits = [
        (r.topic, r.received_at.date(), field(r.payload, "user_id")) for r in records
    ]
    daily_visits = group_by(
        (visit for visit in visits if visit[2] is not None), lambda visit: visit[:2]
    )
    rows = collect_rows(reports.approx_distinct_users(spark, tables.folder))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(daily_visits[key])) for key in daily_visits],
    )
    for topic, day, _, daily_estimate, cumulative_estimate in rows:
        cumulative_users = {
            v[2]
            for key in daily_visits
            if key[0] == topic and key[1] <= day
            for v in daily_visits[key]
        }
        assert math.isclose(
            daily_estimate, len(set(daily_visits[topic, day])), rel_tol=0.03
        )
        assert math.isclose(cumulative_estimate, len(cumulative_users), rel_tol=0.03)


def test_size_quantiles_are_within_rank_error_bounds(spark, tables):
    messages_by_topic = group_by(
        parse_object_records(tables), lambda pair: pair[0].topic
    )
    rows = collect_rows(reports.approx_size_quantiles(spark, tables.folder))
    assert_same_rows(
        [row[:2] for row in rows],
        [(t, p) for t in messages_by_topic for p in (50, 90, 95, 99)],
    )
    for topic, percentile, count, max_size, estimate in rows:
        sizes = sorted(
            len(json.dumps(message)) for _, message in messages_by_topic[topic]
        )
        ranks = [rank for rank, size in enumerate(sizes, 1) if size == estimate]
        assert (count, max_size) == (len(sizes), sizes[-1])
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= count / 200 + 1
        )


def test_stratified_sample_is_complete_and_unbiased(spark, tables):
    strata = group_by(tables.source_messages, lambda r: (r.topic, kind(r.payload)))
    rows = collect_rows(reports.sample_messages(spark, tables.folder))
    records = _source_records_by_id(tables)
    assert_same_rows(
        [row[:4] for row in rows],
        [
            (*key, n + 1, len(strata[key]))
            for key in strata
            for n in range(len(strata[key][:20]))
        ],
    )
    in_lower_half = []
    for row in rows:
        record, stratum = records.pop(row.record_id), strata[row[:2]]
        assert (record.topic, kind(record.payload), record.payload) == (
            *row[:2],
            row.payload,
        )
        if len(stratum) > 20:
            in_lower_half.append(
                sum(r.record_id < row.record_id for r in stratum) < len(stratum) / 2
            )
    assert (
        len(in_lower_half) < 100
        or 0.3 <= sum(in_lower_half) / len(in_lower_half) <= 0.7
    )


def test_action_model_is_as_accurate_as_key_set_baseline(spark, tables):
    def most_common_action(examples):
        counts = Counter(action for _, action in examples)
        return min(counts, key=lambda action: (-counts[action], action), default=None)

    training, held_out = [], {}
    for r, message in parse_object_records(tables):
        example = frozenset(message) - {"action"}, field(r.payload, "action")
        if example[1] is not None and r.received_at < datetime(2025, 3, 13, tzinfo=UTC):
            training.append(example)
        else:
            held_out[r.record_id] = example
    rows = collect_rows(learning.learn_missing_action(spark, tables.folder))
    assert_same_rows(
        [row[:2] for row in rows],
        [(record_id, held_out[record_id][1]) for record_id in held_out],
    )
    assert {row.predicted_action for row in rows} <= {action for _, action in training}

    baseline = {
        keys: most_common_action(group)
        for keys, group in group_by(training, lambda e: e[0]).items()
    }
    default_action = most_common_action(training)
    baseline_correct = sum(
        baseline.get(keys, default_action) == action
        for keys, action in held_out.values()
    )
    model_correct = sum(row.actual_action == row.predicted_action for row in rows)
    assert model_correct >= baseline_correct - 0.01 * len(rows)


def test_missing_actions_are_imputed_with_known_labels(spark, tables):
    rows = collect_rows(learning.enrich_missing_actions(spark, tables.folder))
    predictions = {row.record_id: row.predicted_action for row in rows}
    records_by_action = group_by(
        (r for r, _ in parse_object_records(tables)),
        lambda r: field(r.payload, "action"),
    )

    def expected_row(r):
        action = predictions[r.record_id]
        text, _ = outcome(r.payload, r.received_at, r.topic, predicted_action=action)
        return r.record_id, action, text

    assert_same_rows(rows, map(expected_row, records_by_action.pop(None, [])))
    assert set(predictions.values()) <= records_by_action.keys()


def test_forecast_error_is_within_tolerance_of_hourly_mean_baseline(spark, tables):
    start = datetime(2025, 3, 10, tzinfo=UTC)
    counts = Counter(
        (r.topic, (r.received_at - start) // timedelta(hours=1))
        for r in tables.source_messages
    )
    topic_hours = [
        (t, hour) for t in {t for t, hour in counts if hour < 0} for hour in range(168)
    ]
    rows = collect_rows(learning.learn_traffic_forecast(spark, tables.folder))
    assert_same_rows(
        [row[:3] for row in rows],
        [(t, start + timedelta(hours=h), counts[t, h]) for t, h in topic_hours],
    )
    assert all(
        row.expected >= 0 and row.residual == row.actual - row.expected for row in rows
    )
    baseline_error = sum(
        abs(
            counts[t, hour]
            - sum(counts[t, hour % 24 - 24 * lag_days] for lag_days in range(1, 8)) / 7
        )
        for t, hour in topic_hours
    )
    assert sum(abs(row.residual) for row in rows) <= 1.1 * baseline_error


def _sum_squared_distances(clusters):
    cluster_stats = [
        (len(shapes), Counter(key for shape in shapes for key in shape))
        for shapes in clusters
    ]
    return sum(
        count - count**2 / size
        for size, counts in cluster_stats
        for count in counts.values()
    )


def test_shape_cluster_inertia_does_not_exceed_frequency_baseline(spark, tables):
    shapes = dict(
        sorted(
            (r.record_id, frozenset(message))
            for r, message in parse_object_records(tables)
        )
    )
    rows = collect_rows(learning.cluster_message_shapes(spark, tables.folder))
    assert_same_rows(
        [row[:2] for row in rows],
        [(record_id, len(shape)) for record_id, shape in shapes.items()],
    )
    cluster_by_shape = {shapes[row.record_id]: row.cluster_no for row in rows}
    assert all(
        cluster_by_shape[shapes[row.record_id]] == row.cluster_no in range(8)
        for row in rows
    )

    top_shapes = dict(Counter(shapes.values()).most_common(7))
    baseline_clusters = group_by(
        shapes.values(), lambda shape: shape if shape in top_shapes else None
    )
    model_clusters = group_by(shapes.values(), cluster_by_shape.get)
    assert (
        _sum_squared_distances(model_clusters.values())
        <= _sum_squared_distances(baseline_clusters.values()) + 1e-6
    )
