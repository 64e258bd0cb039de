"""Reference implementations that compute expected rows for the stateful streaming jobs."""

from datetime import timedelta

from tests.model.audits import traces
from tests.model.tables import group_by
from tests.model.wire_format import enriched_text, event_time, field, kind


def stream_upsert_latest(tables):
    valid_records = [
        r
        for r in tables.source_messages
        if r.record_key is not None and kind(r.payload) in ("object", "missing")
    ]
    for key, records in group_by(
        valid_records, lambda r: (r.topic, r.record_key)
    ).items():
        r = max(records, key=lambda r: (r.received_at, r.record_id))
        if r.payload is not None:
            yield *key, r.record_id, r.received_at, enriched_text(
                r.payload, r.received_at, r.topic
            )


def stream_action_windows(tables):
    def get_window_key(r):
        event_ts = event_time(r.payload)
        return event_ts and event_ts.replace(minute=0, second=0), field(
            r.payload, "action"
        )

    for key, records in group_by(tables.source_messages, get_window_key).items():
        amounts = [
            a for r in records if (a := field(r.payload, "amount", float)) is not None
        ]
        if None not in key:
            yield *key, len(records), len(amounts), sum(amounts) if amounts else None


def stream_error_rate(tables):
    windowed_rows = []
    for r in tables.source_messages:
        minute = r.received_at.minute // 15 * 15
        latest_window_start = r.received_at.replace(
            minute=minute, second=0, microsecond=0
        )
        for slide_index in range(4):
            window_start = latest_window_start - timedelta(minutes=15 * slide_index)
            windowed_rows.append((r.topic, window_start, kind(r.payload) != "object"))
    for key, rows in group_by(windowed_rows, lambda row: row[:2]).items():
        error_count = sum(row[2] for row in rows)
        yield *key, len(rows), error_count, error_count / len(rows)


def stream_user_sessions(tables):
    session_gap = timedelta(minutes=30)
    events = [r.payload for r in tables.source_messages if event_time(r.payload)]
    for user_id, payloads in group_by(
        events, lambda payload: field(payload, "user_id")
    ).items():
        sessions = []
        for payload in sorted(payloads, key=event_time):
            if (
                not sessions
                or event_time(payload) - event_time(sessions[-1][-1]) > session_gap
            ):
                sessions.append([])
            sessions[-1].append(payload)
        for session in sessions if user_id is not None else []:
            by_action = group_by(session, lambda payload: field(payload, "action"))
            durations = {
                field(p, "session_duration", int) for p in by_action.get("logout", [])
            }
            bounds = event_time(session[0]), event_time(session[-1])
            purchases = len(by_action.get("purchase", []))
            yield user_id, *bounds, len(session), purchases, max(
                durations - {None}, default=None
            )


def stream_delivery_deadline(tables):
    sent, delivered = traces(tables)
    for trace_id, sends in sent.items():
        delivery_times = [d.written_at for d in delivered.get(trace_id, [])]
        for s in sends:
            matches = [
                ts
                for ts in delivery_times
                if abs(ts - s.sent_at) <= timedelta(seconds=15)
            ]
            yield s.send_id, trace_id, min(matches, default=None), not matches


def stream_recent_activity(tables):
    events = [
        (
            field(r.payload, "user_id"),
            ts,
            r.record_id,
            field(r.payload, "action"),
            r.payload,
        )
        for r in tables.source_messages
        if (ts := event_time(r.payload)) and field(r.payload, "user_id") is not None
    ]
    for user_events in group_by(events, lambda event: event[0]).values():
        for user_id, ts, record_id, *_ in user_events:
            history = [
                e for e in user_events if 1 <= (ts - e[1]).total_seconds() <= 3600
            ]
            amounts = [
                field(e[4], "amount", float) for e in history if e[3] == "purchase"
            ]
            amounts = [amount for amount in amounts if amount is not None]
            latest = max(history, default=None)
            previous = (latest[3], (ts - latest[1]).seconds) if latest else (None, None)
            yield record_id, user_id, ts, len(history), (
                sum(amounts) if amounts else None
            ), *previous
