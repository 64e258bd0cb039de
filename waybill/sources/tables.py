"""Input tables for the built-in jobs, each stored as ``<folder>/<name>.parquet``."""

from waybill.sources.folders import Table, WireLog

_POSITION_FIELDS = "topic string, partition_no long, offset_no long"

SCHEMAS = {
    "source_messages": (
        f"record_id long, {_POSITION_FIELDS}, received_at timestamp, record_key string, payload string"
    ),
    "wire_records": (
        f"wire_id long, {_POSITION_FIELDS}, received_at timestamp, key_bytes binary, value_bytes binary, "
        "headers array<struct<header_name: string, header_bytes: binary>>"
    ),
    "sent_messages": f"send_id long, {_POSITION_FIELDS}, sent_at timestamp, payload string",
    "sink_messages": f"sink_id long, {_POSITION_FIELDS}, written_at timestamp, payload string",
    "user_actions": (
        "action_id long, created_at timestamp, user_id string, action_name string, "
        "event_epoch double, amount double, session_duration long, message_id string, "
        "device struct<os: string, build: string>, tag_list array<string>, note string"
    ),
    "user_profiles": (
        "version_id long, user_id string, valid_from timestamp, tier string, home_zone string"
    ),
    "offset_commits": (
        "commit_id long, group_name string, topic string, partition_no long, next_offset long, "
        "committed_at timestamp"
    ),
    "job_configs": (
        "job_id long, source_topic string, sink_topic string, custom_processing boolean, "
        "parallelism int"
    ),
    "events": (
        "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, "
        "props string"
    ),
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
}


def table(folder: str, name: str) -> Table:
    """Return the table ``name`` in ``folder``, with its declared schema."""
    table_cls = WireLog if name == "wire_records" else Table
    return table_cls(f"{folder}/{name}.parquet", SCHEMAS[name])
