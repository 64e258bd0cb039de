"""Streaming jobs that keep state across micro-batches and restarts."""

from pyspark.sql import DataFrame, SparkSession

from waybill.jobs.common import (
    run_stream_to_sink,
    all_topics_config,
    get_sink_table,
    source_log,
)
from waybill.operators.enrich import DEFAULT_SINK, DEFAULT_SOURCE, with_message
from waybill.plans.workspace import new_folder
from waybill.sources.tables import table
from waybill.streaming import windows
from waybill.streaming.activity import RecentActivity
from waybill.streaming.deadlines import DeadlineTable
from waybill.streaming.heavy_users import HeavyUsers
from waybill.streaming.latest import LatestMessages
from waybill.streaming.retries import drop_retries
from waybill.streaming.run import drain, state_on_disk
from waybill.streaming.sessions import SessionTable


def stream_dedup_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate producer retries and enrich every topic.

    Only identical payloads with a producer-supplied ``message_id`` count as retries, since
    identical payloads without one may be distinct events. Returns the deduplicated records.
    """
    messages_df = with_message(
        drop_retries(source_log(tables_dir).stream(spark)), all_topics_config()
    )
    schema = "record_id long, topic string, own_message_id string, payload string, message string"
    with state_on_disk(spark):
        return run_stream_to_sink(messages_df, "retries", schema).drop("message")


def stream_upsert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the latest message for each record key into a compacted view of the topics.

    A null payload is a tombstone that deletes its key. Returns the remaining keys with their
    enriched messages.
    """
    work_dir = new_folder(spark, "latest")
    latest_table = LatestMessages(spark, f"{work_dir}/table")
    drain(
        latest_table.writer(source_log(tables_dir).stream(spark), all_topics_config()),
        f"{work_dir}/progress",
    )
    return latest_table.read().withColumnRenamed("message", "enriched_text")


def _materialize_windows(aggregates_df: DataFrame, group_key: str) -> DataFrame:
    work_dir = new_folder(aggregates_df.sparkSession, f"{group_key}-windows")
    window_table = windows.WindowTable(aggregates_df, f"{work_dir}/table", group_key)
    with state_on_disk(aggregates_df.sparkSession):
        drain(window_table.writer(), f"{work_dir}/progress")
    return window_table.read()


def stream_action_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate message counts and amounts by action in hourly event-time windows.

    A late record updates its event-time window regardless of how late it arrives.
    """
    return _materialize_windows(
        windows.action_totals(source_log(tables_dir).stream(spark)), "action"
    )


def stream_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track each topic's invalid record rate in one-hour windows sliding every 15 minutes.

    A spike in ``error_rate`` shows when a producer started sending invalid payloads.
    """
    return _materialize_windows(
        windows.error_rates(source_log(tables_dir).stream(spark)), "topic"
    )


def stream_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group each user's activity into sessions, split by inactivity gaps of over 30 minutes.

    Returns each session's time span, its message and purchase totals, and the longest duration
    reported by its logout events, for comparison with the observed span.
    """
    work_dir = new_folder(spark, "sessions")
    session_table = SessionTable(spark, f"{work_dir}/table")
    drain(
        session_table.writer(source_log(tables_dir).stream(spark)),
        f"{work_dir}/progress",
    )
    return session_table.read()


def stream_recent_activity(
    spark: SparkSession, tables_dir: str, lookback_seconds: int = 3600
) -> DataFrame:
    """Summarise the user's activity in the ``lookback_seconds`` before each message.

    Returns the message count, the purchase total, and the previous action with its age. A
    late-arriving message updates the rows that follow it.
    """
    work_dir = new_folder(spark, "activity")
    activity_table = RecentActivity(spark, f"{work_dir}/table", lookback_seconds)
    drain(
        activity_table.writer(source_log(tables_dir).stream(spark)),
        f"{work_dir}/progress",
    )
    return activity_table.read()


def stream_delivery_deadline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether each message was delivered within 15 seconds of being sent.

    Returns one row per sent record with a trace ID, giving its first delivery time or marking it
    ``overdue``.
    """
    work_dir = new_folder(spark, "deadlines")
    deadline_table = DeadlineTable(spark, f"{work_dir}/table")
    sent_df = table(tables_dir, "sent_messages").stream(spark, DEFAULT_SOURCE)
    delivered_df = get_sink_table(tables_dir).stream(spark, DEFAULT_SINK)
    drain(deadline_table.writer(sent_df, delivered_df), f"{work_dir}/progress")
    return deadline_table.read()


def stream_heavy_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find heavy hitters (users with at least 1% of all messages) in constant memory.

    Counts are approximate and underestimate by at most 0.1% of the total message count.
    """
    work_dir = new_folder(spark, "heavy-users")
    summary = HeavyUsers(spark, f"{work_dir}/summary")
    drain(summary.writer(source_log(tables_dir).stream(spark)), f"{work_dir}/progress")
    return summary.read()
