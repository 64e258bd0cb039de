"""Jobs that convert between typed tables and JSON messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length

from waybill.functions import json_text, outline
from waybill.functions.outline import OUTLINE_COLUMN
from waybill.jobs.common import arrival_time_config, replay_time_config, get_sink_table
from waybill.operators import audit, consume
from waybill.operators.enrich import (
    DEFAULT_SOURCE,
    METADATA_KEYS,
    Enrichment,
    with_enriched_message,
)
from waybill.operators.parse import parse
from waybill.operators.publish import as_objects, enrich_rows, publish
from waybill.plans.workspace import new_folder, stage, store
from waybill.sources.folders import LineFolder, Table
from waybill.sources.tables import table
from waybill.streaming.job import Job

# Maps action message keys, in output order, to their user_actions columns.
CORE_ACTION_KEYS = {
    "user_id": "user_id",
    "action": "action_name",
    "timestamp": "event_epoch",
    "amount": "amount",
    "session_duration": "session_duration",
}
ACTION_KEYS = CORE_ACTION_KEYS | {
    "message_id": "message_id",
    "device": "device",
    "tags": "tag_list",
    "note": "note",
}

_ACTION_SCHEMA = "user_id string, action string, timestamp double, amount double, session_duration long"
_SIZE_SCHEMA = "original_message_size long, enriched_message_size long"
SINK_SCHEMA = (
    f"{_ACTION_SCHEMA}, trace_id string, processed_at string, processing_timestamp long, "
    "message_id string, source_topic string, destination_topic string, "
    f"enrichment_version string, enrichment_type string, {_SIZE_SCHEMA}, "
    "processing_node string, original_message string, error_details string"
)


def publish_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish ``user_actions`` to a topic directory as JSON Lines.

    Null columns are omitted from the message. Returns each action's ID and payload.
    """
    actions_df = table(tables_dir, "user_actions").read(spark)
    published_df = stage(
        publish(actions_df, ACTION_KEYS).select("action_id", "payload"), "outbox"
    )
    LineFolder(new_folder(spark, "actions")).write(
        published_df.toDF("action_id", "message")
    )
    return published_df


def enrich_typed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add enrichment metadata columns to ``user_actions`` without an intermediate topic.

    The values match those produced by publishing and then enriching the rows.
    """
    actions_df = table(tables_dir, "user_actions").read(spark)
    enriched_df = enrich_rows(
        actions_df, ACTION_KEYS, Enrichment(clock=col("created_at"))
    )
    return enriched_df.select("action_id", "user_id", "action_name", *METADATA_KEYS)


def publish_enrich_consume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test the service end to end: produce, enrich as a stream, consume and audit.

    Returns the consumed messages as typed rows. Raises ``AuditFailed`` unless every message was
    delivered exactly once, intact and correctly enriched.
    """
    work_dir = new_folder(spark, "end-to-end")
    config = arrival_time_config()
    source = Table(
        f"{work_dir}/source", "topic string, received_at timestamp, payload string"
    )
    sink = LineFolder(f"{work_dir}/sink")

    actions_df = table(tables_dir, "user_actions").read(spark)
    publish(actions_df, {"action_id": "action_id"} | CORE_ACTION_KEYS).select(
        lit(DEFAULT_SOURCE).alias("topic"),
        col("created_at").alias("received_at"),
        "payload",
    ).write.parquet(source.path)
    Job(config).run(spark, source, sink, f"{work_dir}/progress")
    delivered_df = stage(
        parse(sink.read(spark), "message").select(OUTLINE_COLUMN), "delivered"
    )

    # Rows with the same action_id are duplicates, so any of them can count as the first send.
    trace_columns = {"trace_id": outline.get_member("action_id"), "send_id": lit(0)}
    sent_df = parse(source.read(spark)).withColumns(trace_columns)
    audit.verify(sent_df, delivered_df.withColumns(trace_columns), config)

    metadata_schema = f"message_id string, processing_timestamp long, {_SIZE_SCHEMA}"
    typed_df = delivered_df.select(
        consume.typed_fields(f"action_id long, {_ACTION_SCHEMA}, {metadata_schema}")
    )
    return typed_df.withColumnsRenamed(CORE_ACTION_KEYS)


def enrich_long_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich ``documents`` to measure the size overhead of long, multilingual text.

    Returns each text as decoded from the sink, with its sizes. JSON escaping expands each
    non-ASCII character to six or twelve bytes.
    """
    key_mapping = {name: name for name in ("doc_id", "text", "lang", "source")}
    documents_df = as_objects(table(tables_dir, "documents").read(spark), key_mapping)
    config = replay_time_config(
        source_topic="documents", sink_topic="documents-enriched"
    )
    sink = LineFolder(new_folder(spark, "documents"))
    sink.write(with_enriched_message(documents_df, config))

    fields = json_text.decode(
        col("message"), f"doc_id long, text string, {_SIZE_SCHEMA}"
    )
    return (
        sink.read(spark)
        .withColumn("fields", fields)
        .select(
            "fields.doc_id",
            "fields.original_message_size",
            "fields.enriched_message_size",
            octet_length("message").cast("long").alias("output_bytes"),
            "fields.text",
        )
    )


def read_sink_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse all sink records and load them into a typed table.

    ``form`` is enriched, envelope, other or unreadable. A value of the wrong JSON type becomes
    null without affecting the rest of the row.
    """
    typed_df = parse(get_sink_table(tables_dir).read(spark)).select(
        "sink_id",
        "topic",
        consume.form().alias("form"),
        *consume.typed_fields(SINK_SCHEMA),
    )
    return store(
        typed_df.withColumnRenamed("timestamp", "event_epoch"),
        new_folder(spark, "typed"),
    )
