"""Jobs that deduplicate sinks and recover missing or malformed messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from waybill.jobs.common import (
    replay_time_config,
    all_topics_config,
    read_main_route,
    select_outcomes,
    get_sink_table,
    source_log,
)
from waybill.operators import audit, recovery
from waybill.operators.enrich import Enrichment, with_enriched_message, with_message
from waybill.operators.parse import KIND, is_object
from waybill.operators.repair import repair
from waybill.operators.sink_health import deduplicate_deliveries
from waybill.plans.workspace import new_folder, store
from waybill.sources.folders import Table


def redeliver_lost_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redeliver missing messages from the sent log to a copy of the sink topic.

    Every trace without a parseable delivery is enriched and appended once. Returns the
    redelivered messages.
    """
    sent_df, delivered_df = read_main_route(spark, tables_dir)
    sink_copy = Table(
        new_folder(spark, "redelivery"),
        f"{get_sink_table(tables_dir).schema}, send_id long",
    )
    delivered_df.write.parquet(sink_copy.path)
    recovery.redeliver(sent_df, sink_copy, replay_time_config())
    redelivered_df = audit.with_trace_id(
        sink_copy.scan(spark).where(col("send_id").isNotNull())
    )
    return redelivered_df.select(
        "trace_id", "send_id", col("payload").alias("enriched_text")
    )


def dedup_sink_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a copy of the sink topics, deduplicated by trace.

    At-least-once delivery produces duplicates. The earliest record is kept, and ``copies`` is
    the number of records before deduplication.
    """
    deduplicated_df = deduplicate_deliveries(get_sink_table(tables_dir).read(spark))
    return store(deduplicated_df, new_folder(spark, "clean-sink"))


def replay_error_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract complete messages from error envelopes and reprocess them.

    Producers sometimes batch messages into one array or newline-delimited payload. Returns the
    enriched messages and quarantines envelopes with nothing to recover.
    """
    work_dir = new_folder(spark, "replay")
    config = Enrichment(col("topic"), "recovered", clock=col("written_at"))
    recovered_df = recovery.replay_envelopes(
        get_sink_table(tables_dir).scan(spark),
        config,
        f"{work_dir}/sink",
        f"{work_dir}/quarantine",
    )
    return recovered_df.withColumnRenamed("message", "enriched_text")


def unwrap_encoded_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode double-encoded payloads, where a producer sent JSON text as a JSON string.

    Returns the number of encoding ``layers`` removed, the inner payload's kind and, for an
    object, its enriched message.
    """
    unwrapped_df = recovery.unwrap(source_log(tables_dir).scan(spark))
    return with_enriched_message(unwrapped_df, all_topics_config()).select(
        "record_id",
        "layers",
        col(KIND).alias("inner_kind"),
        when(is_object(), col("message")).alias("enriched_text"),
    )


def repair_malformed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair common JSON syntax errors and enrich the payloads that then parse as objects.

    Returns every malformed record, with either the names of the successful ``repairs`` or its
    rejected text.
    """
    messages_df = with_message(
        repair(source_log(tables_dir).read(spark)), all_topics_config()
    )
    return select_outcomes(messages_df, "record_id", "repaired", "repairs")


def rescue_unreadable_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover as many messages as possible from invalid source records.

    Each record is unwrapped, split into objects and repaired as needed. ``method`` lists the
    recovery steps applied to each enriched message.
    """
    recovered_df = recovery.rescue(source_log(tables_dir).read(spark))
    return with_enriched_message(recovered_df, all_topics_config()).select(
        "record_id", "item_no", "method", col("message").alias("enriched_text")
    )


def restore_original_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconstruct the original messages from the enriched messages in the sink topics.

    This allows a replay after source topic retention has expired. Each message is validated
    against the sizes recorded during enrichment. Its ``status`` is ``verified``, ``chained``
    (processed by multiple jobs), ``envelope`` or ``altered``.
    """
    restored_df = recovery.restore_originals(get_sink_table(tables_dir).read(spark))
    columns = "sink_id", "source_topic", "restored_text", "status"
    return store(restored_df.select(*columns), new_folder(spark, "restored"))
