"""The streaming enrichment job and its stateless variants."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, spark_partition_id, substr, when

from waybill.functions import json_text, outline
from waybill.jobs.common import (
    arrival_time_config,
    run_stream_to_sink,
    all_topics_config,
    select_outcomes,
    get_sink_table,
    source_log,
)
from waybill.launch import launch
from waybill.operators import routing
from waybill.operators.consume import typed_fields
from waybill.operators.enrich import DEFAULT_SINK, DEFAULT_SOURCE, ENRICHED, Enrichment
from waybill.operators.filters import Drop
from waybill.operators.parse import is_object, parse
from waybill.plans.workspace import new_folder
from waybill.sources import wire
from waybill.sources.batch_tables import AppendTable
from waybill.sources.folders import LineFolder
from waybill.sources.tables import table
from waybill.streaming import configured, lookups, metrics
from waybill.streaming.job import Job
from waybill.streaming.run import drain

ACTION_ROUTES = {"login": "sessions", "logout": "sessions", "purchase": "purchases"}

_MESSAGE_SCHEMA = "record_id long, message string"
_MESSAGE_WITH_OFFSET_SCHEMA = (
    f"{_MESSAGE_SCHEMA}, topic string, partition_no long, offset_no long"
)


def _run_to_line_sink(
    spark: SparkSession, tables_dir: str, job: Job, label: str
) -> DataFrame:
    work_dir = new_folder(spark, label)
    sink = LineFolder(f"{work_dir}/sink")
    job.run(spark, source_log(tables_dir), sink, f"{work_dir}/progress")
    return sink.read(spark)


def stream_enrich(
    spark: SparkSession,
    tables_dir: str,
    source_topic: str = DEFAULT_SOURCE,
    sink_topic: str = DEFAULT_SINK,
) -> DataFrame:
    """Enrich one topic as a stream and write it to a JSON Lines directory.

    No records are dropped: any payload that isn't a JSON object is written as an error envelope.
    Returns one row per line written.
    """
    job = Job(arrival_time_config(source_topic, sink_topic=sink_topic))
    output_df = _run_to_line_sink(spark, tables_dir, job, "enrich")
    return select_outcomes(output_df, "enrichment_type", "processed_at")


def stream_enrich_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich one topic and drop messages whose text contains ``"error"``.

    The filter runs on the serialised output, so it drops all error envelopes as well as valid
    messages with a matching key or value. Returns the lines written.
    """
    output_df = _run_to_line_sink(
        spark, tables_dir, Job(arrival_time_config(), Drop.ERROR_TEXT), "filtered"
    )
    return output_df.toDF("enriched_text")


def stream_enrich_drop_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich one topic, keeping all valid messages and dropping error envelopes.

    Unlike ``stream_enrich_filtered``, this filters on the payload's kind rather than its text.
    """
    messages_df = Job(arrival_time_config(), Drop.ENVELOPES).messages(
        spark, source_log(tables_dir)
    )
    return run_stream_to_sink(messages_df, "drop-envelopes", _MESSAGE_SCHEMA).toDF(
        "record_id", "enriched_text"
    )


def stream_enrich_parallel(
    spark: SparkSession, tables_dir: str, parallelism: int = 8
) -> DataFrame:
    """Enrich one topic in at least ``parallelism`` tasks, even if the input is a single file.

    ``worker_no`` is the record's Spark partition ID modulo ``parallelism``. Message content does
    not depend on the parallelism.
    """
    job = Job(arrival_time_config(sink_topic="enriched-wide"), parallelism=parallelism)
    messages_df = job.messages(spark, source_log(tables_dir))
    with_worker_df = messages_df.withColumn(
        "worker_no", spark_partition_id() % parallelism
    )
    output_df = run_stream_to_sink(
        with_worker_df, "parallel", f"{_MESSAGE_SCHEMA}, worker_no int"
    )
    return select_outcomes(output_df, "record_id", "worker_no")


def stream_enrich_wall_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich one topic using wall-clock time, as in production.

    Returns the timestamps, IDs and sizes written to the sink, and whether each ID was generated
    by the job. All records in a micro-batch share the same timestamp.
    """
    messages_df = Job().messages(spark, source_log(tables_dir))
    flagged_df = messages_df.withColumn(
        "id_defaulted", is_object() & ~outline.has("message_id")
    )
    output_df = run_stream_to_sink(
        flagged_df, "wall-clock", f"{_MESSAGE_SCHEMA}, id_defaulted boolean"
    )
    return parse(output_df, "message").select(
        "record_id",
        *typed_fields(
            "enrichment_type string, processed_at string, processing_timestamp long"
        ),
        outline.get_member("message_id").alias("message_id_json"),
        "id_defaulted",
        *typed_fields("original_message_size long, enriched_message_size long"),
    )


def launch_with_unique_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job through the CLI entry point, generating unique default message IDs.

    With wall-clock time, all records in a micro-batch share a timestamp, so ``--unique-ids``
    appends each record's topic, partition and offset. Returns the sink's lines with either that
    ``id_suffix`` or the producer-supplied ID.
    """
    work_dir = new_folder(spark, "launch")
    sink = LineFolder(f"{work_dir}/sink")
    path_args = (
        f"--source-log={source_log(tables_dir).path}",
        f"--sink-folder={sink.path}",
    )
    launch(
        spark, [*path_args, f"--progress={work_dir}/progress", "--unique-ids", "--once"]
    )

    # The prefix identifies generated IDs, since producers cannot know the processing timestamp.
    id_prefix = json_text.concat(
        "msg_", outline.get_member("processing_timestamp"), "_"
    )
    message_id = outline.string("message_id")
    is_generated_id = message_id.startswith(id_prefix).eqNullSafe(True)
    is_enriched = outline.has_value("enrichment_type", ENRICHED)
    return parse(sink.read(spark), "message").select(
        *typed_fields("enrichment_type string, processing_timestamp long"),
        *typed_fields("original_message_size long"),
        when(~is_generated_id, outline.get_member("message_id")).alias("own_id_json"),
        when(is_generated_id, substr(message_id, length(id_prefix) + 1)).alias(
            "id_suffix"
        ),
        when(is_enriched, col("message")).alias("enriched_text"),
    )


def stream_enrich_wire_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich raw broker records and write each as a topic and a binary value.

    Keys and headers are dropped, and invalid UTF-8 bytes are replaced with U+FFFD. Returns the
    decoded sink records.
    """
    messages_df = Job(arrival_time_config()).messages(
        spark, table(tables_dir, "wire_records")
    )
    broker_records_df = wire.to_broker_records(messages_df, "wire_id")
    output_df = run_stream_to_sink(
        broker_records_df, "wire", "wire_id long, topic string, value binary"
    )
    decoded_df = output_df.withColumns(
        {"sink_topic": col("topic"), "message": wire.decode("value")}
    )
    return select_outcomes(decoded_df, "wire_id", "sink_topic")


def stream_custom_enricher(
    spark: SparkSession, tables_dir: str, enricher: Mapping[str, Column] | None = None
) -> DataFrame:
    """Enrich one topic and add the custom fields defined by ``enricher``.

    Custom fields are appended after the metadata, excluded from the recorded sizes and never
    added to error envelopes. The default adds one constant field.
    """
    enricher = {"custom_field": lit("custom_value")} if enricher is None else enricher
    messages_df = Job(arrival_time_config(enricher=enricher)).messages(
        spark, source_log(tables_dir)
    )
    return select_outcomes(
        run_stream_to_sink(messages_df, "custom", _MESSAGE_SCHEMA), "record_id"
    )


def stream_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mirror one topic to the sink without parsing its payloads.

    The sink uses Parquet to preserve nulls and line breaks.
    """
    messages_df = Job(enrich=False).messages(spark, source_log(tables_dir))
    output_df = run_stream_to_sink(
        messages_df, "forward", "record_id long, sink_topic string, message string"
    )
    return output_df.withColumnRenamed("message", "payload")


def stream_reenrich_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-enrich one job's output in a second, downstream job.

    Message IDs are preserved, while timestamps, topics and sizes are overwritten in place.
    Existing error envelopes are valid JSON objects, so they are enriched too.
    """
    job = Job(Enrichment(DEFAULT_SINK, "topic-d", clock=col("written_at")))
    messages_df = job.messages(spark, get_sink_table(tables_dir))
    return select_outcomes(
        run_stream_to_sink(messages_df, "chained", "sink_id long, message string"),
        "sink_id",
    )


def stream_dead_letter_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich every topic and route error envelopes to a dead-letter directory.

    Each envelope is stored with its topic, partition and offset so the producer can be traced.
    Returns both outputs, distinguished by the ``store`` column.
    """
    routed_df = routing.split_dead_letters(
        source_log(tables_dir).stream(spark), all_topics_config()
    )
    output_df = run_stream_to_sink(
        routed_df,
        "dead-letters",
        f"{_MESSAGE_WITH_OFFSET_SCHEMA}, kind string, store string",
        "store",
    )
    return select_outcomes(output_df, "record_id", "topic", "store", "kind")


def stream_route_by_action(
    spark: SparkSession, tables_dir: str, routes: Mapping[str, str] = ACTION_ROUTES
) -> DataFrame:
    """Route messages to sink topics by action, with one directory per topic.

    ``routes`` maps actions to topics, and unmapped actions go to the default sink. Consumers can
    then subscribe to just the actions they need.
    """
    source_df = source_log(tables_dir).stream(spark)
    routed_df = routing.route_by_field(source_df, all_topics_config(), "action", routes)
    output_df = run_stream_to_sink(
        routed_df, "routes", f"{_MESSAGE_SCHEMA}, sink_topic string", "sink_topic"
    )
    return select_outcomes(output_df, "record_id", "sink_topic")


def stream_oversize_guard(
    spark: SparkSession, tables_dir: str, limit_bytes: int = 8192
) -> DataFrame:
    """Quarantine messages that exceed the sink's size limit.

    A broker would reject them and stall the job. Returns the quarantined records with their
    sizes, and whether enrichment caused them to exceed ``limit_bytes``.
    """
    routed_df = routing.route_by_size(
        source_log(tables_dir).stream(spark), all_topics_config(), limit_bytes
    )
    size_schema = (
        "topic string, input_bytes long, output_bytes long, grew_past_limit boolean"
    )
    output_df = run_stream_to_sink(
        routed_df,
        "oversize",
        f"{_MESSAGE_SCHEMA}, {size_schema}, store string",
        "store",
    )
    return output_df.where(col("store") == "quarantine").drop("message", "store")


def stream_late_messages(
    spark: SparkSession, tables_dir: str, allowed_lateness_seconds: int = 3600
) -> DataFrame:
    """Route messages to on-time, late and undated directories.

    A message is late if it arrived more than ``allowed_lateness_seconds`` after its event time.
    Latency-sensitive consumers can skip late messages, which remain available to others.
    """
    source_df = source_log(tables_dir).stream(spark)
    routed_df = routing.route_by_delay(
        source_df, all_topics_config(), col("received_at"), allowed_lateness_seconds
    )
    schema = f"{_MESSAGE_SCHEMA}, topic string, delay_seconds long, sink_topic string"
    output_df = run_stream_to_sink(routed_df, "lanes", schema, "sink_topic")
    return output_df.drop("message").withColumnRenamed("sink_topic", "lane")


def stream_lookup_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich every topic and add the user's current tier and zone to each message.

    This avoids a join in downstream consumers. ``version_id`` is the profile version that was
    used, or null for an unknown user.
    """
    work_dir = new_folder(spark, "profiles")
    sink = AppendTable(spark, f"{work_dir}/sink", f"{_MESSAGE_SCHEMA}, version_id long")
    source_df = source_log(tables_dir).stream(spark)
    profiles_df = table(tables_dir, "user_profiles").scan(spark)
    drain(
        lookups.profile_writer(source_df, profiles_df, all_topics_config(), sink),
        f"{work_dir}/progress",
    )
    return select_outcomes(sink.read(), "record_id", "version_id")


def resume_from_commits(
    spark: SparkSession, tables_dir: str, consumer_group: str = "consumer-group"
) -> DataFrame:
    """Enrich only the records that ``consumer_group`` has not yet consumed.

    This lets the job replace an existing consumer without skipping or reprocessing records. Each
    partition starts at the group's last committed offset, or at the earliest offset if there is
    no commit.
    """
    work_dir = new_folder(spark, "takeover")
    sink = AppendTable(spark, f"{work_dir}/sink", _MESSAGE_WITH_OFFSET_SCHEMA)
    source_df = source_log(tables_dir).stream(spark)
    commits_df = table(tables_dir, "offset_commits").scan(spark)
    writer = lookups.takeover_writer(
        Job(all_topics_config()), source_df, commits_df, consumer_group, sink
    )
    drain(writer, f"{work_dir}/progress")
    return select_outcomes(
        sink.read(), "record_id", "topic", "partition_no", "offset_no"
    )


def stream_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the filtered job and count records by outcome.

    Each micro-batch is logged on completion. Returns the totals: ``received`` splits into
    ``enriched`` and ``failed``, and ``enriched`` into ``filtered`` and ``written``.
    """
    work_dir = new_folder(spark, "metrics")
    sink = AppendTable(spark, f"{work_dir}/sink", "message string")
    source_df = source_log(tables_dir).stream(spark, DEFAULT_SOURCE)
    job = Job(arrival_time_config(), Drop.ERROR_TEXT)
    drain(metrics.counting_writer(job, source_df, sink), f"{work_dir}/progress")
    return metrics.totals(sink)


def run_configured_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run one streaming job for each row of ``job_configs``.

    Returns each job's options with defaults applied, whether it finished or was rejected, and
    its input and output counts.
    """
    configs_df = table(tables_dir, "job_configs").scan(spark)
    work_dir = new_folder(spark, "configured")
    return configured.run_all(
        configs_df, source_log(tables_dir), arrival_time_config(), work_dir
    )
