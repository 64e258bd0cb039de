"""Batch jobs that read, classify and enrich individual records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    timestamp_seconds,
    unix_millis,
    when,
)

from waybill.functions import clock, outline
from waybill.jobs.common import all_topics_config, select_outcomes, source_log
from waybill.operators import archive, filters
from waybill.operators.enrich import (
    METADATA_KEYS,
    OVERWRITTEN_KEYS,
    Enrichment,
    enrich,
    find_overwrites,
    with_enriched_message,
    with_envelope_fields,
    with_message,
    with_metadata,
)
from waybill.operators.parse import (
    KIND,
    PARSED_COLUMNS,
    canonical_text,
    is_object,
    may_mention,
    parse_objects,
    parse,
)
from waybill.operators.profiles import with_profile_asof
from waybill.operators.validation import validate_actions
from waybill.plans.workspace import new_folder, store
from waybill.sources import wire
from waybill.sources.tables import table


def decode_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the values of raw broker records as UTF-8 text.

    ``valid_utf8`` is false if invalid bytes were replaced, which suggests that the producer uses
    a different encoding.
    """
    return (
        table(tables_dir, "wire_records")
        .scan(spark)
        .select(
            "wire_id",
            "payload",
            wire.is_well_formed("value_bytes").alias("valid_utf8"),
            octet_length("value_bytes").cast("long").alias("byte_count"),
        )
    )


def classify_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each payload as an object, array, scalar, malformed or missing.

    Only objects can be enriched; for those, ``key_count`` is the number of distinct top-level
    keys.
    """
    key_count = when(is_object(), outline.key_count())
    return parse(source_log(tables_dir).read(spark)).select(
        "record_id", col(KIND).alias("kind"), key_count.alias("key_count")
    )


def canonical_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalise the whitespace, escapes and numbers of every valid JSON payload.

    Sink output and the recorded message sizes are based on this canonical form.
    """
    parsed_df = parse(source_log(tables_dir).read(spark)).dropna(
        subset=outline.OUTLINE_COLUMN
    )
    canonical_df = parsed_df.select(
        "record_id", canonical_text().alias("canonical_text")
    )
    return canonical_df.withColumn(
        "canonical_size", octet_length("canonical_text").cast("long")
    )


def enrich_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the enrichment metadata for each JSON object as columns.

    This allows analysis without parsing JSON. The message ID is returned as JSON text because a
    producer-supplied ID may be of any type.
    """
    valid_df = parse_objects(source_log(tables_dir).read(spark))
    columns = (
        "message_id_json" if key == "message_id" else key for key in METADATA_KEYS
    )
    return with_metadata(valid_df, all_topics_config(sink_topic="enriched")).select(
        "record_id", *columns
    )


def error_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the error envelope fields, as columns, for each record that is not a JSON object.

    Together with ``enrich_messages`` this covers every record exactly once.
    """
    source_df = source_log(tables_dir).read(spark)
    invalid_df = parse(source_df).where(~is_object())
    envelopes_df = with_envelope_fields(
        invalid_df, all_topics_config(sink_topic="enriched")
    )
    return envelopes_df.drop(*source_df.drop("record_id").columns, *PARSED_COLUMNS)


def exact_error_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the serialised error envelopes, for consumers that match on their exact text.

    ``error_details`` holds the JSON parser's error message with line, column and character
    position. Its wording is the same across Python versions.
    """
    invalid_df = parse(source_log(tables_dir).read(spark)).where(~is_object())
    wrapped_df = with_envelope_fields(
        with_message(invalid_df, all_topics_config()), all_topics_config()
    )
    envelopes_df = wrapped_df.select(
        "record_id",
        col(KIND).alias("kind"),
        "error_details",
        col("message").alias("envelope_text"),
    )
    return store(envelopes_df, new_folder(spark, "envelopes"))


def local_time_stamps(
    spark: SparkSession, tables_dir: str, time_zone: str = "America/New_York"
) -> DataFrame:
    """Return the two processing timestamps written by a job configured with ``time_zone``.

    ``processed_at`` is local time, including daylight saving, while ``processing_timestamp`` is
    in epoch milliseconds and independent of the time zone.
    """
    return (
        source_log(tables_dir)
        .scan(spark)
        .select(
            "record_id",
            clock.format_iso_timestamp("received_at", time_zone).alias("processed_at"),
            unix_millis("received_at").alias("processing_timestamp"),
        )
    )


def unique_message_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign message IDs that are safe to use as deduplication keys.

    Missing IDs are generated from the arrival time, topic, partition and offset, so they are
    unique and deterministic across reruns. Producer-supplied IDs are preserved.
    """
    id_suffix = concat_ws("_", "topic", "partition_no", "offset_no")
    valid_df = parse_objects(source_log(tables_dir).read(spark))
    return with_metadata(valid_df, all_topics_config(id_suffix=id_suffix)).select(
        "record_id",
        "message_id_json",
        (~outline.has("message_id")).alias("id_assigned"),
    )


def metadata_overwrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the payload fields that enrichment would overwrite.

    Returns one row per record and key that collides with a metadata key, with the old and new
    values.
    """
    candidates_df = (
        source_log(tables_dir).read(spark).where(may_mention(*OVERWRITTEN_KEYS))
    )
    overwrites_df = find_overwrites(parse_objects(candidates_df), all_topics_config())
    return overwrites_df.select(
        "record_id", "key_name", "old_json", "new_json", "changed"
    )


def filter_false_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the error filter's false positives: valid messages that it would drop.

    ``cause`` indicates whether ``"error"`` matched a key, a value or a string suffix.
    """
    might_match = may_mention("error") | col("topic").endswith("error")
    candidates_df = parse_objects(source_log(tables_dir).read(spark).where(might_match))
    dropped_df = filters.find_false_drops(
        with_enriched_message(candidates_df, all_topics_config())
    )
    return dropped_df.select("record_id", "topic", "cause")


def validate_action_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate records and partition them into typed user actions and quarantined records.

    Quarantined records retain their raw payload. Returns all records with their typed fields and
    any ``violations``.
    """
    is_valid = col("valid")
    fields = ("user_id", "action", "event_time", "amount", "session_duration")
    validated_df = validate_actions(source_log(tables_dir).read(spark)).select(
        "record_id",
        *fields,
        "valid",
        "violations",
        when(~is_valid, col("payload")).alias("payload"),
        when(is_valid, "actions").otherwise("quarantine").alias("store"),
    )
    return store(validated_df, new_folder(spark, "validated"), "store").drop(
        "payload", "store"
    )


def enrich_json_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich the JSON in ``events.props``, as an example of a source other than a topic log.

    The other columns are passed through and not added to the message. The event time is used as
    the processing time, falling back to the Unix epoch if it is null.
    """
    processing_time = coalesce(
        clock.from_naive_utc(col("ts")), timestamp_seconds(lit(0))
    )
    events_df = table(tables_dir, "events").read(spark)
    enriched_df = enrich(
        events_df,
        Enrichment("events", "events-enriched", processing_time),
        payload="props",
    )
    return select_outcomes(
        enriched_df, "event_id", "user_id", "event_type", "value", "enrichment_type"
    )


def enrich_with_profile_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each message to the profile version that was valid at its event time.

    Use this as-of join for historical data, where the current profile could assign the wrong
    tier to past actions.
    """
    profiles_df = table(tables_dir, "user_profiles").scan(spark)
    return with_profile_asof(
        parse_objects(source_log(tables_dir).read(spark)), profiles_df, "record_id"
    )


def backfill_enriched_table(
    spark: SparkSession, tables_dir: str, reprocess_date: date = date(2025, 3, 9)
) -> DataFrame:
    """Backfill a date-partitioned archive of all messages, then reprocess ``reprocess_date``.

    The second pass uses a different processing node, so the result shows which rows it overwrote.
    """
    source_df = source_log(tables_dir).read(spark)
    daily_archive = archive.DailyArchive(spark, new_folder(spark, "backfill"))
    daily_archive.backfill(source_df, all_topics_config())
    daily_archive.redo_day(
        source_df, all_topics_config(node="taskmanager-2"), reprocess_date
    )
    return select_outcomes(
        daily_archive.table.read(), "record_id", "processed_date", "processing_node"
    )


def enrich_in_partition_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write an enriched log that preserves the source order within each partition.

    ``sink_offset`` numbers each partition's messages consecutively from 0 in source offset order,
    even if the source offsets have gaps.
    """
    source_df = source_log(tables_dir).scan(spark)
    output_dir = new_folder(spark, "ordered")
    output_df = archive.write_in_partition_order(
        source_df, all_topics_config(), output_dir
    )
    return select_outcomes(
        output_df, "record_id", "topic", "partition_no", "sink_offset"
    )


def enrich_fail_on_scalar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich each topic all or nothing, treating a bare JSON scalar as fatal.

    Returns per topic what was written, or the first record that has to be dealt with.
    """
    source_df = source_log(tables_dir).read(spark)
    output_dir = new_folder(spark, "strict")
    return archive.write_by_topic(
        source_df, all_topics_config(on_scalar="fail"), output_dir
    )
