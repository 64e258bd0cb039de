"""Detect and clean up data quality problems in sink topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    regexp_replace,
    struct,
    when,
)

from waybill.functions import outline
from waybill.operators.audit import with_trace_id
from waybill.operators.consume import envelopes
from waybill.operators.parse import parse


def deduplicate_deliveries(sink_records: DataFrame) -> DataFrame:
    """Keep the earliest record of each topic and ``trace_id``, and count its ``copies``.

    Records without a trace id are all kept. ``message_id`` is ignored because default ids collide.
    """
    records = parse(sink_records).withColumn("trace_id", outline.string("trace_id"))
    fallback_key = when(col("trace_id").isNull(), col("sink_id"))
    earliest = min_by(struct("sink_id", "payload"), struct("written_at", "sink_id"))
    return (
        records.groupBy("topic", "trace_id", fallback_key)
        .agg(earliest.alias("first"), count("*").alias("copies"))
        .select("first.sink_id", "topic", "trace_id", "first.payload", "copies")
    )


def find_id_collisions(sink_records: DataFrame) -> DataFrame:
    """Find message ids shared by multiple traces in a topic, and flag those that look generated."""
    per_trace = (
        with_trace_id(sink_records)
        .where(outline.has_string("message_id"))
        .groupBy("topic", outline.string("message_id").alias("message_id"), "trace_id")
        .count()
    )
    return (
        per_trace.groupBy("topic", "message_id")
        .agg(F.sum("count").alias("records"), count("*").alias("traces"))
        .where(col("traces") > 1)
        .withColumn("default_form", col("message_id").rlike(r"\Amsg_[0-9]+\z"))
    )


def count_envelope_reasons(sink_records: DataFrame) -> DataFrame:
    """Count error envelopes by topic and reason, with the numbers in a reason masked as ``N``."""
    details = coalesce(outline.string("error_details"), lit(""))
    return (
        envelopes(sink_records)
        .groupBy("topic", regexp_replace(details, "[0-9]+", "N").alias("reason"))
        .agg(
            count("*").alias("envelopes"),
            count_distinct(outline.string("original_message")).alias(
                "distinct_messages"
            ),
            F.min("written_at").alias("first_seen"),
            F.max("written_at").alias("last_seen"),
            F.min("sink_id").alias("example_sink_id"),
        )
    )
