"""Summaries of a topic's traffic: sizes, distinct users, arrival gaps and samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    octet_length,
    percentile_approx,
    row_number,
    unix_micros,
    xxhash64,
)

from waybill.functions import clock, outline
from waybill.operators.enrich import Enrichment, with_enriched_message, with_metadata
from waybill.operators.parse import KIND, parse
from waybill.plans.lookup import Lookup
from waybill.plans.workspace import stage

# 2 ** 14 registers give a standard error below 1%.
_SKETCH_BITS = 14
# Approximate percentiles have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000


def size_overhead(objects: DataFrame, settings: Enrichment) -> DataFrame:
    """Report actual and recorded sizes before and after enrichment, per topic and UTC day."""
    enriched = with_enriched_message(with_metadata(objects, settings), settings)
    sized = enriched.withColumn("bytes", octet_length("message").cast("long"))
    return (
        sized.groupBy("topic", clock.utc_date("received_at").alias("received_date"))
        .agg(
            count("*").alias("messages"),
            F.sum(octet_length("payload")).alias("input_bytes"),
            F.sum("original_message_size").alias("original_size"),
            F.sum("enriched_message_size").alias("enriched_size"),
            F.sum("bytes").alias("output_bytes"),
            F.max("bytes").alias("max_output_bytes"),
        )
        .withColumn("growth", col("output_bytes") / col("input_bytes"))
    )


def size_quantiles(
    objects: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the canonical message size per topic, using a mergeable summary."""
    quantiles = [percentile / 100 for percentile in percentiles]
    topic_stats = objects.groupBy("topic").agg(
        count("*").alias("messages"),
        F.max(outline.size()).alias("max_size"),
        percentile_approx(outline.size(), quantiles, _RANK_ACCURACY).alias(
            "size_estimate"
        ),
    )
    pairs = arrays_zip(lit(list(percentiles)).alias("percentile"), "size_estimate")
    estimates = topic_stats.select("topic", "messages", "max_size", inline(pairs))
    return estimates.select(
        "topic", "percentile", "messages", "max_size", "size_estimate"
    )


def daily_user_sketches(parsed: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of users and count their ``messages``, per topic and UTC day.

    Sketches can be merged across days and topics later without rereading the messages.
    """
    # Use the quoted id, because the sketch would ignore an empty string.
    sketch = hll_sketch_agg(outline.get_member("user_id"), _SKETCH_BITS)
    return (
        parsed.where(outline.has_string("user_id"))
        .groupBy("topic", clock.utc_date("received_at").alias("received_date"))
        .agg(count("*").alias("messages"), sketch.alias("sketch"))
    )


def estimate_distinct_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct users per topic from ``daily_user_sketches``."""
    cumulative = Window.partitionBy("topic").orderBy("received_date")
    return sketches.select(
        "topic",
        "received_date",
        "messages",
        hll_sketch_estimate("sketch").alias("day_users"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative)).alias(
            "users_to_date"
        ),
    )


def find_arrival_gaps(records: DataFrame, threshold_seconds: int) -> DataFrame:
    """Find gaps between consecutive arrivals in a topic that exceed ``threshold_seconds``.

    Such a gap cannot fit inside a time bucket of that length, so only the first and last arrival
    of each bucket need sorting, regardless of the topic's volume.
    """
    if threshold_seconds < 1:
        raise ValueError(
            f"A silence lasts at least one second, not {threshold_seconds}"
        )
    bucket = floor(unix_micros("received_at") / (threshold_seconds * 1_000_000))
    buckets = records.groupBy("topic", bucket).agg(
        F.min("received_at").alias("silent_until"), F.max("received_at").alias("last")
    )
    previous_arrival = lag("last").over(Window.partitionBy("topic").orderBy("last"))
    gap_micros = unix_micros("silent_until") - unix_micros("silent_from")
    return (
        buckets.select("topic", previous_arrival.alias("silent_from"), "silent_until")
        .withColumn("silent_seconds", gap_micros / 1_000_000)
        .where(col("silent_seconds") > threshold_seconds)
    )


def sample_by_kind(records: DataFrame, per_group: int, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``per_group`` records for each topic and payload kind.

    Records are ranked by a hash of their id, so the sample depends on the seed and not on row
    order. Each task shuffles only its top-ranked records per group.
    """
    keys = ["topic", "kind"]
    kinds = stage(
        parse(records).select("record_id", "topic", col(KIND).alias("kind")), "kinds"
    )
    window = Window.partitionBy(*keys).orderBy(
        xxhash64(lit(seed), "record_id"), "record_id"
    )
    ranked = kinds.withColumn("pick_no", row_number().over(window))
    sizes = kinds.groupBy(*keys).agg(count("*").alias("group_records"))
    sampled = Lookup(
        ranked.where(col("pick_no") <= per_group).join(sizes, keys), "record_id"
    )
    return sampled.attach(
        records.select("record_id", "payload"), "inner", rereadable=True
    ).select(*keys, "pick_no", "group_records", "record_id", "payload")
