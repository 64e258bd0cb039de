"""Route each message to one of several destinations.

Each operator enriches raw records and adds a column that names the destination. Write the result
to a ``RecordFolder`` partitioned by that column, or to Kafka, which routes by ``sink_topic``.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, unix_seconds, when

from waybill.functions import outline
from waybill.operators.enrich import Enrichment, with_enriched_message, with_message
from waybill.operators.parse import KIND, is_object, parse_objects, parse


def split_dead_letters(records: DataFrame, settings: Enrichment) -> DataFrame:
    """Add ``kind`` and ``store``: ``main`` for enriched messages, otherwise ``dead_letter``."""
    store = when(is_object(), "main").otherwise("dead_letter")
    return with_message(parse(records), settings).withColumns(
        {"store": store, "kind": col(KIND)}
    )


def route_by_field(
    records: DataFrame, settings: Enrichment, key: str, routes: Mapping[str, str]
) -> DataFrame:
    """Add ``sink_topic``: the route for the string value of ``key``, or ``settings.sink_topic``.

    Each message's lineage metadata records its actual destination.
    """
    route = coalesce(
        *(
            when(outline.has_value(key, value), topic)
            for value, topic in routes.items()
        ),
        lit(settings.sink_topic),
    )
    routed = parse(records).withColumn("sink_topic", route)
    return with_message(routed, replace(settings, sink_topic=col("sink_topic")))


def route_by_size(
    records: DataFrame, settings: Enrichment, limit_bytes: int
) -> DataFrame:
    """Add ``store`` to the objects: ``quarantine`` if oversized after enrichment, else ``sink``."""
    size_columns = {"input_bytes": "payload", "output_bytes": "message"}
    sized = with_enriched_message(parse_objects(records), settings).withColumns(
        {
            name: octet_length(source).cast("long")
            for name, source in size_columns.items()
        }
    )
    exceeds_limit = col("output_bytes") > limit_bytes
    return sized.withColumns(
        {
            "store": when(exceeds_limit, "quarantine").otherwise("sink"),
            "grew_past_limit": exceeds_limit & (col("input_bytes") <= limit_bytes),
        }
    )


def route_by_delay(
    records: DataFrame, settings: Enrichment, arrival: Column, allowed_seconds: int
) -> DataFrame:
    """Add ``delay_seconds`` to the objects, and ``sink_topic``: on_time, late or undated.

    The delay is measured from the message's event time to its ``arrival``. Unlike a watermark,
    it doesn't depend on other records, so routing is deterministic on replay.
    """
    delay = col("delay_seconds")
    route = when(delay.isNull(), "undated").when(delay > allowed_seconds, "late")
    routed = (
        parse_objects(records)
        .withColumn("delay_seconds", unix_seconds(arrival) - outline.event_seconds())
        .withColumn("sink_topic", route.otherwise("on_time"))
    )
    return with_enriched_message(
        routed, replace(settings, sink_topic=col("sink_topic"))
    )
