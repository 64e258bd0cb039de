"""Infer the schema of schemaless topics and detect schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    equal_null,
    explode_outer,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from waybill.functions import clock, codec, json_text, outline
from waybill.plans.lookup import Lookup
from waybill.plans.workspace import stage


def profile(objects: DataFrame) -> DataFrame:
    """Count values, and the messages that contain them, per topic, path and JSON type.

    Paths are JSON Pointers in which ``*`` stands for any array element. Top-level members are
    aggregated first, so that only distinct nested values have to be traversed.
    """
    members = objects.select(
        "topic", explode_outer(outline.lines()).alias("line")
    ).select(
        "topic",
        outline.line_key("line").alias("key"),
        outline.line_value("line").alias("value"),
    )
    json_type = json_text.type_name(col("value"), integer="integer", fraction="float")
    nested = when(col("json_type").isin("object", "array"), col("value")).alias(
        "nested"
    )
    counts = (
        members.withColumn("json_type", json_type)
        .groupBy("topic", "key", "json_type", nested)
        .count()
        .dropna(subset="key")
    )

    root_entry = struct(
        lit("").alias("path"), "json_type", lit(1).cast("long").alias("n")
    )
    path_counts = counts.withColumn("inner", codec.inner_paths("nested")).select(
        "topic", "key", "count", inline(array_append("inner", root_entry))
    )
    segment = json_text.replace(json_text.unquote(col("key")), "~", "~0")
    path = json_text.concat("/", json_text.replace(segment, "/", "~1"), col("path"))
    return path_counts.groupBy("topic", path.alias("path"), "json_type").agg(
        F.sum(col("count") * col("n")).alias("occurrences"),
        F.sum("count").alias("messages"),
    )


def detect_daily_drift(objects: DataFrame) -> DataFrame:
    """Find the top-level keys and types that ``appeared`` or ``vanished`` from day to day.

    Each UTC day of ``received_at`` is compared with the topic's previous day that has objects.
    """
    lines = objects.select(
        "topic",
        clock.utc_date("received_at").alias("day"),
        explode_outer(outline.lines()).alias("line"),
    )
    typed = lines.withColumn("value", outline.line_value("line")).select(
        "topic",
        "day",
        outline.line_key("line").alias("key"),
        when(col("line").isNotNull(), json_text.type_name(col("value"))).alias(
            "json_type"
        ),
    )
    # An empty object produces a row with a null key, so its day still counts as having objects.
    counts = stage(
        typed.groupBy("topic", "day", "key", "json_type").count(), "key-counts"
    )

    topic_window = Window.partitionBy("topic").orderBy("day")
    calendar = (
        counts.select("topic", "day")
        .distinct()
        .withColumns(
            {
                "day_before": lag("day").over(topic_window),
                "day_after": lead("day").over(topic_window),
            }
        )
    )
    daily_keys = Lookup(calendar, "topic", "day").attach(
        counts.dropna(), "inner", rereadable=True
    )

    key_window = Window.partitionBy("topic", "key", "json_type").orderBy("day")
    is_added = col("day_before").isNotNull() & ~equal_null("day_before", "seen_before")
    is_removed = ~equal_null("day_after", "seen_after")
    adjacent_days = {"seen_before": lag("day"), "seen_after": lead("day")}
    return (
        daily_keys.withColumns(
            {name: day.over(key_window) for name, day in adjacent_days.items()}
        )
        .withColumns(
            {
                "key_name": json_text.unquote(col("key")),
                "messages": col("count"),
                "appeared": when(is_added, col("day")),
                "vanished": when(is_removed, col("day_after")),
            }
        )
        .unpivot(
            ["topic", "key_name", "json_type", "messages"],
            ["appeared", "vanished"],
            "drift",
            "received_date",
        )
        .dropna(subset="received_date")
        .select("topic", "received_date", "key_name", "json_type", "drift", "messages")
    )
