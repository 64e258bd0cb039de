"""Build a topic lineage graph from the tags written by chained jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from waybill.functions import outline
from waybill.plans.workspace import stage_with_metrics


def links(parsed: DataFrame) -> DataFrame:
    """Count the records on each edge, from their ``source_topic`` to the topic containing them.

    ``destination_topic`` is ignored, since it may be wrong.
    """
    return (
        parsed.where(outline.has_string("source_topic"))
        .withColumns(
            {"from_topic": outline.string("source_topic"), "to_topic": col("topic")}
        )
        .groupBy("from_topic", "to_topic")
        .agg(count("*").alias("direct_records"))
    )


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every pair of topics connected by a path of ``links``, with the minimum ``hops``.

    A topic pairs with itself only on a cycle. Each iteration doubles the path length covered: a
    longer shortest path, up to twice that length, starts with one of exactly that length.
    """
    paths = edges.withColumn("hops", lit(1))
    max_hops = 1
    while True:
        paths, metrics = stage_with_metrics(paths, "lineage", longest=F.max("hops"))
        if (metrics["longest"] or 0) < max_hops:
            return paths.select("from_topic", "to_topic", "hops", "direct_records")
        prefixes = paths.where(col("hops") == max_hops).select(
            "from_topic", col("to_topic").alias("via")
        )
        suffixes = paths.select(col("from_topic").alias("via"), "to_topic", "hops")
        extended = (
            prefixes.join(suffixes, "via")
            .withColumn("hops", col("hops") + max_hops)
            .drop("via")
        )
        paths = (
            paths.unionByName(extended.withColumn("direct_records", lit(0)))
            .groupBy("from_topic", "to_topic")
            .agg(
                F.min("hops").alias("hops"),
                F.max("direct_records").alias("direct_records"),
            )
        )
        max_hops *= 2
