"""Delivery latency and ordering metrics. Both inputs come from ``audit.with_trace_id``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    min_by,
    struct,
    try_subtract,
    unix_micros,
    unix_millis,
    when,
)

from waybill.functions import clock, outline
from waybill.plans import running
from waybill.plans.workspace import stage


def latency_percentiles(
    sent: DataFrame, delivered: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact daily latency percentiles, in ms from a trace's first send to its enrichment.

    Percentile p of n traces is the k-th smallest latency, where k = ceil(n * p / 100). It is
    derived from a cumulative latency histogram, so no single task has to process a whole day.
    """
    processed_ms = outline.integer("processing_timestamp").alias("processed_ms")
    traces = (
        sent.select("trace_id", "sent_at")
        .unionByName(
            delivered.select("trace_id", processed_ms), allowMissingColumns=True
        )
        .groupBy("trace_id")
        .agg(
            F.min("sent_at").alias("sent_at"),
            F.min("processed_ms").alias("processed_ms"),
        )
    )
    # If an extreme timestamp overflows the subtraction, use the timestamp itself as the latency.
    elapsed = coalesce(
        try_subtract("processed_ms", unix_millis("sent_at")), "processed_ms"
    )
    latencies = traces.dropna().select(
        clock.utc_date("sent_at").alias("sent_date"), elapsed.alias("latency")
    )
    histogram = stage(latencies.groupBy("sent_date", "latency").count(), "latencies")

    latency, count = col("latency"), col("count")
    ranked = running.with_running_aggregates(
        histogram, ["sent_date"], latency, faster=running.total(count)
    )
    rank_x100 = (col("faster") + count) * 100
    daily_total = col("faster_overall")
    return ranked.groupBy("sent_date").agg(
        F.sum(count).alias("traces"),
        F.sum(when(latency < 0, count).otherwise(0)).alias("negative"),
        *(
            F.min(when(rank_x100 >= daily_total * p, latency)).alias(f"p{p}_ms")
            for p in percentiles
        ),
        F.max(latency).alias("max_ms"),
    )


def overtaking(sent: DataFrame, delivered: DataFrame) -> DataFrame:
    """Count out-of-order messages per source partition: those written before a lower offset.

    Each trace counts once, using its first send and its earliest delivery.
    ``max_lead_micros`` is the longest time by which a message preceded one with a lower offset.
    """
    first_position = min_by(struct("partition_no", "offset_no"), "send_id")
    pairs = (
        sent.select("trace_id", "send_id", "partition_no", "offset_no")
        .unionByName(
            delivered.select("trace_id", "written_at"), allowMissingColumns=True
        )
        .groupBy("trace_id")
        .agg(
            first_position.alias("sent"),
            unix_micros(F.min("written_at")).alias("written"),
        )
        .dropna()
        .select("sent.*", "written")
    )
    # Break offset ties by write time, so that neither message counts as out of order.
    with_running_max = running.with_running_aggregates(
        stage(pairs, "pairs"),
        ["partition_no"],
        col("offset_no"),
        "written",
        slowest_before=running.running_max(col("written")),
    )
    lead_micros = greatest(col("slowest_before") - col("written"), lit(0))
    return with_running_max.groupBy("partition_no").agg(
        F.count("*").alias("pairs"),
        count_if(lead_micros > 0).alias("overtaking"),
        F.max(lead_micros).alias("max_lead_micros"),
    )
