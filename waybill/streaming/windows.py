"""Windowed streaming aggregations, upserted into a table so that late records are counted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    timestamp_seconds,
    unix_date,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from waybill.functions import clock, outline
from waybill.operators.parse import is_object, parse
from waybill.plans.fence import pushdown_barrier
from waybill.sources.batch_tables import MergeTable


def action_totals(records: DataFrame, length: str = "1 hour") -> DataFrame:
    """Count messages and sum amounts per ``action`` and tumbling event-time window."""
    actions = (
        parse(records)
        .where(outline.has_string("action"))
        .select(
            outline.string("action").alias("action"),
            outline.number("amount").alias("amount"),
            timestamp_seconds(outline.event_seconds()).alias("event_time"),
        )
    )
    events = pushdown_barrier(actions, "event_time")
    totals = events.groupBy(window("event_time", length), "action").agg(
        count("*").alias("messages"),
        count("amount").alias("with_amount"),
        F.sum("amount").alias("total_amount"),
    )
    return _with_window_start(totals)


def error_rates(
    records: DataFrame, length: str = "1 hour", slide: str = "15 minutes"
) -> DataFrame:
    """Compute the fraction of invalid records per ``topic`` and sliding arrival-time window."""
    counts = (
        parse(records)
        .groupBy("topic", window("received_at", length, slide))
        .agg(count("*").alias("received"), count_if(~is_object()).alias("failed"))
    )
    return _with_window_start(
        counts.withColumn("error_rate", col("failed") / col("received"))
    )


def _with_window_start(totals: DataFrame) -> DataFrame:
    flattened = totals.withColumn("window", col("window.start"))
    return flattened.withColumnRenamed("window", "window_start")


class WindowTable:
    """The materialized result of a streaming aggregation by ``window_start`` and ``keys``.

    There is no watermark, because late records must always be counted, so the state holds one row
    per window and key. Each batch emits only the windows that it changed, and only the day
    partitions containing those windows are rewritten.
    """

    def __init__(self, totals: DataFrame, path: str, *keys: str):
        self._totals = totals
        self._keys = ["window_start", *keys]
        epoch_day = unix_date(clock.utc_date("window_start"))
        self.table = MergeTable(
            totals.sparkSession, path, totals.schema.simpleString(), epoch_day
        )

    def writer(self) -> DataStreamWriter:
        """Return a stream writer that upserts updated windows into the table."""
        return self._totals.writeStream.outputMode("update").foreachBatch(
            lambda updates, batch_id: self.table.upsert(batch_id, updates, self._keys)
        )

    def read(self) -> DataFrame:
        """Return the totals across all processed batches."""
        return self.table.read()
