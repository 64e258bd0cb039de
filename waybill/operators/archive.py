"""Write enriched history to tables partitioned by day, by topic, or by source partition."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from waybill.functions import clock
from waybill.operators.enrich import Enrichment, with_message
from waybill.operators.parse import KIND, is_object, starts_with_any, parse
from waybill.operators.partitions import PARTITION_KEY
from waybill.plans import running
from waybill.plans.lookup import Lookup
from waybill.plans.workspace import store
from waybill.sources.batch_tables import PartitionedTable


class DailyArchive:
    """A table of every record's message, partitioned by UTC arrival date."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "record_id long, processing_node string, message string, processed_date date"
        self.table = PartitionedTable(spark, path, schema, "processed_date")

    def backfill(self, records: DataFrame, settings: Enrichment) -> None:
        """Enrich the records and overwrite only the partitions for their arrival dates."""
        messages = with_message(parse(records), settings).select(
            "record_id",
            when(is_object(), settings.node).alias("processing_node"),
            "message",
            clock.utc_date("received_at").alias("processed_date"),
        )
        self.table.replace(messages)

    def redo_day(self, records: DataFrame, settings: Enrichment, day: date) -> None:
        """Run ``backfill`` for only the records that arrived on ``day``."""
        received_at = col("received_at")
        start = clock.start_of_utc_day(day)
        end = clock.start_of_utc_day(day + timedelta(days=1))
        self.backfill(
            records.where((received_at >= start) & (received_at < end)), settings
        )


def write_in_partition_order(
    records: DataFrame, settings: Enrichment, path: str
) -> DataFrame:
    """Write each source partition's messages in offset order, numbered from 0 without gaps.

    As in a broker's log, a partition is a directory of numbered segments. Each segment is sorted
    and written by one task, so a partition of any size is written in parallel and read in order.
    """
    numbered = running.with_running_aggregates(
        records,
        PARTITION_KEY,
        col("offset_no"),
        "record_id",
        sink_offset=running.total(lit(1)),
    )
    messages = with_message(parse(numbered), settings).select(
        "record_id",
        *PARTITION_KEY,
        "sink_offset",
        "message",
        _folder_name(),
        col(running.BLOCK).alias("segment"),
    )
    partition_by = ("source_topic", "partition_no", "segment")
    return store(
        messages.sortWithinPartitions(*partition_by, "sink_offset"), path, *partition_by
    )


def write_by_topic(records: DataFrame, settings: Enrichment, path: str) -> DataFrame:
    """Enrich each topic independently into its own directory and return a per-topic report.

    In strict mode, a topic containing a bare scalar is marked ``failed``: it writes nothing, and
    ``blocking_record_id`` is its first offending record. Failed topics are found up front by
    parsing the few payloads that could be scalars, so the rest can be written in one pass.
    """
    candidates = records.where(
        lit(settings.on_scalar == "fail") & ~starts_with_any(r"{\[")
    )
    scalars = parse(candidates).where(col(KIND) == "scalar")
    first_scalar_id = F.min("record_id").alias("blocking_record_id")
    failed_topics = Lookup(scalars.groupBy("topic").agg(first_scalar_id), "topic")

    allowed = failed_topics.attach(records, "left_anti", rereadable=True)
    messages = with_message(parse(allowed), settings).select(
        "record_id", "topic", is_object().alias("enriched"), "message", _folder_name()
    )
    written = store(messages, path, "source_topic").select("topic", "enriched")
    blocking_id = F.min("blocking_record_id")
    return (
        written.unionByName(failed_topics.rows, allowMissingColumns=True)
        .groupBy("topic")
        .agg(
            when(blocking_id.isNull(), "finished").otherwise("failed").alias("outcome"),
            blocking_id.alias("blocking_record_id"),
            count_if("enriched").alias("enriched_written"),
            count_if(~col("enriched")).alias("envelopes_written"),
        )
    )


def _folder_name() -> Column:
    """Copy the topic into a partition column, since directory names don't preserve all strings."""
    return col("topic").alias("source_topic")
