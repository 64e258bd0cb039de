"""Configuration and helpers shared by the built-in jobs."""

from datetime import date
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from waybill.functions import clock
from waybill.operators.consume import with_outcome
from waybill.operators.enrich import DEFAULT_SINK, DEFAULT_SOURCE, Enrichment
from waybill.plans.workspace import new_folder
from waybill.sources.folders import RecordFolder, Table
from waybill.sources.tables import table
from waybill.streaming.run import drain

# Fixed processing date for records that have no timestamp.
REPLAY_DAY = date(2025, 3, 17)


def source_log(tables_dir: str) -> Table:
    """Return the table of source records awaiting enrichment."""
    return table(tables_dir, "source_messages")


def get_sink_table(tables_dir: str) -> Table:
    """Return the sink table written by a previous deployment."""
    return table(tables_dir, "sink_messages")


def read_main_route(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read a previous deployment's input and output records on the default topics."""
    sent = table(tables_dir, "sent_messages").read(spark, DEFAULT_SOURCE)
    return sent, get_sink_table(tables_dir).read(spark, DEFAULT_SINK)


def arrival_time_config(
    source_topic: str | Column = DEFAULT_SOURCE, **options
) -> Enrichment:
    """Build a config that timestamps records by arrival time, so reruns are deterministic."""
    return Enrichment(source_topic, clock=col("received_at"), **options)


def all_topics_config(**options) -> Enrichment:
    """Build an ``arrival_time_config`` that uses each record's own topic as its source."""
    return arrival_time_config(col("topic"), **options)


def replay_time_config(**options) -> Enrichment:
    """Build a config that timestamps every record with the start of ``REPLAY_DAY``."""
    return Enrichment(clock=clock.start_of_utc_day(REPLAY_DAY), **options)


def run_stream_to_sink(
    messages: DataFrame, label: str, schema: str, partition_by: str | None = None
) -> DataFrame:
    """Run a checkpointed stream into a new sink directory and return the sink's contents."""
    output_dir = new_folder(messages.sparkSession, label)
    sink = RecordFolder(f"{output_dir}/sink", schema, partition_by)
    drain(sink.writer(messages), f"{output_dir}/progress")
    return sink.read(messages.sparkSession)


def select_outcomes(sink_records: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus each record's enriched message or rejected payload."""
    return with_outcome(sink_records).select(*columns, "enriched_text", "rejected_text")


def load_sql_statement(job_name: str) -> str:
    """Load a job's equivalent DuckDB SQL, available for jobs that need no strict JSON parsing."""
    return files(__package__).joinpath(f"{job_name}.sql").read_text()
