"""Launch the enrichment job from command-line options."""

import argparse
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import SparkSession
from pyspark.sql.functions import concat_ws, uuid

from waybill.operators.enrich import Enrichment
from waybill.operators.filters import Drop
from waybill.sources import Source
from waybill.sources.folders import LineFolder, Table
from waybill.sources.kafka import Kafka
from waybill.sources.tables import SCHEMAS
from waybill.streaming.job import Job


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def add_options(parser: argparse.ArgumentParser) -> None:
    """Add the job's command-line options to ``parser``."""
    add_arg = parser.add_argument
    add_source_arg = parser.add_mutually_exclusive_group().add_argument
    add_arg(
        "--progress",
        required=True,
        help="shared folder in which the job saves its progress",
    )
    add_arg("--servers", default=Kafka.servers, help="Kafka bootstrap servers")
    add_arg("--group", default=Kafka.group, help="prefix of the Kafka consumer group")
    add_arg(
        "--kafka-option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a further option of the Kafka connector; may be repeated",
    )
    add_source_arg(
        "--source-folder", help="read JSON line files from here instead of Kafka"
    )
    add_source_arg(
        "--source-log", help="read a Parquet topic log from here instead of Kafka"
    )
    add_arg("--sink-folder", help="write JSON line files here instead of Kafka")
    add_arg("--source-topic", default=Enrichment.source_topic)
    add_arg("--sink-topic", default=Enrichment.sink_topic)
    add_arg("--drop", choices=[rule.value for rule in Drop], default=Drop.NOTHING.value)
    add_arg(
        "--parallelism",
        type=int,
        default=1,
        help="least number of tasks per micro-batch",
    )
    add_arg("--node", default=Enrichment.node, help="value of processing_node")
    add_arg(
        "--enrichment-version",
        default=Enrichment.version,
        help="value of enrichment_version",
    )
    add_arg("--time-zone", default=Enrichment.time_zone, help="zone of processed_at")
    add_arg(
        "--unique-ids",
        action="store_true",
        help="end default ids in the record's topic, partition and offset; for lines, in a UUID",
    )
    add_arg("--on-scalar", choices=["envelope", "fail"], default=Enrichment.on_scalar)
    add_arg(
        "--forward", action="store_true", help="copy payloads without enriching them"
    )
    add_arg("--name", help="name of the query in Spark's logs and progress reports")
    add_arg(
        "--interval",
        default=Job.interval,
        help="time between micro-batches, like '30 seconds'",
    )
    add_arg("--once", action="store_true", help="stop after what has already arrived")


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the job from parsed options and run it until it terminates."""
    kafka = Kafka(options.servers, options.group, dict(options.kafka_option))
    source = _build_file_source(options) or kafka
    sink = LineFolder(options.sink_folder) if options.sink_folder else kafka
    record_position = concat_ws("_", "topic", "partition_no", "offset_no")
    unique_suffix = uuid() if options.source_folder else record_position
    settings = Enrichment(
        options.source_topic,
        options.sink_topic,
        time_zone=options.time_zone,
        node=options.node,
        version=options.enrichment_version,
        id_suffix=unique_suffix if options.unique_ids else None,
        on_scalar=options.on_scalar,
    )
    job = Job(
        settings,
        Drop(options.drop),
        options.parallelism,
        enrich=not options.forward,
        name=options.name,
        interval=options.interval,
    )
    if options.once:
        job.run(spark, source, sink, options.progress)
        return
    # A keyboard interrupt is the normal way to stop a long-running stream.
    with suppress(KeyboardInterrupt):
        job.run(spark, source, sink, options.progress, endless=True)


def launch(spark: SparkSession, argv: Sequence[str]) -> None:
    """Parse ``waybill enrich`` arguments and run the job in the given Spark session."""
    parser = argparse.ArgumentParser(prog="waybill enrich")
    add_options(parser)
    run(spark, parser.parse_args(argv))


def _build_file_source(options: argparse.Namespace) -> Source | None:
    if options.source_log:
        return Table(options.source_log, SCHEMAS["source_messages"])
    return LineFolder(options.source_folder) if options.source_folder else None
