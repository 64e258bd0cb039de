"""Jobs that reconcile a previous deployment's output against its input."""

from pyspark.sql import DataFrame, SparkSession

from waybill.jobs.common import read_main_route, get_sink_table
from waybill.operators import audit, delivery, lineage, sink_health
from waybill.operators.enrich import Enrichment
from waybill.operators.parse import parse


def _read_traced_route(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    sent, delivered = read_main_route(spark, tables_dir)
    return audit.with_trace_id(sent), audit.with_trace_id(delivered)


def enrichment_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a one-row reconciliation summary for the main route.

    Sent and delivered records are joined on ``trace_id``. The summary has their record counts
    and six error counts; a healthy job has no errors.
    """
    return audit.summarize(*_read_traced_route(spark, tables_dir), Enrichment())


def audit_changed_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List fields whose sent and delivered values differ, with both values.

    These are the details behind ``changed_fields`` in ``enrichment_audit``. Formatting
    differences, such as 1 versus 1.0, are ignored.
    """
    return audit.changed_fields(*_read_traced_route(spark, tables_dir))


def audit_recorded_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find delivered messages with incorrect size fields.

    Both sizes are recomputed from the sent payload and returned alongside the recorded values.
    """
    return audit.find_size_mismatches(*_read_traced_route(spark, tables_dir))


def audit_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile unparseable input against the error envelopes written for it.

    Returns each distinct payload with both counts and a status: ok, lost or extra.
    """
    return audit.reconcile_envelopes(*read_main_route(spark, tables_dir))


def audit_partition_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count out-of-order messages (delivered before an earlier one) per source partition.

    Consumers that rely on ordering need this to be 0. ``max_lead_micros`` is how long they would
    have to buffer.
    """
    return delivery.overtaking(*_read_traced_route(spark, tables_dir))


def delivery_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report daily enrichment latency.

    Returns the exact median, p95, p99 and maximum in milliseconds. ``negative`` counts the
    negative latencies caused by clock skew.
    """
    return delivery.latency_percentiles(*_read_traced_route(spark, tables_dir))


def message_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find IDs shared by different messages in a sink topic.

    A consumer that deduplicates on these IDs would lose data. ``default_form`` flags the IDs
    generated by enrichment.
    """
    return sink_health.find_id_collisions(get_sink_table(tables_dir).read(spark))


def envelope_reason_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank error envelope reasons per sink topic.

    Error positions are masked so that similar errors are grouped together. Each row includes a
    time range and a sample record for debugging.
    """
    return sink_health.count_envelope_reasons(get_sink_table(tables_dir).scan(spark))


def topic_lineage_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the transitive closure of the topic lineage graph.

    ``hops`` is the shortest path length. A topic that reaches itself is part of a cycle, in which
    messages loop indefinitely.
    """
    return lineage.transitive_closure(
        lineage.links(parse(get_sink_table(tables_dir).read(spark)))
    )
