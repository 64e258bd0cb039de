"""Reconcile the records sent to a job with the records it delivered.

Records are matched on a caller-supplied key, never on position. The operators take the output of
``with_trace_id``; sent records have a ``send_id`` and delivered ones a ``sink_id``. Each side is
aggregated to one row per trace before the two are combined, or is joined through a ``Lookup``,
so retries and duplicates never cause a join explosion.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    count,
    count_if,
    equal_null,
    explode,
    least,
    lit,
    min_by,
    size,
    transform,
    when,
    zeroifnull,
)

from waybill.functions import clock, codec, json_text, outline
from waybill.functions.outline import OUTLINE_COLUMN
from waybill.operators.consume import envelopes
from waybill.operators.enrich import (
    ENRICHED,
    METADATA_KEYS,
    OVERWRITTEN_KEYS,
    Enrichment,
    with_metadata,
)
from waybill.operators.parse import is_object, parse
from waybill.plans.fence import pushdown_barrier
from waybill.plans.lookup import Lookup

FAULTS = ("lost", "extra", "changed_fields", "null_metadata", "wrong_tags", "bad_sizes")


class AuditFailed(Exception):
    """Raised when the delivered messages don't match the expected enrichment of the sent ones."""


def with_trace_id(records: DataFrame, key: str = "trace_id") -> DataFrame:
    """Parse records, keep those whose top-level ``key`` is a string, and add it as ``trace_id``."""
    keyed = parse(records).where(outline.has_string(key))
    return pushdown_barrier(
        keyed.withColumn("trace_id", outline.string(key)), "trace_id"
    )


def get_first_sends(sent: DataFrame) -> DataFrame:
    """Return each trace's first ``send_id`` and ``sent_outline``, and its count of ``sends``."""
    return sent.groupBy("trace_id").agg(
        F.min("send_id").alias("send_id"),
        min_by(OUTLINE_COLUMN, "send_id").alias("sent_outline"),
        count("*").alias("sends"),
    )


def summarize(sent: DataFrame, delivered: DataFrame, settings: Enrichment) -> DataFrame:
    """Return one row with counts of ``sent`` and ``delivered`` records and each of ``FAULTS``."""
    first_sends = Lookup(get_first_sends(sent), "trace_id")
    metadata_checks = {
        "null_metadata": _lacks_metadata(),
        "wrong_tags": ~_has_tags(settings),
        "bad_sizes": ~_has_plausible_sizes(),
    }
    checks = ("changed_fields", *metadata_checks)
    checked = delivered.select("trace_id", OUTLINE_COLUMN).withColumns(metadata_checks)
    per_trace = (
        first_sends.attach(_prune_for_join(checked, first_sends))
        .withColumn("_unmatched", _unmatched_lines())
        .select(
            "trace_id",
            "sends",
            _any_field_changed().alias("changed_fields"),
            *metadata_checks,
        )
        .groupBy("trace_id", "sends")
        .agg(
            count("*").alias("delivered"),
            *(count_if(name).alias(name) for name in checks),
        )
        .withColumn("matched", least("delivered", zeroifnull("sends")))
    )
    send_counts = first_sends.rows.select(col("sends").alias("sent"))
    totals = per_trace.unionByName(send_counts, allowMissingColumns=True).agg(
        *(
            zeroifnull(F.sum(n)).alias(n)
            for n in ("sent", "delivered", "matched", *checks)
        )
    )
    lost, extra = (col(side) - col("matched") for side in ("sent", "delivered"))
    return totals.select(
        "sent", "delivered", lost.alias("lost"), extra.alias("extra"), *checks
    )


def verify(sent: DataFrame, delivered: DataFrame, settings: Enrichment) -> None:
    """Raise ``AuditFailed`` if ``summarize`` reports any fault."""
    counts = summarize(sent, delivered, settings).first()
    faults = {name: counts[name] for name in FAULTS if counts[name]}
    if faults:
        raise AuditFailed(
            f"{counts.sent} sent, {counts.delivered} delivered, faults: {faults}"
        )


def changed_fields(sent: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return one row for each sent field that is missing or changed in a delivered record."""
    first_sends = Lookup(get_first_sends(sent), "trace_id")
    pruned = _prune_for_join(
        delivered.select("sink_id", "trace_id", OUTLINE_COLUMN), first_sends
    )
    joined = first_sends.attach(pruned, "inner")
    key = outline.line_key("_line")
    candidates = joined.withColumn("_line", explode(_unmatched_lines())).select(
        "sink_id",
        json_text.unquote(key).alias("key_name"),
        "send_id",
        outline.line_value("_line").alias("sent_json"),
        outline.get_member_by_column(key).alias("delivered_json"),
    )
    return candidates.where(
        ~codec.equal("sent_json", "delivered_json").eqNullSafe(True)
    )


def find_size_mismatches(sent: DataFrame, delivered: DataFrame) -> DataFrame:
    """Recompute both sizes from the sent payload and ``processed_at``, and return mismatches."""
    recorded = delivered.select(
        "sink_id",
        "trace_id",
        clock.parse_iso_timestamp(outline.string("processed_at")).alias("stamp"),
        outline.integer("original_message_size").alias("recorded_original"),
        outline.integer("enriched_message_size").alias("recorded_enriched"),
    )
    first_sends = Lookup(
        get_first_sends(sent).withColumnRenamed("sent_outline", OUTLINE_COLUMN),
        "trace_id",
    )
    joined = first_sends.attach(
        pushdown_barrier(recorded, "stamp").dropna(subset="stamp"), "inner"
    )
    sizes = with_metadata(joined, Enrichment(clock=col("stamp"))).select(
        "sink_id",
        "send_id",
        col("original_message_size").alias("expected_original"),
        "recorded_original",
        col("enriched_message_size").alias("expected_enriched"),
        "recorded_enriched",
    )
    return pushdown_barrier(sizes, "expected_enriched").where(
        ~equal_null("expected_original", "recorded_original")
        | ~equal_null("expected_enriched", "recorded_enriched")
    )


def reconcile_envelopes(sent_records: DataFrame, sink_records: DataFrame) -> DataFrame:
    """Return the sent count, envelope count and verdict for each invalid payload.

    These records have no trace id, so this takes raw records and matches on the full payload.
    """
    invalid = parse(sent_records).where(~is_object()).select("payload", lit(True))
    wrapped = envelopes(sink_records).select(
        outline.string("original_message"), lit(False)
    )
    counts = (
        invalid.union(wrapped)
        .toDF("original_message", "was_sent")
        .groupBy("original_message")
        .agg(
            count_if("was_sent").alias("sent_count"),
            count_if(~col("was_sent")).alias("envelope_count"),
        )
    )
    count_diff = col("sent_count") - col("envelope_count")
    verdict = (
        when(count_diff == 0, "ok").when(count_diff > 0, "lost").otherwise("extra")
    )
    return counts.withColumn("verdict", verdict)


def _prune_for_join(delivered: DataFrame, first_sends: Lookup) -> DataFrame:
    """Drop metadata before a shuffle join, since it is most of a message and is never compared."""
    if first_sends.fits_broadcast:
        return delivered
    return delivered.withColumn(OUTLINE_COLUMN, outline.drop_keys(OVERWRITTEN_KEYS))


def _unmatched_lines() -> Column:
    """Return the sent members that weren't delivered verbatim. Only these need comparing."""
    expected = outline.lines(outline.drop_keys(OVERWRITTEN_KEYS, "sent_outline"))
    return array_except(expected, outline.lines())


def _any_field_changed() -> Column:
    def build_json_array(get_value) -> Column:
        # A missing key shortens the array, so the arrays compare unequal.
        values = array_join(transform("_unmatched", get_value), ",")
        return when(size("_unmatched") > 0, json_text.concat("[", values, "]"))

    sent_values = build_json_array(lambda line: outline.line_value(line))
    delivered_values = build_json_array(
        lambda line: outline.get_member_by_column(outline.line_key(line))
    )
    return codec.equal(sent_values, delivered_values).eqNullSafe(False)


def _lacks_metadata() -> Column:
    nulls = lit([f'"{key}": null' for key in METADATA_KEYS])
    return size(array_except(outline.lines(keys=METADATA_KEYS), nulls)) < len(
        METADATA_KEYS
    )


def _has_tags(settings: Enrichment) -> Column:
    return (
        outline.string("source_topic").eqNullSafe(settings.source_topic)
        & outline.string("destination_topic").eqNullSafe(settings.sink_topic)
        & outline.has_value("enrichment_version", settings.version)
        & outline.has_value("enrichment_type", ENRICHED)
    )


def _has_plausible_sizes() -> Column:
    original = outline.integer("original_message_size")
    return (
        (original > 0) & (original < outline.integer("enriched_message_size"))
    ).eqNullSafe(True)
