"""Recover messages that were lost, or were batched or encoded by mistake."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    length,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    split,
    when,
    xxhash64,
    zeroifnull,
)

from waybill.functions import codec, outline
from waybill.functions.outline import OUTLINE_COLUMN
from waybill.operators import audit
from waybill.operators.consume import envelopes
from waybill.operators.enrich import (
    DEFAULT_SINK,
    DEFAULT_SOURCE,
    ENRICHED,
    ENVELOPE_ERROR,
    OVERWRITTEN_KEYS,
    Enrichment,
    with_enriched_message,
)
from waybill.operators.parse import (
    KIND,
    PARSED_COLUMNS,
    is_object,
    parse_objects,
    starts_with_any,
    parse,
    with_parse_result,
)
from waybill.operators.repair import repair
from waybill.plans import running
from waybill.plans.workspace import stage, store
from waybill.sources.folders import Table


def find_lost_messages(sent_records: DataFrame, sink_records: DataFrame) -> DataFrame:
    """Return the first sent record, parsed, of each trace that has no parseable delivery."""
    sent = audit.with_trace_id(sent_records).select(
        "trace_id", "send_id", OUTLINE_COLUMN
    )
    delivered = audit.with_trace_id(sink_records).select("trace_id").distinct()
    lost = audit.get_first_sends(sent).join(
        delivered.hint("shuffle_merge"), "trace_id", "left_anti"
    )
    return lost.withColumnRenamed("sent_outline", OUTLINE_COLUMN)


def redeliver(sent_records: DataFrame, sink: Table, settings: Enrichment) -> None:
    """Enrich the messages that are missing from the topic log ``sink`` and append them to it.

    Missing messages are determined from the log itself, so reruns are idempotent, even after a
    partial failure. New records reference their source in ``send_id``. They are distributed over
    the log's partitions, with ids and offsets above all existing ones, assigned in send order.
    """
    spark = sent_records.sparkSession
    lost = stage(
        find_lost_messages(sent_records, sink.read(spark, settings.sink_topic)), "lost"
    )
    position_columns = ("sink_id", "partition_no", "offset_no")
    first_id, num_partitions, first_offset = (
        sink.scan(spark)
        .select(*(zeroifnull(F.max(name) + 1) for name in position_columns))
        .first()
    )
    with_topic = lost.withColumn("topic", lit(settings.sink_topic))
    numbered = running.with_running_aggregates(
        with_topic, ["topic"], col("send_id"), number=running.total(lit(1))
    )
    with_enriched_message(numbered, settings).select(
        (first_id + col("number")).alias("sink_id"),
        "topic",
        pmod(xxhash64("trace_id"), lit(max(num_partitions, 1))).alias("partition_no"),
        (first_offset + col("number")).alias("offset_no"),
        settings.now().alias("written_at"),
        col("message").alias("payload"),
        "send_id",
    ).write.mode("append").parquet(sink.path)


def restore_originals(sink_records: DataFrame) -> DataFrame:
    """Undo enrichment: add each enriched message's ``source_topic`` and ``restored_text``.

    An id in the default format is also removed, unless the recorded size shows that the producer
    sent it. ``status`` indicates how reliable the restored text is:

    - ``verified``: its size matches the recorded input size.
    - ``envelope``: a downstream job enriched an error envelope. The text is the envelope's
      unparseable payload, which may be null.
    - ``chained``: the input was already enriched, and the recorded size is consistent with that.
      This verifies only the last job, and assumes that node names have equal length.
    - ``altered``: producer values were overwritten, or the message was modified later.
    """
    enriched = parse(sink_records).where(outline.has_value("enrichment_type", ENRICHED))
    stripped = enriched.withColumns(
        {
            "source_topic": outline.string("source_topic"),
            "_recorded": outline.integer("original_message_size"),
            "_chained": _has_size_of_chained_message(),
            OUTLINE_COLUMN: outline.drop_keys(OVERWRITTEN_KEYS),
        }
    )
    size_matches = outline.size().eqNullSafe(col("_recorded"))
    id_was_added = (
        outline.get_member("message_id").rlike(r'\A"msg_-?\d++"\z') & ~size_matches
    )
    restored = when(id_was_added, outline.drop_keys(["message_id"])).otherwise(
        col(OUTLINE_COLUMN)
    )
    status = (
        when(size_matches, "verified")
        .when(
            outline.has_value("error", ENVELOPE_ERROR)
            & outline.has("original_message"),
            "envelope",
        )
        .when(col("_chained"), "chained")
        .otherwise("altered")
    )
    envelope_payload = when(
        col("status") == "envelope", outline.string("original_message")
    )
    return (
        stripped.withColumn(OUTLINE_COLUMN, restored)
        .withColumn("status", status)
        .withColumn("restored_text", envelope_payload.otherwise(outline.text()))
        .drop("_recorded", "_chained", *PARSED_COLUMNS)
    )


def _has_size_of_chained_message() -> Column:
    """Check whether the enriched size counts the last two keys, meaning the input had them."""
    topics = {
        "source_topic": f'"{DEFAULT_SOURCE}"',
        "destination_topic": f'"{DEFAULT_SINK}"',
    }
    last_keys = ("enriched_message_size", "processing_node")

    def size_without(*keys: str) -> Column:
        return octet_length(
            outline.drop_keys([*topics, *keys])
        ) + outline.serialized_length(topics)

    def count_digits(number: Column) -> Column:
        return length(number.cast("string"))

    # The overwritten size was between these two bounds, and may have had one digit fewer.
    recorded = outline.integer("enriched_message_size")
    min_size = size_without(*last_keys)
    return (size_without() - recorded).between(
        0, count_digits(recorded) - count_digits(min_size)
    )


def extract_enclosed_objects(envelope_records: DataFrame) -> DataFrame:
    """Parse the intact objects in each ``original_message`` and add a 1-based ``item_no``.

    After one leading byte order mark is stripped, the text may be an object, an array of
    messages, or newline-delimited messages.
    """
    text = regexp_replace("original_message", "\\A\ufeff", "")
    kind = col(KIND)
    items = (
        when(kind == "object", array(text))
        .when(kind == "array", outline.lines())
        .when(kind == "malformed", split(text, "\n"))
    )
    columns = [name for name in envelope_records.columns if name != "original_message"]
    exploded = parse(envelope_records, text).select(
        *columns, posexplode(items).alias("item_no", "_item")
    )
    return (
        parse_objects(exploded, "_item")
        .withColumn("item_no", col("item_no") + 1)
        .drop("_item")
    )


def replay_envelopes(
    sink_records: DataFrame, settings: Enrichment, sink_path: str, quarantine_path: str
) -> DataFrame:
    """Enrich and write the objects from ``extract_enclosed_objects``, and return the written rows.

    Envelopes with no recoverable objects are copied unchanged to ``quarantine_path``.
    """
    original = outline.string("original_message").alias("original_message")
    staged = stage(
        envelopes(sink_records).select(*sink_records.columns, original), "envelopes"
    )
    enriched = with_enriched_message(
        extract_enclosed_objects(staged.drop("payload")), settings
    )
    recovered = store(enriched.select("sink_id", "item_no", "message"), sink_path)
    recovered_ids = recovered.select("sink_id").distinct().hint("shuffle_merge")
    unrecoverable = staged.join(recovered_ids, "sink_id", "left_anti").drop(
        "original_message"
    )
    unrecoverable.write.parquet(quarantine_path)
    return recovered


def unwrap(records: DataFrame) -> DataFrame:
    """Return the records with a JSON string payload, parsed after decoding all its ``layers``."""
    candidates = records.where(starts_with_any('"'))
    return with_parse_result(candidates, codec.peel("payload"), "layers").where(
        col("layers") > 0
    )


def rescue(records: DataFrame) -> DataFrame:
    """Recover objects from non-object payloads, with a 1-based ``item_no`` and a ``method``.

    A payload is ``unwrapped`` if it is an encoded string, then ``split`` into its outermost
    objects, ignoring surrounding text, and each object is ``repaired`` if it is malformed.
    ``method`` lists the steps that were needed.
    """
    non_objects = parse(records).where(~is_object())
    columns = records.drop("payload").columns
    fragments = non_objects.withColumn("_split", codec.split_objects("payload")).select(
        *columns,
        when(col("_split.layers") > 0, "unwrapped").alias("_unwrapped"),
        when(~col("_split.whole"), "split").alias("_split"),
        posexplode("_split.pieces").alias("item_no", "payload"),
    )
    fragments = stage(fragments, "pieces")

    def select_objects(parsed: DataFrame, last_step: str | None) -> DataFrame:
        method = concat_ws(",", "_unwrapped", "_split", lit(last_step)).alias("method")
        item_no = (col("item_no") + 1).alias("item_no")
        return parsed.where(is_object()).select(
            *columns, OUTLINE_COLUMN, item_no, method
        )

    return select_objects(parse(fragments), None).union(
        select_objects(repair(fragments), "repaired")
    )
