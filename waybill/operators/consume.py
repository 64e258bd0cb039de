"""Read messages back into typed columns."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_count, regexp_extract, when
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from waybill.functions import json_text, outline
from waybill.functions.reuse import reused
from waybill.operators.enrich import ENRICHED, ENVELOPE
from waybill.operators.parse import is_object, may_mention, parse

_READERS_BY_TYPE = {
    StringType(): outline.string,
    LongType(): outline.integer,
    DoubleType(): outline.number,
}


def typed_fields(schema: str) -> list[Column]:
    """Extract a parsed record's top-level fields, declared in ``schema`` as string, long or double.

    A value of another JSON type yields null in that column only. Values are never coerced.
    """
    fields = StructType.fromDDL(schema)
    unsupported = [
        field.name for field in fields if field.dataType not in _READERS_BY_TYPE
    ]
    if unsupported:
        raise ValueError(
            f"Fields must be string, long or double: {', '.join(unsupported)}"
        )
    return [
        _READERS_BY_TYPE[field.dataType](field.name).alias(field.name)
        for field in fields
    ]


def form() -> Column:
    """Classify a parsed sink record as ``enriched``, ``envelope``, ``other`` or ``unreadable``."""
    return (
        when(~is_object(), "unreadable")
        .when(outline.has_value("enrichment_type", ENRICHED), "enriched")
        .when(outline.has_value("enrichment_type", ENVELOPE), "envelope")
        .otherwise("other")
    )


def envelopes(records: DataFrame) -> DataFrame:
    """Return the sink's parsed error envelopes. A prefilter avoids parsing most other records."""
    candidates = parse(records.where(may_mention(ENVELOPE)))
    return candidates.where(outline.has_value("enrichment_type", ENVELOPE))


def with_outcome(messages: DataFrame) -> DataFrame:
    """Classify each ``message`` written by this library, without parsing the enriched ones.

    Adds ``enrichment_type``, ``processed_at``, ``enriched_text`` (the message, unless it is an
    envelope) and ``rejected_text`` (the payload inside an envelope).
    """
    return messages.withColumns(_outcome_columns())


@reused
def _outcome_columns() -> dict[str, Column]:
    message = col("message")
    # In canonical JSON, only a top-level member can directly precede the final brace.
    is_envelope = message.endswith(f', "enrichment_type": {json.dumps(ENVELOPE)}}}')
    original = json_text.decode(message, "original_message string")["original_message"]

    prefix = '"processed_at": "'
    occurs_once = regexp_count(message, lit(prefix)) == 1
    processed_at = when(
        occurs_once, regexp_extract(message, f'{prefix}([^"]*)', 1)
    ).otherwise(json_text.decode(message, "processed_at string")["processed_at"])
    return {
        "enrichment_type": when(is_envelope, ENVELOPE).otherwise(ENRICHED),
        "processed_at": processed_at,
        "enriched_text": when(~is_envelope, message),
        "rejected_text": when(is_envelope, original),
    }
