"""Parse each payload once, so that downstream steps can query it with Column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from waybill.functions import codec, outline
from waybill.functions.outline import OUTLINE_COLUMN

KIND = "_kind"
ORIGINAL = "_original"
REASON = "_reason"
PARSED_COLUMNS = (KIND, OUTLINE_COLUMN, ORIGINAL, REASON)
PARSE_RESULT = "_reading"


def parse(records: DataFrame, payload: Column | str = "payload") -> DataFrame:
    """Add the payload's kind, its outline and, for non-objects, the error envelope values.

    The kind is ``object``, ``array``, ``scalar``, ``missing`` for null, or ``malformed`` for
    anything but exactly one RFC 8259 value. ``NaN`` and the infinities count as numbers.
    """
    return with_parse_result(records, codec.read(payload))


def with_parse_result(
    records: DataFrame, parse_result: Column, *extra_fields: str
) -> DataFrame:
    """Unpack a parse result struct from ``codec`` into the parsed columns."""
    names = (*PARSED_COLUMNS, *extra_fields)
    fields = {name: col(f"{PARSE_RESULT}.{name.removeprefix('_')}") for name in names}
    return (
        records.withColumn(PARSE_RESULT, parse_result)
        .withColumns(fields)
        .drop(PARSE_RESULT)
    )


def parse_objects(records: DataFrame, payload: Column | str = "payload") -> DataFrame:
    """Parse the records and keep those whose payload is a JSON object."""
    return parse(records, payload).where(is_object())


def is_object() -> Column:
    """Check whether a parsed payload is a JSON object, and can therefore be enriched."""
    return col(KIND) == "object"


def canonical_text() -> Column:
    """Return the canonical JSON of a parsed payload of any kind, or null if it isn't valid JSON."""
    return (
        when(is_object(), outline.text())
        .when(col(KIND) == "array", outline.text(brackets="[]"))
        .otherwise(col(OUTLINE_COLUMN))
    )


def starts_with_any(char_class: str, payload: str = "payload") -> Column:
    """Check whether the first non-whitespace character is in the regex class ``char_class``."""
    return col(payload).rlike(rf"\A[ \t\r\n]*+[{char_class}]")


def may_mention(*words: str, payload: str = "payload") -> Column:
    """Build a cheap pre-parse filter that is false only if no key or string has any of ``words``.

    The words must consist of ASCII letters, digits and ``_``, whose only alternative encoding
    in JSON is a ``\\u00..`` escape.
    """
    text = col(payload)
    condition = text.contains("\\u00")
    for word in words:
        condition = text.contains(word) | condition
    return condition
