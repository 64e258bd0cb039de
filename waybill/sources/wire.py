"""Encoding and decoding between broker record bytes and message text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, is_valid_utf8, make_valid_utf8


def decode(value: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD so they never fail a job."""
    return make_valid_utf8(_as_string(value))


def is_well_formed(value: Column | str) -> Column:
    """Check whether ``value`` is valid UTF-8, so that ``decode`` would replace nothing."""
    return is_valid_utf8(_as_string(value))


def to_broker_records(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert messages to broker records with ``topic`` and binary ``value``; no key or headers."""
    value = col("message").cast("binary")
    return messages.select(
        *passthrough_cols, col("sink_topic").alias("topic"), value.alias("value")
    )


def _as_string(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("string")
