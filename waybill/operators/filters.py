"""Filter serialized messages before they are written to the sink."""

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from waybill.plans.fence import pushdown_barrier

ERROR_WORD = '"error"'


class Drop(Enum):
    """Policy for which messages a job excludes from its sink."""

    NOTHING = "nothing"
    # Invalid records only.
    ENVELOPES = "envelopes"
    # Every message containing ERROR_WORD: all envelopes, but also some valid messages.
    ERROR_TEXT = "error-text"


def mentions_error() -> Column:
    """Check whether the serialized ``message`` contains ``"error"``, including the quotes."""
    return col("message").contains(ERROR_WORD)


def drop_error_text(messages: DataFrame) -> DataFrame:
    """Drop the messages that contain ``"error"``, including the quotes."""
    return pushdown_barrier(messages, "message").where(~mentions_error())


def find_false_drops(enriched: DataFrame) -> DataFrame:
    """Return the enriched messages that ``drop_error_text`` would drop, each with its ``cause``.

    The cause is ``key`` or ``value`` if a key or value at any depth is exactly ``"error"``.
    Otherwise it is ``suffix``: a string ends with an escaped quote followed by ``error``.
    """
    message = col("message")
    cause = (
        when(message.rlike(rf"(?<!\\){ERROR_WORD}:"), "key")
        .when(message.rlike(rf"(?<!\\){ERROR_WORD}"), "value")
        .otherwise("suffix")
    )
    return (
        pushdown_barrier(enriched, "message")
        .where(mentions_error())
        .withColumn("cause", cause)
    )
