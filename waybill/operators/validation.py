"""Validate messages against the user action schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, timestamp_seconds, when

from waybill.functions import outline
from waybill.operators.consume import typed_fields
from waybill.operators.parse import PARSED_COLUMNS, is_object, parse

ACTION_FIELDS = "user_id string, action string, amount double, session_duration long"


def validate_actions(records: DataFrame) -> DataFrame:
    """Add the typed action fields, ``event_time``, ``violations`` and ``valid``.

    ``violations`` is a comma-separated list of the required fields that are missing or have the
    wrong type. Unknown actions and extra keys are allowed.
    """
    event_time = timestamp_seconds(outline.event_seconds()).alias("event_time")
    typed = parse(records).select("*", *typed_fields(ACTION_FIELDS), event_time)
    action = col("action")
    violation_rules = {
        "user_id": coalesce("user_id", lit("")) == "",
        "action": coalesce(action, lit("")) == "",
        "timestamp": col("event_time").isNull(),
        "amount": (action == "purchase") & col("amount").isNull(),
        "session_duration": (action == "logout") & col("session_duration").isNull(),
    }
    violations = concat_ws(
        ",", *(when(rule, name) for name, rule in violation_rules.items())
    )
    return (
        typed.withColumn(
            "violations", when(is_object(), violations).otherwise("not_object")
        )
        .withColumn("valid", col("violations") == "")
        .drop(*PARSED_COLUMNS)
    )
