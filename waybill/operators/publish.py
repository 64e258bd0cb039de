"""Serialize typed rows as JSON messages."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, when

from waybill.functions import json_text, outline
from waybill.operators.enrich import Enrichment, with_metadata
from waybill.operators.parse import PARSED_COLUMNS, parse


def as_objects(df: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """Convert each row to a parsed object. ``keys`` maps JSON keys, in order, to column names.

    Null columns are omitted; nulls inside structs, arrays and maps are kept.
    """
    members = [
        when(
            col(name).isNotNull(),
            json_text.concat(
                json.dumps(key),
                ":",
                json_text.encode(col(name), df.schema[name].dataType),
            ),
        )
        for key, name in keys.items()
    ]
    return parse(df, json_text.concat("{", concat_ws(",", *members), "}"))


def publish(df: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """Add ``payload``: the row as one line of canonical JSON (see ``as_objects``)."""
    return (
        as_objects(df, keys).withColumn("payload", outline.text()).drop(*PARSED_COLUMNS)
    )


def enrich_rows(
    df: DataFrame, keys: Mapping[str, str], settings: Enrichment
) -> DataFrame:
    """Add, as columns, the metadata that the rows would get if published and then enriched."""
    return with_metadata(as_objects(df, keys), settings).drop(*PARSED_COLUMNS)
