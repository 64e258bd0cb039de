"""Deduplicate producer retries in a stream."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, concat_ws, sha2, unhex, when

from waybill.functions import outline
from waybill.operators.parse import may_mention, parse


def drop_retries(
    records: DataFrame, unique_by: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Parse records and deduplicate those with a string ``message_id`` by topic and payload.

    Retries can arrive arbitrarily late, so state never expires. It holds one SHA-256 digest per
    message, so start the query inside ``run.state_on_disk``. Records that can't contain an ID
    bypass both the shuffle and the state store. Adds ``own_message_id``.

    The ``unique_by`` columns identify a record within a topic. For Kafka, use partition and offset.
    """
    may_have_id = may_mention("message_id").eqNullSafe(True)
    # If a candidate has no ID, include its position in the key so it is never deduplicated.
    position = concat_ws("/", *unique_by)
    dedup_key = concat_ws(
        ":",
        when(outline.has_string("message_id"), "").otherwise(position),
        F.hex("topic"),
        "payload",
    )
    candidates = parse(records.where(may_have_id))
    deduplicated = (
        candidates.withColumn("_digest", unhex(sha2(dedup_key, 256)))
        .where(_is_first_in_batch("_digest"))
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )
    combined = deduplicated.unionByName(parse(records.where(~may_have_id)))
    return combined.withColumn("own_message_id", outline.string("message_id"))


def _is_first_in_batch(digest_column: str) -> Column:
    """Flag the first occurrence of each digest within an Arrow batch.

    Streaming deduplication has no map-side step, so millions of retries of one message would all
    go to a single task. Filtering on this flag before the shuffle reduces that skew.
    """

    def is_first(digests: pa.Array) -> pa.Array:
        mask = np.zeros(len(digests), bool)
        mask[np.unique(digests.dictionary_encode().indices, return_index=True)[1]] = (
            True
        )
        return pa.array(mask)

    return arrow_udf(is_first, "boolean").asNondeterministic()(digest_column)
