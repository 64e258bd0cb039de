"""Erase topic log records for users who no longer have a profile."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    inline,
    lit,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from waybill.functions import outline
from waybill.operators.parse import parse
from waybill.plans.lookup import Lookup, cached_lookup
from waybill.plans.workspace import scratch_folder, store

# Removal reasons in priority order; the first that applies is reported.
REASONS = ("field", "key", "mention")

_WORD = "[A-Za-z0-9_-]+"
_RECORD_KEY = ("log_name", "row_id", "topic")


class ErasureIncomplete(Exception):
    """Raised when a cleaned log still references a closed account."""


def erase_closed(
    logs: Mapping[str, DataFrame], profiles: DataFrame, folder: str
) -> DataFrame:
    """Write each log to ``folder/<log name>``, excluding the records of closed accounts.

    A log's first column is its row id. An account is closed if its id appears as a ``user_id``
    field or a ``record_key`` in any log, is non-empty, and has no profile. A record is removed if
    its ``field`` or ``key`` is such an id, or if it has no string ``user_id`` field and its raw
    payload has a whole-word ``mention`` of one, as envelopes and malformed payloads can.

    The cleaned logs are read back and verified. Temporary files containing user ids are deleted;
    the caller is responsible for deleting the input logs. Returns ``log_name``, ``row_id``,
    ``topic`` and ``reason`` for each removed record.
    """
    with scratch_folder(profiles.sparkSession, "erasure") as temp_dir:
        candidates = store(_extract_candidate_user_ids(logs), f"{temp_dir}/names")
        user_ids = (
            candidates.where(col("rank") < REASONS.index("mention"))
            .select("user_id")
            .distinct()
        )
        unmatched_ids = user_ids.join(
            profiles.select("user_id").distinct(), "user_id", "anti"
        )
        with cached_lookup(unmatched_ids, "user_id") as closed_ids:
            reason = lit(list(REASONS))[F.min("rank")].alias("reason")
            removals = (
                closed_ids.attach(candidates, "semi", rereadable=True)
                .groupBy(*_RECORD_KEY)
                .agg(reason)
            )
            removed = store(removals, f"{folder}/removed")
            cleaned = {
                name: store(_without(log, name, removed), f"{folder}/{name}")
                for name, log in logs.items()
            }
            remaining = closed_ids.attach(
                _extract_candidate_user_ids(cleaned), "semi", rereadable=True
            ).count()
    if remaining:
        raise ErasureIncomplete(
            f"The logs in {folder} still name closed accounts {remaining} times"
        )
    return removed


def _extract_candidate_user_ids(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return a row for each candidate ``user_id`` in each record, with its reason's ``rank``."""

    def build_candidate(reason: str, user_id: Column) -> Column:
        return struct(
            lit(REASONS.index(reason)).alias("rank"), user_id.alias("user_id")
        )

    def extract_from_log(name: str, log: DataFrame) -> DataFrame:
        key = col("record_key") if "record_key" in log.columns else lit("")
        ids = array(
            build_candidate("field", outline.string("user_id")),
            build_candidate("key", key),
        )
        tokens = array_distinct(regexp_extract_all("payload", lit(_WORD), 0))
        mentions = transform(tokens, lambda token: build_candidate("mention", token))
        needs_scan = (
            ~outline.has_string("user_id").eqNullSafe(True) & col("payload").isNotNull()
        )
        exploded = inline(when(needs_scan, concat(ids, mentions)).otherwise(ids))
        return parse(log).select(lit(name), log.columns[0], "topic", exploded)

    candidates = reduce(DataFrame.union, map(extract_from_log, logs, logs.values()))
    return candidates.toDF(*_RECORD_KEY, "rank", "user_id").where(col("user_id") != "")


def _without(log: DataFrame, name: str, removed: DataFrame) -> DataFrame:
    id_column = log.columns[0]
    removed_ids = removed.where(col("log_name") == name).select(
        col("row_id").alias(id_column)
    )
    return Lookup(removed_ids, id_column).attach(log, "anti", rereadable=True)
