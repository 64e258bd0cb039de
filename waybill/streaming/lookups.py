"""Streaming jobs that join against a lookup table of any size.

The table is read once, when the job starts. The join runs per micro-batch, so that a table too
large to broadcast can be filtered to the batch's join keys, and hot keys can be salted.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import DataStreamWriter

from waybill.functions import outline
from waybill.operators.enrich import Enrichment, with_message
from waybill.operators.parse import parse
from waybill.operators.partitions import PARTITION_KEY, latest_commits
from waybill.operators.profiles import attribute_columns, newest
from waybill.plans.lookup import Lookup, cached_lookup
from waybill.plans.workspace import cached
from waybill.sources.batch_tables import AppendTable
from waybill.sources.kafka import Kafka
from waybill.streaming.job import Job

# Maximum number of starting offsets pushed down to the scan. A join applies the rest.
MAX_PUSHDOWN_OFFSETS = 256

# The Kafka connector's sentinel for starting a partition at its earliest offset.
_EARLIEST_OFFSET = -2


def profile_writer(
    records: DataFrame, profiles: DataFrame, settings: Enrichment, sink: AppendTable
) -> DataStreamWriter:
    """Return a stream writer that enriches messages with their user's latest profile attributes.

    A user without a profile gets nulls. The profile's ``version_id`` is available to the sink.
    """
    profile_lookup = Lookup(newest(profiles), "user_id")
    attributes = {name: col(name) for name in attribute_columns(profiles)}
    profile_settings = replace(settings, enricher={**settings.enricher, **attributes})

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with _join_lookup(batch, profile_lookup) as joined:
            sink.append(batch_id, with_message(joined, profile_settings))

    with_user_id = (
        parse(records).withColumn("user_id", outline.string("user_id")).drop("payload")
    )
    return with_user_id.writeStream.foreachBatch(write_batch)


def takeover_writer(
    job: Job, records: DataFrame, commits: DataFrame, group: str, sink: AppendTable
) -> DataStreamWriter:
    """Return a stream writer that runs a job on a stored log from a consumer group's last commits.

    Partitions with no committed offset are read from their earliest record. The offsets are
    pushed down to the scan, which skips fully consumed row groups.
    """
    start_offsets = Lookup(_committed_offsets(commits, group), *PARTITION_KEY)
    is_unconsumed = col("next_offset").isNull() | (
        col("offset_no") >= col("next_offset")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with _join_lookup(batch, start_offsets) as joined:
            sink.append(batch_id, job.transform(joined.where(is_unconsumed)))

    return records.where(
        _offset_pushdown_filter(start_offsets.rows)
    ).writeStream.foreachBatch(write_batch)


def takeover_broker(
    broker: Kafka, partition_counts: Mapping[str, int], commits: DataFrame, group: str
) -> Kafka:
    """Return a Kafka source that starts at a consumer group's last committed offsets.

    The connector requires a starting offset for every partition it reads, so ``partition_counts``
    must cover each subscribed topic. Partitions without a commit start at their earliest offset.
    """
    start_offsets = {
        topic: dict.fromkeys(range(n), _EARLIEST_OFFSET)
        for topic, n in partition_counts.items()
    }
    committed = _committed_offsets(
        commits.where(col("topic").isin(list(start_offsets))), group
    )
    for topic, partition, offset in committed.toLocalIterator():
        if partition in start_offsets[topic]:
            start_offsets[topic][partition] = offset
    return replace(
        broker, options={**broker.options, "startingOffsets": json.dumps(start_offsets)}
    )


def _committed_offsets(commits: DataFrame, group: str) -> DataFrame:
    return latest_commits(commits.where(col("group_name") == group)).drop("group_name")


def _offset_pushdown_filter(start_offsets: DataFrame) -> Column:
    """Build a pushdown predicate that skips consumed records in the highest-offset partitions."""
    predicates = defaultdict(list)
    for topic, partition, offset in start_offsets.orderBy(desc("next_offset")).take(
        MAX_PUSHDOWN_OFFSETS
    ):
        predicates[topic].append(
            (col("partition_no") != partition) | (col("offset_no") >= offset)
        )
    topic_filters = (
        (col("topic") != topic) | reduce(and_, clauses)
        for topic, clauses in predicates.items()
    )
    return reduce(and_, topic_filters, lit(True))


@contextmanager
def _join_lookup(batch: DataFrame, lookup: Lookup) -> Iterator[DataFrame]:
    """Yield the batch joined with the lookup table.

    The full table is shuffled only if both it and the batch's keys are too large to broadcast.
    """
    if lookup.fits_broadcast:
        yield lookup.attach(batch)
        return
    with cached(batch), cached_lookup(
        batch.select(*lookup.keys).distinct(), *lookup.keys
    ) as batch_keys:
        if not batch_keys.fits_broadcast:
            yield lookup.attach(batch, rereadable=True)
            return
        with cached_lookup(
            batch_keys.attach(lookup.rows, "semi"), *lookup.keys
        ) as filtered_lookup:
            yield filtered_lookup.attach(batch, rereadable=True)
