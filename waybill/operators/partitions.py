"""Reports on topic log partitions and the offsets that consumer groups committed in them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    bitwise_not,
    bool_or,
    call_function,
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    nvl2,
    octet_length,
    shiftleft,
    shiftright,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from waybill.plans import running
from waybill.plans.lookup import Lookup
from waybill.plans.workspace import stage

PARTITION_KEY = ("topic", "partition_no")

_OFFSET_BUCKET_BITS = 12


def latest_commits(commits: DataFrame) -> DataFrame:
    """Return the last committed ``next_offset`` per group and partition, even after a rewind."""
    latest_offset = max_by("next_offset", struct("committed_at", "commit_id"))
    return commits.groupBy("group_name", *PARTITION_KEY).agg(
        latest_offset.alias("next_offset")
    )


def backlog(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Report the unconsumed record count and oldest arrival per consumer group and partition.

    A group is reported for every partition of the topics in which it has committed; where it
    has no commit, all records are unconsumed. To avoid joining records to groups, records are
    aggregated between committed offsets and each group's backlog comes from the running totals.
    """
    positions = stage(latest_commits(commits), "positions")
    boundaries = positions.select(*PARTITION_KEY, col("next_offset").alias("offset_no"))
    ranges = stage(_aggregate_offset_ranges(records, boundaries), "backlog-steps")
    backlogs = _backlog_at_offsets(ranges).withColumnRenamed("offset_no", "next_offset")

    partition_totals = ranges.groupBy(*PARTITION_KEY).agg(
        F.sum("records").alias("records"), F.min("oldest").alias("oldest")
    )
    subscriptions = positions.select("group_name", "topic").distinct()
    committed = positions.join(backlogs, [*PARTITION_KEY, "next_offset"])
    return (
        subscriptions.join(partition_totals.where(col("records") > 0), "topic")
        .join(committed, ["group_name", *PARTITION_KEY], "left")
        .select(
            "group_name",
            *PARTITION_KEY,
            "next_offset",
            nvl2("next_offset", "backlog", "records").alias("backlog"),
            nvl2("next_offset", "oldest_waiting", "oldest").alias("oldest_waiting"),
        )
    )


def rewinds(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Find the commits that rewound a consumer group, and count the records it rereads.

    Among commits with the same timestamp, only the one with the highest id takes effect. ``reread``
    counts the records from ``next_offset`` (inclusive) to ``previous_offset`` (exclusive). It is
    the difference between the backlogs at those offsets, which avoids joining commits to records.
    """
    consumer_key = ["group_name", *PARTITION_KEY]
    effective_commits = commits.groupBy(*consumer_key, "committed_at").agg(
        F.max("commit_id").alias("commit_id"),
        max_by("next_offset", "commit_id").alias("next_offset"),
    )
    history = running.with_running_aggregates(
        stage(effective_commits, "commits"),
        consumer_key,
        unix_micros("committed_at"),
        previous=running.running_max(struct("committed_at", "next_offset")),
    )
    previous = col("previous.next_offset")
    rewind_commits = history.where(col("next_offset") < previous).select(
        "commit_id",
        *consumer_key,
        "committed_at",
        previous.alias("previous_offset"),
        "next_offset",
    )

    both_offsets = explode(array("previous_offset", "next_offset"))
    boundaries = stage(rewind_commits, "rewinds").withColumn("offset_no", both_offsets)
    ranges = stage(
        _aggregate_offset_ranges(
            records, boundaries.select(*PARTITION_KEY, "offset_no")
        ),
        "rewind-steps",
    )
    backlogs = Lookup(_backlog_at_offsets(ranges), *PARTITION_KEY, "offset_no")
    return (
        backlogs.attach(boundaries, "inner", rereadable=True)
        .groupBy(*rewind_commits.columns)
        .agg((F.max("backlog") - F.min("backlog")).alias("reread"))
    )


def _backlog_at_offsets(ranges: DataFrame) -> DataFrame:
    """Return the count and earliest arrival of the records at or above each boundary offset.

    ``ranges`` is the output of ``_aggregate_offset_ranges``.
    """
    cumulative = running.with_running_aggregates(
        ranges,
        PARTITION_KEY,
        bitwise_not("offset_no"),
        records_above=running.total(col("records")),
        oldest_above=running.least(col("oldest")),
    )
    return cumulative.where("is_mark").select(
        *PARTITION_KEY,
        "offset_no",
        (col("records") + col("records_above")).alias("backlog"),
        least("oldest", "oldest_above").alias("oldest_waiting"),
    )


def _aggregate_offset_ranges(records: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Aggregate records per offset bucket, or per offset in buckets that contain a boundary."""
    bucket = shiftleft(
        shiftright("offset_no", _OFFSET_BUCKET_BITS), _OFFSET_BUCKET_BITS
    ).alias("stretch")
    boundary_buckets = boundaries.select(
        *PARTITION_KEY, bucket, lit(True).alias("has_mark")
    ).distinct()
    bucketed = Lookup(boundary_buckets, *PARTITION_KEY, "stretch").attach(
        records.select(*PARTITION_KEY, "offset_no", "received_at", bucket),
        rereadable=True,
    )
    return (
        bucketed.withColumn("offset_no", nvl2("has_mark", "offset_no", "stretch"))
        .unionByName(boundaries, allowMissingColumns=True)
        .groupBy(*PARTITION_KEY, "offset_no")
        .agg(
            count("received_at").alias("records"),
            F.min("received_at").alias("oldest"),
            bool_or(col("stretch").isNull()).alias("is_mark"),
        )
    )


def report_partition_load(records: DataFrame) -> DataFrame:
    """Report each partition's records, bytes, load versus the topic mean, gaps and hottest key."""
    per_key = records.groupBy(*PARTITION_KEY, "record_key").agg(
        count("*").alias("records"),
        F.sum(zeroifnull(octet_length("payload"))).alias("bytes"),
    )
    # Negate the count so that min() picks the most records, breaking ties by the smallest key.
    rank = struct((-col("records")).alias("negated"), "record_key")
    loads = per_key.groupBy(*PARTITION_KEY).agg(
        F.sum("records").alias("records"),
        F.sum("bytes").alias("payload_bytes"),
        F.min(when(col("record_key").isNotNull(), rank)).alias("top"),
    )
    return loads.join(_count_offset_gaps(records), list(PARTITION_KEY)).select(
        *PARTITION_KEY,
        "records",
        "payload_bytes",
        (col("records") / avg("records").over(Window.partitionBy("topic"))).alias(
            "load_ratio"
        ),
        "missing_offsets",
        col("top.record_key").alias("top_key"),
        zeroifnull(-col("top.negated")).alias("top_key_records"),
    )


def _count_offset_gaps(records: DataFrame) -> DataFrame:
    """Count missing offsets per partition. Used offsets are shuffled as 64-bit bitmaps."""
    offset = col("offset_no")
    bit = call_function(
        "shiftleft", lit(1).cast("long"), offset.bitwiseAND(63).cast("int")
    )
    bitmap_stats = records.groupBy(*PARTITION_KEY, shiftright(offset, 6)).agg(
        bit_count(bit_or(bit)).alias("used"),
        F.min(offset).alias("low"),
        F.max(offset).alias("high"),
    )
    missing = F.max("high") - F.min("low") - F.sum("used") + 1
    return bitmap_stats.groupBy(*PARTITION_KEY).agg(missing.alias("missing_offsets"))
