"""Reports on the source topics: their schemas, sizes, partitions and users."""

from pyspark.sql import DataFrame, SparkSession

from waybill.jobs.common import all_topics_config, source_log
from waybill.operators import partitions, schema, traffic
from waybill.operators.parse import parse_objects, parse
from waybill.plans.workspace import new_folder, store
from waybill.sources.tables import table


def payload_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the field paths and JSON types in each topic, including nested fields.

    The counts show which fields are consistently present and which are sparse or of mixed type.
    """
    return schema.profile(parse_objects(source_log(tables_dir).read(spark)))


def schema_drift_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the top-level keys added or removed from one day to the next.

    This helps identify when producer changes were released. A type change appears as one removed
    and one added key/type pair.
    """
    return schema.detect_daily_drift(parse_objects(source_log(tables_dir).read(spark)))


def size_overhead_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare input and output bytes for each topic and day.

    ``growth`` is the ratio of output to input size, for sizing a sink relative to its source.
    """
    return traffic.size_overhead(
        parse_objects(source_log(tables_dir).read(spark)), all_topics_config()
    )


def approx_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median and the upper percentiles of each topic's message size.

    Use them to choose the size limit for ``stream_oversize_guard``. The count and the maximum
    are exact.
    """
    return traffic.size_quantiles(parse_objects(source_log(tables_dir).read(spark)))


def approx_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct users for each topic.

    The daily sketches are persisted, so other date ranges can be queried later without
    rescanning the messages.
    """
    sketches_df = traffic.daily_user_sketches(parse(source_log(tables_dir).read(spark)))
    return traffic.estimate_distinct_users(
        store(sketches_df, new_folder(spark, "user-sketches"))
    )


def sample_messages(
    spark: SparkSession, tables_dir: str, samples_per_group: int = 20
) -> DataFrame:
    """Randomly sample ``samples_per_group`` records for each topic and payload kind.

    Stratified sampling represents rare kinds as well as common ones, which makes good test data.
    The sample is deterministic for a given table.
    """
    return traffic.sample_by_kind(source_log(tables_dir).read(spark), samples_per_group)


def partition_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the unconsumed records for each consumer group and partition.

    Offsets have gaps, so consumer lag is measured by counting records rather than subtracting
    offsets. ``oldest_waiting`` indicates the time lag.
    """
    commits_df = table(tables_dir, "offset_commits").scan(spark)
    return partitions.backlog(source_log(tables_dir).scan(spark), commits_df)


def partition_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report partition skew for each topic.

    A ``load_ratio`` above 1 indicates a hot partition, with ``top_key`` as the likely cause.
    ``missing_offsets`` may indicate data loss.
    """
    return partitions.report_partition_load(source_log(tables_dir).scan(spark))


def commit_rewinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the commits that rewind a consumer group's offset, with the number of records reread.

    Offset resets and restarts from stale checkpoints cause duplicates in a sink. ``reread`` is
    the number of duplicates to expect from each rewind.
    """
    commits_df = table(tables_dir, "offset_commits").scan(spark)
    return partitions.rewinds(source_log(tables_dir).scan(spark), commits_df)


def topic_silences(
    spark: SparkSession, tables_dir: str, gap_threshold_seconds: int = 1800
) -> DataFrame:
    """Find gaps between arrivals in each topic that exceed a threshold (30 minutes by default).

    A job reports no errors while its producer is down, so an outage appears only as a gap.
    Returns the arrivals before and after each gap, and its duration.
    """
    return traffic.find_arrival_gaps(
        source_log(tables_dir).scan(spark), gap_threshold_seconds
    )
