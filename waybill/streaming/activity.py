"""Enrich each message with its user's recent activity, updating results as late data arrives."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from waybill.functions import outline
from waybill.operators.parse import parse
from waybill.plans.fence import pushdown_barrier
from waybill.plans.lookup import cached_lookup, salted_join
from waybill.plans.workspace import cached
from waybill.sources.batch_tables import LayeredTable

# Average number of per-second summaries sorted per task. Each takes a few hundred bytes to sort.
SUMMARIES_PER_TASK = 200_000

_SCHEMA = (
    "record_id long, user_id string, second long, action string, spend double, "
    "recent_messages long, recent_spend double, previous_action string, "
    "seconds_since_previous long"
)
_BLOCK_KEY = ("user_id", "block")
_TIME_KEY = ("user_id", "second")


class RecentActivity:
    """Per-message aggregates of user activity over a lookback window of 1 to ``seconds`` seconds.

    The result table also serves as the state. Each batch reads its users' stored messages within
    ``seconds`` of the new ones, then upserts new rows and rows whose window gained messages. There
    is no watermark, so late data is never dropped.
    """

    def __init__(self, spark: SparkSession, path: str, seconds: int = 3600):
        if seconds < 1:
            raise ValueError(
                f"The history must be at least one second long, not {seconds}"
            )
        self._seconds = seconds
        self.table = LayeredTable(
            spark, path, _SCHEMA, _latest_versions, span=("second", "second")
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer for ``records``, ignoring those without a user or event time."""
        return records.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.apply(batch_id, batch_df)
        )

    def apply(self, batch_id: int, records: DataFrame) -> None:
        """Merge one micro-batch into the result table."""
        new_df = _parse_actions(records)
        nearby_blocks = explode(sequence(self._block() - 1, self._block() + 1)).alias(
            "block"
        )
        with cached(new_df), cached_lookup(
            new_df.select("user_id", nearby_blocks).distinct(), *_BLOCK_KEY
        ) as lookup:
            nearby_df = self.table.near(new_df, self._seconds).withColumn(
                "block", self._block()
            )
            stored_df = _latest_versions(
                lookup.attach(nearby_df, "semi", rereadable=True)
            )
            existing_df = stored_df.select(
                *new_df.columns, col("recent_messages").alias("known")
            )
            with cached(existing_df):
                actions = existing_df.unionByName(new_df.withColumn("known", lit(-1)))
                enriched_df = salted_join(
                    actions, self._histories(actions), _TIME_KEY, "inner"
                )
                # Windows at the edge of the loaded range are partial, but their counts can't grow.
                self.table.merge(
                    batch_id, enriched_df.where(col("recent_messages") > col("known"))
                )

    def read(self) -> DataFrame:
        """Return the message count, purchase total and latest action in each lookback window."""
        df = self.table.read().withColumn("second", timestamp_seconds("second"))
        return df.withColumnRenamed("second", "event_time").drop("action", "spend")

    def _block(self) -> Column:
        return floor(col("second") / self._seconds)

    def _histories(self, actions: DataFrame) -> DataFrame:
        """Compute the lookback aggregates for each user and second.

        Time is bucketed into blocks as long as the lookback, so each window covers a prefix of its
        own block and a suffix of the previous one. Both are running aggregates over per-second
        summaries, so the work is linear and even a hot user can't overload a task.

        The partition count is based on the number of summaries, at most two per action. Spark would
        size partitions by shuffle bytes, which are only a tenth of what the two sorts need.
        """
        cores = actions.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(cores, 2 * actions.count() // SUMMARIES_PER_TASK + 1)
        latest_action = F.max(struct("second", "record_id", "action"))
        per_second_df = (
            actions.groupBy(*_TIME_KEY)
            .agg(
                count("*").alias("n"),
                F.sum("spend").alias("spend"),
                latest_action.alias("newest"),
            )
            .withColumn("block", explode(array(self._block(), self._block() + 1)))
            .repartition(num_partitions, *_BLOCK_KEY)
        )
        is_own_block = col("block") == self._block()
        offset = col("second") % self._seconds
        block_window = Window.partitionBy(*_BLOCK_KEY)
        prefix_window = block_window.orderBy(offset).rangeBetween(
            Window.unboundedPreceding, -1
        )
        suffix_window = block_window.orderBy(offset.desc())

        def build_partial_aggs(aggregate, name: str) -> tuple[Column, Column]:
            prefix, suffix = (
                aggregate(when(cond, col(name)))
                for cond in (is_own_block, ~is_own_block)
            )
            return prefix.over(prefix_window), suffix.over(suffix_window)

        spend_sums = build_partial_aggs(F.sum, "spend")
        previous = coalesce(*build_partial_aggs(F.max, "newest"))
        lookback_df = per_second_df.select(
            "user_id",
            "second",
            is_own_block.alias("is_own"),
            sum(map(zeroifnull, build_partial_aggs(F.sum, "n"))).alias(
                "recent_messages"
            ),
            coalesce(spend_sums[0] + spend_sums[1], *spend_sums).alias("recent_spend"),
            previous.action.alias("previous_action"),
            (col("second") - previous.second).alias("seconds_since_previous"),
        )
        return lookback_df.where("is_own").drop("is_own")


def _parse_actions(records: DataFrame) -> DataFrame:
    actions = (
        parse(records)
        .where(outline.has_string("user_id"))
        .select(
            "record_id",
            outline.string("user_id").alias("user_id"),
            outline.event_seconds().alias("second"),
            outline.string("action").alias("action"),
            when(
                outline.has_value("action", "purchase"), outline.number("amount")
            ).alias("spend"),
        )
    )
    return pushdown_barrier(actions, "second").dropna(subset="second")


def _latest_versions(versions: DataFrame) -> DataFrame:
    """Return each record's latest version, ranked by ``recent_messages``, which only increases."""
    latest = max_by(struct(*versions.drop("record_id").columns), "recent_messages")
    return (
        versions.groupBy("record_id")
        .agg(latest.alias("row"))
        .select("record_id", "row.*")
    )
