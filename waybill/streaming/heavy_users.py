"""Find heavy-hitter users by message count, with state bounded regardless of user cardinality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from waybill.functions import outline
from waybill.operators.parse import parse
from waybill.sources.batch_tables import MergeTable


class HeavyUsers:
    """A Misra-Gries summary with at most ``counters`` users.

    Each batch is counted exactly, across the cluster, and merged into the summary. Then the count
    at rank ``counters + 1`` is subtracted from all counts (Agarwal et al., "Mergeable Summaries",
    2012). For N messages, each estimate undercounts by at most N / (counters + 1), regardless of
    arrival order. The row with a null ``user_id`` holds N.
    """

    def __init__(self, spark: SparkSession, path: str, counters: int = 1_000):
        self._counters = counters
        self.table = MergeTable(
            spark, path, "user_id string, messages long", lit(0), parts=1
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer that updates the summary, skipping records without a user."""
        return records.writeStream.foreachBatch(
            lambda batch, batch_id: self.apply(batch_id, batch)
        )

    def apply(self, batch_id: int, records: DataFrame) -> None:
        """Merge one micro-batch's per-user message counts into the summary."""
        batch_counts = (
            parse(records)
            .where(outline.has_string("user_id"))
            .groupBy(outline.string("user_id").alias("user_id"))
            .agg(count("*").alias("messages"))
        )
        self.table.merge(batch_id, batch_counts, self._fold_in)

    def read(self, share: float = 0.01) -> DataFrame:
        """Return all users with at least ``share`` of the messages, and maybe some just below."""
        min_share = share - 1 / (self._counters + 1)
        if min_share <= 0:
            raise ValueError(
                f"{self._counters} counters can't find a share as low as {share}"
            )
        summary = self.table.read()
        total = summary.where(col("user_id").isNull()).select("messages").scalar()
        estimate = col("messages").alias("estimated_messages")
        heavy_hitters = summary.dropna(subset="user_id").where(
            col("messages") >= total * min_share
        )
        return heavy_hitters.select("user_id", estimate, total.alias("total_messages"))

    def _fold_in(self, summary: DataFrame, batch_counts: DataFrame) -> DataFrame:
        messages = col("messages")
        is_total = col("user_id").isNull()
        message_sum = F.sum(messages).alias("messages")
        total = summary.where(is_total).union(batch_counts).agg(message_sum)
        user_counts = (
            summary.where(~is_total)
            .union(batch_counts)
            .groupBy("user_id")
            .agg(message_sum)
        )
        cutoff_row = (
            user_counts.orderBy(messages.desc()).offset(self._counters).limit(1)
        )
        decrement = coalesce(cutoff_row.select(messages).scalar(), lit(0))
        top_users = user_counts.withColumn("messages", messages - decrement).where(
            messages > 0
        )
        return top_users.unionByName(total, allowMissingColumns=True)
