"""A persisted sink log whose completed days can be compacted into a few large files."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, lit, pmod, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from waybill.functions import clock
from waybill.sources.batch_tables import PartitionedTable

# Sentinel value of the hour partition column for compacted days.
_WHOLE_DAY = -1


class HourlyLog:
    """A log partitioned by UTC day and hour of ``written_at``, until each day is compacted.

    Compaction writes new files and swaps them in with one atomic commit, so an interruption never
    loses or duplicates records, and in-flight reads can finish. ``table.unused_folders`` lists
    the small files to clean up. Compact between batches, not during one.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.table = PartitionedTable(
            spark, path, f"{schema}, day date, hour int", "day", "hour"
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each micro-batch to the log."""
        return records.writeStream.foreachBatch(
            lambda df, batch_id: self.append(batch_id, df)
        )

    def append(self, batch_id: int, records: DataFrame) -> None:
        """Append a batch idempotently. It may contain late records for compacted days."""
        hour = floor(pmod(unix_seconds("written_at"), lit(86_400)) / 3_600).cast("int")
        dated = records.withColumns({"day": clock.utc_date("written_at"), "hour": hour})
        rows = dated.select(*self.table.schema.names)
        self.table.append(batch_id, rows.hint("rebalance", "day", "hour"))

    def read(self) -> DataFrame:
        """Return all records with a ``compacted`` flag and their source ``file_name``."""
        compacted = (col("hour") == _WHOLE_DAY).alias("compacted")
        file_name = col("_metadata.file_path").alias("file_name")
        return self.table.read().select("*", compacted, file_name).drop("day", "hour")

    def compact(self, cutoff_date: date, target_bytes: int = 128 * 10**6) -> list[date]:
        """Compact the days before ``cutoff_date`` that have hourly files, and return those days.

        Each day gets one file per ``target_bytes`` of stored data, and each file its own task.
        """
        rows = self.table.read()
        files = rows.where(col("day") < cutoff_date).select(
            "day", "hour", "_metadata.file_path", "_metadata.file_size"
        )
        # One row per day that has small files.
        pending_days = (
            files.distinct()
            .groupBy("day")
            .agg(F.sum("file_size").alias("bytes"), F.max("hour").alias("last_hour"))
            .where(col("last_hour") != _WHOLE_DAY)
            .collect()
        )
        num_partitions, plan = 0, []
        for day, size_bytes, _ in pending_days:
            plan.append((day, num_partitions, math.ceil(size_bytes / target_bytes)))
            num_partitions += plan[-1][-1]
        days = sorted(day for day, *_ in plan)
        if days:
            plan_df = rows.sparkSession.createDataFrame(
                plan, "day date, _first int, _files int"
            )
            partition_id = col("_first") + pmod(F.hash(*rows.columns), "_files")
            joined = rows.where(col("day").isin(days)).join(broadcast(plan_df), "day")
            compacted = joined.repartitionById(num_partitions, partition_id).withColumn(
                "hour", lit(_WHOLE_DAY)
            )
            self.table.replace(compacted.select(*rows.columns))
        return days
