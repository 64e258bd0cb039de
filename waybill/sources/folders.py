"""File-based sources and sinks. Streaming writes are exactly-once, even across restarts."""

import math
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from waybill.sources import filesystem, wire

# Maximum input per micro-batch, which also limits how much is reprocessed after a restart.
BATCH_BYTES = 256 * 2**30

# Spark's default bounds on the size of a file split.
_MIN_SPLIT_BYTES = 4 * 2**20
_MAX_SPLIT_BYTES = 128 * 2**20
# Below this input size, a shuffle costs more than it saves.
_MIN_REPARTITION_BYTES = 512 * 2**10
# Input with this many files already splits well, so size estimation stops listing here.
_MANY_FILES = 2_000


def _ensure_parallelism(
    records: DataFrame,
    path: str,
    parallelism: int,
    scan_df: DataFrame | None = None,
    *,
    endless: bool = False,
) -> DataFrame:
    """Repartition the records from ``path`` as needed to run in at least ``parallelism`` tasks.

    A parallelism above 1 always repartitions, to a multiple of it that covers all cores: total
    input size says nothing about how one topic or the next micro-batch is distributed.

    Otherwise, large input already splits well and is left unchanged. Input whose splits would
    leave half the cores idle is repartitioned, since parsing JSON costs several times as much as
    shuffling it. Parquet splits only at row group boundaries, so when size is inconclusive, the
    non-empty partitions are counted on ``scan_df``, without reading any payloads.

    An ``endless`` stream is repartitioned only on request: a partition count based on its first
    few files would bottleneck every later batch.
    """
    if endless and parallelism == 1:
        return records
    spark = records.sparkSession
    sizes = list(islice(filesystem.file_sizes(spark, path), _MANY_FILES))
    total_bytes = sum(sizes)
    cores = spark.sparkContext.defaultParallelism
    target_partitions = max(
        cores, math.ceil(min(total_bytes, BATCH_BYTES) / _MAX_SPLIT_BYTES)
    )
    if parallelism > 1:
        return records.repartition(
            parallelism * math.ceil(target_partitions / parallelism)
        )
    if len(sizes) == _MANY_FILES:
        return records
    num_splits = max(1, min(total_bytes // _MIN_SPLIT_BYTES, target_partitions))
    if (
        scan_df is not None
        and num_splits > cores // 2
        and total_bytes < cores * _MAX_SPLIT_BYTES
    ):
        num_splits = max(1, scan_df.select(spark_partition_id()).distinct().count())
    if num_splits <= cores // 2 and total_bytes >= _MIN_REPARTITION_BYTES:
        return records.repartition(target_partitions)
    return records


def _file_stream(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    # By default Spark skips late-arriving files over a week older than the newest one it has seen.
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory with a declared schema; a topic log if it has a ``topic`` column.

    Attributes:
        batch_bytes: Maximum input size per streaming micro-batch.
    """

    path: str
    schema: str
    batch_bytes: int = BATCH_BYTES

    def scan(self, spark: SparkSession, topic: str | None = None) -> DataFrame:
        """Read the rows for ``topic``, or all rows if it is None."""
        return self._records(spark.read.schema(self.schema).parquet(self.path), topic)

    def read(
        self, spark: SparkSession, topic: str | None = None, parallelism: int = 1
    ) -> DataFrame:
        """Like ``scan``, but repartitioned as needed to process payloads in parallel."""
        records = self.scan(spark, topic)
        return _ensure_parallelism(records, self.path, parallelism, records)

    def stream(
        self,
        spark: SparkSession,
        topic: str | None = None,
        parallelism: int = 1,
        *,
        endless=False,
    ) -> DataFrame:
        """Like ``read``, but as a stream that starts at the earliest file and picks up new ones."""
        path = self.path
        if filesystem.is_file(spark, path):
            # A file stream requires a directory or a glob, so convert the file path to a glob.
            parent, separator, name = path.rpartition("/")
            path = f"{parent}{separator}{{{name}}}"
        df = _file_stream(spark, self.batch_bytes).schema(self.schema).parquet(path)
        records = self._records(df, topic)
        return _ensure_parallelism(
            records, self.path, parallelism, self.scan(spark, topic), endless=endless
        )

    def _records(self, df: DataFrame, topic: str | None) -> DataFrame:
        return df if topic is None else df.where(col("topic") == topic)


class WireLog(Table):
    """A topic log of raw broker records, whose ``value_bytes`` are decoded into ``payload``."""

    def _records(self, df: DataFrame, topic: str | None) -> DataFrame:
        return (
            super()
            ._records(df, topic)
            .withColumn("payload", wire.decode("value_bytes"))
        )


@dataclass(frozen=True)
class LineFolder:
    """A topic stored as a directory of UTF-8 text files: one message per line, no metadata."""

    path: str
    batch_bytes: int = BATCH_BYTES

    def stream(
        self,
        spark: SparkSession,
        topic: str | None = None,
        parallelism: int = 1,
        *,
        endless=False,
    ) -> DataFrame:
        """Stream each line of existing and new files as a ``payload``, including blank lines."""
        lines = _file_stream(spark, self.batch_bytes).text(self.path)
        records = lines.select(wire.decode("value").alias("payload"))
        return _ensure_parallelism(records, self.path, parallelism, endless=endless)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends the messages as text."""
        return (
            messages.select("message")
            .writeStream.format("text")
            .option("path", self.path)
        )

    def write(self, messages: DataFrame) -> None:
        """Write a batch of messages to a new directory."""
        messages.select("message").write.text(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read every committed line into a ``message`` column."""
        return spark.read.text(self.path).toDF("message")


@dataclass(frozen=True)
class RecordFolder:
    """A Parquet sink that stores record columns alongside the message.

    Attributes:
        schema: DDL schema of the columns to write, selected by name.
        split_by: Optional partition column. A single commit covers all partitions,
            so a restart can't duplicate a record across partitions or lose it.
    """

    path: str
    schema: str
    split_by: str | None = None

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends the declared columns."""
        schema = StructType.fromDDL(self.schema)
        output_df = messages.select(*schema.names).to(schema)
        writer = output_df.writeStream.format("parquet").option("path", self.path)
        return writer.partitionBy(self.split_by) if self.split_by else writer

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the committed rows. Filtering on ``split_by`` enables partition pruning."""
        return spark.read.schema(self.schema).parquet(self.path)
