"""Kafka source and sink. Requires Spark's ``spark-sql-kafka-0-10`` package at runtime."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from waybill.sources import wire

# Maximum records per micro-batch, unless overridden in the connector options.
BATCH_RECORDS = 1_000_000_000

_SUBSCRIPTION_OPTIONS = {"assign", "subscribe", "subscribePattern"}


@dataclass(frozen=True)
class Kafka:
    """A Kafka cluster. Writes are at-least-once.

    Attributes:
        servers: Comma-separated bootstrap servers.
        group: The reader's consumer group prefix. Spark stores offsets in the job's
            checkpoint and doesn't commit them to the broker.
        options: Additional connector options, such as ``kafka.security.protocol`` or
            ``maxOffsetsPerTrigger``. They override the defaults.
        connector: The name of the Spark data source.
    """

    servers: str = "localhost:9092"
    group: str = "consumer-group"
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def stream(
        self,
        spark: SparkSession,
        topic: str | None,
        parallelism: int = 1,
        *,
        endless=False,
    ) -> DataFrame:
        """Stream records from ``topic``, or from the subscription in ``options`` if it is None.

        The schema matches a stored topic log, without the record ID. The connector partitions
        each batch independently, so ``endless`` has no effect.
        """
        reader = spark.readStream.format(self.connector).options(
            maxOffsetsPerTrigger=BATCH_RECORDS
        )
        return from_kafka_rows(
            reader.options(**self._reader_options(topic, parallelism)).load()
        )

    def read(
        self, spark: SparkSession, topic: str | None, parallelism: int = 1
    ) -> DataFrame:
        """Like ``stream``, but as a batch read up to the latest offset."""
        reader = spark.read.format(self.connector)
        return from_kafka_rows(
            reader.options(**self._reader_options(topic, parallelism)).load()
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that sends each ``message``, unkeyed, to its ``sink_topic``."""
        return (
            wire.to_broker_records(messages)
            .writeStream.format(self.connector)
            .options(**self._common())
        )

    def write(self, messages: DataFrame) -> None:
        """Send each ``message`` of a batch DataFrame, unkeyed, to its ``sink_topic``."""
        writer = wire.to_broker_records(messages).write.format(self.connector)
        writer.options(**self._common()).mode("append").save()

    def _common(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _reader_options(self, topic: str | None, parallelism: int) -> dict[str, str]:
        if topic is None and _SUBSCRIPTION_OPTIONS.isdisjoint(self.options):
            # Subscribing to every topic would make the job consume its own output.
            raise ValueError(
                f"Name a topic, or set one of the options {sorted(_SUBSCRIPTION_OPTIONS)}"
            )
        subscription = {} if topic is None else {"subscribe": topic}
        return {
            "groupIdPrefix": self.group,
            "startingOffsets": "earliest",
            "minPartitions": str(parallelism),
            **subscription,
            **self._common(),
        }


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from the Kafka connector's schema to the record schema."""
    return kafka_df.select(
        "topic",
        col("partition").cast("long").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("timestamp").alias("received_at"),
        wire.decode("key").alias("record_key"),
        wire.decode("value").alias("payload"),
    )
