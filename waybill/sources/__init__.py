"""Sources and sinks: Kafka topics, Parquet logs and line-delimited text directories.

A source has ``stream(spark, topic, parallelism)``, which returns records with a ``payload``
column. A sink has ``writer(messages)``, which takes rows with ``message`` and ``sink_topic``.
"""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


class Source(Protocol):
    """An append-only log of records."""

    def stream(
        self,
        spark: SparkSession,
        topic: str | None,
        parallelism: int,
        *,
        endless: bool = False
    ) -> DataFrame:
        """Stream ``topic`` (all topics if None) from the start, in at least ``parallelism`` tasks.

        Set ``endless`` for a long-running stream, whose plan must also suit future input.
        """


class Sink(Protocol):
    """A destination for processed messages."""

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer for ``messages``, with no checkpoint or trigger configured."""
