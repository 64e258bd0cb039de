"""The enrichment job: read a topic, enrich every record, filter, and write to a sink."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from waybill.operators.enrich import (
    Enrichment,
    check_scalars,
    with_enriched_message,
    with_message,
)
from waybill.operators.filters import Drop, drop_error_text
from waybill.operators.parse import is_object, parse
from waybill.sources import Sink, Source
from waybill.streaming import run


@dataclass(frozen=True, eq=False)
class Job:
    """A stateless job from one source to one sink. On large input it needs no shuffle.

    Attributes:
        settings: The topics, clock and other enrichment metadata. The job subscribes to
            ``source_topic``, or to all topics if that is a column.
        drop: Which messages to filter out before writing.
        parallelism: The minimum number of tasks per micro-batch.
        enrich: If false, payloads are forwarded unchanged.
        name: The query name shown in Spark's logs and progress reports.
        interval: The trigger interval when ``endless`` is set, such as ``30 seconds``. Longer
            intervals produce fewer, larger files in a file sink. By default, micro-batches run
            back to back.
    """

    settings: Enrichment = field(default_factory=Enrichment)
    drop: Drop = Drop.NOTHING
    parallelism: int = 1
    enrich: bool = True
    name: str | None = None
    interval: str = run.NO_PAUSE

    def __post_init__(self):
        if self.parallelism < 1:
            raise ValueError(f"parallelism must be at least 1, not {self.parallelism}")
        if not self.enrich and self.drop is not Drop.NOTHING:
            raise ValueError(
                "A forwarding job doesn't read payloads, so it can't drop any"
            )

    def transform(self, records: DataFrame) -> DataFrame:
        """Turn batch or streaming records into output rows with ``message`` and ``sink_topic``."""
        return self.process(parse(records) if self.enrich else records)

    def process(self, parsed: DataFrame) -> DataFrame:
        """Like ``transform``, for records that are already parsed."""
        parsed = parsed.withColumn("sink_topic", lit(self.settings.sink_topic))
        if not self.enrich:
            return parsed.withColumn("message", col("payload"))
        if self.drop is Drop.NOTHING:
            return with_message(parsed, self.settings)
        # Both filters drop all error envelopes, so skip building them.
        objects = check_scalars(parsed, self.settings).where(is_object())
        enriched = with_enriched_message(objects, self.settings)
        return drop_error_text(enriched) if self.drop is Drop.ERROR_TEXT else enriched

    def messages(
        self, spark: SparkSession, source: Source, *, endless=False
    ) -> DataFrame:
        """Return the output stream, so callers can transform it further before writing."""
        topic = self.settings.source_topic
        subscribed_topic = topic if isinstance(topic, str) else None
        return self.transform(
            source.stream(spark, subscribed_topic, self.parallelism, endless=endless)
        )

    def start(
        self,
        spark: SparkSession,
        source: Source,
        sink: Sink,
        checkpoint_dir: str,
        *,
        endless=False,
    ) -> StreamingQuery:
        """Start the job in the background, or resume it from ``checkpoint_dir``."""
        writer = sink.writer(self.messages(spark, source, endless=endless))
        named_writer = writer.queryName(self.name) if self.name else writer
        return run.start(
            named_writer, checkpoint_dir, endless=endless, interval=self.interval
        )

    def run(
        self,
        spark: SparkSession,
        source: Source,
        sink: Sink,
        checkpoint_dir: str,
        *,
        endless=False,
    ) -> None:
        """Like ``start``, but block until the job terminates and propagate any failure."""
        run.await_termination(
            self.start(spark, source, sink, checkpoint_dir, endless=endless)
        )
