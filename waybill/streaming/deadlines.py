"""Monitor a job's input and output streams, and flag messages that miss their delivery deadline."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    equal_null,
    explode,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from waybill.operators.audit import with_trace_id
from waybill.plans.lookup import cached_lookup, salted_join
from waybill.plans.workspace import cached
from waybill.sources.batch_tables import LayeredTable

_SCHEMA = (
    "trace_id string, slot long, micros long, send_id long, first_written_at timestamp"
)
_SLOT_KEY = ["trace_id", "slot"]
_TIME_KEY = [*_SLOT_KEY, "micros"]
_EVENT_KEY = [*_TIME_KEY, "send_id"]


class DeadlineTable:
    """Tracks whether each sent record has a delivery with the same trace ID within ``seconds``.

    The tolerance applies in both directions to allow for clock skew. A stream-stream outer join
    would need watermarks, which would drop late rows and never finalize the last ones. Instead,
    sends and deliveries are stored in a table, and a send is overdue until a match arrives. Each
    batch re-evaluates only its own traces and slots, and upserts only new or changed rows.

    A send is stored at the start of its tolerance window. Slots are time buckets as long as that
    whole window, and each delivery is also replicated to the previous slot, so every matching
    pair shares a slot. A slot is identified by its start time in epoch seconds.
    """

    def __init__(self, spark: SparkSession, path: str, seconds: int = 15):
        if seconds < 1:
            raise ValueError(f"The deadline must be at least one second, not {seconds}")
        self._margin = seconds * 1_000_000
        self._span = 2 * self._margin
        self.table = LayeredTable(
            spark, path, _SCHEMA, _earliest_matches, span=("slot", "slot")
        )

    def writer(
        self, sent_records: DataFrame, sink_records: DataFrame
    ) -> DataStreamWriter:
        """Return a writer for both raw record streams, ignoring records without a ``trace_id``."""
        sends = with_trace_id(sent_records).select(
            "trace_id",
            (unix_micros("sent_at") - self._margin).alias("micros"),
            "send_id",
        )
        deliveries = with_trace_id(sink_records).select(
            "trace_id", unix_micros("written_at").alias("micros")
        )
        events = sends.withColumn("slot", self._slot()).unionByName(
            deliveries.withColumn(
                "slot", explode(array(self._slot(back=1), self._slot()))
            ),
            allowMissingColumns=True,
        )
        return events.writeStream.foreachBatch(self._apply)

    def read(self) -> DataFrame:
        """Return the current delivery status of each sent record."""
        overdue = col("first_written_at").isNull().alias("overdue")
        sends = self.table.read().where(col("send_id").isNotNull())
        return sends.select("send_id", "trace_id", "first_written_at", overdue)

    def _slot(self, back: int = 0) -> Column:
        return expr(
            f"(micros - pmod(micros, {self._span}) - {back * self._span}) div 1000000"
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), cached_lookup(
            batch_df.select(*_SLOT_KEY).distinct(), *_SLOT_KEY
        ) as lookup:
            stored_df = lookup.attach(
                self.table.near(lookup.rows, 0), "semi", rereadable=True
            )
            events = (
                stored_df.withColumn("known", lit(True))
                .unionByName(batch_df, allowMissingColumns=True)
                .groupBy(*_EVENT_KEY)
                .agg(
                    F.min("first_written_at").alias("before"),
                    F.max("known").alias("known"),
                )
            )
            with cached(events):
                is_new_or_changed = col("known").isNull() | ~equal_null(
                    "first_written_at", "before"
                )
                self.table.merge(
                    batch_id, self._decide(events).where(is_new_or_changed)
                )

    def _decide(self, events: DataFrame) -> DataFrame:
        """Match each send to its first delivery within tolerance, sorting to avoid a range join."""
        micros = col("micros")
        is_delivery = col("send_id").isNull()
        per_timestamp_df = events.groupBy(*_TIME_KEY).agg(
            F.min(when(is_delivery, micros)).alias("delivery"),
            bool_or(~is_delivery).alias("has_send"),
        )
        lookahead_window = Window.partitionBy(*_SLOT_KEY).orderBy(micros.desc())
        matches = (
            per_timestamp_df.withColumn(
                "next", F.min("delivery").over(lookahead_window)
            )
            .where(col("has_send") & (col("next") - micros <= self._span))
            .select(*_TIME_KEY, timestamp_micros("next").alias("first_written_at"))
        )
        send_status_df = salted_join(
            events.where(~is_delivery), matches, _TIME_KEY, "left"
        )
        return send_status_df.unionByName(
            events.where(is_delivery), allowMissingColumns=True
        )


def _earliest_matches(versions: DataFrame) -> DataFrame:
    """Keep each event's earliest match, since further deliveries can only make it earlier."""
    return versions.groupBy(*_EVENT_KEY).agg(
        F.min("first_written_at").alias("first_written_at")
    )
