"""Sessionize each user's messages, including arbitrarily late and out-of-order ones."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    floor,
    lit,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from waybill.functions import outline
from waybill.operators.parse import parse
from waybill.plans.lookup import cached_lookup
from waybill.plans.workspace import cached
from waybill.sources.batch_tables import LayeredTable

_SCHEMA = (
    "user_id string, session_start long, session_end long, messages long, purchases long, "
    "reported_duration long, deleted boolean"
)
# The aggregate function for each column when merging partial sessions.
_AGGREGATIONS = {
    "session_start": F.min,
    "session_end": F.max,
    "messages": F.sum,
    "purchases": F.sum,
    "reported_duration": F.max,
}
_KEY_COLUMNS = ("user_id", "session_start")
_SPAN_COLUMNS = ("session_start", "session_end")


class SessionTable:
    """Event-time sessions that end after more than ``gap_seconds`` of inactivity.

    Spark's session windows need a watermark, which would drop late records. Here the table
    itself is the state: any stored session can be extended, and sessions bridged by a late record
    are merged. A batch reads only the layers within one gap of its messages, and writes only the
    sessions that it changes.
    """

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int = 1800):
        if gap_seconds < 1:
            raise ValueError(f"The gap must be at least one second, not {gap_seconds}")
        self._gap = gap_seconds
        self.table = LayeredTable(spark, path, _SCHEMA, _latest_versions, _SPAN_COLUMNS)

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer that sessionizes records with both a user and an event time."""
        return records.writeStream.foreachBatch(
            lambda batch, batch_id: self.apply(batch_id, batch)
        )

    def apply(self, batch_id: int, records: DataFrame) -> None:
        """Merge one micro-batch into the stored sessions."""
        with (
            cached(self._pieces(records)) as partial_sessions,
            cached_lookup(
                partial_sessions.select("user_id").distinct(), "user_id"
            ) as users,
        ):
            candidates = users.attach(
                self.table.near(partial_sessions, self._gap), "semi", rereadable=True
            )
            stored = _drop_deleted(_latest_versions(candidates)).withColumn(
                "is_new", lit(False)
            )
            changes = self._stitch(
                stored.unionByName(partial_sessions.withColumn("is_new", lit(True)))
            )
            self.table.merge(batch_id, changes)

    def read(self) -> DataFrame:
        """Return all current sessions. ``reported_duration`` is the maximum across logouts."""
        timestamps = {name: timestamp_seconds(name) for name in _SPAN_COLUMNS}
        return _drop_deleted(self.table.read()).withColumns(timestamps)

    def _pieces(self, records: DataFrame) -> DataFrame:
        """Pre-aggregate messages into partial sessions by user and time bucket.

        Each bucket is one gap long, so its messages always belong to the same session. With the
        default gap, this leaves at most a few dozen rows per user per day to sort.
        """
        is_logout = outline.has_value("action", "logout")
        messages = (
            parse(records)
            .where(outline.has_string("user_id"))
            .select(
                outline.string("user_id").alias("user_id"),
                outline.event_seconds().alias("session_start"),
                lit(1).alias("messages"),
                outline.has_value("action", "purchase").cast("long").alias("purchases"),
                when(is_logout, outline.integer("session_duration")).alias(
                    "reported_duration"
                ),
            )
            .withColumn("session_end", col("session_start"))
        )
        time_bucket = floor(col("session_start") / self._gap).alias("slot")
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in _AGGREGATIONS.items()
        )
        partial_sessions = messages.groupBy("user_id", time_bucket).agg(*agg_exprs)
        return partial_sessions.dropna(subset="session_start").drop("slot")

    def _stitch(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge partial sessions that are at most one gap apart.

        Return new and updated sessions, plus ``deleted`` tombstones for the stored sessions
        merged into them.
        """
        user_window = Window.partitionBy("user_id").orderBy("session_start", "is_new")
        prev_max_end = F.max("session_end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = (col("session_start") - prev_max_end <= self._gap).eqNullSafe(
            True
        )
        numbered = partial_sessions.withColumn("deleted", is_within_gap).withColumn(
            "session_no", count_if(~col("deleted")).over(user_window)
        )
        session_window = Window.partitionBy("user_id", "session_no")
        agg_exprs = {
            name: agg_func(name).over(session_window)
            for name, agg_func in _AGGREGATIONS.items()
            if name != "session_start"
        }
        merged = numbered.withColumns(
            agg_exprs | {"grew": bool_or("is_new").over(session_window)}
        )
        return merged.where(when(col("deleted"), ~col("is_new")).otherwise(col("grew")))


def _latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each session.

    Values never decrease before a session is deleted, so each column's maximum is its latest value.
    """
    max_exprs = (
        F.max(name).alias(name) for name in versions.drop(*_KEY_COLUMNS).columns
    )
    return versions.groupBy(*_KEY_COLUMNS).agg(*max_exprs)


def _drop_deleted(sessions: DataFrame) -> DataFrame:
    return sessions.where(~col("deleted")).drop("deleted")
