"""Maintain a table of the latest message per key by upserting from a stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from waybill.functions.outline import OUTLINE_COLUMN
from waybill.operators.enrich import Enrichment, with_enriched_message
from waybill.operators.parse import KIND, parse
from waybill.sources.batch_tables import LayeredTable

_KEY_COLUMNS = ("topic", "record_key")


class LatestMessages:
    """The latest enriched message for each topic and key, by arrival time.

    A null payload deletes its key. The deletion is stored as a tombstone (a row with a null
    message), so that a late-arriving older record can't restore the key.

    The integer columns in ``then_by`` break timestamp ties. For Kafka, use partition and offset.
    """

    def __init__(
        self, spark: SparkSession, path: str, then_by: Sequence[str] = ("record_id",)
    ):
        self._then_by = then_by
        tiebreaker_ddl = "".join(f"`{name}` long, " for name in then_by)
        schema = f"topic string, record_key string, {tiebreaker_ddl}received_at timestamp, message string"
        self.table = LayeredTable(spark, path, schema, self._newest)

    def writer(self, records: DataFrame, settings: Enrichment) -> DataStreamWriter:
        """Return a stream writer that upserts records, skipping null keys and invalid payloads."""
        return records.writeStream.foreachBatch(
            lambda batch, batch_id: self.apply(batch_id, batch, settings)
        )

    def apply(self, batch_id: int, records: DataFrame, settings: Enrichment) -> None:
        """Upsert one micro-batch. Only the latest record per key is enriched."""
        parsed = parse(records.dropna(subset="record_key"))
        valid = parsed.where(col(KIND).isin("object", "missing"))
        latest = self._newest(
            valid.select(*records.drop("payload").columns, OUTLINE_COLUMN)
        )
        changes = with_enriched_message(latest, settings).select(
            *self.table.schema.names
        )
        self.table.merge(batch_id, changes)

    def read(self) -> DataFrame:
        """Return the latest row per key, excluding tombstones."""
        return self.table.read().dropna(subset="message")

    def _newest(self, df: DataFrame) -> DataFrame:
        values = struct(*df.drop(*_KEY_COLUMNS).columns)
        latest = max_by(values, struct("received_at", *self._then_by))
        return (
            df.groupBy(*_KEY_COLUMNS)
            .agg(latest.alias("winner"))
            .select(*_KEY_COLUMNS, "winner.*")
        )
