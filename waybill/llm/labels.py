"""Quality labels and the train/test split of documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from waybill.plans.lookup import Lookup


def held_out() -> Column:
    """Return a predicate for the third of ids held out for testing; false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def build_quality_lookup(labels: DataFrame) -> Lookup:
    """Build a lookup from ``doc_id`` to ``good`` for ids with a ``quality`` of 0 or 1.

    Ids with conflicting labels are uninformative and are excluded.
    """
    consistent = (
        labels.where(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("worst"), F.max("quality").alias("best"))
        .where(col("worst") == col("best"))
    )
    return Lookup(
        consistent.select("doc_id", (col("best") == 1).alias("good")), "doc_id"
    )
