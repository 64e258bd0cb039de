"""Skew-resistant many-to-one joins, using a broadcast or key salting."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from waybill.plans.workspace import cached, stage, stage_with_metrics

BROADCAST_BYTES = 64 * 2**20
MIN_ROWS_PER_SALT = 100_000
MAX_HOT_KEYS = 10_000

_BYTES_PER_VALUE = 16


class SizedTable:
    """A lookup table with one or a few rows per key, for joining to much larger tables.

    If its estimated size fits in ``BROADCAST_BYTES`` it is broadcast, which avoids shuffling the
    large side. Otherwise it uses a shuffle join with salted hot keys.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], size: int | None):
        self.rows = rows
        self.keys = list(keys)
        self.size = size or 0

    @property
    def fits_broadcast(self) -> bool:
        """Whether the estimated size is within the broadcast threshold."""
        return self.size <= BROADCAST_BYTES

    def attach(
        self, fact_df: DataFrame, how: str = "left", *, rereadable: bool = False
    ) -> DataFrame:
        """Join ``fact_df`` to this table with an inner, left, semi or anti join.

        Salting takes two passes over ``fact_df``, so it is staged first unless the caller
        marks it as ``rereadable``: a plain scan or a cached result.
        """
        if self.fits_broadcast:
            return fact_df.join(broadcast(self.rows), self.keys, how)
        fact_df = fact_df if rereadable else stage(fact_df, "facts")
        return salted_join(fact_df, self.rows, self.keys, how)


class Lookup(SizedTable):
    """A lookup table staged in the shared directory, with its size estimated during the write.

    Additional metrics can be collected in the same pass and are stored in ``measured``.
    """

    def __init__(self, rows: DataFrame, *keys: str, **metrics: Column):
        size = F.sum(_row_bytes(rows))
        rows, self.measured = stage_with_metrics(rows, "lookup", size=size, **metrics)
        super().__init__(rows, keys, self.measured["size"])


@contextmanager
def cached_lookup(rows: DataFrame, *keys: str) -> Iterator[SizedTable]:
    """Yield a cached alternative to ``Lookup``, so a micro-batch leaves no staging files."""
    with cached(rows):
        yield SizedTable(rows, keys, rows.select(F.sum(_row_bytes(rows))).first()[0])


def salted_join(
    fact_df: DataFrame, rows: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys``, salting hot keys to distribute their fact rows across several tasks.

    A key is hot if its fact rows exceed one salt bucket, and a bucket is sized for at least
    ``1 / MAX_HOT_KEYS`` of all fact rows. This guarantees that the hot keys are few enough to
    broadcast. Only their lookup rows are replicated, once per salt.
    """
    rows_per_salt = max(MIN_ROWS_PER_SALT, fact_df.count() // MAX_HOT_KEYS + 1)
    key_hash = xxhash64(*keys).alias("_key_hash")
    hot_keys_df = (
        fact_df.groupBy(key_hash)
        .agg(ceil(count("*") / rows_per_salt).alias("_salts"))
        .where(col("_salts") > 1)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.select("*", key_hash).join(
            broadcast(hot_keys_df), "_key_hash", "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_key_hash", "_salts")

    num_salts = coalesce("_salts", lit(1))
    salted_df = add_salt(fact_df, pmod(_row_hash(fact_df), num_salts))
    replicated_df = add_salt(rows, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _row_hash(rows: DataFrame) -> Column:
    """Hash each row with its partition ID, so duplicates in different partitions hash apart."""
    hashable_cols = (
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return xxhash64(
        *(rows[f"`{name}`"] for name in hashable_cols), spark_partition_id()
    )


def _row_bytes(rows: DataFrame) -> Column:
    """Estimate a row's in-memory size in a broadcast, erring on the high side."""
    size = lit(_BYTES_PER_VALUE * (len(rows.columns) + 1)).cast("long")
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += zeroifnull(octet_length(field.name))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            # A nested value takes at least two characters as JSON.
            size += zeroifnull(octet_length(to_json(field.name))) * (
                _BYTES_PER_VALUE // 2
            )
    return size
