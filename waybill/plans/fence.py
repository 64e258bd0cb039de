"""Keep Catalyst from computing an expensive column twice."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode


def pushdown_barrier(df: DataFrame, column: str) -> DataFrame:
    """Block predicate pushdown on ``column``, including for filters that Catalyst infers.

    Catalyst pushes a filter below a projection by inlining the column's whole expression into
    the filter. It doesn't push down filters on generator output, so the value is passed through
    a generator that yields exactly one row.
    """
    return df.withColumn(column, explode(array(column)))
