"""Running aggregates over groups that are too large for one task to sort."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, shiftright, zeroifnull

from waybill.plans.workspace import stage

BLOCK = "_block"

# A block spans between 2 ** MIN_BLOCK_BITS and 2 ** MAX_BLOCK_BITS consecutive positions.
MIN_BLOCK_BITS = 12
MAX_BLOCK_BITS = 20
_BLOCKS_PER_CORE = 16

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


class RunningAggregate(NamedTuple):
    """An aggregate of ``value``, with a function that combines two partial results."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Define a running sum of the preceding values; 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum of the preceding values; null if there are none."""
    return RunningAggregate(value, F.max, greatest)


def least(value: Column) -> RunningAggregate:
    """Define a running minimum of the preceding values; null if there are none."""
    return RunningAggregate(value, F.min, F.least)


def with_running_aggregates(
    df: DataFrame,
    group: Sequence[str],
    position: Column,
    *then_by: str,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add aggregates over the preceding rows of each group, ordered by an integer position.

    Each aggregate also gets a ``<name>_overall`` column, computed over the whole group.

    A window partitioned by group would send a skewed group to one task. Instead, positions are
    bucketed into blocks, identified by ``BLOCK``. A prefix scan over one summary row per block
    gives each block its starting value, so input rows are only sorted within their block. If
    positions are so sparse that a group may have too many blocks, the summaries are bucketed
    recursively.

    Group and position must not be null, and ties in position must be few; ``then_by`` breaks
    them. ``df`` is read more than once, so it should be a scan or a staged table.
    """
    block_bits, max_blocks = _choose_block_size(df, position)
    bucketed_df = df.withColumn(BLOCK, shiftright(position, block_bits))
    block_keys = [*group, BLOCK]
    preceding_window = (
        Window.partitionBy(*block_keys)
        .orderBy(position, *then_by)
        .rowsBetween(*_PRECEDING_FRAME)
    )

    partial_aggs, block_aggs, result_cols = [], {}, {}
    for name, (value, aggregate, combine) in columns.items():
        partial_aggs.append(aggregate(value).alias(f"{name}_in_block"))
        block_aggs[name] = RunningAggregate(col(f"{name}_in_block"), aggregate, combine)
        result_cols[name] = combine(col(name), aggregate(value).over(preceding_window))
    prefix_scan = (
        _prefix_scan_by_blocks
        if max_blocks > 2**MAX_BLOCK_BITS
        else _prefix_scan_by_window
    )
    prefix_df = prefix_scan(
        bucketed_df.groupBy(*block_keys).agg(*partial_aggs), group, block_aggs
    ).select(*block_keys, *columns, *(f"{name}_overall" for name in columns))
    # The join and the row-level window share one shuffle.
    return bucketed_df.join(prefix_df, block_keys).withColumns(result_cols)


def _prefix_scan_by_window(
    summaries: DataFrame, group: Sequence[str], columns: Mapping[str, RunningAggregate]
) -> DataFrame:
    group_window = Window.partitionBy(*group)
    preceding_window = group_window.orderBy(BLOCK).rowsBetween(*_PRECEDING_FRAME)
    prefix_cols = {}
    for name, (value, aggregate, _) in columns.items():
        prefix_cols[name] = aggregate(value).over(preceding_window)
        prefix_cols[f"{name}_overall"] = aggregate(value).over(group_window)
    return summaries.withColumns(prefix_cols).hint("shuffle_hash")


def _prefix_scan_by_blocks(
    summaries: DataFrame, group: Sequence[str], columns: Mapping[str, RunningAggregate]
) -> DataFrame:
    staged_df = stage(summaries.withColumnRenamed(BLOCK, "_inner_block"), "blocks")
    prefix_df = with_running_aggregates(
        staged_df, group, col("_inner_block"), **columns
    )
    return prefix_df.withColumn(BLOCK, col("_inner_block")).hint("shuffle_merge")


def _choose_block_size(df: DataFrame, position: Column) -> tuple[int, int]:
    """Return log2 of the block size and the maximum number of blocks per group.

    Blocks are as large as possible while still giving every core many of them.
    """
    row_count, min_pos, max_pos = (
        df.select(count("*"), F.min(position), F.max(position)).fillna(0).first()
    )
    target_blocks = df.sparkSession.sparkContext.defaultParallelism * _BLOCKS_PER_CORE
    block_bits = min(
        max((row_count // target_blocks).bit_length(), MIN_BLOCK_BITS), MAX_BLOCK_BITS
    )
    return block_bits, min(
        row_count, (max_pos >> block_bits) - (min_pos >> block_bits) + 1
    )
