"""Distributed row numbering and running totals for data too large for one task.

A window function processes each window partition in a single task. These operators instead
range-partition the rows into similarly sized blocks, compute within each, and add per-block offsets.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, literal_array
from tallyhouse.scratch import checkpoint

BLOCK, ROW = "_block", "_row"

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def sort_into_blocks(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and sort `df`, adding the partition ID `BLOCK` and the index `ROW` within it.

    Spark samples to choose range boundaries, so the result is checkpointed to keep blocks stable
    across later passes and task retries. Rows that tie on `order_by` share a block.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return checkpoint(
        sorted_df.withColumns({BLOCK: F.spark_partition_id(), ROW: row_index})
    )


def lookup_by_block(
    values_by_block: Mapping[int, int], block_col: str = BLOCK
) -> Column:
    """Look up the value for the block ID in `block_col`, returning null if there is none."""
    values = [
        values_by_block.get(block)
        for block in range(max(values_by_block, default=0) + 1)
    ]
    return F.get(literal_array(values, "bigint"), F.col(block_col))


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from `start`. `order_by` must define a total order."""
    blocks_df = sort_into_blocks(df, order_by)
    block_sizes = dict(sorted(blocks_df.groupBy(BLOCK).count().collect()))
    block_offsets = dict(
        zip(block_sizes, accumulate(block_sizes.values(), initial=start))
    )
    return blocks_df.withColumn(
        output_col, lookup_by_block(block_offsets) + F.col(ROW)
    ).drop(BLOCK, ROW)


def next_surrogate_key(df: DataFrame, key: str) -> int:
    """Return the maximum key plus one, or 1 for an empty table."""
    return (df.agg(F.max(key)).first()[0] or 0) + 1


def running_total(
    df: DataFrame,
    amount: Column,
    output_col: str,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    block_cols: Sequence[str] = (BLOCK,),
) -> DataFrame:
    """Add the cumulative sum of `amount` per key, including the current row.

    Each key's rows are ordered by `block_cols`, then by `order_by`. Only one block of one key has
    to fit in a task. Keys, block columns and amounts must not be null.
    """
    partition_cols = [*keys, *block_cols]
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy(*block_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        df.groupBy(*partition_cols)
        .agg(F.sum(amount).alias("_subtotal"))
        .select(
            *partition_cols,
            F.sum("_subtotal").over(preceding_blocks_window).alias("_carried")
        )
        .filter(F.col("_carried").isNotNull())
    )
    cumulative_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn(output_col, F.sum(amount).over(cumulative_window))
        .join(offsets_df, partition_cols, "left")
        .withColumn(output_col, F.col(output_col) + F.coalesce("_carried", F.lit(0)))
        .drop("_carried")
    )
