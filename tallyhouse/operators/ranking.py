"""Ranking, deduplication and sampling operators that reduce their input before shuffling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.operators.ordered import add_row_numbers

RANK_COLUMN = "place"


def top_rows(
    rows: DataFrame, order_by: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the first `count` rows by `order_by`, prepending a 1-based rank column `place`."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(count).select(rank.alias(RANK_COLUMN), "*")


def last_rows(rows: DataFrame, order_by: Sequence[str], count: int) -> DataFrame:
    """Return the last `count` rows in ascending order, ranked from 1 in that order as `place`."""
    return top_rows(rows.orderBy(*map(F.desc, order_by)).limit(count), order_by, count)


def add_global_rank(rows: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Append each row's global rank as `place`. `order_by` must define a total order."""
    return add_row_numbers(rows, order_by, RANK_COLUMN).withColumn(
        RANK_COLUMN, F.col(RANK_COLUMN).cast("int")
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the first `count` rows per group, appending their rank in the group as `place`.

    Spark also applies the limit map-side, so even the largest group shuffles only `count` rows per
    task. This applies when `count` is at most `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(RANK_COLUMN, rank).filter(F.col(RANK_COLUMN) <= count)


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Keep the entire row with the lowest `order_by` for each key, including any nulls.

    Use on a lookup table before a join to prevent duplicate keys from fanning out fact rows.
    """
    first_row = F.min_by(F.struct("*"), F.struct(order_by))
    return rows.groupBy(*keys).agg(first_row.alias("_first")).select("_first.*")


def sample_rows(rows: DataFrame, key: str, count: int, seed: int) -> DataFrame:
    """Sample exactly `count` rows without replacement, based only on the unique key and seed."""
    return rows.orderBy(F.xxhash64(F.lit(seed), key), key).limit(count)
