"""Marginal distributions, stored as bounded lists of quantile knots and a table of rare text values."""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType

from tallyhouse.functions.columns import column, literal_array
from tallyhouse.operators.ordered import running_total, sort_into_blocks

NUMBER, DATE, TEXT = "number", "date", "text"
RARE_TEXTS_SCHEMA = "index int, text string, below bigint, count bigint"


@dataclass(frozen=True)
class Marginal:
    """A column's null fraction and the quantile knots of its non-null values, in ascending order.

    Exactly `counts[i]` rows equal `values[i]`, and `gaps[i]` rows lie between it and the previous
    knot. Numbers are stored as doubles, dates as days since the epoch and all else as strings.
    """

    name: str
    data_type: str
    scale: str
    null_share: float
    values: list[float] | list[str]
    counts: list[int]
    gaps: list[int]

    def masses(self) -> np.ndarray:
        """Return the row count of each bin, alternating gaps and knots. The first gap is empty."""
        return np.column_stack([self.gaps, self.counts]).ravel().astype(np.int64)

    def has_rare_texts(self) -> bool:
        return self.scale == TEXT and any(self.gaps)

    def in_own_type(self) -> Column:
        """Cast this column from its scale's representation back to its original data type."""
        value = column(self.name)
        if self.scale == DATE:
            return F.date_from_unix_date(F.rint(value).cast("int"))
        is_integer = self.scale == NUMBER and self.data_type.endswith("int")
        return (F.rint(value) if is_integer else value).cast(self.data_type)


def get_scale(data_type: DataType) -> str:
    """Return the scale used to order and store values of a type: `NUMBER`, `DATE` or `TEXT`."""
    if isinstance(data_type, NumericType):
        return NUMBER
    return DATE if isinstance(data_type, DateType) else TEXT


def cast_to_scale(name: str, scale: str) -> Column:
    """Cast a column to the representation that `Marginal` uses for `scale`."""
    if scale == TEXT:
        return column(name).cast("string")
    number = F.unix_date(column(name)) if scale == DATE else column(name)
    return F.nanvl(number.cast("double"), F.lit(None))


def fit_marginals(df: DataFrame, resolution: int) -> tuple[list[Marginal], DataFrame]:
    """Return a fitted `Marginal` for each column, and a table of the text values that are not knots.

    If a column has at most `resolution` distinct values, all are knots. Otherwise, knots are taken
    at `resolution` evenly spaced ranks, and at ranks 1, 2, 4, 8 and so on from either end to
    preserve the extremes and the shape of the tails. Every other text value is in the table, with
    its column `index`, its `count` and the number of rows `below` it. All counts are exact.
    """
    scales = [get_scale(field.dataType) for field in df.schema]
    counts_df = sort_into_blocks(value_counts(df, scales), ["index", "number", "text"])
    is_not_null = F.col("number").isNotNull() | F.col("text").isNotNull()
    totals_df = counts_df.groupBy("index").agg(
        F.sum("count"),
        F.sum(F.when(is_not_null, F.col("count"))),
        F.count_if(is_not_null),
    )
    non_null_counts = [0] * len(scales)
    null_fractions = [1.0] * len(scales)
    low_cardinality_indices = []
    for index, row_count, value_count, distinct_count in totals_df.collect():
        non_null_counts[index] = value_count or 0
        null_fractions[index] = 1 - non_null_counts[index] / row_count
        low_cardinality_indices += [index] * (distinct_count <= resolution)

    count = F.col("count")
    ranked_df = running_total(
        counts_df.filter(is_not_null), count, "rank", ["index"], ["number", "text"]
    )
    ranked_df = ranked_df.select(
        "index", (F.col("rank") - count).alias("below"), count, "number", "text"
    )
    is_knot = F.col("index").isin(low_cardinality_indices) | _covers_quantile_rank(
        non_null_counts, resolution
    )
    knots = defaultdict(list)
    for index, rows_below, rows_equal, number, text in sorted(
        ranked_df.filter(is_knot).collect()
    ):
        knots[index].append((rows_below, rows_equal, number if text is None else text))
    marginals = []
    for index, (field, scale) in enumerate(zip(df.schema, scales)):
        rows_below, rows_equal, values = (
            [knot[i] for knot in knots[index]] for i in range(3)
        )
        prev_end_ranks = [0, *map(sum, zip(rows_below, rows_equal))]
        gaps = [start - end for start, end in zip(rows_below, prev_end_ranks)]
        metadata = (
            field.name,
            field.dataType.simpleString(),
            scale,
            null_fractions[index],
        )
        marginals.append(Marginal(*metadata, values, rows_equal, gaps))
    rare_texts_df = ranked_df.filter(~is_knot & F.col("text").isNotNull())
    return marginals, rare_texts_df.select("index", "text", "below", "count")


def value_counts(df: DataFrame, scales: list[str]) -> DataFrame:
    """Count occurrences of each `number` or `text` value, including nulls, per column `index`."""
    null_number = F.expr("double(NULL) AS number")
    null_text = F.expr("string(NULL) AS text")
    cells = [
        (
            F.struct(null_number, cast_to_scale(name, scale).alias("text"))
            if scale == TEXT
            else F.struct(cast_to_scale(name, scale).alias("number"), null_text)
        )
        for name, scale in zip(df.columns, scales)
    ]
    exploded_df = df.select(F.posexplode(F.array(*cells)).alias("index", "cell"))
    return exploded_df.groupBy("index", "cell.number", "cell.text").count()


def _covers_quantile_rank(non_null_counts: list[int], resolution: int) -> Column:
    total = F.get(literal_array(non_null_counts, "double"), F.col("index"))

    def get_rank_buckets(rank: Column) -> Column:
        tail_buckets = (
            F.floor(F.log2(2 * distance + 1)) for distance in (rank, total - rank)
        )
        return F.array(F.floor(rank / total * resolution), *tail_buckets)

    return get_rank_buckets(F.col("below")) != get_rank_buckets(
        F.col("below") + F.col("count")
    )
