"""Operators for date ranges with inclusive start and end dates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import make_struct


def explode_date_range(
    df: DataFrame, start_col: str, end_col: str, date_col: str, fewest_days: int = 1
) -> DataFrame:
    """Explode each row into one row per day in its date range.

    Rows whose range is null, reversed or shorter than `fewest_days` are dropped.
    """
    max_offset = F.datediff(end_col, start_col)
    day_offsets = F.sequence(F.lit(0), max_offset)
    return (
        df.filter(max_offset >= max(fewest_days - 1, 0))
        .withColumn(date_col, F.explode(day_offsets))
        .withColumn(date_col, F.date_add(start_col, date_col))
    )


def daily_totals(
    df: DataFrame,
    start_col: str,
    end_col: str,
    date_col: str,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """For each covered day, sum each amount over the active ranges, treating nulls as zero.

    Uses a sweep line instead of exploding the input ranges. Each range adds its amounts on its
    start date and subtracts them the day after its end date, so the cost is independent of range
    length and the final unpartitioned window receives at most one row per calendar day.
    """
    deltas = {"_ranges": F.lit(1)}
    deltas |= {
        name: F.coalesce(amount, F.expr("0L")) for name, amount in amounts.items()
    }
    start_event = make_struct(_since=F.col(start_col), **deltas)
    end_event = make_struct(
        _since=F.date_add(end_col, 1),
        **{name: -delta for name, delta in deltas.items()},
    )
    deltas_df = (
        df.filter(F.col(start_col) <= F.col(end_col))
        .select(F.inline(F.array(start_event, end_event)))
        .groupBy("_since")
        .agg(*(F.sum(name).alias(name) for name in deltas))
    )
    date_window = Window.orderBy("_since")
    totals_df = deltas_df.select(
        "_since",
        F.date_sub(F.lead("_since").over(date_window), 1).alias("_until"),
        *(F.sum(name).over(date_window).alias(name) for name in deltas),
    )
    active_df = totals_df.filter(F.col("_ranges") > 0)
    return explode_date_range(active_df, "_since", "_until", date_col).select(
        date_col, *amounts
    )
