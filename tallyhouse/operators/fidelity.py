"""Fidelity metrics comparing a synthetic table with its source, computed without sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column, literal_array
from tallyhouse.operators.marginals import TEXT, get_scale, value_counts
from tallyhouse.operators.ordered import running_total, sort_into_blocks
from tallyhouse.operators.profile import aggregate_per_column
from tallyhouse.operators.reshape import conform_to_schema, union_with_label


def fidelity_report(source_df: DataFrame, synthetic_df: DataFrame) -> DataFrame:
    """Report null fractions, `distance` and `lost_rows` for each column common to both tables.

    For text, `distance` is the total variation distance between the two distributions, and a source
    row is lost if no synthetic row has its value. For numbers and dates, it is the
    Kolmogorov-Smirnov distance, and a source row is lost if it lies outside the synthetic range.
    Both metrics ignore nulls, and are null if either side has no non-null values.
    """
    common_cols = [name for name in source_df.columns if name in synthetic_df.columns]
    if not common_cols:
        raise ValueError("The two tables have no column in common.")
    source_df = source_df.select(*map(column, common_cols))
    scales = [get_scale(field.dataType) for field in source_df.schema]
    comparison_df = _compare_value_counts(
        source_df, conform_to_schema(synthetic_df, source_df.schema), scales
    )
    counts_df = sort_into_blocks(comparison_df, ["index", "number", "text"])
    source_count = F.col("old")
    synthetic_count = F.col("new")
    number = F.col("number")
    is_not_null = number.isNotNull() | F.col("text").isNotNull()
    stats_df = counts_df.groupBy("index").agg(
        F.sum(F.when(is_not_null, source_count)).alias("old_values"),
        F.sum(F.when(is_not_null, synthetic_count)).alias("new_values"),
        F.try_divide(
            F.sum(F.when(is_not_null, 0).otherwise(source_count)), F.sum(source_count)
        ).alias("old_nulls"),
        F.try_divide(
            F.sum(F.when(is_not_null, 0).otherwise(synthetic_count)),
            F.sum(synthetic_count),
        ).alias("new_nulls"),
        F.min(F.when(synthetic_count > 0, number)).alias("lowest"),
        F.max(F.when(synthetic_count > 0, number)).alias("highest"),
    )
    stats_by_index = {row["index"]: row.asDict() for row in stats_df.collect()}

    def get_stat(name: str) -> Column:
        values = [
            stats_by_index.get(index, {}).get(name) for index in range(len(common_cols))
        ]
        return F.element_at(literal_array(values, "double"), F.col("column_no"))

    values_df = counts_df.filter(is_not_null).withColumn(
        "column_no", F.col("index") + 1
    )
    values_df = values_df.filter(
        (get_stat("old_values") > 0) & (get_stat("new_values") > 0)
    )
    prob_diff = F.try_divide(source_count, get_stat("old_values")) - F.try_divide(
        synthetic_count, get_stat("new_values")
    )
    is_text = F.element_at(literal_array(scales, "string"), F.col("column_no")) == TEXT
    is_out_of_range = ~number.between(get_stat("lowest"), get_stat("highest"))
    is_lost = F.when(is_text, synthetic_count == 0).otherwise(is_out_of_range)
    return aggregate_per_column(
        running_total(values_df, prob_diff, "lead", ["index"], ["number", "text"]),
        common_cols,
        get_stat("old_nulls").alias("source_null_share"),
        get_stat("new_nulls").alias("synthetic_null_share"),
        F.when(is_text, F.sum(F.abs(prob_diff)) / 2)
        .otherwise(F.max(F.abs("lead")))
        .alias("distance"),
        F.sum(source_count * is_lost.cast("int")).alias("lost_rows"),
    ).drop("column_no")


def _compare_value_counts(
    source_df: DataFrame, synthetic_df: DataFrame, scales: list[str]
) -> DataFrame:
    """Return the source (`old`) and synthetic (`new`) count of each value in each column."""
    counts_by_side = {
        "old": value_counts(source_df, scales),
        "new": value_counts(synthetic_df, scales),
    }
    sums = (
        F.sum(F.when(F.col("side") == side, F.col("count")).otherwise(0)).alias(side)
        for side in counts_by_side
    )
    return (
        union_with_label(counts_by_side, "side")
        .groupBy("index", "number", "text")
        .agg(*sums)
    )
