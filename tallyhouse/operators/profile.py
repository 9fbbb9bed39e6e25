"""Column-level data profiling. Each profile is computed in a single scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column, literal_array, make_struct
from tallyhouse.operators.reshape import NESTED_TYPES, union_with_label

# 2^14 registers estimate a distinct count with a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# A KLL sketch of this size has a rank error below 0.02% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 16384
_NUM_SKETCH_GROUPS = 256


def hll_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _DISTINCT_PRECISION
    )


def estimate_distinct_count(value: Column) -> Column:
    """Return an aggregate expression that estimates the number of distinct non-null values."""
    return F.hll_sketch_estimate(hll_sketch(value))


def group_by_partition_bucket(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` and input partition bucket, so no task merges all sketches for a key."""
    bucketed_df = df.withColumn("_group", F.spark_partition_id() % _NUM_SKETCH_GROUPS)
    return bucketed_df.groupBy(*keys, "_group")


def unpivot_columns(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with a 1-based `column_no` and a string `value`."""
    values = [
        (
            F.to_json(column(field.name))
            if isinstance(field.dataType, NESTED_TYPES)
            else column(field.name).cast("string")
        )
        for field in df.schema
    ]
    exploded_df = df.select(F.posexplode(F.array(*values)).alias("index", "value"))
    return exploded_df.select((F.col("index") + 1).alias("column_no"), "value")


def aggregate_per_column(
    df: DataFrame, column_names: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by `column_no`, returning a row for each of `column_names` even if it has no data."""
    all_columns_df = df.sparkSession.range(
        1, len(column_names) + 1, numPartitions=1
    ).select(F.col("id").cast("int").alias("column_no"))
    padded_df = df.unionByName(all_columns_df, allowMissingColumns=True)
    column_name = F.element_at(
        literal_array(column_names, "string"), F.col("column_no")
    )
    return (
        padded_df.groupBy("column_no")
        .agg(*agg_exprs)
        .select(column_name.alias("column_name"), "*")
    )


def summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name`, `column_names` and `row_count` of each table."""
    summaries = {
        name: df.agg(
            F.lit(df.columns).alias("column_names"), F.count("*").alias("row_count")
        )
        for name, df in tables.items()
    }
    return union_with_label(summaries, "table_name")


def get_distinct_values(df: DataFrame) -> DataFrame:
    """Return each distinct `found_value` per `column_name` as a string, including null."""
    column_name = F.element_at(literal_array(df.columns, "string"), F.col("column_no"))
    distinct_df = unpivot_columns(df).distinct()
    return distinct_df.select(
        column_name.alias("column_name"), F.col("value").alias("found_value")
    )


def compute_exact_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, type, and exact row, non-null and distinct counts."""
    frequencies_df = (
        unpivot_columns(df)
        .groupBy("column_no", "value")
        .agg(F.count("*").alias("rows"))
    )
    non_null_frequency = F.when(F.col("value").isNotNull(), F.col("rows"))
    data_types = literal_array([data_type for _, data_type in df.dtypes], "string")
    return aggregate_per_column(
        frequencies_df,
        df.columns,
        F.element_at(data_types, F.col("column_no")).alias("data_type"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(non_null_frequency), F.lit(0)).alias("non_null_count"),
        F.count("value").alias("distinct_count"),
    )


def compute_approx_profile(df: DataFrame) -> DataFrame:
    """Return each column's exact row and non-null counts and its approximate distinct count."""
    indexed_cols = list(enumerate(df.columns))
    partial_agg_df = group_by_partition_bucket(df).agg(
        F.count("*").alias("rows"),
        *(
            F.count(column(name)).alias(f"filled_{index}")
            for index, name in indexed_cols
        ),
        *(
            hll_sketch(column(name)).alias(f"sketch_{index}")
            for index, name in indexed_cols
        ),
    )
    column_profiles = [
        make_struct(
            column_name=name,
            row_count=F.coalesce(F.sum("rows"), F.lit(0)),
            non_null_count=F.coalesce(F.sum(f"filled_{index}"), F.lit(0)),
            approx_distinct=F.hll_sketch_estimate(F.hll_union_agg(f"sketch_{index}")),
        )
        for index, name in indexed_cols
    ]
    return partial_agg_df.agg(F.array(*column_profiles).alias("columns")).select(
        F.inline("columns")
    )


def compute_percentiles(df: DataFrame) -> DataFrame:
    """Estimate `quantile_value` at every `pct` from 0 to 100 for each numeric column with values.

    Each result is an actual column value, cast to double. The minimum and maximum are exact.
    """
    values = F.array(*(column(name).cast("double") for name in df.columns))
    values_df = df.select(F.posexplode(values).alias("index", "value")).dropna()
    partial_agg_df = group_by_partition_bucket(values_df, "index").agg(
        F.kll_sketch_agg_double("value", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    inner_percentiles = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE),
        F.expr("array(" + ", ".join(f"{pct / 100}D" for pct in range(1, 100)) + ")"),
    )
    percentiles = F.concat(
        F.array(F.min("lowest")), inner_percentiles, F.array(F.max("highest"))
    )
    return (
        partial_agg_df.groupBy("index")
        .agg(percentiles.alias("grid"))
        .select(
            F.get(literal_array(df.columns, "string"), F.col("index")).alias(
                "column_name"
            ),
            F.posexplode("grid").alias("pct", "quantile_value"),
        )
    )
