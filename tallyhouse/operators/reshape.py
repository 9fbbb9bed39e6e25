"""Helpers for unioning, casting and repartitioning DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from tallyhouse.functions.columns import Schema, column, to_struct_type
from tallyhouse.functions.dates import iso_date
from tallyhouse.functions.numbers import integer_key

NESTED_TYPES = (ArrayType, MapType, StructType)


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], to_struct_type(schema)).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union `dfs`, prepending a `label_col` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Cast loosely typed columns to `schema`. Values that cannot be cast become null.

    In string columns, dates must be in ISO format, integers may end in `.0` and nested values are
    parsed as JSON. NaN, which pandas uses for missing numbers, also becomes null.
    """
    source_schema = df.schema
    return df.select(
        *(
            _cast_value(
                column(field.name), source_schema[field.name].dataType, field.dataType
            ).alias(field.name)
            for field in to_struct_type(schema)
        )
    )


def _cast_value(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if isinstance(source_type, (FloatType, DoubleType)):
        value = F.when(~F.isnan(value), value)
    if source_type == target_type:
        return value
    if isinstance(source_type, StringType):
        if isinstance(target_type, DateType):
            return iso_date(value)
        if isinstance(target_type, IntegralType):
            return F.coalesce(
                value.try_cast(target_type), integer_key(value).try_cast(target_type)
            )
        if isinstance(target_type, NESTED_TYPES):
            return F.from_json(value, target_type)
    return value.try_cast(target_type)


def apply_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls and add missing columns using the values in `defaults`."""
    return df.withColumns(
        {
            name: (
                F.coalesce(column(name), F.lit(value))
                if name in df.columns
                else F.lit(value)
            )
            for name, value in defaults.items()
        }
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits so that expensive per-row work uses every core.

    A scan with enough partitions is returned unchanged, so large inputs avoid a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
