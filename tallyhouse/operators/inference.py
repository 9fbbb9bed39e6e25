"""Infer column types and semantic roles from a table's values."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.functions.columns import column
from tallyhouse.functions.dates import iso_day
from tallyhouse.operators.profile import (
    unpivot_columns,
    hll_sketch,
    aggregate_per_column,
    group_by_partition_bucket,
)
from tallyhouse.operators.reshape import NESTED_TYPES

_log = logging.getLogger(__name__)

INTEGER = "integer"
FRACTION = "fraction"
DATE = "date"
TEXT = "text"
ID, CATEGORY, NUMBER = "id", "category", "number"
ROLES = (ID, CATEGORY, NUMBER, DATE)

_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)\z"
_DIGIT_UPPER_BOUND = chr(ord("9") + 1)
_PADDED_DATE_LENGTH = len("yyyy-MM-dd")
_BIGINT_DIGITS = 18
_DECIMAL_DIGITS = 38


def infer_kinds(df: DataFrame) -> DataFrame:
    """Infer the narrowest kind that fits every value of each string column.

    The kinds, in order, are `integer`, `fraction`, `date` and `text`; all-null columns are `text`.
    Returns `column_name`, `column_no`, `value_count`, `inferred_kind`, and the maximum
    `whole_digits` and `decimals` of any number. Scans all rows, as one mismatch changes the kind.
    """
    kind = F.col("kind")
    length = F.octet_length("value")
    inferred_kind = (
        F.when(F.every(kind == INTEGER), INTEGER)
        .when(F.every(kind.isin(INTEGER, FRACTION)), FRACTION)
        .when(F.every((kind == DATE) & (length == _PADDED_DATE_LENGTH)), DATE)
        .otherwise(TEXT)
    )
    integer_digits = F.octet_length(F.substring_index("value", ".", 1))
    return aggregate_per_column(
        _classify_cells(df),
        df.columns,
        F.count(kind).alias("value_count"),
        inferred_kind.alias("inferred_kind"),
        F.max(integer_digits).alias("whole_digits"),
        F.greatest(F.max(length - integer_digits - 1), F.lit(0)).alias("decimals"),
    )


def cast_to_inferred_types(df: DataFrame) -> DataFrame:
    """Cast string columns to their inferred types where this loses no precision."""
    types = {}
    for stats in infer_kinds(df).filter(F.col("inferred_kind") != TEXT).collect():
        precision = stats.whole_digits + stats.decimals
        if stats.inferred_kind == DATE:
            types[stats.column_name] = "date"
        elif stats.inferred_kind == INTEGER and precision <= _BIGINT_DIGITS:
            types[stats.column_name] = "bigint"
        elif precision <= _DECIMAL_DIGITS:
            types[stats.column_name] = f"decimal({precision},{stats.decimals})"
    return df.withColumns(
        {name: column(name).cast(data_type) for name, data_type in types.items()}
    )


@dataclass(frozen=True)
class RoleThresholds:
    """Classification thresholds for `detect_roles`.

    A column is a number or date if at least the fraction `readable` of its values parse as one.
    Text is an ID if its distinct ratio reaches `unique`. So are integers that also cover the
    fraction `dense` of their range, which amounts cannot do without duplicates.

    Repeated or sparse keys are indistinguishable from amounts, so they count as IDs only if the
    column name matches `id_name` and cardinality is high: the distinct ratio reaches `varied`, or
    the distinct count exceeds `scale_points` (more than an age, a rating or a percentage has).
    """

    readable: float = 0.95
    unique: float = 0.95
    dense: float = 0.5
    varied: float = 0.1
    scale_points: int = 128
    id_name: str = r"(?i)(\A|[^a-z])(id|key|no)\z"


def detect_roles(
    df: DataFrame, thresholds: RoleThresholds = RoleThresholds()
) -> DataFrame:
    """Infer each column's `role` (`id`, `category`, `number` or `date`) from its values.

    Declared types are ignored, and a few unparseable values do not change a role. The supporting
    counts are also returned, and numeric columns that might be keys are flagged as `doubtful`.
    """
    kind = F.col("kind")
    integer_value = F.when(
        kind == INTEGER, F.col("value").try_cast("bigint").cast("double")
    )
    non_null_df = (
        _classify_cells(df).dropna(subset="value").withColumn("whole", integer_value)
    )
    partial_stats_df = group_by_partition_bucket(non_null_df, "column_no", "kind").agg(
        F.count("*").alias("values"),
        hll_sketch(F.col("value")).alias("sketch"),
        F.min("whole").alias("lowest"),
        F.max("whole").alias("highest"),
    )

    def count_values(*kinds: str) -> Column:
        return F.coalesce(F.sum(F.when(kind.isin(*kinds), F.col("values"))), F.lit(0))

    stats_df = aggregate_per_column(
        partial_stats_df,
        df.columns,
        count_values(INTEGER, FRACTION, DATE, TEXT).alias("value_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("approx_distinct"),
        count_values(INTEGER, FRACTION).alias("number_count"),
        count_values(DATE).alias("date_count"),
        count_values(INTEGER).alias("whole_count"),
        (F.max("highest") - F.min("lowest") + 1).alias("whole_range"),
    )
    count_cols = [
        "value_count",
        "approx_distinct",
        "number_count",
        "whole_count",
        "date_count",
    ]
    role, is_ambiguous = _role_and_ambiguity_columns(thresholds)
    return stats_df.select("column_name", "column_no", role, *count_cols, is_ambiguous)


def drop_id_columns(
    df: DataFrame,
    overrides: Mapping[str, str] | None = None,
    thresholds: RoleThresholds = RoleThresholds(),
) -> DataFrame:
    """Drop and log ID columns, and convert the rest to numbers, dates or text according to role.

    Roles in `overrides` take precedence over those inferred by `detect_roles`.
    """
    overrides = overrides or {}
    if not (
        overrides.keys() <= set(df.columns) and set(overrides.values()) <= set(ROLES)
    ):
        raise ValueError(
            f"An override gives one of {df.columns} one of the roles {ROLES}."
        )
    output_cols = []
    for stats in detect_roles(df, thresholds).orderBy("column_no").collect():
        name = stats.column_name
        role = overrides.get(stats.column_name, stats.role)
        if role == ID:
            _log.warning("Leaving out the column %s, which holds ids.", name)
            continue
        value = column(name)
        data_type = df.schema[name].dataType
        is_text = isinstance(data_type, StringType)
        if isinstance(data_type, NESTED_TYPES):
            value = F.to_json(value)
        elif overrides.get(name) == CATEGORY:
            value = value.cast("string")
        elif is_text and role == DATE:
            value = iso_day(value)
        elif is_text and role == NUMBER:
            all_integers = stats.whole_count == stats.number_count
            value = value.try_cast("bigint" if all_integers else "double")
        output_cols.append(value.alias(name))
    return df.select(*output_cols)


def _role_and_ambiguity_columns(thresholds: RoleThresholds) -> tuple[Column, Column]:
    value_count = F.col("value_count")
    distinct_count = F.col("approx_distinct")
    min_parseable = value_count * thresholds.readable
    is_integer = F.col("whole_count") >= min_parseable
    is_unique = distinct_count >= value_count * thresholds.unique
    is_dense = distinct_count >= F.col("whole_range") * thresholds.dense
    is_high_cardinality = distinct_count >= value_count * thresholds.varied
    has_id_name = F.col("column_name").rlike(thresholds.id_name)
    is_key = (is_unique & is_dense) | (
        has_id_name & (is_high_cardinality | (distinct_count > thresholds.scale_points))
    )
    role = (
        F.when(value_count == 0, CATEGORY)
        .when(F.col("date_count") >= min_parseable, DATE)
        .when(is_integer & is_key, ID)
        .when(F.col("number_count") >= min_parseable, NUMBER)
        .when(is_unique, ID)
        .otherwise(CATEGORY)
    )
    return role.alias("role"), (
        (role == NUMBER) & is_integer & (is_high_cardinality | has_id_name)
    ).alias("doubtful")


def _classify_cells(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell with its `kind`. Most text short-circuits on its first character."""
    value = F.col("value")
    numeric_kind = F.when(value.contains("."), FRACTION).otherwise(INTEGER)
    kind = (
        F.when(value >= _DIGIT_UPPER_BOUND, TEXT)
        .when(value.rlike(_DECIMAL_PATTERN), numeric_kind)
        .when(iso_day(value).isNotNull(), DATE)
        .when(value.isNotNull(), TEXT)
    )
    return unpivot_columns(df).withColumn("kind", kind)
