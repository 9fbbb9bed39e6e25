"""SQL-style column constraints as table-level data quality checks. As in SQL, null passes a CHECK."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import make_struct


@dataclass(frozen=True)
class NotNull:
    """The column must not be null. Empty strings are allowed."""

    name: ClassVar[str] = "not_null"
    column: str

    def broken(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class MaxLength:
    """The column may hold at most `limit` code points."""

    name: ClassVar[str] = "max_length"
    column: str
    limit: int

    def broken(self) -> Column:
        return F.length(self.column) > self.limit


@dataclass(frozen=True)
class AllowedValues:
    """The column must be exactly one of `values`."""

    name: ClassVar[str] = "allowed_values"
    column: str
    values: tuple[str, ...]

    def broken(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


Rule = NotNull | MaxLength | AllowedValues


def violates_any_rule(rules: Iterable[Rule]) -> Column:
    """Return whether a row violates at least one of `rules`. The result is never null."""
    return reduce(or_, (rule.broken() for rule in rules)).eqNullSafe(True)


def find_rule_violations(
    df: DataFrame, key_col: str, rules: Sequence[Rule]
) -> DataFrame:
    """Return `row_id`, `column_name` and `rule_name` for each violation, using a single scan."""
    violations = [
        F.when(rule.broken(), make_struct(column_name=rule.column, rule_name=rule.name))
        for rule in rules
    ]
    return df.filter(violates_any_rule(rules)).select(
        F.col(key_col).alias("row_id"), F.inline(F.array_compact(F.array(*violations)))
    )


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `occurrences`. Keys containing a null are ignored."""
    counts_df = (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(F.count("*").alias("occurrences"))
    )
    return counts_df.filter(F.col("occurrences") > 1)
