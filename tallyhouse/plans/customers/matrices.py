"""Customer-by-group matrices for any catalog, with a column for every product group in the data."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import literal_array
from tallyhouse.functions.numbers import MONEY_TYPE
from tallyhouse.scratch import snapshot
from tallyhouse.sources.store import Store

SPEND_TABLE = "spend_matrix"
SHARE_TABLE = "share_matrix"
LEGEND_TABLE = "matrix_columns"
MAX_GROUPS = 10_000

# Keeps column names within database identifier length limits.
_MAX_SLUG_LENGTH = 40


def write_matrices(
    shares: DataFrame, target: Store, most_groups: int = MAX_GROUPS
) -> None:
    """Write `compute_group_shares` output as spend and share matrices, filling empty cells with 0.

    Group names are arbitrary strings and may not be valid column names. Columns are therefore
    numbered in code point order, as in `g3_garden`, and a legend table maps each to its original
    group. Raises ValueError above `most_groups` groups; groups are never merged or dropped.
    """
    with snapshot(shares) as cells:
        groups = _collect_groups(cells, most_groups)
        column_names = [
            _make_column_name(index, group) for index, group in enumerate(groups, 1)
        ]
        for table, value_col in ((SPEND_TABLE, "spend"), (SHARE_TABLE, "share_pct")):
            target.replace(table, _pivot_cells(cells, value_col, groups, column_names))
    pairs = F.arrays_zip(
        literal_array(column_names, "string"), literal_array(groups, "string")
    )
    legend = shares.sparkSession.range(1, numPartitions=1).select(F.posexplode(pairs))
    legend = legend.select(F.col("pos") + 1, "col.*").toDF(
        "column_no", "column_name", "product_group"
    )
    target.replace(LEGEND_TABLE, legend)


def read_matrix_cells(store: Store) -> DataFrame:
    """Read the stored matrices and unpivot them to one row per user and group."""
    legend = sorted(store.read(LEGEND_TABLE).collect())

    def read_as_arrays(table: str, value_col: str) -> DataFrame:
        cells = F.array(*(entry.column_name for entry in legend)).cast(
            f"array<{MONEY_TYPE}>"
        )
        return store.read(table).select("user_id", cells.alias(value_col))

    joined = read_as_arrays(SPEND_TABLE, "spend").join(
        read_as_arrays(SHARE_TABLE, "share_pct"), "user_id"
    )
    groups = literal_array([entry.product_group for entry in legend], "string")
    return joined.select(
        "user_id", F.posexplode(F.arrays_zip("spend", "share_pct"))
    ).select(
        "user_id",
        groups[F.col("pos")].alias("product_group"),
        (F.col("pos") + 1).alias("column_no"),
        "col.*",
    )


def _collect_groups(cells: DataFrame, max_groups: int) -> list[str]:
    rows = cells.select("product_group").distinct().limit(max_groups + 1).collect()
    if len(rows) > max_groups:
        raise ValueError(
            f"There are over {max_groups} product groups. Use the long form of the report."
        )
    return sorted(row.product_group for row in rows)


def _make_column_name(index: int, group: str) -> str:
    return f"g{index}_" + re.sub("[^a-z0-9]+", "_", group.lower())[:_MAX_SLUG_LENGTH]


def _pivot_cells(
    cells: DataFrame, value_col: str, groups: Sequence[str], column_names: Sequence[str]
) -> DataFrame:
    """Pivot by group, shuffling only populated cells so shuffle cost is independent of width."""
    value_map = F.map_from_entries(
        F.collect_list(F.struct("product_group", value_col))
    ).alias("filled")
    values = F.transform(
        literal_array(groups, "string"), lambda group: F.col("filled")[group]
    )
    per_user = (
        cells.groupBy("user_id").agg(value_map).select("user_id", values.alias("cells"))
    )
    column_exprs = (
        f"CAST(coalesce(cells[{i}], 0) AS {MONEY_TYPE}) AS {name}"
        for i, name in enumerate(column_names)
    )
    return per_user.selectExpr("user_id", *column_exprs)
