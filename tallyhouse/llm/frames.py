"""DataFrame helpers shared by the corpus operators."""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import scratch
from tallyhouse.functions.columns import ColumnOrName, column
from tallyhouse.session import configured

_MATERIALIZE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Shuffle files are no longer needed once the result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # AQE avoids sorting by using a shuffled hash join if every partition of one side is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Eagerly write `df` to a new table in the cluster's shared directory and read it back."""
    with configured(df.sparkSession, _MATERIALIZE_CONF):
        return scratch.stored(df, purpose)


class Workspace(ExitStack):
    """Manages temporary tables in the shared directory for the duration of a `with` block.

    The tables truncate lineage and survive executor loss. A join between stored tables also
    reshuffles both sides, which lets adaptive query execution (AQE) split skewed keys.
    """

    def store(self, df: DataFrame) -> DataFrame:
        with configured(df.sparkSession, _MATERIALIZE_CONF):
            return self.enter_context(scratch.snapshot(df))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column of `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a top-level column, replacing columns of the same name."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct_col)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, lookup_key: str
) -> DataFrame:
    """Left join `lookup_df` on `join_key == lookup_key`, adding its non-key columns to `df`.

    The added columns are null for unmatched rows and replace existing columns of the same name.
    """
    key_col = unique_column_name(df, "match")
    values_col = unique_column_name(df, "found")
    fields = [name for name in lookup_df.columns if name != lookup_key]
    struct_df = lookup_df.select(
        F.col(lookup_key).alias(key_col), F.struct(*fields).alias(values_col)
    )
    joined_df = df.join(struct_df, join_key == F.col(key_col), "left")
    return joined_df.withColumns(
        {name: F.col(values_col)[name] for name in fields}
    ).drop(key_col, values_col)


def document_key(doc_id: ColumnOrName, text: ColumnOrName) -> Column:
    """Build a non-null composite key that sorts documents by id, nulls first.

    A hash of the text distinguishes and orders rows with the same id. Rows with the same id and
    text hash are treated as the same document.
    """
    return F.struct(
        column(doc_id).alias("id"), F.xxhash64(column(text)).alias("variant")
    )


def held_out(doc_id: ColumnOrName, folds: int = 5) -> Column:
    """Return whether a document belongs to the holdout set.

    A document is held out if its id is null or the CRC-32 of its id, cast to a string, is divisible
    by `folds`.
    """
    return F.coalesce(F.crc32(column(doc_id).cast("string")) % folds == 0, F.lit(True))
