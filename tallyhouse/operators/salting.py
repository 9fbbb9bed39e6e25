"""A salted parent-to-child left join that distributes skewed keys across tasks.

Adaptive query execution cannot split a skewed key on the right side of a left join. It also detects
skew by input bytes, whereas the cost here is copying a wide parent row onto each narrow child row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROWS_PER_SALT = 2_000
_MAX_SALTS = 100_000
# Caps the broadcast size. Any remaining key has under 1/10,000 of the rows and is joined unsalted.
_MAX_SKEWED_KEYS = 10_000

_SALTS, _SALT = "_salts", "_salt"


def find_skewed_keys(
    counts_df: DataFrame, join_key: str, rows_per_salt: int = _ROWS_PER_SALT
) -> DataFrame:
    """Return the skewed keys and the number of salts for each, given the child `count` per key.

    The result is collected eagerly so that both sides of a join are salted consistently.
    """
    num_salts = F.least(F.ceil(F.col("count") / rows_per_salt), F.lit(_MAX_SALTS))
    skewed_keys_df = (
        counts_df.filter(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"))
        .limit(_MAX_SKEWED_KEYS)
        .select(join_key, num_salts.cast("int").alias(_SALTS))
    )
    return F.broadcast(counts_df.sparkSession.createDataFrame(skewed_keys_df.toArrow()))


def salted_left_join(
    parent_df: DataFrame,
    child_df: DataFrame,
    join_key: str,
    child_id_col: str,
    skewed_keys_df: DataFrame,
) -> DataFrame:
    """Left join `parent_df` to `child_df`, salting the child keys found by `find_skewed_keys`.

    `child_id_col` is hashed to assign each child row a salt and must not contain nulls.
    """
    num_salts = F.coalesce(_SALTS, F.lit(1))
    salted_parent_df = parent_df.join(skewed_keys_df, join_key, "left").withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_child_df = child_df.join(skewed_keys_df, join_key, "left").withColumn(
        _SALT, F.pmod(F.hash(child_id_col), num_salts)
    )
    joined_df = salted_parent_df.join(
        salted_child_df.drop(_SALTS), [join_key, _SALT], "left"
    )
    # A skewed key always has children, so drop its unmatched parent replicas as salting artifacts.
    return joined_df.filter(
        F.col(_SALTS).isNull() | F.col(child_id_col).isNotNull()
    ).drop(_SALTS, _SALT)
