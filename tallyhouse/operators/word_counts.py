"""Word frequencies over a text column."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.text import words
from tallyhouse.operators.profile import group_by_partition_bucket

# A frequent-items sketch that tracks m of N words has a maximum count error of 3.5 N / m.
_SKETCH_ERROR_FACTOR = 3.5


def count_words(
    df: DataFrame, text_col: ColumnOrName, keep_empty: bool = False
) -> DataFrame:
    """Return the exact `word_count` of each `word`, splitting on single spaces."""
    words_df = df.select(F.explode(words(text_col, keep_empty)).alias("word"))
    return words_df.groupBy("word").agg(F.count("*").alias("word_count"))


def find_frequent_words(
    df: DataFrame, text_col: ColumnOrName, one_in: int
) -> DataFrame:
    """Find words that make up at least 1 / `one_in` of all N words, using a bounded-size sketch.

    Returns `word`, `approx_count` and the exact `total_words`. There are no false negatives, count
    error is at most N / (2 * `one_in`), and no word rarer than that is reported. Only sketches are
    shuffled, not the vocabulary, and they are merged in two stages so no task receives them all.
    """
    max_items_tracked = math.ceil(_SKETCH_ERROR_FACTOR * 2 * one_in)
    words_df = df.select(F.explode(words(text_col)).alias("word"))
    sketches_df = group_by_partition_bucket(words_df).agg(
        F.expr(f"approx_top_k_accumulate(word, {max_items_tracked})").alias("sketch"),
        F.count("*").alias("words"),
    )
    # Group by a constant: a global aggregate would also merge on empty partitions, which fails.
    merged_df = sketches_df.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("words").alias("total_words"),
    )
    estimates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * one_in})"))
    return merged_df.select(
        estimates.alias("word", "approx_count"), "total_words"
    ).filter(F.col("approx_count") * one_in >= F.col("total_words"))
