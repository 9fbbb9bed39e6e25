"""Count and clean the words in titles, reviews and documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import collapse_repeats
from tallyhouse.operators.ranking import top_rows
from tallyhouse.operators.word_counts import count_words


def count_title_words(df: DataFrame, title_col: str) -> DataFrame:
    """Count the words in `title_col`, most frequent first. Extra spaces count as empty words."""
    return count_words(df, title_col, keep_empty=True).orderBy(
        F.desc("word_count"), "word"
    )


def clean_reviews(feedback: DataFrame) -> DataFrame:
    """Deduplicate feedback and return each review as `cleaned`, collapsing consecutive repeats."""
    reviews = feedback.select("feedback_id", "review").distinct()
    return reviews.select("feedback_id", collapse_repeats("review").alias("cleaned"))


def get_top_cleaned_tokens(df: DataFrame, text_col: str, limit: int = 100) -> DataFrame:
    """Return the `limit` most frequent tokens after collapsing consecutive duplicate words."""
    token_counts = count_words(df, collapse_repeats(text_col)).toDF(
        "token", "token_count"
    )
    return top_rows(token_counts, [F.desc("token_count"), "token"], limit)
