"""Text queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.reshape import ensure_min_partitions
from tallyhouse.operators.word_counts import find_frequent_words
from tallyhouse.plans.texts import words
from tallyhouse.sources.parquet import ParquetStore


def title_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in product titles, most frequent first."""
    return words.count_title_words(
        ParquetStore(spark, data_dir).read("shop_products"), "product_name"
    )


def collapse_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive duplicate words in each review."""
    return words.clean_reviews(ParquetStore(spark, data_dir).read("customer_feedback"))


def cleaned_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents' 100 most frequent words after collapsing consecutive duplicates."""
    documents = ParquetStore(spark, data_dir).read("documents")
    return words.get_top_cleaned_tokens(
        ensure_min_partitions(documents.select("text")), "text"
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that make up at least 0.1% of all review words, with approximate counts."""
    feedback = ParquetStore(spark, data_dir).read("customer_feedback")
    return find_frequent_words(feedback, "review", one_in=1000)
