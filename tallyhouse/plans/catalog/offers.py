"""Parse names, prices, dates and delivery license plates from raw supplier offers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import iso_date, newspaper_date
from tallyhouse.functions.numbers import plain_number
from tallyhouse.functions.text import (
    PLATE_NUMBER_LENGTH,
    split_name_and_description,
    plate_pattern,
)
from tallyhouse.operators.date_ranges import daily_totals, explode_date_range
from tallyhouse.operators.ranking import deduplicate_by_key


def with_name_and_description(offers_df: DataFrame) -> DataFrame:
    """Add `product_name` and `description` by splitting the pipe-delimited `offer_text`."""
    name, description = split_name_and_description("offer_text")
    return offers_df.withColumns({"product_name": name, "description": description})


def with_prices(offers_df: DataFrame) -> DataFrame:
    """Parse `price_text` into `price`, flagging non-null values that fail as `unreadable`."""
    priced_df = offers_df.withColumn("price", plain_number("price_text"))
    return priced_df.withColumn(
        "unreadable", F.isnotnull("price_text") & F.isnull("price")
    )


def deduplicate_by_name(offers_df: DataFrame) -> DataFrame:
    """Keep the earliest offer for each non-null product name."""
    named_df = offers_df.filter(F.col("product_name").isNotNull())
    return deduplicate_by_key(named_df, ["product_name"], "feed_id")


def parse_publication_dates(offers_df: DataFrame) -> DataFrame:
    """Return each offer's `published_on` date and its newspaper date format, `date_style`."""
    return offers_df.select(
        "feed_id", newspaper_date("published_text").alias("parsed")
    ).select(
        "feed_id",
        F.col("parsed.day").alias("published_on"),
        F.col("parsed.style").alias("date_style"),
    )


def explode_offer_days(offers_df: DataFrame) -> DataFrame:
    """Explode each offer's date range into one row per day."""
    days_df = explode_date_range(
        _with_date_ranges(offers_df), "first_day", "last_day", "offer_day"
    )
    return days_df.select("feed_id", "offer_day")


def aggregate_offers_by_day(offers_df: DataFrame) -> DataFrame:
    """Return the offer count and total stock for each day with at least one active offer."""
    measures = {"active_offers": F.lit(1), "offered_stock": F.col("stock_quantity")}
    return daily_totals(
        _with_date_ranges(offers_df), "first_day", "last_day", "offer_day", measures
    )


def extract_license_plates(offers_df: DataFrame, whole_note: bool = False) -> DataFrame:
    """Extract the first license plate in each delivery note. `whole_note` requires a full match."""
    pattern = plate_pattern(whole_text=whole_note)
    plate = F.regexp_extract("delivery_note", pattern, 0)
    return offers_df.filter(F.col("delivery_note").rlike(pattern)).select(
        "feed_id",
        F.left(plate, F.lit(PLATE_NUMBER_LENGTH)).alias("plate_number"),
        F.substr(plate, F.lit(PLATE_NUMBER_LENGTH + 1)).alias("region_code"),
    )


def count_plates_by_region(plates_df: DataFrame) -> DataFrame:
    """Count delivery notes and distinct plates per region code."""
    return plates_df.groupBy("region_code").agg(
        F.count("*").alias("note_count"),
        F.count_distinct("plate_number").alias("plate_count"),
    )


def _with_date_ranges(offers_df: DataFrame) -> DataFrame:
    bounds = {"first_day": iso_date("start_text"), "last_day": iso_date("end_text")}
    return offers_df.withColumns(bounds)
