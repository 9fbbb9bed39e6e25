"""The customer mart: denormalized customer data with one row per purchase.

Feedback and contact channels are aggregated to one row per key before joining, so the joins neither
duplicate nor drop purchases. Intermediate DataFrames use the mart's column names, so a report can
run on the stored mart or on only the inputs it needs, avoiding the other joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import literal_array
from tallyhouse.functions.numbers import plain_number
from tallyhouse.operators.salting import find_skewed_keys, salted_left_join
from tallyhouse.plans.customers.sources import CustomerSource
from tallyhouse.sources.store import Store

MART_TABLE = "customer_mart"
# Maximum number of contact channels to resolve with a literal map; above this, a join is used.
MOST_INLINE_CHANNELS = 256

MART_COLUMNS = """
    user_id purchase_id name email registration_date location_name segment_name discount
    contact_types service_rating service_comment purchase_date product_id quantity product_name
    product_group price product_rating review product_feedback_id
""".split()

WIDE_COLUMNS = """
    user_id contact_type_id purchase_id email location_name contact_type purchase_date quantity
    product_name list_price product_rating service_rating
""".split()


def build_mart_rows(source: CustomerSource) -> DataFrame:
    """Build one row per purchase. Users with no purchases get one row with null purchase columns."""
    profiles_df = _with_location_and_service(get_users_with_segments(source), source)
    return _with_purchases(_with_contact_lists(profiles_df, source), source).select(
        *MART_COLUMNS
    )


def build_wide_rows(source: CustomerSource) -> DataFrame:
    """Build one row per user, contact channel and purchase. Amounts repeat, so do not sum them."""
    channel_ids = F.array_distinct(F.array_compact("contact_type_ids"))
    users_df = source.users().withColumn("contact_type_ids", channel_ids)
    return (
        _with_purchases(_with_location_and_service(users_df, source), source)
        .withColumn("contact_type_id", F.explode_outer("contact_type_ids"))
        .join(source.contact_types(), "contact_type_id", "left")
        .select(*WIDE_COLUMNS)
    )


def build_customer_mart(
    source: CustomerSource, target: Store, table: str = MART_TABLE
) -> None:
    """Rebuild the customer mart and overwrite the target table."""
    target.replace(table, build_mart_rows(source))


def get_users_with_segments(source: CustomerSource) -> DataFrame:
    """Return users with their `segment_name` and `discount`, which defaults to 0."""
    return (
        source.users()
        .join(source.segments(), "segment_id", "left")
        .fillna({"discount": 0})
    )


def with_products(purchases: DataFrame, source: CustomerSource) -> DataFrame:
    """Add the product's name, group, raw `list_price` and numeric `price`."""
    products_df = source.products().withColumn("price", plain_number("list_price"))
    return purchases.join(products_df, "product_id", "left")


def with_feedback(purchases: DataFrame, source: CustomerSource) -> DataFrame:
    """Add the ID, rating and review of the earliest feedback on each purchase."""
    feedback_by_purchase = source.product_feedback().groupBy("purchase_id")
    earliest_feedback_df = feedback_by_purchase.agg(
        F.min("feedback_id").alias("product_feedback_id"),
        F.min_by("rating", "feedback_id").alias("product_rating"),
        F.min_by("review", "feedback_id").alias("review"),
    )
    return purchases.join(earliest_feedback_df, "purchase_id", "left")


def join_feedback_to_lines(
    product_feedback: DataFrame, order_lines_df: DataFrame
) -> DataFrame:
    """Deduplicate product feedback and left join it to the order lines it references."""
    ratings_df = product_feedback.drop("review").distinct()
    joined_df = ratings_df.join(
        order_lines_df, F.col("purchase_id") == F.col("order_detail_id"), "left"
    )
    return joined_df.select("feedback_id", "rating", "order_detail_id", "product_id")


def _with_location_and_service(
    users_df: DataFrame, source: CustomerSource
) -> DataFrame:
    feedback_by_user = source.service_feedback().groupBy("user_id")
    earliest_feedback_df = feedback_by_user.agg(
        F.min_by("rating", "feedback_id").alias("service_rating"),
        F.min_by("review", "feedback_id").alias("service_comment"),
    )
    return users_df.join(source.locations(), "location_id", "left").join(
        earliest_feedback_df, "user_id", "left"
    )


def _with_contact_lists(users_df: DataFrame, source: CustomerSource) -> DataFrame:
    """Add each user's known channels as a comma-separated string, keeping order and duplicates."""
    channel_rows = (
        source.contact_types().dropna().limit(MOST_INLINE_CHANNELS + 1).collect()
    )
    if len(channel_rows) > MOST_INLINE_CHANNELS:
        return users_df.join(_aggregate_contact_lists(source), "user_id", "left")
    names_by_id = dict(channel_rows)
    channel_map = F.map_from_arrays(
        literal_array(names_by_id, "bigint"),
        literal_array(names_by_id.values(), "string"),
    )
    channel_names = F.array_compact(
        F.transform("contact_type_ids", lambda channel_id: channel_map[channel_id])
    )
    return users_df.withColumn(
        "contact_types",
        F.when(F.size(channel_names) > 0, F.array_join(channel_names, ", ")),
    )


def _aggregate_contact_lists(source: CustomerSource) -> DataFrame:
    user_channels_df = source.users().select(
        "user_id", F.posexplode("contact_type_ids").alias("position", "contact_type_id")
    )
    sorted_channels = F.sort_array(F.collect_list(F.struct("position", "contact_type")))
    return (
        user_channels_df.join(source.contact_types().dropna(), "contact_type_id")
        .groupBy("user_id")
        .agg(F.array_join(sorted_channels["contact_type"], ", ").alias("contact_types"))
    )


def _with_purchases(profiles_df: DataFrame, source: CustomerSource) -> DataFrame:
    # Reviews are the widest column, so join them last to save shuffling them an extra time.
    purchases_df = with_feedback(with_products(source.sales(), source), source)
    skewed_keys_df = find_skewed_keys(source.sales_per_user(), "user_id")
    return salted_left_join(
        profiles_df, purchases_df, "user_id", "purchase_id", skewed_keys_df
    )
