"""Customer data sources: shop tables, link tables and a ten-file CSV export."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import integer_key
from tallyhouse.operators.ranking import deduplicate_by_key
from tallyhouse.sources.csv import CsvStore, apply_schema, with_record_numbers
from tallyhouse.sources.store import Store

_TYPICAL_LINES_PER_ORDER = 3


class CustomerSource(ABC):
    """Input tables for the customer mart. The first column of each table is its key."""

    @abstractmethod
    def users(self) -> DataFrame:
        """Return `user_id`, `name`, `email`, `registration_date` and keys to the three lookups."""

    @abstractmethod
    def locations(self) -> DataFrame:
        """Return the location lookup: `location_id` and `location_name`."""

    @abstractmethod
    def segments(self) -> DataFrame:
        """Return the segment lookup: `segment_id`, `segment_name` and `discount` in percent."""

    @abstractmethod
    def contact_types(self) -> DataFrame:
        """Return the contact type lookup: `contact_type_id` and `contact_type`.

        Users reference it through their `contact_type_ids` array.
        """

    @abstractmethod
    def products(self) -> DataFrame:
        """Return `product_id`, `product_name`, `product_group` and `list_price` (a string)."""

    @abstractmethod
    def sales(self) -> DataFrame:
        """Return `purchase_id`, `user_id`, `product_id`, `purchase_date` and `quantity`."""

    @abstractmethod
    def product_feedback(self) -> DataFrame:
        """Return `feedback_id`, `purchase_id`, `rating` and `review`. May contain duplicates."""

    @abstractmethod
    def service_feedback(self) -> DataFrame:
        """Return `feedback_id`, `user_id`, `rating` and `review`. May contain duplicates."""

    def purchases(self) -> DataFrame:
        """Return the sales that have a matching user."""
        return self.sales().join(self.users(), "user_id", "left_semi")

    def sales_per_user(self) -> DataFrame:
        """Return an approximate sales `count` per `user_id`, used to mitigate data skew."""
        return self.sales().groupBy("user_id").count()


class ShopCustomerSource(CustomerSource):
    """Reads the shop tables from any store. Each order line is a sale, regardless of status."""

    def __init__(self, store: Store):
        self._read = cache(store.read)

    def users(self) -> DataFrame:
        full_name = F.concat_ws(" ", "first_name", "last_name")
        return self._read("shop_users").withColumn("name", full_name)

    def locations(self) -> DataFrame:
        return self._list("location").toDF("location_id", "location_name")

    def segments(self) -> DataFrame:
        return self._list("segment", "discount").toDF(
            "segment_id", "segment_name", "discount"
        )

    def contact_types(self) -> DataFrame:
        return self._list("contact").toDF("contact_type_id", "contact_type")

    def products(self) -> DataFrame:
        products = self._read("shop_products")
        return products.select(
            "product_id", "product_name", "product_group", "list_price"
        )

    def sales(self) -> DataFrame:
        return self._lines_of(self._read("shop_orders"))

    def purchases(self) -> DataFrame:
        return self._lines_of(
            self._read("shop_orders").join(self.users(), "user_id", "left_semi")
        )

    def sales_per_user(self) -> DataFrame:
        estimated_lines = (F.count("*") * _TYPICAL_LINES_PER_ORDER).alias("count")
        return self._read("shop_orders").groupBy("user_id").agg(estimated_lines)

    def product_feedback(self) -> DataFrame:
        purchase_id = integer_key("purchase_id").alias("purchase_id")
        return self._feedback("product").select(
            "feedback_id", purchase_id, "rating", "review"
        )

    def service_feedback(self) -> DataFrame:
        user_id = F.col("customer_id").alias("user_id")
        return self._feedback("service").select(
            "feedback_id", user_id, "rating", "review"
        )

    def _list(self, list_name: str, *extra_cols: str) -> DataFrame:
        entries = self._read("lookup_lists").filter(F.col("list_name") == list_name)
        return entries.select("entry_id", "entry_name", *extra_cols)

    def _feedback(self, kind: str) -> DataFrame:
        return self._read("customer_feedback").filter(F.col("kind") == kind)

    def _lines_of(self, orders: DataFrame) -> DataFrame:
        order_lines = self._read("order_details").join(orders, "order_id")
        return order_lines.select(
            F.col("order_detail_id").alias("purchase_id"),
            "user_id",
            "product_id",
            F.col("order_date").cast("date").alias("purchase_date"),
            "quantity",
        )


class LinkTableCustomerSource(ShopCustomerSource):
    """Reads the shop tables, taking segments and contact channels from two link tables.

    A customer's channels are ordered by `row_no`, and their first segment that exists in the
    segment lookup is used.
    """

    def users(self) -> DataFrame:
        segments, contacts = (
            self._read(table).withColumnsRenamed(
                {"customer_id": "user_id", "row_no": "position"}
            )
            for table in ("customer_segments", "customer_contacts")
        )
        valid_segments = segments.join(self.segments(), "segment_id", "left_semi")
        return _with_links(
            super().users().drop("segment_id", "contact_type_ids"),
            valid_segments,
            contacts,
        )


EXPORT_SCHEMAS = {
    "customers": """
        user_id bigint, name string, email string, location_id bigint,
        registration_date timestamp_ntz
    """,
    "locations": "location_id bigint, location_name string",
    "segments": "segment_id bigint, segment_name string, discount int",
    "customer_segments": "user_id bigint, segment_id bigint",
    "contact_types": "contact_type_id bigint, contact_type string",
    "customer_contacts": "user_id bigint, contact_type_id bigint",
    "products": "product_id bigint, product_name string, product_group string, list_price string",
    "purchases": """
        purchase_id bigint, user_id bigint, product_id bigint, purchase_date date, quantity int
    """,
    "product_feedback": "feedback_id bigint, purchase_id bigint, rating int, review string",
    "service_feedback": "feedback_id bigint, user_id bigint, rating int, review string",
}


class CsvCustomerSource(CustomerSource):
    """Reads a directory with one CSV file per `EXPORT_SCHEMAS` table, columns in schema order.

    `names` maps table names to file names where they differ. A customer's contact channels keep
    their file order, and if a customer has several segments, the first is used.
    """

    def __init__(self, store: CsvStore, names: Mapping[str, str] | None = None):
        self._files = store
        self._names = dict(names or {})
        if unknown := self._names.keys() - EXPORT_SCHEMAS.keys():
            raise ValueError(
                f"An export has the tables {list(EXPORT_SCHEMAS)}, not {unknown}."
            )
        self._numbered = cache(self._read_numbered)

    def users(self) -> DataFrame:
        link_tables = map(self._numbered, ("customer_segments", "customer_contacts"))
        return _with_links(self._read("customers"), *link_tables)

    def locations(self) -> DataFrame:
        return self._read("locations")

    def segments(self) -> DataFrame:
        return self._read("segments")

    def contact_types(self) -> DataFrame:
        return self._read("contact_types")

    def products(self) -> DataFrame:
        return self._read("products")

    def sales(self) -> DataFrame:
        return self._read("purchases").filter(F.col("purchase_id").isNotNull())

    def product_feedback(self) -> DataFrame:
        return self._read("product_feedback")

    def service_feedback(self) -> DataFrame:
        return self._read("service_feedback")

    def _read(self, table: str) -> DataFrame:
        return apply_schema(self._text(table), EXPORT_SCHEMAS[table])

    def _read_numbered(self, table: str) -> DataFrame:
        numbered = with_record_numbers(self._text(table), "position")
        return apply_schema(numbered, f"{EXPORT_SCHEMAS[table]}, position bigint")

    def _text(self, table: str) -> DataFrame:
        return self._files.read_text(self._names.get(table, table))


def _with_links(
    users: DataFrame, segments: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Add each user's first `segment_id` and all `contact_type_ids`, ordered by `position`."""
    first_segments = deduplicate_by_key(segments, ["user_id"], "position").drop(
        "position"
    )
    sorted_contacts = F.sort_array(
        F.collect_list(F.struct("position", "contact_type_id"))
    )
    channels = contacts.groupBy("user_id").agg(
        sorted_contacts["contact_type_id"].alias("contact_type_ids")
    )
    return users.join(first_segments, "user_id", "left").join(
        channels, "user_id", "left"
    )
