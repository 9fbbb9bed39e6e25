"""DDL schemas of the input tables, for sources without type information."""

SHOP_USERS = """
    user_id bigint, first_name string, last_name string, email string, phone string,
    registration_date timestamp_ntz, loyalty_status string, location_id bigint, segment_id bigint,
    contact_type_ids array<bigint>, registration_address string, last_known_location string
"""

PRODUCT_CATEGORIES = (
    "category_id bigint, category_name string, parent_category_id bigint"
)

SHOP_PRODUCTS = """
    product_id bigint, product_name string, description string, category_id bigint,
    price decimal(10,2), stock_quantity int, creation_date timestamp_ntz, product_group string,
    list_price string
"""

SHOP_ORDERS = """
    order_id bigint, user_id bigint, order_date timestamp_ntz, total_amount decimal(10,2),
    status string, delivery_date timestamp_ntz
"""

ORDER_DETAILS = """
    order_detail_id bigint, order_id bigint, product_id bigint, quantity int,
    price_per_unit decimal(10,2), total_price decimal(10,2)
"""

CUSTOMER_FEEDBACK = """
    feedback_id bigint, kind string, purchase_id string, customer_id bigint, rating int,
    review string
"""

CUSTOMER_CONTACTS = "row_no bigint, customer_id bigint, contact_type_id bigint"

CUSTOMER_SEGMENTS = "row_no bigint, customer_id bigint, segment_id bigint"

LOOKUP_LISTS = "entry_id bigint, list_name string, entry_name string, discount int, district string"

DEVICE_SALES = """
    row_no bigint, customer_id bigint, age int, gender string, loyalty_member string,
    product_type string, sku string, rating int, order_status string, payment_method string,
    total_price decimal(10,2), unit_price decimal(10,2), quantity int, purchase_date date,
    shipping_type string, addons string, addon_total decimal(10,2)
"""

CITY_WEATHER = (
    "city string, reading_date date, temp_high decimal(4,1), temp_low decimal(4,1)"
)

TOPIC_MESSAGES = (
    "message_id bigint, topic string, arrived_at timestamp_ntz, payload string"
)

ACCOUNT_OPERATIONS = """
    operation_id bigint, account_id bigint, op_time timestamp_ntz, kind string,
    amount decimal(10,2)
"""

CATALOG_FEED = """
    feed_id bigint, category_path array<string>, offer_text string, price_text string,
    stock_quantity int, published_text string, start_text string, end_text string,
    delivery_note string
"""

DOCUMENTS = "doc_id bigint, text string"

TABLE_SCHEMAS = {
    "shop_users": SHOP_USERS,
    "product_categories": PRODUCT_CATEGORIES,
    "shop_products": SHOP_PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_details": ORDER_DETAILS,
    "customer_feedback": CUSTOMER_FEEDBACK,
    "customer_contacts": CUSTOMER_CONTACTS,
    "customer_segments": CUSTOMER_SEGMENTS,
    "lookup_lists": LOOKUP_LISTS,
    "device_sales": DEVICE_SALES,
    "city_weather": CITY_WEATHER,
    "topic_messages": TOPIC_MESSAGES,
    "account_operations": ACCOUNT_OPERATIONS,
    "catalog_feed": CATALOG_FEED,
    "documents": DOCUMENTS,
}
