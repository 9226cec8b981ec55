"""Schemas of the retail tables.

The same columns describe both the stored tables and the tab-separated feed
records: fields of a feed line bind to these columns by position.
"""

from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("join_date", T.DateType()),
    T.StructField("status", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("number_of_products", T.IntegerType()),
])

ORDER_LINES = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("number_of_products", T.IntegerType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("status", T.StringType()),
])

SHIPMENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("departure_date", T.DateType()),
    T.StructField("transfer_date", T.DateType()),
    T.StructField("delivery_date", T.DateType()),
    T.StructField("departure_city", T.StringType()),
    T.StructField("delivery_city", T.StringType()),
])

LANDING_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

CHECKOUT_LINES = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("number_of_products", T.IntegerType()),
    T.StructField("ordered_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

# Stored table name -> schema.
TABLES = {
    "shop_customers": CUSTOMERS,
    "catalog_products": PRODUCTS,
    "order_lines": ORDER_LINES,
    "order_shipments": SHIPMENTS,
    "landing_lines": LANDING_LINES,
    "checkout_lines": CHECKOUT_LINES,
}

# Feed name (as in landing_lines.feed) -> schema of its records.
FEEDS = {
    "orders": ORDER_LINES,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "orders_info": SHIPMENTS,
}
