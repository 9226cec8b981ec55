"""The eleven order reports.

Conventions shared by all reports:

* A line is *delivered* when its status is exactly ``'delivered'`` (case and
  spaces matter; NULL is not delivered).
* Lines match the register on ``customer_id = id`` and the catalogue on
  ``product_id = id``; NULL or unknown ids match nothing and a repeated
  register or catalogue row matches again.
* ``amount`` = quantity x catalogue price as DOUBLE, NULL when either is NULL.
* Aggregates skip NULLs; a NULL grouping value forms its own group.

Where a report groups by names after joining, lines are first aggregated by
id (a map-side combined aggregate), so the register join sees one row per
customer and group instead of one per line, and a hot customer shrinks to a
handful of rows before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.devices import DEVICE_TYPE_RULES, classify_by_rules
from tillroll.functions.money import amount, discounted
from tillroll.operators.enrich import distinct_keys, with_customer, with_product
from tillroll.operators.periods import milestone_periods
from tillroll.operators.ranking import top_per_group
from tillroll.sources.tables import Tables

DELIVERED = "delivered"
PERIOD_START = dt.date(2018, 1, 1)
PERIOD_END = dt.date(2018, 6, 30)


def is_status(status: str):
    return F.col("status") == F.lit(status)


# --- delivered_volume_by_customer ------------------------------------------

def delivered_volume_by_customer(order_lines: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Total quantity and number of delivered lines per customer id, by id."""
    return (order_lines.where(is_status(status))
            .groupBy("customer_id")
            .agg(F.sum("number_of_products").cast("bigint").alias("products_number"),
                 F.count(F.lit(1)).alias("count_delivered"))
            .orderBy("customer_id"))


def run_delivered_volume_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivered_volume_by_customer(Tables(spark, data_dir).order_lines)


DELIVERED_VOLUME_BY_CUSTOMER_SQL = """
SELECT customer_id,
       CAST(SUM(number_of_products) AS BIGINT) AS products_number,
       COUNT(*) AS count_delivered
FROM order_lines
WHERE status = 'delivered'
GROUP BY customer_id
ORDER BY customer_id
"""


# --- products_never_ordered ------------------------------------------------

def products_never_ordered(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Catalogue rows whose id is on no order line, whatever its status.

    The ordered ids are de-duplicated map-side first, so the anti join reads
    at most one row per product from the fact table.
    """
    ordered = distinct_keys(order_lines, "product_id", "id")
    return products.join(ordered, on="id", how="left_anti").select("id", "name")


def run_products_never_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return products_never_ordered(t.products, t.order_lines)


PRODUCTS_NEVER_ORDERED_SQL = """
SELECT p.id, p.name
FROM catalog_products p
WHERE NOT EXISTS (SELECT 1 FROM order_lines o WHERE o.product_id = p.id)
"""


# --- daily_spend_by_customer -----------------------------------------------

def daily_spend_by_customer(customers: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Amount per customer name and order date over all lines, by name.

    Namesakes merge because the register's name is the key.
    """
    per_id = (with_product(order_lines, products, {"price": "price"})
              .groupBy("customer_id", "order_date")
              .agg(F.sum(amount()).alias("_spend")))
    return (with_customer(per_id, customers, {"name": "customer_name"})
            .groupBy("customer_name", "order_date")
            .agg(F.sum("_spend").alias("total_price"))
            .orderBy("customer_name"))


def run_daily_spend_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return daily_spend_by_customer(t.customers, t.order_lines, t.products)


DAILY_SPEND_BY_CUSTOMER_SQL = """
SELECT c.name AS customer_name, o.order_date, SUM(o.number_of_products * p.price) AS total_price
FROM order_lines o
JOIN shop_customers c ON o.customer_id = c.id
JOIN catalog_products p ON o.product_id = p.id
GROUP BY c.name, o.order_date
ORDER BY customer_name
"""


# --- spend_by_customer_product ---------------------------------------------

def spend_by_customer_product(customers: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """All-time amount per customer name and product name (pairs with a match)."""
    per_id = (with_product(order_lines, products, {"name": "product_name", "price": "price"})
              .groupBy("customer_id", "product_name")
              .agg(F.sum(amount()).alias("_spend")))
    return (with_customer(per_id, customers, {"name": "customer_name"})
            .groupBy("customer_name", "product_name")
            .agg(F.sum("_spend").alias("total_price")))


def run_spend_by_customer_product(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return spend_by_customer_product(t.customers, t.order_lines, t.products)


SPEND_BY_CUSTOMER_PRODUCT_SQL = """
SELECT c.name AS customer_name, p.name AS product_name, SUM(o.number_of_products * p.price) AS total_price
FROM order_lines o
JOIN shop_customers c ON o.customer_id = c.id
JOIN catalog_products p ON o.product_id = p.id
GROUP BY c.name, p.name
"""


# --- avg_order_size_by_customer --------------------------------------------

def avg_order_size_by_customer(order_lines: DataFrame) -> DataFrame:
    """Sum, count and mean of line quantity per customer id, by id."""
    return (order_lines.groupBy("customer_id")
            .agg(F.sum("number_of_products").cast("bigint").alias("sum_num_of_product"),
                 F.count("number_of_products").alias("count_num_of_product"),
                 F.avg("number_of_products").alias("avg_num_of_prod"))
            .orderBy("customer_id"))


def run_avg_order_size_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_order_size_by_customer(Tables(spark, data_dir).order_lines)


AVG_ORDER_SIZE_BY_CUSTOMER_SQL = """
SELECT customer_id,
       CAST(SUM(number_of_products) AS BIGINT) AS sum_num_of_product,
       COUNT(number_of_products) AS count_num_of_product,
       AVG(number_of_products) AS avg_num_of_prod
FROM order_lines
GROUP BY customer_id
ORDER BY customer_id
"""


# --- order_profile_by_customer ---------------------------------------------

def order_profile_by_customer(order_lines: DataFrame) -> DataFrame:
    """Distinct products and true max, min and total quantity per customer id.

    The distinct count plans as a two-level aggregate: (customer, product)
    pairs are de-duplicated first, so a hot customer never needs all its
    products in one task's memory.
    """
    return (order_lines.groupBy("customer_id")
            .agg(F.count_distinct("product_id").alias("count_distinct_products"),
                 F.max("number_of_products").alias("max_num_of_product"),
                 F.min("number_of_products").alias("min_num_of_product"),
                 F.sum("number_of_products").cast("bigint").alias("sum_num_of_product")))


def run_order_profile_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_profile_by_customer(Tables(spark, data_dir).order_lines)


ORDER_PROFILE_BY_CUSTOMER_SQL = """
SELECT customer_id,
       COUNT(DISTINCT product_id) AS count_distinct_products,
       MAX(number_of_products) AS max_num_of_product,
       MIN(number_of_products) AS min_num_of_product,
       CAST(SUM(number_of_products) AS BIGINT) AS sum_num_of_product
FROM order_lines
GROUP BY customer_id
"""


# --- product_discount_and_type ---------------------------------------------

def product_discount_and_type(products: DataFrame, threshold: float = 50000.0, share: float = 10.0,
                              rules=DEVICE_TYPE_RULES) -> DataFrame:
    """Every catalogue row with a discounted price above ``threshold`` and a
    device type from the first matching name rule."""
    return products.select("id", "name", "price",
                           discounted("price", threshold, share).alias("new_price"),
                           classify_by_rules(F.col("name"), rules).alias("type"))


def run_product_discount_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_discount_and_type(Tables(spark, data_dir).products)


DEVICE_TYPE_SQL = """CASE WHEN contains(name, 'Phone') THEN 'phone'
            WHEN contains(name, 'Tab') THEN 'tablet'
            WHEN contains(name, 'Book') THEN 'pc'
            WHEN contains(name, 'Pod') THEN 'smart pod'
            WHEN contains(name, 'Buds') THEN 'headphones' END"""

PRODUCT_DISCOUNT_AND_TYPE_SQL = f"""
SELECT id, name, price,
       CASE WHEN price > 50000 THEN price - price / 10 END AS new_price,
       {DEVICE_TYPE_SQL} AS type
FROM catalog_products
"""


# --- delivered_lines_in_period ---------------------------------------------

def delivered_in_period(order_lines: DataFrame, start: dt.date, end: dt.date,
                        status: str = DELIVERED) -> DataFrame:
    """Lines with ``status`` ordered from ``start`` to ``end``, both inclusive.

    A plain predicate on the scan: Parquet row groups outside the period are
    skipped by their statistics.
    """
    return order_lines.where(is_status(status) & F.col("order_date").between(F.lit(start), F.lit(end)))


def delivered_lines_in_period(order_lines: DataFrame, customers: DataFrame, products: DataFrame,
                              start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """One row per delivered line of the period and matching register and
    catalogue rows: customer email, product name, date and quantity."""
    lines = delivered_in_period(order_lines, start, end)
    joined = with_product(with_customer(lines, customers, {"email": "email"}),
                          products, {"name": "product_name"})
    return joined.select("email", "product_name", "order_date",
                         F.col("number_of_products").alias("ord_number_of_products"))


def run_delivered_lines_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivered_lines_in_period(t.order_lines, t.customers, t.products)


DELIVERED_LINES_IN_PERIOD_SQL = """
SELECT c.email, p.name AS product_name, o.order_date, o.number_of_products AS ord_number_of_products
FROM order_lines o
JOIN shop_customers c ON o.customer_id = c.id
JOIN catalog_products p ON o.product_id = p.id
WHERE o.status = 'delivered' AND o.order_date BETWEEN DATE '2018-01-01' AND DATE '2018-06-30'
"""


# --- delivered_spend_stats --------------------------------------------------

def delivered_spend_stats(order_lines: DataFrame, customers: DataFrame, products: DataFrame,
                          start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """Sum, max, min and mean amount and largest quantity per customer and
    product name over the delivered lines of the period, by customer name.

    Partial statistics are taken per (customer id, product name) before the
    register join; every register row of an id then carries the same partial
    statistics, which combine exactly like the per-line values would.
    """
    lines = with_product(delivered_in_period(order_lines, start, end), products,
                         {"name": "product_name", "price": "price"})
    partial = (lines.withColumn("_amount", amount())
               .groupBy("customer_id", "product_name")
               .agg(F.sum("_amount").alias("_sum"), F.count("_amount").alias("_n"),
                    F.max("_amount").alias("_max"), F.min("_amount").alias("_min"),
                    F.max("number_of_products").alias("_maxq")))
    return (with_customer(partial, customers, {"name": "customer_name"})
            .groupBy("customer_name", "product_name")
            .agg(F.sum("_sum").alias("sum_total_price"),
                 F.max("_max").alias("max_total_price"),
                 F.min("_min").alias("min_total_price"),
                 F.try_divide(F.sum("_sum"), F.sum("_n")).alias("avg_total_price"),
                 F.max("_maxq").alias("max_quantity"))
            .orderBy("customer_name"))


def run_delivered_spend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivered_spend_stats(t.order_lines, t.customers, t.products)


DELIVERED_SPEND_STATS_SQL = """
SELECT c.name AS customer_name, p.name AS product_name,
       SUM(o.number_of_products * p.price) AS sum_total_price,
       MAX(o.number_of_products * p.price) AS max_total_price,
       MIN(o.number_of_products * p.price) AS min_total_price,
       AVG(o.number_of_products * p.price) AS avg_total_price,
       MAX(o.number_of_products) AS max_quantity
FROM order_lines o
JOIN shop_customers c ON o.customer_id = c.id
JOIN catalog_products p ON o.product_id = p.id
WHERE o.status = 'delivered' AND o.order_date BETWEEN DATE '2018-01-01' AND DATE '2018-06-30'
GROUP BY c.name, p.name
ORDER BY customer_name
"""


# --- favorite_product_by_customer -------------------------------------------

def product_totals(order_lines: DataFrame) -> DataFrame:
    """Total quantity per (customer id, product id) over lines with both ids."""
    return (order_lines.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("customer_id", "product_id")
            .agg(F.sum("number_of_products").cast("bigint").alias("total_quantity")))


def favorite_product_by_customer(order_lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each customer's products with the largest total quantity, ties kept,
    as distinct (customer name, product name) pairs.

    Totals are aggregated first and the winners picked with a grouped max, so
    no task ever ranks a customer's raw lines.
    """
    winners = top_per_group(product_totals(order_lines), ["customer_id"], "total_quantity")
    named = with_product(with_customer(winners, customers, {"name": "customer_name"}),
                         products, {"name": "product_name"})
    return named.select("customer_name", "product_name").distinct()


def run_favorite_product_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return favorite_product_by_customer(t.order_lines, t.customers, t.products)


FAVORITE_PRODUCT_BY_CUSTOMER_SQL = """
WITH totals AS (
  SELECT customer_id, product_id, CAST(SUM(number_of_products) AS BIGINT) AS total
  FROM order_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY customer_id, product_id),
best AS (SELECT customer_id, MAX(total) AS best FROM totals GROUP BY customer_id),
winners AS (
  SELECT t.customer_id, t.product_id FROM totals t JOIN best b ON t.customer_id = b.customer_id
  WHERE t.total IS NOT DISTINCT FROM b.best)
SELECT DISTINCT c.name AS customer_name, p.name AS product_name
FROM winners w
JOIN shop_customers c ON w.customer_id = c.id
JOIN catalog_products p ON w.product_id = p.id
"""


# --- order_status_history ----------------------------------------------------

def order_status_history(order_lines: DataFrame, customers: DataFrame, shipments: DataFrame,
                         customer_name: str = "John", status: str = DELIVERED) -> DataFrame:
    """Shipment periods of delivered orders of customers with the exact name
    ``customer_name``: departure to transfer (``transfer``), then transfer to
    delivery (``delivered``).  Nothing is de-duplicated."""
    named = customers.where(F.col("name") == F.lit(customer_name))
    lines = with_customer(order_lines.where(is_status(status)).select("customer_id", "order_id"),
                          named, {"name": "name"})
    ships = shipments.select(F.col("id").alias("order_id"), "departure_date", "transfer_date", "delivery_date")
    return milestone_periods(lines.join(ships, on="order_id", how="inner"), carry=["name"])


def run_order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return order_status_history(t.order_lines, t.customers, t.shipments)


ORDER_STATUS_HISTORY_SQL = """
WITH m AS (
  SELECT c.name, s.departure_date, s.transfer_date, s.delivery_date
  FROM order_lines o
  JOIN shop_customers c ON o.customer_id = c.id
  JOIN order_shipments s ON s.id = o.order_id
  WHERE o.status = 'delivered' AND c.name = 'John')
SELECT name, departure_date AS effective_date, transfer_date AS expiration_date, 'transfer' AS status FROM m
UNION ALL
SELECT name, transfer_date, delivery_date, 'delivered' FROM m
"""
