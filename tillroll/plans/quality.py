"""Data-quality checks over the register, catalogue, order lines and shipments.

Existence checks (orphans, unknown orders, customers without orders) anti-join
against the distinct keys of the other table, de-duplicated map-side, so the
fact table contributes one row per key to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.enrich import broadcast_if_bounded, distinct_keys, in_bounded_parts
from tillroll.operators.store import write_table
from tillroll.session import fresh_dir
from tillroll.sources.schemas import CUSTOMERS, ORDER_LINES, PRODUCTS, SHIPMENTS
from tillroll.sources.tables import Tables

# Order statuses that are spelled as the business defines them.
CANONICAL_STATUSES = ("delivered", "canceled", "shipped", "processing", "returned")
# Account states of the customer register as the business defines them.
CANONICAL_ACCOUNT_STATES = ("active", "blocked", "deleted")


def _known(keys: DataFrame, key: str, flag: str) -> DataFrame:
    return keys.select(F.col(key), F.lit(True).alias(flag))


def orphan_order_lines(order_lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose customer or product id matches no register or catalogue row
    (a NULL id counts as missing), with one flag per side."""
    known_customers = broadcast_if_bounded(_known(distinct_keys(customers, "id", "customer_id"), "customer_id", "_kc"))
    known_products = broadcast_if_bounded(_known(distinct_keys(products, "id", "product_id"), "product_id", "_kp"))
    flagged = (order_lines.join(known_customers, "customer_id", "left")
               .join(known_products, "product_id", "left")
               .select(*ORDER_LINES.fieldNames(),
                       F.col("_kc").isNull().alias("unknown_customer"),
                       F.col("_kp").isNull().alias("unknown_product")))
    return flagged.where(F.col("unknown_customer") | F.col("unknown_product"))


def delivered_orders_without_shipment(order_lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Orders with a delivered line and no shipment row, with their delivered line count."""
    delivered = (order_lines.where(F.col("status") == "delivered")
                 .groupBy("order_id").agg(F.count(F.lit(1)).alias("delivered_lines")))
    return delivered.join(distinct_keys(shipments, "id", "order_id"), "order_id", "left_anti")


def shipment_sequence_violations(shipments: DataFrame) -> DataFrame:
    """Shipment rows whose milestones run backwards; comparisons with NULL are false."""
    before_departure = F.coalesce(F.col("transfer_date") < F.col("departure_date"), F.lit(False))
    before_transfer = F.coalesce(F.col("delivery_date") < F.col("transfer_date"), F.lit(False))
    return (shipments.select(*SHIPMENTS.fieldNames(),
                             before_departure.alias("transfer_before_departure"),
                             before_transfer.alias("delivery_before_transfer"))
            .where(F.col("transfer_before_departure") | F.col("delivery_before_transfer")))


def duplicate_ids(df: DataFrame, columns: list[str]) -> DataFrame:
    """Ids held by more than one row: row count and number of distinct versions
    (all columns compared, NULL equal to NULL)."""
    return (df.groupBy("id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.struct(*columns)).alias("versions"))
            .where(F.col("rows") > 1))


def duplicate_customer_ids(customers: DataFrame) -> DataFrame:
    return duplicate_ids(customers, CUSTOMERS.fieldNames())


def duplicate_product_ids(products: DataFrame) -> DataFrame:
    return duplicate_ids(products, PRODUCTS.fieldNames())


def namesake_customers(customers: DataFrame) -> DataFrame:
    """Exact names held by at least two distinct customer ids."""
    return (customers.where(F.col("name").isNotNull())
            .groupBy("name").agg(F.count_distinct("id").alias("customers"))
            .where(F.col("customers") >= 2))


def dedupe_order_lines(order_lines: DataFrame) -> DataFrame:
    """The distinct rows of the order lines (NULL equal to NULL)."""
    return in_bounded_parts(order_lines, order_lines.count(), *order_lines.columns).distinct()


def customers_without_orders(customers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Register rows whose id is on no order line, whatever its status."""
    return (customers.join(distinct_keys(order_lines, "customer_id", "id"), "id", "left_anti")
            .select("id", "name"))


def status_value_profile(order_lines: DataFrame, canonical=CANONICAL_STATUSES) -> DataFrame:
    """Every exact status spelling with its lines, distinct orders and whether it is canonical."""
    return (order_lines.groupBy("status")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"))
            .withColumn("canonical", F.coalesce(F.col("status").isin(*canonical), F.lit(False))))


def customer_status_profile(customers: DataFrame, canonical=CANONICAL_ACCOUNT_STATES) -> DataFrame:
    """Every exact account-state spelling of the register with its rows, distinct
    ids and whether it is canonical."""
    return (customers.groupBy("status")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("customers"))
            .withColumn("canonical", F.coalesce(F.col("status").isin(*canonical), F.lit(False))))


def shipments_for_unknown_orders(shipments: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Shipment rows whose id is the order id of no order line."""
    return shipments.join(distinct_keys(order_lines, "order_id", "id"), "id", "left_anti")


# --- runners -------------------------------------------------------------------

def run_orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the orphan lines to a quarantine table and returns it."""
    t = Tables(spark, data_dir)
    path = write_table(orphan_order_lines(t.order_lines, t.customers, t.products), fresh_dir(spark, "orphans"))
    return spark.read.parquet(path)


def run_delivered_orders_without_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivered_orders_without_shipment(t.order_lines, t.shipments)


def run_shipment_sequence_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return shipment_sequence_violations(Tables(spark, data_dir).shipments)


def run_duplicate_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_customer_ids(Tables(spark, data_dir).customers)


def run_duplicate_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_product_ids(Tables(spark, data_dir).products)


def run_namesake_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return namesake_customers(Tables(spark, data_dir).customers)


def run_dedupe_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the de-duplicated lines to a table and returns it."""
    path = write_table(dedupe_order_lines(Tables(spark, data_dir).order_lines), fresh_dir(spark, "dedupe"))
    return spark.read.parquet(path)


def run_customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customers_without_orders(t.customers, t.order_lines)


def run_status_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_value_profile(Tables(spark, data_dir).order_lines)


def run_customer_status_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_status_profile(Tables(spark, data_dir).customers)


def run_shipments_for_unknown_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return shipments_for_unknown_orders(t.shipments, t.order_lines)


# --- SQL statements of the same results --------------------------------------

ORPHAN_ORDER_LINES_SQL = """
SELECT * FROM (
  SELECT o.*,
         NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.id = o.customer_id) AS unknown_customer,
         NOT EXISTS (SELECT 1 FROM catalog_products p WHERE p.id = o.product_id) AS unknown_product
  FROM order_lines o) AS f
WHERE unknown_customer OR unknown_product
"""

DELIVERED_ORDERS_WITHOUT_SHIPMENT_SQL = """
SELECT order_id, COUNT(*) AS delivered_lines
FROM order_lines o
WHERE status = 'delivered' AND NOT EXISTS (SELECT 1 FROM order_shipments s WHERE s.id = o.order_id)
GROUP BY order_id
"""

SHIPMENT_SEQUENCE_VIOLATIONS_SQL = """
SELECT * FROM (
  SELECT *, COALESCE(transfer_date < departure_date, FALSE) AS transfer_before_departure,
            COALESCE(delivery_date < transfer_date, FALSE) AS delivery_before_transfer
  FROM order_shipments) AS s
WHERE transfer_before_departure OR delivery_before_transfer
"""

DUPLICATE_CUSTOMER_IDS_SQL = """
SELECT id, COUNT(*) AS rows, COUNT(DISTINCT (id, name, email, join_date, status)) AS versions
FROM shop_customers GROUP BY id HAVING COUNT(*) > 1
"""

DUPLICATE_PRODUCT_IDS_SQL = """
SELECT id, COUNT(*) AS rows, COUNT(DISTINCT (id, name, price, number_of_products)) AS versions
FROM catalog_products GROUP BY id HAVING COUNT(*) > 1
"""

NAMESAKE_CUSTOMERS_SQL = """
SELECT name, COUNT(DISTINCT id) AS customers
FROM shop_customers WHERE name IS NOT NULL
GROUP BY name HAVING COUNT(DISTINCT id) >= 2
"""

DEDUPE_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_lines"

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT id, name FROM shop_customers c
WHERE NOT EXISTS (SELECT 1 FROM order_lines o WHERE o.customer_id = c.id)
"""

STATUS_VALUE_PROFILE_SQL = """
SELECT status, COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders,
       COALESCE(status IN ('delivered', 'canceled', 'shipped', 'processing', 'returned'), FALSE) AS canonical
FROM order_lines GROUP BY status
"""

SHIPMENTS_FOR_UNKNOWN_ORDERS_SQL = """
SELECT * FROM order_shipments s
WHERE NOT EXISTS (SELECT 1 FROM order_lines o WHERE o.order_id = s.id)
"""

CUSTOMER_STATUS_PROFILE_SQL = """
SELECT status, COUNT(*) AS rows, COUNT(DISTINCT id) AS customers,
       COALESCE(status IN ('active', 'blocked', 'deleted'), FALSE) AS canonical
FROM shop_customers GROUP BY status
"""
