"""Delivered sales by month, device type and city, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.devices import device_type
from tillroll.functions.money import amount
from tillroll.operators.enrich import in_bounded_parts, with_product
from tillroll.plans.reports import DELIVERED, DEVICE_TYPE_SQL
from tillroll.sources.tables import Tables

SUBSETS = 8  # of (month, type, city)


def sales_cube(order_lines: DataFrame, products: DataFrame, shipments: DataFrame, status: str = DELIVERED) -> DataFrame:
    """One row for each combination of values of each subset of (month, type, city).

    ``all_months``, ``all_types`` and ``all_cities`` tell a subtotal from a real
    NULL.  All lines of a customer are brought to one task, which sums them up
    for each of the eight subsets.  So each customer is counted once without
    shuffling eight rows for every line.
    """
    delivered = order_lines.where(F.col("status") == status)
    cities = (shipments.groupBy(F.col("id").alias("order_id"))
              .agg(F.min(F.lower(F.trim("delivery_city"))).alias("city")))
    sold = (with_product(delivered, products, {"name": "name", "price": "price"})
            .join(cities.hint("shuffle_hash"), "order_id", "left")
            .select(F.trunc("order_date", "month").alias("month"), device_type(F.col("name")).alias("type"), "city", "customer_id",
                    "number_of_products", amount().alias("amount")))
    by_customer = (in_bounded_parts(sold, SUBSETS * delivered.count(), "customer_id")
                   .groupBy("month", "type", "city", "customer_id")
                   .agg(F.count("*").alias("lines"), F.sum("number_of_products").alias("quantity"), F.sum("amount").alias("revenue")))
    summed_over = {name: F.col("subset").bitwiseAND(F.lit(1 << i)) != 0 for i, name in enumerate(("month", "type", "city"))}
    keys = ["subset", *summed_over]
    sums = [F.sum(name).alias(name) for name in ("lines", "quantity", "revenue")]
    return (by_customer.withColumn("subset", F.explode(F.sequence(F.lit(0), F.lit(SUBSETS - 1))))
            .select("subset", *[F.when(~over, F.col(name)).alias(name) for name, over in summed_over.items()],
                    "customer_id", "lines", "quantity", "revenue")
            .groupBy(*keys, "customer_id").agg(*sums)
            .groupBy(*keys).agg(F.count("customer_id").alias("customers"), *sums)
            .select("month", "type", "city", summed_over["month"].alias("all_months"), summed_over["type"].alias("all_types"),
                    summed_over["city"].alias("all_cities"), "lines", "customers", "quantity", "revenue"))


def run_sales_cube_by_month_type_city(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales_cube(t.order_lines, t.products, t.shipments)


SALES_CUBE_BY_MONTH_TYPE_CITY_SQL = f"""
SELECT month, type, city, GROUPING(month) = 1 AS all_months, GROUPING(type) = 1 AS all_types, GROUPING(city) = 1 AS all_cities,
       COUNT(*) AS lines, COUNT(DISTINCT customer_id) AS customers, CAST(SUM(number_of_products) AS BIGINT) AS quantity,
       SUM(number_of_products * price) AS revenue
FROM (SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, {DEVICE_TYPE_SQL} AS type, s.city,
             o.customer_id, o.number_of_products, p.price
      FROM order_lines o JOIN catalog_products p ON o.product_id = p.id
      LEFT JOIN (SELECT id, MIN(lower(trim(delivery_city))) AS city FROM order_shipments GROUP BY id) AS s ON s.id = o.order_id
      WHERE o.status = 'delivered') AS sold
GROUP BY CUBE (month, type, city)
HAVING COUNT(*) > 0
"""
