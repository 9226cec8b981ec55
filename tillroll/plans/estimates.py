"""Approximate reports with bounded error.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``):
a sketch starts as a compact list of hashes and only grows to its full
2^lg_config_k registers for large groups, so per-customer groups stay small
while a hot customer or a busy day costs a fixed few kilobytes.  At
``lg_config_k = 14`` the relative standard error is about 0.8%.  Medians use
``percentile_approx`` (a Greenwald-Khanna summary) with rank error at most
n / accuracy.  All of them are partial aggregates, combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import amount
from tillroll.operators.enrich import with_product
from tillroll.operators.topk import top_k
from tillroll.plans.reports import DELIVERED, is_status
from tillroll.sources.tables import Tables

HLL_LG_CONFIG_K = 14
MEDIAN_ACCURACY = 1000


def approx_distinct(column: str, lg_config_k: int = HLL_LG_CONFIG_K):
    """Estimated number of distinct non-NULL values (0 for none)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_config_k)), F.lit(0)).cast("bigint")


def approx_distinct_products_by_customer(order_lines: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Estimated distinct products per non-NULL customer id."""
    return (order_lines.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(approx_distinct("product_id", lg_config_k).alias("distinct_products")))


def approx_daily_distinct_customers(order_lines: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Estimated distinct customers and exact line count per order date."""
    return (order_lines.groupBy("order_date")
            .agg(approx_distinct("customer_id", lg_config_k).alias("customers"),
                 F.count(F.lit(1)).alias("lines")))


def approx_median_amount_by_customer(order_lines: DataFrame, products: DataFrame,
                                     accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Exact number of line amounts and an approximate median amount per customer.

    Every matching catalogue row gives one amount; NULL amounts are ignored.
    """
    amounts = (with_product(order_lines.where(F.col("customer_id").isNotNull()), products, {"price": "price"})
               .select("customer_id", amount().alias("amount"))
               .where(F.col("amount").isNotNull()))
    return (amounts.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.percentile_approx("amount", 0.5, accuracy).alias("median_amount")))


def approx_top_products_by_quantity(order_lines: DataFrame, k: int = 10, status: str = DELIVERED) -> DataFrame:
    """The ``k`` best-selling products by delivered quantity.

    The per-product totals are a partial aggregate whose size is bounded by
    the catalogue, not by the number of lines, so they are computed exactly:
    exact totals meet any error bound at the cost of one small shuffle.
    """
    totals = (order_lines.where(is_status(status) & F.col("product_id").isNotNull()
                                & F.col("number_of_products").isNotNull())
              .groupBy("product_id").agg(F.sum("number_of_products").cast("bigint").alias("quantity")))
    return top_k(totals, [F.col("quantity").desc(), F.col("product_id").asc()], k)


def run_approx_distinct_products_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_products_by_customer(Tables(spark, data_dir).order_lines)


def run_approx_daily_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_distinct_customers(Tables(spark, data_dir).order_lines)


def run_approx_median_amount_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return approx_median_amount_by_customer(t.order_lines, t.products)


def run_approx_top_products_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_products_by_quantity(Tables(spark, data_dir).order_lines)
