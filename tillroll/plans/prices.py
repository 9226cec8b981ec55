"""Prices over time: when each was valid, and what was ordered at it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.money import amount
from tillroll.plans.ingest import strict_parse_sql
from tillroll.sources.feed import accepted, parse_strict
from tillroll.sources.tables import Tables
from tillroll.streaming.feed_stream import utc_date


def _without_repeats(prices: DataFrame, *keys: str) -> DataFrame:
    """Drops prices equal to the one before them in the same group, by ``valid_from``."""
    in_order = Window.partitionBy(*keys).orderBy(F.col("valid_from").asc_nulls_first())
    return (prices.withColumn("before", F.lag(F.struct("price")).over(in_order))
            .where(F.col("before").isNull() | ~F.col("before.price").eqNullSafe(F.col("price"))).drop("before"))


def product_price_history(products: DataFrame, landing: DataFrame) -> DataFrame:
    """Every price of each product with the period in which it was valid.

    A product starts with its largest catalogue price (``valid_from`` NULL), and
    each accepted feed record sets its price from its arrival on; of records
    that arrive at the same moment the last by file and line counts.  Repeats
    are dropped per day first, so that a product the feed lists very often is
    spread over many tasks and only its changes meet in one.
    """
    opening = (products.groupBy("id").agg(F.max("price").alias("price")).where(F.col("price").isNotNull())
               .select("id", F.lit(None).cast("timestamp").alias("valid_from"), "price"))
    records = (accepted(parse_strict(landing, "products")).groupBy("id", F.col("received_at").alias("valid_from"))
               .agg(F.max_by("price", F.struct("source_file", "line_no")).alias("price")))
    daily = _without_repeats(records.withColumn("day", utc_date(F.col("valid_from"))), "id", "day").drop("day")
    next_start = F.lead("valid_from").over(Window.partitionBy("id").orderBy(F.col("valid_from").asc_nulls_first()))
    return (_without_repeats(opening.unionByName(daily), "id")
            .select("id", "price", "valid_from", next_start.alias("valid_to")))


def amounts_at_valid_price(checkout: DataFrame, history: DataFrame) -> DataFrame:
    """Every checkout line with the price in force when it was ordered, and its amount.

    Each product's periods are joined as one row, in order, so lines are never
    multiplied and a best-seller's lines can be dealt over many tasks.
    """
    periods = (history.groupBy(F.col("id").alias("product_id"))
               .agg(F.sort_array(F.collect_list(F.struct("valid_from", "price"))).alias("periods")))
    started = F.filter("periods", lambda p: p.valid_from.isNull() | (p.valid_from <= F.col("ordered_at")))
    price = F.when(F.col("ordered_at").isNotNull(), F.try_element_at(started, F.lit(-1)).price)
    return (checkout.join(periods, "product_id", "left").withColumn("price", price)
            .select("order_id", "customer_id", "product_id", "number_of_products", "ordered_at", "status", "price",
                    amount().alias("amount")))


def run_product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return product_price_history(t.products, t.landing)


def run_checkout_amounts_at_valid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return amounts_at_valid_price(Tables(spark, data_dir).checkout, run_product_price_history(spark, data_dir))


PRODUCT_PRICE_HISTORY_SQL = f"""
WITH prices AS (
  SELECT id, MAX(price) AS price, CAST(NULL AS TIMESTAMPTZ) AS valid_from
  FROM catalog_products WHERE price IS NOT NULL GROUP BY id
  UNION ALL
  SELECT id, price, received_at FROM ({strict_parse_sql('products')}) AS s WHERE reason IS NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY id, received_at ORDER BY source_file DESC, line_no DESC) = 1),
changes AS (
  SELECT * FROM prices
  WINDOW w AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
  QUALIFY ROW_NUMBER() OVER w = 1 OR price IS DISTINCT FROM LAG(price) OVER w)
SELECT id, price, valid_from, LEAD(valid_from) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS valid_to
FROM changes
"""

CHECKOUT_AMOUNTS_AT_VALID_PRICE_SQL = f"""
SELECT c.order_id, c.customer_id, c.product_id, c.number_of_products, c.ordered_at, c.status, h.price,
       c.number_of_products * h.price AS amount
FROM checkout_lines c LEFT JOIN ({PRODUCT_PRICE_HISTORY_SQL}) AS h
  ON c.product_id = h.id AND c.ordered_at IS NOT NULL
  AND (h.valid_from IS NULL OR timezone('UTC', h.valid_from) <= timezone('UTC', c.ordered_at))
  AND (h.valid_to IS NULL OR timezone('UTC', c.ordered_at) < timezone('UTC', h.valid_to))
"""
