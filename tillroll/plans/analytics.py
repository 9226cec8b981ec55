"""Customer, product, order and shipment analytics over the order lines.

Where a query sums amounts over "every matching catalogue row" and keys by
ids, lines are joined to one row per catalogue id (``prices_by_product``), so
the join never multiplies lines.  Grouped reports aggregate before joining
names, and ranks and running totals split out groups too large for one window task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.devices import device_type
from tillroll.functions.money import amount
from tillroll.functions.text import labelled_line
from tillroll.operators.enrich import BROADCAST_MAX_ROWS, broadcast_if_bounded, distinct_keys, in_bounded_parts, prices_by_product, with_product
from tillroll.operators.periods import milestone_periods
from tillroll.operators.ranking import rank_descending, running_total_with_ties
from tillroll.operators.store import write_table
from tillroll.operators.topk import top_k
from tillroll.plans.reports import DELIVERED, delivered_volume_by_customer, is_status, product_totals
from tillroll.session import fresh_dir
from tillroll.sources.tables import Tables


def _priced(order_lines: DataFrame, products: DataFrame, how: str) -> DataFrame:
    """Lines with ``line_amount`` (sum of amounts over matching catalogue rows)
    and ``matches`` (number of matching catalogue rows)."""
    priced = order_lines.join(prices_by_product(products), "product_id", how)
    return (priced.withColumn("line_amount", amount("number_of_products", "price_total"))
            .withColumn("matches", F.coalesce(F.col("catalog_rows"), F.lit(0)))
            .drop("price_total", "catalog_rows"))


def volume_with_delivered_count(order_lines: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Quantity over all lines beside the number of delivered lines, per customer id."""
    return (order_lines.groupBy("customer_id")
            .agg(F.sum("number_of_products").cast("bigint").alias("products_number"),
                 F.count_if(is_status(status)).alias("count_delivered")))


def running_quantity_by_customer_product(order_lines: DataFrame) -> DataFrame:
    """Running total of quantity within (customer, product), ordered by quantity, ties sharing a value."""
    lines = (order_lines.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
             .select("customer_id", "product_id", "order_id", "number_of_products"))
    # A customer's line count bounds the rows of each of its (customer, product) groups.
    sizes = lines.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows"))
    return (running_total_with_ties(lines, ["customer_id", "product_id"], "number_of_products", sizes=sizes)
            .select("customer_id", "product_id", "order_id", "number_of_products", "running_total"))


def product_rank_by_customer(order_lines: DataFrame) -> DataFrame:
    """Rank with gaps of every product a customer bought by total quantity, highest first.

    A customer's line count bounds its number of products, so it decides,
    cheaply, which customers are ranked by a plain window.
    """
    lines = order_lines.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    sizes = lines.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows"))
    return (rank_descending(product_totals(order_lines), ["customer_id"], "total_quantity", sizes=sizes)
            .select("customer_id", "product_id", "total_quantity", "rank"))


def top_k_customers_by_spend(order_lines: DataFrame, products: DataFrame, k: int = 10,
                             status: str = DELIVERED) -> DataFrame:
    """The ``k`` customer ids with the largest delivered spend, ties to the smaller id."""
    spend = (_priced(order_lines.where(is_status(status) & F.col("customer_id").isNotNull()), products, "inner")
             .groupBy("customer_id").agg(F.sum("line_amount").alias("spend"))
             .where(F.col("spend").isNotNull()))
    return top_k(spend, [F.col("spend").desc(), F.col("customer_id").asc()], k)


def delivered_volume_report_lines(order_lines: DataFrame) -> DataFrame:
    """Delivered volume per customer as labelled text lines."""
    volume = delivered_volume_by_customer(order_lines)
    line = labelled_line([("id: ", "customer_id"), (", products number: ", "products_number"),
                          (", count_delivered: ", "count_delivered")])
    return volume.select("customer_id", line.alias("line"))


def order_product_lists(order_lines: DataFrame) -> DataFrame:
    """Per order: customer, sorted product ids (repeats kept), line count,
    sorted distinct product ids and total quantity."""
    return (order_lines.groupBy("order_id")
            .agg(F.min("customer_id").alias("customer_id"),
                 F.sort_array(F.collect_list("product_id")).alias("product_ids"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("number_of_products").cast("bigint").alias("quantity"))
            .select("order_id", "customer_id", "product_ids", "lines",
                    F.array_distinct("product_ids").alias("distinct_product_ids"), "quantity"))


def product_order_counts(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Every catalogue row with its order lines and ordered quantity (0 when never ordered)."""
    per_product = (order_lines.where(F.col("product_id").isNotNull())
                   .groupBy(F.col("product_id").alias("id"))
                   .agg(F.count(F.lit(1)).alias("_lines"), F.sum("number_of_products").alias("_qty")))
    return (products.join(per_product, "id", "left")
            .select("id", "name", F.coalesce("_lines", F.lit(0)).cast("bigint").alias("order_lines"),
                    F.coalesce("_qty", F.lit(0)).cast("bigint").alias("total_quantity")))


def shipment_periods_by_order(shipments: DataFrame, order_lines: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Transfer and delivery periods of every shipment row of a delivered order."""
    delivered = distinct_keys(order_lines.where(is_status(status)), "order_id", "id")
    kept = shipments.join(delivered, "id", "left_semi").withColumnRenamed("id", "order_id")
    return (milestone_periods(kept, carry=["order_id"])
            .select("order_id", "status", "effective_date", "expiration_date"))


def spend_by_customer_product_id(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """All-time amount and matches per customer id and product id."""
    priced = (order_lines.join(broadcast_if_bounded(prices_by_product(products)), "product_id")
              .select("customer_id", "product_id", amount("number_of_products", "price_total").alias("line_amount"),
                      F.col("catalog_rows").alias("matches")))
    return (in_bounded_parts(priced, order_lines.count(), "customer_id", "product_id")
            .groupBy("customer_id", "product_id")
            .agg(F.sum("line_amount").alias("total_price"), F.sum("matches").cast("bigint").alias("lines")))


def daily_spend_by_customer_id(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Amount per customer id and order date over all lines with a catalogue match."""
    return (_priced(order_lines, products, "inner")
            .groupBy("customer_id", "order_date")
            .agg(F.sum("line_amount").alias("total_price")))


def normalized_status(status):
    """Status with surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(status, r"(?U)\A\s+|\s+\z", ""))


def delivered_volume_normalized_status(order_lines: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Delivered volume per customer id, reading status regardless of case and padding."""
    return (order_lines.where(normalized_status(F.col("status")) == status)
            .groupBy("customer_id")
            .agg(F.sum("number_of_products").cast("bigint").alias("products_number"),
                 F.count(F.lit(1)).alias("count_delivered")))


def monthly_delivered_revenue(order_lines: DataFrame, products: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Delivered revenue, lines and distinct buyers per calendar month."""
    lines = _priced(order_lines.where(is_status(status)), products, "left")
    return (lines.withColumn("month", F.trunc("order_date", "month"))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.sum("line_amount").alias("revenue")))


def customer_lifetime_summary(order_lines: DataFrame, products: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Per customer id: first and last order date, orders, lines and delivered spend."""
    lines = _priced(order_lines.where(F.col("customer_id").isNotNull()), products, "left")
    return (lines.groupBy("customer_id")
            .agg(F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date"),
                 F.count_distinct("order_id").alias("orders"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum(F.when(is_status(status), F.col("line_amount"))).alias("delivered_spend")))


def status_breakdown_by_day(order_lines: DataFrame) -> DataFrame:
    """Lines and quantity per order date and exact status spelling."""
    return (order_lines.groupBy("order_date", "status")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("number_of_products").cast("bigint").alias("quantity")))


def cancel_rate_by_product(order_lines: DataFrame, status: str = "canceled") -> DataFrame:
    """Share of each product's lines whose status is exactly ``status``."""
    return (order_lines.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(is_status(status)).alias("canceled_lines"))
            .withColumn("cancel_rate", F.col("canceled_lines").cast("double") / F.col("lines")))


def route_delivery_stats(shipments: DataFrame) -> DataFrame:
    """Shipments, deliveries and mean days from departure to delivery per city pair."""
    return (shipments.groupBy("departure_city", "delivery_city")
            .agg(F.count(F.lit(1)).alias("shipments"),
                 F.count("delivery_date").alias("delivered"),
                 F.avg(F.datediff("delivery_date", "departure_date")).alias("avg_days")))


def repeat_purchase_pairs(order_lines: DataFrame, status: str = DELIVERED, min_orders: int = 2) -> DataFrame:
    """(customer, product) pairs bought in at least ``min_orders`` distinct delivered orders."""
    return (order_lines.where(is_status(status) & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("customer_id", "product_id")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.sum("number_of_products").cast("bigint").alias("quantity"))
            .where(F.col("orders") >= min_orders))


def _pairs(baskets: DataFrame, keys: list[str]) -> DataFrame:
    left = baskets.select(*keys, F.col("product_id").alias("product_a"))
    right = baskets.select(*keys, F.col("product_id").alias("product_b"))
    return left.join(right, keys).where(F.col("product_a") < F.col("product_b")).select("product_a", "product_b")


def product_co_purchase_counts(order_lines: DataFrame, chunk_products: int = 1000) -> DataFrame:
    """Number of orders containing each pair of different products (a < b).

    Lines are first reduced to distinct (order, product) pairs; the pairs of
    an order are its contribution to the result and come from an equi-join on
    the order id.  Orders with more than ``chunk_products`` lines (an upper
    bound of their distinct products, found by a one-column partial
    aggregate) are handled apart: such an order is cut into
    ceil(lines / ``chunk_products``) chunks by a hash of the first product,
    and its rows are replicated once per chunk on the other side, so every
    (order, chunk) task emits at most ``chunk_products`` x m pairs and one huge
    order is spread over many tasks.  The set of large orders is broadcast
    only when its size is proven bounded.  Each pair of an order is produced
    exactly once; pair counts are combined map-side.
    """
    with_product_id = order_lines.where(F.col("product_id").isNotNull())
    large = (with_product_id.groupBy("order_id").agg(F.count(F.lit(1)).alias("_m"))
             .where(F.col("_m") > chunk_products)
             .select("order_id", F.ceil(F.col("_m") / F.lit(chunk_products)).cast("int").alias("_chunks")))
    baskets = with_product_id.select("order_id", "product_id").distinct()
    # The count proves whether large orders exist and whether their set is
    # small enough to broadcast.
    large_orders = large.count()
    if large_orders == 0:
        pairs = _pairs(baskets, ["order_id"])
    else:
        large = F.broadcast(large) if large_orders <= BROADCAST_MAX_ROWS else large
        ordinary = _pairs(baskets.join(large, "order_id", "left_anti"), ["order_id"])
        sized = baskets.join(large, "order_id")
        left = sized.select("order_id", F.col("product_id").alias("product_a"),
                            F.pmod(F.xxhash64("product_id"), F.col("_chunks")).cast("int").alias("_chunk"))
        right = sized.select("order_id", F.col("product_id").alias("product_b"),
                             F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)).alias("_chunk"))
        chunked = (left.join(right, ["order_id", "_chunk"])
                   .where(F.col("product_a") < F.col("product_b")).select("product_a", "product_b"))
        pairs = ordinary.unionByName(chunked)
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))


def first_orders_per_customer(order_lines: DataFrame) -> DataFrame:
    """Each customer's orders placed on their earliest order date."""
    orders = (order_lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_id", "order_id", "order_date").distinct())
    firsts = orders.groupBy("customer_id").agg(F.min("order_date").alias("order_date"))
    # Rows are distinct (customer, order, date) and only the first date survives,
    # so each (customer, order) appears once without another de-duplication.
    return (orders.join(firsts, ["customer_id", "order_date"], "left_semi")
            .select("customer_id", "order_id", F.col("order_date").alias("first_order_date")))


def product_type_revenue(order_lines: DataFrame, products: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Delivered lines, quantity and undiscounted revenue per device type.

    Lines are aggregated per product id first; each catalogue row then
    contributes its price times the product's delivered quantity.
    """
    per_product = (order_lines.where(is_status(status) & F.col("product_id").isNotNull())
                   .groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("_lines"), F.sum("number_of_products").alias("_qty")))
    typed = with_product(per_product, products, {"name": "name", "price": "price"})
    return (typed.withColumn("type", device_type(F.col("name")))
            .groupBy("type")
            .agg(F.sum("_lines").cast("bigint").alias("lines"),
                 F.sum("_qty").cast("bigint").alias("quantity"),
                 F.sum(amount("_qty", "price")).alias("revenue")))


def order_totals(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per order: smallest customer id and date, lines, quantity and amount."""
    return (_priced(order_lines, products, "left")
            .groupBy("order_id")
            .agg(F.min("customer_id").alias("customer_id"),
                 F.min("order_date").alias("order_date"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("number_of_products").cast("bigint").alias("quantity"),
                 F.sum("line_amount").alias("amount")))


def top_k_products_by_quantity(order_lines: DataFrame, k: int = 10, status: str = DELIVERED) -> DataFrame:
    """The ``k`` products with the largest delivered quantity, ties to the smaller id."""
    totals = (order_lines.where(is_status(status) & F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.sum("number_of_products").cast("bigint").alias("quantity"))
              .where(F.col("quantity").isNotNull()))
    return top_k(totals, [F.col("quantity").desc(), F.col("product_id").asc()], k)


def customer_cohort_retention(order_lines: DataFrame) -> DataFrame:
    """Customers by the week (Monday) of their first order: for each later week,
    how many of the cohort ordered, beside the cohort's size.

    Each customer's set of active weeks is gathered in one shuffle by customer;
    the set is bounded by the calendar (a few hundred weeks), not by the
    customer's number of lines, and it is combined map-side.
    """
    weeks = (order_lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
             .groupBy("customer_id").agg(F.collect_set(F.trunc("order_date", "week")).alias("weeks")))
    active = (weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
              .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"))
              .groupBy("cohort_week", "weeks_since").agg(F.count(F.lit(1)).alias("customers")))
    sizes = active.where(F.col("weeks_since") == 0).select("cohort_week", F.col("customers").alias("cohort_size"))
    return active.join(sizes, "cohort_week")


# --- runners -------------------------------------------------------------------

def run_volume_with_delivered_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume_with_delivered_count(Tables(spark, data_dir).order_lines)


def run_running_quantity_by_customer_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_quantity_by_customer_product(Tables(spark, data_dir).order_lines)


def run_product_rank_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_rank_by_customer(Tables(spark, data_dir).order_lines)


def run_top_k_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return top_k_customers_by_spend(t.order_lines, t.products)


def run_delivered_volume_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the report lines to a text folder and returns them with their customer id."""
    report = delivered_volume_report_lines(Tables(spark, data_dir).order_lines)
    write_table(report.select("line"), fresh_dir(spark, "report-lines"), fmt="text")
    return report


def run_order_product_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_product_lists(Tables(spark, data_dir).order_lines)


def run_product_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return product_order_counts(t.products, t.order_lines)


def run_shipment_periods_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return shipment_periods_by_order(t.shipments, t.order_lines)


def run_spend_by_customer_product_id(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return spend_by_customer_product_id(t.order_lines, t.products)


def run_daily_spend_by_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return daily_spend_by_customer_id(t.order_lines, t.products)


def run_delivered_volume_normalized_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivered_volume_normalized_status(Tables(spark, data_dir).order_lines)


def run_monthly_delivered_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return monthly_delivered_revenue(t.order_lines, t.products)


def run_customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return customer_lifetime_summary(t.order_lines, t.products)


def run_status_breakdown_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_breakdown_by_day(Tables(spark, data_dir).order_lines)


def run_cancel_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancel_rate_by_product(Tables(spark, data_dir).order_lines)


def run_route_delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_delivery_stats(Tables(spark, data_dir).shipments)


def run_repeat_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_purchase_pairs(Tables(spark, data_dir).order_lines)


def run_product_co_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_co_purchase_counts(Tables(spark, data_dir).order_lines)


def run_first_orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_orders_per_customer(Tables(spark, data_dir).order_lines)


def run_product_type_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return product_type_revenue(t.order_lines, t.products)


def run_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return order_totals(t.order_lines, t.products)


def run_customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_cohort_retention(Tables(spark, data_dir).order_lines)


def run_top_k_products_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_k_products_by_quantity(Tables(spark, data_dir).order_lines)


# --- SQL statements of the same results --------------------------------------

VOLUME_WITH_DELIVERED_COUNT_SQL = """
SELECT customer_id, CAST(SUM(number_of_products) AS BIGINT) AS products_number,
       COUNT(*) FILTER (WHERE status = 'delivered') AS count_delivered
FROM order_lines GROUP BY customer_id
"""

RUNNING_QUANTITY_BY_CUSTOMER_PRODUCT_SQL = """
SELECT customer_id, product_id, order_id, number_of_products,
       CASE WHEN number_of_products IS NOT NULL THEN CAST(SUM(number_of_products) OVER (
         PARTITION BY customer_id, product_id ORDER BY number_of_products
         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) END AS running_total
FROM order_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
"""

PRODUCT_RANK_BY_CUSTOMER_SQL = """
SELECT customer_id, product_id, total_quantity,
       CAST(RANK() OVER (PARTITION BY customer_id ORDER BY total_quantity DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT customer_id, product_id, CAST(SUM(number_of_products) AS BIGINT) AS total_quantity
      FROM order_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
      GROUP BY customer_id, product_id) AS t
"""

TOP_K_CUSTOMERS_BY_SPEND_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS rank, customer_id, spend
FROM (SELECT o.customer_id, SUM(o.number_of_products * p.price) AS spend
      FROM order_lines o JOIN catalog_products p ON o.product_id = p.id
      WHERE o.status = 'delivered' AND o.customer_id IS NOT NULL
      GROUP BY o.customer_id HAVING SUM(o.number_of_products * p.price) IS NOT NULL) AS s
ORDER BY spend DESC, customer_id LIMIT 10
"""

DELIVERED_VOLUME_REPORT_LINES_SQL = """
SELECT customer_id,
       'id: ' || COALESCE(CAST(customer_id AS VARCHAR), 'null')
       || ', products number: ' || COALESCE(CAST(products_number AS VARCHAR), 'null')
       || ', count_delivered: ' || CAST(count_delivered AS VARCHAR) AS line
FROM (SELECT customer_id, CAST(SUM(number_of_products) AS BIGINT) AS products_number, COUNT(*) AS count_delivered
      FROM order_lines WHERE status = 'delivered' GROUP BY customer_id) AS v
"""

ORDER_PRODUCT_LISTS_SQL = """
SELECT order_id, MIN(customer_id) AS customer_id,
       COALESCE(list_sort(list(product_id) FILTER (WHERE product_id IS NOT NULL)), []) AS product_ids,
       COUNT(*) AS lines,
       COALESCE(list_sort(list(DISTINCT product_id) FILTER (WHERE product_id IS NOT NULL)), []) AS distinct_product_ids,
       CAST(SUM(number_of_products) AS BIGINT) AS quantity
FROM order_lines GROUP BY order_id
"""

PRODUCT_ORDER_COUNTS_SQL = """
SELECT p.id, p.name, COALESCE(c.n, 0) AS order_lines, CAST(COALESCE(c.q, 0) AS BIGINT) AS total_quantity
FROM catalog_products p
LEFT JOIN (SELECT product_id, COUNT(*) AS n, SUM(number_of_products) AS q
           FROM order_lines GROUP BY product_id) AS c ON c.product_id = p.id
"""

SHIPMENT_PERIODS_BY_ORDER_SQL = """
WITH s AS (SELECT * FROM order_shipments s
           WHERE EXISTS (SELECT 1 FROM order_lines o WHERE o.order_id = s.id AND o.status = 'delivered'))
SELECT id AS order_id, 'transfer' AS status, departure_date AS effective_date, transfer_date AS expiration_date FROM s
UNION ALL
SELECT id, 'delivered', transfer_date, delivery_date FROM s
"""

SPEND_BY_CUSTOMER_PRODUCT_ID_SQL = """
SELECT o.customer_id, o.product_id, SUM(o.number_of_products * p.price) AS total_price, COUNT(*) AS lines
FROM order_lines o JOIN catalog_products p ON o.product_id = p.id
GROUP BY o.customer_id, o.product_id
"""

DAILY_SPEND_BY_CUSTOMER_ID_SQL = """
SELECT o.customer_id, o.order_date, SUM(o.number_of_products * p.price) AS total_price
FROM order_lines o JOIN catalog_products p ON o.product_id = p.id
GROUP BY o.customer_id, o.order_date
"""

DELIVERED_VOLUME_NORMALIZED_STATUS_SQL = r"""
SELECT customer_id, CAST(SUM(number_of_products) AS BIGINT) AS products_number, COUNT(*) AS count_delivered
FROM order_lines
WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'delivered'
GROUP BY customer_id
"""

MONTHLY_DELIVERED_REVENUE_SQL = """
WITH l AS (SELECT * FROM order_lines WHERE status = 'delivered'),
rev AS (SELECT date_trunc('month', l.order_date) AS month, SUM(l.number_of_products * p.price) AS revenue
        FROM l JOIN catalog_products p ON l.product_id = p.id GROUP BY 1),
cnt AS (SELECT date_trunc('month', order_date) AS month, COUNT(*) AS lines, COUNT(DISTINCT customer_id) AS customers
        FROM l GROUP BY 1)
SELECT CAST(cnt.month AS DATE) AS month, cnt.lines, cnt.customers, rev.revenue
FROM cnt LEFT JOIN rev ON cnt.month IS NOT DISTINCT FROM rev.month
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = """
WITH l AS (SELECT * FROM order_lines WHERE customer_id IS NOT NULL),
spend AS (SELECT l.customer_id, SUM(l.number_of_products * p.price) AS delivered_spend
          FROM l JOIN catalog_products p ON l.product_id = p.id
          WHERE l.status = 'delivered' GROUP BY l.customer_id),
base AS (SELECT customer_id, MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date,
                COUNT(DISTINCT order_id) AS orders, COUNT(*) AS lines
         FROM l GROUP BY customer_id)
SELECT base.*, spend.delivered_spend FROM base LEFT JOIN spend USING (customer_id)
"""

STATUS_BREAKDOWN_BY_DAY_SQL = """
SELECT order_date, status, COUNT(*) AS lines, CAST(SUM(number_of_products) AS BIGINT) AS quantity
FROM order_lines GROUP BY order_date, status
"""

CANCEL_RATE_BY_PRODUCT_SQL = """
SELECT product_id, COUNT(*) AS lines, COUNT(*) FILTER (WHERE status = 'canceled') AS canceled_lines,
       CAST(COUNT(*) FILTER (WHERE status = 'canceled') AS DOUBLE) / COUNT(*) AS cancel_rate
FROM order_lines WHERE product_id IS NOT NULL GROUP BY product_id
"""

ROUTE_DELIVERY_STATS_SQL = """
SELECT departure_city, delivery_city, COUNT(*) AS shipments, COUNT(delivery_date) AS delivered,
       AVG(delivery_date - departure_date) AS avg_days
FROM order_shipments GROUP BY departure_city, delivery_city
"""

REPEAT_PURCHASE_PAIRS_SQL = """
SELECT customer_id, product_id, COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(number_of_products) AS BIGINT) AS quantity
FROM order_lines
WHERE status = 'delivered' AND customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY customer_id, product_id HAVING COUNT(DISTINCT order_id) >= 2
"""

PRODUCT_CO_PURCHASE_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL)
SELECT a.product_id AS product_a, c.product_id AS product_b, COUNT(*) AS orders
FROM b AS a JOIN b AS c ON a.order_id = c.order_id AND a.product_id < c.product_id
GROUP BY a.product_id, c.product_id
"""

FIRST_ORDERS_PER_CUSTOMER_SQL = """
WITH f AS (SELECT customer_id, MIN(order_date) AS first_order_date
           FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT DISTINCT o.customer_id, o.order_id, f.first_order_date
FROM order_lines o JOIN f ON o.customer_id = f.customer_id AND o.order_date = f.first_order_date
"""

PRODUCT_TYPE_REVENUE_SQL = f"""
SELECT type, COUNT(*) AS lines, CAST(SUM(number_of_products) AS BIGINT) AS quantity,
       SUM(number_of_products * price) AS revenue
FROM (SELECT o.number_of_products, p.price,
             CASE WHEN contains(p.name, 'Phone') THEN 'phone'
                  WHEN contains(p.name, 'Tab') THEN 'tablet'
                  WHEN contains(p.name, 'Book') THEN 'pc'
                  WHEN contains(p.name, 'Pod') THEN 'smart pod'
                  WHEN contains(p.name, 'Buds') THEN 'headphones' END AS type
      FROM order_lines o JOIN catalog_products p ON o.product_id = p.id
      WHERE o.status = 'delivered') AS t
GROUP BY type
"""

ORDER_TOTALS_SQL = """
WITH amounts AS (SELECT o.order_id, SUM(o.number_of_products * p.price) AS amount
                 FROM order_lines o JOIN catalog_products p ON o.product_id = p.id GROUP BY o.order_id),
base AS (SELECT order_id, MIN(customer_id) AS customer_id, MIN(order_date) AS order_date, COUNT(*) AS lines,
                CAST(SUM(number_of_products) AS BIGINT) AS quantity
         FROM order_lines GROUP BY order_id)
SELECT base.*, amounts.amount FROM base LEFT JOIN amounts USING (order_id)
"""

TOP_K_PRODUCTS_BY_QUANTITY_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY quantity DESC, product_id) AS INTEGER) AS rank, product_id, quantity
FROM (SELECT product_id, CAST(SUM(number_of_products) AS BIGINT) AS quantity
      FROM order_lines WHERE status = 'delivered' AND product_id IS NOT NULL
      GROUP BY product_id HAVING SUM(number_of_products) IS NOT NULL) AS t
ORDER BY quantity DESC, product_id LIMIT 10
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH cw AS (SELECT DISTINCT customer_id, CAST(date_trunc('week', order_date) AS DATE) AS week
            FROM order_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, MIN(week) AS cohort_week FROM cw GROUP BY customer_id),
g AS (SELECT f.cohort_week, CAST((cw.week - f.cohort_week) / 7 AS INTEGER) AS weeks_since, COUNT(*) AS customers
      FROM cw JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT g.cohort_week, g.weeks_since, g.customers, s.customers AS cohort_size
FROM g JOIN (SELECT cohort_week, customers FROM g WHERE weeks_since = 0) AS s USING (cohort_week)
"""
