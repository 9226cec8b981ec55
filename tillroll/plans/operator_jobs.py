"""Single-operator jobs over the stored tables.

Each job applies one building block of the reports (a projection, a join
kind, an aggregate shape, a window, a sort, a scalar, array or struct
expression) to the retail tables on its own, so that each can be checked
and timed separately.  Every job is a plain DataFrame plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.devices import classify_by_rules
from tillroll.functions.money import amount
from tillroll.functions.parse import strict_date, strict_long
from tillroll.operators.enrich import broadcast_if_bounded, dimension
from tillroll.operators.ranking import top_per_group
from tillroll.operators.topk import top_k
from tillroll.plans.reports import product_totals
from tillroll.sources.tables import Tables

# Device rules as first written for the catalogue of branded devices:
# (Java regular expression searched in the product name, type), in order.
BRANDED_DEVICE_RULES = (
    ("iPhone", "phone"),
    ("iPad", "tablet"),
    ("MacBook", "pc"),
    ("HomePod", "smart pod"),
    ("AirPods|EarPods", "headphones"),
)


# --- projections, filters and predicates --------------------------------------

def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with columns reordered and the status dropped."""
    lines = Tables(spark, data_dir).order_lines
    return lines.select("order_id", "customer_id", "product_id", "order_date", "number_of_products")


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register with every column renamed so it can sit beside order lines."""
    return Tables(spark, data_dir).customers.withColumnsRenamed(
        {"id": "customer_id", "name": "customer_name", "email": "customer_email",
         "join_date": "customer_join_date", "status": "customer_status"})


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows with a computed stock value and a constant source label."""
    return (Tables(spark, data_dir).products
            .withColumn("stock_value", amount("number_of_products", "price"))
            .withColumn("source", F.lit("catalogue")))


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose status equals 'delivered' exactly."""
    return Tables(spark, data_dir).order_lines.where(F.col("status") == "delivered")


def filter_date_range(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2018, 1, 1),
                      end: dt.date = dt.date(2018, 6, 30)) -> DataFrame:
    """Delivered order lines ordered from ``start`` to ``end`` inclusive."""
    lines = Tables(spark, data_dir).order_lines
    return lines.where(F.col("order_date").between(F.lit(start), F.lit(end)) & (F.col("status") == "delivered"))


# --- joins ----------------------------------------------------------------------

def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with the name and email of every matching register row."""
    t = Tables(spark, data_dir)
    dim = dimension(t.customers, "customer_id", {"name": "customer_name", "email": "email"})
    return t.order_lines.join(dim, "customer_id", "inner").select("order_id", "customer_id", "customer_name", "email")


def join_left_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with the price of each matching catalogue row, NULL when none."""
    t = Tables(spark, data_dir)
    dim = dimension(t.products, "product_id", {"price": "price"})
    return (t.order_lines.join(dim, "product_id", "left")
            .select("order_id", "product_id", "number_of_products", "price"))


def join_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose product id is on no catalogue row (NULL ids included)."""
    t = Tables(spark, data_dir)
    ids = t.products.select(F.col("id").alias("product_id")).where(F.col("product_id").isNotNull()).distinct()
    return t.order_lines.join(ids, "product_id", "left_anti")


def join_cross_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows paired with the order lines whose customer id equals theirs.

    Stated as pairs satisfying an equality, this is an equi-join; it is
    planned as one (hash or sort-merge), never as a cartesian product.
    """
    t = Tables(spark, data_dir)
    customers = t.customers.select(F.col("id").alias("c_id"), F.col("name").alias("customer_name"))
    lines = t.order_lines.select("customer_id", "order_id", "product_id")
    return (customers.join(lines, F.col("c_id") == F.col("customer_id"), "inner")
            .select("customer_name", "order_id", "product_id"))


def join_broadcast_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines enriched from both dimensions; each dimension is broadcast
    only after its row count is proven under the bound, else shuffle-joined."""
    t = Tables(spark, data_dir)
    customers = broadcast_if_bounded(dimension(t.customers, "customer_id", {"email": "email"}))
    products = broadcast_if_bounded(dimension(t.products, "product_id", {"name": "product_name"}))
    return (t.order_lines.join(customers, "customer_id").join(products, "product_id")
            .select("order_id", "email", "product_name", "number_of_products"))


# --- aggregations ---------------------------------------------------------------

def agg_sum_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity and line count per customer id over all lines."""
    return (Tables(spark, data_dir).order_lines.groupBy("customer_id")
            .agg(F.sum("number_of_products").cast("bigint").alias("quantity"), F.count(F.lit(1)).alias("lines")))


def agg_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity per (customer id, order date)."""
    return (Tables(spark, data_dir).order_lines.groupBy("customer_id", "order_date")
            .agg(F.sum("number_of_products").cast("bigint").alias("quantity")))


def agg_collect_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, the sorted list of its line quantities (NULLs left out).

    Values are gathered per order, a group that is one row of the result.
    """
    return (Tables(spark, data_dir).order_lines.groupBy("order_id")
            .agg(F.sort_array(F.collect_list("number_of_products")).alias("quantities")))


def agg_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders beside max, min and total quantity per customer id."""
    return (Tables(spark, data_dir).order_lines.groupBy("customer_id")
            .agg(F.count_distinct("order_id").alias("orders"), F.max("number_of_products").alias("max_quantity"),
                 F.min("number_of_products").alias("min_quantity"),
                 F.sum("number_of_products").cast("bigint").alias("quantity")))


def agg_multi_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, max, min and mean quantity per product id."""
    return (Tables(spark, data_dir).order_lines.groupBy("product_id")
            .agg(F.sum("number_of_products").cast("bigint").alias("sum_quantity"),
                 F.max("number_of_products").alias("max_quantity"),
                 F.min("number_of_products").alias("min_quantity"),
                 F.avg("number_of_products").alias("avg_quantity")))


# --- windows --------------------------------------------------------------------

def window_top_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer id, the product ids with the largest total quantity, ties kept."""
    totals = product_totals(Tables(spark, data_dir).order_lines)
    return top_per_group(totals, ["customer_id"], "total_quantity")


# --- sorts, limits and top-k ------------------------------------------------------

def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register in ascending id order."""
    return Tables(spark, data_dir).customers.orderBy("id")


def limit_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` order lines, for a preview."""
    return Tables(spark, data_dir).order_lines.limit(n)


def top_k_by_price(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most expensive catalogue rows, ties to the smaller id."""
    products = Tables(spark, data_dir).products.where(F.col("price").isNotNull())
    return top_k(products, [F.col("price").desc(), F.col("id").asc()], k)


# --- set operations ---------------------------------------------------------------

def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register without repeated whole rows."""
    return Tables(spark, data_dir).customers.distinct()


# --- scalar, array and struct expressions ----------------------------------------

def math_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order line with a catalogue match: amount and amount less a tenth."""
    t = Tables(spark, data_dir)
    lines = t.order_lines.join(dimension(t.products, "product_id", {"price": "price"}), "product_id")
    a = amount()
    return lines.select("order_id", "product_id", a.alias("amount"), (a - a / 10).alias("amount_less_tenth"))


def case_when_threshold(spark: SparkSession, data_dir: str, threshold: float = 50000.0) -> DataFrame:
    """Catalogue rows labelled 'premium' above ``threshold`` and 'standard' otherwise (NULL price: NULL)."""
    price = F.col("price")
    band = F.when(price > threshold, F.lit("premium")).when(price.isNotNull(), F.lit("standard"))
    return Tables(spark, data_dir).products.select("id", "price", band.alias("band"))


def string_regex_match(spark: SparkSession, data_dir: str, pattern: str = "Pro") -> DataFrame:
    """Catalogue names with whether the regular expression occurs in them (case-sensitive)."""
    return Tables(spark, data_dir).products.select("id", "name", F.col("name").rlike(pattern).alias("matches"))


def _fields():
    return F.split(F.col("line"), "\t", -1)


def string_split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines split on tabs: field count, first and last field."""
    landing = Tables(spark, data_dir).landing
    return landing.select("source_file", "line_no", F.size(_fields()).alias("fields"),
                          F.get(_fields(), 0).alias("first_field"),
                          F.element_at(_fields(), -1).alias("last_field"))


def cast_string_to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first field of each landing line as a 64-bit integer, NULL when it is not one."""
    landing = Tables(spark, data_dir).landing
    first = F.get(_fields(), 0)
    return landing.select("source_file", "line_no", first.alias("first_field"), strict_long(first).alias("number"))


def date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date field of order feed lines as a DATE, NULL when it is not a real ``yyyy-m-d`` day."""
    landing = Tables(spark, data_dir).landing.where(F.col("feed") == "orders")
    text = F.get(_fields(), 4)
    return landing.select("source_file", "line_no", text.alias("date_text"), strict_date(text).alias("order_date"))


def _period_structs():
    transfer = F.struct(F.col("departure_date").alias("effective_date"),
                        F.col("transfer_date").alias("expiration_date"), F.lit("transfer").alias("status"))
    delivered = F.struct(F.col("transfer_date").alias("effective_date"),
                         F.col("delivery_date").alias("expiration_date"), F.lit("delivered").alias("status"))
    return transfer, delivered


def struct_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shipment's transfer period packed into a struct, then read back field by field."""
    transfer, _ = _period_structs()
    packed = Tables(spark, data_dir).shipments.select(F.col("id").alias("order_id"), transfer.alias("period"))
    return packed.select("order_id", F.col("period").getField("effective_date").alias("effective_date"),
                         F.col("period").getField("expiration_date").alias("expiration_date"),
                         F.col("period").getField("status").alias("status"))


def array_build_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both periods of each shipment as one concatenated array, exploded to rows."""
    transfer, delivered = _period_structs()
    periods = F.concat(F.array(transfer), F.array(delivered))
    exploded = Tables(spark, data_dir).shipments.select(F.col("id").alias("order_id"),
                                                         F.explode(periods).alias("period"))
    return exploded.select("order_id", "period.*")


def array_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order product lists exploded back to (order id, product id) rows."""
    lists = (Tables(spark, data_dir).order_lines.groupBy("order_id")
             .agg(F.collect_list("product_id").alias("product_ids")))
    return lists.select("order_id", F.explode("product_ids").alias("product_id"))


def struct_get_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows packed into a struct and lifted back with ``struct.*``."""
    packed = Tables(spark, data_dir).customers.select(F.struct("id", "name", "status").alias("c"))
    return packed.select("c.*")


def array_sum_size_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: total and count of line quantities from the quantity list,
    and the union of its delivered and other product ids."""
    lines = Tables(spark, data_dir).order_lines
    delivered = F.col("status") == "delivered"
    per_order = lines.groupBy("order_id").agg(
        F.collect_list("number_of_products").alias("qty"),
        F.collect_set(F.when(delivered, F.col("product_id"))).alias("delivered_products"),
        F.collect_set(F.when(~delivered | F.col("status").isNull(), F.col("product_id"))).alias("other_products"))
    total = F.aggregate("qty", F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    return per_order.select(
        "order_id", F.when(F.size("qty") > 0, total).alias("quantity"), F.size("qty").cast("bigint").alias("lines"),
        F.sort_array(F.array_union("delivered_products", "other_products")).alias("products"))


def classify_branded_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows typed by the branded device rules (first matching regex wins)."""
    products = Tables(spark, data_dir).products
    return products.select("id", "name", classify_by_rules(F.col("name"), BRANDED_DEVICE_RULES,
                                                           regex=True).alias("type"))


# --- SQL statements of the same results --------------------------------------------

PROJECT_COLUMNS_SQL = "SELECT order_id, customer_id, product_id, order_date, number_of_products FROM order_lines"
RENAME_COLUMNS_SQL = """SELECT id AS customer_id, name AS customer_name, email AS customer_email,
  join_date AS customer_join_date, status AS customer_status FROM shop_customers"""
DERIVE_COLUMN_SQL = """SELECT *, number_of_products * price AS stock_value, 'catalogue' AS source
FROM catalog_products"""
FILTER_EQUALS_SQL = "SELECT * FROM order_lines WHERE status = 'delivered'"
FILTER_DATE_RANGE_SQL = """SELECT * FROM order_lines
WHERE order_date BETWEEN DATE '2018-01-01' AND DATE '2018-06-30' AND status = 'delivered'"""
JOIN_INNER_SQL = """SELECT o.order_id, o.customer_id, c.name AS customer_name, c.email
FROM order_lines o JOIN shop_customers c ON o.customer_id = c.id"""
JOIN_LEFT_OUTER_SQL = """SELECT o.order_id, o.product_id, o.number_of_products, p.price
FROM order_lines o LEFT JOIN catalog_products p ON o.product_id = p.id"""
JOIN_ANTI_SQL = """SELECT o.product_id, o.customer_id, o.order_id, o.number_of_products, o.order_date, o.status
FROM order_lines o WHERE NOT EXISTS (SELECT 1 FROM catalog_products p WHERE p.id = o.product_id)"""
JOIN_CROSS_FILTER_SQL = """SELECT c.name AS customer_name, o.order_id, o.product_id
FROM shop_customers c, order_lines o WHERE c.id = o.customer_id"""
JOIN_BROADCAST_STAR_SQL = """SELECT o.order_id, c.email, p.name AS product_name, o.number_of_products
FROM order_lines o JOIN shop_customers c ON o.customer_id = c.id JOIN catalog_products p ON o.product_id = p.id"""
AGG_SUM_COUNT_SQL = """SELECT customer_id, CAST(SUM(number_of_products) AS BIGINT) AS quantity, COUNT(*) AS lines
FROM order_lines GROUP BY customer_id"""
AGG_COMPOSITE_KEY_SQL = """SELECT customer_id, order_date, CAST(SUM(number_of_products) AS BIGINT) AS quantity
FROM order_lines GROUP BY customer_id, order_date"""
AGG_COLLECT_GROUP_SQL = """SELECT order_id,
  COALESCE(list_sort(list(number_of_products) FILTER (WHERE number_of_products IS NOT NULL)), []) AS quantities
FROM order_lines GROUP BY order_id"""
AGG_COUNT_DISTINCT_SQL = """SELECT customer_id, COUNT(DISTINCT order_id) AS orders,
  MAX(number_of_products) AS max_quantity, MIN(number_of_products) AS min_quantity,
  CAST(SUM(number_of_products) AS BIGINT) AS quantity
FROM order_lines GROUP BY customer_id"""
AGG_MULTI_STATS_SQL = """SELECT product_id, CAST(SUM(number_of_products) AS BIGINT) AS sum_quantity,
  MAX(number_of_products) AS max_quantity, MIN(number_of_products) AS min_quantity,
  AVG(number_of_products) AS avg_quantity
FROM order_lines GROUP BY product_id"""
WINDOW_TOP_PER_GROUP_SQL = """
WITH t AS (SELECT customer_id, product_id, CAST(SUM(number_of_products) AS BIGINT) AS total_quantity
           FROM order_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
           GROUP BY customer_id, product_id)
SELECT t.* FROM t JOIN (SELECT customer_id, MAX(total_quantity) AS best FROM t GROUP BY customer_id) AS b
  ON t.customer_id = b.customer_id WHERE t.total_quantity IS NOT DISTINCT FROM b.best"""
SORT_BY_KEY_SQL = "SELECT * FROM shop_customers ORDER BY id"
TOP_K_BY_PRICE_SQL = """SELECT CAST(ROW_NUMBER() OVER (ORDER BY price DESC, id) AS INTEGER) AS rank, *
FROM catalog_products WHERE price IS NOT NULL ORDER BY price DESC, id LIMIT 10"""
DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM shop_customers"
MATH_ARITHMETIC_SQL = """SELECT o.order_id, o.product_id, o.number_of_products * p.price AS amount,
  o.number_of_products * p.price - o.number_of_products * p.price / 10 AS amount_less_tenth
FROM order_lines o JOIN catalog_products p ON o.product_id = p.id"""
CASE_WHEN_THRESHOLD_SQL = """SELECT id, price,
  CASE WHEN price > 50000 THEN 'premium' WHEN price IS NOT NULL THEN 'standard' END AS band
FROM catalog_products"""
STRING_REGEX_MATCH_SQL = "SELECT id, name, regexp_matches(name, 'Pro') AS matches FROM catalog_products"
STRING_SPLIT_FIELDS_SQL = """SELECT source_file, line_no, len(string_split(line, chr(9))) AS fields,
  string_split(line, chr(9))[1] AS first_field, string_split(line, chr(9))[-1] AS last_field
FROM landing_lines"""
CAST_STRING_TO_NUMBER_SQL = """SELECT source_file, line_no, f AS first_field,
  CASE WHEN regexp_full_match(f, '[+-]?[0-9]+') THEN try_cast(f AS BIGINT) END AS number
FROM (SELECT source_file, line_no, string_split(line, chr(9))[1] AS f FROM landing_lines) AS l"""
DATE_PARSE_SQL = """SELECT source_file, line_no, f AS date_text,
  CASE WHEN regexp_full_match(f, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_cast(f AS DATE) END AS order_date
FROM (SELECT source_file, line_no, string_split(line, chr(9))[5] AS f
      FROM landing_lines WHERE feed = 'orders') AS l"""
STRUCT_BUILD_SQL = """SELECT id AS order_id, departure_date AS effective_date, transfer_date AS expiration_date,
  'transfer' AS status FROM order_shipments"""
ARRAY_BUILD_CONCAT_SQL = """
SELECT id AS order_id, departure_date AS effective_date, transfer_date AS expiration_date, 'transfer' AS status
FROM order_shipments
UNION ALL
SELECT id, transfer_date, delivery_date, 'delivered' FROM order_shipments"""
ARRAY_EXPLODE_SQL = "SELECT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL"
STRUCT_GET_FIELD_SQL = "SELECT id, name, status FROM shop_customers"
ARRAY_SUM_SIZE_UNION_SQL = """SELECT order_id,
  CAST(SUM(number_of_products) AS BIGINT) AS quantity, COUNT(number_of_products) AS lines,
  COALESCE(list_sort(list(DISTINCT product_id) FILTER (WHERE product_id IS NOT NULL)), []) AS products
FROM order_lines GROUP BY order_id"""
CLASSIFY_BRANDED_DEVICES_SQL = """SELECT id, name,
  CASE WHEN regexp_matches(name, 'iPhone') THEN 'phone' WHEN regexp_matches(name, 'iPad') THEN 'tablet'
       WHEN regexp_matches(name, 'MacBook') THEN 'pc' WHEN regexp_matches(name, 'HomePod') THEN 'smart pod'
       WHEN regexp_matches(name, 'AirPods|EarPods') THEN 'headphones' END AS type
FROM catalog_products"""
