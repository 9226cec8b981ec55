"""Suggesting products that customers with similar taste buy.

Customers are grouped by the device type they buy most kinds of products of.
Each group ranks the whole catalogue by how many of its customers bought a
product, leaning on all customers where the group has few.  A customer gets the
best ranked products not bought yet.  No pair of products is ever formed, so a customer who
bought nearly everything costs no more than that many order lines.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.devices import DEVICE_TYPE_RULES, device_type
from tillroll.operators.components import stored
from tillroll.operators.enrich import in_bounded_parts
from tillroll.operators.store import write_table
from tillroll.session import fresh_dir
from tillroll.sources.tables import Tables

K = 10
TEST_FROM = dt.date(2019, 7, 1)
LEAN = 50.0  # customers of the average taste added to each group
OTHER = "other"
TYPES = sorted({OTHER, *(label for _, label in DEVICE_TYPE_RULES)})  # numbered from 1
SLICES = 64  # products with equal scores are numbered in so many slices
SPAN = 1000  # ranks of a customer that are numbered at once; with no more products, the top of a ranking is enough


def _types(products: DataFrame) -> DataFrame:
    """One row per catalogue id with its device type, as a position in ``TYPES``."""
    name = F.coalesce(F.min(device_type(F.col("name"))), F.lit(OTHER))
    return products.groupBy(F.col("id").alias("product_id")).agg(F.array_position(F.array(*map(F.lit, TYPES)), name).cast("byte").alias("type"))


def bought_products(order_lines: DataFrame, products: DataFrame, since: dt.date = TEST_FROM) -> DataFrame:
    """Each customer's catalogue products with their type, once each.

    ``later`` tells whether the first dated line is from ``since`` on; it is null where no line has a date.
    """
    lines = order_lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "product_id").agg(
        F.min(F.col("order_date") >= F.lit(since)).alias("later"))
    return lines.join(_types(products), "product_id").select("customer_id", "product_id", "type", "later")


def with_tastes(bought: DataFrame) -> DataFrame:
    """``bought`` with what is known of its customer: ``all`` from all products, ``old`` from those not bought later.

    Both hold ``taste``, the type of which the customer bought most products (ties to the smaller name), and
    ``owned``, the number of products.  All of it comes from one pass over each customer's products.
    """
    customer = Window.partitionBy("customer_id")

    def known(kind: Column) -> Column:
        return F.struct(F.mode(kind, True).over(customer).alias("taste"), F.count(kind).over(customer).alias("owned"))

    return bought.select("customer_id", "product_id", "later", known(F.col("type")).alias("all"),
                         known(F.when(~F.col("later"), F.col("type"))).alias("old"))


def rank_products(bought: DataFrame, tastes: DataFrame, products: DataFrame) -> DataFrame:
    """``score`` and ``place`` (from 1) of every catalogue product for each taste."""
    sizes = {r.taste: r.n for r in tastes.groupBy("taste").agg(F.count("*").alias("n")).collect()}  # a row per type
    size = F.element_at(F.array(*[F.lit(sizes.get(i, 0)) for i in range(1, len(TYPES) + 1)]), F.col("taste").cast("int"))
    buyers = bought.groupBy("product_id", "taste").agg(F.count("*").alias("n"))
    totals = buyers.groupBy("product_id").agg(F.sum("n").alias("total"))
    all_products = (products.select(F.col("id").alias("product_id")).distinct().join(totals, "product_id", "left")
                    .withColumn("taste", F.explode(F.array(*[F.lit(i).cast("byte") for i in range(1, len(TYPES) + 1)]))).join(buyers, ["product_id", "taste"], "left"))
    average = F.coalesce("total", F.lit(0)) / max(sum(sizes.values()), 1)
    score = (F.coalesce("n", F.lit(0)) + LEAN * average) / (size + LEAN)
    scored = stored(all_products.select("product_id", "taste", score.alias("score"),
                                        F.pmod(F.xxhash64("product_id"), F.lit(SLICES)).alias("slice")), "product-scores")
    # Places are numbered within equal scores, behind all products with better ones: no task holds the whole catalogue.
    group = ["taste", "score", "slice"]
    better = Window.partitionBy("taste").orderBy(F.desc("score"), "slice").rowsBetween(Window.unboundedPreceding, -1)
    before = scored.groupBy(*group).agg(F.count("*").alias("n")).select(*group, F.coalesce(F.sum("n").over(better), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy(*group).orderBy("product_id"))
    return scored.withColumn("own", own).join(before, group).select("taste", "product_id", "score", (F.col("before") + F.col("own")).alias("place"))


def with_ranked(rows: DataFrame, ranked: DataFrame, keys: list[str], k: int) -> DataFrame:
    """``rows`` of customers joined to the ranked products, as far as these can matter for ``k`` suggestions.

    A customer with n products finds k others among the first n + k places.  So nearly all customers need
    only the top of each ranking, which every task can hold, and their rows are not shuffled.
    """
    few = F.col("owned") <= SPAN
    top = F.broadcast(ranked.where(F.col("place") <= SPAN + k))
    return rows.where(few).join(top, keys).unionByName(rows.where(~few).join(ranked, keys)).where(F.col("place") <= F.col("owned") + k)


def recommend(order_lines: DataFrame, products: DataFrame, k: int = K) -> DataFrame:
    """``k`` catalogue products for each customer with a bought one, or all that are left: ``rank``, ``product_id``, ``score``."""
    bought = stored(with_tastes(bought_products(order_lines, products)), "bought-products")
    return suggest(bought.select("customer_id", "product_id", "all.*"), products, k)


def suggest(bought: DataFrame, products: DataFrame, k: int = K) -> DataFrame:
    """Suggestions learned from the ``bought`` products of customers with ``taste`` and ``owned``.

    The m-th product not bought has place m plus the number of bought products before it.
    """
    tastes = stored(bought.select("customer_id", "taste", "owned").distinct(), "customer-tastes")
    ranked = stored(rank_products(bought, tastes, products), "ranked-products")
    catalogue = products.select("id").distinct().count()
    places = with_ranked(bought, ranked, ["taste", "product_id"], k).select("customer_id", "place", F.floor(F.col("place") / SPAN).alias("span"))
    places = stored(places, "bought-places")
    earlier = Window.partitionBy("customer_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = places.groupBy("customer_id", "span").agg(F.count("*").alias("n")).select(
        "customer_id", "span", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("customer_id", "span").orderBy("place"))
    # How many products not bought lie before each bought one; only the first k of them matter.
    gaps = (places.withColumn("number", number).join(spans, ["customer_id", "span"])
            .select("customer_id", (F.col("place") - F.col("before") - F.col("number")).alias("free")).where(F.col("free") < k)
            .groupBy("customer_id", "free").agg(F.count("*").alias("n"))
            .groupBy("customer_id").agg(F.collect_list(F.struct("free", "n")).alias("gaps")))
    wanted = tastes.join(gaps, "customer_id", "left").withColumn("rank", F.explode(F.sequence(F.lit(1), F.lit(k))))
    skipped = F.aggregate(F.filter(F.coalesce("gaps", F.array().cast("array<struct<free: bigint, n: bigint>>")),
                                   lambda g: g.free < F.col("rank")), F.lit(0).cast("bigint"), lambda total, g: total + g.n)
    chosen = wanted.withColumn("place", F.col("rank") + skipped).where(F.col("place") <= catalogue)
    return with_ranked(chosen, ranked, ["taste", "place"], k).select("customer_id", F.col("rank").cast("int").alias("rank"), "product_id", "score")


def hits_by_chance(bought: DataFrame, products: DataFrame, k: int = K) -> DataFrame:
    """Learns from the products not bought ``later`` and looks at what the same customers bought afterwards.

    One row: ``customers``, ``suggested`` products, ``hits`` among them, and the
    hits that lists of equal length would have on average if they were
    drawn at random from the products open to each customer.
    """
    old = bought.where(~F.col("later")).select("customer_id", "product_id", "old.*")
    suggested = suggest(old, products, k).select("customer_id", "product_id", F.lit(1).alias("suggested"), F.lit(0).alias("new"), F.lit(0).alias("owned"))
    new = bought.where("later").select("customer_id", "product_id", F.lit(0).alias("suggested"), F.lit(1).alias("new"), F.col("old.owned").alias("owned"))
    # Partitioned by customer once, for both groupings.
    size = new.count() + k * old.select("customer_id").distinct().count()
    both = (in_bounded_parts(suggested.unionByName(new), size, "customer_id").groupBy("customer_id", "product_id")
            .agg(*[F.max(name).alias(name) for name in ("suggested", "new", "owned")]))
    counts = both.groupBy("customer_id").agg(
        F.sum("suggested").alias("suggested"), F.sum("new").alias("new"), F.max("owned").alias("owned"),
        F.sum(F.col("suggested") * F.col("new")).alias("hits")).where("suggested > 0")
    by_chance = F.col("suggested") * F.col("new") / (F.lit(products.select("id").distinct().count()) - F.col("owned"))
    return counts.agg(F.count("*").alias("customers"), F.coalesce(F.sum("suggested"), F.lit(0)).alias("suggested"),
                      F.coalesce(F.sum("hits"), F.lit(0)).alias("hits"), F.coalesce(F.sum(by_chance), F.lit(0.0)).alias("hits_by_chance"))


def run_recommend_products(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Suggestions for every customer; ``<root>/test`` holds how well older lines would have foretold later ones."""
    t = Tables(spark, data_dir)
    root = root or fresh_dir(spark, "recommendations")
    bought = stored(with_tastes(bought_products(t.order_lines, t.products)), "bought-products")
    write_table(hits_by_chance(bought, t.products), posixpath.join(root, "test"))
    path = write_table(suggest(bought.select("customer_id", "product_id", "all.*"), t.products), posixpath.join(root, "products"))
    return spark.read.parquet(path)
