"""Connected components of links between ids, and tables kept between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import fresh_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` to a new folder below the session's shared one, and reads it back.

    What follows starts from the files, also when executors are lost.
    """
    folder = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for all ids in ``links`` (``a``, ``b``).

    Each round hangs all neighbours of an id on the smallest of them, first
    among the larger ids, then among the smaller ones, until every component
    is a star around its smallest id.  The number of rounds grows with the
    logarithm of the longest chain.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        # Every id with the smallest of its neighbours and itself.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        down = larger.unionByName(least.where("root < a").select("a", F.col("root").alias("b"))).distinct()
        roots = down.groupBy("a").agg(F.min("b").alias("root"))
        smaller = down.join(roots, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = stored(smaller.unionByName(roots.select("a", F.col("root").alias("b"))).distinct(), "links")
        # Done once no id hangs on two others, and none that others hang on hangs itself.
        twice = links.groupBy("a").count().where("count > 1").select("a")
        if twice.unionByName(links.join(links.select(F.col("a").alias("b")), "b", "left_semi").select("a")).isEmpty():
            break
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
