"""Judging the addresses of web pages by rules and by a learned filter.

Everything runs as DataFrame expressions and Spark's own machine learning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

GRAM_LENGTHS = (3, 4, 5)
BUCKETS = 1 << 14

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    return F.translate(part(1), UPPER, LOWER), part(2)


def longest_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """The longest of the (verdict, rule) pairs that fits, as a struct; null if none does.

    A rule is a host and the beginning of a path, like ``example.org/en/``,
    and also fits the host's subdomains.  Of equally long rules the last in
    the alphabet wins.
    """
    found = [F.struct(F.lit(-1).alias("length"), F.lit(None).cast("string").alias("rule"),
                      F.lit(None).cast("string").alias("verdict"))]
    for verdict, rule in rules:
        rule_host, slash, rule_path = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit(f".{rule_host}")) & F.startswith(path, F.lit(slash + rule_path))
        found.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"),
                                           F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*found))


def character_grams(host: Column, path: Column) -> Column:
    """All runs of 3 to 5 characters of host and path, with the host's ends marked."""
    text = F.concat(F.lit("^"), host, F.lit("$"), path)

    def runs(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.substring(text, i, F.lit(n)))

    return F.flatten(F.array(*map(runs, GRAM_LENGTHS)))


def fit_url_filter(labelled: DataFrame) -> PipelineModel:
    """Logistic regression on hashed character runs, from a table with ``url`` and ``bad`` (0 or 1)."""
    host, path = url_parts(F.col("url"))
    rows = labelled.where("bad in (0, 1)").select(character_grams(host, path).alias("grams"),
                                                  F.col("bad").cast("double").alias("label"))
    return Pipeline(stages=[
        HashingTF(numFeatures=BUCKETS, binary=True, inputCol="grams", outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=50, probabilityCol="probability"),
    ]).fit(rows)


def judge_pages(pages: DataFrame, rules: Iterable[tuple[str, str]], url_filter: PipelineModel,
                block_from: float = 0.5) -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``) with a verdict on its address.

    Columns: ``page_id``, ``host``, ``path``, ``rule`` (the one that decided,
    or null), ``verdict`` (``allow`` or ``block``) and ``bad_score``, the
    filter's probability, which decides where no rule fits.  Null addresses
    and those without ``://`` have an empty host and path, and the filter
    judges them.  Repeated rows are judged alike; an empty table gives no
    rows; other columns are not read.
    """
    host, path = url_parts(F.col("url").cast("string"))
    parts = pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
    grams = character_grams(F.col("host"), F.col("path"))
    bad = vector_to_array("probability")[1]
    found = longest_rule(F.col("host"), F.col("path"), rules)
    return url_filter.transform(parts.withColumn("grams", grams)).withColumn("found", found).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(bad >= block_from, BLOCK).otherwise(ALLOW)).alias("verdict"),
        bad.alias("bad_score"))
