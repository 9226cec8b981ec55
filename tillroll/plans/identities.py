"""Which customer ids belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components, stored
from tillroll.sources.feed import accepted, parse_strict
from tillroll.sources.tables import Tables


def comparable_email(email: Column) -> Column:
    """``email`` in lower case without white space around it; NULL if nothing is left."""
    bare = F.lower(F.regexp_replace(email, r"(?U)\A\s+|\s+\z", ""))
    return F.when(bare != "", bare)


def resolve_customer_identities(customers: DataFrame, landing: DataFrame) -> DataFrame:
    """One row per customer id: the smallest id of its person, and how many ids that person has.

    Ids with a common email are one person, over any number of steps.  Each id
    is linked to the smallest one of its email only, so an email that many
    share doesn't lead to a link for every pair of them.
    """
    seen = customers.select("id", "email").unionByName(accepted(parse_strict(landing, "customers")).select("id", "email"))
    emails = stored(seen.select("id", comparable_email(F.col("email")).alias("email")).distinct(), "customer-emails")
    known = emails.where(F.col("email").isNotNull())
    links = known.join(known.groupBy("email").agg(F.min("id").alias("b")), "email").select(F.col("id").alias("a"), "b")
    people = (emails.select("id").distinct().join(connected_components(links), "id", "left")
              .select("id", F.coalesce("component", "id").alias("person_id")))
    accounts = people.groupBy("person_id").agg(F.count("*").alias("accounts"))
    return people.join(accounts, "person_id").select("id", "person_id", "accounts")


def run_resolve_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return resolve_customer_identities(t.customers, t.landing)
