"""Loading the stored tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Loading
selects and casts the declared columns, so Catalyst prunes the scan to the
columns a job uses and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.schemas import TABLES


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Selects the schema's columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads the stored table ``name`` from ``data_dir`` with its declared schema."""
    return conform(spark.read.parquet(table_path(data_dir, name)), TABLES[name])


class Tables:
    """The retail tables of one data folder, read on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def customers(self) -> DataFrame:
        return self._read("shop_customers")

    @property
    def products(self) -> DataFrame:
        return self._read("catalog_products")

    @property
    def order_lines(self) -> DataFrame:
        return self._read("order_lines")

    @property
    def shipments(self) -> DataFrame:
        return self._read("order_shipments")

    @property
    def landing(self) -> DataFrame:
        return self._read("landing_lines")

    @property
    def checkout(self) -> DataFrame:
        return self._read("checkout_lines")
